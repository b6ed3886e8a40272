"""Near-duplicate documents by one-permutation MinHash.

A document's set holds its distinct ``shingle``-word runs. Each set is hashed
once: the hashes are dealt into ``BINS`` bins and the smallest of each is kept.
An empty bin borrows from the first filled bin in an order of its own
(optimal densification), so short texts get full signatures too. Bands of
``ROWS`` bins make buckets; two sets of similarity 0.75 share one of the 32
buckets in all but about 5 of a million cases.

Inside a bucket, members are not paired with each other but with a hub (star
edges). The hub is the member with the most neighbours in all its buckets: of a
text and its edited copies, the text that the others are closest to. Buckets
whose members are still in several components get further hubs, two at a time,
until those bring no link. The members that are left are then joined on their
rarest shingles: two similar sets share one of those, so no link is lost, and
what many texts have in common makes no pairs. All links are confirmed on full
sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.llm import kernels as K
from shopsignals.llm.components import connected_components
from shopsignals.llm.storage import staged

BINS, ROWS = 128, 4
BANDS = BINS // ROWS
#: For each bin, all bins in a random order: where it borrows from when empty.
_ORDER = np.argsort(np.random.default_rng(11).random((BINS, BINS)), axis=1)
_BIN = np.arange(BINS)
_ORDER = np.hstack([_BIN[:, None], _ORDER])


def shingle_sets(column: pa.Array, shingle: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(row, number of words, sorted distinct shingle hashes)`` of each text with words."""
    for first, data, offsets in K.text_blocks(column):
        lower = K.LOWER[data]
        begins, ends = K.word_spans(lower, offsets, K.NOT_SPACE)
        bounds = np.searchsorted(begins, offsets)
        words = K.RangeHasher(lower)(begins, ends)
        grams = K.gram_hashes(words, shingle)
        for row in np.flatnonzero(np.diff(bounds)):
            start, n = bounds[row], bounds[row + 1] - bounds[row]
            own = grams[start : start + n - shingle + 1] if n >= shingle else K.gram_hashes(words[start : start + n], int(n))
            yield first + int(row), int(n), np.unique(own)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin for a sorted array of distinct hashes."""
    bins = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    smallest, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    smallest[bins[first]], filled[bins[first]] = hashes[first], True
    return smallest[_ORDER[_BIN, filled[_ORDER].argmax(axis=1)]]


def bucket_keys(signatures: np.ndarray) -> np.ndarray:
    """One key per band for each row of signatures."""
    rows = signatures.reshape(-1, BANDS, ROWS)
    keys = np.zeros(rows.shape[:2], np.uint64)
    for k in range(ROWS):
        keys = K.mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return keys


def _sketches(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            sizes, keys = np.zeros(n, np.int64), [None] * n
            signatures = np.zeros((n, BINS), np.uint64)
            for row, _, hashes in shingle_sets(batch["text"], shingle):
                sizes[row], signatures[row] = len(hashes), signature(hashes)
                spread = hashes * (hashes | np.uint64(1))
                keys[row] = hashes.sum().tobytes() + spread.sum().tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    batch["node"],
                    batch["doc_id"],
                    pa.array(sizes),
                    pa.array(keys, pa.binary()),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(n + 1, dtype=np.int32) * BANDS),
                        pa.array(K.signed(bucket_keys(signatures).ravel())),
                    ),
                ],
                ["node", "doc_id", "n_shingles", "set_key", "buckets"],
            )

    return run


def _full_sets(shingle: int):
    def packed(nodes: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        bounds = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        hashes = pa.ListArray.from_arrays(pa.array(bounds), pa.array(K.signed(np.concatenate(sets))))
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), hashes], ["node", "hashes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sets, held = [], [], 0
            for row, _, hashes in shingle_sets(batch["text"], shingle):
                nodes.append(batch["node"][row].as_py())
                sets.append(hashes)
                held += len(hashes)
                if held > 1_000_000:
                    yield packed(nodes, sets)
                    nodes, sets, held = [], [], 0
            if sets:
                yield packed(nodes, sets)

    return run


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    a = sets.select(F.col("node").alias("src"), F.col("hashes").alias("_a"))
    b = sets.select(F.col("node").alias("dst"), F.col("hashes").alias("_b"))
    small, large = F.least(F.size("_a"), F.size("_b")), F.greatest(F.size("_a"), F.size("_b"))
    both = pairs.join(a, "src").join(b, "dst").where(100 * small >= percent * large)
    shared = F.size(F.array_intersect("_a", "_b"))
    return both.withColumn("_n", shared).where(
        100 * F.col("_n") >= percent * (F.size("_a") + F.size("_b") - F.col("_n"))
    ).select("src", "dst")


def _rare_shingle_pairs(unsettled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of different components that can reach the similarity.

    Similar sets differ in so few shingles that one of the rarest is in both: in
    the smaller set among those that the overlap with a set of its own size
    leaves out, in the larger one among those that the overlap with the
    smallest possible set leaves out. And what comes after a shared shingle in
    both must be enough for the rest of the overlap. So texts that have much in
    common, but not enough, make no pairs.
    """
    nodes = unsettled.select("node", "label").distinct()
    each = staged(sets.join(nodes, "node").select("node", "label", F.size("hashes").alias("n"), F.explode("hashes").alias("hash")), "near-shingles")
    held = each.groupBy("hash").agg(F.count("*").alias("_held"), F.min("label").alias("_lo"), F.max("label").alias("_hi"))
    rarest = F.row_number().over(Window.partitionBy("node").orderBy("_held", "hash"))
    first = each.join(held, "hash").withColumn("left", F.col("n") - rarest + 1).where(F.col("left") * 100 >= F.col("n") * percent)
    larger = staged(first.where("_lo < _hi").select("hash", "node", "label", "n", "left"), "near-rarest")
    smaller = larger.where(F.col("left") * (100 + percent) >= F.col("n") * 2 * percent).select(
        "hash", F.col("node").alias("dst"), F.col("label").alias("_label"), F.col("n").alias("_n"), F.col("left").alias("_left")
    )
    ordered = (F.col("_n") < F.col("n")) | (F.col("_n") == F.col("n")) & (F.col("dst") < F.col("node"))
    enough = F.least("left", "_left") * (100 + percent) >= (F.col("n") + F.col("_n")) * percent
    pairs = larger.join(smaller, "hash").where(ordered & (F.col("label") != F.col("_label")) & enough)
    return pairs.select(F.col("node").alias("src"), "dst").distinct()


def _components(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of the confirmed links: (vertex, component).

    ``buckets``: (bucket, node), at least two nodes in each bucket.
    """
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("_n"))
    central = buckets.join(sizes, "bucket").groupBy("node").agg(F.sum("_n").alias("central"))
    members = staged(buckets.join(central, "node"), "near-members")
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("central"), "node"))
    links, components = None, sets.select(F.col("node").alias("vertex"), F.col("node").alias("component")).limit(0)
    done, wanted = 0, 1
    while True:
        labelled = members.join(components, members["node"] == components["vertex"], "left").select(
            "bucket", "node", "central", F.coalesce("component", "node").alias("label")
        )
        several = (
            labelled.groupBy("bucket")
            .agg(F.min("label").alias("_lo"), F.max("label").alias("_hi"), F.count("*").alias("_n"))
            .where((F.col("_lo") < F.col("_hi")) & (F.col("_n") > done))
        )
        unsettled = staged(labelled.join(several.select("bucket"), "bucket", "left_semi"), "near-unsettled")
        hubs = (
            unsettled.withColumn("_rank", rank)
            .where(F.col("_rank") <= wanted)
            .where(F.col("_rank") > done)
            .select("bucket", F.col("node").alias("src"), F.col("label").alias("_own"))
        )
        pairs = unsettled.join(hubs, "bucket").where("label <> _own").select("src", F.col("node").alias("dst")).distinct()
        found = staged(_linked(pairs, sets, percent), "near-links")
        settled = found.isEmpty()
        if settled:
            found = staged(_linked(_rare_shingle_pairs(unsettled, sets, percent), sets, percent), "near-links")
            if found.isEmpty():
                return components
        links = found if links is None else staged(links.unionByName(found), "near-links")
        components = connected_components(links)
        if settled:
            return components
        done, wanted = wanted, wanted + 2


#: Rows without an id are named above all ids, by their text.
_UNNAMED = 1 << 62


def _named(documents: DataFrame) -> DataFrame:
    own = F.lit(_UNNAMED) + F.pmod(F.xxhash64("text"), F.lit(1 << 61))
    return documents.withColumn("_node", F.coalesce(F.col("doc_id").cast("long"), own))


def _labelled(documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(node, doc_id, n_shingles, set_key, label) of each document row."""
    texts = _named(documents.select("doc_id", "text")).select(
        F.col("_node").alias("node"), F.col("doc_id").cast("long").alias("doc_id"), "text"
    )
    sketches = staged(
        texts.mapInArrow(
            _sketches(shingle), "node long, doc_id long, n_shingles long, set_key binary, buckets array<long>"
        ),
        "near-sketches",
    )
    worded = sketches.where("set_key IS NOT NULL")
    # Equal sets are one vertex, named by the smallest id.
    vertices = staged(worded.groupBy("set_key").agg(F.min("node").alias("first")), "near-vertices")
    members = staged(
        worded.join(vertices, "set_key")
        .where("node = first")
        .select("node", F.posexplode("buckets").alias("band", "key"))
        .select("node", F.struct("band", "key").alias("bucket"))
        .distinct(),
        "near-buckets",
    )
    shared = members.groupBy("bucket").agg(F.min("node").alias("_a"), F.max("node").alias("_b")).where("_a < _b")
    buckets = staged(members.join(shared.select("bucket"), "bucket", "left_semi"), "near-shared-buckets")
    sets = staged(
        texts.join(buckets.select("node").distinct(), "node", "left_semi")
        .select("node", "text")
        .mapInArrow(_full_sets(shingle), "node long, hashes array<long>"),
        "near-sets",
    )
    components = _components(buckets, sets, percent)
    labels = vertices.join(components, vertices["first"] == components["vertex"], "left").select(
        "set_key", F.coalesce("component", "first").alias("_label")
    )
    return sketches.join(labels, "set_key", "left").select(
        "node", "doc_id", "n_shingles", "set_key", F.coalesce("_label", "node").alias("label")
    )


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 75) -> DataFrame:
    """Component of near-duplicates that each document belongs to.

    Needs ``doc_id`` (integer) and ``text``; other columns are ignored. Words
    are split at white space, A-Z count as a-z. Documents are linked when
    their sets' intersection is at least ``percent`` % of their union. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable) and
    ``kept`` (the document is its component's smallest).

    A text with fewer words than ``shingle`` is one shingle; a NULL or
    wordless text is linked with nothing and kept. Rows without an id take
    part and come after all ids; their component is NULL if nothing in it has
    an id. Rows that repeat an id count as one document.
    """
    rows = _labelled(documents, shingle, percent)
    return rows.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("label") < F.lit(_UNNAMED), F.col("label")).alias("component_id"),
        (F.col("node") == F.col("label")).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 75) -> DataFrame:
    """One document row of each near-duplicate component, all columns kept.

    The row with the smallest id stays, once even if the table repeats it.
    Wordless and NULL texts all stay.
    """
    rows = staged(_labelled(documents, shingle, percent), "near-labels").where("set_key IS NOT NULL")
    ids = rows.groupBy("node").agg(F.count("*").alias("_rows"), F.bool_and(F.col("node") == F.col("label")).alias("_kept"))
    special = staged(ids.where("_rows > 1 OR NOT _kept").withColumnRenamed("node", "_special"), "near-special")
    named = _named(documents)
    single = named.join(special.select("_special"), F.col("_node") == F.col("_special"), "left_anti")
    repeated = named.join(
        special.where("_kept").select("_special"), F.col("_node") == F.col("_special"), "left_semi"
    ).dropDuplicates(["_node", "text"])
    return single.unionByName(repeated).drop("_node")
