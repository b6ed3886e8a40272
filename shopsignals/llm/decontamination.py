"""Find benchmark passages inside training documents by winnowing.

Texts are lower-cased (A-Z) and cut into words of letters and digits. A
benchmark item is found where ``span`` consecutive words of it occur in a
document; an item with fewer words must occur whole.

Winnowing slides a window over the hashes of all ``gram``-word runs and keeps
the smallest hash of each window. A window spans exactly ``span`` words, so two
texts that share ``span`` words always keep a common fingerprint, while only
about one in ``(span - gram + 2) / 2`` hashes is looked at. A bitmap tells which
fingerprints of a document the benchmark may have; the full windows around those
are joined with the benchmark's on a 128-bit hash. Runs shorter than ``span``
words, for short items, are compared whole. So each text is read once and never
leaves its task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.llm import kernels as K
from shopsignals.llm.storage import staged

#: Size of the filter that documents' fingerprints pass before the join: 2**23 bits, whatever the size of the benchmark.
FILTER_BITS = 23


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each word of a block."""
    lower = K.LOWER[data]
    begins, ends = K.word_spans(lower, offsets, K.ALNUM)
    return K.row_of(offsets, begins), K.RangeHasher(lower)(begins, ends)


def _minima(grams: np.ndarray, rows: np.ndarray, gram: int, span: int) -> np.ndarray:
    """Positions of the grams that winnowing keeps (the leftmost minimum of each window)."""
    width = span - gram + 1
    whole = np.flatnonzero(K.within_row(rows, span))
    best, at = grams[whole], whole.copy()
    for k in range(1, width):
        other = grams[whole + k]
        less = other < best
        best[less], at[less] = other[less], whole[less] + k
    return np.unique(at)


def _double(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each run of ``size`` words."""
    return K.gram_hashes(words, size), K.gram_hashes(K.mix(words ^ np.uint64(0x5DEECE66D)), size)


def _item_windows(span: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in K.text_blocks(batch["text"]):
                rows, words = _words(data, offsets)
                counts = np.bincount(rows, minlength=len(offsets) - 1)
                for size in np.unique(np.minimum(counts[counts > 0], span)):
                    h1, h2 = _double(words, int(size))
                    take = K.within_row(rows, int(size)) & (np.minimum(counts, span)[rows[: len(h1)]] == size)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch["item_id"].take(pa.array(first + rows[: len(h1)][take])),
                            pa.array(np.full(take.sum(), size, np.int32)),
                            pa.array(K.signed(h1[take])),
                            pa.array(K.signed(h2[take])),
                        ],
                        ["item_id", "size", "h1", "h2"],
                    )

    return run


def _item_prints(span: int, gram: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in K.text_blocks(batch["text"]):
                rows, words = _words(data, offsets)
                counts = np.bincount(rows, minlength=len(offsets) - 1)
                grams = K.gram_hashes(words, gram)
                found = [(span, grams[_minima(grams, rows, gram, span)])]
                for size in np.unique(counts[(counts > 0) & (counts < span)]):
                    hashes = K.gram_hashes(words, int(size))
                    found.append((int(size), hashes[K.within_row(rows, int(size)) & (counts[rows[: len(hashes)]] == size)]))
                for size, prints in found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(prints), size, np.int32)), pa.array(K.signed(prints))], ["size", "print"]
                    )

    return run


def _document_windows(
    span: int, gram: int, short: list[int], bits: np.ndarray
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Word count of each document and the whole windows around those of its fingerprints that pass the filter."""

    def passed(hashes: np.ndarray) -> np.ndarray:
        slot = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in K.text_blocks(batch["text"]):
                n = len(offsets) - 1
                rows, words = _words(data, offsets)
                grams = K.gram_hashes(words, gram)
                at = _minima(grams, rows, gram, span)
                at = at[passed(grams[at])]
                around = np.unique(at[:, None] - np.arange(span - gram + 1))
                around = around[(around >= 0) & (around + span <= len(rows))]
                found = [(span, around[rows[around] == rows[around + span - 1]])]
                for size in short:
                    found.append((size, np.flatnonzero(K.within_row(rows, size) & passed(K.gram_hashes(words, size)))))
                hashes = [_double(words[at[:, None] + np.arange(size)].ravel(), size) for size, at in found]
                h1, h2 = (np.concatenate([h[k][::size] for h, (size, _) in zip(hashes, found, strict=True)]) for k in (0, 1))
                size, at = np.repeat([size for size, _ in found], [len(at) for _, at in found]), np.concatenate([at for _, at in found])
                order = np.argsort(at, kind="stable")
                row = rows[at[order]]
                starts = np.searchsorted(rows, np.arange(n))
                bounds = pa.array(np.searchsorted(row, np.arange(n + 1)).astype(np.int32))
                entries = pa.StructArray.from_arrays(
                    [
                        pa.array((at[order] - starts[row]).astype(np.int32)),
                        pa.array(size[order].astype(np.int32)),
                        pa.array(K.signed(h1[order])),
                        pa.array(K.signed(h2[order])),
                    ],
                    ["at", "size", "h1", "h2"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, n),
                        batch["text_key"].slice(first, n),
                        pa.array(np.bincount(rows, minlength=n).astype(np.int64)),
                        pa.ListArray.from_arrays(bounds, entries),
                    ],
                    ["doc_id", "text_key", "n_words", "windows"],
                )

    return run


def _filter_bits(prints: DataFrame) -> np.ndarray:
    """A bitmap of fixed size over the top bits of all benchmark fingerprints."""
    slot = F.shiftrightunsigned("print", 64 - FILTER_BITS)
    parts = (
        prints.select(slot.alias("slot"))
        .groupBy(F.expr("slot div 32768").alias("part"))
        .agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits"))
        .collect()
    )
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for part, chunk in parts:
        bits[part * 4096 : (part + 1) * 4096] = np.frombuffer(bytes(chunk), np.uint8)
    return bits


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, span: int = 10, gram: int = 5) -> DataFrame:
    """Benchmark items in each document.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs
    ``item_id`` and ``text``; other columns are ignored. Returns one row per
    document row: ``doc_id``, ``n_words``, ``n_hit`` (words inside an
    occurrence), ``n_items``, ``items`` (ids as text, sorted as text) and
    ``contaminated``.

    NULL and empty texts have no words and no hits. NULL ``item_id``s count
    for the hit words but are not listed. Repeated documents and items each
    get their own, equal results; an empty table gives no rows or no hits.
    """
    if not 0 < gram <= span:
        raise ValueError("gram must lie between 1 and span")
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    item_type = items.schema["item_id"].dataType.simpleString()
    windows = staged(
        items.mapInArrow(_item_windows(span), f"item_id {item_type}, size int, h1 long, h2 long").distinct(),
        "benchmark-windows",
    )
    prints = staged(
        items.select("text").mapInArrow(_item_prints(span, gram), "size int, print long").distinct(), "benchmark-prints"
    )
    short = [r[0] for r in prints.where(F.col("size") < span).select("size").distinct().collect()]

    # What a text holds depends on the text alone, so results are kept by its digest.
    texts = documents.select("doc_id", "text", F.md5(F.coalesce("text", F.lit(""))).alias("text_key"))
    doc_type = texts.schema["doc_id"].dataType.simpleString()
    scanned = staged(
        texts.mapInArrow(
            _document_windows(span, gram, short, _filter_bits(prints)),
            f"doc_id {doc_type}, text_key string, n_words long, windows array<struct<at:int,size:int,h1:long,h2:long>>",
        ),
        "document-windows",
    )
    found = (
        scanned.where(F.size("windows") > 0)
        .groupBy("text_key")
        .agg(F.first("windows").alias("windows"))  # at most one entry per word of the text and size
        .select("text_key", F.inline("windows"))
        .join(windows.select("size", "h1", "h2").distinct(), ["size", "h1", "h2"], "left_semi")
    )
    found = staged(found, "benchmark-found")

    before = Window.partitionBy("text_key").orderBy("at", "size").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max(F.col("at") + F.col("size")).over(before), F.lit(0))
    covered = (
        found.withColumn("fresh", F.greatest(F.lit(0), F.col("at") + F.col("size") - F.greatest("at", reached)))
        .groupBy("text_key")
        .agg(F.sum("fresh").alias("n_hit"))
    )
    listed = (
        found.select("text_key", "size", "h1", "h2")
        .distinct()
        .join(windows.where(F.col("item_id").isNotNull()), ["size", "h1", "h2"])
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    per_text = covered.join(listed, "text_key", "left")
    return scanned.join(per_text, "text_key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, span: int = 10, gram: int = 5) -> DataFrame:
    """Documents without any benchmark passage, all columns kept.

    Judged by text, so repeated rows and rows without an id are treated alike.
    Items of fewer than ``span`` words ("yes", a city's name) occur by chance and
    drop nothing.
    """
    words = F.regexp_count(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
    benchmark = benchmark.where(words >= span)
    marked = find_benchmark_passages(
        documents.select(F.md5(F.coalesce("text", F.lit(""))).alias("doc_id"), "text"), benchmark, span, gram
    )
    bad = marked.where("contaminated").select(F.col("doc_id").alias("_bad_key")).distinct()
    return documents.join(bad, F.md5(F.coalesce(documents["text"], F.lit(""))) == F.col("_bad_key"), "left_anti")


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``find_benchmark_passages`` with the item list as a SHA-256 digest."""
    return find_benchmark_passages(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "items",
    )
