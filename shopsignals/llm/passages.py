"""Find passages that nearly repeat across documents with compact windows.

A text is a row of shingles (``SHINGLE`` words each). The smallest hash of a
passage names it, and one *compact window* ``(l, c, r)`` stands for all passages
between ``l`` and ``r`` whose smallest hash is at ``c``. These windows are the
nodes of the text's Cartesian tree.

An edited word takes at least ``SHINGLE - 1`` shingles in a row, so a passage that
keeps most of its shingles keeps a long run of them, and the smallest hash of
that run is a window of both texts. Only windows that hold such a run are kept,
about two in its length. They are joined with the first document that has the same smallest
hash, and the stretches around them are compared shingle by shingle.

That first document may hold only a part of the passage and hide a later one
that holds it all. So what is still without a partner is also looked up by what
an edit leaves of a passage: the hash of all shingles but a hole, for each place
of the hole. Equal hashes need no comparing, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.llm import kernels as K
from shopsignals.llm.storage import passing, staged

SHINGLE = 5
_SEED = K.mix(np.array([0x9E3779B97F4A7C15], np.uint64))


def compact_windows(values: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All Cartesian-tree nodes ``(l, c, r)`` that span at least ``length`` values.

    Zeros are walls: no window holds one. Of equal values the first is the
    smaller. ``levels[k][i]`` is the smallest of the ``2**k`` values from ``i``,
    so the next smaller value on either side is found in ``log n`` steps.
    """
    n = len(values)
    walls = np.flatnonzero(values == 0)
    longest = int(np.diff(np.concatenate([[-1], walls, [n]])).max(initial=0))
    if longest <= length:
        return (np.zeros(0, np.int64),) * 3
    levels = [values]
    while 1 << len(levels) <= longest:
        half = 1 << (len(levels) - 1)
        above = levels[-1].copy()
        above[: n - half] = np.minimum(above[: n - half], levels[-1][half:])
        levels.append(above)
    # A node that long is the smallest of half a length on one side at least.
    reach = max(1, (length + 1) // 2)
    k = reach.bit_length() - 1
    ahead = levels[k].copy()
    ahead[: n - reach + (1 << k)] = np.minimum(ahead[: n - reach + (1 << k)], levels[k][reach - (1 << k) :])
    fits = ahead == values
    fits[reach - 1 :] |= ahead[: n - reach + 1] == values[reach - 1 :]
    at = np.flatnonzero(fits & (values != 0))
    own, left, right = values[at], at - 1, at + 1
    for k in reversed(range(len(levels))):
        size = 1 << k
        inside = right + size <= n
        more = inside & (levels[k][np.where(inside, right, 0)] >= own)
        right = right + size * more
        inside = left - size + 1 >= 0
        more = inside & (levels[k][np.where(inside, left - size + 1, 0)] > own)
        left = left - size * more
    left, right = left + 1, right - 1
    keep = right - left + 1 >= length
    return left[keep], at[keep], right[keep]


def _shingles(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, shingle hashes and their bounds by row (with a wall after each row) for blocks of texts."""
    for first, data, offsets in K.text_blocks(column):
        lower = K.LOWER[data]
        begins, ends = K.word_spans(lower, offsets, K.NOT_SPACE)
        bounds = np.searchsorted(begins, offsets)
        hashes = K.gram_hashes(np.concatenate([K.RangeHasher(lower)(begins, ends), np.zeros(SHINGLE - 1, np.uint64)]), SHINGLE) | np.uint64(1)
        # The last shingles of a row would reach into the next: they are its walls.
        for k in range(SHINGLE - 1):
            last = bounds[1:] - 1 - k
            hashes[last[last >= bounds[:-1]]] = 0
        yield first, hashes, bounds


def _windows(run: int):
    """Smallest hash of each compact window that holds ``run`` shingles, the shingle it is at and the words of its text."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in _shingles(batch["text"]):
                # Walls stay zero.
                values = np.where(hashes == 0, np.uint64(0), K.mix(hashes ^ _SEED) | np.uint64(1))
                at = compact_windows(values, run)[1]
                row = np.searchsorted(bounds, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch["node"].take(pa.array(first + row)), pa.array(K.signed(values[at])), *(pa.array(x.astype(np.int32)) for x in (at - bounds[row], np.diff(bounds)[row]))],
                    ["node", "smallest", "at", "size"],
                )

    return windows


def _near(marks: np.ndarray, reach: int) -> np.ndarray:
    """Positions less than ``reach`` away from a marked one."""
    sums = np.concatenate([[0], np.cumsum(marks)])
    at = np.arange(len(marks))
    return sums[np.minimum(at + reach, len(marks))] > sums[np.maximum(at - reach + 1, 0)]


def _news(spans: pa.Array) -> Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    """Function of row, first word and word after the last: whether the ``spans`` of the row leave out a word in between."""
    first, last = (x.to_numpy().astype(np.int64) for x in spans.flatten().flatten())
    row = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()) << 40
    order = np.argsort(first + row)
    first, last = np.append(-1, (first + row)[order]), np.maximum.accumulate(np.append(-1, (last + row)[order]))
    apart = np.flatnonzero(first[1:] > last[:-1])
    first, last = first[np.append(0, apart + 1)], last[np.append(apart, len(last) - 1)]
    sums = np.cumsum(last - first)

    def known(row: np.ndarray, word: np.ndarray) -> np.ndarray:
        word = word + (row << 40)
        k = np.searchsorted(first, word, side="right") - 1
        return sums[k] - np.maximum(last[k] - word, 0)

    return lambda row, begin, end: known(row, end) - known(row, begin) < end - begin


def _unsettled(length: int):
    """Smallest hashes of listed windows with words around them that no known span has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, size, smallest = batch["windows"].flatten().flatten()
            at, size = (x.to_numpy().astype(np.int64) for x in (at, size))
            row = np.repeat(np.arange(len(batch)), batch["windows"].value_lengths().to_numpy())
            new = _news(batch["spans"])(row, np.maximum(at - length + 1, 0), np.minimum(at + length - 1 + SHINGLE, size))
            yield pa.RecordBatch.from_arrays([smallest.filter(pa.array(new))], ["smallest"])

    return run


def _surroundings(length: int):
    """Shingles of all passages around shared windows; ``open`` if a passage with them can have words that no known span has.

    ``at`` has the text's number in its high half, which keeps texts of one id apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in _shingles(batch["text"]):
                n = len(bounds) - 1
                shared, later = np.zeros((2, len(hashes)), bool)
                for marks, name in ((shared, "windows"), (later, "later")):
                    places = batch[name].slice(first, n)
                    begin, end = (np.repeat(x, places.value_lengths().to_numpy()) for x in (bounds[:-1], bounds[1:]))
                    where = begin + places.flatten().to_numpy()
                    marks[where[where < end]] = True  # rows of one id share their windows
                row = np.repeat(np.arange(n), np.diff(bounds))
                place = np.arange(len(row)) - bounds[row]
                fresh = (hashes != 0) & _news(batch["spans"].slice(first, n))(row, place, place + SHINGLE)
                at = np.flatnonzero(_near(shared, length) & (hashes != 0))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["node"].take(pa.array(first + row[at])),
                        pa.array(batch["number"].to_numpy()[first + row[at]] << 32 | place[at]),
                        pa.array(K.signed(hashes[at])),
                        pa.array((_near(fresh, length) & _near(later, length))[at]),
                    ],
                    ["node", "at", "shingle", "open"],
                )

    return run


def _laid_out(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple]:
    """Listed shingles as they stand in the texts: nodes, row and word of each place, hashes, and the news of the rows that ask for a partner.

    Places without a listed shingle are zeros; longer gaps are cut to ``length``.
    """
    for batch in batches:
        for start in range(0, len(batch), 200):
            part = batch.slice(start, 200).sort_by("node")
            at, shingle = (x.to_numpy() for x in part["shingles"].flatten().flatten())
            row = np.repeat(np.arange(len(part)), part["shingles"].value_lengths().to_numpy())
            order = np.lexsort((at, row))
            at, row = at[order], row[order]
            steps = np.where(np.diff(row) != 0, length, np.minimum(np.diff(at), length))
            where = np.concatenate([[0], np.cumsum(steps)])
            rows, words, hashes = (np.zeros(int(where[-1]) + length + 1, t) for t in (np.int64, np.int64, np.uint64))
            rows[where], words[where], hashes[where] = row, at & 0xFFFFFFFF, shingle[order].view(np.uint64)
            news, asks = _news(part["spans"]), part["asks"].to_numpy(zero_copy_only=False)
            yield part["node"].to_numpy(), rows, words, hashes, lambda row, begin, end, news=news, asks=asks: asks[row] & news(row, begin, end)


def _full(rows: np.ndarray, words: np.ndarray, hashes: np.ndarray, news: Callable, length: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where passages with ``least`` listed shingles begin, and whether they have words that no known span has."""
    listed = hashes != 0
    sums = np.concatenate([[0], np.cumsum(listed)])
    start = np.flatnonzero(listed[: 1 - length] & (sums[length:] - sums[:-length] >= least))
    last = np.maximum.accumulate(np.where(listed, np.arange(len(listed)), 0))[start + length - 1]
    return start, news(rows[start], words[start], words[last] + SHINGLE)


def _crowded(length: int, least: int):
    """Listed shingles in passages that have ``least`` of them and words that no known span has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, rows, words, hashes, news in _laid_out(batches, length):
            start, new = _full(rows, words, hashes, news, length, least)
            edges = np.zeros(len(hashes) + 1, np.int64)
            edges[start[new]] += 1
            edges[start[new] + length] -= 1
            at = np.flatnonzero((hashes != 0) & (np.cumsum(edges)[:-1] > 0))
            yield pa.RecordBatch.from_arrays([pa.array(node[rows[at]]), pa.array(K.signed(hashes[at]))], ["node", "shingle"])

    return run


def _rests(length: int, least: int, cuts: list[tuple[int, int]]):
    """Hash of each ``least`` listed shingles around a hole; ``cuts`` are how many stand before it and its size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, rows, words, hashes, news in _laid_out(batches, length):
            sums = np.concatenate([[0], np.cumsum(hashes != 0)])
            hashed = K.RunSums(hashes)
            starts, new = _full(rows, words, hashes, news, length, least)
            # Of equal passages without news, only the one in the first document can be found by others.
            old = starts[~new]
            starts = np.concatenate([starts[new], old[np.unique(hashed(old, old + length), return_index=True)[1]]])
            for before, hole in cuts:
                start = starts[sums[starts + least + hole] - sums[starts] >= least]
                left, right, end = (start + n for n in (before, before + hole, least + hole))
                full = (sums[left] - sums[start] == before) & (sums[end] - sums[right] == least - before)
                start, left, right, end = (x[full] for x in (start, left, right, end))
                if len(start):
                    first, last = words[start], words[end - 1] + SHINGLE
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(K.signed(K.mix(hashed(start, left) + hashed(right, end, before)))),
                            pa.array(node[rows[start]]),
                            pa.array(first.astype(np.int32)),
                            pa.array(last.astype(np.int32)),
                            pa.array(news(rows[start], first, last)),
                        ],
                        ["rest", "node", "first", "last", "fresh"],
                    )

    return run


def _single(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """One row for each text in ``keys``, with all that ``keys`` has about it, so that the texts themselves move only once."""
    return texts.join(keys, ["text_key", "node"]).dropDuplicates(["text_key", "node"])


def _hidden_repeats(texts: DataFrame, first: DataFrame, windows: DataFrame, spans: DataFrame, length: int, least: int) -> DataFrame:
    """Spans of passages that stand, whole or with one edit, in an earlier document and that ``spans`` lacks."""
    known = lambda spans: spans.groupBy("node").agg(F.collect_set(F.struct("first", "last")).alias("spans"))  # bounded by the text's own windows
    # Only windows of which a later document has unexplained words can lead to more.
    later = windows.where("node > hub.node").groupBy("node").agg(F.collect_list(F.struct("at", "size", "smallest")).alias("windows"))
    unsettled = later.join(known(spans), "node", "left").mapInArrow(_unsettled(length), "smallest long").distinct()
    windows = windows.join(staged(unsettled, "passage-unsettled"), "smallest", "left_semi")
    shared = windows.groupBy("node").agg(F.collect_set("at").alias("windows"), F.collect_set(F.when(F.col("node") > F.col("hub.node"), F.col("at"))).alias("later"))
    number = F.xxhash64("text").bitwiseAND(F.lit(0xFFFFFF)).alias("number")
    texts = _single(texts, first.join(shared, "node").join(known(spans), "node", "left")).select("node", "text", number, "windows", "later", "spans")
    around = texts.mapInArrow(_surroundings(length), "node long, at long, shingle long, open boolean")
    with passing(around, "passage-surroundings") as around:
        # Only passages whose shingles all but a few stand in earlier documents can repeat.
        firsts = around.groupBy("shingle").agg(F.min("node").alias("_first"), F.max(F.when(F.col("open"), F.col("node"))).alias("_last"))
        firsts = staged(firsts.where("_first < _last").drop("_last"), "passage-earlier")
        seen = (F.col("open") & (F.col("node") > F.col("_first"))).alias("seen")
        shingles = staged(around.join(firsts, "shingle").select("node", "at", "shingle", seen), "passage-shingles")
    listed = lambda rows: rows.groupBy("node").agg(F.collect_list(F.struct("at", "shingle")).alias("shingles"))  # bounded by the text
    seen = staged(listed(shingles.where("seen")), "passage-seen")
    holes = range(SHINGLE - 1, length - least + 1)
    # Most repeats go on for long on both sides of an edit. Only what is left is looked up around every hole.
    common = _looked_up(shingles, seen, listed, known(spans), length, least, [(least, 0), *((least // 2, hole) for hole in holes)])
    others = _looked_up(shingles, seen, listed, known(spans.unionByName(common)), length, least, [(before, hole) for hole in holes for before in range(1, least)])
    return _joined(common.unionByName(others))


def _joined(spans: DataFrame) -> DataFrame:
    """Spans of the same two documents that overlap or touch, as one."""
    order = Window.partitionBy("node", "hub").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > reached, F.lit(True)).cast("int")
    run = spans.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(order))
    return run.groupBy("node", "hub", "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run")


def _looked_up(shingles, seen, listed, known, length: int, least: int, cuts: list[tuple[int, int]]) -> DataFrame:
    """Spans of fresh passages of which an earlier document has all but a hole, for the holes in ``cuts``."""
    crowded = seen.withColumn("asks", F.lit(True)).join(known, "node", "left").mapInArrow(_crowded(length, least), "node long, shingle long")
    wanted = staged(crowded.distinct(), "passage-wanted")
    asking = wanted.select("node", F.lit(True).alias("asks")).distinct()
    texts = listed(shingles.join(wanted, "shingle", "left_semi")).join(known, "node", "left").join(asking, "node", "left").fillna(False, ["asks"])
    # Near copies come side by side, where their equal passages are hashed once.
    alike = F.array_min("shingles.shingle")
    texts = texts.repartition(alike).sortWithinPartitions(alike)
    rests = staged(
        texts.mapInArrow(_rests(length, least, cuts), "rest long, node long, first int, last int, fresh boolean"), "passage-rests"
    )
    firsts = rests.groupBy("rest").agg(F.min("node").alias("hub"), F.max(F.when(F.col("fresh"), F.col("node"))).alias("_last")).where("hub < _last")
    found = rests.where("fresh").join(firsts.select("rest", "hub"), "rest").where("node > hub").select("node", "hub", "first", "last").distinct()
    return staged(_joined(found), "passage-looked-up")


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle hashes of each wanted stretch."""
    for batch in batches:
        for first, hashes, bounds in _shingles(batch["text"]):
            n = len(bounds) - 1
            low, high = (batch[c].slice(first, n).to_numpy() for c in ("low", "high"))
            parts = [hashes[b + lo : min(b + hi + 1, end - SHINGLE + 1)] for b, end, lo, hi in zip(bounds, bounds[1:], low, high, strict=False)]
            ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[c].slice(first, n) for c in ("node", "low", "asks", "answers")),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(K.signed(np.concatenate(parts)))),
                ],
                ["node", "low", "asks", "answers", "hashes"],
            )


def _repeated(length: int, least: int):
    """Words of a stretch that lie in passages which share ``least`` shingles with the other one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for mine, other in zip(batch["mine"], batch["other"], strict=True):
                shared = np.isin(mine.values.to_numpy(), other.values.to_numpy())
                sums = np.concatenate([[0], np.cumsum(shared)])
                starts = np.flatnonzero(sums[length:] - sums[:-length] >= least) if len(shared) >= length else np.zeros(0, int)
                # From the first to the last shared shingle of each such passage, joined where they overlap.
                where = np.flatnonzero(shared)
                begins = where[np.searchsorted(where, starts)]
                ends = where[np.searchsorted(where, starts + length) - 1] + SHINGLE
                fresh = np.flatnonzero(np.concatenate([[True], begins[1:] > ends[:-1]])[: len(starts)])
                found.append([(int(begins[a]), int(ends[b - 1])) for a, b in zip(fresh, np.append(fresh[1:], len(starts)), strict=False)])
            spans = pa.array([[{"first": a, "last": b} for a, b in x] for x in found], pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch["node"], batch["hub"], batch["low"], spans], ["node", "hub", "low", "spans"])

    return run


def repeated_passages(documents: DataFrame, words: int = 50, percent: int = 75) -> DataFrame:
    """Passages of each document that nearly repeat in a document with a smaller id.

    Needs ``doc_id`` (integer) and ``text``. A passage has at least ``words``
    words and shares ``percent`` % of the shingles. Repeats that are exact or have
    one edit a passage are never missed; at 50 words and 75 % no more edits fit.
    Returns one row per document row: ``doc_id``, ``n_words``, ``n_repeated``
    (words in repeated passages), ``passages`` (``first`` word, word after the
    ``last``, counted from 0, and the other document) and ``kept`` (nothing repeats).

    NULL, empty and short texts repeat nothing. Copies of a text, in rows of
    one id or several, repeat the first as a whole; rows without an id come after all ids.
    """
    length = words - SHINGLE + 1
    # Of two passages of equal length, this many shared shingles make the similarity. The longest run of them is between two edits.
    least = -(-2 * length * percent // (100 + percent))
    run = -(-least // ((length - least) // (SHINGLE - 1) + 1))
    counted = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    node = F.coalesce(F.col("doc_id").cast("long"), F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 61)))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), node.alias("node"), "text", F.md5("text").alias("text_key"))
    slim = staged(texts.select("doc_id", "node", "text_key", counted.alias("n_words")), "passage-texts")
    first = staged(slim.where(F.col("n_words") >= words).groupBy("text_key").agg(F.min("node").alias("node")), "passage-firsts")
    # Copies are looked up once, under their smallest id.
    windows = _single(texts, first).select("node", "text").mapInArrow(_windows(run), "node long, smallest long, at int, size int")
    # Most smallest hashes belong to one document: one shuffle finds the others, and only those are stored.
    same = Window.partitionBy("smallest")
    windows = windows.withColumns({"hub": F.min(F.struct("node", "at")).over(same), "_last": F.max("node").over(same)})
    windows = staged(windows.where("hub.node < _last").drop("_last"), "passage-windows")
    # Passages around a window reach this far.
    low = lambda at: F.greatest(F.min(at) - (length - 1), F.lit(0))
    high = lambda at: F.max(at) + (length - 1)
    pairs = (
        windows.where("node > hub.node")
        .groupBy("node", F.col("hub.node").alias("hub"))
        .agg(low("at").alias("low"), high("at").alias("high"), low("hub.at").alias("hub_low"), high("hub.at").alias("hub_high"))
    )
    pairs = staged(pairs, "passage-pairs")
    wanted = pairs.select("node", "low", "high", F.lit(True).alias("asks")).unionByName(
        pairs.select(F.col("hub").alias("node"), F.col("hub_low").alias("low"), F.col("hub_high").alias("high"), F.lit(False).alias("asks"))
    )
    # One stretch for each document covers what all its partners need.
    wanted = wanted.groupBy("node").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.bool_or("asks").alias("asks"), F.bool_or(~F.col("asks")).alias("answers"))
    stretches = _single(texts, first.join(wanted, "node")).select("node", "text", "low", "high", "asks", "answers")
    part = lambda low, high: F.slice("hashes", F.col(low) - F.col("start") + 1, F.col(high) - F.col(low) + 1)
    with passing(stretches.mapInArrow(_stretches, "node long, low int, asks boolean, answers boolean, hashes array<long>"), "passage-stretches") as stretches:
        side = lambda role, name: stretches.where(role).select(F.col("node").alias(name), F.col("low").alias("start"), "hashes")
        hub_side = pairs.join(side("answers", "hub"), "hub").select("node", "hub", "low", "high", part("hub_low", "hub_high").alias("other"))
        both = hub_side.join(side("asks", "node"), "node").select("node", "hub", "low", part("low", "high").alias("mine"), "other")
        found = both.mapInArrow(_repeated(length, least), "node long, hub long, low int, spans array<struct<first:int,last:int>>")
        spans = staged(
            found.select("node", "hub", "low", F.inline("spans")).select("node", "hub", (F.col("low") + F.col("first")).alias("first"), (F.col("low") + F.col("last")).alias("last")),
            "passage-spans",
        )
    spans = staged(spans.unionByName(_hidden_repeats(texts, first, windows, spans, length, least)), "passage-all-spans")
    # A part of a longer passage says nothing new: the longer one's document has it too.
    longest = Window.partitionBy("node").orderBy("first", F.desc("last")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = spans.groupBy("node", "first", "last").agg(F.collect_set("hub").alias("hubs")).withColumn("_reached", F.max("last").over(longest))
    spans = ranges.where("_reached IS NULL OR last > _reached").select("node", "first", "last", F.explode("hubs").alias("hub"))
    ordered = F.array_sort(F.collect_list(F.struct("first", "last", F.when(F.col("hub") < (1 << 62), F.col("hub")).alias("other_doc"))))
    per_node = spans.groupBy("node").agg(ordered.alias("passages"))  # bounded by the text's own windows
    step = lambda state, s: F.struct(
        F.greatest(state["end"], s["last"]).alias("end"), (state["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(s["first"], state["end"]))).alias("n")
    )
    per_node = per_node.withColumn("covered", F.aggregate("passages", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), step)["n"])
    firsts = first.withColumnRenamed("node", "_first").join(per_node, F.col("_first") == per_node["node"], "left").drop("node")
    copy = F.coalesce(F.col("node") != F.col("_first"), F.lit(False))
    whole = F.array(F.struct(F.lit(0).alias("first"), F.col("n_words").cast("int").alias("last"), F.when(F.col("_first") < (1 << 62), F.col("_first")).alias("other_doc")))
    repeated = F.when(copy, F.col("n_words")).otherwise(F.coalesce("covered", F.lit(0))).cast("long")
    return slim.join(firsts, "text_key", "left").select(
        "doc_id", "n_words", repeated.alias("n_repeated"), F.when(copy, whole).otherwise(F.coalesce("passages", F.array().cast("array<struct<first:int,last:int,other_doc:long>>"))).alias("passages"), (repeated == 0).alias("kept")
    )
