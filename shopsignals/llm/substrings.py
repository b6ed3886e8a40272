"""Remove byte strings that an earlier document already holds.

A suffix array would put equal strings next to each other by sorting every
suffix of the corpus. Only the first ``length`` bytes matter here, so the
sort goes no deeper, and a difference cover keeps most suffixes out of it:

1. Positions in a difference cover modulo 21 are sampled: five of 21, such that
   any two suffixes reach a sampled position in both after the same number of
   bytes, at most 20. The samples are named by their first ``length - 20``
   bytes and sorted by name; names that occur in one text only drop out.
2. The remaining suffixes are those that reach a sample with a repeated name.
   They are named by their first ``length`` bytes and sorted. Next to each other,
   equal ones tell which is first.

Names are 64-bit hashes that any task can compute, so ranks need not be dealt
out between the steps. Copies of a whole text are set aside first: they are
repeated from end to end and add no new strings.
Texts are worked on in blocks of ascending ids: a smaller block means a smaller
id, and each block sends every name once, however often it holds it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.llm import kernels as K
from shopsignals.llm.storage import staged

PERIOD, COVER = 21, (0, 1, 4, 14, 16)
#: Text in a block, and names that are sorted together (both on average).
BLOCK_TEXT, SORTED_NAMES = 8 << 20, 1 << 20
_ANSWER = "block int, kind int, bucket int, names binary"
#: Kinds of names that a block gets back: repeated samples, suffixes of earlier blocks, and its own copies of earlier texts.
SAMPLES, SUFFIXES, COPIES = range(3)


def sampled_positions(offsets: np.ndarray, length: int) -> np.ndarray:
    """Positions in the difference cover, counted from the start of each row, with ``length`` bytes to go."""
    starts, room = offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0)
    found = []
    for first in COVER:
        counts = np.maximum((room - first + PERIOD - 1) // PERIOD, 0)
        before = np.cumsum(counts) - counts
        found.append(np.repeat(starts + first - before * PERIOD, counts) + np.arange(counts.sum()) * PERIOD)
    return np.concatenate(found)


class _Names:
    """Splits 64-bit names into a bucket (top bits) and the rest, and packs the rest by bucket."""

    def __init__(self, bits: int, kept: type):
        self.bits, self.kept = np.uint64(bits), kept
        self.down = np.uint64(64 - bits - 8 * np.dtype(kept).itemsize) if kept is np.uint32 else np.uint64(0)

    def buckets(self, names: np.ndarray) -> np.ndarray:
        return (names >> np.uint64(64 - int(self.bits))).astype(np.int64) if self.bits else np.zeros(len(names), np.int64)

    def packed(self, block: int, kind: int, names: np.ndarray) -> pa.Table:
        """One row for each bucket of the sorted ``names``."""
        buckets = self.buckets(names)
        cuts = np.flatnonzero(np.diff(buckets, prepend=-1))
        rest = (names >> self.down).astype(self.kept)
        parts = [rest[a:b].tobytes() for a, b in zip(cuts, np.append(cuts[1:], len(names)), strict=False)]
        same = lambda value: pa.array(np.full(len(cuts), value, np.int32))
        return pa.table([same(block), same(kind), pa.array(buckets[cuts].astype(np.int32)), pa.array(parts, pa.binary())], ["block", "kind", "bucket", "names"])

    def unpacked(self, answers: pa.Table) -> np.ndarray:
        """The names as they compare after packing, sorted."""
        parts = [self.whole(b, np.frombuffer(x, self.kept)) for b, x in zip(answers["bucket"].to_pylist(), answers["names"].to_pylist(), strict=True)]
        return np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)

    def marked(self, names: np.ndarray, answers: pa.Table) -> np.ndarray:
        """Which of the sorted ``names``, all of those that were sent, have their bit set in the answers."""
        buckets, found = self.buckets(names), np.zeros(len(names), bool)
        for bucket, bits in zip(answers["bucket"].to_pylist(), answers["names"].to_pylist(), strict=True):
            start, end = np.searchsorted(buckets, (bucket, bucket + 1))
            found[start:end] = np.unpackbits(np.frombuffer(bits, np.uint8), count=end - start)
        return found

    def whole(self, bucket: int, rest: np.ndarray) -> np.ndarray:
        return rest.astype(np.uint64) if self.kept is np.uint64 else np.uint64(bucket << 32) | rest.astype(np.uint64)

    def comparable(self, names: np.ndarray) -> np.ndarray:
        return names >> self.down


def _member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _of_kind(answers: pa.Table, kind: int) -> pa.Table:
    return answers.filter(pa.array(answers["kind"].to_numpy() == kind, pa.bool_()))


def _is_copy(texts: pa.Table, answers: pa.Table) -> np.ndarray:
    """Which rows of a block are copies of an earlier text."""
    parts = [np.frombuffer(x, np.int64) for x in _of_kind(answers, COPIES)["names"].to_pylist()]
    return _member(texts["row_key"].to_numpy(), np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.int64))


def _originals(texts: pa.Table, answers: pa.Table) -> pa.Array:
    """The texts of a block without copies."""
    return texts["text"].combine_chunks().filter(pa.array(~_is_copy(texts, answers)))


def _packed_copies(rows: pa.Table) -> pa.Table:
    one = lambda value: pa.array([value], pa.int32())
    names = pa.array([rows["row_key"].to_numpy().tobytes()], pa.binary())
    return pa.table([one(rows["block"][0].as_py()), one(COPIES), one(0), names], ["block", "kind", "bucket", "names"])


def _sample_names(length: int, codec: _Names):
    """Each sample name of a block, twice if several of its texts hold it."""

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.uint64)]
        for _, data, offsets in K.text_blocks(_originals(texts, answers)):
            at = sampled_positions(offsets, length - PERIOD + 1)
            rows, names = K.row_of(offsets, at), K.RangeHasher(data)(at, at + length - PERIOD + 1)
            order = np.lexsort((rows, names))
            rows, names = rows[order], names[order]
            found.append(names[(np.diff(names, prepend=0) != 0) | (np.diff(rows, prepend=-1) != 0)])
        names = np.sort(np.concatenate(found))
        third = np.concatenate([[False, False], names[2:] == names[:-2]])[: len(names)]
        return codec.packed(texts["block"][0].as_py(), SAMPLES, names[~third])

    return run


def _repeated_names(codec: _Names):
    """Back to each block: those of its names that several texts hold."""

    def run(asked: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, codec.kept) for x in asked["names"].to_pylist()]
        values, counts = np.unique(np.concatenate(parts), return_counts=True)
        shared = values[counts > 1]
        return _answered(asked, [np.unique(p[_member(p, shared)]) for p in parts])

    return run


def _later_names(asked: pa.Table) -> pa.Table:
    """Back to each block: one bit for each of its names, set if a smaller block holds it."""
    parts = [np.frombuffer(x, np.uint64) for x in asked["names"].to_pylist()]
    values, blocks = np.concatenate(parts), np.repeat(asked["block"].to_numpy(), list(map(len, parts)))
    order = np.lexsort((blocks, values))
    again = np.zeros(len(values), bool)
    again[order[1:]] = values[order[1:]] == values[order[:-1]]
    cuts = np.cumsum([0, *map(len, parts)])
    return _answered(asked, [np.packbits(again[a:b]) if again[a:b].any() else again[:0] for a, b in zip(cuts[:-1], cuts[1:], strict=True)])


def _answered(asked: pa.Table, parts: list[np.ndarray]) -> pa.Table:
    answers = asked.set_column(asked.column_names.index("names"), "names", pa.array([p.tobytes() for p in parts], pa.binary()))
    return answers.filter(pa.array([len(p) > 0 for p in parts])).select(["block", "kind", "bucket", "names"])


def _suffixes(data: np.ndarray, offsets: np.ndarray, length: int, codec: _Names, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and names of the suffixes that reach a sample with a repeated name."""
    hasher, short = K.RangeHasher(data), length - PERIOD + 1
    at = sampled_positions(offsets, short)
    at = at[_member(codec.comparable(hasher(at, at + short)), shared)]
    # A suffix counts from the earliest start that reaches the sample to the sample itself, if its row has the length.
    first = np.maximum(at - PERIOD + 1, offsets[K.row_of(offsets, at)])
    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    near = _between(first, at + 1, len(data))
    found = np.flatnonzero(near & _between(offsets[:-1], ends, len(data)))
    return found, hasher(found, found + length)


def _between(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in one of the ranges."""
    return np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1))[:n] > 0


def _suffix_names(length: int, codec: _Names, wide: _Names):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        shared = codec.unpacked(_of_kind(answers, SAMPLES))
        found = [_suffixes(data, offsets, length, codec, shared)[1] for _, data, offsets in K.text_blocks(_originals(texts, answers))]
        return wide.packed(texts["block"][0].as_py(), SUFFIXES, np.unique(np.concatenate([np.zeros(0, np.uint64), *found])))

    return run


def _removed(length: int, codec: _Names, wide: _Names):
    """What each document loses."""

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        texts = texts.sort_by("node")
        copy = _is_copy(texts, answers)
        shared = codec.unpacked(_of_kind(answers, SAMPLES))
        nodes, column, parts, names, rows = texts["node"].to_numpy(), texts["text"].combine_chunks(), [], [], []
        for first, data, offsets in K.text_blocks(column):
            at, named = _suffixes(data, offsets, length, codec, shared)
            original = ~copy[first + K.row_of(offsets, at)]
            at, named = at[original], named[original]
            parts.append(at)
            names.append(named)
            rows.append(first + K.row_of(offsets, at))
        names, rows = np.concatenate([np.zeros(0, np.uint64), *names]), np.concatenate([np.zeros(0, np.int64), *rows])
        # Rows ascend by id, so the first of equal names belongs to the smallest.
        order = np.argsort(names, kind="stable")
        starts = np.concatenate([[True], np.diff(names[order]) != 0])[: len(order)]
        smallest = nodes[rows[order]][np.maximum.accumulate(np.where(starts, np.arange(len(order)), 0))]
        earlier = wide.marked(names[order][starts], _of_kind(answers, SUFFIXES))
        gone = np.zeros(len(names), bool)
        gone[order] = (nodes[rows[order]] > smallest) | earlier[np.cumsum(starts) - 1]
        sizes, spans, digests, done = [], [], [], 0
        for at, (first, data, offsets) in zip(parts, K.text_blocks(column), strict=True):
            starts = at[gone[done : done + len(at)]]
            done += len(at)
            lost = _between(starts, starts + length, len(data))
            for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True), first):
                if copy[row] and b - a >= length:
                    lost[a:b] = True
                own = lost[a:b]
                sizes.append(int(own.sum()))
                spans.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
                digests.append(hashlib.sha256(data[a:b][~own].tobytes()).hexdigest())
        lengths = pa.compute.fill_null(pa.compute.binary_length(column), 0).cast(pa.int64())
        return pa.table(
            [texts["doc_id"], lengths, pa.array(sizes, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests, pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )

    return run


def _bits(names: float) -> int:
    """Buckets for so many names, as a number of bits."""
    return min(30, max(0, int(np.ceil(np.log2(max(1.0, names / SORTED_NAMES))))))


def repeated_substrings(documents: DataFrame, length: int = 50) -> DataFrame:
    """What each document loses if strings of earlier documents are cut out.

    Needs ``doc_id`` (integer) and ``text``, taken as UTF-8 bytes. A byte goes
    if it lies in a string of ``length`` bytes that also starts in a document
    with a smaller id. Returns one row per document row: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs cut out) and
    ``kept_sha256`` (digest of what is left).

    NULL is an empty text. Rows that repeat an id don't count as earlier than
    each other. Rows without an id come after all ids, in an order of their own.
    """
    if length < 2 * PERIOD:
        raise ValueError(f"length must be at least {2 * PERIOD}")
    node = F.coalesce(F.col("doc_id").cast("long"), F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 61)))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), node.alias("node"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Ids where a new block starts: one for each BLOCK_TEXT bytes of the corpus.
    n = max(1, total // BLOCK_TEXT)
    cuts = texts.agg(F.percentile_approx("node", [k / n for k in range(1, n)], 20 * n)).first()[0] if n > 1 else None
    bounds = np.unique(np.array(cuts or [], np.int64))

    @F.pandas_udf("int")
    def block_of(nodes: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, nodes.to_numpy(), side="right").astype(np.int32))

    texts = texts.withColumn("block", block_of("node")).withColumn("row_key", F.xxhash64("node", "text"))
    codec, wide = _Names(_bits(total * len(COVER) / PERIOD), np.uint32), _Names(_bits(total / 4), np.uint64)
    slim = staged(texts.select("block", "node", "row_key", F.md5("text").alias("text_key")), "substring-texts")
    firsts = slim.groupBy("text_key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    copies = slim.join(firsts, "text_key").where("node > first").select("block", "row_key")
    copies = staged(copies.groupBy("block").applyInArrow(_packed_copies, _ANSWER), "substring-copies")

    def by_block(frame: DataFrame, answers: DataFrame):
        return frame.groupBy("block").cogroup(answers.groupBy("block"))

    plain = texts.select("block", "row_key", "text")
    samples = by_block(plain, copies).applyInArrow(_sample_names(length, codec), _ANSWER)
    shared = staged(samples.groupBy("bucket").applyInArrow(_repeated_names(codec), _ANSWER), "substring-samples").unionByName(copies)
    suffixes = by_block(plain, shared).applyInArrow(_suffix_names(length, codec, wide), _ANSWER)
    later = staged(suffixes.groupBy("bucket").applyInArrow(_later_names, _ANSWER), "substring-suffixes")
    return by_block(texts, shared.unionByName(later)).applyInArrow(
        _removed(length, codec, wide), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
