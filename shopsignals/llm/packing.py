"""Documents packed into training sequences of several lengths.

Each document is tokenized and closed with an end token. What fills whole
windows of the longest context goes there; the rest is routed to the shortest
context that holds it. Contexts are packed from the longest to the shortest:
the longest piece left opens a window, and the longest pieces that fit fill it,
from shorter contexts too. Only where nothing fits is a piece cut. Every window
ends up full, save the last of a block.

Blocks of about ``BLOCK_BYTES`` of text are packed on their own, in the task
that reads them. So nothing is shuffled, memory is bounded by a block (or one
longer document), and a lost task is simply run again. A block's sequences are
dealt into step groups of about equal token counts and attention cost.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.llm import kernels as K
from shopsignals.llm.tokens import token_ids

BLOCK_BYTES = 1 << 24
CONTEXTS = (2048, 1024, 512)


class _Pieces:
    """Pieces of documents by length: what is left to pack."""

    def __init__(self) -> None:
        self._lengths: list[int] = []
        self._of: dict[int, list[tuple[int, int]]] = {}

    def put(self, length: int, document: int, start: int) -> None:
        if length not in self._of:
            self._of[length] = []
            insort(self._lengths, length)
        self._of[length].append((document, start))

    def longest(self, most: int) -> int:
        """Length of the longest piece that is no longer than ``most``; 0 if none is."""
        k = bisect_right(self._lengths, most)
        return self._lengths[k - 1] if k else 0

    def take(self, length: int) -> tuple[int, int]:
        piece = self._of[length].pop()
        if not self._of[length]:
            del self._of[length]
            self._lengths.remove(length)
        return piece


def pack(lengths: list[int], contexts: tuple[int, ...] = CONTEXTS) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Sequences of ``(context, [(document, start, length), ...])`` for documents of these lengths.

    Contexts are given from the longest to the shortest. Every sequence is as
    long as its context, but for the last one if tokens are left over.
    """
    window, sequences, left = contexts[0], [], _Pieces()
    for document, length in enumerate(lengths):
        whole = length - length % window
        sequences += [(window, [(document, start, window)]) for start in range(0, whole, window)]
        if length > whole:
            left.put(length - whole, document, whole)
    for context, shorter in zip(contexts, (*contexts[1:], 0), strict=True):
        while (length := left.longest(context)) > shorter:
            held, gap = [(*left.take(length), length)], context - length
            while gap:
                if length := left.longest(gap):
                    held.append((*left.take(length), length))
                elif length := left.longest(context):
                    document, start = left.take(length)
                    left.put(length - gap, document, start + gap)
                    held.append((document, start, gap))
                else:
                    break
                gap -= held[-1][2]
            sequences.append((context, held))
    return sequences


def step_groups(sequences: list[tuple[int, list[tuple[int, int, int]]]], tokens: int) -> list[int]:
    """A group for each sequence: about ``tokens`` each, alike in cost.

    Attention costs the square of a piece's length. Per context, sequences are
    dealt out in order of cost, forth and back.
    """
    groups = max(1, round(sum(context for context, _ in sequences) / tokens))
    cost = [(context, sum(size * size for *_, size in held)) for context, held in sequences]
    found = [0] * len(sequences)
    for turn, k in enumerate(sorted(range(len(sequences)), key=lambda k: cost[k], reverse=True)):
        there, place = divmod(turn, groups)
        found[k] = groups - 1 - place if there % 2 else place
    return found


_SCHEMA = (
    "row long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, context int, step_group long, ids array<int>"
)


def _packed(tokenizer: str, end_id: int, contexts: tuple[int, ...], step_tokens: int, with_ids: bool):
    def block(rows: pa.Array, data: np.ndarray, offsets: np.ndarray, first: int) -> pa.RecordBatch:
        ids, bounds = token_ids(tokenizer, data, offsets)
        ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
        bounds = bounds + np.arange(len(bounds))
        lengths = np.diff(bounds)
        sequences = pack(lengths.tolist(), contexts)
        groups = step_groups(sequences, step_tokens)
        out = []
        for number, ((context, held), group) in enumerate(zip(sequences, groups, strict=True)):
            offset = 0
            for document, start, length in held:
                out.append((document, start, length, first + number, offset, context, first + group))
                offset += length
        document, start, length, sequence, offset, context, group = np.array(out, np.int64).reshape(-1, 7).T
        begins = bounds[document] + start
        cuts = [ids[a:b] for a, b in zip(begins, begins + length, strict=True)]
        own = pa.array(cuts if with_ids else [None] * len(cuts), pa.list_(pa.int32()))
        checks = pa.array([zlib.crc32(cut) for cut in cuts], pa.int64())
        columns = [rows.take(pa.array(document)), start, length, checks, lengths[document], sequence, offset, context.astype(np.int32), group, own]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in _SCHEMA.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, data, offsets in K.text_blocks(batch["text"], BLOCK_BYTES):
                packed = block(batch["row"][first : first + len(offsets) - 1], data, offsets, number)
                number += packed.num_rows
                yield packed

    return run


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int = 1,
    contexts: tuple[int, ...] = CONTEXTS,
    step_tokens: int = 1 << 18,
    with_ids: bool = True,
) -> DataFrame:
    """The pieces of all documents and their places in training sequences.

    Needs ``doc_id`` and ``text``; ``tokenizer`` is the path of a tokenizer file
    that every executor has. Returns for each piece ``doc_id``, ``start`` and
    ``length`` (tokens), ``ids_crc32`` (over little-endian 32-bit ids),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, ``context`` (the
    window the sequence fills), ``step_group`` and, unless left out, ``ids``.

    A NULL or empty text is a document of the end token alone. Rows that repeat
    an id are documents of their own; an empty table gives no pieces.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("row"), "text")
    packed = rows.mapInArrow(_packed(tokenizer, end_id, contexts, step_tokens, with_ids), _SCHEMA)
    return (packed if with_ids else packed.drop("ids")).withColumnRenamed("row", "doc_id")
