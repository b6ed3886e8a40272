"""Tokens of two tokenizers aligned by the bytes they cover.

A text is cut where tokens of both end at the same byte. To find these groups,
all tokens are sorted by start and a running maximum of their ends is kept: a
group ends where the next start reaches it. Inside a group, tokens that share
bytes are linked.

How many documents hold a link is counted over the whole corpus. Texts are
taken in blocks. A block keeps each distinct stretch of text and each distinct
link once; so few rows are shuffled, and a link that stands in every document
adds one row for each block. The counts go back to the blocks, where they are
summed for each document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.llm import kernels as K
from shopsignals.llm.storage import staged
from shopsignals.llm.tokens import Remembered, encoder, spread, stretches

BLOCK_BYTES = 1 << 21
#: Stretches that one worker remembers.
REMEMBERED = 160_000
#: A block is a row of megabytes. Spark decodes thousands of rows at a time, but never more than a row group.
_FEW_ROWS = {"parquet.block.size": 1 << 24, "parquet.page.size.row.check.min": 1}


def byte_level_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves; all other bytes are
    numbered from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


def _piece_bytes(piece: str) -> bytes:
    if len(piece) == 6 and piece.startswith("<0x"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


def groups_of(starts: list[np.ndarray], ends: list[np.ndarray]) -> list[np.ndarray]:
    """Number of the group that each token lies in, for each of the tokenizers."""
    start, end = np.concatenate(starts), np.concatenate(ends)
    order = np.lexsort((end, start))
    reached = np.maximum.accumulate(end[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(np.append(False, start[order][1:] >= reached[:-1])) if len(order) else 0
    return np.split(group, np.cumsum([len(s) for s in starts])[:-1])


def linked_tokens(start_a: np.ndarray, end_a: np.ndarray, start_b: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of tokens that share a byte. Both lists cover the same bytes without gaps."""
    first = np.searchsorted(end_b, start_a, side="right")
    count = np.searchsorted(start_b, end_a, side="left") - first
    return np.repeat(np.arange(len(start_a)), count), spread(first, count)


@lru_cache(maxsize=2)
def _aligned(byte_model: str, piece_model: str) -> Remembered:
    """For each stretch ``(tokens of A, of B, groups, links, groups as text)``; None if its bytes are not kept."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model, b_model = Tokenizer.from_file(byte_model), SentencePieceProcessor(model_file=piece_model)
    a_model.encode_special_tokens = True
    encode = encoder(a_model)
    value = byte_level_values()
    a_bytes = [b""] * a_model.get_vocab_size()
    for token, k in a_model.get_vocab().items():
        a_bytes[k] = bytes(value.get(c, 0) for c in token)
    b_bytes = [_piece_bytes(b_model.id_to_piece(k)) for k in range(b_model.get_piece_size())]
    a_size, b_size = (np.array([len(t) for t in table]) for table in (a_bytes, b_bytes))

    #: Each id with what may follow it: A's by "," or "|", then B's by "," or ";".
    shown = [f"{k}{mark}" for table, marks in ((a_bytes, ",|"), (b_bytes, ",;")) for k in range(len(table)) for mark in marks]

    def work_out(pieces: list[bytes]) -> list[tuple | None]:
        texts = [piece.decode() for piece in pieces]
        a_ids = encode(texts)
        # The model puts a space before a text. A line break keeps that space apart; both are cut off.
        b_ids = [ids[2:] for ids in b_model.encode(["\n" + text for text in texts], num_threads=1)]
        written = lambda table, ids: b"".join([table[k] for k in ids])
        if written(a_bytes, chain(*a_ids)) == b"".join(pieces) == written(b_bytes, chain(*b_ids)):
            whole = [True] * len(pieces)
        else:
            whole = [written(a_bytes, a) == piece == written(b_bytes, b) for piece, a, b in zip(pieces, a_ids, b_ids, strict=True)]
            a_ids, b_ids = ([ids if ok else [] for ids, ok in zip(x, whole, strict=True)] for x in (a_ids, b_ids))
        a, b = (np.array(list(chain(*x)), np.int64) for x in (a_ids, b_ids))
        end_a, end_b = np.cumsum(a_size[a]), np.cumsum(b_size[b])
        start_a, start_b = end_a - a_size[a], end_b - b_size[b]
        in_a, in_b = groups_of([start_a, start_b], [end_a, end_b])
        left, right = linked_tokens(start_a, end_a, start_b, end_b)
        links = (a[left] << 32 | b[right]).tobytes()

        last = lambda group: np.diff(group, append=-1) != 0
        marked = np.concatenate([2 * a + last(in_a), 2 * (b + len(a_bytes)) + last(in_b)])
        order = np.argsort(np.concatenate([2 * in_a, 2 * in_b + 1]), kind="stable")
        names = [shown[k] for k in marked[order].tolist()]
        n_a, n_b = (np.array([len(ids) for ids in x]) for x in (a_ids, b_ids))
        to_a, to_name = np.cumsum([0, *n_a]), np.cumsum([0, *(n_a + n_b)]).tolist()
        n_groups = np.diff(np.append(0, np.cumsum(last(in_a)))[to_a]).tolist()
        to_link = (8 * np.searchsorted(left, to_a)).tolist()
        return [
            (a, b, groups, links[p:q], "".join(names[r:s]).encode()) if ok else None
            for ok, a, b, groups, (p, q), (r, s) in zip(
                whole, n_a.tolist(), n_b.tolist(), n_groups, pairwise(to_link), pairwise(to_name), strict=True
            )
        ]

    return Remembered(work_out, REMEMBERED)


_TOTALS = ["n_a", "n_b", "n_groups", "n_links"]
#: ``tiles`` are a block's distinct stretches: those of each document up to its number in ``ends``, and how often it
#: has each. ``links`` are a block's distinct links, ``tile_links`` their places here for each stretch.
_BLOCK = {
    "block": "long",
    "documents": "array<struct<doc_id:long,n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string>>",
    "ends": "array<int>",
    "tiles": "array<int>",
    "times": "array<int>",
    "links": "array<long>",
    "holders": "array<int>",
    "tile_links": "array<int>",
    "tile_ends": "array<int>",
}


def _block(texts: Remembered, ids: pa.Array, data: np.ndarray, offsets: np.ndarray, number: int) -> list[pa.Array]:
    n_docs = len(ids)
    pieces, bounds = stretches(data, offsets)
    tiles = texts(pieces.dictionary)
    which = pieces.indices.to_numpy().astype(np.int64)
    document = np.repeat(np.arange(n_docs), np.diff(bounds))
    broken = np.diff(offsets) <= 1  # no text after the space
    broken[document[np.array([t is None for t in tiles], bool)[which]]] = True
    tiles = [t or (0, 0, 0, b"", b"") for t in tiles]
    sizes = np.array([(a, b, g, len(links) // 8) for a, b, g, links, _ in tiles], np.int64).reshape(-1, 4)
    codes, tile_links = np.unique(np.frombuffer(b"".join(t[3] for t in tiles), np.int64), return_inverse=True)
    tile_ends = np.cumsum(sizes[:, 3])

    totals = np.vstack([np.zeros((1, 4), np.int64), np.cumsum(sizes[which], axis=0)])
    totals = np.where(broken[:, None], 0, totals[bounds[1:]] - totals[bounds[:-1]])
    names = [t[4] for t in tiles]
    order = which.tolist()
    shown = [
        "" if bad or p == q else hashlib.sha256(b"".join([names[k] for k in order[p:q]])[:-1]).hexdigest()
        for p, q, bad in zip(bounds[:-1].tolist(), bounds[1:].tolist(), broken.tolist(), strict=True)
    ]
    own, times = np.unique((document * len(tiles) + which)[~broken[document]], return_counts=True)
    own_doc, own_tile = np.divmod(own, max(1, len(tiles)))
    count = sizes[own_tile, 3]
    held = tile_links[spread((tile_ends - sizes[:, 3])[own_tile], count)]
    holders = np.bincount(np.unique(np.repeat(own_doc, count) * len(codes) + held) % max(1, len(codes)), minlength=len(codes))

    documents = pa.StructArray.from_arrays(
        [ids, *map(pa.array, totals.T.copy()), pa.array(shown, pa.string())], ["doc_id", *_TOTALS, "groups_sha256"]
    )
    ends = np.searchsorted(own_doc, np.arange(n_docs), side="right")
    kept = (documents, *(pa.array(x.astype(np.int32)) for x in (ends, own_tile, times)), pa.array(codes))
    kept += tuple(pa.array(x.astype(np.int32)) for x in (holders, tile_links, tile_ends))
    return [pa.array([number]), *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in kept)]


def _blocks(byte_model: str, piece_model: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, number = _aligned(byte_model, piece_model), TaskContext.get().partitionId() << 32
        for batch in batches:
            spaced = pc.binary_join_element_wise(" ", batch["text"], "")
            for first, data, offsets in K.text_blocks(spaced, BLOCK_BYTES):
                columns = _block(texts, batch["doc_id"][first : first + len(offsets) - 1], data, offsets, number)
                yield pa.RecordBatch.from_arrays(columns, list(_BLOCK))
                number += 1

    return run


def _sums(blocks: pa.Table, scores: pa.Table) -> pa.Table:
    """The documents of one block, with the sums over their links."""
    block = {name: blocks[name][0].values for name in ("documents", "ends", "tiles", "times", "tile_links", "tile_ends")}
    documents = block.pop("documents").flatten()
    ends, tiles, times, tile_links, tile_ends = (x.to_numpy() for x in block.values())
    per_link = np.zeros((blocks["n"][0].as_py(), 2), np.int64)
    per_link[scores["place"].to_numpy()] = np.column_stack([scores["best"].to_numpy(), scores["count"].to_numpy()])
    up_to = lambda rows, ends: np.vstack([np.zeros((1, 2), np.int64), np.cumsum(rows, axis=0)])[np.append(0, ends)]
    per_tile = np.diff(up_to(per_link[tile_links], tile_ends), axis=0)
    sums = np.diff(up_to(per_tile[tiles] * times[:, None], ends), axis=0)
    return pa.Table.from_arrays([*documents[:5], *map(pa.array, sums.T.copy()), documents[5]], list(_RESULT))


_RESULT = dict.fromkeys(["doc_id", *_TOTALS, "n_best", "count_sum"], "long") | {"groups_sha256": "string"}


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def _aligned_blocks(documents: DataFrame, byte_model: str, piece_model: str) -> DataFrame:
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return staged(texts.mapInArrow(_blocks(byte_model, piece_model), _schema(_BLOCK)), "aligned-blocks", **_FEW_ROWS)


def _counted(blocks: DataFrame) -> DataFrame:
    """``link``, ``count`` (documents that hold it) and ``best`` (no link of its A token is in more)."""
    held = blocks.select(F.explode(F.arrays_zip("links", "holders")).alias("_of"))
    counts = held.groupBy(F.col("_of.links").alias("link")).agg(F.sum("_of.holders").alias("count"))
    counts = staged(counts.withColumn("a_id", F.shiftright("link", 32)), "aligned-counts")
    most = counts.groupBy("a_id").agg(F.max("count").alias("_most"))
    return counts.join(most, "a_id").select("link", "a_id", "count", (F.col("count") == F.col("_most")).cast("int").alias("best"))


def token_map(documents: DataFrame, byte_model: str, piece_model: str) -> DataFrame:
    """All linked token ids: ``a_id``, ``b_id``, ``documents`` that hold the link, and whether it is ``best`` for ``a_id``.

    Carries embeddings or logits of one vocabulary over to the other.
    """
    found = _counted(_aligned_blocks(documents, byte_model, piece_model))
    b_id = F.col("link").bitwiseAND(F.lit((1 << 32) - 1))
    return found.select("a_id", b_id.alias("b_id"), F.col("count").alias("documents"), (F.col("best") == 1).alias("best"))


def align_tokens(documents: DataFrame, byte_model: str, piece_model: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document.

    Needs ``doc_id`` and ``text``. ``byte_model`` (A) is a byte-level tokenizer
    file and reads each text after a space; ``piece_model`` (B) is a
    SentencePiece file that adds that space itself. Every executor has both.

    Returns ``doc_id``; the tokens ``n_a`` and ``n_b``; ``n_groups`` between
    common ends; ``n_links`` of tokens that share bytes; ``n_best`` of them
    whose id pair is in as many documents as any pair of the A id;
    ``count_sum``, these numbers of documents summed over all links; and
    ``groups_sha256`` of the ids, written ``a1,a2|b1;a3|b2,b3``.

    A text that is NULL or empty, or whose bytes a tokenizer doesn't keep, has
    no tokens: zeros and an empty string. Rows that repeat an id count as
    documents of their own; an empty table gives no rows.
    """
    blocks = _aligned_blocks(documents, byte_model, piece_model)
    places = blocks.select("block", F.posexplode("links").alias("place", "link"))
    scores = places.join(_counted(blocks), "link").select(F.col("block").alias("of_block"), "place", "best", "count")
    whole = blocks.withColumn("n", F.size("links")).drop("links", "holders")
    return whole.groupBy("block").cogroup(scores.groupBy("of_block")).applyInArrow(_sums, _schema(_RESULT))
