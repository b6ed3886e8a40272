"""Aligned tokens against encoding each whole text and comparing all token pairs."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from test_packing import SCHEMA, made_up_documents, tokenizer_file
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shopsignals.llm import alignment
from shopsignals.llm.alignment import align_tokens, byte_level_values, token_map
from shopsignals.llm.storage import staged

BYTE, PIECE = "byte_bpe_50k.json", "piece_bpe_32k.model"


def spans(tokens):
    """(id, start, end) of tokens given as (id, bytes)."""
    out, at = [], 0
    for k, text in tokens:
        out.append((k, at, at + len(text)))
        at += len(text)
    return out


def expected(rows):
    a_model, b_model = Tokenizer.from_file(tokenizer_file(BYTE)), SentencePieceProcessor(model_file=tokenizer_file(PIECE))
    a_model.encode_special_tokens = True
    value = byte_level_values()
    aligned, holders = [], Counter()
    for _, text, _ in rows:
        a = [(k, bytes(value[c] for c in a_model.id_to_token(k))) for k in a_model.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = []
        for k in b_model.encode(text or ""):
            piece = b_model.id_to_piece(k)
            b.append((k, bytes([int(piece[3:5], 16)]) if b_model.is_byte(k) else piece.replace("▁", " ").encode()))
        if not text or not b"".join(t for _, t in a) == (" " + text).encode() == b"".join(t for _, t in b):
            a = b = []
        a, b = spans(a), spans(b)
        links = [(p, q) for p, s, e in a for q, t, f in b if s < f and t < e] if len(a) < 2000 else None
        if links is None:
            links, first = [], 0
            for p, s, e in a:
                while b[first][2] <= s:
                    first += 1
                k = first
                while k < len(b) and b[k][1] < e:
                    links.append((p, b[k][0]))
                    k += 1
        holders.update(set(links))
        groups = defaultdict(lambda: ([], []))
        common = sorted({e for *_, e in a} & {e for *_, e in b})
        ends = iter(common)
        for side, tokens in enumerate((a, b)):
            ends = iter(common)
            end = next(ends, None)
            for k, _, e in tokens:
                groups[end][side].append(str(k))
                if e == end:
                    end = next(ends, None)
        shown = ";".join(f"{','.join(groups[e][0])}|{','.join(groups[e][1])}" for e in common)
        aligned.append((len(a), len(b), len(common), links, hashlib.sha256(shown.encode()).hexdigest() if a else ""))
    most = Counter()
    for (p, _), n in holders.items():
        most[p] = max(most[p], n)
    result = [
        (d, a, b, g, len(links), sum(holders[x] == most[x[0]] for x in links), sum(holders[x] for x in links), sha)
        for (d, *_), (a, b, g, links, sha) in zip(rows, aligned, strict=True)
    ]
    return result, {(*x, n, n == most[x[0]]) for x, n in holders.items()}


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


def test_equals_all_pairs(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    result, links = expected(rows)
    found = align_tokens(frame, tokenizer_file(BYTE), tokenizer_file(PIECE)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(result, key=repr)
    assert sum(r.n_a > 0 for r in found) > 70
    assert {tuple(r) for r in token_map(frame, tokenizer_file(BYTE), tokenizer_file(PIECE)).collect()} == links


def test_blocks_are_read_a_few_at_a_time(spark, rows, tmp_path, monkeypatch):
    kept = []
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 1 << 12)
    monkeypatch.setitem(alignment._FEW_ROWS, "parquet.block.size", 1 << 16)
    monkeypatch.setattr(alignment, "staged", lambda *a, **b: kept.append(staged(*a, **b)) or kept[-1])
    frame = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    found = align_tokens(frame, tokenizer_file(BYTE), tokenizer_file(PIECE))
    assert "collect_list" not in found._jdf.queryExecution().toString()
    (file,) = (f for f in kept[0].inputFiles() if pq.ParquetFile(f.removeprefix("file://")).metadata.num_rows)
    blocks = pq.ParquetFile(file.removeprefix("file://")).metadata
    assert blocks.num_row_groups > 2 and blocks.num_rows < 100
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected(rows)[0], key=repr)


def test_bytes_of_the_byte_level_alphabet():
    assert set(byte_level_values()) == set(ByteLevel.alphabet())


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], SCHEMA), tokenizer_file(BYTE), tokenizer_file(PIECE)).count() == 0
