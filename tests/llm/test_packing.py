"""Packed sequences against tokenizing each whole text."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from shopsignals.llm.packing import pack, pack_documents, step_groups

SCHEMA = "doc_id long, text string, sequence_id string"
#: Made-up texts with odd spacing, scripts and marks.
ODD = [
    None, "", " ", "\n\n", "a", "A  b\t c\r\nd", "Don't stop. He'll go!\nNow", "É é é ß ẞ ΣΑΣ ΣΑΣ.", "x  y   z　 w",
    "日本語 のテキスト。 漢字", "😀 👩‍👩‍👧 ok", "a▁b ▁ c", "<|endoftext|> and <s> </s>", "1234 5.6,7 -- ... ?!", "\x00 \x1c a \x85 b", "Привет, мир! שלום",
]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_documents():
    pick = random.Random(5)
    words = ["the", "Of", "strange", "tion", "ning.", "Ünder", "a,b", "naïve", "end;", "\n", "\n\n", " "]
    rows = [(k, text, "x") for k, text in enumerate(ODD)]
    for size in [3, 40, 300, 1500, 1500, 2500, 9000, *(pick.randrange(1, 900) for _ in range(60))]:
        rows.append((len(rows), " ".join(pick.choices(words, k=size)), None))
    return [*rows, rows[-1], (None, "no id", "y")]


def test_every_token_lies_in_one_piece(spark):
    path = tokenizer_file("word_bpe_49k.json")
    rows = made_up_documents()
    whole = Tokenizer.from_file(path)
    expected = sorted((d if d is not None else -1, *whole.encode(t or "", add_special_tokens=False).ids, 1) for d, t, _ in rows)
    found = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(2), path).collect()

    documents = defaultdict(list)
    for r in found:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        documents[r.doc_id].append(r)
    joined = []
    for d, pieces in documents.items():
        pieces.sort(key=lambda r: (r.start, r.sequence_id))
        if d == rows[-2][0]:  # the repeated row: two documents of one id
            pieces = pieces[::2]
            joined.append((d, *(k for r in pieces for k in r.ids)))
        assert sum(r.length for r in pieces) == pieces[0].doc_tokens
        joined.append((-1 if d is None else d, *(k for r in pieces for k in r.ids)))
    assert sorted(joined) == expected

    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length, r.context))
    short = 0
    for held in sequences.values():
        held.sort()
        assert [offset for offset, *_ in held] == [sum(n for _, n, _ in held[:k]) for k in range(len(held))]
        total = sum(n for _, n, _ in held)
        assert total <= held[0][2]
        short += total < held[0][2]
    assert short <= 2  # one of each partition


def test_windows_are_full_and_documents_mostly_whole():
    pick = random.Random(6)
    lengths = [min(20_000, int(pick.lognormvariate(6, 1.2)) + 1) for _ in range(4000)]
    sequences = pack(lengths)
    pieces = sorted(piece for _, held in sequences for piece in held)
    covered = defaultdict(int)
    for document, start, length in pieces:
        assert covered[document] == start
        covered[document] += length
    assert [covered[k] for k in range(len(lengths))] == lengths
    assert sum(sum(n for *_, n in held) < context for context, held in sequences) <= 1
    needed = sum(-(-n // 2048) for n in lengths)
    assert len(pieces) < 1.1 * needed  # few are cut
    assert {context for context, _ in sequences} == {2048, 1024, 512}


def test_only_lengths_that_leave_gaps():
    for lengths in ([1200] * 500, [2047] * 50, [1025, 1500, 2000] * 40, [1], []):
        sequences = pack(lengths)
        assert sum(n for _, held in sequences for *_, n in held) == sum(lengths)
        assert sum(sum(n for *_, n in held) < context for context, held in sequences) <= 1


def test_step_groups_cost_about_the_same():
    pick = random.Random(7)
    sequences = pack([pick.randrange(1, 6000) for _ in range(3000)])
    tokens, cost = defaultdict(int), defaultdict(int)
    for (context, held), group in zip(sequences, step_groups(sequences, 1 << 18), strict=True):
        tokens[group] += context
        cost[group] += sum(n * n for *_, n in held)
    assert max(tokens.values()) <= 1.05 * min(tokens.values())
    assert max(cost.values()) <= 1.05 * min(cost.values())


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), tokenizer_file("word_bpe_49k.json")).count() == 0
