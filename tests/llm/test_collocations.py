"""Phrases against counting every phrase of every piece."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shopsignals.llm import collocations as module
from shopsignals.llm.collocations import collocations, score

SCHEMA = "text string, lang string, phrase string"


def expected(rows, least, top):
    f, n = Counter(), Counter()
    for text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in (1, 2, 3):
                f.update((lang, tuple(words[s : s + k])) for s in range(len(words) - k + 1))
    found = []
    for (lang, p), a in f.items():
        if len(p) < 2 or a < least:
            continue
        cuts = []
        for k in range(1, len(p)):
            l, r = f[lang, p[:k]], f[lang, p[k:]]
            cuts.append((1_000_000 * a * a // (l * r), k, l, r))
        value, _, l, r = min(cuts)
        longer = [b for (other, q), b in f.items() if other == lang and len(q) == 3 and len(p) == 2 and b >= least and p in (q[:2], q[1:])]
        if not any(100 * b >= 50 * a for b in longer):
            found.append((lang, -value, -a, " ".join(p).encode(), l, r, n[lang]))
    found.sort()
    rank, result = Counter(), []
    for lang, value, a, phrase, l, r, words in found:
        rank[lang] += 1
        if rank[lang] <= top:
            result.append((lang, rank[lang], phrase.decode(), -a, l, r, words, -value))
    return result


def made_up_documents():
    pick = random.Random(8)
    words = [f"w{k}" for k in range(30)] + ["Éa", "日本", "ha"]
    stock = "All rights Reserved by the made up company of words"
    rows = []
    for k in range(400):
        text = "".join(pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for _ in range(pick.randrange(60)))
        rows.append((text + pick.choice(["", stock, f"; {stock}!", "ha ha ha ha"]), pick.choice(["en", "de", None, "und"]), "x"))
    return [*rows, (None, "en", None), ("", "fr", None), (" . \n", "fr", None), ("only", "fr", None)]


def test_equals_counting_every_phrase(spark):
    rows = made_up_documents()
    found = collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), top=40).collect()
    assert sorted(tuple(r)[:8] for r in found) == sorted(expected(rows, 10, 40))
    passages = {r.passage for r in found if r.phrase == "made up company"}
    assert passages == {"all rights reserved by the made up company of words"}
    assert {r.passage for r in found if r.phrase == "ha ha ha"} <= {None}


def test_rare_edges_are_not_stored(spark, stored):
    tables = stored(module)
    collocations(spark.createDataFrame(made_up_documents(), SCHEMA))
    edges = [r.f for r in tables["phrases-3"].collect() if len(r.phrase.split(" ")) == 3]
    assert edges and min(edges) >= 10


def test_score_is_exact(spark):
    for a, l, r in ((10**15 - 1,) * 3, (10**14 + 1, 10**14 + 2, 3 * 10**14 + 7), (10, 11, 13), (999_999, 10**6, 999_999)):
        found = spark.range(1).select(score(F.lit(a), F.lit(l), F.lit(r))).first()[0]
        assert found == 1_000_000 * a * a // (l * r)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
