"""Budgets against plain water filling, and epochs against their token budgets."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from shopsignals.llm.mixing import WEIGHTS, budget_sources, mix_sources, source_mix

SCHEMA = "doc_id long, text string, lang string, source string, tokens string, leaf int"


def filled(children, budget):
    """Split a budget by weight; what a full child can't take goes to the others."""
    got, open_ = dict.fromkeys(children, 0.0), set(children)
    while open_ and budget > 1e-9:
        rate = budget / sum(children[c][1] for c in open_)
        full = {c for c in open_ if children[c][0] <= rate * children[c][1]}
        for c in full or open_:
            got[c] = children[c][0] if c in full else rate * children[c][1]
            budget -= got[c]
        if not full:
            break
        open_ -= full
    return got


def expected(sources, budget, epochs):
    def down(path, budget):
        rooms = defaultdict(float)
        for key, tokens in sources.items():
            if key[: len(path)] == path:
                rooms[key[len(path)]] += tokens * epochs
        weights = WEIGHTS[("domain", "lang", "source")[len(path)]]
        for name, part in filled({c: (r, weights.get(c, 1)) for c, r in rooms.items()}, budget).items():
            if len(path) == 2:
                yield (*path, name), part
            else:
                yield from down((*path, name), part)

    return dict(down((), budget))


@pytest.mark.parametrize("budget", [0, 100, 2_500, 6_000, 10**6])
def test_budgets_flow_to_siblings_first(spark, budget):
    sources = {
        ("web", "en", "a"): 700, ("web", "en", "b"): 40, ("web", None, "c"): 300, ("web", "de", None): 10,
        ("forum", "en", "d"): 5, ("forum", "fr", "e"): 900, ("archive", "xx", "f"): 1500, ("archive", "xx", "g"): 0,
    }
    frame = spark.createDataFrame([(*k, v) for k, v in sources.items()], "domain string, lang string, source string, tokens long")
    found = {(r.domain, r.lang, r.source): r.budget for r in budget_sources(frame, budget, 2, WEIGHTS).collect()}
    assert found == pytest.approx(expected(sources, budget, 2))


def test_epochs_reach_their_budgets(spark):
    rows = [(k, "word " * (1 + k % 9), ("en", "de", None)[k % 3], f"src{(k % 10) // 4}", "x", 1) for k in range(3_000)]
    rows += [(9_000, "one two", "en", "src1", "x", 1)] * 50 + [(None, None, None, None, None, None), (None, "", "en", "src0", "x", 1)]
    frame = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(frame, share=0.9, epochs=3)
    assert mixed.columns == [*frame.columns, "epoch"]
    found = mixed.collect()
    taken = Counter((r.doc_id, r.epoch) for r in found if r.doc_id is not None and r.doc_id != 9_000)
    assert max(taken.values()) == 1 and {r.epoch for r in found} <= {0, 1, 2}
    total = sum(len((t or "").split()) for _, t, *_ in rows)
    used = sum(len((r.text or "").split()) for r in found)
    assert 0.9 * total <= used <= 0.9 * total + 12 * 100
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(frame, share=0.9, epochs=3).collect()))


def test_all_tokens_and_no_rows(spark):
    frame = spark.createDataFrame([(k, "a b c", "en", "s", None, k) for k in range(20)], SCHEMA)
    assert Counter(r.doc_id for r in mix_sources(frame, share=2.0, epochs=2).collect()) == Counter(list(range(20)) * 2)
    assert source_mix(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mix_sources(spark.createDataFrame([(1, None, "en", "s", None, 1)], SCHEMA)).count() == 1


def test_nothing_is_taken_without_weight(spark):
    frame = spark.createDataFrame([("web", "en", "a", 50), ("web", "en", "b", 50), ("web", "de", "c", 50)], "domain string, lang string, source string, tokens long")
    found = budget_sources(frame, 60, 1, {"source": {"a": 0}, "lang": {"de": 0}}).collect()
    assert {r.source: r.budget for r in found} == {"a": 0, "b": 50, "c": 0}
