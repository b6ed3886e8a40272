"""Quality measures against plain counting, and the rules' verdicts."""

from __future__ import annotations

import random
import re
from collections import Counter

from shopsignals.llm.quality_rules import drop_low_quality, judge_quality

SCHEMA = "doc_id long, text string, n_words string, kept int"


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def made_up_texts():
    pick = random.Random(1)
    common = ["the", "of", "a", "b", "Été", "x|y", "🙂🙂", "z*"]
    texts = [None, "", " \n\t", "one", "a a a", "a a a a", "   x\x0by\x0cz"]
    for n in (30, 49, 50, 51, 200, 3000):
        for size in (3, 8):
            texts.append("".join(pick.choice(common[:size]) + pick.choice([" ", "\n", "  ", "\r\n", "\t"]) for _ in range(n)))
    texts.append("the end of " * 60000)
    texts.append("\n".join(["same line of the text"] * 4 + [f"line {k} of the text" for k in range(40)]))
    return texts


def test_counts_equal_plain_counting(spark):
    texts = made_up_texts()
    rows = judge_quality(spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], SCHEMA)).collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows}
    assert found == {k: counted(t) for k, t in enumerate(texts)}
    assert not any(r.kept and r.base_failed for r in rows)


def test_verdicts_take_effect(spark):
    clean = " ".join(f"the word{k} of" for k in range(30))
    texts = {
        1: clean,
        2: clean.replace(" of", "*** of"),
        3: clean.replace("the ", "").replace(" of", ""),
        4: " ".join(f"word{k}" for k in range(90)),
        5: clean + "\n" + "\n".join(["again of it"] * 3),
        6: None,
        7: " ".join(f"the {'x' * 40}{k} of" for k in range(30)),
    }
    frame = spark.createDataFrame([(k, t, None, k) for k, t in texts.items()], SCHEMA)
    broken = {r.doc_id: r.broken_rules for r in judge_quality(frame).collect()}
    assert broken[1] == [] and broken[2] == ["symbols"] and broken[4] == ["stop_words"]
    assert broken[5] == ["duplicate_lines"] and broken[7] == ["word_length"] and broken[6][0] == "too_short"
    kept = drop_low_quality(frame)
    assert kept.columns == frame.columns and [tuple(r) for r in kept.collect()] == [(1, clean, None, 1)]


def test_empty_table_and_plan(spark):
    frame = judge_quality(spark.createDataFrame([], SCHEMA))
    assert frame.count() == 0
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_other_languages_and_capitals_pass(spark):
    # Made-up texts of 60 different words.
    english = "THE " + " ".join(f"WORD{k}" for k in range(60)) + " OF"
    russian = " ".join(f"слово{k}" for k in range(60))
    frame = spark.createDataFrame([(1, english, "en"), (2, russian, "ru"), (3, russian, None), (4, russian, "en")], "doc_id long, text string, lang string")
    assert [r.doc_id for r in drop_low_quality(frame).orderBy("doc_id").collect()] == [1, 2, 3]
    assert [r.kept for r in judge_quality(frame).orderBy("doc_id").collect()] == [True, True, True, False]
