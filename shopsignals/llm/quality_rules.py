"""Rule-based quality filter compiled into Spark expressions.

``MEASURES`` names what is measured in a text and ``RULES`` is a table of
bounds on those measures. ``apply_rules`` turns both into projections that
Spark evaluates inside its own operators: no user functions and no shuffle, so
the cost is one pass over the texts at any size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words.
SPACES = "\t\n\x0b\x0c\r "
#: Characters that mark leftovers of markup, tables and templates.
SYMBOLS = r"[#*$%&|<>]"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au aux dans du elle est et il la le les pour que qui sur un une "
    "como con de el en es los más no para por se su una y"
).split()


@dataclass(frozen=True)
class Rule:
    """Texts pass if the measure lies within the bounds (``None``: no bound), or if their ``lang`` is none of ``langs``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    langs: tuple[str, ...] = ()


#: Minimum size and repetition; a text that fails one of these is rejected outright.
BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repetitive", "repeat_word_ratio", most=0.5),
)
RULES = (
    Rule("word_length", "mean_word_chars", least=2.5, most=12),
    Rule("symbols", "symbol_ratio", most=0.1),
    Rule("duplicate_lines", "dup_line_ratio", most=0.3),
    Rule("stop_words", "n_stop_words", least=2, langs=("en", "de", "fr", "es")),
)


#: Measures that are ratios of counts, by name.
MEASURES = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
}


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    Windows are sorted by hash with their positions, so repeated ones become
    neighbours: n log n for a text of n words, however repetitive.
    """
    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    windows = F.transform(
        starts, lambda w, k: F.struct(F.xxhash64(w, F.get(words, k + 1), F.get(words, k + 2)).alias("h"), k.alias("k"))
    )

    def positions(ordered: Column) -> Column:
        twin = lambda x, k: (F.get(ordered, k - 1)["h"] == x["h"]) | (F.get(ordered, k + 1)["h"] == x["h"])
        return F.sort_array(F.transform(F.filter(ordered, lambda x, k: F.coalesce(twin(x, k), F.lit(False))), lambda x: x["k"]))

    def covered(at: Column) -> Column:
        fresh = F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3))))
        return F.aggregate(fresh, F.lit(0), lambda total, n: total + n)

    return _let(_let(F.sort_array(windows), positions), covered)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.element_at(F.transform(F.array(value), body), 1)


#: The counts that rules and ratios are built on.
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
)


def measures(text: Column) -> Column:
    """A struct of the ``COUNTS`` and ratios of a text.

    Each step is bound to a name of its own (``_let``), so Spark computes it
    once wherever the result is used, in filters too.
    """
    text = F.coalesce(text, F.lit(""))
    flat = text
    for space in SPACES:
        flat = F.replace(flat, F.lit(space), F.lit(" "))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def counted(flat: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.replace(flat, F.lit(" "), F.lit(""))),
            "n_symbols": F.regexp_count(flat, F.lit(SYMBOLS)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
            "n_stop_words": F.size(F.array_intersect(F.split(F.lower(flat), " "), F.array(*map(F.lit, STOP_WORDS)))),
        }
        return F.struct(*(counts[k].cast("long").alias(k) for k in COUNTS))

    def with_ratios(counts: Column) -> Column:
        ratio = lambda part, whole: F.coalesce(F.try_divide(counts[part].cast("double"), counts[whole]), F.lit(0.0))
        return F.struct(*(counts[k].alias(k) for k in COUNTS), *(ratio(*parts).alias(name) for name, parts in MEASURES.items()))

    split = lambda flat: F.array_remove(F.split(flat, " "), "")
    return _let(
        _let(flat, lambda flat: _let(split(flat), lambda words: _let(lines, lambda lines: counted(flat, words, lines)))), with_ratios
    )


def broken(rules: tuple[Rule, ...], measured: Column, lang: Column | None = None) -> Column:
    """Names of the rules that a measured text breaks."""
    found = []
    for rule in rules:
        value = measured[rule.measure]
        outside = F.lit(False)
        if rule.least is not None:
            outside = outside | (value < rule.least)
        if rule.most is not None:
            outside = outside | (value > rule.most)
        if rule.langs and lang is not None:
            outside = outside & F.coalesce(lang.isin(*rule.langs), F.lit(False))
        found.append(F.when(outside, F.lit(rule.name)))
    return F.array_compact(F.array(*found))


def _lang(documents: DataFrame) -> Column | None:
    return F.col("lang").cast("string") if "lang" in documents.columns else None


def judge_quality(
    documents: DataFrame, rules: tuple[Rule, ...] = RULES, base_rules: tuple[Rule, ...] = BASE_RULES
) -> DataFrame:
    """Measures and verdict of each document row.

    Needs ``doc_id`` and ``text``. Returns ``doc_id``, the ``COUNTS``,
    ``base_failed``, ``kept`` and ``broken_rules``. Words are split at white
    space. ``word_chars`` counts the characters in words, ``n_dup_lines`` the
    lines with a word that equal an earlier one, ``n_repeat_words`` the words
    in three-word windows that occur twice or more in the text, and
    ``n_stop_words`` the different function words present, in any case. These
    are asked for only where a column ``lang``, if there is one, names a language
    whose function words are known. NULL and empty
    texts have no words and fail the base rules; repeated rows get equal answers.
    """
    lang = _lang(documents)
    judged = documents.select("doc_id", measures(F.col("text")).alias("m"), (F.lit(None) if lang is None else lang).alias("lang")).select(
        "doc_id", "m", broken(base_rules, F.col("m")).alias("base"), broken(rules, F.col("m"), None if lang is None else F.col("lang")).alias("other")
    )
    return judged.select(
        "doc_id",
        *(F.col(f"m.{k}").alias(k) for k in COUNTS),
        (F.size("base") > 0).alias("base_failed"),
        (F.size("base") + F.size("other") == 0).alias("kept"),
        F.concat("base", "other").alias("broken_rules"),
    )


def drop_low_quality(
    documents: DataFrame, rules: tuple[Rule, ...] = RULES, base_rules: tuple[Rule, ...] = BASE_RULES
) -> DataFrame:
    """The document rows that break no rule, all columns kept."""
    return documents.where(_let(measures(F.col("text")), lambda m: F.size(broken(base_rules + rules, m, _lang(documents)))) == 0)
