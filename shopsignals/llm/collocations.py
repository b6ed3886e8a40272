"""Phrases whose words stand together more often than chance, from a de Bruijn graph.

Every word position gives one gram: its longest run of up to ``words`` words
inside a piece of text. Grams of full length are the edges of a graph whose
nodes are the runs of one word less, weighted with their number of
occurrences. What leaves a node, together with the pieces that end there, is
how often the node itself occurs; so all shorter phrases are counted from the
edges, level by level, without reading the text again.

Frequent edges that follow each other without a branch are one longer stock
phrase. Such paths are compacted, and each phrase is shown with the path that
all its occurrences lie in.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.llm import kernels as K
from shopsignals.llm.storage import staged

BLOCK_BYTES = 1 << 22
#: The text is read so many times, each time for other first words, so that only a share of all grams is in a shuffle.
PASSES = 2
#: ``.,;:!?`` and line ends close a piece.
_STOP = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_WORD = ~(_STOP | np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8)))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray, np.ndarray]:
    """All words, the row of each, whether the next word is in the same piece, and the pass for grams that start with it."""
    begins, ends = K.word_spans(data, offsets, _WORD)
    bounds = pa.py_buffer(np.append(np.stack([begins, ends], 1).ravel(), len(data)).astype(np.int64))
    spans = pa.LargeBinaryArray.from_buffers(pa.large_binary(), 2 * len(begins), [None, bounds, pa.py_buffer(data)])
    rows = K.row_of(offsets, begins)
    piece = np.cumsum(_STOP[data])[begins] if len(begins) else begins
    follows = np.append((rows[1:] == rows[:-1]) & (piece[1:] == piece[:-1]), False)[: len(begins)]
    return spans.take(pa.array(np.arange(0, 2 * len(begins), 2))).dictionary_encode(), rows, follows, (data[begins] ^ data[ends - 1]) % PASSES


def _grams(words: int, turn: int):
    """Grams of one pass: the node that each leaves, its last word if it has full length, and its count in the block."""

    def block(langs: pa.Array, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        found, rows, follows, turns = _words(K.LOWER[data], offsets)
        code = found.indices.to_numpy().astype(np.int64)
        n = len(found.dictionary)
        lang = langs.dictionary_encode()
        mine = np.flatnonzero(turns == turn)
        columns, inside = [code[mine]], np.ones(len(code), bool)
        rows = rows[mine]
        gram, _ = pd.factorize(lang.indices.to_numpy()[rows].astype(np.int64) * n + columns[0])
        for k in range(1, words):
            inside = inside & np.append(follows[k - 1 :], np.zeros(k - 1, bool))[: len(code)]
            columns.append(np.where(inside, np.append(code[k:], np.zeros(k, np.int64))[: len(code)], n)[mine])
            gram, _ = pd.factorize(gram.astype(np.int64) * (n + 1) + columns[-1])
        count = np.bincount(gram)
        first = np.zeros(len(count), np.int64)
        first[gram[::-1]] = np.arange(len(gram))[::-1]
        # Grams with the same words follow each other, so that they compress better.
        order = np.lexsort([c[first] for c in reversed(columns)])
        first, count = first[order], count[order]
        own = [found.dictionary.take(pa.array(c[first], mask=c[first] == n)) for c in columns]
        last = own.pop() if words > 1 else pa.nulls(len(first), pa.large_binary())
        node = pc.binary_join_element_wise(*own, pa.scalar(b" ", pa.large_binary()), null_handling="skip")
        text = lambda column: column.cast(pa.binary()).cast(pa.string())
        names = lang.dictionary.take(pa.array(lang.indices.to_numpy()[rows[first]]))
        return pa.RecordBatch.from_arrays([names, text(node), text(last), pa.array(count)], ["lang", "node", "last", "f"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in K.text_blocks(batch["text"], BLOCK_BYTES):
                yield block(batch["lang"][first : first + len(offsets) - 1], data, offsets)

    return run


def _first(words: int) -> Column:
    return F.substring_index("phrase", " ", words)


def _last(words: int) -> Column:
    return F.substring_index("phrase", " ", -words)


def _length() -> Column:
    return F.length("phrase") - F.length(F.translate("phrase", " ", "")) + 1


def _counted_edges(grams: DataFrame, least: int) -> DataFrame:
    """Grams with their counts; edges found less than ``least`` times are added up at their first node.

    Nearly all grams of full length are rare and only count for the node they
    leave. One shuffle by nodes serves both sums.
    """
    table = grams.repartition("lang", "node").groupBy("lang", "node", "last").agg(F.sum("f").alias("f"))
    table = table.select("lang", "node", F.when(F.col("f") >= least, F.col("last")).alias("last"), "f")
    table = table.groupBy("lang", "node", "last").agg(F.sum("f").alias("f"))
    return table.select("lang", F.concat_ws(" ", "node", "last").alias("phrase"), "f")


def phrase_counts(documents: DataFrame, words: int = 3, least: int = 10) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, f)`` of all phrases of up to ``words`` words found ``least`` times, and ``(lang, n)`` words in all."""
    rows = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    parts = []
    for turn in range(PASSES):
        grams = rows.mapInArrow(_grams(words, turn), "lang string, node string, last string, f long")
        parts.append(staged(_counted_edges(grams, least), f"phrases-{words}"))
    table, frequent = reduce(DataFrame.unionByName, parts), None
    for k in range(words, 0, -1):
        # Grams shorter than k end a piece; they stay as they are until their turn.
        if k < words:
            table = table.select("lang", _first(k).alias("phrase"), "f")
            table = staged(table.groupBy("lang", "phrase").agg(F.sum("f").alias("f")), f"phrases-{k}")
        own = table.where((F.col("f") >= least) & (_length() == k))
        frequent = own if frequent is None else frequent.unionByName(own)
    return staged(frequent, "phrases-frequent"), table.groupBy("lang").agg(F.sum("f").alias("n"))


def score(together: Column | str, left: Column | str, right: Column | str) -> Column:
    """``floor(1000000 * together² / (left * right))``, exact for counts below 10¹⁵."""
    a, l, r = ((F.col(x) if isinstance(x, str) else x).cast("decimal(15,0)") for x in (together, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a).cast("decimal(30,0)"), l * r)


def compact_paths(frequent: DataFrame, words: int) -> DataFrame:
    """``(lang, phrase, passage)``: the unbranched path that each edge of it lies in, as text.

    Two edges are one path if the node between them occurs no more often than
    either: nothing else enters, leaves, begins or ends there.
    """
    nodes = frequent.where(_length() == words - 1).withColumnRenamed("phrase", "node")
    edges = frequent.where(_length() == words)
    into = edges.withColumn("node", _last(words - 1)).join(nodes, ["lang", "node", "f"]).select("lang", "node", F.col("phrase").alias("before"))
    out = edges.withColumn("node", _first(words - 1)).join(nodes, ["lang", "node", "f"]).select("lang", "node", "phrase")
    steps = staged(into.join(out, ["lang", "node"]).select("lang", "phrase", "before", F.lit(1).alias("far")), "phrase-steps")
    while True:
        # Each edge looks twice as far back in every turn, up to its path's first edge.
        back = steps.select("lang", F.col("phrase").alias("before"), F.col("before").alias("_before"), F.col("far").alias("_far"))
        jumped = steps.join(back, ["lang", "before"], "left")
        if jumped.where("_before IS NOT NULL").isEmpty():
            break
        steps = staged(jumped.select("lang", "phrase", F.coalesce("_before", "before").alias("before"), (F.col("far") + F.coalesce("_far", F.lit(0))).alias("far")), "phrase-steps")
    ends = F.array_sort(F.collect_list(F.struct("far", _last(1).alias("word"))))
    paths = steps.groupBy("lang", "before").agg(F.concat_ws(" ", "before", F.concat_ws(" ", ends["word"])).alias("passage"))
    heads = paths.select("lang", F.col("before").alias("phrase"), "passage")
    return steps.join(paths, ["lang", "before"]).select("lang", "phrase", "passage").unionByName(heads)


def collocations(documents: DataFrame, words: int = 3, least: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much their parts belong together.

    Needs ``text`` and ``lang``. A-Z count as a-z. Texts are split into pieces
    at ``.,;:!?`` and line ends, and pieces into words at spaces and tabs.
    Phrases of 2 to ``words`` words with ``least`` occurrences take part. Each
    is cut where it holds together least; ``l`` and ``r`` are the occurrences of
    both parts, ``a`` its own, ``n`` the words of the language. A phrase goes if
    a longer one covers ``covered_percent`` % of it. ``passage`` is the longer
    stock phrase that all occurrences lie in, if there is one.

    NULL and empty texts have no words, a NULL language is ``und``, repeated
    rows count each time, and an empty table gives no rows.
    """
    frequent, totals = phrase_counts(documents, words, least)
    size = _length()
    phrases = frequent.where(size > 1)
    cuts = F.explode(F.sequence(F.lit(1), size - 1))
    parts = frequent.select("lang", F.col("phrase").alias("part"), F.col("f").alias("_f"))
    cut = phrases.select("lang", "phrase", "f", size.alias("size"), cuts.alias("k"))
    cut = cut.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")})
    for side in ("left", "right"):
        cut = cut.join(parts.withColumnsRenamed({"part": side, "_f": side[0]}), ["lang", side])
    weakest = cut.groupBy("lang", "phrase").agg(
        F.first("f").alias("a"), F.min(F.struct(score("f", "l", "r").alias("score"), "k", "l", "r")).alias("_cut")
    )
    inner = F.expr(
        "explode(flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), s -> array_join(slice(split(phrase, ' '), s, m), ' ')))))"
    )
    longer = phrases.withColumn("size", size).where("size > 2").select("lang", "f", inner.alias("phrase"))
    covered = longer.groupBy("lang", "phrase").agg(F.max("f").alias("_longer"))
    kept = weakest.join(covered, ["lang", "phrase"], "left").where(
        F.col("_longer").isNull() | (100 * F.col("_longer") < covered_percent * F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("_cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    best = staged(best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "_cut.l", "_cut.r", "_cut.score"), "phrases-best")
    shown = best.join(totals, "lang").join(compact_paths(frequent, words), ["lang", "phrase"], "left")
    return shown.select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "passage")
