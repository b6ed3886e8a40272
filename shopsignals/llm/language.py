"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. Three letters in a row are bound
into one vector (shifted by their place and multiplied), and a text is the sum
of its three-letter vectors. The sum over all texts of a language is its
prototype; a text gets the language whose prototype has the largest cosine.

Everything but letters counts as one gap, and upper case as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
_CODES = 2048


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """A small code for each code point: 0 for what is no letter."""
    codes = np.zeros(0x110000, np.int64)
    for point in range(0x110000):
        if (letter := chr(point)).isalpha():
            codes[point] = 1 + ord(letter.lower()[0]) % (_CODES - 1)
    return codes


@lru_cache(maxsize=1)
def _letter_vectors() -> tuple[np.ndarray, ...]:
    """The letters' vectors shifted for the first, second and third place."""
    letters = np.random.default_rng(29).choice(np.array([-1, 1], np.int8), (_CODES, DIMENSIONS))
    return tuple(np.roll(letters, shift, axis=1) for shift in (2, 1, 0))


def _bound(grams: np.ndarray) -> np.ndarray:
    """The vector of each three-letter code."""
    first, second, third = _letter_vectors()
    return first[grams // _CODES**2] * second[grams // _CODES % _CODES] * third[grams % _CODES]


def _grams(text: str | None) -> np.ndarray:
    """Three-letter codes of a text; none without letters."""
    codes = _letter_codes()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]
    if not codes.any():
        return np.zeros(0, np.int64)
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[np.flatnonzero((codes != 0) | (np.diff(codes, prepend=1) != 0))]
    return (codes[:-2] * _CODES + codes[1:-1]) * _CODES + codes[2:]


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One vector for each language and task; every text counts alike."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for text, lang in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
            grams, counts = np.unique(_grams(text.as_py()), return_counts=True)
            if len(grams):
                found.setdefault(lang, []).append((grams, counts / np.linalg.norm(counts)))
        for lang, parts in found.items():
            grams, places = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            weights = np.bincount(places, np.concatenate([w for _, w in parts]))
            for k in range(0, len(grams), 4096):
                part = weights[k : k + 4096] @ _bound(grams[k : k + 4096]).astype(np.float64)
                sums[lang] = sums.get(lang, 0) + part
    for lang, total in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([total])], ["lang", "total"])


def learn_languages(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Prototype of each language from rows of ``text`` and ``lang``.

    Rows without a language or letters are passed over. All rows are used;
    only one vector for each language reaches the driver.
    """
    sums = (
        labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
        .select("text", "lang")
        .mapInArrow(_learn, "lang string, total array<double>")
        .select("lang", F.posexplode("total").alias("k", "value"))
        .groupBy("lang", "k")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("k", "value"))).alias("total"))
    )
    vectors = {r["lang"]: np.array([x["value"] for x in r["total"]]) for r in sums.collect()}
    return {lang: vectors[lang] / (np.linalg.norm(vectors[lang]) or 1) for lang in sorted(vectors)}


class _Vectors:
    """Vectors of the three-letter codes in use, each bound once."""

    def __init__(self, room: int = 1 << 14):
        self._vectors, self._codes, self._rows = np.empty((room, DIMENSIONS), np.float32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def total(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The sum of the vectors of ``grams`` (sorted), each taken ``counts`` times."""
        room, total = len(self._vectors), np.zeros(DIMENSIONS, np.float32)
        for k in range(0, len(grams), room):
            total += counts[k : k + room].astype(np.float32) @ self._vectors[self._places(grams[k : k + room])]
        return total

    def _places(self, grams: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self._codes, grams)
        fresh = np.append(self._codes, -1)[at] != grams
        if not fresh.any():
            return self._rows[at]
        if len(self._codes) + fresh.sum() > len(self._vectors):
            self._codes, self._rows, at, fresh = self._codes[:0], self._rows[:0], np.zeros_like(at), np.ones_like(fresh)
        rows = np.arange(len(self._codes), len(self._codes) + fresh.sum())
        self._vectors[rows] = _bound(grams[fresh])
        self._codes, self._rows = np.insert(self._codes, at[fresh], grams[fresh]), np.insert(self._rows, at[fresh], rows)
        return self._rows[np.searchsorted(self._codes, grams)]


def _predict(names: list[str], prototypes: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = _Vectors()
        for batch in batches:
            langs, scores = [], []
            for text in batch["text"]:
                grams, counts = np.unique(_grams(text.as_py()), return_counts=True)
                if not len(grams) or not names:
                    langs.append("und")
                    scores.append(0.0)
                    continue
                total = vectors.total(grams, counts)
                cosines = prototypes @ total / (np.linalg.norm(total) or 1)
                best = int(cosines.argmax())
                langs.append(names[best])
                scores.append(float(np.clip(cosines[best], 0, 1)))
            yield pa.RecordBatch.from_arrays(
                [*(c for c, n in zip(batch.columns, batch.schema.names, strict=True) if n != "text"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                [*(n for n in batch.schema.names if n != "text"), "lang_pred", "score"],
            )

    return run


def identify_languages(documents: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (cosine, 0 to 1) of each document row.

    Only ``text`` is looked at, whole. NULL texts and texts without a letter
    are ``und`` with score 0; repeated rows get equal answers.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(len(names), DIMENSIONS)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        _predict(names, matrix), f"doc_id {kind}, lang_pred string, score double"
    )


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: one in five, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(documents: DataFrame) -> DataFrame:
    """Languages of all documents, learned from the four fifths that aren't held out."""
    found = identify_languages(documents, learn_languages(documents.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
