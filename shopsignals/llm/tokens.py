"""Tokenizers applied once to each distinct stretch of text.

Most words of a corpus repeat. Texts are cut at places that no token crosses,
and a tokenizer sees each distinct stretch once; the tokens of a text are those
of its stretches in order. The cuts hold for tokenizers that split at white
space and between letters and punctuation.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from shopsignals.llm import kernels as K

#: Stretches remembered by one worker, and those worked out at a time.
REMEMBERED, AT_ONCE = 400_000, 1 << 14

_ASCII = K.byte_set((0x21, 0x7F))
#: First bytes of characters of two, three and four bytes of which none is white space.
_TWO, _THREE, _FOUR = K.byte_set((0xC3, 0xDF)), K.byte_set((0xE4, 0xEF)), K.byte_set((0xF0, 0xF4))
_SOLID_START = _ASCII | _TWO | _THREE | _FOUR
_LETTER = K.byte_set((0x41, 0x5A), (0x61, 0x7A))
_BREAK = K.byte_set((0x20, 0x20), (0x0A, 0x0A))
_STOP = np.isin(np.arange(256), np.frombuffer(b".,;:!?", np.uint8))


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The stretches of a block of texts, and where each text's stretches begin."""
    before, after = data[:-1], data[1:]
    solid = _ASCII[before]
    solid[1:] |= _TWO[before[:-1]] & (before[1:] >= 0x80)
    solid[2:] |= _THREE[before[:-2]] & (before[2:] >= 0x80)
    solid[3:] |= _FOUR[before[:-3]] & (before[3:] >= 0x80)
    cut = np.ones(len(data), bool)
    cut[1:] = solid & _BREAK[after] | (before == 0x0A) & _SOLID_START[after] | _LETTER[before] & _STOP[after]
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(cut)
    ends = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, ends, pa.py_buffer(np.ascontiguousarray(data))])
    return pieces.dictionary_encode(), np.searchsorted(starts, offsets)


class Remembered:
    """Results of a function of many stretches, each worked out once."""

    def __init__(self, work_out: Callable[[list[bytes]], list], most: int = REMEMBERED):
        self._work_out, self._most, self._known = work_out, most, {}

    def __call__(self, distinct: pa.Array) -> list:
        keys = distinct.to_pylist()
        if len(self._known) > self._most:
            self._known = {}
        known = self._known
        new = [key for key in keys if key not in known]
        for first in range(0, len(new), AT_ONCE):
            some = new[first : first + AT_ONCE]
            known.update(zip(some, self._work_out(some), strict=True))
        return [known[key] for key in keys]


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions ``start .. start + count - 1`` of each range, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def encoder(tokenizer) -> Callable[[list[str]], list[list[int]]]:
    """Encodes many texts; plain words after a space go straight to the tokenizer's model, which is faster."""
    lowers, splits, model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
    probe = [word for word, _ in splits.pre_tokenize_str(lowers.normalize_str(" Word") if lowers else " Word")] if splits else []
    direct = len(probe) == 1 and probe[0][-4:] in ("word", "Word")
    before, lower = (probe[0][:-4], probe[0].endswith("word")) if direct else ("", False)

    def encode(texts: list[str]) -> list[list[int]]:
        found: list = [None] * len(texts)
        for k, text in enumerate(texts) if direct else ():
            word = text[1:]
            if text[:1] == " " and word.isascii() and word.isalpha():
                found[k] = [token.id for token in model.tokenize(before + (word.lower() if lower else word))]
        others = [k for k, ids in enumerate(found) if ids is None]
        for k, one in zip(others, tokenizer.encode_batch([texts[k] for k in others], add_special_tokens=False), strict=True):
            found[k] = one.ids
        return found

    return encode


@lru_cache(maxsize=2)
def _id_bytes(path: str) -> Remembered:
    from tokenizers import Tokenizer

    encode = encoder(Tokenizer.from_file(path))
    return Remembered(lambda pieces: [array("I", ids).tobytes() for ids in encode([piece.decode() for piece in pieces])])


def token_ids(path: str, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a block of texts, one after the other, and each text's bounds."""
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    pieces, bounds = stretches(data, offsets)
    found = _id_bytes(path)(pieces.dictionary)
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    which = pieces.indices.to_numpy()
    ids = np.frombuffer(b"".join(found), np.uint32)[spread((np.cumsum(sizes) - sizes)[which], sizes[which])]
    return ids, np.concatenate([[0], np.cumsum(sizes[which])])[bounds]
