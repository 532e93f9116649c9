"""Words of many texts at once, as NumPy arrays over the UTF-8 bytes.

The operators that compare word sequences spend most of their time finding and
hashing words. Doing that per batch of texts with array operations costs a few
nanoseconds a byte, where a Python loop over words costs hundreds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; the arrays take about fifty times as much
#: memory. A longer text is handled whole, on its own.
SLICE_BYTES = 1 << 20

_U64 = np.uint64
_MULTIPLIER = 0x9E3779B97F4A7C13  # odd, and 3 modulo 8: powers stay distinct in the low bits
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=_U64) * _U64(0x9E3779B97F4A7C15))


def _class(word_bytes: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    codes = _BYTE_CODES.copy()
    if fold_case:
        codes[65:91] = codes[97:123]
    return word_bytes, codes


def word_class(ends: bytes, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Words are what lies between the bytes ``ends``; with ``fold_case`` A-Z count as a-z."""
    word = np.ones(256, dtype=bool)
    word[list(ends)] = False
    return _class(word, fold_case)


def _alphanumeric_words() -> tuple[np.ndarray, np.ndarray]:
    word = np.zeros(256, dtype=bool)
    word[48:58] = word[65:91] = word[97:123] = word[128:] = True
    return _class(word, True)


#: Words end at ASCII white space and keep their case.
PLAIN = word_class(b" \t\n\x0b\x0c\r", fold_case=False)
#: Words end at ASCII white space; A-Z count as a-z.
FOLDED = word_class(b" \t\n\x0b\x0c\r", fold_case=True)
#: Words are runs of digits, ASCII letters (A-Z as a-z) and all other characters beyond ASCII.
ALPHANUMERIC = _alphanumeric_words()


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """Where each group of equal neighbours begins, in arrays sorted alike."""
    new = np.ones(len(keys[0]), dtype=bool)
    if len(new):
        new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(new)


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse for 2**bits places."""
    out = []
    for base in (_MULTIPLIER, _INVERSE):
        p = np.ones(1 << bits, dtype=_U64)
        for k in range(bits):
            p[1 << k:2 << k] = p[:1 << k] * _U64(pow(base, 1 << k, 1 << 64))
        out.append(p)
    return out[0], out[1]


@dataclass
class Words:
    """The words of some texts, in order.

    ``start`` and ``end`` are byte places in ``data``; the words of text ``i``
    are ``first[i]`` to ``first[i + 1]``; ``hashes`` has 64 bits for each word.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def text_of(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that have at most ``limit`` bytes together, or one text each."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
    begin, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > begin and total + size > limit:
            yield begin, i
            begin, total = i, 0
        total += size
    if begin < len(sizes):
        yield begin, len(sizes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each begins (NULL: no bytes)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def find_words(texts: pa.Array, kind: tuple[np.ndarray, np.ndarray]) -> Words:
    """Find and hash the words of every text; ``kind`` is one of the word classes above."""
    is_word, codes = kind
    data, at = text_bytes(texts)
    inside = is_word[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[at] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _powers(max(10, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=_U64)
    np.cumsum(codes[data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start])
    return Words(data, start, end, np.searchsorted(start, at), hashes)


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, and whether each lies in one text.

    The run that begins at word ``i`` has place ``i``; the last ``length - 1``
    words of a text begin no run.
    """
    n = len(words.hashes)
    total = np.zeros(n, dtype=_U64)
    for k in range(min(length, n)):
        total[:n - k] += words.hashes[k:] * _U64(pow(_MULTIPLIER, k, 1 << 64))
    last = np.repeat(words.first[1:], np.diff(words.first))
    return mix(total), np.arange(n) + length <= last
