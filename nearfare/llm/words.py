"""Hash the words of many texts at once, straight from Arrow's UTF-8 buffers.

A word is a run of bytes other than space, tab, line feed, VT, FF and CR, with A-Z
lower-cased. Its hash is a polynomial over its bytes, read off one running sum per
block, so no Python string is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are hashed in blocks of about this many bytes (one text is never divided).
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=4)
def _byte_values(seed: int) -> np.ndarray:
    values = np.random.default_rng(7 + seed).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return of(_BASE), of(_INVERSE)


@dataclass(frozen=True)
class Words:
    """The words of a block of texts: their hashes, where in ``data`` each begins and ends, and where each text's begin."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    begins: np.ndarray


def located_words(texts: pa.Array, gaps: np.ndarray = _SPACE, seed: int = 0) -> Iterator[tuple[int, Words]]:
    """For each block of texts, the index of its first text and its words, which end at the bytes that ``gaps`` marks.

    ``begins`` has one entry more than the block has texts. Null counts as empty. Two words
    with one hash have different ones for most other seeds.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        bounds = offsets[first : last + 1] - offsets[first]
        yield first, _hash_words(data[offsets[first] : offsets[last]], bounds, gaps, _byte_values(seed))
        first = last


def word_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block of texts: index of its first text, word hashes, and where each text's words begin."""
    for first, words in located_words(texts):
        yield first, words.hashes, words.begins


def _hash_words(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray, values: np.ndarray) -> Words:
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none.view(np.uint64), none, none, np.zeros(len(bounds), np.int64))
    inside = ~gaps[data]
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    after = np.concatenate((inside[1:], [False])) & ~edge[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    power, inverse = _powers(1 << max(20, int(n - 1).bit_length()))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[data] * power[:n])))
    return Words(data, mix((total[ends] - total[starts]) * inverse[starts]), starts, ends, np.searchsorted(starts, bounds))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words has one: that of its whole sequence. A text without words has none.
    """
    for _, words, begins in word_blocks(texts):
        chained = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for i in range(width):
            chained = mix(chained * np.uint64(3) + words[i : i + len(chained)])
        for begin, end in zip(begins[:-1], begins[1:], strict=True):
            if end - begin >= width:
                yield np.unique(chained[begin : end - width + 1])
            else:
                whole = np.full(min(1, end - begin), end - begin, np.uint64)
                for word in words[begin:end]:
                    whole = mix(whole * np.uint64(5) + word)
                yield whole
