"""Word shingles of texts as 64-bit hashes, computed for many texts at once.

Words are runs of bytes other than ASCII white space; A-Z counts as a-z.  A text's shingles
are its runs of ``width`` consecutive words; a text with fewer words has one shingle, its
whole sequence of words, and a text without words has none.
"""

from __future__ import annotations

import numpy as np

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_RANDOM = np.random.default_rng(20240229)
#: A random odd number for each byte, lower-cased first.
_BYTE = (_RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1))[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_PLACE = _RANDOM.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(size: int) -> np.ndarray:
    powers = np.full(size, _BASE, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in order, and the number of words of each text."""
    inside = _IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    begins, lengths = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    lengths -= begins
    if not len(begins):
        return np.empty(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    # Bytes are weighted by their place in the word, so the table of powers is only as long as the longest word.
    firsts = np.cumsum(lengths) - lengths
    places = np.arange(firsts[-1] + lengths[-1]) - np.repeat(firsts, lengths)
    hashes = mix(np.add.reduceat(_BYTE[data[inside]] * _powers(int(lengths.max()))[places], firsts))
    return hashes, np.diff(np.searchsorted(begins, offsets))


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every shingle in order, repeats included, and the number of shingles of each text."""
    words, counts = word_hashes(data, offsets)
    firsts = np.cumsum(counts) - counts
    sums = np.zeros(len(words), dtype=np.uint64)
    left = np.repeat(firsts + counts, counts) - np.arange(len(words))
    for place in range(width):
        ahead = left > place
        sums[ahead] += words[np.flatnonzero(ahead) + place] * _PLACE[place]
    is_first = np.zeros(len(words), dtype=bool)
    is_first[firsts[counts > 0]] = True
    return mix(sums[(left >= width) | is_first]), np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)


def distinct_shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, one text after another, and their numbers."""
    hashes, counts = shingle_hashes(data, offsets, width)
    ends = np.cumsum(counts)
    sets = [np.unique(hashes[end - count : end]) for end, count in zip(ends, counts, strict=True)]
    return np.concatenate([np.empty(0, np.uint64), *sets]), np.array([len(s) for s in sets], dtype=np.int64)
