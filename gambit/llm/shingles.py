"""Sets of five-word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

import numpy as np

WIDTH = 5
_RANDOM = np.random.default_rng(20240501)
_LETTER = _RANDOM.integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts one after the other, and each text's count.

    A-Z are lower-cased; words are runs without ASCII white space. A text with
    one to four words has one shingle, the whole sequence; without words, none.
    Any two places hold the same words exactly if their hashes agree: a rolling
    hash over the bytes between two word starts, multiplied back to position 0.
    """
    words = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    if not counts.sum():
        return np.zeros(0, np.uint64), counts
    data = np.frombuffer(b" ".join([b" ".join(w) for w in words if w] + [b""]), np.uint8)
    powers = np.full(len(data) + 1, _BASE, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * powers[:-1], out=sums[1:])
    ends = np.flatnonzero(data == 32) + 1
    starts = np.r_[0, ends[:-1]]
    text = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(text))
    last = np.repeat(np.cumsum(counts) - 1, counts)
    first = np.repeat(np.cumsum(counts) - counts, counts)
    valid = (place + WIDTH - 1 <= last) | (place == first)
    begin, end = starts[valid], ends[np.minimum(place + WIDTH - 1, last)[valid]]
    inverse = np.full(len(data) + 1, _INVERSE, np.uint64)
    inverse[0] = 1
    np.cumprod(inverse, out=inverse)
    hashes, text = mixed((sums[end] - sums[begin]) * inverse[begin]), text[valid]
    borders = np.flatnonzero(text[1:] != text[:-1]) + 1
    for of_text in np.split(hashes, borders):  # views
        of_text.sort()
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])]
    return hashes[new], np.bincount(text[new], minlength=len(texts))
