"""Word shingles of whole texts as sets of 64-bit hashes, computed on arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes with every input bit spread over every output bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


# A-Z count as a-z.
BYTE_VALUES = mixed(np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint64) + np.uint64(1))


@lru_cache(None)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    inverse = pow(BASE, -1, 1 << 64)
    powers = [np.full(length, b, dtype=np.uint64) for b in (BASE, inverse)]
    for p in powers:
        p[0] = 1
        np.multiply.accumulate(p, out=p)
    return powers[0], powers[1]


def _slices(data: np.ndarray):
    """The bytes in slices of about a MB that end at a blank."""
    start = 0
    while start < len(data):
        end = start + SLICE_BYTES
        while end < len(data) and not BLANKS[data[end]]:
            end += 1
        yield data[start:end]
        start = end


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word in order; words stand between ASCII blanks, A-Z lower-cased."""
    found = []
    for part in _slices(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)):
        blank = np.concatenate([[True], BLANKS[part], [True]])
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        starts, ends = edges[::2], edges[1::2]
        powers, inverses = _powers(1 << max(14, (len(part) + 1).bit_length()))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[part] * powers[: len(part)], out=sums[1:])
        found.append(mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64)))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words.

    A text of fewer words has its whole sequence as the one shingle; a null text or one
    without a word has none.
    """
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    runs = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        runs = runs * np.uint64(BASE) + hashes[k : len(hashes) - size + 1 + k]
    return np.unique(mixed(runs))
