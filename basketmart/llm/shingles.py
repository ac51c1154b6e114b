"""Word hashes and word n-grams of texts, in numpy."""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_SPACE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * _STEP
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    if count:
        out[0] = 1
    return np.multiply.accumulate(out)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every ``values[start:end]``, the same wherever a sequence stands."""
    # Terms of a polynomial are summed once; dividing by the power at a range's start moves it to 0.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(_STEP, len(values)), dtype=np.uint64)])
    back = powers(np.uint64(pow(int(_STEP), -1, 2**64)), len(values) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word; words are runs of bytes other than ASCII white space."""
    data = np.frombuffer(text, dtype=np.uint8)
    space = np.concatenate([[True], _SPACE[data], [True]])
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    ends = np.flatnonzero(~space[:-1] & space[1:])
    return range_hashes(_BYTE[data], starts, ends)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every n consecutive words."""
    count = max(0, len(words) - n + 1)
    total = np.zeros(count, dtype=np.uint64)
    for at in range(n):
        total = total * _MIX + words[at : at + count]
    return mix(total)


def shingle_set(text: bytes, n: int = 5) -> np.ndarray:
    """Sorted distinct n-gram hashes; a shorter text is one n-gram of all its words."""
    words = word_hashes(text)
    return np.unique(ngram_hashes(words, min(n, len(words)))) if len(words) else words
