"""Fuzzy keys for 64-bit fingerprints from the binary Golay code (23, 12).

The code is perfect: every 23-bit word lies within 3 bits of exactly one
codeword. Two words that differ in at most 2 bits therefore share a codeword
within 4 bits of both, the one next to the word halfway between them.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, permutations

import numpy as np

GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
# Start and width of the three segments of a fingerprint, each shorter than a codeword.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_BITS = 4


def remainder(word: int) -> int:
    """The word modulo the generator; 0 for codewords."""
    for shift in range(11, -1, -1):
        if word >> (shift + 11) & 1:
            word ^= GENERATOR << shift
    return word


@lru_cache(maxsize=1)
def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the low 12 and high 11 bits, and per remainder the error patterns of up to 4 bits."""
    low = np.array([remainder(w) for w in range(1 << 12)], dtype=np.int64)
    high = np.array([remainder(w << 12) for w in range(1 << 11)], dtype=np.int64)
    patterns: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            patterns[int(low[pattern & 0xFFF] ^ high[pattern >> 12])].append(pattern)
    most = max(map(len, patterns))
    return low, high, np.array([p + [-1] * (most - len(p)) for p in patterns], dtype=np.int64)


def near_codewords(words: np.ndarray) -> np.ndarray:
    """12-bit indices of all codewords within 4 bits of each word, one row per word, -1 where there are fewer."""
    low, high, patterns = tables()
    errors = patterns[low[words & 0xFFF] ^ high[words >> 12]]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(keys, row numbers) such that fingerprints at most 4 bits apart share a key.

    Four errors fall on three segments in one of two ways. Either a segment is
    free of errors and another has at most two: the first is a key as it is,
    with a codeword near the second. Or two segments have one error each, so one
    half of either is free, and the third has at most two: these halves, with a
    codeword near the third. Each key holds 33 bits or more.
    """
    words = [(fingerprints >> np.uint64(start) & np.uint64((1 << width) - 1)).astype(np.int64)
             for start, width in SEGMENTS]
    near = [near_codewords(w) for w in words]
    halves = [(w & 0x7FF, w >> 11) for w in words]
    rows = np.arange(len(fingerprints))
    keys, owners = [], []

    def add(kind: int, exact: np.ndarray, codes: np.ndarray) -> None:
        made = (np.int64(kind) << 40) | (exact[:, None] << 12) | codes
        there = codes >= 0
        keys.append(made[there])
        owners.append(np.broadcast_to(rows[:, None], codes.shape)[there])

    kind = 0
    for free, other in permutations(range(3), 2):
        add(kind, words[free], near[other])
        kind += 1
    for third in range(3):
        one, two = (s for s in range(3) if s != third)
        for a in (0, 1):
            for b in (0, 1):
                add(kind, halves[one][a] << 11 | halves[two][b], near[third])
                kind += 1
    return np.concatenate(keys), np.concatenate(owners)
