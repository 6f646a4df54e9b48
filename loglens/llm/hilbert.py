"""Places of points on a Hilbert curve."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the curve of each point of a grid with 2**bits cells a side.

    ``cells`` is (points, dimensions) of unsigned integers, dimensions * bits at
    most 63. Neighbouring positions are neighbouring cells. After Skilling, 2004.
    """
    x = cells.astype(np.uint64).T.copy()
    dims = len(x)
    level = np.uint64(1 << (bits - 1))
    while level > 1:
        below = level - np.uint64(1)
        for i in range(dims):
            flip = (x[i] & level) != 0
            swap = np.where(flip, np.uint64(0), (x[0] ^ x[i]) & below)
            x[0] = np.where(flip, x[0] ^ below, x[0] ^ swap)
            x[i] ^= swap
        level >>= np.uint64(1)
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    level = np.uint64(1 << (bits - 1))
    while level > 1:
        turn = np.where(x[dims - 1] & level, turn ^ (level - np.uint64(1)), turn)
        level >>= np.uint64(1)
    x ^= turn
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            keys = (keys << np.uint64(1)) | ((x[i] >> np.uint64(bit)) & np.uint64(1))
    return keys.astype(np.int64)
