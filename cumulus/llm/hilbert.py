"""Positions of points along a Hilbert curve, in any number of dimensions."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The curve position of each row of ``cells`` (whole numbers below ``2**bits``), as big-endian
    bytes: rows that are near in this order lie near in space.

    The curve turns and mirrors itself at every level of halving.  Going down the levels, these turns
    are undone for all points at once; what is left, bit by bit, is a Gray code of the position."""
    axes = np.ascontiguousarray(cells.T, dtype=np.int64)
    dims = len(axes)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for d in range(dims):
            upper = axes[d] >> level & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axes[d]) & low)
            axes[0] ^= np.where(upper, low, swap)
            axes[d] ^= swap
    for d in range(1, dims):
        axes[d] ^= axes[d - 1]
    flip = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    axes ^= flip
    levels = np.arange(bits - 1, -1, -1)[:, None, None]
    return np.packbits((axes >> levels & 1).astype(np.uint8).reshape(bits * dims, -1).T, axis=1)
