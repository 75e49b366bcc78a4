"""A compressed set of positions that finds its k-th member without being unpacked.

Positions are split into spans of 65,536.  Each span keeps its members in whichever container is
smallest: a sorted array, a bitmap, or runs of neighbouring members.  Cumulative member counts lead
from a rank to its span, and the span's container selects the member.
"""

from __future__ import annotations

import numpy as np

SPAN = 1 << 16
_BIT_COUNTS = np.bitwise_count(np.arange(256, dtype=np.uint8)).astype(np.int64)


class SortedArray:
    """Members one by one: 2 bytes each."""

    def __init__(self, members: np.ndarray):
        self.members = members.astype(np.uint16)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.members[ranks]

    def count_below(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.members, positions)


class Bitmap:
    """A bit for each position, with the number of members ahead of each byte."""

    def __init__(self, mask: np.ndarray):
        self.bits = np.packbits(mask)
        self.ahead = np.r_[0, np.cumsum(_BIT_COUNTS[self.bits])]

    def select(self, ranks: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.ahead, ranks, "right") - 1
        found = np.cumsum(np.unpackbits(self.bits[at, None], axis=1), axis=1) > (ranks - self.ahead[at])[:, None]
        return at * 8 + found.argmax(axis=1)

    def count_below(self, positions: np.ndarray) -> np.ndarray:
        at = positions >> 3
        byte = np.r_[self.bits, np.uint8(0)][at]
        return self.ahead[at] + _BIT_COUNTS[byte >> (8 - (positions & 7)).astype(np.uint8)] * (positions & 7 > 0)


class Runs:
    """First member and length of each run: 4 bytes a run."""

    def __init__(self, firsts: np.ndarray, lengths: np.ndarray):
        self.firsts = firsts.astype(np.uint16)
        self.ahead = np.r_[0, np.cumsum(lengths)]

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.ahead, ranks, "right") - 1
        return self.firsts[run].astype(np.int64) + ranks - self.ahead[run]

    def count_below(self, positions: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.firsts, positions)
        before = np.maximum(run - 1, 0)
        inside = np.minimum(positions - self.firsts[before].astype(np.int64), np.diff(self.ahead)[before])
        return np.where(run > 0, self.ahead[before] + inside, 0)


def container(mask: np.ndarray) -> SortedArray | Bitmap | Runs:
    """The smallest container for the members that ``mask`` marks (at least one)."""
    edges = np.flatnonzero(np.diff(np.r_[False, mask, False].view(np.int8)))
    firsts, lengths = edges[::2], edges[1::2] - edges[::2]
    sizes = {SortedArray: 2 * int(lengths.sum()), Bitmap: SPAN // 8, Runs: 4 * len(firsts)}
    kind = min(sizes, key=sizes.get)
    if kind is Runs:
        return Runs(firsts, lengths)
    return kind(np.flatnonzero(mask) if kind is SortedArray else mask)


class BoundarySet:
    def __init__(self, mask: np.ndarray):
        """The set of all positions that the boolean array ``mask`` marks."""
        spans = [mask[first : first + SPAN] for first in range(0, len(mask), SPAN)]
        self.ahead = np.r_[0, np.cumsum([np.count_nonzero(s) for s in spans], dtype=np.int64)].astype(np.int64)
        self.containers = [container(s) if s.any() else None for s in spans]

    def _per_span(self, spans: np.ndarray, values: np.ndarray, ask) -> np.ndarray:
        out = np.zeros(len(values), np.int64)
        for span in np.unique(spans):
            if span < len(self.containers) and self.containers[span] is not None:
                chosen = spans == span
                out[chosen] = ask(self.containers[span], values[chosen])
        return out

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The members with these ranks, counted from 0."""
        span = np.searchsorted(self.ahead, ranks, "right") - 1
        return span * SPAN + self._per_span(span, ranks - self.ahead[span], lambda c, r: c.select(r))

    def count_below(self, positions: np.ndarray) -> np.ndarray:
        """How many members lie below each of these positions."""
        span = positions // SPAN
        inside = self._per_span(span, positions % SPAN, lambda c, p: c.count_below(p))
        return self.ahead[np.minimum(span, len(self.ahead) - 1)] + inside
