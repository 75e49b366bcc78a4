"""Words, shingles and byte windows of many texts at once, as numpy arrays.

Tasks receive Arrow batches.  ``text_chunks`` hands them on in pieces of a few megabytes, each as
one run of UTF-8 bytes with the texts end to end, so that memory does not follow the batch size and
every step below works on whole arrays.  Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

_U = np.uint64
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
_WORD_BASE = _U(0x9E3779B97F4A7C15)
_SHINGLE_BASE = _U(0xD6E8FEB86659FD93)

#: Word separators: blank, tab, line feed, vertical tab, form feed and carriage return.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (one-to-one)."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_WORD_POWERS = powers(_WORD_BASE, 1 << 12)


def text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, data, offsets): ``data[offsets[i]:offsets[i + 1]]`` is the text of row i.

    A NULL text counts as empty.  A chunk holds about ``size`` bytes, or one longer text."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        _, ends, data = texts.buffers()
        offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            part = offsets[first : last + 1]
            yield batch.slice(first, last - first), data[part[0] : part[-1]], part - part[0]
            first = last


@dataclass
class Words:
    """The words of a chunk in text order; those of row i are ``rows[i]:rows[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> Words:
    """Runs of bytes other than separators; with ``lower``, A-Z hash like a-z."""
    gap = SEPARATOR[data]
    first = ~gap
    last = ~gap
    first[1:] &= gap[:-1]
    last[:-1] &= gap[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first[edges] = ~gap[edges]
    last[edges - 1] = ~gap[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    rows = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(starts, ends, np.zeros(0, np.uint64), rows)
    return Words(starts, ends, run_hashes(LOWER[data] if lower else data, starts, ends), rows)


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte run ``data[starts[i]:ends[i]]``; the runs are in order and don't overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    place = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    codes = _BYTE_CODES[data[place + np.repeat(starts, sizes)]] * _WORD_POWERS[place & (len(_WORD_POWERS) - 1)]
    totals = np.r_[_U(0), np.cumsum(codes)]
    stops = np.cumsum(sizes)
    return mix(totals[stops] - totals[stops - sizes] + sizes.astype(np.uint64))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``width`` words within a text, and each one's first word."""
    n = len(words.hashes)
    if n < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rolled = np.zeros(n - width + 1, np.uint64)
    for k in range(width):
        rolled = rolled * _SHINGLE_BASE + words.hashes[k : n - width + 1 + k]
    whole = np.repeat(words.rows[1:], np.diff(words.rows))[: len(rolled)] >= np.arange(len(rolled)) + width
    at = np.flatnonzero(whole)
    return mix(rolled[at]), at


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Per text the sorted distinct shingles; a text with fewer words has all of them as one."""
    hashes, at = shingles(words, width)
    cuts = np.searchsorted(at, words.rows)
    out = []
    for i in range(len(words.rows) - 1):
        if cuts[i + 1] > cuts[i]:
            out.append(np.unique(hashes[cuts[i] : cuts[i + 1]]))
        else:
            few = words.hashes[words.rows[i] : words.rows[i + 1]]
            whole = _U(0)
            with np.errstate(over="ignore"):
                for h in few:
                    whole = whole * _SHINGLE_BASE + h
            out.append(mix(np.array([whole + _U(len(few))], np.uint64)) if len(few) else np.zeros(0, np.uint64))
    return out


def byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from each position on (``len(data) - width + 1`` of them)."""
    if len(data) < width:
        return np.zeros(0, np.uint64)
    power, block, span = np.array([_WORD_BASE]), _BYTE_CODES[data], 1
    total, done = None, 0
    while True:
        if width & span:
            if total is None:
                total = block
            else:
                size = len(data) - done - span + 1
                total = total[:size] * power + block[done : done + size]
            done += span
        if 2 * span > width:
            return mix(total)
        block = block[:-span] * power + block[span:]
        power, span = power * power, 2 * span


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values
