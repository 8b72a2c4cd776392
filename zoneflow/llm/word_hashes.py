"""Hashes of words and of runs of words, computed for many texts at once.

The hash of a run v[s:e] is the sum of v[i] * B**(i - s) modulo 2**64, taken from
one running sum over all values, then mixed. Equal runs have equal hashes wherever
they stand.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Values one running sum covers, which bounds the memory beside the texts themselves.
SPAN = 1 << 20
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value's information over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1), modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        factors = np.full(max(n, SPAN + 1), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[s:e] for each start and end; both ascend. Byte values stand for themselves."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, low + SPAN, side="right")))
        part = values[low:int(ends[j - 1])]
        if part.dtype == np.uint8:
            part = BYTE_VALUES[part]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers(BASE, len(part)), out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[e] - sums[s]) * powers(INVERSE, len(part) + 1)[s]
        i = j
    return mix(out)


def window_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive codes."""
    starts = np.arange(max(0, len(codes) - length + 1))
    return run_hashes(codes, starts, starts + length)


def smallest_in(values: np.ndarray, width: int, pick: Callable = np.minimum) -> np.ndarray:
    """The smallest (or largest) of each ``width`` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
        reach += step
    return values


def minimisers(hashes: np.ndarray, width: int, inside: np.ndarray) -> np.ndarray:
    """Places of the hashes that are the smallest of some ``width`` consecutive ones, among
    the stretches that ``inside`` allows. Equal stretches have equal places chosen in them."""
    if not len(inside):
        return np.zeros(0, np.int64)
    least = np.zeros(len(inside) + 2 * (width - 1), np.uint64)
    least[width - 1:width - 1 + len(inside)] = np.where(inside, smallest_in(hashes, width), 0)
    return np.flatnonzero(smallest_in(least, width, np.maximum) == hashes)


class Texts:
    """The white-space separated words of a column of texts, in one sequence.

    ``codes``: each word's hash; ``first``: where each text's words begin in the
    sequence, with its end as last entry; ``starts``, ``ends``: the words' bytes in ``data``.
    """

    def __init__(self, column: pa.ChunkedArray | pa.Array):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
        # A line end after each text keeps its last word apart from the next text's first.
        joined = pc.binary_join_element_wise(pc.fill_null(column.cast(pa.large_string()), ""),
                                             *pa.array(["", "\n"], pa.large_string()))
        if len(joined):
            _, offsets, data = joined.buffers()
            bounds = np.frombuffer(offsets, np.int64)[joined.offset:joined.offset + len(joined) + 1]
            self.data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
            bounds = bounds - bounds[0]
        else:
            self.data, bounds = np.zeros(0, np.uint8), np.zeros(1, np.int64)
        blank = np.ones(len(self.data) + 1, bool)
        blank[1:] = (self.data == 32) | ((self.data >= 9) & (self.data <= 13))
        turns = np.flatnonzero(blank[1:] != blank[:-1])
        self.starts, self.ends = turns[::2], turns[1::2]
        self.codes = run_hashes(self.data, self.starts, self.ends)
        self.first = np.searchsorted(self.starts, bounds)

    def within(self, length: int) -> np.ndarray:
        """For each run of ``length`` words of the sequence, whether one text holds it."""
        inside = np.ones(max(0, len(self.codes) - length + 1), bool)
        for back in range(1, length):
            cut = self.first[1:-1] - back
            inside[cut[(cut >= 0) & (cut < len(inside))]] = False
        return inside
