"""Words and word shingles of whole Arrow text columns, hashed with numpy.

Operators that compare texts by their words (near copies, benchmark leaks,
repeated passages, repeated lines) run inside ``mapInArrow`` tasks. Each
record batch is cut into runs of rows of about ``CHUNK_BYTES`` of text, so
the memory of a task stays small however large its partition is; a single
longer text forms a run of its own.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. NULL texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one mapping)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def seeds(n: int, salt: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(salt << 20)) | np.uint64(1)


EXACT_VALUES = seeds(256, 1)
BYTE_VALUES = EXACT_VALUES[LOWER]
POSITION_FACTOR = int(seeds(1, 2)[0])
SHINGLE_FACTORS = seeds(4096, 3)


@dataclass
class Run:
    """The words of rows ``first_row`` to ``first_row + len(counts)`` of a batch.

    ``starts`` and ``ends`` are byte positions in ``data``; ``row_start`` holds
    the position where each row's text begins (one more entry than rows).
    """

    first_row: int
    data: np.ndarray
    row_start: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @property
    def first_word(self) -> np.ndarray:
        """Index of each row's first word, and the number of words at the end."""
        return np.concatenate([[0], np.cumsum(self.counts)])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column; NULL counts as an empty text."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    return np.frombuffer(body, dtype=np.uint8) if body else np.zeros(0, np.uint8), offsets


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, byte_values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each span of bytes, lower-cased unless ``byte_values`` tells letters apart.

    It is worked out for a bounded number of bytes at a time.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(ends, starts[low] + CHUNK_BYTES, side="right")))
        size = ends[low:high] - starts[low:high]
        first = np.cumsum(size) - size
        offset = np.arange(int(size.sum())) - np.repeat(first, size)
        powers = np.full(int(size.max()), POSITION_FACTOR, dtype=np.uint64)
        np.cumprod(powers, out=powers)
        values = byte_values[data[offset + np.repeat(starts[low:high], size)]] * powers[offset]
        # A plain sum of these products gives some different words the same hash, whatever the factor.
        values ^= values >> np.uint64(32)
        values ^= values << np.uint64(31)
        out[low:high] = np.add.reduceat(values, first)
        low = high
    return mix(out)


def runs(column: pa.Array) -> Iterator[Run]:
    """Cut a text column into runs of whole rows and find the words of each."""
    data, offsets = text_buffers(column)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        part = data[offsets[row] : offsets[stop]]
        row_start = offsets[row : stop + 1] - offsets[row]
        inside = ~IS_SPACE[part]
        before = np.zeros(len(part) + 1, dtype=bool)
        before[1:] = inside
        before[row_start] = False  # a text's first word begins there even if the text before it ends in a word
        starts = np.flatnonzero(inside & ~before[:-1])
        after = np.zeros(len(part) + 1, dtype=bool)
        after[:-1] = inside
        after[row_start] = False
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        counts = np.diff(np.searchsorted(starts, row_start))
        yield Run(row, part, row_start, starts, ends, hash_spans(part, starts, ends), counts)
        row = stop


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` values in a row, ignoring where texts end."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total += values[i : i + n] * SHINGLE_FACTORS[i]
    return mix(total)


def shingles(run: Run, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, count per row) of the ``size``-word shingles of each row, in text order.

    A row with fewer words has one shingle, its whole word sequence, or none
    when ``short`` is false. A row without words has none.
    """
    counts = np.maximum(run.counts - size + 1, 0)
    lacking = (run.counts > 0) & (counts == 0)
    every = windows(run.hashes, size)
    whole = np.zeros(len(run.hashes), dtype=bool)
    first = run.first_word
    left = np.repeat(first[1:], run.counts) - np.arange(len(run.hashes))
    whole[left >= size] = True
    found = every[whole[: len(every)]]
    if not short or not lacking.any():
        return found, counts
    counts = counts + lacking
    out = np.empty(int(counts.sum()), dtype=np.uint64)
    is_short = np.repeat(lacking, counts)
    out[~is_short] = found
    out[is_short] = [
        int(windows(run.hashes[first[i] : first[i + 1]], int(run.counts[i]))[0]) ^ int(run.counts[i])
        for i in np.flatnonzero(lacking)
    ]
    return out, counts


def distinct(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct values of each row in ascending order, their count); ``values`` is sorted in place."""
    edge = np.concatenate([[0], np.cumsum(counts)])
    for low, high in zip(edge[:-1], edge[1:]):
        values[low:high].sort()
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[edge[:-1][counts > 0]] = True
    return values[fresh], np.bincount(np.repeat(np.arange(len(counts)), counts)[fresh], minlength=len(counts))
