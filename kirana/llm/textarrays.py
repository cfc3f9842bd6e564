"""Words, word hashes and shingles of whole Arrow batches of text, computed without a loop per word.

A word is a run of bytes other than space and the five ASCII control blanks (tab to carriage
return); a word never crosses from one text into the next.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 512 << 10  # hashing takes about 50 times this much memory
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POINT = np.uint64(0xD1342543DE82EF95)  # odd, so that its powers can be divided out again


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    v = values.astype(np.uint64)
    v = (v ^ (v >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    v = (v ^ (v >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]
_powers = {}


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < size:
        known = np.full(max(size, 1 << 16), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:size]


_INVERSE = np.uint64(pow(int(_POINT), -1, 1 << 64))


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        ends = np.cumsum(np.diff(text_buffers(batch.column(column))[1]))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


class Recent(dict):
    """Results by text, of the last ``size`` texts at least; texts asked for since then stay, so frequent ones are kept."""

    def __init__(self, size: int):
        super().__init__()
        self.size, self.older = size, {}

    def lacking(self, texts: set[str]) -> set[str]:
        """Those of the ``texts`` that have no result yet; those of the others stay at least until the next call."""
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        unknown = texts.difference(self)
        again = unknown.intersection(self.older)
        self.update(zip(again, map(self.older.__getitem__, again)))
        return unknown - again


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 offsets of its texts, without copying."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1]
    if not len(offsets):
        offsets = np.zeros(1, kind)
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


class Words:
    """The words of a text column: ``starts`` and ``ends`` in ``data``, and ``of[i]:of[i + 1]`` for text i."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = text_buffers(column)
        solid = ~_BLANK[self.data]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        first[edges] = solid[edges]
        last[edges - 1] = solid[edges - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.of = np.searchsorted(self.starts, self.offsets)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """One 64-bit hash per word; with ``fold_case``, A-Z count as a-z."""
        size = len(self.data)
        sums = np.zeros(size + 1, np.uint64)
        values = (_FOLDED_VALUE if fold_case else _BYTE_VALUE)[self.data]
        np.cumsum(values * _power_table(_POINT, size), out=sums[1:])
        within = (sums[self.ends] - sums[self.starts]) * _power_table(_INVERSE, size + 1)[self.starts]
        return mix(within + (self.ends - self.starts).astype(np.uint64))


def windows(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The hash of every run of ``size`` words; empty if there are fewer words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:count].copy()
    for i in range(1, size):
        total = total * _STEP + hashes[i:i + count]
    return mix(total)


def shingle_set(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingles of one text; a shorter text is one shingle, an empty one has none."""
    if not len(hashes):
        return np.zeros(0, np.uint64)
    return np.unique(windows(hashes, min(size, len(hashes))))
