"""Many texts as one flat byte array, with words, lines and their hashes found by numpy.

Arrow already holds a batch of strings as UTF-8 bytes and offsets.  Working on
those bytes finds the words of thousands of texts in a few array operations,
without making a Python string for any of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text worked on at once.  One longer text is still one slice.
SLICE_BYTES = 1 << 20

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_SYMBOLS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.int64).astype(_U64) | _U64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_SYMBOLS = _SYMBOLS[_LOWER]

# Words that end at ASCII white space only.
SPACED_WORDS = np.ones(256, dtype=bool)
SPACED_WORDS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
# Words of ASCII letters, digits and all characters beyond ASCII.
PLAIN_WORDS = np.zeros(256, dtype=bool)
PLAIN_WORDS[0x30:0x3A] = PLAIN_WORDS[0x41:0x5B] = PLAIN_WORDS[0x61:0x7B] = PLAIN_WORDS[0x80:] = True

_powers: dict[str, np.ndarray] = {}


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, or of its inverse, modulo 2**64."""
    have = _powers.get(kind)
    if have is None or len(have) < n:
        step = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        factors = np.full(max(n, 2 * SLICE_BYTES), step, dtype=_U64)
        factors[0] = 1
        have = np.cumprod(factors, dtype=_U64)
        if n <= 2 * SLICE_BYTES:
            _powers[kind] = have
    return have[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    values = values ^ (values >> _U64(32))
    values = values * _U64(0xD6E8FEB86659FD93)
    values ^= values >> _U64(32)
    values *= _U64(0xD6E8FEB86659FD93)
    return values ^ (values >> _U64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]``; equal runs hash alike wherever they stand."""
    total = np.zeros(len(values) + 1, dtype=_U64)
    np.multiply(values, _power("up", len(values)), out=total[1:])
    np.cumsum(total, out=total)
    return mix((total[ends] - total[starts]) * _power("down", len(values) + 1)[starts])


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` values, by the run's first position."""
    n = max(0, len(values) - width + 1)
    out = np.zeros(n, dtype=_U64)
    for k in range(width):
        out = out * _U64(_BASE) + values[k : k + n]
    return mix(out)


@dataclass
class FlatText:
    """``data`` holds all texts; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        total = np.zeros(len(marked) + 1, dtype=np.int64)
        np.cumsum(marked, out=total[1:])
        return np.diff(total[self.bounds])

    def spans(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every longest run of marked bytes inside one text."""
        n = len(member)
        before = np.zeros(n + 1, dtype=bool)
        before[1:] = member
        after = np.zeros(n + 1, dtype=bool)
        after[:n] = member
        edges = self.bounds
        before[edges] = False
        starts = np.flatnonzero(after[:n] & ~before[:n])
        after[edges] = False
        ends = np.flatnonzero(member & ~after[1:]) + 1
        return starts, ends

    def per_text(self, starts: np.ndarray) -> np.ndarray:
        """Index of the first span of each text, and one past the last, given ascending span starts."""
        return np.searchsorted(starts, self.bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; with ``lower``, A-Z count as a-z."""
        return span_hashes((_LOWER_SYMBOLS if lower else _SYMBOLS)[self.data], starts, ends)


def flat_text(column: pa.Array) -> FlatText:
    """The texts of an Arrow string column as one array; NULL counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if pa.types.is_large_string(column.type):
        kind = np.int64
    elif pa.types.is_string(column.type):
        kind = np.int32
    else:
        column, kind = column.cast(pa.large_string()), np.int64
    if len(column) == 0:
        return FlatText(np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64))
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return FlatText(flat[bounds[0] : bounds[-1]], bounds - bounds[0])


def lower_strings(flat: FlatText, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given spans, A-Z as a-z, as an Arrow string array."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    data = flat.data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
    data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data.astype(np.uint8)))


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into pieces that hold about ``size`` bytes of ``column``, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        bounds = flat_text(batch.column(column)).bounds
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end
