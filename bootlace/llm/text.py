"""Words and shingles of whole Arrow text columns as NumPy arrays.

Texts are read as UTF-8 bytes, so a batch of documents is split and hashed
with a few array operations and no Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20_240_229)
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_powers: dict[int, np.ndarray] = {}

#: White space of plain tokens: space, tab, line feed, vertical tab, form feed, carriage return.
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Bytes inside a normalised word: ASCII letters and digits, and every byte of a longer character.
_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Words(NamedTuple):
    """Words of a batch: 64-bit hash, row in the batch, and byte span in its text."""

    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    #: Words before each row, and after the last: row r has words first[r]:first[r + 1].
    first: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``SLICE_BYTES`` of text, or a single longer one."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = size[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(size, before + SLICE_BYTES, side="right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each row begins and the last ends. Null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(1 << max(16, int(n).bit_length()), base, np.uint64)
        have[0] = 1
        have = _powers[int(base)] = np.multiply.accumulate(have)
        if len(have) > SLICE_BYTES * 4:
            del _powers[int(base)]
    return have[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def _span_hashes(code: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.zeros(len(code) + 1, np.uint64)
    np.cumsum(code * powers(_BASE, len(code)), out=total[1:])
    return mixed((total[end] - total[start]) * powers(_BASE_INVERSE, len(code) + 1)[start])


def spans_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes in each span."""
    return _span_hashes(_BYTE_CODE[data], start, end)


def words(column: pa.Array, normalised: bool = True, lower: bool = True) -> Words:
    """Lower-cased words of each text.

    Normalised words are runs of letters and digits, with Latin-1 capitals
    lower-cased too; plain ones are whatever stands between white space, with
    only A-Z lower-cased, or nothing unless ``lower``.
    """
    data, bounds = text_bytes(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none, np.zeros(len(column) + 1, np.int64))
    solid = _WORD[data] if normalised else ~_SPACE[data]
    code = _LOWER[data] if lower else data
    if normalised:
        capital = np.zeros(len(data), bool)
        capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
        code = code + capital.astype(np.uint8) * np.uint8(32)
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= edge[1:-1] | ~solid[:-1]
    closes[:-1] &= edge[1:-1] | ~solid[1:]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    row = np.searchsorted(bounds, start, side="right") - 1
    hashes = _span_hashes(_BYTE_CODE[code], start, end)
    return Words(hashes, row, start - bounds[row], end - bounds[row], np.searchsorted(start, bounds))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` values that begin at each position, row bounds ignored."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    at = np.arange(n)
    return _span_hashes(hashes, at, at + length)


def shingles(found: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``size`` words, and their rows. A shorter
    text has one shingle of all its words; a text without words has none."""
    n = np.diff(found.first)
    row = np.repeat(np.arange(len(n)), np.maximum(n - size + 1, 0))
    runs = run_hashes(found.hash, size)
    inside = np.flatnonzero(found.row[: len(runs)] == found.row[size - 1 :]) if len(runs) else np.zeros(0, np.int64)
    short = np.flatnonzero((n > 0) & (n < size))
    if len(short):
        whole = _span_hashes(found.hash, found.first[short], found.first[short + 1])
        row, hashes = np.concatenate([row, short]), np.concatenate([runs[inside], whole])
        order = np.argsort(row, kind="stable")
        return hashes[order], row[order]
    return runs[inside], row
