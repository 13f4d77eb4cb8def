"""Vectorised hashes of the words and byte strings of many texts at once.

Python runs once per slice of documents, and per word only for the few very
long ones: a slice's bytes are one numpy array, and the hash of any range of it
comes from two prefix sums (a polynomial over random 64-bit values, modulo 2**64).
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 19
_LONG_WORD = 64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUE = np.random.default_rng(1).integers(0, 1 << 64, 256, dtype=np.uint64)
_BYTE_VALUE_LOWER = _BYTE_VALUE.copy()
_BYTE_VALUE_LOWER[65:91] = _BYTE_VALUE[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = 1 << max(20, (n - 1).bit_length())
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each value over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RangeHash:
    """Hashes of ranges of a sequence of 64-bit values, in constant time each."""

    def __init__(self, values: np.ndarray):
        powers, self._inverse = _power_tables(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of the window of ``length`` values at each possible start."""
        n = len(self._sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[length:] - self._sums[:n]) * self._inverse[:n])


def byte_hash(data: np.ndarray, lower: bool = False) -> RangeHash:
    return RangeHash((_BYTE_VALUE_LOWER if lower else _BYTE_VALUE)[data])


def word_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of each word, with A-Z in lower case if ``lower``.

    Long words get a digest: two that repeat regular patterns, such as abba
    baab, can differ and still have equal polynomials modulo 2**64.
    """
    found = byte_hash(data, lower).of(starts, ends)
    for i in np.flatnonzero(ends - starts > _LONG_WORD):
        word = data[starts[i] : ends[i]].tobytes()
        found[i] = int.from_bytes(blake2b(word.lower() if lower else word, digest_size=8).digest(), "little")
    return found


def joined_hash(before: np.ndarray, after: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``RangeHash.of`` for ranges given as rows of bytes around a position.

    ``before`` holds the bytes to the left, nearest first, and ``after`` those
    to the right; ``lengths`` has how many of each belong to the range.
    """
    powers, inverse = _power_tables(before.shape[1] + after.shape[1] + 2)
    total = np.zeros(len(lengths), np.uint64)
    for column in range(before.shape[1]):
        total += np.where(column < lengths[:, 0], _BYTE_VALUE[before[:, column]] * inverse[column + 1], np.uint64(0))
    for column in range(after.shape[1]):
        total += np.where(column < lengths[:, 1], _BYTE_VALUE[after[:, column]] * powers[column], np.uint64(0))
    return mix(total * powers[lengths[:, 0]])


class Slice:
    """Some whole documents: their bytes, where each begins, and their row numbers."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first_row: int):
        self.data, self.offsets, self.first_row = data, offsets, first_row

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def rows(self) -> slice:
        return slice(self.first_row, self.first_row + len(self))

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and the document (in the slice) that holds it.

        A word is a maximal run of bytes other than the space and 0x09 to 0x0D.
        """
        space = _IS_SPACE[self.data]
        edge = np.ones(len(space) + 1, bool)
        edge[1:] = False
        edge[self.offsets] = True
        starts = np.flatnonzero(~space & (edge[:-1] | np.concatenate(([True], space[:-1]))))
        ends = np.flatnonzero(~space & (edge[1:] | np.concatenate((space[1:], [True])))) + 1
        return starts, ends, np.searchsorted(self.offsets, starts, "right") - 1


def as_binary(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The UTF-8 bytes of a text column as one array; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    return pc.fill_null(texts.cast(pa.large_binary()), b"")


def slices(texts: pa.Array, limit: int = _SLICE_BYTES) -> Iterator[Slice]:
    """Cut a binary column into runs of whole documents of about ``limit`` bytes."""
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Slice(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], row)
        row = end


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each window of ``width`` values, by doubling the width."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def joined_runs(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept bytes of every document, and the new offsets."""
    kept_before = np.concatenate(([0], np.cumsum(keep)))
    return data[keep], kept_before[offsets]


def binary_array(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow text or binary array over the given bytes."""
    large = pa.types.is_large_string(kind) or pa.types.is_large_binary(kind)
    ends = np.ascontiguousarray(offsets, np.int64 if large else np.int32)
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])
