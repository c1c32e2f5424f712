"""Arrow text columns as byte arrays: slices, words and 64-bit hashes for numpy.

The operators read text in Arrow batches. Each batch is cut into slices of a few
megabytes, so that temporary arrays stay small however many rows a batch holds;
only a text longer than the slice size makes a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def text_slices(column: pa.Array, size: int = SLICE_BYTES
                ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, offsets) for runs of rows of at most ``size`` bytes.

    NULL counts as empty. A longer text forms a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield slice(at, end), data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE), np.full(n, _INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the input moves every bit of the result."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the runs without separators; none crosses two texts."""
    inside = ~separators[data]
    left, right = np.zeros((2, len(data) + 1), dtype=bool)
    left[1:], right[:-1] = inside, inside
    left[offsets] = right[offsets] = False  # texts have no neighbours
    starts = np.flatnonzero(inside & ~left[:-1])
    ends = np.flatnonzero(inside & ~right[1:]) + 1
    return starts, ends


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal spans have equal hashes."""
    size = 1 << max(21, int(len(data)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES
          ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in order, A-Z lower-cased, and where each text's words begin."""
    data = LOWER[data]
    starts, ends = word_spans(data, offsets, separators)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each i; 0 for an empty range."""
    out = np.zeros(len(bounds) - 1, dtype=np.float64)
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full], dtype=np.float64)
    return out


def extended(df: DataFrame, added: str) -> T.StructType:
    """The schema of ``df`` with the columns of the DDL string ``added`` behind it."""
    return T.StructType([*df.schema.fields, *T.StructType.fromDDL(added).fields])
