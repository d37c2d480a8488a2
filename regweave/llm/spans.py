"""Texts of an Arrow batch as one byte array, and hashes of many spans of it at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An odd multiplier for hashes of spans, its inverse modulo 2**64, and the steps of a common 64-bit mixer.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
MIX = (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for ``i`` below ``n``, kept for the next batch."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Hash values whose every bit depends on all bits of ``h``."""
    for factor in MIX:
        h = h ^ (h >> np.uint64(33))
        h = h * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def text_hash() -> Column:
    """The hash by which a row's text is known where ids may be null or repeated; null counts as empty."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def map_texts(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` with batches of at most 8 MB, so that long texts don't fill the memory of executors."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    return df.mapInArrow(function, schema)


class Texts(NamedTuple):
    """UTF-8 bytes of consecutive texts; text ``i`` is ``data[ends[i]:ends[i + 1]]``."""

    data: np.ndarray
    ends: np.ndarray

    def prefix_sums(self) -> np.ndarray:
        """Sums from which ``span_hashes`` gets the hash of any span."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(self.data)), out=sums[1:])
        return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``starts`` to ``stops``; equal bytes give equal hashes anywhere."""
    return mixed((sums[stops] - sums[starts]) * powers(INVERSE, len(sums))[starts])


def text_slices(column: pa.Array, max_bytes: int = 600_000) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string column into runs of rows of at most ``max_bytes``, or one longer row; null counts as empty.

    Arrays that a caller derives from a run stay small, however long the batch is.
    """
    column = column.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1)
        last = min(last, len(column))
        yield first, last, Texts(data[ends[first]:ends[last]], ends[first:last + 1] - ends[first])
        first = last


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[i]`` to ``starts[i] + lengths[i] - 1`` of every ``i`` in turn."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)
