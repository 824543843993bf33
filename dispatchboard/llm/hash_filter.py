"""A filter of fixed size that tells which 64-bit hashes a table may hold.

Tasks use it to leave out rows that a later join would drop, before these are
shuffled. It never misses a hash of the table. The more hashes it was built from,
the more others it lets through, so the join stays what decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

FILTER_BITS = 24


def _slots(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two positions of each code in the filter."""
    bits = codes.view(np.uint64)
    return (bits >> np.uint64(64 - FILTER_BITS)).astype(np.int64), (bits & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)


def hash_filter(hashes: DataFrame, parts: int = 8) -> np.ndarray:
    """The filter over a table of one column: a byte for each eight slots."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken = np.zeros(1 << FILTER_BITS, bool)
        for batch in batches:
            for slots in _slots(batch.column(0).to_numpy()):
                taken[slots] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(taken).tobytes()], pa.binary())], names=["taken"])

    taken = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for row in hashes.repartition(parts).mapInArrow(mark, "taken binary").toLocalIterator():
        taken |= np.frombuffer(row.taken, np.uint8)
    return taken


def may_hold(taken: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which of some hashes the table may hold."""
    found = np.ones(len(codes), bool)
    for at in _slots(codes):
        found[found] = (taken[at[found] >> 3] >> (7 - (at[found] & 7)).astype(np.uint8)) & 1 == 1
    return found
