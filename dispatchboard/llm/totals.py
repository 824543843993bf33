"""Sums of arrays over all rows of a table, added up in the tasks first."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def array_total(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...], kind: str = "double") -> np.ndarray:
    """The sum of ``measure`` over all batches of ``rows``, an array of ``shape``.

    Every task sends one array, whatever the number of its rows; ``kind`` is
    ``long`` for exact sums or ``double``.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64 if kind == "long" else np.float64)
        for batch in batches:
            total += measure(batch)
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(total.ravel()[places])], names=["place", "value"])

    total = np.zeros(shape, np.int64 if kind == "long" else np.float64)
    for row in rows.mapInArrow(partial, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toLocalIterator():
        total.flat[row.place] = row.value
    return total
