"""Size-checked broadcast.

A side is broadcast only after its row count has been measured under a
bound; above it the join stays a shuffle join (and adaptive execution may
still re-plan it at run time).  The frames checked here are narrow key sets
of the look-back slices, so the count is one cheap, pushed-down scan.

The same job also takes the smallest and largest join key of a side that
proves small.  Those bounds are an exact pre-filter for the large tables
joined to it (see :class:`Measured`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measured:
    """Verdict of one size check.

    ``small`` says the side has at most the bound's rows.  Only then are
    ``low`` and ``high`` known: the least and greatest non-NULL key
    (both None when no row has a key).
    """

    small: bool
    low: int | None = None
    high: int | None = None

    def key_filter(self, key: str) -> Column | None:
        """Rows of another table that can still meet this side on ``key``.

        Exact for an inner or semi join on ``key``: a row outside
        [low, high] matches nothing.  The bounds are literals, so a Parquet
        scan receives them as pushed filters and skips row groups whose key
        statistics lie outside.  None when the side was not measured small.
        """
        if not self.small:
            return None
        if self.low is None:
            return F.lit(False)
        return F.col(key).between(F.lit(self.low), F.lit(self.high))


def measure(df: DataFrame, max_rows: int, key: str) -> Measured:
    """Count ``df`` and take the range of ``key`` in one job.

    Every task sends one row of partial results, whatever the size of ``df``.
    """
    row = df.agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("low"),
                 F.max(key).alias("high")).first()
    if row.n > max_rows:
        return Measured(False)
    return Measured(True, row.low, row.high)


def maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    """Mark ``df`` for broadcast when its size has been checked as small."""
    return F.broadcast(df) if small else df
