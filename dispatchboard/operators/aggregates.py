"""Aggregations: whole-row distinct, exact distinct counts and ordered lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchboard.functions.text import line_order_columns, line_sort_struct, ordered_texts
from dispatchboard.session import raise_conf_floor


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Whole-row DISTINCT over ``cols``; NULLs count as equal."""
    return df.select(*cols).distinct()


def count_distinct_by(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Exact number of distinct non-NULL ``col`` per key; 0 when all are NULL."""
    return df.groupBy(*keys).agg(F.count_distinct(F.col(col)).alias(name))


def first_lines(lines: DataFrame, group: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` lines of every group in narrative order.

    Planned as ``row_number() <= n``, which the optimizer turns into a
    map-side group limit: each task forwards at most ``n`` lines per group
    to the shuffle, so one huge event cannot flood a single reducer.
    """
    raise_conf_floor(lines.sparkSession, "spark.sql.optimizer.windowGroupLimitThreshold", n)
    w = Window.partitionBy(*group).orderBy(*line_order_columns())
    return (lines.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") <= n).drop("_rank"))


def ordered_collect(lines: DataFrame, group: Sequence[str], name: str = "texts") -> DataFrame:
    """Per group, the array of line texts in narrative order, repeats kept."""
    return (lines.groupBy(*group)
            .agg(F.collect_list(line_sort_struct()).alias("_lines"))
            .select(*group, ordered_texts(F.col("_lines")).alias(name)))
