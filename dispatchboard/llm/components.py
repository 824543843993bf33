"""Connected components of a link table by star contraction on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchboard.llm.storage import stored


def _point_to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Replace each link of a node by one to the least node of its surroundings."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
    joined = links.join(least, F.col("a") == F.col("node"))
    if larger_only:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = least.select(F.col("node").alias("a"), F.col("m").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").union(own)


def component_roots(links: DataFrame) -> DataFrame:
    """The least node that each linked node reaches: columns ``node``, ``root``.

    ``links`` has two columns of one orderable type, in any direction. A root
    itself has no row. Each pass is written to the shared folder; passes end
    once the links no longer change, after about the logarithm of the longest
    path.
    """
    a, b = (F.col(name) for name in links.columns)
    links = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        large = _point_to_least(links.union(links.select("b", "a")), larger_only=True).filter("a <> b").distinct()
        links = stored(_point_to_least(large, larger_only=False).distinct(), "links")
