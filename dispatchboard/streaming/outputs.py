"""Exactly-once result folders for ``foreachBatch`` sinks.

A batch writes its output to ``<root>/batch-<id>-<token>`` in one job; the
folder counts once the job's ``_SUCCESS`` marker exists.  A replayed batch
whose folder is complete writes nothing; an incomplete one is ignored and a
new folder is written beside it.

A batch may hold only what it changed.  Then every :data:`WHOLE_EVERY`-th batch
holds everything, so that readers never need more than that many folders.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WHOLE_EVERY = 16


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return jvm, path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def complete_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """Complete batch folders by batch id."""
    jvm, path, fs = _fs(spark, root)
    if not fs.exists(path):
        return {}
    found: dict[int, str] = {}
    for status in fs.listStatus(path):
        parts = status.getPath().getName().split("-")
        if len(parts) == 3 and parts[0] == "batch" and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            batch = int(parts[1])
            name = f"{root.rstrip('/')}/{status.getPath().getName()}"
            found[batch] = min(found.get(batch, name), name)
    return found


def write_batch(df: DataFrame, root: str, batch_id: int) -> str | None:
    """Write one batch's output unless that batch is already complete."""
    if batch_id in complete_batches(df.sparkSession, root):
        return None
    path = f"{root.rstrip('/')}/batch-{batch_id:09d}-{uuid.uuid4().hex[:10]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest_batch(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Output of the newest complete batch; empty when there is none."""
    done = complete_batches(spark, root)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(done[max(done)])


def is_whole(batch_id: int) -> bool:
    """Whether a batch must hold everything, not only what it changed."""
    return batch_id % WHOLE_EVERY == 0


def read_changes(spark: SparkSession, root: str, schema: StructType,
                 before: int | None = None) -> DataFrame:
    """Rows of the newest whole batch and of all later ones, with their
    ``batch``; only batches before ``before`` count when it is given."""
    done = {b: p for b, p in complete_batches(spark, root).items() if before is None or b < before}
    start = max(filter(is_whole, done), default=0)
    parts = [spark.read.schema(schema).parquet(path).withColumn("batch", F.lit(b).cast("long"))
             for b, path in sorted(done.items()) if b >= start]
    if not parts:
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(0).cast("long"))
    return reduce(DataFrame.unionByName, parts)
