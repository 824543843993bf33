"""Staging tables: append a cycle extract, read it back, empty it.

Tables live in a catalog database whose location is a shared folder, so
they are managed tables that ``TRUNCATE TABLE`` empties while keeping the
schema.  A refresh does not need them (its stages pipeline in one plan); they
serve readers that want each cycle's extracts as tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def create_stage(spark: SparkSession, table: str, schema: StructType) -> None:
    """Create an empty Parquet staging table with ``schema``."""
    spark.createDataFrame([], schema).write.format("parquet").saveAsTable(table)


def stage_append(df: DataFrame, table: str) -> None:
    """INSERT INTO ... SELECT: append a result to a staging table."""
    df.write.insertInto(table)


def stage_reset(spark: SparkSession, table: str) -> None:
    """TRUNCATE: empty a staging table, keeping its schema."""
    spark.sql(f"TRUNCATE TABLE {table}")
