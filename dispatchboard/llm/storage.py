"""Intermediate tables in the shared folder, so that lost executors cost little."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dispatchboard.session import new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: its lineage ends here."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
