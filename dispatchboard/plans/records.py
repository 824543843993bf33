"""A lasting record of every call, kept after the board has forgotten it."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchboard.operators.aggregates import count_distinct_by
from dispatchboard.operators.filters import code_is, flag_set
from dispatchboard.plans.audits import event_texts
from dispatchboard.sources.tables import SourceHistory

RECORD_KEY = ("eid", "num_1", "ag_id", "ad_ts")
DETAILS = ("tycod", "sub_tycod", "esz", "xdts")
ADDRESS = ("estnum", "edirpre", "efeanme", "efeatyp", "xstreet1", "xstreet2")


def agreed(column: str) -> Column:
    """The value that all rows of a group have in a column, or NULL where they differ."""
    same = (F.count(column) == F.count(F.lit(1))) & (F.min(column) == F.max(column))
    return F.when(same, F.min(column)).alias(column)


def call_records(history: SourceHistory) -> DataFrame:
    """One row per call: its last details, address, narrative and arrivals.

    A detail on which the last version's rows differ, or an address part on which the
    event's current addresses do, is NULL.
    """
    versions = history.now.calls().groupBy(*RECORD_KEY, "udts").agg(*map(agreed, DETAILS))
    last = F.max_by(F.struct("udts", *DETAILS), F.struct("udts")).alias("last")  # NULL sorts lowest in a struct
    calls = versions.groupBy(*RECORD_KEY).agg(last).select(*RECORD_KEY, "last.*")
    places = history.now.locations(flag_set("curent")).groupBy("eid").agg(*map(agreed, ADDRESS))
    call = ["eid", "num_1", "ag_id"]
    arrivals = history.unit_log(code_is("unit_status", "AR"))
    first = arrivals.groupBy(*call).agg(F.min("seen_from").alias("first_arrival"))
    units = count_distinct_by(arrivals, call, "unid", "unit_count").join(first, call)
    texts = event_texts(history.now)
    return (calls.join(places, "eid", "left").join(texts, "eid", "left").join(units, call, "left")
            .select(*RECORD_KEY, "tycod", "sub_tycod", "esz", "udts", "xdts", *ADDRESS, "comments",
                    F.coalesce("unit_count", F.lit(0)).alias("unit_count"), "first_arrival"))


class CallArchive:
    """Call records below ``root``; each run adds its own, and the newest of a call counts.

    No run reads or rewrites what earlier ones wrote, so adding a day costs that day.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def add(self, records: DataFrame) -> None:
        records.write.parquet(f"{self.root}/run={datetime.now(UTC):%Y%m%dT%H%M%S%f}")

    def read(self) -> DataFrame:
        rows = self.spark.read.parquet(self.root)
        rest = [c for c in rows.columns if c not in (*RECORD_KEY, "run")]
        newest = rows.groupBy(*RECORD_KEY).agg(F.max_by(F.struct(*rest), "run").alias("newest"))
        return newest.select(*RECORD_KEY, "newest.*")
