"""How many units of each agency were busy at once, hour by hour."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchboard.sources.tables import SourceHistory


def home_agencies(log: DataFrame) -> DataFrame:
    """The agency named on most rows of each unit; on a tie the first, NULL last."""
    named = log.groupBy("unid", "ag_id").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct(-F.col("n"), F.col("ag_id").isNull(), "ag_id")
    return named.groupBy("unid").agg(F.min_by("ag_id", order).alias("ag_id"))


def busy_spells(log: DataFrame, until) -> DataFrame:
    """``unid``, ``since`` and ``till`` of the times between status changes at which a unit was busy."""
    states = log.groupBy("unid", "seen_from").agg(F.max(F.col("unit_status") != "AV").alias("busy"))
    following = F.lead("seen_from").over(Window.partitionBy("unid").orderBy("seen_from"))
    return (states.withColumn("till", F.coalesce(following, until)).filter("busy")
            .select("unid", F.col("seen_from").alias("since"), "till"))


def _hour(time):
    """A wall-clock time cut to its hour, whatever the session's time zone."""
    return F.expr(f"make_timestamp_ntz(year({time}), month({time}), day({time}), hour({time}), 0, 0)")


def peak_sums(changes: DataFrame) -> DataFrame:
    """Per agency and hour, the ``peak`` of the running sum of ``step`` in order of ``at``.

    Each second is summed on its own first, so that no task orders all changes of an hour.
    """
    second = F.floor(F.date_part(F.lit("minute"), "at") * 60 + F.date_part(F.lit("second"), "at"))
    # a change at the end of the hour belongs after all others
    timed = changes.withColumn("second", F.when(F.col("at") < F.expr("hour + interval 1 hour"), second).otherwise(3600))
    within = F.sum("step").over(Window.partitionBy("ag_id", "hour", "second").orderBy("at"))
    seconds = (timed.withColumn("sum", within).groupBy("ag_id", "hour", "second")
               .agg(F.max("sum").alias("high"), F.sum("step").alias("step")))
    before = F.sum("step").over(Window.partitionBy("ag_id", "hour").orderBy("second")) - F.col("step")
    return seconds.withColumn("busy", before + F.col("high")).groupBy("ag_id", "hour").agg(F.max("busy").alias("peak"))


def busy_units(history: SourceHistory, until: datetime) -> DataFrame:
    """Per agency and hour: units busy at any time in it, their busy seconds, and the most at once.

    A unit is busy unless its newest status rows all say available.  Spells are cut at
    full hours, so each hour is counted on its own.
    """
    end = F.lit(str(until)).cast("timestamp_ntz")
    log = history.unit_log(F.col("seen_from") < end).filter(F.col("unid").isNotNull()).distinct()
    hour = F.explode(F.sequence(_hour("since"), _hour("till"), F.expr("interval 1 hour")))
    pieces = (busy_spells(log, end).withColumn("hour", hour)
              .withColumn("since", F.greatest("since", "hour")).withColumn("till", F.least("till", F.expr("hour + interval 1 hour")))
              .filter("since < till").join(home_agencies(log), "unid"))
    seconds = (F.col("till") - F.col("since")).cast("interval second").cast("decimal(18,6)")
    by_unit = pieces.groupBy("ag_id", "hour", "unid").agg(F.sum(seconds).alias("seconds"))
    totals = by_unit.groupBy("ag_id", "hour").agg(F.count(F.lit(1)).alias("units"), F.sum("seconds").cast("double").alias("busy_seconds"))
    steps = F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("step")), F.struct(F.col("till").alias("at"), F.lit(-1).alias("step"))))
    changes = pieces.select("ag_id", "hour", steps.alias("change")).groupBy("ag_id", "hour", "change.at").agg(F.sum("change.step").alias("step"))
    peaks = peak_sums(changes)
    both = totals["ag_id"].eqNullSafe(peaks["ag_id"]) & (totals["hour"] == peaks["hour"])
    return totals.join(peaks, both).select(totals["ag_id"], totals["hour"], "units", "busy_seconds", "peak")
