"""The cycle extracts kept current while source rows arrive as a stream.

The stream side is one source table; the other tables are read as they
stand.  Results are exact whatever the batch split:

* :func:`kept_lines_stream` judges each comment line alone (stateless);
* :func:`recent_calls_stream` de-duplicates the extract rows in state,
  which holds only rows of the look-back window;
* :func:`arrived_units_stream` keeps the set of arrived units per recent
  agency call in an aggregation state;
* :func:`narratives_stream` keeps, per event, only the first lines in
  narrative order that can reach the capped text.  A batch stores its own lines
  and rebuilds the narratives of its own events; now and then one merges all.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dispatchboard.functions.rules import is_visible
from dispatchboard.functions.stamps import cutoff_stamp
from dispatchboard.functions.text import join_lines, repeat_each
from dispatchboard.operators.aggregates import first_lines
from dispatchboard.operators.filters import after, code_is, flag_set, has_text
from dispatchboard.plans.extracts import (
    call_copies,
    current_location_rows,
    event_line_heads,
    open_call_slice,
)
from dispatchboard.settings import DEFAULT_SETTINGS, BoardSettings
from dispatchboard.sources.schemas import CALL_KEY, CALLS, COMMENTS, EXTRACT_COLUMNS, UNIT_HISTORY
from dispatchboard.sources.tables import Sources
from dispatchboard.streaming.outputs import (
    complete_batches,
    is_whole,
    read_changes,
    read_latest_batch,
    write_batch,
)
from dispatchboard.streaming.sources import read_stream

NARRATIVES = StructType([StructField("eid", LongType()), StructField("num_1", StringType()),
                         StructField("ad_ts", StringType()), StructField("comments", StringType())])
UNIT_COUNTS = StructType([StructField("eid", LongType()), StructField("num_1", StringType()),
                          StructField("ag_id", StringType()), StructField("ad_ts", StringType()),
                          StructField("unit_count", LongType())])
LINE_STATE = StructType([StructField("eid", LongType()), StructField("cdts", StringType()),
                         StructField("lin_grp", COMMENTS["lin_grp"].dataType),
                         StructField("lin_ord", COMMENTS["lin_ord"].dataType),
                         StructField("comm", StringType())])


def _start(df: DataFrame, sink: str, checkpoint: str, available_now: bool,
           mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode(mode))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def kept_lines_stream(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                      file_glob: str | None = None, settings: BoardSettings = DEFAULT_SETTINGS,
                      available_now: bool = False) -> StreamingQuery:
    """Pass through comment lines no suppression rule hides; NULL lines drop."""
    lines = read_stream(spark, folder, COMMENTS, file_glob, where=has_text("comm"))
    return _start(lines.filter(is_visible(F.col("comm"), settings.rules)), sink, checkpoint,
                  available_now)


def recent_calls_stream(spark: SparkSession, folder: str, sources: Sources, as_of: datetime | str,
                        sink: str, checkpoint: str, file_glob: str | None = None,
                        settings: BoardSettings = DEFAULT_SETTINGS,
                        available_now: bool = False) -> StreamingQuery:
    """Distinct recent open calls with their current address, from a call stream."""
    cut = cutoff_stamp(as_of, settings.call_minutes)
    calls = read_stream(spark, folder, CALLS, file_glob,
                        where=flag_set("open_and_curent") & after("ad_ts", cut))
    joined = calls.join(current_location_rows(sources), "eid").select(*EXTRACT_COLUMNS)
    return _start(joined.dropDuplicates(), sink, checkpoint, available_now)


def arrived_units_stream(spark: SparkSession, folder: str, sources: Sources,
                         as_of: datetime | str, sink: str, checkpoint: str,
                         file_glob: str | None = None, settings: BoardSettings = DEFAULT_SETTINGS,
                         available_now: bool = False) -> StreamingQuery:
    """Distinct arrived units per recent open agency call, from a unit stream."""
    cut = cutoff_stamp(as_of, settings.count_minutes)
    keys = (open_call_slice(sources, cut, settings, small=False).calls
            .select("eid", "num_1", "ag_id", "ad_ts").distinct())
    units = read_stream(spark, folder, UNIT_HISTORY, file_glob,
                        where=code_is("unit_status", "AR"))
    counts = (units.join(keys, ["eid", "num_1", "ag_id"])
              .groupBy("eid", "num_1", "ag_id", "ad_ts")
              .agg(F.size(F.collect_set("unid")).cast("bigint").alias("unit_count")))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_unit_counts(spark: SparkSession, sink: str) -> DataFrame:
    return read_latest_batch(spark, sink, UNIT_COUNTS)


def narratives_stream(spark: SparkSession, folder: str, sources: Sources, as_of: datetime | str,
                      sink: str, checkpoint: str, file_glob: str | None = None,
                      settings: BoardSettings = DEFAULT_SETTINGS,
                      available_now: bool = False) -> StreamingQuery:
    """Capped narratives of recent open calls, from a comment stream.

    The lines of each batch are stored, at most ``lines_needed`` per event, and
    the narratives of the events they belong to are rebuilt from all stored
    lines; a late line takes its sorted place.  So a batch writes as much as it
    changes.  A whole batch (see :mod:`dispatchboard.streaming.outputs`) merges
    all lines stored before it and writes all narratives.
    """
    cut = cutoff_stamp(as_of, settings.call_minutes)
    calls = open_call_slice(sources, cut, settings, small=False).calls
    copies = call_copies(calls)
    events = calls.select("eid").distinct()
    lines = read_stream(spark, folder, COMMENTS, file_glob,
                        where=code_is("comm_key", 0) & has_text("comm"))
    visible = (lines.filter(is_visible(F.col("comm"), settings.rules))
               .join(events, "eid", "left_semi")
               .select("eid", "cdts", "lin_grp", "lin_ord", "comm"))
    state_root = f"{sink.rstrip('/')}/_state"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id in complete_batches(spark, sink):
            return
        whole = is_whole(batch_id)
        earlier = read_changes(spark, state_root, LINE_STATE, before=batch_id).drop("batch")
        lines = earlier.unionByName(batch) if whole else batch
        write_batch(first_lines(lines, ["eid"], settings.lines_needed), state_root, batch_id)
        own = spark.read.schema(LINE_STATE).parquet(complete_batches(spark, state_root)[batch_id])
        if not whole:
            touched = own.select("eid").distinct()
            own = own.unionByName(earlier.join(touched, "eid", "left_semi"))
        heads = event_line_heads(own, settings)
        texts = repeat_each(F.col("texts"), F.col("copies"))
        result = copies.join(heads, "eid").select(
            *CALL_KEY, join_lines(texts, settings.separator, settings.narrative_cap,
                                  settings.lines_needed).alias("comments"))
        write_batch(result, sink, batch_id)

    writer = (visible.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_narratives(spark: SparkSession, sink: str) -> DataFrame:
    """The newest narrative of every call."""
    return (read_changes(spark, sink, NARRATIVES).groupBy(*CALL_KEY)
            .agg(F.max_by("comments", "batch").alias("comments")))
