"""Runnable jobs: each takes a session and the folder holding the tables.

Every job reads the dispatch tables in ``folder`` (``calls``, ``locations``,
``comments``, ``unit_history``, ``board`` and ``ticks``, one Parquet file
each) and returns a DataFrame.  Jobs that write (board versions, staging
tables, quarantines, stream sinks) do so in a fresh folder below the
session's shared folder (``spark.checkpoint.dir``) and return what they wrote,
read back.

``as_of`` is the wall-clock time of a refresh; it defaults to
``DEFAULT_AS_OF``, a mid-morning refresh of the sample day.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchboard.functions.stamps import as_datetime, cutoff_stamp
from dispatchboard.operators.merge import drop_closed as drop_closed_rows
from dispatchboard.operators.merge import expire, merge_comments, merge_unit_counts, upsert
from dispatchboard.plans import audits, corrections, extracts, live_reports, records, replay, workload
from dispatchboard.plans.refresh import cycle_extracts, run_refresh
from dispatchboard.plans.replay import Schedule, advance
from dispatchboard.session import new_run_folder
from dispatchboard.settings import DEFAULT_SETTINGS
from dispatchboard.sources import staging
from dispatchboard.sources.publish import publish_newest
from dispatchboard.sources.schemas import BOARD_COLUMNS, CALL_KEY, COMMENTS
from dispatchboard.sources.store import BoardStore
from dispatchboard.sources.tables import SourceHistory, Sources, read_board, read_ticks, table_path
from dispatchboard.streaming.alerts import AlertLog
from dispatchboard.streaming.board_stream import maintain_board, tick_stream
from dispatchboard.streaming.extracts import (
    arrived_units_stream,
    kept_lines_stream,
    narratives_stream,
    read_narratives,
    read_unit_counts,
    recent_calls_stream,
)

DEFAULT_AS_OF = datetime(2026, 2, 3, 10, 0, 0)


def _sources(spark: SparkSession, folder: str) -> Sources:
    return Sources.from_folder(spark, folder)


def _board(spark: SparkSession, folder: str) -> DataFrame:
    return read_board(spark, table_path(folder, "board"))


def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_ticks(spark, table_path(folder, "ticks"))


# --------------------------------------------------------------- loads, views

def load_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The calls table with its declared schema, '' read as NULL."""
    return _sources(spark, folder).calls()


def load_locations(spark: SparkSession, folder: str) -> DataFrame:
    return _sources(spark, folder).locations()


def load_comments(spark: SparkSession, folder: str) -> DataFrame:
    return _sources(spark, folder).comments()


def load_unit_history(spark: SparkSession, folder: str) -> DataFrame:
    return _sources(spark, folder).unit_history()


def lookback_calls(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                   minutes: int = 8) -> DataFrame:
    """Call rows created in the ``minutes`` before ``as_of``."""
    return audits.lookback_calls(_sources(spark, folder), as_of, minutes)


def open_calls(spark: SparkSession, folder: str) -> DataFrame:
    return audits.open_calls(_sources(spark, folder))


def current_locations(spark: SparkSession, folder: str) -> DataFrame:
    return audits.current_locations(_sources(spark, folder))


def plain_comment_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audits.plain_comment_lines(_sources(spark, folder))


def arrived_unit_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.arrived_unit_rows(_sources(spark, folder))


def kept_comment_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audits.kept_comment_lines(_sources(spark, folder))


def suppressed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audits.suppressed_lines(_sources(spark, folder))


def rule_hits(spark: SparkSession, folder: str) -> DataFrame:
    return audits.rule_hits(_sources(spark, folder))


def stamp_parts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.stamp_parts(_sources(spark, folder))


def tick_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    return audits.tick_cutoffs(_ticks(spark, folder))


# ----------------------------------------------------------------- extracts

def recent_calls(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return extracts.recent_calls(_sources(spark, folder), as_of)


def call_narratives(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return extracts.call_narratives(_sources(spark, folder), as_of)


def arrived_units(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return extracts.arrived_units(_sources(spark, folder), as_of)


def ordered_call_lines(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return extracts.ordered_call_lines(_sources(spark, folder), as_of)


def narrative_truncations(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return extracts.narrative_truncations(_sources(spark, folder), as_of)


def event_narratives(spark: SparkSession, folder: str) -> DataFrame:
    return audits.event_narratives(_sources(spark, folder))


def late_comment_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_comment_lines(_sources(spark, folder))


def lost_calls(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return audits.lost_calls(_sources(spark, folder), as_of)


def duplicate_call_keys(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return audits.duplicate_call_keys(_sources(spark, folder), as_of)


def call_locations(spark: SparkSession, folder: str) -> DataFrame:
    return audits.call_locations(_sources(spark, folder))


def call_comment_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audits.call_comment_lines(_sources(spark, folder))


def call_unit_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.call_unit_rows(_sources(spark, folder))


def arrived_units_all(spark: SparkSession, folder: str) -> DataFrame:
    return audits.arrived_units_all(_sources(spark, folder))


# ------------------------------------------------------------------- checks

def orphan_comments(spark: SparkSession, folder: str) -> DataFrame:
    return audits.orphan_comments(_sources(spark, folder))


def orphan_unit_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.orphan_unit_rows(_sources(spark, folder))


def null_key_calls(spark: SparkSession, folder: str) -> DataFrame:
    return audits.null_key_calls(_sources(spark, folder))


def units_arrived_per_event(spark: SparkSession, folder: str) -> DataFrame:
    return audits.units_arrived_per_event(_sources(spark, folder))


def approx_units_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    return audits.approx_units_by_agency(_sources(spark, folder))


def approx_units_per_event(spark: SparkSession, folder: str) -> DataFrame:
    return audits.approx_units_per_event(_sources(spark, folder))


def conflicting_locations(spark: SparkSession, folder: str) -> DataFrame:
    return audits.conflicting_locations(_sources(spark, folder))


def duplicate_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_source_rows(_sources(spark, folder))


def check_board(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Invariant breaches of the stored board at ``as_of``."""
    return audits.check_board(_board(spark, folder), as_of)


def quarantine_bad_stamps(spark: SparkSession, folder: str) -> DataFrame:
    """Count bad stamps per table, column and value; write the bad rows whole
    to a quarantine folder first."""
    tables = {"calls": _sources(spark, folder).calls(),
              "comments": _sources(spark, folder).comments(),
              "board": _board(spark, folder)}
    run = new_run_folder(spark, "quarantine")
    for name, rows in audits.bad_stamp_rows(tables).items():
        rows.write.parquet(f"{run}/{name}")
    return audits.bad_stamp_counts(tables)


# ------------------------------------------------------------- board merges

def upsert_calls(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The stored board after upserting the call extract; refused keys are
    written to a quarantine folder."""
    sources = _sources(spark, folder)
    ex = cycle_extracts(sources, as_of, cache=False)
    board, conflicts = upsert(_board(spark, folder), ex.calls)
    conflicts.write.parquet(f"{new_run_folder(spark, 'conflicts')}/as_of")
    return board


def merge_narratives(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    narratives = extracts.call_narratives(_sources(spark, folder), as_of)
    return merge_comments(_board(spark, folder), narratives)


def merge_unit_counts_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    counts = extracts.arrived_units(_sources(spark, folder), as_of)
    return merge_unit_counts(_board(spark, folder), counts)


def drop_closed(spark: SparkSession, folder: str) -> DataFrame:
    return drop_closed_rows(_board(spark, folder))


def expire_board(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return expire(_board(spark, folder), cutoff_stamp(as_of, DEFAULT_SETTINGS.retention_minutes))


# ------------------------------------------------------------------ refresh

def _store(spark: SparkSession, folder: str, name: str) -> tuple[BoardStore, str]:
    run = new_run_folder(spark, name)
    return BoardStore(spark, f"{run}/board", base=_board(spark, folder)), run


def refresh_board(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One whole cycle from the stored board, committed as a new version."""
    store, run = _store(spark, folder, "refresh")
    return run_refresh(store, _sources(spark, folder), as_of, version=1,
                       quarantine=f"{run}/conflicts")


def repeat_refresh_diff(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows whose copy count changes when the cycle runs twice at one time."""
    store, run = _store(spark, folder, "repeat")
    sources = _sources(spark, folder)
    first = run_refresh(store, sources, as_of, version=1)
    second = run_refresh(store, sources, as_of, version=2)
    signed = (first.withColumn("_d", F.lit(-1)).unionByName(second.withColumn("_d", F.lit(1))))
    diff = signed.groupBy(*BOARD_COLUMNS).agg(F.sum("_d").alias("_d")).filter(F.col("_d") != 0)
    return diff.select(*BOARD_COLUMNS,
                       F.when(F.col("_d") > 0, "added").otherwise("removed").alias("change"),
                       F.abs("_d").cast("bigint").alias("copies"))


def missed_closures(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Board rows left after a cycle whose call had already closed."""
    board = refresh_board(spark, folder, as_of)
    now = as_datetime(as_of).strftime("%Y%m%d%H%M%S")
    keyed = board.select(*CALL_KEY).dropna().distinct()
    oldest = cutoff_stamp(as_of, DEFAULT_SETTINGS.retention_minutes)  # no older call is on the board
    closes = (_sources(spark, folder).calls(where=F.col("xdts").isNotNull() & (F.col("ad_ts") >= oldest))
              .filter(F.substring("xdts", 1, 14) <= F.lit(now)).select(*CALL_KEY, "xdts"))
    return (keyed.join(closes, list(CALL_KEY)).groupBy(*CALL_KEY)
            .agg(F.min("xdts").alias("closed_at")))


# ------------------------------------------------------------------- replay

def _run(spark: SparkSession, folder: str, first: int | None = None,
         last: int | None = None) -> tuple[DataFrame, Sources, Schedule]:
    schedule = Schedule.from_ticks(_ticks(spark, folder), first, last)
    return _board(spark, folder), _sources(spark, folder), schedule


def backfill_board(spark: SparkSession, folder: str, first_tick: int = 1,
                   last_tick: int = 180) -> DataFrame:
    """Replay ticks ``first_tick..last_tick`` from the stored board, keeping
    every tick's board as a version; returns the board after the last."""
    store, run = _store(spark, folder, "backfill")
    ticks = _ticks(spark, folder).filter(F.col("tick_id").between(first_tick, last_tick))
    advance(store, _sources(spark, folder), ticks, quarantine=f"{run}/conflicts")
    return store.read_latest()


def board_versions(spark: SparkSession, folder: str, first_tick: int = 1,
                   last_tick: int = 180) -> DataFrame:
    """Every tick's board over ticks ``first_tick..last_tick``: the tick id
    and the 17 board columns, one row per board row and tick."""
    versions = replay.board_versions(*_run(spark, folder, first_tick, last_tick))
    return versions.select(F.col("version").alias("tick_id"), *BOARD_COLUMNS)


def board_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Per tick of the day: rows inserted, overwritten, closed and expired."""
    return replay.change_feed(*_run(spark, folder))


def call_board_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Per call key: when it was on the board during the day and why it left."""
    return replay.lifecycles(*_run(spark, folder))


def conflicts_by_tick(spark: SparkSession, folder: str) -> DataFrame:
    """Per tick of the day, the call keys the upsert refused."""
    return replay.refused_keys(spark, _sources(spark, folder), Schedule.from_ticks(_ticks(spark, folder)))


def maintain_board_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the board stream over the clock table; returns the newest board."""
    store, run = _store(spark, folder, "stream")
    query = maintain_board(tick_stream(spark, folder, "ticks.parquet"), store,
                           _sources(spark, folder), f"{run}/checkpoint",
                           quarantine=f"{run}/conflicts", available_now=True)
    query.awaitTermination()
    return store.read_latest()


# --------------------------------------------------------------- live board

def _live(spark: SparkSession, folder: str, name: str, ticks: str = "true", base: DataFrame | None = None,
          publish_as: str | None = None, after_batch: Callable[[BoardStore], None] | None = None) -> tuple[BoardStore, str]:
    """Run the board stream over the ``ticks`` that the condition picks, each with the
    sources of its own time."""
    run = new_run_folder(spark, name)
    store = BoardStore(spark, f"{run}/board", base=_board(spark, folder) if base is None else base)
    maintain_board(tick_stream(spark, folder, "ticks.parquet").filter(ticks), store,
                   SourceHistory.from_folder(spark, folder), f"{run}/checkpoint", quarantine=f"{run}/conflicts",
                   available_now=True, publish_as=publish_as, timings=f"{run}/timings",
                   after_batch=after_batch).awaitTermination()
    return store, run


def live_board_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The board after a day in which the sources kept changing between refreshes."""
    return _live(spark, folder, "live")[0].read_latest()


def live_board_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per refresh, the board rows that appeared, changed or went."""
    store, _ = _live(spark, folder, "live-changes")
    schedule = Schedule.from_ticks(_ticks(spark, folder))
    return live_reports.board_changes(store.base, store.read_ranges(), schedule)


def stream_board_lag(spark: SparkSession, folder: str, budget_seconds: int = 120) -> DataFrame:
    """Per refresh, the real time from taking it up until its board was readable."""
    store, run = _live(spark, folder, "live-lag")
    schema = "tick_id bigint, as_of timestamp_ntz, started_at timestamp"
    segments = store.segments()
    started = spark.read.schema(schema).parquet(f"{run}/timings") if segments else spark.createDataFrame([], schema)
    return live_reports.commit_lags(started, segments, budget_seconds)


def prune_board_versions(spark: SparkSession, folder: str, keep: timedelta = timedelta(hours=2)) -> DataFrame:
    """Run the day's refreshes, remove the boards older than ``keep``, and list those that are left."""
    store, _ = _live(spark, folder, "pruned")
    ticks = Schedule.from_ticks(_ticks(spark, folder)).ticks
    oldest = min((tick_id for tick_id, as_of in ticks if as_of >= ticks[-1][1] - keep), default=0)
    store.prune(oldest)
    return live_reports.version_sizes(store.read_ranges(), Schedule(tuple(tick for tick in ticks if tick[0] >= oldest)))


def outage_losses(spark: SparkSession, folder: str, first_down: int = 60, last_down: int = 75) -> DataFrame:
    """Calls that readers never saw because no refresh ran from ``first_down`` to ``last_down``."""
    whole, _ = _live(spark, folder, "unbroken")
    schedule = Schedule.from_ticks(_ticks(spark, folder))
    before = [tick_id for tick_id, _ in schedule.ticks if tick_id < first_down]
    base = whole.read_version(before[-1]) if before else whole.base
    resumed, _ = _live(spark, folder, "resumed", f"tick_id > {last_down}", base)
    return live_reports.lost_to_outage(whole.base, whole.read_ranges(), schedule, first_down, resumed.read_ranges())


def board_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Board rows whose call closed or changed after the board stopped following it."""
    board = live_board_stream(spark, folder)
    ticks = Schedule.from_ticks(_ticks(spark, folder)).ticks
    history = SourceHistory.from_folder(spark, folder)
    if not ticks:
        return live_reports.board_drift(board.limit(0), _sources(spark, folder))
    return live_reports.board_drift(board, history.at(ticks[-1][1]))


def publish_live_board(spark: SparkSession, folder: str, split: int = 90, name: str = "live_dispatch_board") -> DataFrame:
    """Publish every refresh of two runs under one name, and read the board there."""
    first, _ = _live(spark, folder, "published", f"tick_id <= {split}", publish_as=name)
    second, _ = _live(spark, folder, "published", f"tick_id > {split}", first.read_latest(), publish_as=name)
    if first.latest_version() is None and second.latest_version() is None:
        return second.read_latest()
    return spark.table(name)


def raise_call_alerts(spark: SparkSession, folder: str, min_units: int = 3,
                      phrases: Sequence[str] = ("not breathing", "flames")) -> DataFrame:
    """Report each call once, at the first refresh that shows many units or a watched phrase."""
    log = AlertLog(f"{new_run_folder(spark, 'alerts')}/log", min_units, phrases)
    store, _ = _live(spark, folder, "watched", after_batch=log.catch_up)
    return log.read(store).join(_ticks(spark, folder), "tick_id").select(*CALL_KEY, "reason", "tick_id", "as_of")


def repair_board(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Bring the stored board back in line with the sources, as after an outage."""
    store, run = _store(spark, folder, "repaired")
    sources = SourceHistory.from_folder(spark, folder).at(as_datetime(as_of))
    board, refused = corrections.repair_board(store.read_latest(), sources, as_datetime(as_of))
    version = (store.latest_version() or 0) + 1
    at = F.lit(str(as_datetime(as_of))).cast("timestamp_ntz")
    named = refused.select(F.lit(version).cast("bigint").alias("tick_id"), at.alias("as_of"), *CALL_KEY, F.col("n_rows").cast("bigint"))
    store.write_board(board, version, named, f"{run}/conflicts")
    return store.read_latest()


def withdraw_internal_lines(spark: SparkSession, folder: str, pattern: str = "license:",
                            name: str = "corrected_dispatch_board") -> DataFrame:
    """Take lines that match ``pattern`` back from all boards of the day; list the changed narratives."""
    store, run = _live(spark, folder, "withdrawn", publish_as=name)
    schedule, changes = Schedule.from_ticks(_ticks(spark, folder)), f"{run}/changes"
    old = store.segments()

    def switched() -> None:
        publish_newest(store, name)
        corrections.text_changes(store.read_ranges(old), store.read_ranges(), schedule).write.parquet(changes)

    if not old:
        return corrections.text_changes(store.read_ranges(), store.read_ranges(), schedule)
    corrections.withdraw_lines(store, SourceHistory.from_folder(spark, folder), schedule, pattern, republish=switched)
    return spark.read.parquet(changes)


def archive_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Record every call with its final details, for use after the board has forgotten it."""
    archive = records.CallArchive(spark, f"{new_run_folder(spark, 'archive')}/calls")
    archive.add(records.call_records(SourceHistory.from_folder(spark, folder)))
    return archive.read()


def busy_units(spark: SparkSession, folder: str, until: datetime = datetime(2026, 2, 3, 12)) -> DataFrame:
    """How many units of each agency were busy at once and for how long, per hour."""
    return workload.busy_units(SourceHistory.from_folder(spark, folder), until)


def response_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long callers waited for the first unit, per agency and hour."""
    return live_reports.response_times(_sources(spark, folder), SourceHistory.from_folder(spark, folder))


# -------------------------------------------------------- staging, publish

def staging_roundtrip(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Append the three extracts to staging tables, read back, empty them."""
    run = new_run_folder(spark, "staging")
    db = "stage_" + run.rsplit("-", 1)[-1]
    staging.create_database(spark, db, f"{run}/warehouse")
    sources = _sources(spark, folder)
    results = {"calls": extracts.recent_calls(sources, as_of),
               "comments": extracts.call_narratives(sources, as_of),
               "unit_counts": extracts.arrived_units(sources, as_of)}
    rows = []
    for stage, df in results.items():
        table = f"{db}.{stage}"
        staging.create_stage(spark, table, df.schema)
        staging.stage_append(df, table)
        appended = spark.table(table).count()
        staging.stage_reset(spark, table)
        rows.append((stage, appended, spark.table(table).count()))
    return spark.createDataFrame(rows, "stage string, appended bigint, after_reset bigint")


def publish_board_copy(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                       name: str = "dispatch_board") -> DataFrame:
    """Refresh once and publish the new version under ``name``, as every run does."""
    store, _ = _store(spark, folder, "publish")
    run_refresh(store, _sources(spark, folder), as_of, version=1)
    publish_newest(store, name)
    return spark.table(name)


# ----------------------------------------------------------------- streams

def _stream_run(spark: SparkSession, name: str) -> tuple[str, str]:
    run = new_run_folder(spark, name)
    return f"{run}/out", f"{run}/checkpoint"


def stream_kept_lines(spark: SparkSession, folder: str) -> DataFrame:
    sink, ck = _stream_run(spark, "kept-lines")
    kept_lines_stream(spark, folder, sink, ck, "comments.parquet",
                      available_now=True).awaitTermination()
    return spark.read.schema(COMMENTS).parquet(sink)


def stream_recent_calls(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    sink, ck = _stream_run(spark, "recent-calls")
    recent_calls_stream(spark, folder, _sources(spark, folder), as_of, sink, ck,
                        "calls.parquet", available_now=True).awaitTermination()
    schema = extracts.recent_calls(_sources(spark, folder), as_of).schema
    return spark.read.schema(schema).parquet(sink)


def stream_call_narratives(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    sink, ck = _stream_run(spark, "narratives")
    narratives_stream(spark, folder, _sources(spark, folder), as_of, sink, ck,
                      "comments.parquet", available_now=True).awaitTermination()
    return read_narratives(spark, sink)


def stream_arrived_units(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    sink, ck = _stream_run(spark, "unit-counts")
    arrived_units_stream(spark, folder, _sources(spark, folder), as_of, sink, ck,
                         "unit_history.parquet", available_now=True).awaitTermination()
    return read_unit_counts(spark, sink)

