"""Checks of the sources with rows and results written out by hand."""

import pytest
from pyspark.sql import functions as F

from dispatchboard import jobs
from dispatchboard.functions.stamps import is_valid_stamp
from dispatchboard.plans import audits
from dispatchboard.session import new_run_folder
from dispatchboard.sources.schemas import CALLS, COMMENTS, LOCATIONS, TICKS, UNIT_HISTORY
from dispatchboard.sources.tables import SchemaMismatch, Sources, read_ticks
from tests.helpers import rows_of_spark
from tests.test_rules_and_cycle import AS_OF, _golden


@pytest.fixture(scope="module")
def desk(spark):
    """The tables of the worked cycle with some faulty rows, invented for the test."""
    folder = new_run_folder(spark, "test-desk")
    sources, board = _golden(spark)
    more = {
        "calls": (CALLS, [(11, None, "PD", "20240115115900CS", None, None, "ALARM", None, None, "T")] * 2),
        "locations": (LOCATIONS, [(2, "T", None, None, "ELM", None, None, None)]),
        "comments": (COMMENTS, [(99, "20240115115900CS", 0, 0, 0, "no call")] * 2 + [(1, "20240115120600CS", 0, 0, 0, "late line")]),
        "unit_history": (UNIT_HISTORY, [(1, "PD1", "FD", "car9", "AR")]),
    }
    for name, (schema, rows) in more.items():
        table = getattr(sources, f"raw_{name}").union(spark.createDataFrame(rows, schema))
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    board.write.parquet(f"{folder}/board.parquet")
    clock = [(1, AS_OF), (2, AS_OF.replace(minute=1)), (3, AS_OF)]
    spark.createDataFrame(clock, TICKS).write.parquet(f"{folder}/ticks.parquet")
    return folder


EXPECTED = {
    "orphan_comments": {(99, 2)},
    "orphan_unit_rows": {(7, "PD7", "PD", 1), (1, "PD1", "FD", 1)},
    "null_key_calls": {(11, None, "PD", "20240115115900CS", 2, 2)},
    "conflicting_locations": {(2, 2)},
    "duplicate_source_rows": {("calls", 12, 11, 1), ("locations", 11, 10, 1), ("comments", 13, 12, 1), ("unit_history", 11, 10, 1)},
    "late_comment_lines": {
        (1, "PD1", "20240115115700CS", 5, 1), (1, "FD1", "20240115115730CS", 5, 1),
        (4, "PD4", "20240115114500CS", 1, 1), (8, "PD8", "20240115115800CS", 1, 0)},
    "conflicts_by_tick": {(1, AS_OF, 2, "PD2", "20240115115200CS", 2), (3, AS_OF, 2, "PD2", "20240115115200CS", 2)},
}


@pytest.mark.parametrize("name", EXPECTED)
def test_source_checks(spark, desk, name):
    rows = getattr(jobs, name)(spark, desk).collect()
    assert {tuple(r) for r in rows} == EXPECTED[name] and len(rows) == len(EXPECTED[name])


def test_refresh_jobs(spark, desk):
    assert {tuple(r) for r in jobs.missed_closures(spark, desk, AS_OF).collect()} == {
        (6, "PD6", "20240115115400CS", "20240115115900CS")}
    assert {tuple(r) for r in jobs.staging_roundtrip(spark, desk, AS_OF).collect()} == {
        ("calls", 6, 0), ("comments", 3, 0), ("unit_counts", 5, 0)}
    later = AS_OF.replace(minute=30)
    for as_of in (AS_OF, later):  # one name for both boards
        assert rows_of_spark(jobs.publish_board_copy(spark, desk, as_of)) == rows_of_spark(jobs.refresh_board(spark, desk, as_of))


def test_cutoffs_keep_wall_time_when_clocks_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    ticks = spark.sql("SELECT 1L AS tick_id, TIMESTAMP_NTZ'2026-03-08 02:10:00' AS as_of")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        assert tuple(audits.tick_cutoffs(ticks).first())[2:] == ("20260308020200", "20260308015000", "20260308001000")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_valid_stamps_and_their_parts(spark):
    stamps = {"20260203100000CS": True, "20260203100000": True, "20260203100000\n": False, "20260203100000CST": False,
              "20260230100000": False, "2026-02-03": False, " 20260203100000": False}
    df = spark.createDataFrame([(s,) for s in stamps], "s string")
    assert {r.s: r.ok for r in df.select("s", is_valid_stamp(F.col("s")).alias("ok")).collect()} == stamps
    calls = spark.createDataFrame([(1, "N", "PD", s, None, None, None, None, None, "T") for s in ("20260203100000CS", "2026-02-03")], CALLS)
    parts = audits.stamp_parts(Sources(calls, calls, calls, calls)).collect()
    assert [(r.ad_prefix, r.ad_suffix, str(r.ad_time)) for r in parts] == [
        ("20260203100000", "CS", "2026-02-03 10:00:00"), ("2026-02-03", None, "None")]


def test_few_units_are_counted_exactly(spark):
    units = spark.createDataFrame([(1, "N", f"A{a}", f"{a}-{u}", "AR") for a in range(2000) for u in range(5)], UNIT_HISTORY)
    got = audits.approx_units_by_agency(Sources(units, units, units, units))
    assert got.filter("units <> 5").count() == 0 and got.count() == 2000


def test_every_file_must_hold_the_declared_columns(spark):
    folder = new_run_folder(spark, "test-files")
    calls = spark.createDataFrame([(1, "N", "PD", "20260203100000CS", None, None, None, None, None, "T")], CALLS)
    calls.coalesce(1).write.parquet(f"{folder}/calls.parquet")
    assert jobs.load_calls(spark, folder).count() == 1  # no other table is needed
    calls.drop("num_1").coalesce(1).write.mode("append").parquet(f"{folder}/calls.parquet")
    with pytest.raises(SchemaMismatch, match="num_1"):
        jobs.load_calls(spark, folder)


def test_an_empty_clock(spark, desk):
    board, sources = jobs._board(spark, desk), jobs._sources(spark, desk)
    none = jobs.Schedule.from_ticks(read_ticks(spark, f"{desk}/ticks.parquet").filter("tick_id > 3"))
    assert jobs.replay.change_feed(board, sources, none).count() == 0
    assert jobs.replay.refused_keys(spark, sources, none).count() == 0
    assert jobs.replay.board_versions(board, sources, none).count() == 0
    assert {(r.first_tick, r.last_tick, r.ticks_on, r.exit) for r in jobs.replay.lifecycles(board, sources, none).collect()} == {(0, 0, 1, "on_board")}
