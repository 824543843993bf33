"""Physical plans: filters reach the scan, hot events are limited map-side,
no cartesian products or Python UDFs, and a huge event keeps exact text."""

import io
from contextlib import redirect_stdout

import pytest

from dispatchboard import jobs
from dispatchboard.operators.merge import merge_comments
from dispatchboard.operators.sizing import measure
from dispatchboard.plans import extracts, replay
from dispatchboard.settings import BoardSettings
from dispatchboard.sources.schemas import CALLS, COMMENTS, LOCATIONS, UNIT_HISTORY
from dispatchboard.sources.tables import Sources

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["recent_calls", "call_narratives", "arrived_units",
                                  "event_narratives", "refresh_board", "lost_calls"])
def test_no_forbidden_operators(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_lookback_reaches_the_scan(spark, sf001):
    plan = plan_of(jobs.recent_calls(spark, sf001))
    assert "GreaterThan(ad_ts,20260203095200)" in plan
    assert "EqualTo(open_and_curent,T)" in plan


def test_narrative_lines_are_limited_before_the_shuffle(spark, sf001):
    plan = plan_of(jobs.call_narratives(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "BroadcastHashJoin" in plan


def test_hot_event_narrative_is_exact(spark):
    # Invented rows: one event with many short lines, another with a few.
    settings = BoardSettings(narrative_cap=50)
    lines = [(1, f"2026020309{i % 60:02d}00CS", i % 7, i % 5, 0, f"l{i}") for i in range(400)]
    lines += [(2, "20260203095900CS", 0, 0, 0, "only"), (2, None, None, None, 0, "late")]
    calls = [(1, "N1", "PD", "20260203095500CS", None, None, "FIRE", None, 1, "T"),
             (1, "N1", "PD", "20260203095500CS", None, None, "FIRE", None, 1, "T"),
             (2, "N2", "FD", "20260203095600CS", None, None, "EMS", None, 2, "T")]
    sources = Sources(spark.createDataFrame(calls, CALLS),
                      spark.createDataFrame([], LOCATIONS),
                      spark.createDataFrame(lines, COMMENTS),
                      spark.createDataFrame([], UNIT_HISTORY))
    got = {(r.eid, r.num_1): r.comments for r in
           extracts.call_narratives(sources, "2026-02-03 10:00:00", settings).collect()}

    def brute(eid, copies):
        rows = [r for r in lines if r[0] == eid]

        def key(r):
            return tuple((v is None, v) if v is not None else (True, 0) for v in r[1:4]) + (r[5],)
        texts = [r[5] for r in sorted(rows, key=key) for _ in range(copies)]
        return " ".join(texts)[:50]

    assert got == {(1, "N1"): brute(1, 2), (2, "N2"): brute(2, 1)}
    assert settings.lines_needed == 26


def test_event_range_reaches_the_large_scans(spark, sf001):
    for name, marker in [("call_narratives", "EqualTo(comm_key,0)"),
                         ("recent_calls", "EqualTo(curent,T)"),
                         ("arrived_units", "EqualTo(unit_status,AR)")]:
        scans = [line for line in plan_of(getattr(jobs, name)(spark, sf001)).splitlines()
                 if "PushedFilters" in line and marker in line]
        assert scans, name
        assert all("GreaterThanOrEqual(eid," in s and "LessThanOrEqual(eid," in s
                   for s in scans), name


def test_measure_gives_exact_bounds(spark):
    df = spark.createDataFrame([(5,), (None,), (9,), (7,)], "eid bigint")
    m = measure(df, 4, "eid")
    assert (m.small, m.low, m.high) == (True, 5, 9)
    assert not measure(df, 3, "eid").small
    assert measure(df, 3, "eid").key_filter("eid") is None
    nulls = measure(spark.createDataFrame([(None,)], "eid bigint"), 4, "eid")
    assert nulls.small and nulls.low is None
    rows = spark.createDataFrame([(4,), (5,), (9,), (10,), (None,)], "eid bigint")
    assert sorted(r.eid for r in rows.filter(m.key_filter("eid")).collect()) == [5, 9]
    assert rows.filter(nulls.key_filter("eid")).count() == 0


def test_event_range_keeps_every_match(spark):
    # Invented rows: lines and units of events inside, at and outside the
    # range of the recent calls, plus rows with no event.
    calls = [(3, "N3", "PD", "20260203095500CS", None, None, "FIRE", None, 1, "T"),
             (8, "N8", "FD", "20260203095600CS", None, None, "EMS", None, 2, "T"),
             (1, "N1", "PD", "20260203080000CS", None, None, "EMS", None, 3, "T")]
    lines = [(e, "20260203095700CS", 0, 0, 0, f"line {e}") for e in (1, 3, 5, 8, 9)]
    lines += [(None, "20260203095700CS", 0, 0, 0, "no event")]
    locations = [(e, "T", "1", None, "MAIN", "ST", None, None) for e in (1, 3, 8, 9)]
    units = [(e, f"N{e}", ag, f"U{e}", "AR") for e, ag in ((3, "PD"), (8, "FD"), (9, "PD"))]
    sources = Sources(spark.createDataFrame(calls, CALLS),
                      spark.createDataFrame(locations, LOCATIONS),
                      spark.createDataFrame(lines, COMMENTS),
                      spark.createDataFrame(units, UNIT_HISTORY))
    at = "2026-02-03 10:00:00"
    narr = {(r.eid, r.comments) for r in extracts.call_narratives(sources, at).collect()}
    assert narr == {(3, "line 3"), (8, "line 8")}
    assert {r.eid for r in extracts.recent_calls(sources, at).collect()} == {3, 8}
    assert {(r.eid, r.unit_count) for r in extracts.arrived_units(sources, at).collect()} == {
        (3, 1), (8, 1)}
    empty = Sources(spark.createDataFrame([], CALLS),
                    spark.createDataFrame(locations, LOCATIONS),
                    spark.createDataFrame(lines, COMMENTS),
                    spark.createDataFrame(units, UNIT_HISTORY))
    assert extracts.call_narratives(empty, at).count() == 0
    assert extracts.arrived_units(empty, at).count() == 0


def test_change_feed_and_conflicts_read_no_comments(spark, sf0001):
    board, sources, schedule = jobs._run(spark, sf0001, 1, 2)
    unread = Sources(sources.raw_calls, sources.raw_locations, None, None)
    assert replay.change_feed(board, unread, schedule).count() == 2
    assert replay.refused_keys(spark, unread, schedule).columns[0] == "tick_id"


def test_narratives_are_broadcast_only_by_their_size(spark, sf0001):
    board, sources, _ = jobs._run(spark, sf0001, 1, 2)
    merged = merge_comments(board, extracts.call_narratives(sources, jobs.DEFAULT_AS_OF))
    assert "ResolvedHint" not in merged._jdf.queryExecution().analyzed().toString().split("Aggregate")[0]
