"""Worked cases: suppression rules, text stamps, schemas and one full cycle."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dispatchboard.functions.rules import is_visible, matching_rules
from dispatchboard.functions.stamps import cutoff_stamp
from dispatchboard.plans.refresh import refresh_board
from dispatchboard.plans.replay import Replay, Schedule
from dispatchboard.sources.schemas import BOARD, CALLS, COMMENTS, LOCATIONS, UNIT_HISTORY
from dispatchboard.sources.tables import SchemaMismatch, Sources, clean

# Invented comment lines for the test; each dropped line matches only its rule.
RULE_CASES = {
    "R1": (["NAME: DOE", "DOE,JANE ANN MARIE: x"], ["AB: x", "see NAME: x", "ONE TWO SIX TEN: x"]),
    "R2": (["plate ABC123/KS", "a^^^/b", "on 2024/01"], ["n/a", "12/25 party"]),
    "R3": (["END OF DOR RESPONSE", "END OF KDOR RESPONSE"], ["end of dor response"]),
    "R4": (["a --- b"], ["a -- b"]),
    "R5": (["unit is 10-23", "call 555-010-1234"], ["unit is 10-4"]),
    "R6": (["see LICENSE: 1"], ["see license: 1"]),
    "R7": (["*** note"], ["** note"]),
    "R8": (["Field Event opened"], ["field event opened"]),
}


def test_rule_cases(spark):
    rows = [(rule, text, True) for rule, (drop, _) in RULE_CASES.items() for text in drop]
    rows += [(rule, text, False) for rule, (_, keep) in RULE_CASES.items() for text in keep]
    df = spark.createDataFrame(rows, "rule string, comm string, dropped boolean")
    out = df.select("rule", "comm", "dropped", matching_rules(F.col("comm")).alias("hits"),
                    is_visible(F.col("comm")).alias("visible")).collect()
    for r in out:
        if r.dropped:
            assert r.hits == [r.rule] and not r.visible, r.comm
        else:
            assert r.hits == [] and r.visible, r.comm


def test_vertical_tab_counts_as_white_space(spark):
    df = spark.createDataFrame([("ONE\x0bTWO: x",), ("ONE\tTWO: x",)], "comm string")
    assert [r.v for r in df.select(is_visible(F.col("comm")).alias("v")).collect()] == [False, False]


def test_cutoffs():
    assert cutoff_stamp(datetime(2026, 2, 3, 6, 2), 8) == "20260203055400"
    assert cutoff_stamp("2026-02-03 06:02:00", 20) == "20260203054200"
    assert cutoff_stamp("2026-02-03 06:02:00", 120) == "20260203040200"


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1, "T")], "eid bigint, curent string")
    with pytest.raises(SchemaMismatch):
        clean(df, LOCATIONS)


def test_mistyped_column_fails(spark):
    df = spark.createDataFrame([("1", "T", None, None, None, None, None, None)],
                               ", ".join(f"{f.name} string" for f in LOCATIONS.fields))
    with pytest.raises(SchemaMismatch):
        clean(df, LOCATIONS)


def test_empty_text_reads_as_null(spark):
    df = spark.createDataFrame([(1, "", "  x ", None, None, None, None, None)], LOCATIONS)
    row = clean(df, LOCATIONS).first()
    assert row.curent is None and row.estnum == "  x "


AS_OF = datetime(2024, 1, 15, 12, 0, 0)


def _golden(spark):
    # Invented dispatch rows for the test.
    calls = [
        (1, "PD1", "PD", "20240115115700CS", None, None, "ALARM", None, None, "T"),
        (1, "PD1", "PD", "20240115115700CS", None, None, "OLD", None, None, "F"),
        (1, "FD1", "FD", "20240115115730CS", None, None, "FIRE", None, None, "T"),
        (2, "PD2", "PD", "20240115115200CS", None, None, "NOISE", None, None, "T"),
        (3, "PD3", "PD", "20240115115200", None, None, "NOISE", None, None, "T"),
        (4, "PD4", "PD", "20240115114500CS", None, None, "ROBBERY", None, None, "T"),
        (5, "PD5", "PD", "20240115115500CS", None, "20240115115900CS", "CRASH", None, None, "T"),
        (6, "PD6", "PD", "20240115115400CS", None, "20240115115900CS", "CRASH", None, None, "F"),
        (7, "PD7", "SO", "20240115115600CS", None, None, None, None, None, "T"),
        (8, "PD8", "PD", "20240115115800CS", None, None, "ALARM", None, None, "T"),
    ]
    locations = [(e, c, None, None, n, None, None, None) for e, c, n in [
        (1, "T", "OAK"), (1, "T", "OAK"), (1, "F", "ELM"), (2, "T", "ASH"), (3, "T", "FIR"),
        (4, "T", "YEW"), (5, "T", "BAY"), (6, "T", "GUM"), (7, "T", "PINE"), (8, "F", "LIME")]]
    comments = [
        (1, "20240115115710CS", 1, 10, 0, "second"), (1, "20240115115710CS", 1, 2, 0, "first"),
        (1, "20240115115710CS", 1, None, 0, "third"), (1, "20240115115800CS", 0, 0, 0, "fourth"),
        (1, "20240115115801CS", 0, 0, 0, "NAME: DOE"),
        (1, "20240115115802CS", 0, 0, 1, "other class"), (1, "20240115115803CS", 0, 0, 0, ""),
        (4, "20240115115900CS", 0, 0, 0, "too late"), (7, "20240115115700CS", 0, 0, 0, "*** note"),
        (8, "20240115115810CS", 0, 0, 0, "orphan")]
    units = [(1, "PD1", "PD", "car1", "AR"), (1, "PD1", "PD", "car1", "AR"),
             (1, "PD1", "PD", "car2", "AR"), (1, "FD1", "FD", "engine1", "DP"),
             (2, "PD2", "PD", None, "AR"), (4, "PD4", "PD", "car3", "AR"),
             (4, "PD4", "PD", "car4", "AR"), (7, "PD7", "SO", "car7", "AR"),
             (7, "PD7", "PD", "car5", "AR"), (8, "PD8", "PD", "car6", "AR")]

    def board_row(eid, num, ag, ad, tycod, street, text, count):
        return (eid, ag, tycod, None, ad, None, None, num, None, None, street, None, None, None,
                None, text, count)
    board = [board_row(4, "PD4", "PD", "20240115114500CS", "THEFT", "YEW", "kept", 1),
             board_row(5, "PD5", "PD", "20240115115500CS", "CRASH", "BAY", None, None),
             board_row(6, "PD6", "PD", "20240115115400CS", "CRASH", "GUM", None, None),
             board_row(7, "PD7", "PD", "20240115115600CS", "ALARM", "PINE", "earlier", 3),
             board_row(9, "PD9", "PD", "20240115100000CS", "NOISE", "TEAK", None, None),
             board_row(10, "PD10", "PD", "20240115095959CS", "NOISE", "PALM", None, None)]
    sources = Sources(spark.createDataFrame(calls, CALLS), spark.createDataFrame(locations, LOCATIONS),
                      spark.createDataFrame(comments, COMMENTS),
                      spark.createDataFrame(units, UNIT_HISTORY))
    return sources, spark.createDataFrame(board, BOARD)


EXPECTED = {
    (1, "FD1", "FD", "20240115115730CS", "FIRE", "OAK", "first second third fourth", None),
    (1, "PD1", "PD", "20240115115700CS", "ALARM", "OAK", "first second third fourth", 2),
    (2, "PD2", "PD", "20240115115200CS", "NOISE", "ASH", None, 0),
    (4, "PD4", "PD", "20240115114500CS", "THEFT", "YEW", "kept", 2),
    (6, "PD6", "PD", "20240115115400CS", "CRASH", "GUM", None, None),
    (7, "PD7", "SO", "20240115115600CS", None, "PINE", "earlier", 1),
    (9, "PD9", "PD", "20240115100000CS", "NOISE", "TEAK", None, None),
}
SHOWN = ["eid", "num_1", "ag_id", "ad_ts", "tycod", "efeanme", "comments", "unit_count"]


def test_golden_cycle(spark):
    sources, board = _golden(spark)
    nxt, conflicts = refresh_board(board, sources, AS_OF)
    assert {tuple(r) for r in nxt.select(*SHOWN).collect()} == EXPECTED
    assert nxt.count() == len(EXPECTED)
    assert conflicts.count() == 0


def test_golden_cycle_as_one_tick_replay(spark):
    sources, board = _golden(spark)
    ticks = spark.createDataFrame([(1, AS_OF)], "tick_id bigint, as_of timestamp_ntz")
    replay = Replay(board, sources, Schedule.from_ticks(ticks))
    assert {tuple(r) for r in replay.final_board().select(*SHOWN).collect()} == EXPECTED


def test_conflicting_addresses_are_refused(spark):
    sources, board = _golden(spark)
    # A second, different current address for event 1 (invented for the test).
    extra = spark.createDataFrame([(1, "T", None, None, "ELM", None, None, None)], LOCATIONS)
    sources = Sources(sources.raw_calls, sources.raw_locations.unionByName(extra),
                      sources.raw_comments, sources.raw_unit_history)
    nxt, conflicts = refresh_board(board, sources, AS_OF)
    assert {(r.eid, r.num_1, r.n_rows) for r in conflicts.collect()} == {(1, "PD1", 2), (1, "FD1", 2)}
    assert nxt.filter("eid = 1").count() == 0
