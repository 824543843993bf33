"""The set-based replay equals running the cycle tick by tick, under any clock."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from dispatchboard import jobs
from dispatchboard.plans import replay
from dispatchboard.plans.replay import Schedule, advance, replay_sequential
from dispatchboard.session import new_run_folder
from dispatchboard.sources.store import BoardStore
from dispatchboard.sources.tables import Sources, read_board, read_ticks, table_path
from tests.helpers import rows_of_spark
from tests.test_rules_and_cycle import AS_OF, _golden


def _inputs(spark, folder):
    return (read_board(spark, table_path(folder, "board")), Sources.from_folder(spark, folder),
            read_ticks(spark, table_path(folder, "ticks")))


def _check(spark, board, sources, schedule):
    store = BoardStore(spark, f"{new_run_folder(spark, 'test-replay')}/seq", base=board)
    replay_sequential(store, sources, schedule)
    boards = {tick: rows_of_spark(store.read_version(tick)) for tick, _ in schedule.ticks}
    got = defaultdict(Counter)
    for row, n in rows_of_spark(replay.board_versions(board, sources, schedule)).items():
        got[row[-1]][row[:-1]] += n
    assert got == {tick: rows for tick, rows in boards.items() if rows}

    before = board.count()
    for row in sorted(replay.change_feed(board, sources, schedule).collect()):
        assert row.rows_before == before
        assert row.rows_after == before + row.inserted - row.closed - row.expired == boards[row.tick_id].total()
        before = row.rows_after

    seen = defaultdict(set)
    for tick, rows in [(0, rows_of_spark(board)), *boards.items()]:
        for row in rows:
            if None not in (key := (row[0], row[7], row[4])):
                seen[key].add(tick)
    stays = {tuple(r)[:3]: r for r in replay.lifecycles(board, sources, schedule).collect()}
    assert {key: (r.first_tick, r.last_tick, r.ticks_on) for key, r in stays.items()} == {
        key: (min(on), max(on), len(on)) for key, on in seen.items()}
    assert all((r.exit == "on_board") == (r.last_tick == schedule.ticks[-1][0]) for r in stays.values())
    return {key: r.exit for key, r in stays.items()}


@pytest.mark.parametrize("first,last", [(1, 4), (117, 121)])
def test_replay_matches_sequential(spark, sf0001, first, last):
    board, sources, ticks = _inputs(spark, sf0001)
    _check(spark, board, sources, Schedule.from_ticks(ticks, first, last))


def test_clock_that_steps_back(spark):
    sources, board = _golden(spark)
    minutes = [0, 2, 125, 1, 3, 0]
    schedule = Schedule(tuple((n + 1, AS_OF + timedelta(minutes=m)) for n, m in enumerate(minutes)))
    assert [b.m for b in schedule.blocks()] == [3, 2, 1] and [b.m for b in schedule.blocks(2)] == [2, 1, 2, 1]
    exits = _check(spark, board, sources, schedule)
    assert exits[5, "PD5", "20240115115500CS"] == "closed"
    assert exits[10, "PD10", "20240115095959CS"] == "expired"
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_failed_tick_is_tried_again_once(spark, sf0001):
    board, sources, ticks = _inputs(spark, sf0001)
    run = new_run_folder(spark, "test-retry")

    class Failing(BoardStore):
        def write(self, rows, first, last, refused=None, quarantine=None):
            if first == 3:
                refused.write.parquet(f"{quarantine}/seg-000003-000003-lost")
                raise OSError("disk full")
            return super().write(rows, first, last, refused, quarantine)

    ticks = ticks.filter("tick_id <= 4")
    with pytest.raises(OSError):
        advance(Failing(spark, f"{run}/board", base=board), sources, ticks, quarantine=f"{run}/refused", commit_ticks=1)
    store = BoardStore(spark, f"{run}/board", base=board)
    assert store.latest_version() == 2
    advance(store, sources, ticks, quarantine=f"{run}/refused", commit_ticks=1)
    assert [(s.first, s.last) for s in store.segments()] == [(n, n) for n in range(1, 5)]
    refused = replay.refused_keys(spark, sources, Schedule.from_ticks(ticks))
    assert rows_of_spark(store.read_refused(f"{run}/refused")) == rows_of_spark(refused)
    newest = rows_of_spark(store.read_latest())
    store.prune(oldest=9)  # all but the newest version
    assert [s.first for s in store.segments()] == [4] and rows_of_spark(store.read_latest()) == newest


def test_waiting_ticks_share_one_replay(spark, sf0001, monkeypatch):
    board, sources, ticks = _inputs(spark, sf0001)
    run, replays = new_run_folder(spark, "test-shared"), []

    class Counted(replay.Replay):
        def __init__(self, *args, **kwargs):
            replays.append(self)
            super().__init__(*args, **kwargs)

    monkeypatch.setattr(replay, "Replay", Counted)
    ticks = ticks.filter("tick_id <= 5")
    store = BoardStore(spark, f"{run}/board", base=board)
    advance(store, sources, ticks, quarantine=f"{run}/refused", commit_ticks=2)
    assert len(replays) == 1
    assert [(s.first, s.last) for s in store.segments()] == [(1, 2), (3, 4), (5, 5)]
    single = BoardStore(spark, f"{run}/single", base=board)
    replay_sequential(single, sources, Schedule.from_ticks(ticks), quarantine=f"{run}/single-refused")
    for tick in range(1, 6):
        assert rows_of_spark(store.read_version(tick)) == rows_of_spark(single.read_version(tick))
    assert rows_of_spark(store.read_refused(f"{run}/refused")) == rows_of_spark(single.read_refused(f"{run}/single-refused"))


def test_split_replay_equals_whole(spark, sf0001):
    board, sources, ticks = _inputs(spark, sf0001)
    run = new_run_folder(spark, "test-split")
    whole = BoardStore(spark, f"{run}/whole", base=board)
    advance(whole, sources, ticks.filter("tick_id <= 60"))
    split = BoardStore(spark, f"{run}/split", base=board)
    advance(split, sources, ticks.filter("tick_id <= 20"))
    advance(split, sources, ticks.filter("tick_id <= 20"))  # replayed batch: no new version
    assert split.latest_version() == 20
    advance(split, sources, ticks.filter("tick_id <= 60"))
    assert rows_of_spark(split.read_latest()) == rows_of_spark(whole.read_latest())
    assert Counter(s.first for s in split.segments()) == Counter({1: 1, 21: 1})


def test_versions_are_written_by_as_many_tasks_as_their_rows_need(spark, sf0001, monkeypatch):
    few = jobs.board_versions(spark, sf0001)
    monkeypatch.setattr(replay, "TASK_ROWS", 1_000)
    many = jobs.board_versions(spark, sf0001)
    held = many.groupBy(F.spark_partition_id()).count().collect()
    assert len(held) > 3 and max(row["count"] for row in held) < many.count() / 2
    assert rows_of_spark(many) == rows_of_spark(few)
