"""The extracts and the refresh agree with the plain-Python cycle."""

import os

import pytest
from pyspark.sql import functions as F

from dispatchboard import jobs
from dispatchboard.operators.joins import join_comments
from dispatchboard.plans import extracts, refresh
from dispatchboard.settings import BoardSettings
from dispatchboard.sources.tables import Sources, read_board, table_path
from tests.helpers import rows_of_spark
from tests.model import BOARD, Cycle, as_rows

NAMES = ["recent_calls", "call_narratives", "arrived_units", "refresh_board"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("as_of", ["2026-02-03 06:06:00", "2026-02-03 10:00:00"])
@pytest.mark.parametrize("name", NAMES)
def test_job_equals_the_plain_cycle(spark, data_dir, folder, name, as_of):
    folder = os.path.join(data_dir, folder)
    got = getattr(jobs, name)(spark, folder, as_of)
    got = got.select(*BOARD) if name == "refresh_board" else got
    assert rows_of_spark(got) == as_rows(getattr(Cycle(folder, as_of), name)())


def test_results_do_not_depend_on_the_broadcast_bound(spark, sf0001):
    as_of, none = "2026-02-03 10:00:00", BoardSettings(broadcast_max_rows=0)
    sources, cycle = Sources.from_folder(spark, sf0001), Cycle(sf0001, as_of)
    for name in NAMES[:3]:
        assert rows_of_spark(getattr(extracts, name)(sources, as_of, none)) == as_rows(getattr(cycle, name)())
    board, _ = refresh.refresh_board(read_board(spark, table_path(sf0001, "board")), sources, as_of, none)
    assert rows_of_spark(board.select(*BOARD)) == cycle.refresh_board()


def test_truncated_narratives_are_those_that_fill_the_cap(spark, sf001):
    full = {tuple(r)[:3] for r in jobs.narrative_truncations(spark, sf001).collect()}
    cut = {tuple(r)[:3] for r in jobs.call_narratives(spark, sf001).collect() if len(r.comments) == 4000}
    lines = {tuple(r)[:3]: r.lines for r in jobs.ordered_call_lines(spark, sf001).collect()}
    assert full <= cut and full == {key for key, texts in lines.items() if len(" ".join(texts)) > 4000}


def test_lines_of_a_busy_event_are_dealt_out_and_all_joined(spark):
    calls = spark.sql("SELECT id DIV 2 AS eid, CAST(id AS string) AS num_1 FROM range(8)")
    lines = spark.sql("SELECT IF(id < 900, 1L, id % 5) AS eid, CAST(id DIV 2 AS string) AS comm FROM range(1000)")
    got = join_comments(calls, lines, part_lines=50)
    assert rows_of_spark(got.select("eid", "num_1", "comm")) == rows_of_spark(
        lines.join(calls, "eid").select("eid", "num_1", "comm"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        busy = join_comments(calls, lines, part_lines=50).filter("eid = 1")
        assert busy.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
