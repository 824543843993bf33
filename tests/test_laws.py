"""Laws that tie the queries together."""

from pyspark.sql import functions as F

from dispatchboard import jobs
from dispatchboard.functions.text import join_lines
from dispatchboard.plans.audits import check_board
from tests.helpers import rows_of_spark


def test_second_refresh_only_adds_null_key_rows(spark, sf001):
    diff = jobs.repeat_refresh_diff(spark, sf001).collect()
    assert diff, "sample data holds calls with a NULL call number"
    assert all(r.num_1 is None and r.change == "added" for r in diff)


def test_refreshed_board_has_no_closed_or_expired_rows(spark, sf001):
    board = jobs.refresh_board(spark, sf001)
    rules = {r.rule: r.rows for r in check_board(board, jobs.DEFAULT_AS_OF).collect()}
    assert rules["closed"] == 0 and rules["expired"] == 0
    assert set(rules) == {"closed", "expired", "null_key", "repeated_key"}


def test_lines_are_kept_suppressed_or_empty(spark, sf001):
    total = jobs.load_comments(spark, sf001).count()
    kept = jobs.kept_comment_lines(spark, sf001).count()
    dropped = jobs.suppressed_lines(spark, sf001).count()
    empty = jobs.load_comments(spark, sf001).filter(F.col("comm").isNull()).count()
    assert kept + dropped + empty == total


def test_ordered_lines_join_to_narratives(spark, sf001):
    lines = jobs.ordered_call_lines(spark, sf001)
    joined = lines.select("eid", "num_1", "ad_ts",
                          join_lines(F.col("lines"), " ", 4000).alias("comments"))
    assert rows_of_spark(joined) == rows_of_spark(jobs.call_narratives(spark, sf001))


def test_lost_and_found_calls_cover_recent_open_calls(spark, sf001):
    lost = jobs.lost_calls(spark, sf001)
    found = jobs.recent_calls(spark, sf001).select("eid", "num_1", "ag_id", "ad_ts")
    everything = jobs.lookback_calls(spark, sf001).filter(F.col("open_and_curent") == "T") \
        .select("eid", "num_1", "ag_id", "ad_ts").distinct()
    assert rows_of_spark(lost.unionByName(found).distinct()) == rows_of_spark(everything)
    assert lost.join(found, ["eid"], "inner").count() == 0


def test_change_feed_is_continuous(spark, sf0001):
    feed = sorted(jobs.board_change_feed(spark, sf0001).collect(), key=lambda r: r.tick_id)
    assert [r.tick_id for r in feed] == list(range(1, 181))
    assert feed[0].rows_before == spark.read.parquet(f"{sf0001}/board.parquet").count()
    for prev, row in zip(feed, feed[1:]):
        assert row.rows_before == prev.rows_after
    for row in feed:
        assert row.rows_after == row.rows_before + row.inserted - row.closed - row.expired
    final = jobs.backfill_board(spark, sf0001).count()
    assert feed[-1].rows_after == final


def test_board_versions_end_with_the_backfilled_board(spark, sf0001):
    versions = jobs.board_versions(spark, sf0001, 1, 6)
    last = versions.filter("tick_id = 6").drop("tick_id")
    assert rows_of_spark(last) == rows_of_spark(jobs.backfill_board(spark, sf0001, 1, 6))
    assert {r.tick_id for r in versions.select("tick_id").distinct().collect()} <= set(range(1, 7))
