"""Streams split into batches, stopped and restarted, and the live board."""

import os
import time

from pyspark.sql import functions as F

from dispatchboard import jobs
from dispatchboard.plans import extracts
from dispatchboard.session import new_run_folder
from dispatchboard.sources.tables import Sources
from dispatchboard.streaming import outputs
from dispatchboard.streaming.extracts import (
    arrived_units_stream,
    narratives_stream,
    read_narratives,
    read_unit_counts,
    recent_calls_stream,
)
from tests.helpers import rows_of_spark


def _split_comments(spark, folder, run):
    table = spark.read.parquet(os.path.join(folder, "comments.parquet"))
    for part in range(3):
        table.filter(f"pmod(hash(comm, cdts), 3) = {part}").coalesce(1) \
            .write.mode("append").parquet(f"{run}/comments")
    return f"{run}/comments"


def test_narratives_stream_in_batches(spark, sf0001):
    run = new_run_folder(spark, "test-narr-stream")
    stream_dir = _split_comments(spark, sf0001, run)
    sources = Sources.from_folder(spark, sf0001)
    q = narratives_stream(spark, stream_dir, sources, jobs.DEFAULT_AS_OF, f"{run}/out",
                          f"{run}/ck", available_now=True)
    q.awaitTermination()
    got = read_narratives(spark, f"{run}/out")
    want = extracts.call_narratives(sources, jobs.DEFAULT_AS_OF)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_unit_stream_in_batches(spark, sf0001):
    run = new_run_folder(spark, "test-unit-stream")
    table = spark.read.parquet(os.path.join(sf0001, "unit_history.parquet"))
    for part in range(3):
        table.filter(f"pmod(hash(unid, num_1), 3) = {part}").coalesce(1) \
            .write.mode("append").parquet(f"{run}/units")
    sources = Sources.from_folder(spark, sf0001)
    arrived_units_stream(spark, f"{run}/units", sources, jobs.DEFAULT_AS_OF, f"{run}/out",
                         f"{run}/ck", available_now=True).awaitTermination()
    got = read_unit_counts(spark, f"{run}/out")
    want = extracts.arrived_units(sources, jobs.DEFAULT_AS_OF)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_kept_lines_stream(spark, sf0001):
    assert rows_of_spark(jobs.stream_kept_lines(spark, sf0001)) == \
        rows_of_spark(jobs.kept_comment_lines(spark, sf0001))


def test_recent_calls_stream_in_batches(spark, sf0001):
    run = new_run_folder(spark, "test-calls-stream")
    table = spark.read.parquet(os.path.join(sf0001, "calls.parquet"))
    for part in range(3):
        table.filter(f"pmod(hash(num_1, udts), 3) = {part}").coalesce(1) \
            .write.mode("append").parquet(f"{run}/calls")
    # a repeat of the first file, as a source may deliver rows twice
    table.filter("pmod(hash(num_1, udts), 3) = 0").coalesce(1) \
        .write.mode("append").parquet(f"{run}/calls")
    sources = Sources.from_folder(spark, sf0001)
    recent_calls_stream(spark, f"{run}/calls", sources, jobs.DEFAULT_AS_OF, f"{run}/out",
                        f"{run}/ck", available_now=True).awaitTermination()
    want = extracts.recent_calls(sources, jobs.DEFAULT_AS_OF)
    got = spark.read.schema(want.schema).parquet(f"{run}/out")
    assert rows_of_spark(got) == rows_of_spark(want)


def test_narratives_stream_resumes_and_writes_only_changes(spark, sf0001, monkeypatch):
    monkeypatch.setattr(outputs, "WHOLE_EVERY", 3)
    run = new_run_folder(spark, "test-narr-resume")
    table = spark.read.parquet(os.path.join(sf0001, "comments.parquet"))
    sources = Sources.from_folder(spark, sf0001)
    for part in range(5):
        table.filter(f"pmod(hash(comm, cdts), 5) = {part}").coalesce(1) \
            .write.mode("append").parquet(f"{run}/comments")
        narratives_stream(spark, f"{run}/comments", sources, jobs.DEFAULT_AS_OF, f"{run}/out",
                          f"{run}/ck", available_now=True).awaitTermination()
    want = extracts.call_narratives(sources, jobs.DEFAULT_AS_OF)
    assert rows_of_spark(read_narratives(spark, f"{run}/out")) == rows_of_spark(want)

    # one more line of one event: only its calls are written again
    event = want.first().eid
    last = max(outputs.complete_batches(spark, f"{run}/out"))
    line = {"eid": event, "cdts": "0", "lin_grp": 0, "lin_ord": 0, "comm_key": 0, "comm": "made up for the test"}
    spark.range(1).select(*[F.lit(line.get(f.name)).cast(f.dataType).alias(f.name) for f in table.schema]) \
        .write.mode("append").parquet(f"{run}/comments")
    narratives_stream(spark, f"{run}/comments", sources, jobs.DEFAULT_AS_OF, f"{run}/out",
                      f"{run}/ck", available_now=True).awaitTermination()
    batches = outputs.complete_batches(spark, f"{run}/out")
    newest = spark.read.parquet(batches[max(batches)]).collect()
    assert max(batches) == last + 1 and {r.eid for r in newest} == {event}
    assert all(r.comments.startswith("made up for the test ") for r in newest)
    assert read_narratives(spark, f"{run}/out").count() == want.count()
