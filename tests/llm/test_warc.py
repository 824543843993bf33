"""Archives: an exact round trip, and one response for each repeated payload."""

from hashlib import sha1

from pyspark.sql import functions as F

from dispatchboard.llm import warc


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "FILE_RECORDS", 7)
    long = b"WARC/1.1\r\n\r\n<p>\xc3\xa9</p>" * 60
    payloads = [long, long, b"short", b"short", None, b"", b"\r\n\r\n", long + b"x"] + [b"y" * 5000] * 40
    rows = [(i, f"http://host/{i}\n", p) for i, p in enumerate(payloads)] + [(1, None, long), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload binary")
    got = warc.read_archives(warc.archive_pages(pages)).collect()
    assert len(got) == len(rows)
    want = sorted((str(i), sha1(p or b"").hexdigest(), len(p or b"")) for i, _, p in rows)
    assert sorted((str(r.page_id), r.payload_digest, r.payload_bytes) for r in got) == want
    kinds = sorted((str(r.page_id), r.record_type, r.refers_to) for r in got if r.payload_bytes == len(long))
    assert kinds == [("0", "revisit", 1), ("1", "response", None), ("1", "revisit", 1), ("None", "revisit", 1)]
    assert {(r.record_type, r.refers_to) for r in got if r.payload_bytes == 5000 and r.page_id < 47} == {("revisit", 47)}
    responses = {r.record_id: (r.page_id, r.payload_digest) for r in got if r.record_type == "response"}
    assert len({r.record_id for r in got}) == len(got)
    assert all(responses[r.refers_to_record] == (r.refers_to, r.payload_digest) for r in got if r.record_type == "revisit")
    by_id = {i: p or b"" for i, _, p in rows}
    for r in got:
        assert bytes(r.payload) == (by_id[r.page_id] if r.record_type == "response" else b"")
        assert r.record_type == "response" or r.payload_bytes >= 1000


def test_archives_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(warc, "FILE_RECORDS", 7)
    pages = spark.range(200).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.col("id").cast("string").cast("binary").alias("payload"))
    files = warc.archive_pages(pages)
    assert files.select(F.input_file_name()).distinct().count() > 5
    assert warc.read_archives(files).select(F.spark_partition_id()).distinct().count() > 5


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, payload binary")
    assert warc.read_archives(warc.archive_pages(pages)).count() == 0
