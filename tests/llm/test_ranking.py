"""Ranked documents against the same ranking in SQL."""

import duckdb
import pytest

from dispatchboard.llm import ranking
from dispatchboard.llm.jobs import ranked_documents
from dispatchboard.llm.ranking import RANKING_SQL, rank_documents


def test_job_matches_sql(spark, sf001):
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{sf001}/{table}.parquet')")
    assert sorted(map(tuple, ranked_documents(spark, sf001).collect())) == sorted(con.execute(RANKING_SQL).fetchall())


@pytest.mark.parametrize("block_bytes", [1 << 21, 40])
def test_odd_rows(spark, monkeypatch, block_bytes):
    """Copies, ties, repeated terms, long texts and signs; also with items in several blocks."""
    monkeypatch.setattr(ranking, "BLOCK_BYTES", block_bytes)
    docs = [(i, "red fox, red hen") for i in range(30, 0, -1)] + [(40, "Red FOX"), (41, None), (42, ""), (43, "?!"), (44, "fox " * 60_000), (45, "Él über-fox"), (46, "hen")]
    items = [(1, "red fox fox"), (2, "ÉL élan"), (3, None), (4, "--"), (5, "absent words"), (6, "hen")]
    frame = spark.createDataFrame([(i, text, 0) for i, text in docs], "doc_id long, text string, score int")
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = sorted(map(tuple, rank_documents(frame, asked).collect()))
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.execute("CREATE TABLE benchmark (item_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", docs)
    con.executemany("INSERT INTO benchmark VALUES (?, ?)", items)
    assert got == sorted(con.execute(RANKING_SQL).fetchall())
    assert [row[2] for row in got if row[0] == 6] == list(range(1, 21))  # equal scores, by id


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "x")], "item_id long, text string")
    assert rank_documents(docs, items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
