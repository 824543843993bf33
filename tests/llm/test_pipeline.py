"""Each pipeline stage drops what it should and keeps the rest as it was.

The texts, insults and addresses are made up for the test.
"""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "bcdfgklmnprst" for b in ("a", "en", "ir", "ost", "ul", "am")]
    made = []
    for doc in range(240):
        text = rng.choices(words, k=rng.randrange(60, 200))
        if doc % 8 == 1:
            text[9:9] = ["nitwit", "blockhead"]
        made.append(" ".join(text))
    item = " ".join(rng.choices(words, k=30))
    made[16] += " " + item
    made[24] += " write to ann@mail.example.org"
    made += [made[32], made[32] + " ", None, "", None]
    rows = [(i, t, "en", "s", len(t or ""), "x") for i, t in enumerate(made)]
    rows += [rows[40], (None, made[48] + " more of it", None, None, None, None), (None, None, None, None, None, None)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 8 == 1)) for i in range(240)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    kept = {name: stages[name](spark, docs, folder) for name in list(stages)[:-1]}
    for result in kept.values():
        assert result.dtypes == docs.dtypes
    ids = {name: [r.doc_id for r in result.collect()] for name, result in kept.items()}
    everything = [r.doc_id for r in docs.collect()]
    assert sorted(map(str, ids["toxicity"])) == sorted(str(i) for i in everything if i is None or i >= 240 or i % 8 != 1)
    assert set(ids["decontamination"]) == set(everything) - {16}
    assert len(ids["personal_data"]) == len(everything)
    assert {r.text for r in kept["personal_data"].filter("doc_id = 24").collect()} == {docs.filter("doc_id = 24").first().text.replace("ann@mail.example.org", "[email]")}
    near = ids["near_duplicates"]
    assert len(near) == len(set(near)) and {32, 40, 242} <= set(near) and not {240, 241, 243, 244} & set(near)


def test_run(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "sequence_id", "offset"} <= set(packed.columns)
    assert not {1, 16, 240} & {r.doc_id for r in packed.select("doc_id").distinct().collect()}


def test_empty_tables(spark, folder, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
