"""Language identification: held-out accuracy and texts that have no language."""

import os

from pyspark.sql import functions as F

from dispatchboard.llm.jobs import predicted_languages
from dispatchboard.llm.language import fit_language, sampled_ids


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = predicted_languages(spark, folder).filter("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_texts_without_language(spark):
    rows = [(i, text * 9, lang, "x") for i in range(20) for text, lang in (("the house and the tree ", "en"), ("das Haus und der Baum ", "de"))]
    rows += [(None, "the end", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    asked = spark.createDataFrame([(None,), ("",), ("12 + 3!",), ("und der Baum",), ("the tree " * 50000,)], "text string")
    model = fit_language(docs)
    got = [(r.p.lang, r.p.score) for r in asked.coalesce(1).select(model.predict("text").alias("p")).collect()]
    assert got[:3] == [("und", 0.0)] * 3 and [lang for lang, _ in got[3:]] == ["de", "en"]
    assert all(0.5 < score <= 1 for _, score in got[3:])
    nothing = fit_language(docs.limit(0))
    assert {r.p.lang for r in asked.select(nothing.predict("text").alias("p")).collect()} == {"und"}


def test_sample_is_bounded_for_each_language(spark):
    docs = spark.range(30000).selectExpr("id AS doc_id", "if(id % 30 = 0, 'de', 'en') AS lang")
    chosen = sampled_ids(docs.union(docs), 1500)
    assert {r.lang: r["count"] for r in chosen.groupBy("lang").count().collect()} == {"de": 1000, "en": 1500}
    assert chosen.exceptAll(sampled_ids(docs.repartition(5), 1500)).count() == 0
