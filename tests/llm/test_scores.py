"""Toxicity and quality scores: accuracy on rows not learned from, and odd rows.

The texts and insults are made up for the test.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dispatchboard.llm import pu
from dispatchboard.llm.quality import fit_quality
from dispatchboard.llm.toxicity import fit_toxicity

WORDS = [a + b for a in "bcdfgklmnprst" for b in ("a", "en", "ir", "ost", "ul", "am")]
COLUMNS = "doc_id long, text string, score string"


def documents(spark, spoil):
    """Every fourth text is spoilt; the last three rows are odd."""
    rng = random.Random(5)
    rows = []
    for doc in range(600):
        words = rng.choices(WORDS, k=rng.randrange(30, 120))
        rows.append((doc, spoil(words) if doc % 4 == 0 else " ".join(words).capitalize() + ".", "x"))
    rows += [(600, None, "x"), (601, "", None), (None, " ".join(rng.choices(WORDS, k=100_000)), "x"), rows[4]]
    return spark.createDataFrame(rows, COLUMNS)


def scores(docs, model):
    return [(r.doc_id, r.p) for r in docs.select("doc_id", model.score("text").alias("p")).collect()]


def test_toxicity(spark):
    docs = documents(spark, lambda words: " ".join([*words[:9], "Nitwit!", "blockhead", *words[9:]]))
    learned = docs.select("doc_id").filter("doc_id < 400")
    got = scores(docs, fit_toxicity(docs, learned.filter("doc_id % 4 = 0"), learned))
    assert len(got) == docs.count() and all(0 <= p <= 1 for _, p in got)
    assert all((p >= 0.5) == (doc is not None and doc < 600 and doc % 4 == 0) for doc, p in got)
    assert len({p for doc, p in got if doc == 4}) == 1


def test_quality(spark):
    docs = documents(spark, lambda words: " ".join(w.upper() + "!!! $$$" for w in words))
    learned = docs.select("doc_id").filter("doc_id < 400")
    got = scores(docs, fit_quality(docs, learned.filter("doc_id % 4 <> 0 and doc_id % 3 = 0"), learned))
    assert len(got) == docs.count() and all(0 <= p <= 1 for _, p in got)
    held_out = [(doc % 4 != 0) == (p >= 0.5) for doc, p in got if doc is not None and 400 <= doc < 600]
    assert np.mean(held_out) > 0.97


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_nothing_to_learn_from(spark, fit):
    docs = documents(spark, " ".join)
    none = docs.select("doc_id").limit(0)
    assert all(0 <= p <= 1 for _, p in scores(docs, fit(docs, none, docs.select("doc_id"))))
    assert scores(docs.limit(0), fit(docs.limit(0), none, none)) == []


def test_class_prior_and_risk():
    rng = np.random.default_rng(3)
    positive = rng.normal(2, 1, (2000, 2))
    hidden = rng.random(6000) < 0.3
    unlabelled = np.where(hidden[:, None], rng.normal(2, 1, (6000, 2)), rng.normal(-2, 1, (6000, 2)))
    prior = pu.estimate_prior(positive, unlabelled)
    assert 0.25 < prior < 0.36
    assert np.mean((pu.fit(positive, unlabelled, prior).score(unlabelled) >= 0.5) == hidden) > 0.98


def test_repeated_labels_must_agree(spark):
    from dispatchboard.llm.samples import marked

    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (2, 0), (3, None), (4, 0)], "doc_id long, toxic int")
    assert [r.doc_id for r in marked(labels, "toxic").orderBy(F.col("doc_id")).collect()] == [1]
