"""Language identification by sparse multinomial logistic regression.

Features are hashed character n-grams of the whole lower-case text, weighted by
TF-IDF. Document frequencies come from every document that may be learned from;
the weights come from a bounded sample for each language. They are trained with
follow-the-regularised-leader steps under an elastic-net penalty, which leaves
most weights at zero, and a temperature fitted on held-back documents turns
scores into calibrated probabilities.

A missing text, or one without a letter, is ``und``, with score 0. So is every
text if no language was learned. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 13
LONGEST_GRAM = 3
UNKNOWN = "und"
_MIX = np.uint32(0x9E3779B1)


def gram_counts(text: str | None) -> np.ndarray:
    """Occurrences of hashed n-grams of 1 to ``LONGEST_GRAM`` characters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    counts, gram = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(len(codes), np.uint32)
    for n in range(min(LONGEST_GRAM, len(codes))):
        gram = (gram[: len(codes) - n] ^ codes[n:]) * _MIX
        counts += np.bincount(gram >> np.uint32(32 - BUCKET_BITS), minlength=len(counts))
        gram ^= gram >> np.uint32(15)
    return counts


def _weighted(buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = np.log1p(counts) * idf[buckets]
    return values / (np.linalg.norm(values) + 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, n_classes: int, rate: float = 1.0, l1: float = 0.02, l2: float = 0.001, epochs: int = 3) -> np.ndarray:
    """Weights after proximal steps over (buckets, values) rows in a mixed order."""
    shift, spread = np.zeros((2, 1 << BUCKET_BITS, n_classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)

    for row in np.concatenate([np.random.default_rng(epoch).permutation(len(rows)) for epoch in range(epochs)]):
        buckets, values = rows[row]
        z, n = shift[buckets], spread[buckets]
        now = weights(z, n)
        error = _softmax(values @ now)
        error[classes[row]] -= 1
        slope = np.outer(values, error)
        grown = n + slope**2
        shift[buckets] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / rate * now
        spread[buckets] = grown
    return weights(shift, spread)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: Column | str) -> Column:
        """The ``lang`` of each text and its probability, ``score``."""
        languages, idf, weights, temperature = self.languages, self.idf, self.weights, self.temperature

        def best(text: str | None) -> tuple[str, float]:
            if not languages or not any(map(str.isalpha, text or "")):
                return UNKNOWN, 0.0
            counts = gram_counts(text)
            buckets = np.flatnonzero(counts)
            chances = _softmax(_weighted(buckets, counts[buckets], idf) @ weights[buckets] / temperature)
            return languages[chances.argmax()], float(chances.max())

        @F.pandas_udf("struct<lang:string,score:double>")
        def predicted(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([best(text) for text in texts], columns=["lang", "score"])

        return predicted(text)


def _inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Rarity of each bucket over all ``docs``; one row a bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((1 << BUCKET_BITS) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held[:-1] += gram_counts(text) > 0
            held[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(range(len(held)), pa.int64()), pa.array(held)], names=["bucket", "docs"])

    rows = docs.select("text").mapInArrow(count, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs")).collect()
    held = np.zeros((1 << BUCKET_BITS) + 1)
    for row in rows:
        held[row.bucket] = row.docs
    return np.log((held[-1] + 1) / (held[:-1] + 1)) + 0.1


def sampled_ids(docs: DataFrame, per_language: int) -> DataFrame:
    """At most ``per_language`` documents of each language, the same in every run.

    About twice as many are picked by hash, as the size of the language allows, and
    only these are put in order.
    """
    named = docs.select("doc_id", "lang").dropna().distinct()
    sizes = named.groupBy("lang").agg(F.count("*").alias("size"))
    picked = named.join(sizes, "lang").filter(F.pmod(F.xxhash64("doc_id"), F.col("size")) < 2 * per_language)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    return picked.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_language).select("doc_id", "lang")


def fit_language(docs: DataFrame, per_language: int = 1500) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most ``per_language`` documents each."""

    @F.pandas_udf("struct<buckets:binary,counts:binary>")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        counts = [gram_counts(text) for text in texts]
        return pd.DataFrame({"buckets": [np.flatnonzero(c).astype("<u4").tobytes() for c in counts], "counts": [c[c > 0].astype("<u4").tobytes() for c in counts]})

    chosen = sampled_ids(docs, per_language)
    sample = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", encoded("text").alias("code"))
    rows = sorted((r.lang, r.code.buckets, r.code.counts) for r in sample.toLocalIterator())
    idf, languages = _inverse_frequencies(docs), sorted({lang for lang, _, _ in rows})
    if not rows:
        return LanguageModel([], idf, np.zeros((len(idf), 0)), 1.0)
    coded = [(b := np.frombuffer(buckets, "<u4"), _weighted(b, np.frombuffer(counts, "<u4"), idf)) for _, buckets, counts in rows]
    classes = np.array([languages.index(lang) for lang, _, _ in rows])
    back = np.arange(len(rows)) % 5 == 4
    weights = train_ftrl([row for row, held in zip(coded, back, strict=True) if not held], classes[~back], len(languages))
    temperature = 1.0
    if back.any():
        scores = np.array([values @ weights[buckets] for (buckets, values), held in zip(coded, back, strict=True) if held])
        loss = {t: -np.log(_softmax(scores / t)[np.arange(len(scores)), classes[back]] + 1e-12).mean() for t in np.geomspace(0.05, 20, 60)}
        temperature = float(min(loss, key=loss.get))
    return LanguageModel(languages, idf, weights, temperature)
