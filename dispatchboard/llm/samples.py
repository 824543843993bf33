"""Bounded samples of documents, encoded on the executors, for fitting models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_remainder(doc_id, parts: int):
    """The fold of a document: CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def marked(labels: DataFrame, column: str) -> DataFrame:
    """Ids whose rows in ``labels`` all carry 1 in ``column``."""
    return labels.groupBy("doc_id").agg(F.min(F.coalesce(F.col(column), F.lit(0))).alias("mark")).filter("mark = 1").select("doc_id")


def encoded_sample(docs: DataFrame, ids: DataFrame, encode: Callable[[str], np.ndarray], size: int) -> list[np.ndarray]:
    """``encode`` of the texts of at most ``size`` of the given ids.

    The ids with the smallest hashes are taken, so the sample is the same in
    every run. Only encoded texts reach the driver. A missing text is empty.
    """

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: encode(text or "").tobytes())

    kind = encode("").dtype
    chosen = ids.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(encoded("text").alias("code"))
    return [np.frombuffer(row.code, kind) for row in rows.toLocalIterator()]
