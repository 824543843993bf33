"""Find copies and edited copies of benchmark items in training documents.

1. *Seeds.* Every run of ``gram`` words of a benchmark item is a seed. A
   filter of fixed size over the seeds lets each task skip documents that
   share none, whatever the size of the benchmark.
2. *Rare seeds.* A copy keeps at least ``least_shared`` of an item's seeds. Of
   those that occur at all, it therefore holds one of the rarest, when all but one
   fewer than it must keep are taken. Only these join documents to items, so phrases
   that all texts use make no pairs. A word of the item that the document lacks
   costs at least one error; pairs that cannot reach the least score are not aligned.
3. *Alignment.* Smith-Waterman alignment of the item with the whole document
   scores each pair: +1 for an equal word, -1 for a changed, added or missing
   one, over the words of the item. A score of 1 is a full copy.

A copy with an edit in every run of ``gram`` words keeps no seed and is missed;
nothing else that reaches the least score by changed or left-out words is.

Words are runs of letters and digits in lower case. Missing and empty texts,
and items shorter than a seed, match nothing. Repeated documents give repeated
rows; repeated items count once. Of several places with equal scores, the first
counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchboard.llm.hash_filter import hash_filter, may_hold
from dispatchboard.llm.storage import stored
from dispatchboard.llm.toxicity import _WORD_BYTES

_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_codes(text: str | None) -> np.ndarray:
    """A 32-bit hash for each word of a text, in order."""
    return np.fromiter(map(crc32, (text or "").lower().encode("utf-8", "replace").translate(_WORD_BYTES).split()), np.uint32)


def gram_codes(words: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash for each run of ``gram`` words."""
    n = len(words) - gram + 1
    if n < 1:
        return np.empty(0, np.int64)
    code = np.zeros(n, np.uint64)
    for i in range(gram):
        code = (code ^ words[i : i + n]) * _MIX
        code ^= code >> np.uint64(29)
    return code.view(np.int64)


def most_score(document: np.ndarray, item: np.ndarray) -> int:
    """No alignment scores more: the best run of item words, +1 for each that the document has and -1 for others."""
    total = np.cumsum(np.r_[0, np.where(np.isin(item, document), 1, -1)])
    return int((total - np.minimum.accumulate(total)).max())


def align(document: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment: score, first word and end of the match in the document."""
    at = np.arange(len(document) + 1)
    score, start = np.zeros(len(at), np.int64), at.copy()
    best = (0, 0, 0)
    for word in item:
        diagonal = score[:-1] + np.where(document == word, 1, -1)
        down = score[1:] - 1
        new, origin = np.zeros_like(score), at.copy()
        new[1:] = np.maximum(np.maximum(diagonal, down), 0)
        origin[1:] = np.where(new[1:] == 0, at[1:], np.where(diagonal >= down, start[:-1], start[1:]))
        lifted = np.maximum.accumulate((new + at) * len(at) + at)  # the best cell to the left less its distance
        source = lifted % len(at)
        score, start = lifted // len(at) - at, origin[source]
        end = int(score.argmax())
        if score[end] > best[0]:
            best = (int(score[end]), int(start[end]), end)
    return best


def _seeds(items: DataFrame, gram: int) -> DataFrame:
    @F.pandas_udf("struct<words:binary,seeds:array<long>>")
    def coded(texts: pd.Series) -> pd.DataFrame:
        words = [word_codes(text) for text in texts]
        return pd.DataFrame({"words": [w.tobytes() for w in words], "seeds": [np.unique(gram_codes(w, gram)) for w in words]})

    return items.select("item_id", "text").distinct().select("item_id", coded("text").alias("code")).select("item_id", "code.*")


def rare_seeds(seeds: DataFrame, places: DataFrame, least_shared: float) -> DataFrame:
    """The ``item_id`` and ``seed`` rows of which every copy holds one.

    ``places`` has a row for each seed of each document.
    """
    held = seeds.withColumn("needed", F.greatest(F.lit(1), F.floor(F.count("*").over(Window.partitionBy("item_id")) * least_shared)))
    found = held.join(places.groupBy("seed").agg(F.count("*").alias("docs")), "seed")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy("docs", "seed"))
    return found.withColumn("rank", rank).withColumn("occurring", F.count("*").over(Window.partitionBy("item_id"))).filter("rank <= occurring - needed + 1").select("item_id", "seed")


def _documents_with_seeds(docs: DataFrame, seeds: DataFrame, gram: int) -> DataFrame:
    """Words and seed candidates of the documents that hold any."""
    taken = docs.sparkSession.sparkContext.broadcast(hash_filter(seeds.select("seed")))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, words, found = [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                coded = word_codes(text)
                codes = gram_codes(coded, gram)
                seeds = np.unique(codes[may_hold(taken.value, codes)])
                if len(seeds):
                    rows.append(row)
                    words.append(coded.tobytes())
                    found.append(seeds)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int32())), pa.array(words, pa.binary()), pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "doc_words", "seeds"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, doc_words binary, seeds array<long>").withColumn("row", F.monotonically_increasing_id())


def find_contamination(docs: DataFrame, benchmark: DataFrame, gram: int = 3, least_score: float = 0.5, least_shared: float = 0.2) -> DataFrame:
    """Pairs of a document and an item it copies.

    Columns: ``doc_id``, ``item_id``, ``score`` (0 to 1), and ``first_word`` and
    ``end_word``, the place of the copy in the document's words.
    """
    items = stored(_seeds(benchmark, gram), "benchmark-seeds")
    seeds = items.select("item_id", F.explode("seeds").alias("seed"))
    held = stored(_documents_with_seeds(docs, seeds, gram), "seeded-documents")
    places = held.select("row", F.explode("seeds").alias("seed"))
    pairs = places.join(rare_seeds(seeds, places, least_shared), "seed").select("row", "item_id").distinct()

    @F.pandas_udf("struct<score:double,first_word:long,end_word:long>")
    def aligned(documents: pd.Series, wanted: pd.Series) -> pd.DataFrame:
        found = []
        for document, item in zip(documents, wanted, strict=True):
            document, item = np.frombuffer(document, np.uint32), np.frombuffer(item, np.uint32)
            reachable = most_score(document, item) / len(item) >= least_score
            score, first, end = align(document, item) if reachable else (0, 0, 0)
            found.append((score / len(item), first, end))
        return pd.DataFrame(found, columns=["score", "first_word", "end_word"])

    matched = pairs.join(held.select("row", "doc_id", "doc_words"), "row").join(items.select("item_id", "words"), "item_id")
    return matched.select("doc_id", "item_id", aligned("doc_words", "words").alias("match")).select("doc_id", "item_id", "match.*").filter(F.col("score") >= least_score)
