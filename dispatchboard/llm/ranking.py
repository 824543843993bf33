"""Rank documents by the words they share with benchmark items.

1. *Bags.* Each document is reduced to the terms that the items use, with their
   frequencies. Equal bags of equally long documents get equal scores.
2. *Classes.* Documents are grouped by a hash of the bag and the length
   ``m``, and by both themselves, so that a hash alone never decides. However
   many copies a text has, its class is scored once against every item.
3. *Members.* The best classes of each item are expanded by ascending id. A
   class can place no more documents than are asked for, so no more of its
   members are moved.

Terms are runs of letters, digits and characters beyond ASCII; only A to Z are
lower-cased. The score of a document is the sum over an item's terms, repeats
included, of ``w * ((10**9 * tf) div (1000 * tf + 12 * m))``, where ``w`` falls
with the number of documents that hold the term and ``m`` grows with the
document's length.

Items are taken in blocks of bounded size, each against all documents. Missing
and empty texts have no terms, score nothing and are not counted. Rows without
``doc_id`` count in the statistics but are not listed. Repeated documents are
listed each; repeated items count once. Ids of documents are integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchboard.llm.storage import stored
from dispatchboard.llm.totals import array_total

BLOCK_BYTES = 1 << 21
_CELLS = 1 << 22
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))

# The same ranking in SQL over tables ``documents`` and ``benchmark``, 20 documents an item.
RANKING_SQL = r"""
WITH held AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents
), lengths AS (
  SELECT doc_id, count(*) AS n FROM held GROUP BY doc_id
), whole AS (
  SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths
), sized AS (
  SELECT doc_id, 75 + (25 * n * docs) // terms AS m FROM lengths, whole
), freq AS (
  SELECT doc_id, term, count(*) AS tf FROM held GROUP BY ALL
), weights AS (
  SELECT term, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
  FROM freq, whole GROUP BY term, docs
), asked AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
), scored AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * m)))::BIGINT AS score
  FROM asked JOIN weights USING (term) JOIN freq USING (term) JOIN sized USING (doc_id)
  GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 20
"""


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return (text or b"").lower().translate(_TERM_BYTES).split()


@dataclass(frozen=True)
class Items:
    """Items as places in their common vocabulary, laid end to end."""

    vocabulary: list[bytes]
    places: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: list[list[bytes]]) -> Items:
        vocabulary = sorted(set().union(*texts))
        place = {term: n for n, term in enumerate(vocabulary)}
        return cls(vocabulary, np.array([place[term] for text in texts for term in text], np.int64), np.cumsum([0, *map(len, texts[:-1])]))


def bags(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id``, the number of all ``terms``, and the ``bag`` of the known ones.

    A bag is the places of its terms in the vocabulary, ascending, and then their
    frequencies, as little-endian 32-bit integers.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {term: place for place, term in enumerate(vocabulary)}
        for batch in batches:
            sizes, held = [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                places = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
                sizes.append(len(words))
                held.append(_bag(places[places >= 0]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(held, pa.binary())], names=["doc_id", "terms", "bag"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(scan, "doc_id long, terms long, bag binary")


def _bag(places: np.ndarray) -> bytes:
    places.sort()
    edges = np.flatnonzero(np.diff(places, prepend=-1))
    return np.concatenate([places[edges], np.diff(edges, append=len(places))]).astype("<u4").tobytes()


def _opened(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and frequency of every entry of the bags."""
    parts = [np.frombuffer(bag.as_buffer(), "<u4").reshape(2, -1) for bag in bags]
    entries = np.concatenate(parts, axis=1).astype(np.int64) if parts else np.empty((2, 0), np.int64)
    return np.repeat(np.arange(len(parts)), [part.shape[1] for part in parts]), *entries


def _leading(item: np.ndarray, score: np.ndarray, first: np.ndarray, most: int) -> np.ndarray:
    """Entries with the ``most`` highest scores of each item; ties go to the smaller ``first``."""
    order = np.lexsort((first, -score, item))
    starts = np.flatnonzero(np.r_[True, np.diff(item[order]) != 0])
    return order[np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)])) < most]


def best_classes(classes: DataFrame, items: Items, weights: np.ndarray, most: int) -> DataFrame:
    """The classes that each item ranks highest within a task: ``item``, ``class``, ``score``, ``first``."""
    rows = max(1, _CELLS // max(len(weights), len(items.places)))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, least = np.empty((4, 0), np.int64), np.ones(len(items.starts), np.int64)
        for whole in batches:
            for batch in (whole.slice(at, rows) for at in range(0, whole.num_rows, rows)):
                names, first, m = (batch.column(n).to_numpy() for n in (0, 1, 2))
                row, term, tf = _opened(batch.column(3))
                parts = np.zeros((len(names), len(weights)), np.int64)
                parts[row, term] = weights[term] * (10**9 * tf // (1000 * tf + 12 * m[row]))
                scores = np.add.reduceat(parts[:, items.places], items.starts, axis=1)
                row, item = np.nonzero(scores >= least)
                best = np.concatenate([best, [item, names[row], scores[row, item], first[row]]], axis=1)
                best = best[:, _leading(best[0], best[2], best[3], most)]
                full = np.bincount(best[0], minlength=len(least)) == most
                lowest = np.full(len(least), np.iinfo(np.int64).max)
                np.minimum.at(lowest, best[0], best[2])
                least = np.where(full, lowest, 1)
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best], names=["item", "class", "score", "first"])

    return classes.select("class", "first", "m", "bag").mapInArrow(rank, "item long, class long, score long, first long")


def _first(rows: DataFrame, by: list[str], order: list, most: int) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).filter(F.col("rank") <= most)


def _rank_block(docs: DataFrame, names: DataFrame, items: Items, most: int) -> DataFrame:
    held = stored(bags(docs, items.vocabulary), "term-bags")
    count, total = held.agg(F.count_if(F.col("terms") > 0), F.coalesce(F.sum("terms"), F.lit(0))).first()
    size = len(items.vocabulary)
    holding = array_total(held.select("bag"), lambda batch: np.bincount(_opened(batch.column(0))[1], minlength=size), (size,), "long")
    weights = np.floor(1000 * np.log((2 * count + 2) / (2 * holding + 1))).astype(np.int64)

    m = F.expr(f"75 + (25 * terms * {count}L) div {max(total, 1)}L")
    held = held.filter(F.col("doc_id").isNotNull() & (F.octet_length("bag") > 0)).select("doc_id", "bag", m.alias("m"))
    held = held.withColumn("hash", F.xxhash64("bag", "m"))
    same = ["hash", "m", "bag"]
    classes = stored(held.groupBy(*same).agg(F.min("doc_id").alias("first")).withColumn("class", F.monotonically_increasing_id()), "term-classes")
    order = [F.desc("score"), "first"]
    best = stored(_first(best_classes(classes, items, weights, most), ["item"], order, most).drop("rank", "first"), "best-classes")

    chosen = classes.join(F.broadcast(best.select("class").distinct()), "class").select("class", *same)  # at most ``most`` for each item of the block
    near = held.join(F.broadcast(chosen.select("hash").distinct()), "hash")
    members = _first(near, same, ["doc_id"], most).join(chosen, same).select("class", "doc_id")
    ranked = _first(members.join(best, "class"), ["item"], [F.desc("score"), "doc_id"], most)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, benchmark: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` highest-scoring documents of each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Equal scores go to the smaller ``doc_id``; documents that share no term with
    an item are not listed for it.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).dropna(subset=["text"]).distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    kind = benchmark.schema["item_id"].dataType.simpleString()
    ranked = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for block in range(blocks):
        some = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()  # about BLOCK_BYTES of text
        some = [(row.item_id, found) for row in some if (found := terms(row.text))]
        if some:
            names = spark.createDataFrame([(n, name) for n, (name, _) in enumerate(some)], f"item long, item_id {kind}")
            ranked = ranked.union(_rank_block(docs, names, Items.of([found for _, found in some]), most))
    return ranked
