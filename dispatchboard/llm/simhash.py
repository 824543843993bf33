"""Near-duplicate groups by SimHash fingerprints and pivot distance tables.

Each whole text gets a 64-bit fingerprint of its word shingles. Two
fingerprints link when at most ``max_bits`` of their bits differ, and linked
texts form groups.

Links are searched among distinct fingerprints, so any number of equal texts
costs one row. ``max_bits`` differing bits touch at most ``max_bits`` of
``max_bits + 2`` bit blocks, so linked fingerprints agree on two blocks at
least: every pair of blocks is a key under which rows meet. There, the
distances to reference fingerprints (the pivots), computed once per
fingerprint, bound the distance of a pair from below by their largest
difference. Pairs above ``max_bits`` are discarded and the rest are verified on
all bits. Keys that many fingerprints share are split into blocks, and each
pair of blocks is compared on its own, so no task holds a whole key; a pair of
blocks returns a spanning forest of its links, never all pairs.

A missing text counts as empty. Texts without words have fingerprint zero, and
link like any other. Repeated rows each keep their row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dispatchboard.llm.components import component_roots
from dispatchboard.llm.storage import stored

SEED = 42
PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, 24, np.uint64)
BLOCK_ROWS = 2048
_CHUNK = 1 << 16


def simhash(text: bytes, shingle: int = 3) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate((len(word) + 1 for word in words), initial=0))
    ends = starts[shingle:] or [len(joined) + 1]
    counts, total = np.zeros(64, np.int64), len(ends)
    for at in range(0, total, _CHUNK):
        hashes = [xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts[at : at + _CHUNK], ends[at : at + _CHUNK], strict=False)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text or b"", shingle) for text in texts], dtype="int64")

    return fingerprints(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def _keys(bits: Column, max_bits: int) -> Column:
    """One key for each pair of bit blocks: its number and the bits of the pair."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [(x | y) - ((x | y) >> 63 << 64) for x, y in combinations(blocks, 2)]
    return F.array(*(F.xxhash64(F.lit(i), bits.bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)))


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least label of each component after linking rows ``a`` and ``b``."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        before = labels.copy()
        for side in (a, b):
            np.minimum.at(labels, labels[side], low)
            np.minimum.at(labels, side, low)
        labels = labels[labels]
        if np.array_equal(before, labels):
            break
    return labels


def forest(keys: np.ndarray, prints: np.ndarray, max_bits: int, pending: int = 1 << 21) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the near fingerprints under each key; ``keys`` are sorted."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    labels, found, waiting = np.arange(len(prints)), [], 0
    rows, step = np.arange(len(prints)), 1
    while len(rows := rows[rows + step < len(prints)]) and len(rows := rows[keys[rows] == keys[rows + step]]):
        a, b = rows, rows + step
        for pivot in table.T:  # the largest coordinate difference is a lower bound
            near = np.abs(pivot[a] - pivot[b]) <= max_bits
            a, b = a[near], b[near]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        found.append((a[near], b[near]))
        waiting += int(near.sum())
        if waiting > pending:
            labels, found, waiting = _merge(labels, *map(np.concatenate, zip(*found, strict=True))), [], 0
        step += 1
    if found:
        labels = _merge(labels, *map(np.concatenate, zip(*found, strict=True)))
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return prints[linked], prints[labels[linked]]


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits``."""
    keyed = prints.select("fingerprint", F.explode(_keys(F.col("fingerprint"), max_bits)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")  # a join can split a frequent key, a window cannot
    shared = keyed.join(sizes, "key").withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS).cast("int"))
    own = F.pmod(F.xxhash64("fingerprint", F.lit("block")), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = shared.select("fingerprint", "key", own.alias("own"), other.alias("other"))
    met = met.select("fingerprint", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bits = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            bits = np.concatenate([bits, batch.column(1).to_numpy().view(np.uint64)])
            if len(keys):
                done = np.searchsorted(keys, keys[-1])  # the last key may go on
                yield _links_batch(*forest(keys[:done], bits[:done], max_bits))
                keys, bits = keys[done:], bits[done:]
        yield _links_batch(*forest(keys, bits, max_bits))

    return met.repartition("key").sortWithinPartitions("key").select("key", "fingerprint").mapInArrow(linked, "a long, b long")


def _links_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])


def group_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``prints`` with the ``group`` of each ``fingerprint`` and its ``component_id``.

    ``group`` is the least fingerprint and ``component_id`` the least ``doc_id``
    of all rows that links reach, the row's own included.
    """
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = component_roots(near_links(firsts.select("fingerprint"), max_bits))
    placed = firsts.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("group"))
    least = placed.groupBy("group").agg(F.min("first").alias("component_id"))
    return prints.join(placed.drop("first").join(least, "group"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document."""
    prints = stored(docs.select("doc_id", fingerprint("text", shingle).alias("fingerprint")), "fingerprints")
    return group_fingerprints(prints, max_bits).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each group: the row of its least id, all columns kept."""
    row = F.struct("*").alias("document")
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), fingerprint("text", shingle).alias("fingerprint"), row), "fingerprinted")
    groups = group_fingerprints(rows.select("row", "fingerprint", F.col("document.doc_id").alias("doc_id")), max_bits)
    kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("group").agg(F.min("row").alias("row"))
    return rows.join(kept.select("row"), "row").select("document.*")
