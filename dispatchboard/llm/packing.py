"""Pack tokenized documents into fixed-length training sequences.

Every document becomes its token ids and a closing id. Stretches of a whole
sequence length fill sequences of their own. What remains of each document is
shorter, and these remainders are packed by minimum bin slack: around the
longest one left, a subset-sum table over the available lengths, kept as the
bits of one integer, finds the lengths that fill the sequence best, and going
back through the table gives how many of each. The choice is repeated as often
as the lengths last. It needs only how many remainders have each length, which
is bounded by the sequence length, not by the corpus.

Remainders around which no choice comes within ``slack`` tokens are laid end to
end and cut at sequence ends, so only the last sequence can be much padded.

Missing and empty texts have the closing id alone. Repeated rows are packed
each on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchboard.llm.storage import stored
from dispatchboard.llm.tokens import text_encoder

SALTS = 64


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length come closest to ``room`` without passing it."""
    reached, steps = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, part = min(counts[length], room // length), 1
        while left:
            part = min(part, left)
            steps.append((length, part, reached))
            reached |= (reached << length * part) & ((2 << room) - 1)
            left, part = left - part, part * 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, part, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + part
            total -= length * part
    return chosen


@dataclass(frozen=True)
class Placement:
    """Where the n-th remainder of each length goes, as runs of equal choices."""

    starts: np.ndarray  # length << 40 | first rank of the run
    counts: np.ndarray  # remainders of the length in each sequence; 0 where laid end to end
    sequences: np.ndarray
    offsets: np.ndarray
    total: int
    capacity: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of remainders."""
        run = np.searchsorted(self.starts, length << 40 | rank, "right") - 1
        nth = rank - (self.starts[run] & ((1 << 40) - 1))
        count = np.maximum(self.counts[run], 1)
        at = self.offsets[run] + nth * length
        packed = self.sequences[run] + nth // count, self.offsets[run] + nth % count * length
        laid = self.sequences[run] + at // self.capacity, at % self.capacity
        return tuple(np.where(self.counts[run] > 0, a, b) for a, b in zip(packed, laid, strict=True))


def plan_sequences(lengths: dict[int, int], capacity: int, slack: int) -> Placement:
    """Choose the filling of every sequence from the number of each length."""
    left, used, runs, sequence, loose = dict(lengths), dict.fromkeys(lengths, 0), [], 0, {}
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = best_fill({n: count for n, count in left.items() if count}, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        if capacity - sum(n * count for n, count in chosen.items()) > slack:
            loose[longest] = left.pop(longest)
            continue
        times, offset = min(left[n] // count for n, count in chosen.items()), 0
        for n, count in chosen.items():
            runs.append((n << 40 | used[n], count, sequence, offset))
            used[n] += count * times
            left[n] -= count * times
            offset += n * count
            if not left[n]:
                del left[n]
        sequence += times
    at = 0
    for n, count in loose.items():
        runs.append((n << 40 | used[n], 0, sequence, at))
        at += n * count
    starts, counts, sequences, offsets = np.array(sorted(runs) or [(0, 0, 0, 0)], np.int64).T
    return Placement(starts, counts, sequences, offsets, sequence + -(-at // capacity), capacity)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, closing_id: int) -> DataFrame:
    """Token ids of every document in pieces of at most ``capacity``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    closing = np.array([closing_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for some in _slices(batch):
                pieces = []
                for row, text in enumerate(some.column(1)):
                    ids = encoder(text.as_py() or "").astype("<u4").tobytes() + closing
                    for at in range(0, len(ids), 4 * capacity):
                        piece = ids[at : at + 4 * capacity]
                        pieces.append((row, at // 4, len(piece) // 4, crc32(piece), len(ids) // 4, piece))
                yield _piece_batch(some, pieces)

    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(encode, schema).withColumn("piece", F.monotonically_increasing_id())


def _slices(batch: pa.RecordBatch, size: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about ``size`` bytes of text."""
    rows = max(1, batch.num_rows * size // (batch.column(1).nbytes + 1))
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def _piece_batch(batch: pa.RecordBatch, pieces: list[tuple]) -> pa.RecordBatch:
    rows, *numbers, ids = zip(*pieces, strict=True) if pieces else [()] * 6
    columns = [batch.column(0).take(pa.array(rows, pa.int32())), *(pa.array(n, pa.int64()) for n in numbers), pa.array(ids, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0; a frequent length is split by salt."""
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("piece"), F.lit(SALTS)))
    order = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    before = salted.groupBy("length", "salt").count().select("length", "salt", F.coalesce(F.sum("count").over(order), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "salt").orderBy("piece")) - 1
    return salted.withColumn("own", own).join(F.broadcast(before), ["length", "salt"]).withColumn("rank", F.col("before") + F.col("own")).drop("salt", "own", "before")


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, closing_id: int = 1, slack: int = 8) -> tuple[DataFrame, DataFrame]:
    """Pieces with their places, and the token ids they are taken from.

    The first table has a row for each piece: ``doc_id``, ``start`` and
    ``length`` in the document's ids, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset`` and ``piece``. The second has the ids of each
    ``piece`` from its own ``start`` on, for ``sequences``.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer, capacity, closing_id), "token-pieces")
    placed = pieces.drop("ids")
    short = placed.filter(F.col("length") < capacity)
    plan = plan_sequences({r.length: r["count"] for r in short.groupBy("length").count().collect()}, capacity, slack)

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.place(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "piece"]
    whole = placed.filter(F.col("length") == capacity).withColumns({"sequence_id": F.col("piece") + plan.total, "offset": F.lit(0).cast("long")})
    short = stored(_ranked(short).withColumn("place", place("length", "rank")).select("*", "place.*").select(columns), "placed-pieces")
    crossing = F.col("offset") + F.col("length") > capacity
    cut = stored(short.filter(crossing), "cut-pieces").join(pieces.select("piece", "ids"), "piece").withColumn("first", capacity - F.col("offset"))
    head = cut.withColumns({"length": F.col("first"), "part": F.expr("substring(ids, 1, int(4 * first))")})
    tail = cut.withColumns({"start": F.col("start") + F.col("first"), "length": F.col("length") - F.col("first"), "sequence_id": F.col("sequence_id") + 1, "offset": F.lit(0).cast("long"), "part": F.expr("substring(ids, int(4 * first) + 1)")})
    halves = head.unionByName(tail).withColumn("ids_crc32", F.crc32("part")).select(columns)
    return whole.select(columns).union(short.filter(~crossing)).union(halves), pieces.select("piece", F.col("start").alias("ids_start"), "ids")


def sequences(packed: DataFrame, ids: DataFrame) -> DataFrame:
    """``sequence_id`` and its token ids as little-endian 32-bit integers, without padding."""
    part = F.expr("substring(ids, int(4 * (start - ids_start)) + 1, int(4 * length))")
    parts = packed.join(ids, "piece").groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", part.alias("part")))).alias("parts"))
    return parts.select("sequence_id", F.expr("aggregate(parts, cast('' as binary), (a, x) -> a || x.part)").alias("ids"))
