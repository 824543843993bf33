"""Near-duplicate groups of documents by SuperMinHash signatures.

1. *Signatures.* Every distinct shingle of a text draws a random order of the
   registers and offers them the ranks 0, 1, 2, ... plus a fraction; a register
   keeps the least. As each rank is offered to another register, registers vary
   less than under independent hashes, and once no register can improve the
   remaining ranks are skipped.
2. *Bands.* Sets that agree on a whole band of registers meet. Where at least
   ``least_match`` of all their registers agree too, they are candidates, and
   candidates form clusters.
3. *Verification.* Within a cluster the full sets are compared, and links of at
   least ``percent`` per cent similarity form the groups. Sets take twice the room
   of their texts, so they are not kept: those of clusters are built again.

Equal sets are one row from the start, however many copies a text has. Bands and
clusters that many sets share are cut into blocks of bounded size. What the blocks
have in common joins their groups, and only sets left outside the largest group
are compared with all other blocks, so the work for a large group of copies grows
with its size, not with its square. A comparison stops for a text once it is
reached, and only links that join texts leave a task, never all pairs.

With 25 bands of 5 registers, two sets at 85 per cent miss each other in all
bands once in two million pairs, and fall below ``least_match`` as rarely; closer
ones are missed less often.

A text with fewer words than a shingle is one shingle. Texts that are missing or
hold no words have an empty set and link with nothing. Repeated rows keep each
their row. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from dispatchboard.llm.components import component_roots
from dispatchboard.llm.hash_filter import hash_filter, may_hold
from dispatchboard.llm.storage import stored

BANDS, BAND_ROWS = 25, 5
REGISTERS = BANDS * BAND_ROWS
BLOCK_SETS = 1 << 12
BLOCK_SHINGLES = 1 << 19
GUIDE_SHARE = 8  # guides weigh about one part in eight of a block
_CHUNK = 1 << 15
_FRACTION_BITS = 25
_LINKS = "a long, b long"


def _mixed(codes: np.ndarray) -> np.ndarray:
    """Each 64-bit code as an independent-looking one."""
    codes = codes ^ (codes >> np.uint64(30))
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(27)
    codes *= np.uint64(0x94D049BB133111EB)
    codes ^= codes >> np.uint64(31)
    return codes


def shingles(text: bytes | None, length: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the word shingles of a UTF-8 text."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    size = min(length, len(words))
    found = np.full(len(words) - size + 1, size, np.uint64)
    for at in range(size):
        found = _mixed(found + codes[at : at + len(found)])
    found.sort()
    return found[np.r_[True, found[1:] != found[:-1]]]


def signature(elements: np.ndarray) -> np.ndarray:
    """Registers of a set: 7 bits of rank and 25 bits of fraction each."""
    registers = np.full(REGISTERS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(elements), _CHUNK):
        some = elements[start : start + _CHUNK]
        rows, order = np.arange(len(some)), np.tile(np.arange(REGISTERS, dtype=np.uint8), (len(some), 1))
        for rank in range(REGISTERS):
            if registers.max() >> _FRACTION_BITS < rank:
                break
            drawn = _mixed(some + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64))
            other = rank + ((drawn >> np.uint64(32)) * np.uint64(REGISTERS - rank) >> np.uint64(32)).astype(np.int64)
            register = order[rows, other]
            order[rows, other] = order[:, rank]
            np.minimum.at(registers, register, (drawn & np.uint64((1 << _FRACTION_BITS) - 1)).astype(np.uint32) | np.uint32(rank << _FRACTION_BITS))
    return registers


def signed(docs: DataFrame, length: int = 5) -> DataFrame:
    """``doc_id``, ``text_hash``, the ``n_shingles`` of its set, its ``set`` hash, ``bands`` and ``marks``.

    ``marks`` holds eight bits of each register.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 512) for at in range(0, batch.num_rows, 512)):
                sets = [shingles(text.as_py(), length) for text in part.column(2)]
                registers = [signature(elements) for elements in sets]
                bands = [[xxh64_intdigest(band.tobytes()) - (1 << 63) for band in found.reshape(BANDS, BAND_ROWS)] for found in registers]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        part.column(1),
                        pa.array(map(len, sets), pa.int64()),
                        pa.array([xxh3_128_digest(elements.tobytes()) for elements in sets], pa.binary()),
                        pa.array(bands, pa.list_(pa.int64())),
                        pa.array([found.astype(np.uint8).tobytes() for found in registers], pa.binary()),
                    ],
                    names=["doc_id", "text_hash", "n_shingles", "set", "bands", "marks"],
                )

    schema = f"doc_id {kind}, text_hash long, n_shingles long, set binary, bands array<long>, marks binary"
    return docs.select("doc_id", F.xxhash64("text"), F.col("text").cast("binary")).mapInArrow(sign, schema).withColumn("row", F.monotonically_increasing_id())


def sets_again(docs: DataFrame, rows: DataFrame, length: int = 5) -> DataFrame:
    """``row`` and ``shingles``, the whole set, of each of some signed ``rows``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 512) for at in range(0, batch.num_rows, 512)):
                sets = [shingles(text.as_py(), length).tobytes() for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], names=["row", "shingles"])

    taken = docs.sparkSession.sparkContext.broadcast(hash_filter(rows.select(F.xxhash64("doc_id", "text_hash"))))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(taken.value, batch.column(1).to_numpy())))

    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("doc_id", F.xxhash64("text")).alias("place"), F.xxhash64("text").alias("hash"), F.col("text").cast("binary").alias("text"))
    texts = texts.mapInArrow(wanted, texts.schema)  # only these are shuffled
    found = rows.join(texts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
    return found.select("row", "text").mapInArrow(build, "row long, shingles binary").dropDuplicates(["row"])


def spanning_links(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Pairs of rows that join all rows which nearness connects.

    ``near`` tells which of some rows are near to one; rows already reached are
    not compared again.
    """
    left, links = np.arange(count), [np.empty((2, 0), np.int64)]
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            row = reached.pop()
            hit = near(row, left)
            found, left = left[hit], left[~hit]
            links.append(np.stack([np.full(len(found), row), found]))
            reached.extend(found)
    return np.concatenate(links, axis=1)


def matching_marks(marks: np.ndarray, least_match: float) -> np.ndarray:
    """Links between rows whose registers agree often enough."""
    return spanning_links(len(marks), lambda row, others: (marks[others] == marks[row]).mean(axis=1) >= least_match)


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Links between sets that share ``percent`` per cent of their union or more."""
    sizes, starts = np.array([len(s) for s in sets]), np.cumsum([0, *(len(s) for s in sets[:-1])])
    elements, places = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(len(elements), np.int64)

    def near(row: int, others: np.ndarray) -> np.ndarray:
        own = places[starts[row] : starts[row] + sizes[row]]
        held[own] = 1
        shared = np.add.reduceat(held[places], starts)[others]
        held[own] = 0
        return 100 * shared >= percent * (sizes[row] + sizes[others] - shared)

    return spanning_links(len(sets), near)


def links_within(rows: DataFrame, find: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """``find`` applied to all rows of each ``key``; its places become ``row`` numbers."""

    def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            keys = held.column(0).to_numpy()
            if len(keys) and (done := int(np.flatnonzero(keys == keys[-1])[0])):  # the last key may go on
                yield held.slice(0, done), keys[:done]
                held = held.slice(done)
        if held is not None and held.num_rows:
            yield held, held.column(0).to_numpy()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, keys in whole_keys(batches):
            table, names, edges = table.combine_chunks(), table.column(1).to_numpy(), np.flatnonzero(np.r_[True, np.diff(keys) != 0, True])
            found = [find(table.slice(a, b - a)) + a for a, b in zip(edges, edges[1:], strict=False) if b - a > 1]
            a, b = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(names[a]), pa.array(names[b])], names=["a", "b"])

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(link, _LINKS)


def groups_within(rows: DataFrame, values: DataFrame, find: Callable[[pa.Table], np.ndarray], most: int) -> DataFrame:
    """``node`` and ``root`` of the rows that ``find`` joins under the keys they share.

    ``rows`` has ``key``, ``row`` and ``weight``; ``values`` has what ``find`` reads of
    each ``row``. A key that weighs more than ``most`` is dealt into blocks, each of
    which also gets the same few guides from the whole key, so that groups join up
    across blocks. Rows outside the largest group of such a key then meet every
    block; those inside it need not meet again.
    """
    sizes = rows.groupBy("key").agg(F.count("*").alias("n"), F.ceil(F.sum("weight") / most).cast("int").alias("blocks")).filter("n > 1").drop("n")
    dealt = stored(rows.join(sizes, "key").withColumn("own", F.pmod(F.xxhash64("row", F.lit("block")), F.col("blocks"))), "dealt-rows")
    every_block = F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)
    guide = F.pmod(F.xxhash64("row", F.lit("guide")), GUIDE_SHARE * F.col("blocks")) == 0

    def links(cells: DataFrame) -> DataFrame:
        return links_within(cells.join(values, "row").select("key", "row", *(c for c in values.columns if c != "row")), find)

    first = dealt.withColumn("block", F.explode(F.when(guide, every_block).otherwise(F.array("own"))))
    roots = component_roots(links(first.select(F.xxhash64("key", "block").alias("key"), "row")))

    split = dealt.filter("blocks > 1").join(roots, F.col("row") == F.col("node"), "left").withColumn("root", F.coalesce("root", "row"))
    groups = split.groupBy("key", "root").agg(F.sum("weight").alias("weight"))
    largest = groups.groupBy("key").agg(F.max(F.struct("weight", "root")).alias("largest"), F.sum("weight").alias("total"))
    open_keys = largest.select("key", F.col("largest.root").alias("inside"), F.ceil((F.col("total") - F.col("largest.weight")) / most).alias("chunks")).filter("chunks > 0")
    left = stored(split.join(open_keys, "key"), "ungrouped-rows")
    if left.isEmpty():
        return roots
    chunk = F.pmod(F.xxhash64("row", F.lit("chunk")), F.col("chunks"))
    met = F.transform(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), lambda c: F.xxhash64("key", "own", c))
    meeting = F.when(F.col("root") != F.col("inside"), F.transform(every_block, lambda b: F.xxhash64("key", b, chunk))).otherwise(F.array().cast("array<long>"))
    second = left.select(F.explode(F.array_union(met, meeting)).alias("key"), "row")
    return component_roots(roots.union(links(second)))


def near_duplicate_sets(docs: DataFrame, length: int = 5, percent: int = 85, least_match: float = 0.7) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the least ``doc_id`` that links reach, the row's own
    included.
    """
    rows = stored(signed(docs, length), "signatures")
    firsts = stored(rows.filter("n_shingles > 0").groupBy("set").agg(F.min("row").alias("row"), F.min("doc_id").alias("first")), "distinct-sets")

    def marks_of(table: pa.Table) -> np.ndarray:
        return matching_marks(np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8).reshape(len(table), -1), least_match)

    def sets_of(table: pa.Table) -> np.ndarray:
        return similar_sets([np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles").combine_chunks()], percent)

    single = rows.join(firsts.select("row"), "row")
    banded = single.select("row", F.posexplode("bands").alias("band", "code")).select(F.xxhash64("band", "code").alias("key"), "row", F.lit(1).alias("weight"))
    clusters = groups_within(banded, single.select("row", "marks"), marks_of, BLOCK_SETS)
    members = clusters.select(F.col("root").alias("key"), F.col("node").alias("row")).union(clusters.select("root", "root").distinct())
    members = stored(members.join(rows.select("row", "doc_id", "text_hash", F.col("n_shingles").alias("weight")), "row"), "cluster-members")
    sets = stored(sets_again(docs, members.select("row", "doc_id", "text_hash"), length), "cluster-sets")
    roots = groups_within(members.select("key", "row", "weight"), sets, sets_of, BLOCK_SHINGLES)

    placed = firsts.join(roots, F.col("row") == F.col("node"), "left").select("set", "first", F.coalesce("root", "row").alias("root"))
    least = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(placed.join(least, "root").select("set", "component_id"), "set", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
