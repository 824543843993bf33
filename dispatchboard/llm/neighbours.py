"""Approximate nearest neighbours by a graph built with NN-descent.

1. Equal vectors share one node. Nodes are dealt into shards of bounded size,
   each with a graph of its own.
2. The first graph links each node to the nearest of a few blocks that random
   hyperplanes cut; large blocks are split.
3. Each NN-descent pass joins every node's neighbours, and the nodes that have it
   as a neighbour, with their vectors, compares them with each other, and keeps
   the best links. Nodes that very many point to are handled in chunks.
4. A query searches each shard greedily: it starts at its entry points and goes
   on from the best nodes seen until none of the ``beam`` best is new. Links
   rarely leave a cluster, so each node of a shard is in the cell of a pivot, and
   the best nodes in the cells nearest to the query are entry points.

Nearness is the largest inner product. Vectors that are null, all zero or hold
null or non-finite components take no part, nor do rows without id; vectors of
different lengths are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchboard.llm.storage import stored

SHARD_NODES = 1 << 15
BLOCK_NODES = 2048
CHUNK = 64
QUERY_BLOCK = 2048
CELLS = 512
_EDGE = "node long, near long, score float"


def encoded(vector, largest: float) -> bytes:
    """A vector as half-precision shares of its largest component, and that component as a share of ``largest``."""
    vector = np.asarray(vector, np.float64)
    own = np.abs(vector).max()
    return (vector / own).astype(np.float16).tobytes() + np.float32(own / largest).tobytes()


def _decoded(codes: bytes, count: int) -> np.ndarray:
    rows = np.frombuffer(codes, np.uint8).reshape(count, -1)
    return rows[:, :-4].copy().view(np.float16).astype(np.float32) * rows[:, -4:].copy().view(np.float32)


def _matrix(column) -> np.ndarray:
    return _decoded(b"".join(column.to_pylist()), len(column))


def _edges(nodes: np.ndarray, near: np.ndarray, score: np.ndarray) -> dict[str, pa.Array]:
    return {"node": pa.array(nodes, pa.int64()), "near": pa.array(near, pa.int64()), "score": pa.array(score, pa.float32())}


def distinct_nodes(vectors: DataFrame) -> DataFrame:
    """``node``, ``vector``, its half-precision ``code`` and its ``shard``."""
    largest = vectors.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0]

    @F.pandas_udf("binary")
    def half(values):
        return values.map(lambda v: encoded(v, largest))

    nodes = stored(vectors.groupBy("vector").agg(F.min("vec_id").alias("node")), "vector-nodes")
    shards = -(-nodes.count() // SHARD_NODES) or 1
    shard = F.size("vector").cast("long") * (1 << 32) + F.pmod(F.xxhash64("node"), F.lit(shards))
    return stored(nodes.select("node", "vector", half("vector").alias("code"), shard.alias("shard")), "graph-nodes")


def _best(edges: DataFrame, degree: int) -> DataFrame:
    order = Window.partitionBy("node").orderBy(F.desc("score"), "near")
    distinct = edges.groupBy("node", "near").agg(F.max("score").alias("score"))
    return distinct.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= degree).drop("n")


def first_graph(nodes: DataFrame, degree: int, cuts: int) -> DataFrame:
    """Nearest neighbours within blocks that random hyperplanes cut."""
    bits = max(0, int(np.ceil(np.log2(max(1, min(nodes.count(), SHARD_NODES) / (BLOCK_NODES / 2))))))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for code in batch.column(1).to_pylist():
                vector = _decoded(code, 1)[0]
                planes = np.random.default_rng(len(vector)).standard_normal((cuts * bits, len(vector)), np.float32)
                sides.append(((planes @ vector > 0).reshape(cuts, bits) @ (1 << np.arange(bits))).tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sides, pa.list_(pa.int64()))], names=["node", "code", "shard", "sides"])

    def link(block: pa.Table) -> pa.Table:
        ids, vectors = block.column("node").to_numpy(), _matrix(block.column("code"))
        scores = vectors @ vectors.T
        np.fill_diagonal(scores, -np.inf)
        most = min(degree, len(ids) - 1)
        near = np.argpartition(-scores, most - 1, axis=1)[:, :most] if most else np.empty((len(ids), 0), int)
        return pa.table(_edges(np.repeat(ids, most), ids[near].ravel(), np.take_along_axis(scores, near, 1).ravel()))

    sided = nodes.select("node", "code", "shard").mapInArrow(cut, "node long, code binary, shard long, sides array<long>")
    placed = sided.select("node", "code", "shard", F.posexplode("sides").alias("cut", "side"))
    parts = F.ceil(F.count("*").over(Window.partitionBy("shard", "cut", "side")) / BLOCK_NODES)
    split = placed.withColumn("part", F.pmod(F.xxhash64("node", "cut"), parts))
    return stored(_best(split.groupBy("shard", "cut", "side", "part").applyInArrow(link, _EDGE), degree), "graph")


def _compare(ids: np.ndarray, vectors: np.ndarray, worst: np.ndarray, groups: np.ndarray, keep: int) -> tuple:
    """For each row the best partners of its group that beat its worst neighbour."""
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    group = np.cumsum(np.r_[False, groups[1:] != groups[:-1]])
    place = np.arange(len(ids)) - starts[group]
    member = np.full((len(starts), CHUNK), -1)
    member[group, place] = np.arange(len(ids))
    cube = np.where(member[..., None] >= 0, vectors[member], 0)
    scores = cube @ cube.transpose(0, 2, 1)
    scores[np.broadcast_to((member < 0)[:, None, :], scores.shape) | (ids[member][:, :, None] == ids[member][:, None, :])] = -np.inf
    own = scores[group, place]
    best = np.argpartition(-own, keep, axis=1)[:, :keep]
    value = np.take_along_axis(own, best, 1)
    row, at = np.nonzero(value > worst[:, None])
    return ids[row], ids[member[group[row], best[row, at]]], value[row, at]


def descend(graph: DataFrame, nodes: DataFrame, degree: int, keep: int = 6) -> DataFrame:
    """One pass: neighbours of one node become candidates for each other."""
    both = graph.select(F.col("node").alias("through"), F.col("near").alias("node"), "score").union(graph.select(F.col("near").alias("through"), "node", "score"))
    met = both.groupBy("through", "node").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("through").orderBy(F.desc("score"), "node")) - 1
    chunks = met.select(F.xxhash64("through", F.floor(rank / CHUNK)).alias("met"), "node")
    worst = graph.groupBy("node").agg(F.when(F.count("*") >= degree, F.min("score")).otherwise(F.lit(float("-inf"))).cast("float").alias("worst"))
    rows = chunks.join(nodes.select("node", "code", F.size("vector").alias("size")).join(worst, "node", "left"), "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None else table
            groups = held.column(0).to_numpy()
            if len(groups) and (done := int(np.searchsorted(groups, groups[-1]))):
                yield from compared(held.slice(0, done))
                held = held.slice(done)
        if held is not None and held.num_rows:
            yield from compared(held)

    def compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
        found = _compare(table.column(1).to_numpy(), _matrix(table.column(2)), table.column(3).to_numpy(), table.column(0).to_numpy(), keep)
        yield pa.RecordBatch.from_pydict(_edges(*found))

    columns = rows.select(F.xxhash64("met", "size").alias("met"), "node", "code", F.coalesce("worst", F.lit(float("-inf")).cast("float")).alias("worst"))
    new = columns.repartition("met").sortWithinPartitions("met").mapInArrow(compare, _EDGE)
    return stored(_best(graph.union(new), degree), "graph")


def cells(vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Pivots of length 1, and for each the rows it is nearest to; every row is in one cell."""
    pivots = vectors[np.linspace(0, len(vectors) - 1, min(len(vectors), CELLS)).astype(int)]
    pivots = pivots / np.maximum(np.linalg.norm(pivots, axis=1, keepdims=True), 1e-30)
    home = np.concatenate([(vectors[at : at + 4096] @ pivots.T).argmax(1) for at in range(0, len(vectors), 4096)])
    used, sizes = np.unique(home, return_counts=True)
    return pivots[used], np.split(np.argsort(home, kind="stable"), np.cumsum(sizes)[:-1])


def near_entries(vectors: np.ndarray, queries: np.ndarray, pivots: np.ndarray, members: list[np.ndarray], most: int = 64, probes: int = 4) -> np.ndarray:
    """The best rows for each query in the cells of its nearest pivots, padded with -1."""
    entries = np.full((len(queries), most), -1)
    for query, nearest in enumerate(np.argsort(-(queries @ pivots.T), axis=1)[:, :probes]):
        rows = np.concatenate([members[cell] for cell in nearest])
        rows = rows[np.argsort(-(vectors[rows] @ queries[query]))[:most]]
        entries[query, : len(rows)] = rows
    return entries


def greedy_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int, width: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the best nodes each query meets; ``links`` are padded with -1."""
    n, rows = len(vectors), np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, n] = True
    found, score = np.full((len(queries), beam), n), np.full((len(queries), beam), -np.inf, np.float32)
    opened = np.ones((len(queries), beam), bool)
    fresh = np.where(entries < 0, n, entries)
    while True:
        fresh = np.sort(fresh, axis=1)
        fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = n
        fresh = np.where(seen[rows, fresh], n, fresh)
        seen[rows, fresh] = True
        value = np.where(fresh < n, np.einsum("qcd,qd->qc", vectors[np.minimum(fresh, n - 1)], queries), -np.inf)
        found, score = np.concatenate([found, fresh], 1), np.concatenate([score, value], 1)
        opened = np.concatenate([opened, fresh == n], 1)
        order = np.argsort(-score, axis=1, kind="stable")[:, :beam]
        found, score, opened = (np.take_along_axis(a, order, 1) for a in (found, score, opened))
        if opened.all():
            return found, score
        nexts = np.argsort(opened, axis=1, kind="stable")[:, :width]
        going = np.where(np.take_along_axis(opened, nexts, 1), n, np.take_along_axis(found, nexts, 1))
        np.put_along_axis(opened, nexts, True, 1)
        near = np.where(going[..., None] < n, links[np.minimum(going, n - 1)], -1).reshape(len(queries), -1)
        fresh = np.where(near < 0, n, near)


def search(graph: DataFrame, nodes: DataFrame, queries: DataFrame, most: int, beam: int) -> DataFrame:
    """``query``, ``node`` pairs: the ``most`` nearest nodes found for each query node."""
    links = graph.groupBy("node").agg(F.collect_list("near").alias("links"))
    indexed = nodes.select("node", "code", "shard").join(links, "node", "left")
    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    block = F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int")
    shards = nodes.select("shard", F.size("vector").alias("size")).distinct()
    asked = queries.drop("shard").withColumn("size", F.size("vector")).join(shards, "size").select(F.col("shard").alias("in_shard"), block.alias("in_block"), F.col("node").alias("query"), F.col("code").alias("point"))
    held = indexed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def find(shard: pa.Table, wanted: pa.Table) -> pa.Table:
        parts = []
        if shard.num_rows and wanted.num_rows:
            shard = shard.sort_by("node")
            ids, vectors = shard.column("node").to_numpy(), _matrix(shard.column("code"))
            lists = [np.searchsorted(ids, near or []) for near in shard.column("links").to_pylist()]
            links = np.full((len(ids), max(map(len, lists), default=0) + 1), -1)
            for row, near in enumerate(lists):
                links[row, : len(near)] = near
            spread = np.linspace(0, len(ids) - 1, min(len(ids), 64)).astype(int)
            pivots, members = cells(vectors)
            names, points = wanted.column("query").to_numpy(), _matrix(wanted.column("point"))
            for at in range(0, len(names), 128):
                some = names[at : at + 128]
                own = np.minimum(np.searchsorted(ids, some), len(ids) - 1)
                entries = np.concatenate([own[:, None], links[own], np.broadcast_to(spread, (len(some), len(spread))), near_entries(vectors, points[at : at + 128], pivots, members)], 1)
                rows, score = greedy_search(vectors, links, points[at : at + 128], entries, beam)
                query, place = np.nonzero(score[:, :most] > -np.inf)
                parts.append(pa.table(_edges(some[query], ids[rows[query, place]], score[query, place])))
        return pa.concat_tables(parts) if parts else pa.table(_edges([], [], []))

    found = held.groupBy("shard", "block").cogroup(asked.groupBy("in_shard", "in_block")).applyInArrow(find, _EDGE)
    return _best(found, most).select(F.col("node").alias("query"), F.col("near").alias("node"))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, degree: int = 24, cuts: int = 4, passes: int = 2, beam: int = 320) -> DataFrame:
    """The ``k`` nearest other rows found for each row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``vector``. Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score``, the inner product in double precision; ties go to
    the smaller id.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).filter(F.col("vec_id").isNotNull() & usable).distinct()
    nodes = distinct_nodes(rows)
    graph = first_graph(nodes, degree, cuts)
    for _ in range(passes):
        graph = descend(graph, nodes, degree)
    members = stored(rows.join(nodes.select("vector", "node"), "vector").select("vec_id", "node"), "vector-members")
    asked = members.filter(is_query)
    pairs = search(graph, nodes, nodes.join(asked.select("node").distinct(), "node"), k + 1, beam)
    a, b = (nodes.select(F.col("node").alias(name), F.col("vector").alias(f"{name}_vector")) for name in ("query", "node"))
    product = F.aggregate(F.zip_with("query_vector", "node_vector", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    scored = pairs.join(a, "query").join(b, "node").select("query", "node", product.alias("score"))
    first = Window.partitionBy("node").orderBy("vec_id")
    few = members.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k + 1).drop("n")
    joined = asked.select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")).join(scored, "query").join(few, "node").filter("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id"))
    return joined.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
