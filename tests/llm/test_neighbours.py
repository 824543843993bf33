"""Nearest neighbours against a comparison with all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dispatchboard.llm import neighbours
from dispatchboard.llm.neighbours import nearest_neighbours


def plain(rows, k):
    usable = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    found = {}
    for q, a in usable:
        if q % 10 == 0:
            others = sorted((-float(a @ b), i) for i, b in usable if i != q and len(b) == len(a))
            found[q] = [(i, -s) for s, i in others[:k]]
    return found


@pytest.mark.parametrize("sizes,scale", [((2048, 1 << 15), 1e6), ((64, 500), 1e-9)])
def test_recall_and_odd_rows(spark, monkeypatch, sizes, scale):
    monkeypatch.setattr(neighbours, "BLOCK_NODES", sizes[0])
    monkeypatch.setattr(neighbours, "SHARD_NODES", sizes[1])
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(scale * rng.standard_normal((900, 12)))]
    rows += [(i, rows[5][1]) for i in range(900, 1000)]  # a very common vector
    rows += [(1000, None), (1010, []), (1020, [0.0] * 12), (1030, [None] * 12), (1040, [float("nan")] * 12), (1050, [1.0, 2.0]), (None, rows[1][1])]
    vectors = spark.createDataFrame([(*row, "clash") for row in rows], "vec_id long, vector array<float>, score string")
    rows = [(r.vec_id, r.vector) for r in vectors.collect()]
    want, got = plain(rows, 20), {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 10 == 0, k=20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want.pop(1050)
    assert got.keys() == want.keys()
    right = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert right >= 0.95 * 20 * len(want)
    assert [i for i, _ in got[900]][:20] == [5, *range(901, 920)]
    for q, found in got.items():
        assert len(found) == 20 and found == sorted(found, key=lambda pair: (-pair[1], pair[0])) and q not in dict(found)


def test_recall_on_clusters_in_several_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_NODES", 4000)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((130, 32))
    points = (centres[rng.integers(0, 130, 16000)] + 0.2 * rng.standard_normal((16000, 32))).astype(np.float32)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id long, vector array<float>")
    got = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 40 == 0, k=20).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    scores = points[::40] @ points.T
    scores[np.arange(400), np.arange(0, 16000, 40)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    recall = sum(len(got[40 * q] & set(near.tolist())) for q, near in enumerate(best)) / (20 * 400)
    assert recall >= 0.95


def test_empty_table(spark):
    assert nearest_neighbours(spark.createDataFrame([], "vec_id long, vector array<float>"), F.lit(True)).count() == 0
