"""Whitened vectors against a plain fit in numpy."""

import numpy as np
import pytest

from dispatchboard.llm.jobs import whitened_vectors
from dispatchboard.llm.whitening import whiten

VECTORS = "vec_id long, vector array<float>, x string"


def plain(x, weights, most):
    mean = (x * weights[:, None]).sum(0) / weights.sum()
    covariance = (x - mean).T * weights @ (x - mean) / weights.sum()
    values, directions = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:most]
    return (x - mean) @ (directions[:, order] / np.sqrt(values[order])), values[order] / np.trace(covariance)


@pytest.mark.parametrize("by_count", [False, True])
def test_matches_plain_fit(spark, by_count):
    rng = np.random.default_rng(4)
    points = rng.standard_normal((300, 6)).astype(np.float32) * [5, 4, 3, 2, 1, 0.5]
    points[200:] = points[0]
    rows = [(i, p.tolist(), "clash") for i, p in enumerate(points)]
    rows += [(900, None, ""), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], ""), (902, [float("nan")] * 6, ""), (903, [float("inf")] * 6, ""), (904, [], "")]
    got = {r.vec_id: r for r in whiten(spark.createDataFrame(rows, VECTORS), most=4, by_count=by_count).collect()}
    assert sorted(got) == list(range(300))
    x = np.floor(64 * points.astype(np.float32).astype(np.float64)) + 1_000_000
    distinct, place, counts = np.unique(x, axis=0, return_inverse=True, return_counts=True)
    want, explained = plain(distinct, counts if by_count else np.ones(len(distinct)), 4)
    found = np.array([got[i].whitened for i in range(300)])
    signs = np.sign((found * want[place.ravel()]).sum(0))
    assert np.allclose(found * signs, want[place.ravel()], atol=1e-9)
    fit = got[0].fit
    assert np.allclose(fit.explained, explained) and fit.identity_error < 1e-9
    assert fit.weight == (300 if by_count else len(distinct))


def test_job_columns_are_exact(spark, sf0001):
    rows = whitened_vectors(spark, sf0001).collect()
    x = {r.vec_id: np.floor(64 * np.array(r.embedding, np.float64)).astype(int) + 1_000_000 for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect() if r.embedding}
    distinct = {tuple(v.tolist()) for v in x.values()}
    n, sums = len(distinct), [sum(column) for column in zip(*distinct, strict=True)]
    assert {(r.vec_id, r.component) for r in rows} == {(i, c) for i in x for c in range(1, 17)}
    for r in rows[:200]:
        assert (r.n, r.deviation) == (n, sum((n * int(a) - s) ** 2 for a, s in zip(x[r.vec_id], sums, strict=True)))


def test_little_to_fit(spark):
    assert whiten(spark.createDataFrame([], VECTORS)).count() == 0
    assert all(r.whitened == [] for r in whiten(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], VECTORS)).collect())
    mixed = [(1, [1.0, 2.0], ""), (2, [3.0, 5.0], ""), (3, [1.0], ""), (4, [2.0], "")]
    found = {r.vec_id: np.round(np.abs(r.whitened), 9).tolist() for r in whiten(spark.createDataFrame(mixed, VECTORS)).collect()}
    assert found == {1: [1.0], 2: [1.0], 3: [1.0], 4: [1.0]}
