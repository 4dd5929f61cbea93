import numpy as np
import pytest

from clickscope.llm.eigenvectors import symmetric_eigenvectors
from clickscope.llm.whitening import whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, n int"


@pytest.mark.parametrize("values", [
    np.linspace(3, 1, 12),
    np.r_[3 + np.arange(6) * 1e-9, np.linspace(1, 0, 10)],
    np.r_[np.full(5, 2.0), np.zeros(4)],
    10.0 ** -np.arange(20),
])
def test_eigenvectors_of_spread_and_clustered_values(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = symmetric_eigenvectors(matrix)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14


def _expected(vectors):
    """Plain numpy: deviation and whitened values of each vector."""
    x = np.floor(np.array(vectors, np.float32).astype(float) * 256)
    fit = np.unique(x, axis=0)
    mean = fit.mean(axis=0)
    values, turned = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    top = np.argsort(-values)[:4]
    total = [int(s) for s in fit.sum(axis=0)]
    deviation = [sum((len(fit) * int(c) - s) ** 2 for c, s in zip(row, total)) for row in x]
    return len(fit), deviation, (x - mean) @ turned[:, top] / np.sqrt(values[top]), values[top] / values.sum()


def _check(rows, ids, vectors):
    n, deviation, whitened, explained = _expected(vectors)
    place = {v: i for i, v in enumerate(ids)}
    got = np.zeros_like(whitened)
    for r in rows:
        i = place[r.vec_id]
        got[i, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (n, deviation[i])
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9)
        assert r.identity_error < 1e-9
    assert len(rows) == len(ids) * whitened.shape[1]
    assert np.abs(np.abs(got) - np.abs(whitened)).max() < 1e-8
    assert np.allclose(np.sign((got * whitened).sum(axis=0)) * whitened, got, atol=1e-8)


def test_whitening_matches_numpy(spark):
    random = np.random.default_rng(2)
    vectors = (random.normal(size=(300, 10)) * np.linspace(0.1, 1, 10)).astype(np.float32)
    vectors[50:150] = vectors[49]
    vectors[3, 2] = -0.0
    odd = [(900, None, 1), (901, [float("nan")] * 10, 1), (902, [None] * 10, 1), (903, [1.0], 1), (904, [float("inf")] * 10, 1)]
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd, SCHEMA)
    _check(whiten(frame.repartition(7)).collect(), range(300), vectors)


def test_whitening_without_variance_or_rows(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (2, [1.5, 2.0], 0)], SCHEMA)
    rows = whiten(frame).collect()
    assert sorted((r.vec_id, r.component) for r in rows) == [(1, 1), (1, 1), (1, 2), (1, 2), (2, 1), (2, 2)]
    assert all((r.whitened is None) == (r.component == 2) for r in rows)
    assert {abs(r.whitened) for r in rows if r.component == 1} == {1.0}
    one = whiten(frame.where("vec_id = 1")).collect()
    assert len(one) == 4 and all(r.whitened is None and r.explained == 0 and r.deviation == 0 for r in one)
    assert whiten(frame.limit(0)).count() == 0
    assert whiten(spark.createDataFrame([(1, [], 0)], SCHEMA)).count() == 0
    large = spark.createDataFrame([(1, [3e12], 0), (2, [-3e12], 0)], SCHEMA)
    assert all(r.deviation is None and abs(r.whitened) == pytest.approx(1) for r in whiten(large).collect())


def test_whitened_embeddings_of_a_folder(spark, odd):
    table = [r for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect() if r.embedding and all(np.isfinite(c) for c in r.embedding if c is not None) and None not in r.embedding]
    _check(whitened_embeddings(spark, odd).collect(), [r.vec_id for r in table], [r.embedding for r in table])
