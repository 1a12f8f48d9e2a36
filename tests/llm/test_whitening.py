"""Whitening of embeddings on small generated vectors, against a direct eigen decomposition."""

import numpy as np

from topiq.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n long, whitened string"


def _rows(vectors):
    return [(i, None if v is None else [None if x is None else float(x) for x in v], 0, "")
            for i, v in enumerate(vectors)]


def _integers(vectors):
    return np.floor(np.array(vectors) * 1024) + 100_000


def test_components_equal_a_direct_decomposition(spark):
    rng = np.random.default_rng(3)
    # Scales that span six orders of magnitude, and a mean far from zero.
    vectors = rng.normal(size=(400, 12)) * np.logspace(3, -2, 12) @ np.linalg.qr(
        rng.normal(size=(12, 12)))[0] + 50
    odd = [None, [], [None] * 12, [1.0] * 11 + [np.nan], [1.0] * 11 + [np.inf], [1.0] * 5]
    df = spark.createDataFrame(_rows([*vectors, vectors[0], *odd]), SCHEMA).repartition(5)
    x = _integers([*vectors, vectors[0]])
    model = whitening.fit(df)
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert (model.size, model.n, model.sums.tolist()) == (12, 401, x.sum(0).tolist())
    assert np.allclose(model.variances, variances[::-1][:8], rtol=1e-9)
    assert np.isclose(model.total_variance, variances.sum())
    assert np.allclose(abs((model.directions * directions[:, ::-1][:, :8]).sum(0)), 1)

    found = {r.vec_id: r for r in whitening.whiten(df, model).collect()}
    assert sorted(found) == list(range(401))
    whitened = np.array([found[i].whitened for i in range(401)])
    assert np.allclose(whitened.T @ whitened / 401, np.eye(8), atol=1e-8)
    assert whitening.identity_error(df, model) < 1e-8
    exact = [sum((401 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(0))) for row in x]
    assert [found[i].deviation for i in range(401)] == exact


def test_directions_without_variance_are_zero(spark):
    flat = [[i % 7, 2 * (i % 7), 5.0, i % 3] for i in range(60)]  # rank two
    df = spark.createDataFrame(_rows(flat), SCHEMA)
    model = whitening.fit(df)
    assert (model.variances > 0).tolist() == [True, True, False, False]
    whitened = np.array([r.whitened for r in whitening.whiten(df, model).collect()])
    assert np.allclose(np.cov(whitened.T, bias=True), np.diag([1, 1, 0, 0]), atol=1e-9)
    assert whitening.identity_error(df, model) < 1e-9


def test_equal_rows_and_tables_without_vectors(spark):
    same = spark.createDataFrame(_rows([[1.0, 2.0]] * 3), SCHEMA)
    model = whitening.fit(same)
    rows = whitening.whiten(same, model).collect()
    assert [(r.deviation, r.whitened) for r in rows] == [(0, [0.0, 0.0])] * 3
    for vectors in ([None, []], []):
        df = spark.createDataFrame(_rows(vectors), SCHEMA)
        assert whitening.whiten(df, whitening.fit(df)).count() == 0


def test_deviations_beyond_a_long_are_null(spark):
    model = whitening.fit(spark.createDataFrame(_rows([[0.0], [2.0 ** 21]]), SCHEMA))
    model.n, model.sums = 4, model.sums * 2
    assert model.deviations(_integers([[0.0], [2.0 ** 21]]).astype(int)) == [None, None]
