"""Eigenvectors and whitened vectors against numpy's own solver. All vectors are made up for the tests."""

import numpy as np
import pytest

from salesvault.llm import jobs
from salesvault.llm.spectral import leading_eigenvectors
from salesvault.llm.whitening import deviations, whiten

SPECTRA = {
    "even": np.arange(1.0, 40), "geometric": 2.0 ** -np.arange(60), "symmetric": np.arange(-20, 21.0), "one": np.array([2.0]),
    "repeated": np.array([3, 3, 3, 1, 1, 0, 0, 0.0]), "equal": np.ones(9), "close": 1 + 1e-9 * np.arange(20), "zero": np.zeros(4),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenvectors(name):
    values = SPECTRA[name]
    n = len(values)
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((n, n)))
    a = turn * values @ turn.T
    a = (a + a.T) / 2
    for k in {min(4, n), n}:
        found = leading_eigenvectors(a, k)
        assert np.allclose(found.T @ found, np.eye(k), atol=1e-13)
        assert np.allclose(found.T @ a @ found, np.diag(np.sort(values)[::-1][:k]), atol=1e-13 * max(np.linalg.norm(a), 1))


def test_deviations_are_exact_or_none():
    x = np.array([[10**6, -5], [3, 4], [1 << 60, 0], [1 << 62, 0]])
    n, total = 3, [10**6 + 3 + (1 << 60) + (1 << 62), -1]
    exact = [sum((n * int(v) - t) ** 2 for v, t in zip(row, total)) for row in x]
    assert deviations(x, total, n) == [e if e < 1 << 63 else None for e in exact]
    assert deviations(x[:2], [10**6, 3], 2) == [sum((2 * int(v) - t) ** 2 for v, t in zip(row, [10**6, 3])) for row in x[:2]]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    made = (rng.standard_normal((300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    # One vector many times over, which must not count more than once.
    return [*rows, *((1000 + i, rows[7][1]) for i in range(200)), (None, rows[3][1]), (5, rows[9][1])]


ODD = [(2000, None), (2001, []), (2002, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2003, [float("nan")] * 6), (2004, [float("-inf")] * 6), (2005, [1.0, 2.0])]


def by_numpy(rows, k):
    x = np.floor(256 * np.array([v for _, v in rows], np.float32).astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, columns = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, columns = values[::-1][:k], columns[:, ::-1][:, :k]
    return n, np.square(n * x - total).sum(axis=1), (x - total / n) @ columns / np.sqrt(values), values / np.trace(np.cov(fit.T, bias=True))


def test_whiten(spark, vectors):
    # The output's own column names, taken by columns of other meaning.
    table = spark.createDataFrame([(*r, "a", 7) for r in vectors + ODD], "vec_id long, embedding array<float>, x string, component int")
    got = whiten(table.repartition(5), 4).toPandas().sort_values(["vec_id", "component", "whitened"])
    n, deviation, whitened, explained = by_numpy(vectors, 4)
    assert set(got["n"]) == {n} == {300} and got["identity_error"].max() < 1e-9
    assert np.allclose(got["explained"].unique(), explained, rtol=1e-12)
    ids = np.array([np.inf if i is None else i for i, _ in vectors])
    for c in range(4):
        part = got[got["component"] == c + 1]
        order = np.argsort(ids, kind="stable")
        assert sorted(part["deviation"]) == sorted(deviation)
        unique = ~np.isin(part["vec_id"], [5])
        mine, theirs = part["whitened"].to_numpy()[unique], whitened[order, c][unique]
        assert np.allclose(mine * np.sign(mine @ theirs), theirs, atol=1e-9)


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema), 4).collect() == []
    assert whiten(spark.createDataFrame(ODD[:4], schema), 4).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema), 4).collect() == []
    line = spark.createDataFrame([(i, [float(i), 1.0, -2.0 * i]) for i in range(5)], schema)
    assert {r.component for r in whiten(line, 4).collect()} == {1}


def test_extreme_entries(spark):
    rows = [(i, [float(i), 1e300 if i == 3 else 0.0]) for i in range(6)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 2).collect()
    assert {r.vec_id for r in got} == set(range(6)) and all(r.deviation is None for r in got)


def test_job_returns_four_components(spark, vectors, tmp_path):
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.whitened_embeddings(spark, str(tmp_path)).count() == 4 * len(vectors)
