import math

import numpy as np

from stratus.llm import whitening
from stratus.llm.whitening import leading_components, tridiagonal, whiten


def test_components_match_a_dense_solver_also_for_equal_eigenvalues():
    rng = np.random.default_rng(4)
    noise = rng.standard_normal((90, 40))
    cases = [noise.T @ noise, np.diag([3.0, 3.0, 3.0, 1.0, 0.0]), np.kron(np.eye(4), [[2.0, 1.0], [1.0, 2.0]]),
             np.diag([5, 5 - 1e-9, 5 - 2e-9, 1.0]), np.ones((6, 6)), np.array([[2.0]])]
    for matrix in cases:
        diagonal, beside, basis = tridiagonal(matrix)
        form = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
        assert np.allclose(basis @ form @ basis.T, matrix)
        values, vectors = leading_components(matrix, 4)
        dense = np.linalg.eigvalsh(matrix)[::-1][:4]
        assert np.allclose(values, dense[dense > 1e-9])
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)))
        assert np.allclose(matrix @ vectors.T, vectors.T * values)


def _expected(rows, steps=256):
    good = [(i, [math.floor(float(np.float32(c)) * steps) for c in v]) for i, v in rows
            if v and None not in v and all(map(math.isfinite, v)) and len(v) == 3]
    distinct = np.unique(np.array([x for _, x in good]), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values = np.linalg.eigh(np.cov(distinct.T, bias=True))[0][::-1]
    return good, n, sums, values


def test_whitening_of_odd_rows(spark):
    rows = [(1, [0.5, 0.1, -0.3]), (2, [0.1, 0.9, 0.2]), (3, [-0.4, 0.2, 0.8]), (4, [0.3, -0.6, 0.1]), (5, [0.5, 0.1, -0.3]),
            (5, [0.5, 0.1, -0.3]), (None, [0.0, 0.0, 0.0]), (6, None), (7, [0.1, None, 0.2]), (8, [float("nan"), 0.0, 1.0]),
            (9, [float("-inf"), 0.0, 1.0]), (10, []), (11, [1.0, 2.0])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, n string")
    found = whiten(vectors).toPandas()
    good, n, sums, values = _expected(rows)
    assert len(found) == 3 * len(good) and set(found["n"]) == {n}
    assert found["identity_error"].max() < 1e-9
    assert np.allclose(sorted(set(found["explained"].round(12)), reverse=True), values / values.sum())
    deviation = {i: int(((n * np.array(x) - sums) ** 2).sum()) for i, x in good if i is not None}
    assert {(int(r.vec_id), r.deviation) for r in found.itertuples() if r.vec_id == r.vec_id} == set(deviation.items())
    # Over distinct vectors, each component has mean 0 and variance 1.
    distinct = found[found["vec_id"].isin([1, 2, 3, 4]) | found["vec_id"].isna()]
    spread = distinct.groupby("component")["whitened"].agg(lambda w: float((w ** 2).mean()))
    assert np.allclose(spread, 1)


def test_tables_without_spread_give_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], schema)).count() == 0


def test_deviations_stay_exact_beyond_floating_point():
    x = np.array([[1 << 20, -3], [5, 7]])
    sums = np.array([12345, -6789])
    want = [sum((int(v) * 90001 - int(s)) ** 2 for v, s in zip(row, sums, strict=True)) for row in x]
    assert whitening.deviations(x, sums, 90001) == [w if w < 1 << 63 else None for w in want]
