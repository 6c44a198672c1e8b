"""Whitening against exact arithmetic on whole numbers, on made-up vectors."""

import numpy as np
import pytest

from shoplake.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string"


def _rows(rng, n, width):
    return [(i, [float(x) for x in row]) for i, row in enumerate(rng.normal(size=(n, width)) * [3, 1, 0.5, 20, 1][:width])]


@pytest.mark.parametrize("n_parts", [1, 5])
def test_whitened_vectors_match_exact_arithmetic(spark, n_parts):
    rows = _rows(np.random.default_rng(3), 200, 5)
    rows += [(7, rows[7][1]), (None, rows[9][1])]
    odd = [(300, None), (301, []), (302, [None] * 5), (303, [float("nan")] * 5), (304, [float("inf")] * 5), (305, [1.0])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], SCHEMA).repartition(n_parts)
    found = whitening.whiten(table, components=3).collect()
    x = np.floor(np.array([v for _, v in rows]) * 64).astype(int).astype(object)
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    covariance = (centred.T @ centred / n).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    assert sorted(r.deviation for r in found) == sorted(((n * x - sums) ** 2).sum(axis=1))
    expected = np.abs(centred.astype(float) @ axes[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3]))
    got = np.abs(np.array([r.whitened for r in found]))
    assert np.allclose(got[np.lexsort(got.T)], expected[np.lexsort(expected.T)], rtol=1e-9)
    assert np.allclose(found[0].explained, variances[::-1][:3] / variances.sum(), rtol=1e-9)
    assert found[0].n == n and found[0].identity_error < 1e-9
    assert sorted(-1 if r.vec_id is None else r.vec_id for r in found) == sorted(-1 if i is None else i for i, _ in rows)


def test_cross_products_are_exact_for_large_and_negative_numbers():
    rng = np.random.default_rng(4)
    for top in (1, 90, 1 << 40):
        x = rng.integers(-top, top, size=(9_000, 3), endpoint=True)
        wide = np.column_stack([x, np.ones(len(x), dtype=int)]).astype(object)
        assert (whitening.cross_products(x) == wide.T @ wide).all()


def test_tables_without_vectors_or_without_variance(spark):
    table = spark.createDataFrame([(1, [2.0, 1.0], "x"), (2, [2.0, 3.0], "x")], SCHEMA)
    assert whitening.whiten(table.where("false")).count() == 0
    flat, equal = whitening.whiten(table), whitening.whiten(table.where("vec_id = 1"))
    assert [sorted((abs(w) if w is not None else None for w in r.whitened), key=str) for r in flat.collect()] == [[1.0, None]] * 2
    assert [(r.n, r.deviation, r.whitened, r.identity_error) for r in equal.collect()] == [(1, 0, [None, None], None)]
    huge = spark.createDataFrame([(1, [1e300], "x"), (2, [-1e300], "x")], SCHEMA)
    assert [r.deviation for r in whitening.whiten(huge).collect()] == [None, None]
