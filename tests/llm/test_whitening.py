"""Whitened components against numpy's eigenvectors, on vectors made up for the test."""

import numpy as np
import pytest

from socialscope.llm import whitening


def table(spark, rows):
    return spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<double>, x string")


def test_components_equal_eigenvectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [1.0] * 5 + [None]), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [1.0, 2.0])]
    again = [(1000 + i, vectors[0].tolist()) for i in range(50)]  # counted once
    found = whitening.whiten(table(spark, rows + odd + again)).toPandas()

    x = np.floor(256 * vectors).astype(int)
    sums = x.sum(0)
    centred = x - sums / 300
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    expected = (centred @ axes / np.sqrt(values))[:, ::-1][:, :4]
    table_of = found.pivot(index="vec_id", columns="component", values="whitened")
    assert set(table_of.index) == {*range(300), *range(1000, 1050)}
    assert np.allclose(np.abs(table_of.loc[:299]), np.abs(expected), atol=1e-9)
    assert np.allclose(table_of.loc[1000:], table_of.loc[0])
    assert set(found.n) == {300} and found.identity_error.max() < 1e-9
    first = found.drop_duplicates("vec_id").set_index("vec_id")
    assert first.deviation.loc[:299].tolist() == ((300 * x - sums) ** 2).sum(1).tolist()
    assert np.allclose(found.explained[:4], values[::-1][:4] / values.sum())


@pytest.mark.parametrize("rank", [1, 3, 9])
def test_factors_of_deficient_matrices(rank):
    rng = np.random.default_rng(rank)
    rows = rng.standard_normal((40, rank)) @ rng.standard_normal((rank, 9))
    scatter = rows.T @ rows
    values, axes = whitening.components(scatter)
    assert len(values) == rank
    assert np.allclose((axes * values) @ axes.T, scatter)
    assert np.allclose(axes.T @ axes, np.eye(rank))


def test_without_variance_or_rows(spark):
    same = whitening.whiten(table(spark, [(1, [0.5, 0.5]), (2, [0.5, 0.5])])).collect()
    assert sorted((r.vec_id, r.component, r.n, r.deviation, r.whitened, r.explained) for r in same) == [(i, c, 1, 0, None, None) for i in (1, 2) for c in (1, 2)]
    assert whitening.whiten(table(spark, [(1, None)])).count() == 0


def test_huge_components_have_no_deviation(spark):
    found = whitening.whiten(table(spark, [(1, [1e300, 0.0]), (2, [0.0, 1.0]), (3, [-1e300, 2.0])])).collect()
    assert len(found) == 6 and {r.deviation for r in found if r.vec_id == 1} == {None}
