"""Whitened components equal those that numpy computes from all rows at once."""

import numpy as np

from regweave.llm.whitening import whitened_components

SCHEMA = "vec_id long, embedding array<long>, row string, tile int"


def _vectors(n, width, seed=0):
    rng = np.random.default_rng(seed)
    mixed = rng.normal(size=(n, width)) @ rng.normal(size=(width, width))
    return np.floor(100 * mixed).astype(int) + 100_000


def test_components_equal_brute_force(spark):
    x = _vectors(2500, 5)
    rows = [(i, v.tolist(), "a", 1) for i, v in enumerate(x)]
    odd = [(9000, None, "a", 1), (9001, [], None, 1), (9002, [1, None, 3, 4, 5], "a", 1), (9003, [1, 2], "a", 1)]
    got = whitened_components(spark.createDataFrame(rows + odd, SCHEMA).repartition(7), 3).toPandas()
    n, total = len(x), x.sum(0)
    centred = x - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    table = got.pivot(index="vec_id", columns="component", values="whitened").sort_index()
    assert list(table.index) == list(range(n)) and list(table.columns) == [1, 2, 3]
    signs = np.sign((table.to_numpy() * want).sum(0))
    assert np.abs(table.to_numpy() * signs - want).max() < 1e-9
    assert (got.sort_values("vec_id").drop_duplicates("vec_id").deviation.to_numpy() == ((n * x - total) ** 2).sum(1)).all()
    assert np.allclose(got.groupby("component").explained.first(), values[::-1][:3] / values.sum())
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9


def test_repeated_and_null_ids_come_back_each(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [0.0, 0.5])]
    got = whitened_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = sorted((r.vec_id or 0, r.component) for r in got.collect())
    assert found == [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2), (6, 1), (6, 2)]


def test_no_variance_gives_no_rows(spark):
    assert whitened_components(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitened_components(spark.createDataFrame([(i, [7, 8], "", 0) for i in range(5)], SCHEMA)).count() == 0


def test_distances_beyond_a_long_are_null(spark):
    rows = [(0, [2**40, 1], "", 0), (1, [0, 2], "", 0), (2, [5, 7], "", 0)]
    got = whitened_components(spark.createDataFrame(rows, SCHEMA))
    assert {r.vec_id: r.deviation for r in got.collect()}[0] is None
