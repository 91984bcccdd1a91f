"""Whitening against a plain eigendecomposition.  All vectors are made up for the tests."""

import numpy as np
import pytest

from exportsync.llm import whitening


@pytest.mark.parametrize("values", [
    np.linspace(1, 90, 40), np.repeat([9.0, 5.0, 1.0], 8) * (1 + 1e-9 * np.arange(24)), np.full(5, 3.0), [2.0, 0.0, 0.0], [0.0, 0.0]])
def test_eigenvectors_of_spread_and_clustered_values(values):
    values = np.array(values)
    turned = np.linalg.qr(np.random.default_rng(5).normal(size=(len(values),) * 2))[0]
    matrix = (turned * values) @ turned.T
    found, vectors = whitening.eigen((matrix + matrix.T) / 2)
    assert np.allclose(found, np.sort(values)[::-1], rtol=1e-12, atol=1e-12 * values.max(initial=1))
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-11
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-13 * max(values.max(), 1)


def _components(frame, **options):
    rows = whitening.whitened_components(frame, **options).toPandas()
    return rows, rows.pivot(index="vec_id", columns="component", values="whitened")


def test_whole_numbers_far_from_zero(spark):
    r = np.random.default_rng(6)
    vectors = (r.normal(size=(300, 5)) @ r.normal(size=(5, 5)) * 20).astype(int) + 10_000_000
    vectors[100:] = vectors[100]  # one vector makes up most rows
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<long>, n int")
    odd = spark.createDataFrame([(900, None, 0), (901, [], 0), (902, [1, None, 3, 4, 5], 0)], frame.schema)
    rows, found = _components(frame.union(odd).repartition(3), components=4)
    assert len(found) == 300 and list(found.columns) == [1, 2, 3, 4]
    whole = [sum((300 * int(x) - int(s)) ** 2 for x, s in zip(v, vectors.sum(axis=0))) for v in vectors]
    assert rows.drop_duplicates("vec_id").set_index("vec_id").deviation.to_dict() == dict(enumerate(whole))
    centred = vectors - vectors.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    expected = centred @ axes[:, ::-1] / np.sqrt(values[::-1])
    signs = np.sign((found.to_numpy() * expected[:, :4]).sum(axis=0))
    assert np.allclose(found.to_numpy() * signs, expected[:, :4], atol=1e-8)
    shares = rows.drop_duplicates("component").sort_values("component").explained
    assert np.allclose(shares, values[::-1][:4] / values.sum())
    assert rows.identity_error.max() < 1e-10 and set(rows.n) == {300}


def test_lengths_apart_and_components_without_variance(spark):
    rows = [(1, [0.0, 1.0]), (2, [2.0, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [7.0]), (6, [7.0]), (None, [9.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {(r.vec_id, r.component): (r.n, r.whitened, r.explained) for r in whitening.whitened_components(frame).collect()}
    assert abs(got[1, 1][1]) == abs(got[2, 1][1]) == 1.0 and got[1, 1][1] == -got[2, 1][1]
    assert got[1, 2] == got[2, 2] == (2, None, 0.0)
    assert {k[0] for k in got} == {1, 2, 5, 6, None} and got[5, 1][0] == 3 and got[5, 1][2] == 1.0
    assert whitening.whitened_components(frame.limit(0)).collect() == []
    same = spark.createDataFrame([(1, [4.0, 4.0]), (1, [4.0, 4.0])], "vec_id long, embedding array<double>")
    assert {(r.whitened, r.explained, r.identity_error) for r in whitening.whitened_components(same).collect()} == {(None, 0.0, 0.0)}
