"""Whitened embeddings against a dense eigendecomposition and exact whole-number sums."""

import math

import numpy as np
import pytest

from agrospark.llm import jobs, whitening


@pytest.mark.parametrize("size, count", [(1, 3), (5, 5), (64, 32), (300, 12)])
def test_eigenpairs_from_products(size, count):
    draw = np.random.default_rng(size)
    turn = np.linalg.qr(draw.standard_normal((size, size)))[0]
    wanted = np.sort(draw.gamma(0.5, 10, size))[::-1]
    matrix = (turn * wanted) @ turn.T
    products = []
    values, vectors = whitening.leading_eigenpairs(lambda x: products.append(1) or matrix @ x, size, count)
    assert np.allclose(values, wanted[:count], rtol=1e-12, atol=1e-12 * wanted[0])
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * wanted[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert len(products) < 200


def odd_vectors():
    draw = np.random.default_rng(4)
    rows = [(i, (v * np.geomspace(1, 0.01, 40) + 0.3).tolist()) for i, v in enumerate(draw.standard_normal((3000, 40)))]
    bad = [None, [], [1.0] * 39, [float("nan")] * 40, [None, *[0.5] * 39], [float("inf"), *[0.5] * 39], [1e30] * 40]
    return rows, rows[:20] + [(None, rows[3][1])], [(-1 - i, v) for i, v in enumerate(bad)]


def test_job_equals_a_dense_computation(spark, tmp_path):
    rows, repeated, bad = odd_vectors()
    used = rows + repeated
    spark.createDataFrame([(i, v, 1) for i, v in used + bad], "vec_id bigint, embedding array<double>, n int").repartition(5) \
        .write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert len(found) == 32 * len(used) and found["vec_id"].dropna().min() == 0

    grid = [[math.floor(64 * c) + 1_000_000 for c in v] for _, v in used]
    n, sums = len(grid), [sum(column) for column in zip(*grid)]
    exact = {i: sum((n * x - s)**2 for x, s in zip(v, sums)) for (i, _), v in zip(used, grid)}
    centred = np.array([[(n * x - s) / n for x, s in zip(v, sums)] for v in grid])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    own = {i: v for (i, _), v in zip(used, centred @ vectors / np.sqrt(values))}
    one = found[found["vec_id"].notna()].drop_duplicates(["vec_id", "component"]).sort_values(["vec_id", "component"])
    assert one["deviation"].tolist() == [exact[i] for i in one["vec_id"]]
    table = one["whitened"].to_numpy().reshape(-1, 32)
    expected = np.array([own[i][:32] for i in range(len(rows))])
    assert np.allclose(table, expected * np.sign((table * expected).sum(axis=0)), atol=1e-9)
    assert np.allclose(one["explained"].to_numpy()[:32], values[:32] / values.sum(), rtol=1e-10)
    assert (found["n"] == n).all() and found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-10


def test_few_and_equal_vectors(spark, tmp_path):
    for name, vectors in (("none", []), ("equal", [[1.0, 2.0]] * 3), ("line", [[0.0, 0.0], [1.0, 1.0]])):
        spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>") \
            .write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        found = jobs.whitened_embeddings(spark, f"{tmp_path}/{name}").collect()
        assert sorted(abs(r["whitened"]) for r in found) == pytest.approx([1.0, 1.0] if name == "line" else [])


def test_deviations_stay_exact_for_many_rows():
    draw = np.random.default_rng(1)
    rows, entries = 3_000_000_007, draw.integers(-2**20, 2**20, (50, 900))
    sums = [int(s) for s in draw.integers(-2**20 * rows, 2**20 * rows, 900)]
    assert whitening._deviations(entries, rows, sums) == [sum((rows * x - s)**2 for x, s in zip(v, sums)) for v in entries.tolist()]
