"""Exact medians of small and large groups against a plain sort."""

from __future__ import annotations

import random
import statistics

import pytest

from agrospark.operators import stats

DRAWS = {
    "normal": lambda d: d.gauss(0, 1), "equal": lambda d: 2.5, "two": lambda d: d.choice([1.0, 2.0]),
    "outlier": lambda d: d.choice([1e308, -1e308, *(i / 7 for i in range(400))]), "wide": lambda d: d.choice([-1, 1]) * 10 ** d.uniform(-300, 300),
    "endless": lambda d: d.choice([float("inf"), float("-inf"), d.random(), -d.random()]), "whole": lambda d: float(d.randint(0, 9))}


@pytest.mark.parametrize("most", [1, 40, 100_000])
def test_medians_equal_a_sort(spark, monkeypatch, most):
    monkeypatch.setattr(stats, "_MOST", most)
    draw = random.Random(most)
    groups = {(name, size): [make(draw) for _ in range(size)] for name, make in DRAWS.items() for size in (1, 2, 301, 1000)}
    rows = [(f"{name} {size}", v, None if i % 2 else v) for (name, size), values in groups.items() for i, v in enumerate(values)]
    rows += [("none", None, None), ("normal 1", float("nan"), None)]
    table = spark.createDataFrame(rows, "name string, x double, y double").repartition(6)
    found = {r["name"]: (r["x"], r["y"]) for r in stats.exact_medians(table, ["x", "y"], by=["name"]).collect()}
    assert len(found) == len(groups)
    for (name, size), values in groups.items():
        wanted = []
        for column in (values, values[::2]):
            ordered = sorted(column)
            wanted.append((ordered[(len(ordered) - 1) // 2] + ordered[len(ordered) // 2]) / 2)
        assert found[f"{name} {size}"] == pytest.approx(wanted, rel=1e-15, nan_ok=True)
    whole = stats.exact_medians(table.filter("name like 'whole%' or name like 'normal%'"), ["x", "y"]).first()
    values = [v for (name, _), group in groups.items() if name in ("whole", "normal") for v in group]
    assert whole["x"] == statistics.median(values)
