"""Jobs that must stop: one class left for training, no satellite data, a failing quality gate."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from agrospark.operators import quality, training
from agrospark.sources.tables import read_table


def test_training_needs_both_classes(spark, sf001):
    only_off = read_table(spark, sf001, "labelled_days").filter("pump_status = 0")
    with pytest.raises(ValueError, match="both classes"):
        training.clean_for_training(only_off)


def test_quality_gate_refuses_invalid_table(spark, sf001):
    report = quality.validate_dataset(read_table(spark, sf001, "labelled_days"))
    overall = report.filter("check = 'overall'").first()
    assert not overall["passed"]
    with pytest.raises(ValueError, match="failed validation"):
        quality.assert_valid(report)
