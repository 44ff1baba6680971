"""Errors of the models on later readings, against a plain computation."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from samplestream.plans import models
from samplestream.sources.tables import read_table


def test_backtest_matches_plain_computation(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = {r.model: r for r in models.backtest_models(spark, folder, num_trees=3).collect()}
    rows = read_table(spark, folder, "measurements").filter(
        "determinand = 'BOD ATU' AND value IS NOT NULL AND sample_time IS NOT NULL").select(
        "id", "sampling_point", "region", F.unix_micros("sample_time").alias("t"), "value").toPandas()
    start = pd.Timestamp("2024-12-01", tz="UTC").value // 1000
    test = rows[rows.t >= start]
    errors = []
    for r in test.itertuples():
        same = rows[rows.region == r.region] if pd.isna(r.sampling_point) else rows[rows.sampling_point == r.sampling_point]
        past = same[same.t < r.t].sort_values(["t", "id"])
        errors.append(abs((past.value.iloc[-1] if len(past) else 0.0) - r.value))
    assert set(found) == {"random_forest", "online_sgd", "previous_value"}
    assert all(r.test_rows == len(test) and r.training_rows == (rows.t < start).sum() for r in found.values())
    assert found["previous_value"].mae == pytest.approx(sum(errors) / len(errors))
    assert found["previous_value"].rmse == pytest.approx((sum(e * e for e in errors) / len(errors)) ** 0.5)

    steps = models.online_regression(spark, folder).toPandas().merge(test, on="id")
    assert found["online_sgd"].mae == pytest.approx((steps.predicted_value - steps.value).abs().mean())
    assert found["random_forest"].mae <= found["random_forest"].rmse


def test_backtest_without_training_or_test_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    early = {r.model: r for r in models.backtest_models(spark, folder, "2000-01-01 00:00:00").collect()}
    assert early["random_forest"].mae is None and early["previous_value"].mae is not None
    late = models.backtest_models(spark, folder, "2100-01-01 00:00:00", num_trees=2).collect()
    assert [(r.test_rows, r.mae, r.rmse) for r in late] == [(0, None, None)] * 3
