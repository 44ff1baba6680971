"""Models for every determinand with a limit, and predictions that were never made, against plain computations."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from samplestream.operators import forest
from samplestream.plans import models
from samplestream.session import new_run_dir
from samplestream.sources import store
from samplestream.sources.tables import read_table


def test_every_limited_determinand_is_compared(spark, data_root):
    folder, saved = os.path.join(data_root, "sf0.001"), new_run_dir(spark, "test_models")
    found = {r.determinand: r for r in models.determinand_models(spark, folder, num_trees=3, threshold=40, models_dir=saved).collect()}
    rows = read_table(spark, folder, "measurements").select(
        "id", "determinand", "sampling_point", "region", F.unix_micros("sample_time").alias("t"), "value").toPandas()
    rows = rows[rows.t.notna() & rows.value.map(lambda v: v is not None and math.isfinite(v))]
    start = pd.Timestamp("2024-12-01", tz="UTC").value // 1000
    assert set(found) == {r.determinand for r in read_table(spark, folder, "limits").collect()}
    assert any(r.trained for r in found.values()) and not all(r.trained for r in found.values())
    for name, row in found.items():
        own = rows[rows.determinand == name]
        test, errors = own[own.t >= start], []
        for r in test.itertuples():
            same = own[own.region == r.region] if pd.isna(r.sampling_point) else own[own.sampling_point == r.sampling_point]
            past = same[same.t < r.t].sort_values(["t", "id"])
            errors.append(abs((past.value.iloc[-1] if len(past) else 0.0) - r.value))
        assert (row.training_rows, row.test_rows, row.trained) == ((own.t < start).sum(), len(test), (own.t < start).sum() >= 40)
        assert row.previous_mae == (pytest.approx(sum(errors) / len(errors)) if errors else None)
        assert (row.model_mae is not None) == (row.trained and len(test) > 0)
        assert row.model_mae is None or row.model_mae <= own.value.max() - own.value.min()
    fs, pattern = forest._fs(spark, f"{saved}/determinands/*/v000001/_COMPLETE")
    assert len(fs.globStatus(pattern)) == sum(r.trained for r in found.values())


@pytest.mark.parametrize("threshold, model", [(20, "random_forest"), (10 ** 6, "online_sgd")])
def test_missing_predictions_are_filled_once(spark, data_root, threshold, model):
    folder, target = os.path.join(data_root, "sf0.001"), new_run_dir(spark, "test_fill")
    before = {r.id: r for r in read_table(spark, folder, "measurements").collect()}
    found = {r.id: r for r in models.fill_missing_predictions(spark, folder, 3, threshold, target).collect()}
    eligible = {i: r for i, r in before.items() if r.determinand == "BOD ATU" and r.sample_time and r.value is not None and math.isfinite(r.value)}
    assert set(found) == {i for i, r in eligible.items() if r.predicted_value is None} != set()
    assert all(math.isfinite(r.predicted_value) and r.predicted_model == model for r in found.values())
    if model == "random_forest":
        learnt = [r.value for r in eligible.values() if r.predicted_value is not None]
        assert all(min(learnt) <= r.predicted_value <= max(learnt) for r in found.values())
    after = {r.id: r.asDict() for r in store.read_current(spark, target).collect()}
    assert set(after) == set(before)
    for i, row in after.items():
        want = {c: before[i][c] for c in row}
        if i in found:
            want |= {"predicted_value": found[i].predicted_value, "predicted_model": model}
        assert {c: str(v) for c, v in row.items()} == {c: str(v) for c, v in want.items()}
    assert models.fill_missing_predictions(spark, folder, 3, threshold, target).count() == 0
