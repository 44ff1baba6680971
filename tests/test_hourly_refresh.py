"""The hourly table after additions and corrections, against a full rebuild."""

import os

import pytest
from pyspark.sql import functions as F

from samplestream.plans import dashboard
from samplestream.session import new_run_dir
from samplestream.sources.tables import read_table

from oracle import assert_same, duck, rows_of_spark

FIGURES = ["window_start", "determinand", "avg_value", "min_value", "max_value"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_a_rebuild(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same(dashboard.hourly_table_refresh(spark, folder), duck(folder), dashboard.HOURLY_TABLE_REFRESH_SQL)


def test_parts_repeats_and_untouched_groups(spark, data_root):
    folder, target = os.path.join(data_root, "sf0.001"), new_run_dir(spark, "test_refresh")
    log = read_table(spark, folder, "measurement_changes")
    middle = log.agg(F.median("seq")).first()[0]
    old = {r[:2]: r[2:5] for r in map(tuple, dashboard.hourly_aggregate(spark, folder).collect())}
    none = dashboard.hourly_table_refresh(spark, folder, target, log.limit(0))
    assert none.filter("renewed").isEmpty() and none.count() == len(old)
    first = dashboard.hourly_table_refresh(spark, folder, target, log.filter(F.col("seq") <= middle)).collect()
    assert all(old[r.window_start, r.determinand] == (r.avg_value, r.min_value, r.max_value) for r in first if not r.renewed)
    assert any(r.renewed for r in first) and not all(r.renewed for r in first)
    second = dashboard.hourly_table_refresh(spark, folder, target, log.filter(F.col("seq") > middle))
    assert_same(second.select(*FIGURES), duck(folder), f"SELECT {', '.join(FIGURES)} FROM ({dashboard.HOURLY_TABLE_REFRESH_SQL})")
    again = dashboard.hourly_table_refresh(spark, folder, target)
    rounded = [F.round(c, 9).alias(c) if c.endswith("value") else F.col(c) for c in FIGURES]
    assert rows_of_spark(again.select(*rounded)) == rows_of_spark(second.select(*rounded))
