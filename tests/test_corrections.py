"""True positions, delivery delays, re-issued results and a recheck after the limits change."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from samplestream.plans import lines, monitoring, rules
from samplestream.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delays_have_the_right_ranks(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = read_table(spark, folder, "measurements").filter("sample_time IS NOT NULL").select(
        "producer_region", F.trunc("inserted_at", "month").alias("month"),
        ((F.unix_micros("inserted_at") - F.unix_micros("sample_time")) / 1e6).alias("delay")).toPandas()
    found = monitoring.delivery_delays(spark, folder).collect()
    groups = {**dict(list(rows.groupby(["producer_region", "month"], dropna=False)["delay"])),
              **{(k, None): g for k, g in rows.groupby("producer_region", dropna=False)["delay"]}}
    groups = {(k if isinstance(k, str) else None, m): np.sort(g) for (k, m), g in groups.items()}
    assert len(found) == len(groups)
    for row in found:
        delays = groups[row.producer_region, row.month]
        assert row.readings == len(delays) and row.max_delay == delays[-1] and row.median_delay <= row.p99_delay <= row.max_delay
        for share, value in ((0.5, row.median_delay), (0.99, row.p99_delay)):
            assert delays[0] <= value and np.mean(delays <= value) >= share - 0.002 and np.mean(delays < value) <= share + 0.002


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corrections_match_a_scan_of_the_lines(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    readings = lines.enrich_readings(spark, folder).select("line_no", "id", "value").filter("value IS NOT NULL").orderBy("line_no").collect()
    last, want = {}, set()
    for row in readings:
        if row.id in last and last[row.id] != row.value:
            want.add((row.line_no, row.id, last[row.id], row.value))
        last[row.id] = row.value
    found = monitoring.result_corrections(spark, folder).collect()
    assert want and {(r.line_no, r.id, r.old_value, r.new_value) for r in found} == want and len(found) == len(want)
    flags = {r.line_no: r.is_violation for r in rules.classify_limits(spark, folder).collect()}
    assert all(flags[r.line_no] == r.new_violation and r.old_violation is not None for r in found)
