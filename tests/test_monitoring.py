import datetime as dt

import pytest

from samplestream.operators.episodes import violation_runs
from samplestream.plans import monitoring

from oracle import assert_same, duck

CASES = [
    (monitoring.station_violation_rates, monitoring.STATION_VIOLATION_RATES_SQL),
    (monitoring.prediction_errors, monitoring.PREDICTION_ERRORS_SQL),
    (monitoring.violation_episodes, monitoring.VIOLATION_EPISODES_SQL),
    (monitoring.export_quality, monitoring.EXPORT_QUALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monitoring_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_episode_spans_days_and_ends_with_a_compliant_reading(spark):
    def at(day, hour):
        return dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc)

    rows = [("a", None, at(1, 8), 1.5), ("b", None, at(1, 9), 0.5), ("c", None, at(1, 10), 1.0),
            ("d", None, at(3, 1), 4.0), ("e", None, at(9, 1), 0.1), ("f", None, at(9, 2), 0.2),
            ("g", None, at(9, 3), 2.0), ("h", "S", at(1, 1), 0.2)]
    checked = spark.createDataFrame(
        [(i, s, "Oil", t, v, v >= 1) for i, s, t, v in rows],
        "id string, station string, determinand string, sample_time timestamp, severity double, is_violation boolean")
    found = {r.first_id: (r.readings, r.peak_severity, r.ended_at is None) for r in violation_runs(checked).collect()}
    assert found == {"a": (1, 1.5, False), "c": (2, 4.0, False), "g": (1, 2.0, True)}
