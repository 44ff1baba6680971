import pytest

from samplestream.plans import dashboard

from oracle import assert_same, duck

CASES = [
    (dashboard.total_violations, dashboard.TOTAL_VIOLATIONS_SQL),
    (dashboard.total_records, dashboard.TOTAL_RECORDS_SQL),
    (dashboard.top_determinands, dashboard.TOP_DETERMINANDS_SQL),
    (dashboard.series_summary, dashboard.SERIES_SUMMARY_SQL),
    (dashboard.value_series, dashboard.VALUE_SERIES_SQL),
    (dashboard.hourly_aggregate, dashboard.HOURLY_AGGREGATE_SQL),
    (dashboard.hourly_series, dashboard.HOURLY_SERIES_SQL),
    (dashboard.recent_records, dashboard.RECENT_RECORDS_SQL),
    (dashboard.training_readiness, dashboard.TRAINING_READINESS_SQL),
    (dashboard.throughput_summary, dashboard.THROUGHPUT_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dashboard_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), duck(folder), sql)
