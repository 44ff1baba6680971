import pytest

from samplestream.plans import lines_sql, messages_sql

from oracle import assert_same, duck


STREAM_CASES = [
    ("read_feed_stream", messages_sql.READ_FEED_STREAM_SQL),
    ("preprocess_stream", messages_sql.PREPROCESS_STREAM_SQL),
    ("hourly_aggregate_stream", messages_sql.HOURLY_AGGREGATE_STREAM_SQL),
    ("violation_stream", messages_sql.VIOLATION_STREAM_SQL),
]


@pytest.mark.parametrize("name,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_jobs_match_sql(spark, data_root, name, sql, scale):
    from samplestream.plans import streams
    folder = f"{data_root}/{scale}"
    assert_same(getattr(streams, name)(spark, folder), duck(folder, zone="America/New_York"), sql)


def test_violation_details_match_sql(spark, data_root):
    from samplestream.plans import lines_sql, rules
    folder = f"{data_root}/sf0.01"
    assert_same(rules.violation_details(spark, folder), duck(folder), lines_sql.VIOLATION_DETAILS_SQL)
