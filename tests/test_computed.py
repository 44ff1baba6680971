import json

from pyspark.sql import functions as F

from samplestream.functions.computed import with_computed
from samplestream.streaming.jobs import enrich_records, kept_records


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_filters_read_computed_values(spark):
    rows = with_computed(spark.createDataFrame([(" 5 ",), ("x",), (None,)], "t string"), {"n": F.trim("t").try_cast("int")})
    kept = rows.filter("n > 1 AND n < 9")
    assert [tuple(r) for r in kept.collect()] == [(" 5 ", 5)]
    assert rows.count() == 3
    assert _plan(kept).count("trim(") == 1


def test_payloads_are_parsed_once_when_rejects_are_left_out(spark):
    # Readings made up for this test.
    payloads = [json.dumps({"@id": "a", "result": "1.5", "sample.samplingPoint.easting": "400000"}), "{broken"]
    feed = spark.createDataFrame([(0, n, p) for n, p in enumerate(payloads)], "feed_partition int, msg_offset long, payload string") \
        .withColumn("broker_time", F.current_timestamp())
    kept = kept_records(enrich_records(feed))
    assert [(r.id, r.value) for r in kept.collect()] == [("a", 1.5)]
    assert _plan(kept).count("from_json(") == 3  # the fields, and two to tell whether it is one JSON object
