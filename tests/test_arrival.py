"""The last known value at a record's station, against a plain scan in order of arrival."""

import os
import random

from pyspark.sql import functions as F

from samplestream.operators.arrival import previous_known
from samplestream.plans import streams
from samplestream.session import new_run_dir
from samplestream.sources.feed import distinct_records
from samplestream.sources.tables import read_table
from samplestream.streaming import jobs


def _plain(history, records):
    """``records`` in order of arrival: (row, station, time, value)."""
    known, out = [(s, t, i, v) for i, (_, s, t, v) in enumerate(history)], {}
    for place, (row, station, time, value) in enumerate(records, len(history)):
        earlier = [k for k in known if k[0] == station and k[1] < time] if station is not None else []
        out[row] = (lambda k: (k[1], k[3]))(max(earlier, key=lambda k: k[1:3])) if earlier else (None, None)
        known.append((station, time, place, value))
    return out


def test_random_arrivals(spark):
    draw = random.Random(7)
    made = [(i, draw.choice(["a", "a", "a", "b", "c, 1", None]), draw.randrange(0, 12 * 86_400, 7_200), float(i)) for i in range(900)]
    history, records = made[:200], made[200:]
    frame = spark.createDataFrame(made, "row long, station string, seconds long, value double") \
        .select(F.col("row").alias("row_id"), "station", F.timestamp_seconds("seconds").alias("sample_time"), "value", F.col("row").alias("arrival"))
    found = previous_known(frame.filter("row_id >= 200"), frame.filter("row_id < 200")) \
        .select(F.col("row_id").cast("long"), F.unix_seconds("previous_time"), "previous_value").collect()
    got = {r[0]: tuple(r[1:]) for r in found}
    assert {row: got.get(row, (None, None)) for row, *_ in records} == _plain(history, records)


def test_stream_knows_history_and_earlier_records(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = streams.previous_value_stream(spark, folder).toPandas()
    kept = jobs.kept_records(jobs.enrich_records(distinct_records(read_table(spark, folder, "feed_messages"))))
    columns = ["row", F.coalesce("sampling_point", "region"), F.unix_micros("sample_time"), "value"]
    target = "determinand = 'BOD ATU' AND value IS NOT NULL AND sample_time IS NOT NULL"
    records = kept.filter(target).orderBy(*jobs.RECORD_ORDER).withColumn("row", F.concat_ws("/", *jobs.RECORD)).select(*columns).collect()
    history = read_table(spark, folder, "measurements").filter(target).orderBy("id").withColumn("row", F.col("id")).select(*columns).collect()
    want = _plain(history, records)
    assert len(found) == len(want) and found["previous_value"].notna().sum() > 100
    for row in found.itertuples():
        time, value = want[f"{row.feed_partition}/{row.msg_offset}"]
        assert (value is None and row.previous_value != row.previous_value) or row.previous_value == value
        assert time is None or row.previous_time.value // 1000 == time


def test_micro_batches_change_nothing(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    feed, stored = read_table(spark, folder, "feed_messages"), read_table(spark, folder, "measurements")
    pieces, out = new_run_dir(spark, "test_previous_feed"), new_run_dir(spark, "test_previous")
    middle = feed.agg(F.median(F.unix_micros("broker_time"))).first()[0]
    for part in (F.unix_micros("broker_time") <= middle, F.unix_micros("broker_time") > middle):
        feed.filter(part).coalesce(1).write.mode("append").parquet(pieces)
        jobs.run_previous_values(spark, pieces, stored, out)
    whole = streams.previous_value_stream(spark, folder)
    found = spark.read.parquet(f"{out}/previous").drop("batch_id")
    assert found.exceptAll(whole).isEmpty() and whole.exceptAll(found).isEmpty()
