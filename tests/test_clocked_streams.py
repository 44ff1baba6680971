"""Streams that go by the feed's own clock: closed hours, and models that take over from a point in time."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from samplestream.functions.times import hour_start
from samplestream.operators import forest
from samplestream.plans import models, streams
from samplestream.session import new_run_dir
from samplestream.sources.feed import distinct_records
from samplestream.sources.tables import read_table
from samplestream.streaming import jobs

from oracle import rows_of_spark


def _in_halves(spark, feed, name):
    folder = new_run_dir(spark, name)
    middle = feed.agg(F.median(F.unix_micros("broker_time"))).first()[0]
    for part in (F.unix_micros("broker_time") <= middle, F.unix_micros("broker_time") > middle):
        feed.filter(part).coalesce(1).write.mode("append").parquet(folder)
        yield folder


def _rounded(df):
    return rows_of_spark(df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes]))


def test_hours_close_once_and_hold_every_record(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    feed = read_table(spark, folder, "feed_messages")
    newest = feed.agg(F.max("broker_time")).first()[0]
    closes = F.col("window_start") + F.expr("INTERVAL 25 HOURS")
    timed = jobs.kept_records(jobs.enrich_records(distinct_records(feed))).filter("sample_time IS NOT NULL") \
        .withColumn("window_start", hour_start(F.col("sample_time"))).withColumn("late", F.col("broker_time") >= closes)
    want = timed.filter(F.col("late") | (closes <= F.lit(newest))).groupBy("window_start", "determinand", "late").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("avg_value"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    found = streams.closed_hours_stream(spark, folder)
    assert {r.late for r in found.select("late").distinct().collect()} == {True, False}
    assert _rounded(found) == _rounded(want)

    out = new_run_dir(spark, "test_closed")
    published = []
    for pieces in _in_halves(spark, feed, "test_closed_feed"):  # the second run continues from the checkpoint
        jobs.run_closed_hours(spark, pieces, out)
        published.append(jobs.closed_hours(spark, out).filter("NOT late").count())
    assert 0 < published[0] < published[1] and _rounded(jobs.closed_hours(spark, out)) == _rounded(want)
    still_open = spark.read.parquet(f"{out}/open_hours").filter("batch_id = 1").agg(F.sum("readings")).first()[0] or 0
    assert found.agg(F.sum("readings")).first()[0] + still_open == timed.count()


def test_predictions_move_to_each_new_model(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = streams.retrain_while_scoring(spark, folder, num_trees=8)
    feed = read_table(spark, folder, "feed_messages").select("feed_partition", "msg_offset", "broker_time").distinct()
    targets = jobs._targets(jobs.kept_records(jobs.enrich_records(distinct_records(read_table(spark, folder, "feed_messages"))))).count()
    rows = found.join(feed, ["feed_partition", "msg_offset"]).collect()
    assert len(rows) == targets
    stored = read_table(spark, folder, "measurements").filter("determinand = 'BOD ATU' AND value IS NOT NULL AND sample_time IS NOT NULL")
    sizes = {}
    for text in streams.RETRAIN_TIMES:
        known = stored.filter(F.col("inserted_at") < F.lit(datetime.fromisoformat(text).replace(tzinfo=timezone.utc)))
        n, low, high = known.agg(F.count(F.lit(1)), F.min("value"), F.max("value")).first()
        if n >= models.TRAINING_THRESHOLD:
            sizes[datetime.fromisoformat(text)] = (n, low, high)
    assert sizes
    for row in rows:
        time = max((t for t in sizes if t <= row.broker_time), default=None)
        assert row.model_time == time and row.predicted_model == ("random_forest" if time else "online_sgd")
        assert row.training_rows == (sizes[time][0] if time else None)
        assert abs(row.predicted_value) < float("inf") and (time is None or sizes[time][1] <= row.predicted_value <= sizes[time][2])


def test_running_stream_takes_up_a_model_that_the_clock_trains(spark, data_root, tmp_path):
    folder, models_dir = os.path.join(data_root, "sf0.01"), str(tmp_path / "models")
    out, stored = new_run_dir(spark, "test_clock"), read_table(spark, folder, "measurements")
    halves = _in_halves(spark, read_table(spark, os.path.join(data_root, "sf0.001"), "feed_messages"), "test_clock_feed")
    pieces = next(halves)
    scoring = jobs.run_predictions(spark, pieces, stored, models_dir, out, trigger={"processingTime": "1 second"})
    scoring.processAllAvailable()
    training = jobs.run_retraining(spark, lambda: models.retrain_and_publish(spark, folder, num_trees=2, models_dir=models_dir),
                                   f"{out}/clock", every="1 second")
    while forest.latest_complete(spark, models_dir) is None:
        assert not training.awaitTermination(1)
    next(halves)
    scoring.processAllAvailable()
    assert scoring.isActive
    training.stop()
    scoring.stop()
    used = spark.read.parquet(f"{out}/prediction_events").groupBy("batch_id").agg(F.collect_set("predicted_model").alias("m")).orderBy("batch_id").collect()
    assert used[0].m == ["online_sgd"] and used[-1].m == ["random_forest"]
