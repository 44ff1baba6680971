"""Named streaming jobs: each replays the raw feed of a data folder through a
checkpointed stream into a fresh run folder and returns the job's output."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplestream.functions.numbers import is_finite
from samplestream.operators import forest
from samplestream.operators.features import TRAINING_LIMIT, eligible_history
from samplestream.plans.models import TRAINING_THRESHOLD, fit_from_history, models_root
from samplestream.session import new_run_dir
from samplestream.sources import store
from samplestream.sources.tables import read_table
from samplestream.streaming import jobs, versions


def _feed(tables: str) -> str:
    return f"{tables.rstrip('/')}/feed_messages.parquet"


def read_feed_stream(spark: SparkSession, tables: str, starting: str = "earliest",
                     out: str | None = None) -> DataFrame:
    """Distinct feed records read as a checkpointed stream."""
    out = out or new_run_dir(spark, "read_feed_stream")
    jobs.run_feed_reader(spark, _feed(tables), out, starting)
    return spark.read.parquet(f"{out}/records")


def preprocess_stream(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Enriched records of the raw feed (rejects go to the quarantine folder)."""
    out = out or new_run_dir(spark, "preprocess_stream")
    jobs.run_preprocess(spark, _feed(tables), out)
    return spark.read.parquet(f"{out}/enriched").drop("batch_id")


def violation_stream(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Limit-check events of the streamed records; rule results merged into the stored table."""
    out = out or new_run_dir(spark, "violation_stream")
    jobs.run_violations(spark, _feed(tables), read_table(spark, tables, "limits"), out)
    jobs.compact(spark, read_table(spark, tables, "measurements"), out)
    return spark.read.parquet(f"{out}/events").drop("batch_id")


def prediction_stream(spark: SparkSession, tables: str, models_dir: str | None = None,
                      out: str | None = None) -> DataFrame:
    """Prediction events of streamed BOD ATU records; predictions merged into the stored table."""
    out = out or new_run_dir(spark, "prediction_stream")
    stored = read_table(spark, tables, "measurements")
    jobs.run_predictions(spark, _feed(tables), stored, models_dir or models_root(spark, tables), out)
    jobs.compact(spark, stored, out, jobs.merge_predictions)
    return spark.read.parquet(f"{out}/prediction_events").drop("batch_id", "broker_time")


def online_regression_stream(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Online regression over the live feed with per-station state across batches."""
    out = out or new_run_dir(spark, "online_regression_stream")
    jobs.run_online(spark, _feed(tables), out)
    return spark.read.parquet(f"{out}/online").select(*jobs.ONLINE_COLUMNS)


def hourly_aggregate_stream(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Hourly aggregates per determinand kept up to date from the stream."""
    out = out or new_run_dir(spark, "hourly_aggregate_stream")
    jobs.run_hourly(spark, _feed(tables), out)
    return jobs.hourly_table(spark, out)


def batch_metrics_stream(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """One metrics row (records, processing seconds) per micro-batch of the raw feed."""
    out = out or new_run_dir(spark, "batch_metrics_stream")
    query = jobs.run_batch_metrics(spark, _feed(tables), out, {"processingTime": "2 seconds"})
    query.processAllAvailable()
    query.stop()
    return spark.read.parquet(f"{out}/metrics").select("batch_id", "records", "batch_seconds")


def run_modular_stream(spark: SparkSession, tables: str, models_dir: str | None = None,
                       out: str | None = None) -> DataFrame:
    """The deployed flow as one stream; returns the merged stored table."""
    out = out or new_run_dir(spark, "run_modular_stream")
    stored = read_table(spark, tables, "measurements")
    jobs.run_modular(spark, _feed(tables), read_table(spark, tables, "limits"), stored,
                     models_dir or models_root(spark, tables), out)
    return jobs.stored_table(spark, stored, out)


def run_monolith_stream(spark: SparkSession, tables: str, models_dir: str | None = None,
                        out: str | None = None) -> DataFrame:
    """The single-process flow as one stream; returns the stored table after whole-row replaces."""
    out = out or new_run_dir(spark, "run_monolith_stream")
    stored = read_table(spark, tables, "measurements")
    jobs.run_monolith(spark, _feed(tables), read_table(spark, tables, "limits"), stored,
                      models_dir or models_root(spark, tables), out)
    return jobs.stored_table(spark, stored, out, store.merge_replace)


__all__ = ["read_feed_stream", "preprocess_stream", "violation_stream", "prediction_stream",
           "online_regression_stream", "hourly_aggregate_stream", "batch_metrics_stream",
           "run_modular_stream", "run_monolith_stream"]


def live_store_stream(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The change log streamed into the stored table; returns the table's totals after each log batch."""
    out = out or new_run_dir(spark, "live_store_stream")
    jobs.run_live_store(spark, f"{tables.rstrip('/')}/measurement_changes.parquet",
                        read_table(spark, tables, "measurements"), out)
    return jobs.live_totals(spark, out)


def closed_hours_stream(spark: SparkSession, tables: str, grace: str = "24 hours", out: str | None = None) -> DataFrame:
    """Hourly aggregates of the feed, each published once when its hour has closed, and the late records apart."""
    out = out or new_run_dir(spark, "closed_hours_stream")
    jobs.run_closed_hours(spark, _feed(tables), out, grace)
    return jobs.closed_hours(spark, out)


RETRAIN_TIMES = ("2024-07-01 00:00:00", "2024-10-01 00:00:00", "2025-01-01 00:00:00")


def retrain_while_scoring(spark: SparkSession, tables: str, retrain_times: Sequence[str] = RETRAIN_TIMES,
                          num_trees: int = forest.NUM_TREES, out: str | None = None) -> DataFrame:
    """Predictions of the feed by the newest model of their time, while later models are still being trained.

    Each model learns from what was stored before its time; with too few
    readings the model before it stays in use.  A restart on the same ``out``
    loads the models that are complete.
    """
    out = out or new_run_dir(spark, "retrain_while_scoring")
    stored = read_table(spark, tables, "measurements")

    def trained(time: datetime):
        folder = f"{out}/models/{int(time.timestamp())}"
        eligible = eligible_history(stored).filter(is_finite(F.col("value")) & (F.col("inserted_at") < F.lit(time)))
        count = eligible.count()
        if count < TRAINING_THRESHOLD:
            return None
        if forest.latest_complete(spark, folder) is None:
            forest.save_version(spark, fit_from_history(eligible, num_trees), folder)
        return forest.load(spark, forest.latest_complete(spark, folder)), min(count, TRAINING_LIMIT)

    times = [datetime.fromisoformat(time).replace(tzinfo=timezone.utc) for time in retrain_times]
    with ThreadPoolExecutor(1) as trainer:
        waiting = {time: trainer.submit(inheritable_thread_target(spark)(trained), time) for time in sorted(times)}
        jobs.run_dated_predictions(spark, _feed(tables), stored, out, {time: its.result for time, its in waiting.items()})
    return spark.read.parquet(f"{out}/predictions").drop("batch_id")


def previous_value_stream(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Per streamed BOD ATU record the last value known at its station when it arrived."""
    out = out or new_run_dir(spark, "previous_value_stream")
    jobs.run_previous_values(spark, _feed(tables), read_table(spark, tables, "measurements"), out)
    return spark.read.parquet(f"{out}/previous").drop("batch_id")


def compact_while_streaming(spark: SparkSession, tables: str, factor: int = 10, out: str | None = None) -> DataFrame:
    """The change log streamed into the stored table while finished batches are folded into new versions.

    Returns one row per version, with the last log batch that it holds.
    """
    out = out or new_run_dir(spark, "compact_while_streaming")
    stored = read_table(spark, tables, "measurements")
    jobs.run_live_store(spark, f"{tables.rstrip('/')}/measurement_changes.parquet", stored, out, factor=factor)
    return versions.version_log(spark, stored, out).withColumnRenamed("last_batch", "last_batch_id")


LIVE_STORE_STREAM_SQL = """
WITH batches AS (SELECT DISTINCT batch_id FROM measurement_changes),
changes AS (SELECT DISTINCT ON (seq) * FROM measurement_changes WHERE id IS NOT NULL),
newest AS (
    SELECT b.batch_id, c.id, arg_max(c.violation, c.seq) FILTER (c.violation IS NOT NULL) AS violation,
           count(c.predicted_value) > 0 AS predicted
    FROM batches b JOIN changes c ON c.batch_id <= b.batch_id GROUP BY ALL),
growth AS (
    SELECT n.batch_id, count(*) FILTER (m.id IS NULL) AS rows,
           sum(coalesce(n.violation, m.violation, false)::INT - coalesce(m.violation, false)::INT) AS violations,
           count(*) FILTER (n.predicted AND m.predicted_value IS NULL) AS predictions
    FROM newest n LEFT JOIN measurements m ON m.id = n.id GROUP BY ALL)
SELECT b.batch_id, (s.rows + coalesce(g.rows, 0))::BIGINT AS rows,
       (s.violations + coalesce(g.violations, 0))::BIGINT AS violations,
       (s.predictions + coalesce(g.predictions, 0))::BIGINT AS predictions
FROM batches b LEFT JOIN growth g USING (batch_id), (
    SELECT count(*) AS rows, count(*) FILTER (violation) AS violations, count(predicted_value) AS predictions
    FROM measurements) s
"""
