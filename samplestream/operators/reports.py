"""Aggregates behind the monitoring dashboard and the run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from samplestream.functions.times import hour_start


def hourly_aggregate(readings: DataFrame) -> DataFrame:
    """One-hour tumbling average, minimum and maximum per determinand.

    Rows without a time are left out; a null determinand is its own group.
    The hour is the UTC hour, computed on epoch microseconds.
    """
    return (readings.filter(F.col("sample_time").isNotNull())
            .groupBy(hour_start(F.col("sample_time")).alias("window_start"), "determinand")
            .agg(F.avg("value").alias("avg_value"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value")))


def top_k(df: DataFrame, k: int, order: list, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` keeps at most ``k`` rows of each partition and merges
    them in one task, so ``k`` should be small or ``df`` cut down before; the
    rank is then numbered over ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def throughput_summary(batches: DataFrame) -> DataFrame:
    """Per run: duration, records, batches, records per second and batch-time statistics."""
    per_run = batches.groupBy("run_id").agg(
        F.min(F.unix_micros("started_at")).alias("first_start"),
        F.max_by(F.unix_micros("started_at") + F.coalesce(F.col("batch_seconds"), F.lit(0.0)) * 1e6,
                 F.struct(F.col("started_at"), F.coalesce(F.col("batch_seconds"), F.lit(0.0)))).alias("last_end"),
        F.sum("records").alias("total_records"),
        F.count(F.lit(1)).alias("total_batches"),
        F.avg("batch_seconds").alias("avg_bt"),
        F.min("batch_seconds").alias("min_bt"),
        F.max("batch_seconds").alias("max_bt"),
    )
    duration = (F.col("last_end") - F.col("first_start")) / 1e6
    rate = F.when(duration == 0, F.lit(0.0)).otherwise(F.col("total_records") / duration)
    return per_run.select(
        "run_id",
        F.round(duration, 2).alias("duration_seconds"),
        F.col("total_records").cast("long").alias("total_records"),
        "total_batches",
        F.round(rate, 2).alias("throughput_records_per_sec"),
        F.round(F.coalesce(F.col("avg_bt"), F.lit(0.0)), 4).alias("avg_batch_time_seconds"),
        F.round(F.coalesce(F.col("min_bt"), F.lit(0.0)), 4).alias("min_batch_time"),
        F.round(F.coalesce(F.col("max_bt"), F.lit(0.0)), 4).alias("max_batch_time"),
    )
