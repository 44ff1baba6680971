"""Training and scoring features for the BOD ATU model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from samplestream.functions.text import source_id
from samplestream.functions.times import epoch_seconds, hour_start, utc_hour, utc_month, utc_weekday
from samplestream.operators.reports import top_k
from samplestream.schemas import TARGET_DETERMINAND

FEATURES = ["unix_time", "prev_value", "hour", "day_of_week", "month"]
TRAINING_LIMIT = 50_000


def eligible_history(stored: DataFrame, determinand: str = TARGET_DETERMINAND) -> DataFrame:
    """Stored rows of one determinand with a value and a time."""
    return stored.filter((F.col("determinand") == F.lit(determinand)) & F.col("value").isNotNull()
                         & F.col("sample_time").isNotNull())


def training_window(stored: DataFrame, limit: int = TRAINING_LIMIT, determinand: str = TARGET_DETERMINAND) -> DataFrame:
    """The newest ``limit`` eligible rows by (time, id), positioned oldest first.

    Counts per hour tell in which hour the newest ``limit`` rows begin, and only
    rows from then on are sorted.  So about ``limit`` rows meet in one task,
    however many partitions they come from.
    """
    eligible = eligible_history(stored, determinand)
    hours = eligible.groupBy(hour_start(F.col("sample_time")).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    newest_first = Window.orderBy(F.col("hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    begin = (hours.withColumn("newer", F.coalesce(F.sum("n").over(newest_first), F.lit(0)))
             .filter(F.col("newer") < limit).agg(F.min("hour").alias("begin")))
    rows = eligible.filter(F.col("sample_time") >= begin.scalar()).select(
        "id", source_id(F.col("raw_data"), F.col("id")).alias("source_id"), "sample_time", "value")
    kept = top_k(rows, limit, [F.col("sample_time").desc(), F.col("id").desc()], "__rank")
    return kept.select(
        F.row_number().over(Window.orderBy("sample_time", "id")).cast("long").alias("position"),
        "id", "source_id", "sample_time", "value")


def with_global_lag(window_rows: DataFrame) -> DataFrame:
    """Previous value in (time, id) order across all stations; 0.0 for the first row."""
    return window_rows.withColumn(
        "prev_value", F.lag("value", 1, 0.0).over(Window.orderBy("sample_time", "id")))


def time_features(ts: F.Column) -> list[F.Column]:
    return [epoch_seconds(ts).alias("unix_time"), utc_hour(ts).alias("hour"),
            utc_weekday(ts).alias("day_of_week"), utc_month(ts).alias("month")]


def build_features(lagged: DataFrame, key: str = "id") -> DataFrame:
    """The five features and the label for rows carrying sample_time, prev_value and value."""
    unix_time, hour, dow, month = time_features(F.col("sample_time"))
    return lagged.select(key, unix_time, F.col("prev_value").cast("double").alias("prev_value"),
                         hour, dow, month, F.col("value").cast("double").alias("value"))


def scaling_stats(features: DataFrame) -> DataFrame:
    """One row: mean and population deviation (0 replaced by 1) of every feature."""
    aggs = []
    for c in FEATURES:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_std")]
    stats = features.agg(*aggs)
    return stats.select(*[F.col(f"{c}_mean") for c in FEATURES],
                        *[F.when(F.col(f"{c}_std") == 0, F.lit(1.0)).otherwise(F.col(f"{c}_std"))
                          .alias(f"{c}_std") for c in FEATURES])


def apply_scaling(features: DataFrame, stats: DataFrame) -> DataFrame:
    """Centre and scale each feature with the one-row statistics table.

    The single statistics row (ten numbers) is read once and applied as
    constants, so no join is needed.
    """
    row = stats.first()
    if row is None or row[f"{FEATURES[0]}_mean"] is None:  # no rows, nothing to scale
        return features.select(*[F.col(c).cast("double").alias(c) if c in FEATURES else F.col(c) for c in features.columns])
    scaled = dict(zip(FEATURES, scaled_features(row)))
    return features.select(*[scaled.get(c, F.col(c)) for c in features.columns])


def scaled_features(stats: Row) -> list[F.Column]:
    """The features centred and scaled by one row of :func:`scaling_stats`."""
    return [((F.col(c) - F.lit(float(stats[f"{c}_mean"]))) / F.lit(float(stats[f"{c}_std"]))).alias(c) for c in FEATURES]
