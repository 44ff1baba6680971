"""Runs of successive violations per station and substance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from samplestream.functions.times import utc_date

SERIES = ["station", "determinand"]


def violation_runs(checked: DataFrame) -> DataFrame:
    """One row per unbroken run of violating readings of a station and determinand.

    ``checked`` carries id, station, determinand, sample_time, severity and
    is_violation.  A run is numbered by the compliant readings before it, so the
    compliant reading that ends a run has the same number.  Days are numbered
    apart and shifted by the compliant readings of the days before: a station
    with a large share of all readings is spread over its days.
    """
    violating = F.col("is_violation")
    earlier = Window.partitionBy(*SERIES, "day").orderBy("sample_time", "id").rowsBetween(Window.unboundedPreceding, -1)
    numbered = checked.withColumn("day", utc_date(F.col("sample_time"))).withColumn(
        "run", F.coalesce(F.count_if(~violating).over(earlier), F.lit(0)))
    parts = numbered.groupBy(*SERIES, "day", "run").agg(
        F.min(F.when(violating, F.struct("sample_time", "id"))).alias("first"),
        F.max(F.when(violating, F.col("sample_time"))).alias("last_at"),
        F.count_if(violating).alias("readings"),
        F.max(F.when(violating, F.col("severity"))).alias("peak_severity"),
        F.max(F.when(~violating, F.col("sample_time"))).alias("ended_at"))

    days_before = Window.partitionBy(*SERIES).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = parts.groupBy(*SERIES, "day").agg(F.count("ended_at").alias("compliant")).select(
        *[F.col(c).alias(f"its_{c}") for c in [*SERIES, "day"]],
        F.coalesce(F.sum("compliant").over(days_before), F.lit(0)).alias("shift"))
    same_day = [parts[c].eqNullSafe(days[f"its_{c}"]) for c in [*SERIES, "day"]]
    runs = parts.join(days, same_day).groupBy(*SERIES, (F.col("run") + F.col("shift")).alias("run")).agg(
        F.min("first").alias("first"), F.max("last_at").alias("last_at"), F.sum("readings").alias("readings"),
        F.max("peak_severity").alias("peak_severity"), F.max("ended_at").alias("ended_at"))
    return runs.filter(F.col("readings") > 0).select(
        F.col("first.id").alias("first_id"), *SERIES, F.col("first.sample_time").alias("started_at"), "last_at",
        "readings", "peak_severity", "ended_at")
