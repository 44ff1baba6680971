"""Producer-side jobs: replay order, per-region limits and feed merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from samplestream.functions.regions import producer_region
from samplestream.functions.times import parse_sample_time
from samplestream.operators.ordering import time_then_line_position
from samplestream.sources.tables import read_table


def _timed(lines: DataFrame) -> DataFrame:
    return lines.select("line_no",
                        producer_region(F.col("sampling_point_notation")).alias("producer_region"),
                        parse_sample_time(F.col("sample_date_time")).alias("__t"))


def _ordered(lines: DataFrame) -> DataFrame:
    return time_then_line_position(_timed(lines), "__t", "line_no", ["producer_region"]).drop("__t")


def order_by_time(spark: SparkSession, tables: str) -> DataFrame:
    """Each line's 1-based place in its region's replay order (time, nulls first, then line)."""
    return _ordered(read_table(spark, tables, "sample_rows"))


def first_n_per_region(spark: SparkSession, tables: str, n: int | None = 100) -> DataFrame:
    """The first ``n`` lines of each region in replay order; ``None`` or 0 keeps all."""
    lines = read_table(spark, tables, "sample_rows")
    if not n:
        return _ordered(lines)
    # Spark cuts each task's rows to the first n of a region before it shuffles them.
    replay = Window.partitionBy("producer_region").orderBy(F.col("__t").asc_nulls_first(), "line_no")
    first = _timed(lines).withColumn("position", F.row_number().over(replay)).filter(F.col("position") <= n)
    return first.select("line_no", "producer_region", F.col("position").cast("long").alias("position"))
