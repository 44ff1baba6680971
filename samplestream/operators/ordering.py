"""Positions in a sorted order without funnelling rows through one task.

A 1-based position over a whole table (or within large groups such as a
producer region) is computed in two levels:

1. rows are split into buckets by an expression that never decreases along
   the order (for example the hour of the sort time); the number of rows per
   bucket is a small aggregate;
2. a window over those per-bucket counts gives each bucket its offset, and a
   window partitioned by (group, bucket) numbers rows inside the bucket.

Position = offset + number inside the bucket.  Only the per-bucket counts are
ordered per group, so a group holding a third of all rows is still spread
over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
LINE_BUCKET = 100_000


def bucketed_position(df: DataFrame, order: list[Column], bucket: Column,
                      name: str = "position", by: list[str] | None = None) -> DataFrame:
    """Add ``name``: 1-based position within ``by`` groups in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within each group.
    """
    by = list(by or [])
    b = "__bucket"
    keys = by + [b]
    numbered = df.withColumn(b, bucket).withColumn(
        "__inner", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    # Bucket sizes come from the numbered rows (already partitioned by group and
    # bucket), so the input is read and shuffled once.
    counts = numbered.groupBy(*keys).agg(F.max("__inner").alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.partitionBy(*by).orderBy(b)
                                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("__n")
    joined = numbered.join(offsets, [numbered[k].eqNullSafe(offsets[k]) for k in keys], "inner")
    for k in keys:
        joined = joined.drop(offsets[k])
    return joined.withColumn(name, (F.col("__offset") + F.col("__inner")).cast("long")) \
        .drop("__inner", "__offset", b)


def time_bucket(ts: Column, micros: int = HOUR_MICROS) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(micros))


def global_position(df: DataFrame, order_cols: list[str], name: str = "position") -> DataFrame:
    """Position over the whole table, ordered by a leading timestamp column then the rest."""
    order = [F.col(c).asc() for c in order_cols]
    return bucketed_position(df, order, time_bucket(F.col(order_cols[0])), name)


def time_then_line_position(df: DataFrame, time_col: str, line_col: str, by: list[str],
                            name: str = "position") -> DataFrame:
    """Position by time ascending with null times first, ties by line number.

    Rows without a time come first in line order, so their bucket is their
    line range; timed rows are bucketed by hour after them.
    """
    t, ln = F.col(time_col), F.col(line_col)
    bucket = F.when(t.isNull(), F.struct(F.lit(0).alias("k"), F.floor(ln / LINE_BUCKET).alias("b"))) \
        .otherwise(F.struct(F.lit(1).alias("k"), time_bucket(t).alias("b")))
    return bucketed_position(df, [t.asc_nulls_first(), ln.asc()], bucket, name, by)


def line_position(df: DataFrame, line_col: str, name: str = "position") -> DataFrame:
    """Position in line order over the whole table."""
    ln = F.col(line_col)
    return bucketed_position(df, [ln.asc()], F.floor(ln / LINE_BUCKET), name)
