"""Readings of the predicted determinand, kept by station for the micro-batches of a stream.

The index is a folder per micro-batch, cut into buckets of stations.  It begins
with the stored history and grows by each batch's readings.  A batch reads only
the buckets of its own stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplestream.sources.tables import bounded_broadcast
from samplestream.streaming import io

BUCKETS = 64
STORED = -1  # stands before the first micro-batch
SCHEMA = "station string, sample_time timestamp, value double, id string, broker_time timestamp, feed_partition int, msg_offset long"


def _bucket(station) -> F.Column:
    return F.pmod(F.xxhash64(station), F.lit(BUCKETS)).cast("int")


def add(readings: DataFrame, out: str, batch_id: int = STORED) -> None:
    """Add a batch's readings; those without a station or time cannot be found again and are left out."""
    columns = [(F.col(name) if name in readings.columns else F.lit(None)).cast(kind).alias(name)
               for name, kind in (field.split() for field in SCHEMA.split(", "))]
    rows = readings.select(*columns).filter("station IS NOT NULL AND sample_time IS NOT NULL").withColumn("bucket", _bucket("station"))
    io.write_batch(rows.hint("rebalance", "bucket"), f"{out}/history", batch_id, ["bucket"])


def of_stations(spark: SparkSession, stations: DataFrame, out: str, before: int) -> DataFrame:
    """All readings from before micro-batch ``before`` at the given ``station`` values."""
    wanted = stations.select("station").filter("station IS NOT NULL").distinct()
    buckets = [row[0] for row in wanted.select(_bucket("station")).distinct().collect()]  # at most BUCKETS
    paths = [path for batch, path in io.finished_batches(spark, f"{out}/history") if batch < before]
    rows = spark.read.schema(f"{SCHEMA}, batch_id int, bucket int").option("basePath", f"{out}/history").parquet(*paths)
    return rows.filter(F.col("bucket").isin(buckets)).join(bounded_broadcast(wanted), "station", "left_semi").drop("batch_id", "bucket")
