"""Kafka topics as feeds, through Spark's own Kafka connector.

The jobs read feeds with the columns ``msg_offset, topic, feed_partition,
broker_time, msg_key, payload``; these helpers map a Kafka topic to and from
that layout.  They need the ``spark-sql-kafka`` package on the classpath,
which this repository's test environment does not have, so they are exercised
only through the file-based feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_feed(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("offset").alias("msg_offset"), "topic", F.col("partition").alias("feed_partition"),
        F.col("timestamp").alias("broker_time"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"))


def read_topic_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                      max_offsets_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """A topic as a stream of feed records (``starting`` is ``earliest`` or ``latest``)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return _as_feed(reader.load())


def read_topic(spark: SparkSession, servers: str, topic: str, options: dict | None = None) -> DataFrame:
    """A topic's current contents as a batch of feed records."""
    reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest")
              .option("endingOffsets", "latest"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return _as_feed(reader.load())


def write_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish keyed messages (``msg_key`` and ``payload`` or ``value``) to a topic."""
    body = "payload" if "payload" in messages.columns else "value"
    (messages.select(F.col("msg_key").cast("string").alias("key"), F.col(body).cast("string").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())
