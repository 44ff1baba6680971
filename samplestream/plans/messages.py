"""Jobs over message feeds: decoding, alias resolution, quarantine, encoding and publishing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplestream.functions.regions import producer_region
from samplestream.functions.text import first_present
from samplestream.functions.times import iso_text, parse_sample_time
from samplestream.operators.enrich import enrich_lines
from samplestream.operators.ordering import line_position, time_then_line_position
from samplestream.plans.lines import message_key
from samplestream.schemas import ENRICHED_COLUMNS, LINE_COLUMNS
from samplestream.session import new_run_dir
from samplestream.sources import feed
from samplestream.sources.csv import read_export_csv
from samplestream.sources.tables import read_table


def _records(spark: SparkSession, tables: str) -> DataFrame:
    return feed.distinct_records(read_table(spark, tables, "feed_messages"))


def decode_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct feed record with its payload decoded into string fields."""
    records = _records(spark, tables)
    return feed.decode_payloads(records, keep=["feed_partition", "msg_offset", "broker_time"])


def resolve_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Canonical reading fields of every feed record whose payload is a JSON object."""
    decoded = feed.decode_payloads(_records(spark, tables), keep=["feed_partition", "msg_offset"])
    out = feed.resolve_fields(decoded, keep=["feed_partition", "msg_offset"])
    return out.select("feed_partition", "msg_offset", "id", "sampling_point", "sample_time_text",
                      "determinand", "unit", "easting_text", "northing_text", "result_text",
                      "producer_region")


def quarantine_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Feed records that cannot be processed or stored, with the first matching reason."""
    decoded = feed.decode_payloads(_records(spark, tables), keep=["feed_partition", "msg_offset"])
    return (decoded.withColumn("reason", feed.reject_reasons(decoded))
            .filter(F.col("reason").isNotNull())
            .select("feed_partition", "msg_offset", "reason", F.col("raw_json").alias("payload")))


def encode_enriched(enriched: DataFrame) -> DataFrame:
    """Enriched readings as keyed JSON messages with every field present, nulls included."""
    cols = []
    for c in ENRICHED_COLUMNS:
        if c == "sample_time":
            cols.append(iso_text(F.col(c)).alias(c))
        elif c != "raw_data":
            cols.append(F.col(c))
    return enriched.select(
        *[k for k in enriched.columns if k not in ENRICHED_COLUMNS],
        first_present(F.col("sampling_point"), F.col("id")).alias("msg_key"),
        feed.with_raw_field(feed.json_with_nulls(*cols), "raw_data", F.col("raw_data")).alias("value"),
    )


def encode_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Enriched raw lines serialised for the enriched feed."""
    return encode_enriched(enrich_lines(read_table(spark, tables, "sample_rows")))


def read_sample_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw export lines read back from a header CSV, every column as text."""
    return read_export_csv(spark, path)


def union_feeds(feeds: list[DataFrame]) -> DataFrame:
    """Merge regional feeds by column name, missing columns as null, duplicates kept."""
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)
    return merged.select("line_no", "producer_region", *[F.col(c).cast("string") for c in LINE_COLUMNS])


def region_feed_messages(lines: DataFrame, limit: int | None = None, clock=None) -> DataFrame:
    """Route, order, stamp and key raw lines as region feed messages."""
    stamp = clock if clock is not None else F.current_timestamp()
    routed = lines.withColumns({
        "producer_region": producer_region(F.col("sampling_point_notation")),
        "__t": parse_sample_time(F.col("sample_date_time")),
    })
    ordered = time_then_line_position(routed, "__t", "line_no", ["producer_region"], "send_order")
    if limit:
        ordered = ordered.filter(F.col("send_order") <= F.lit(limit))
    stamp_text = F.concat(iso_text(stamp), F.lit("."),
                          F.lpad(F.pmod(F.unix_micros(stamp), F.lit(1_000_000)).cast("string"), 6, "0"),
                          F.lit("+00:00"))
    payload = feed.line_payload(ordered, [F.col("producer_region").alias("_producer_region"),
                                          stamp_text.alias("_producer_timestamp")])
    return ordered.select(
        "producer_region", "send_order", "line_no",
        message_key(F.col("sampling_point_notation"), F.col("sampling_point_uri"),
                    F.col("measurement_id")).alias("msg_key"),
        payload.alias("payload"))


def produce_region_feeds(spark: SparkSession, tables: str, limit: int | None = None,
                         feed_dir: str | None = None) -> DataFrame:
    """Publish each region's lines, in replay order, to its own feed; return the merged feed."""
    out = feed_dir or new_run_dir(spark, "raw_feed")
    messages = region_feed_messages(read_table(spark, tables, "sample_rows"), limit)
    order = ["producer_region", "send_order"]
    feed.publish(messages.repartitionByRange(*order).sortWithinPartitions(*order), out, partition_by=["producer_region"])
    return spark.read.parquet(out).select("producer_region", "send_order", "line_no", "msg_key", "payload")


def single_feed_messages(lines: DataFrame) -> DataFrame:
    """Every line in file order, keyed by its id (else its position), as JSON."""
    ordered = line_position(lines, "line_no", "send_order")
    key = first_present(F.col("measurement_id"), F.col("send_order").cast("string"))
    return ordered.select("send_order", "line_no", key.alias("msg_key"),
                          feed.line_payload(ordered).alias("payload"))


def produce_single_feed(spark: SparkSession, tables: str, feed_dir: str | None = None) -> DataFrame:
    """Publish every raw line, in file order, to the single-process feed; return it."""
    out = feed_dir or new_run_dir(spark, "single_feed")
    messages = single_feed_messages(read_table(spark, tables, "sample_rows"))
    feed.publish(messages.repartitionByRange("send_order").sortWithinPartitions("send_order"), out)
    return spark.read.parquet(out)
