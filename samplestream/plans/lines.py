"""Jobs over raw export lines: routing, keys, cleaning, parsing, positions, enrichment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samplestream.functions.geo import grid_cell, with_lat_lon
from samplestream.functions.numbers import clean_double, to_int
from samplestream.functions.regions import PREFIX_REGIONS, FALLBACK_REGION, producer_region, region_name
from samplestream.functions.text import first_present
from samplestream.functions.times import parse_sample_time
from samplestream.operators.enrich import enrich_lines, enrich_lines_all
from samplestream.session import new_run_dir
from samplestream.sources.tables import read_table

ALL_REGIONS = PREFIX_REGIONS + [FALLBACK_REGION]


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "sample_rows")


def route_regions(spark: SparkSession, tables: str, regions: list[str] | None = None) -> DataFrame:
    """Producer region (AN, SO, SW, NW by ``XX-`` code prefix, else MD) of each line."""
    out = _lines(spark, tables).select(
        "line_no", producer_region(F.col("sampling_point_notation")).alias("producer_region"))
    out = out.withColumn("region_name", region_name(F.col("producer_region")))
    chosen = regions or ALL_REGIONS
    if set(chosen) != set(ALL_REGIONS):
        out = out.filter(F.col("producer_region").isin(list(chosen)))
    return out


def stamp_provenance(spark: SparkSession, tables: str, clock: Column | None = None) -> DataFrame:
    """Every line with ``_producer_region`` and the UTC time it is stamped."""
    lines = _lines(spark, tables)
    return lines.select(
        *lines.columns,
        producer_region(F.col("sampling_point_notation")).alias("_producer_region"),
        (clock if clock is not None else F.current_timestamp()).cast("timestamp").alias("_producer_timestamp"))


def message_key(notation: Column, uri: Column, measurement_id: Column) -> Column:
    return first_present(notation, uri, measurement_id)


def message_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Partition key of each raw message: station code, else station URI, else id."""
    return _lines(spark, tables).select(
        "line_no",
        message_key(F.col("sampling_point_notation"), F.col("sampling_point_uri"),
                    F.col("measurement_id")).alias("msg_key"))


def clean_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Result and grid coordinates cleaned to doubles and truncated integers."""
    lines = _lines(spark, tables)
    e = clean_double(F.col("sampling_point_easting"))
    n = clean_double(F.col("sampling_point_northing"))
    return lines.select(
        "line_no",
        clean_double(F.col("result")).alias("result_value"),
        e.alias("easting_value"), n.alias("northing_value"),
        to_int(e).alias("easting_int"), to_int(n).alias("northing_int"))


def normalize_times(spark: SparkSession, tables: str) -> DataFrame:
    """Sample time texts parsed to UTC timestamps; unreadable gives null, row kept."""
    return _lines(spark, tables).select(
        "line_no", parse_sample_time(F.col("sample_date_time")).alias("sample_time"))


def geolocate(spark: SparkSession, tables: str) -> DataFrame:
    """Latitude and longitude from grid easting and northing (no datum shift)."""
    lines = _lines(spark, tables).select("line_no", "sampling_point_easting", "sampling_point_northing")
    return with_lat_lon(lines, "sampling_point_easting", "sampling_point_northing") \
        .select("line_no", "latitude", "longitude")


def grid_cells(spark: SparkSession, tables: str) -> DataFrame:
    """10 km grid square name of each line, the fallback region."""
    return _lines(spark, tables).select(
        "line_no", grid_cell(F.col("sampling_point_easting"), F.col("sampling_point_northing")).alias("grid_cell"))


def assign_region(spark: SparkSession, tables: str) -> DataFrame:
    """Station name or code, and the region: the station, else its grid square."""
    lines = _lines(spark, tables)
    sp = first_present(F.col("sampling_point_label"), F.col("sampling_point_notation"))
    return lines.select(
        "line_no", sp.alias("sampling_point"),
        F.coalesce(sp, grid_cell(F.col("sampling_point_easting"), F.col("sampling_point_northing"))).alias("region"))


def enrich_readings(spark: SparkSession, tables: str, quarantine_dir: str | None = None) -> DataFrame:
    """Enriched readings of every storable line.

    Rejected lines (no id, or an unstorable coordinate) are left out and written
    to ``quarantine_dir``, a new run folder by default; :func:`line_quarantine`
    returns them.
    """
    target = quarantine_dir or f"{new_run_dir(spark, 'enrich_readings')}/quarantine"
    line_quarantine(spark, tables).write.mode("append").parquet(target)
    return enrich_lines(_lines(spark, tables))


def line_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that cannot be stored: no id, or an infinite or out-of-range coordinate."""
    return (enrich_lines_all(_lines(spark, tables)).filter(F.col("reject_reason").isNotNull())
            .select("line_no", "id", F.col("reject_reason").alias("reason"), "raw_data"))


def region_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per producer region plus a grand total row."""
    routed = _lines(spark, tables).select(producer_region(F.col("sampling_point_notation")).alias("producer_region"))
    counts = routed.groupBy("producer_region").agg(F.count(F.lit(1)).alias("records"))
    total = counts.agg(F.coalesce(F.sum("records"), F.lit(0)).alias("records"))  # a row even for an empty table
    return counts.select("producer_region", F.lit(False).alias("is_total"), "records").unionByName(
        total.select(F.lit(None).cast("string").alias("producer_region"), F.lit(True).alias("is_total"), "records"))
