"""Limit-check jobs over enriched raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplestream.operators import rules
from samplestream.operators.enrich import enrich_lines
from samplestream.functions.times import utc_timestamp
from samplestream.schemas import TARGET_DETERMINAND
from samplestream.sources.tables import read_table

DEFAULT_START = "2024-09-01 00:00:00"


def _enriched(spark: SparkSession, tables: str) -> DataFrame:
    return enrich_lines(read_table(spark, tables, "sample_rows"))


def _limits(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "limits")


def _checked(spark: SparkSession, tables: str) -> DataFrame:
    return rules.check_limits(_enriched(spark, tables), _limits(spark, tables))


def attach_limits(spark: SparkSession, tables: str) -> DataFrame:
    """Each enriched line with its limit (null without a limit or a value)."""
    return rules.attach_limits(_enriched(spark, tables), _limits(spark, tables)) \
        .select("line_no", "determinand", "value", "limit")


def classify_limits(spark: SparkSession, tables: str) -> DataFrame:
    """Severity, level and violation flag of each enriched line."""
    return _checked(spark, tables).select("line_no", "determinand", "value", "limit", "severity",
                                          "violation_level", "is_violation")


def classify_strict(spark: SparkSession, tables: str) -> DataFrame:
    """The strict five-limit rule: violation strictly above the limit, else unknown."""
    return rules.classify_strict(_enriched(spark, tables), _limits(spark, tables)) \
        .select("line_no", "determinand", "value", "limit", "violation")


def violation_events(spark: SparkSession, tables: str) -> DataFrame:
    """A limit-check event for every line with a limit and a value."""
    return rules.violation_events(_checked(spark, tables)).select(
        "line_no", "id", "sampling_point", "sample_time", "determinand", "value", "unit", "limit",
        "severity", "is_violation", "violation_level", "region", "producer_region", "latitude", "longitude")


def violation_details(spark: SparkSession, tables: str) -> DataFrame:
    """Stored violation flag and one-entry violations map of each line."""
    return rules.violation_details(_checked(spark, tables)).select("line_no", "id", "violation", "violations")


def critical_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines at or above their limit."""
    return rules.critical_alerts(_checked(spark, tables)).select(
        "line_no", "sampling_point", "determinand", "value", "limit", "severity")


def select_target_rows(enriched: DataFrame) -> DataFrame:
    """Readings of the predicted determinand with a value and a time."""
    return enriched.filter((F.col("determinand") == F.lit(TARGET_DETERMINAND))
                           & F.col("value").isNotNull() & F.col("sample_time").isNotNull())


def select_target(spark: SparkSession, tables: str) -> DataFrame:
    """Enriched BOD ATU lines with both a value and a sample time."""
    return select_target_rows(_enriched(spark, tables)).select(
        "line_no", "id", "sampling_point", "region", "sample_time", "value")


def violations_from_raw(spark: SparkSession, tables: str, start: str = DEFAULT_START) -> DataFrame:
    """Violations counted straight from raw lines since ``start`` (UTC)."""
    checked = _checked(spark, tables)
    return checked.agg(F.count_if(F.col("is_violation") & (F.col("sample_time") >= utc_timestamp(start)))
                       .alias("total_violations"))


def stage_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Counters of processed messages, critical and warning readings and predicted readings."""
    checked = _checked(spark, tables)
    is_target = ((F.col("determinand") == F.lit(TARGET_DETERMINAND)) & F.col("value").isNotNull()
                 & F.col("sample_time").isNotNull())
    return checked.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("violation_level") == "critical").alias("critical_count"),
        F.count_if(F.col("violation_level") == "warning").alias("warning_count"),
        F.count_if(is_target).alias("target_count"),
    )
