"""Regulatory limit checks.

Limits attach by exact determinand text through a size-checked broadcast
join.  ``severity = value / limit`` in double arithmetic; ``critical`` at or
above 1.0, ``warning`` at or above 0.8, otherwise ``none``.  The unit is never
consulted.  The strict single-process rule uses five limits only and flags a
violation strictly above the limit, unknown when limit or value is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplestream.schemas import VIOLATION_ENTRY
from samplestream.sources.tables import bounded_broadcast

CRITICAL_RATIO = 1.0
WARNING_RATIO = 0.8

# Determinands checked by the strict single-process rule.
STRICT_DETERMINANDS = ["BOD ATU", "Ammonia (N)", "Oil", "Grs Vs", "Lead - as Pb"]


def attach_limits(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Left-join each reading to its limit; the limit is null when the value is null."""
    lim = bounded_broadcast(limits.select(F.col("determinand").alias("__lim_det"),
                                          F.col("limit").alias("__lim")))
    out = readings.join(lim, readings["determinand"] == lim["__lim_det"], "left")
    return (out.withColumn("limit", F.when(F.col("value").isNotNull(), F.col("__lim")))
            .drop("__lim_det", "__lim"))


def classify(with_limits: DataFrame) -> DataFrame:
    """Add severity, violation_level and is_violation to rows carrying ``limit``."""
    sev = F.when(F.col("limit").isNotNull() & (F.col("limit") > 0) & F.col("value").isNotNull(),
                 F.col("value").cast("double") / F.col("limit").cast("double"))
    out = with_limits.withColumn("severity", sev)
    s = F.col("severity")
    return out.withColumns({
        "violation_level": F.when(s >= CRITICAL_RATIO, "critical").when(s >= WARNING_RATIO, "warning")
                            .otherwise("none"),
        "is_violation": F.coalesce(s >= CRITICAL_RATIO, F.lit(False)),
    })


def check_limits(readings: DataFrame, limits: DataFrame) -> DataFrame:
    return classify(attach_limits(readings, limits))


def classify_strict(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Strict rule: violation when value / limit > 1; null without limit or value."""
    strict = limits.filter(F.col("determinand").isin(STRICT_DETERMINANDS))
    out = attach_limits(readings, strict)
    ratio = F.col("value").cast("double") / F.col("limit").cast("double")
    return out.withColumn("violation", F.when(F.col("limit").isNotNull() & F.col("value").isNotNull(),
                                              ratio > 1.0))


def violation_events(classified: DataFrame) -> DataFrame:
    """Rows with a limit and a value, compliant ones included."""
    return classified.filter(F.col("limit").isNotNull() & F.col("value").isNotNull())


def violation_details(classified: DataFrame) -> DataFrame:
    """Add ``violation`` and the one-entry ``violations`` map keyed by determinand."""
    entry = F.struct(
        F.col("value").cast("double").alias("value"),
        F.col("limit").cast("double").alias("limit"),
        F.col("severity").alias("severity"),
        F.col("is_violation").alias("is_violation"),
        F.col("violation_level").alias("level"),
    ).cast(VIOLATION_ENTRY)
    has_entry = F.col("limit").isNotNull() & F.col("value").isNotNull() & F.col("determinand").isNotNull()
    return classified.withColumns({
        "violation": F.col("is_violation"),
        "violations": F.when(has_entry, F.create_map(F.col("determinand"), entry)),
    })


def critical_alerts(classified: DataFrame) -> DataFrame:
    """Readings at or above their limit, with a printable alert line."""
    return (classified.filter(F.col("violation_level") == "critical")
            .withColumn("alert", F.format_string("CRITICAL %s = %s (limit %s, severity %.2f) at %s",
                                                 F.col("determinand"), F.col("value"), F.col("limit"),
                                                 F.col("severity"), F.col("sampling_point"))))
