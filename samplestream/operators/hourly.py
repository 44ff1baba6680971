"""Keep an hourly aggregate table right while the readings under it are added to and corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplestream.functions.times import hour_start
from samplestream.operators.reports import hourly_aggregate
from samplestream.sources.tables import bounded_broadcast

GROUP = ["window_start", "determinand"]


def groups_of(readings: DataFrame) -> DataFrame:
    """The hour and determinand of every timed reading."""
    return readings.filter(F.col("sample_time").isNotNull()) \
        .select(hour_start(F.col("sample_time")).alias("window_start"), "determinand")


def _matching(rows: DataFrame, groups: DataFrame, how: str) -> DataFrame:
    same = (F.col("r.window_start") == F.col("g.window_start")) & F.col("r.determinand").eqNullSafe(F.col("g.determinand"))
    return rows.alias("r").join(groups.alias("g"), same, how)


def refreshed(hourly: DataFrame, stored: DataFrame, before: DataFrame, after: DataFrame, groups: DataFrame) -> DataFrame:
    """The hourly table after some readings have changed, with ``renewed`` for the groups that they touch.

    ``before`` and ``after`` are the changed readings in both states, and
    ``groups`` the distinct groups of either.  A minimum cannot be taken back
    out of an aggregate, so the touched groups are aggregated anew, from the
    unchanged rows of ``stored`` in those groups and from ``after``.  All others
    pass through.  Neither the stored nor the hourly table is shuffled as long as
    the changes are few enough to send to every executor.
    """
    first, last = groups.agg(F.min("window_start"), F.max("window_start")).first()
    touched = bounded_broadcast(groups)
    readings = stored.filter(F.col("sample_time").between(
        F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp") + F.expr("INTERVAL 1 HOUR"))) \
        .select("id", hour_start(F.col("sample_time")).alias("window_start"), "determinand", "sample_time", "value")
    changed = bounded_broadcast(before.select("id"))
    unchanged = _matching(readings, touched, "left_semi").join(changed, "id", "left_anti")
    columns = ["sample_time", "determinand", "value"]
    fresh = hourly_aggregate(unchanged.select(*columns).unionByName(after.select(*columns)))
    kept = _matching(hourly, touched, "left_anti").select(*fresh.columns, F.lit(False).alias("renewed"))
    return kept.unionByName(fresh.withColumn("renewed", F.lit(True)))
