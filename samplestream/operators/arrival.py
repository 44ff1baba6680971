"""The last value known at a station when a record arrived.

A record knows the readings that arrived before it.  Among those of its
station, the one with the latest sample time before its own counts.  Both
conditions are inequalities, so a window cannot answer this; a sorted list per
station can, if rows come in order of arrival.  To keep a busy station out of
one task, the work is cut by (station, day):

1. within a day, rows go through the sorted list in order of arrival;
2. a record that finds nothing there looks for the latest earlier day of which
   a reading had arrived; days go through the same list, by their first arrival;
3. in that day a running maximum over arrivals gives the value.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors then need only PyArrow

DAY_MICROS = 86_400_000_000
FOUND = "row_id string, found_at long, found_value double"


def _latest_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per asking row the latest ``at`` before its own among the rows that came before it under the same key.

    Rows come sorted by key and arrival.  Of rows with equal ``at`` the last one counts.
    """
    key, times, values = None, [], {}
    for batch in batches:
        out = []
        for its_key, at, value, known, row_id in zip(*(batch.column(c).to_pylist() for c in ("key", "at", "value", "known", "row_id"))):
            if its_key != key:
                key, times, values = its_key, [], {}
            if row_id is not None:
                place = bisect_left(times, at)
                found = times[place - 1] if place else None
                out.append((row_id, found, values.get(found)))
            if known:
                if at not in values:
                    insort(times, at)
                values[at] = value
        columns = list(zip(*out)) or [[], [], []]
        yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.int64(), pa.float64()))],
                              ["row_id", "found_at", "found_value"])


def _search(rows: DataFrame) -> DataFrame:
    return rows.repartition("key").sortWithinPartitions("key", "arrival").select("key", "at", "value", "known", "row_id") \
        .mapInArrow(_latest_known, FOUND)


def previous_known(records: DataFrame, history: DataFrame) -> DataFrame:
    """``row_id``, ``previous_time`` and ``previous_value`` of every record; both null when it knows no earlier reading.

    Both tables have ``station``, ``sample_time``, ``value`` and ``arrival``, any
    sortable column that ranks all rows by arrival; ``records`` also has a unique
    ``row_id``.  Records know each other too.
    """
    columns = ["station", F.unix_micros("sample_time").alias("at"), F.col("value").cast("double").alias("value"), "arrival"]
    rows = records.select(F.col("row_id").cast("string").alias("row_id"), *columns) \
        .unionByName(history.select(F.lit(None).cast("string").alias("row_id"), *columns)) \
        .filter(F.col("station").isNotNull() & F.col("at").isNotNull()) \
        .withColumns({"day": F.floor(F.col("at") / DAY_MICROS), "known": F.lit(True)})

    same_day = _search(rows.withColumn("key", F.struct("station", "day").cast("string")))
    asking = rows.join(same_day.filter("found_at IS NULL").select("row_id"), "row_id").select("row_id", "station", "day", "arrival")
    days = rows.groupBy("station", "day").agg(F.min("arrival").alias("arrival"))
    nothing, number = F.lit(None).cast("string"), F.lit(0.0)
    earlier_day = _search(
        days.select(F.col("station").alias("key"), F.col("day").alias("at"), number.alias("value"), "arrival", F.lit(True).alias("known"),
                    nothing.alias("row_id"))
        .unionByName(asking.select(F.col("station").alias("key"), F.col("day").alias("at"), number.alias("value"), "arrival",
                                   F.lit(False).alias("known"), "row_id"))).filter("found_at IS NOT NULL")

    probes = asking.join(earlier_day.select("row_id", "found_at"), "row_id").select("row_id", "station", F.col("found_at").alias("day"), "arrival")
    wanted = probes.select("station", "day").distinct()
    known = rows.join(wanted, ["station", "day"], "left_semi").select(
        nothing.alias("row_id"), "station", "day", "arrival", F.struct("at", "arrival", "value").alias("reading"))
    arrived = Window.partitionBy("station", "day").orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    other_day = known.unionByName(probes, allowMissingColumns=True).withColumn("best", F.max("reading").over(arrived)) \
        .filter("row_id IS NOT NULL").select("row_id", F.col("best.at").alias("found_at"), F.col("best.value").alias("found_value"))
    return same_day.filter("found_at IS NOT NULL").unionByName(other_day).select(
        "row_id", F.timestamp_micros("found_at").alias("previous_time"), F.col("found_value").alias("previous_value"))
