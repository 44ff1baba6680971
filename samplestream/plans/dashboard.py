"""Dashboard panels and summaries over the stored measurement table.

Each panel is a function of the stored table and explicit time bounds (UTC).
The SQL constants state the same results for DuckDB over views named after
the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplestream.functions.times import utc_timestamp
from samplestream.operators import reports
from samplestream.operators.hourly import groups_of, refreshed
from samplestream.schemas import TARGET_DETERMINAND
from samplestream.session import new_run_dir
from samplestream.sources import store
from samplestream.sources.tables import bounded_broadcast, read_table

DEFAULT_START = "2024-09-01 00:00:00"
SERIES_START = "2024-06-01 00:00:00"
SERIES_END = "2024-07-01 00:00:00"
RECENT_START = "2024-12-01 00:00:00"
TRAINING_THRESHOLD = 500
TOP_DETERMINANDS = 10
RECENT_ROWS = 50


def _stored(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "measurements")


def _target(df: DataFrame) -> DataFrame:
    return df.filter(F.col("determinand") == F.lit(TARGET_DETERMINAND))


def total_violations(spark: SparkSession, tables: str, start: str = DEFAULT_START) -> DataFrame:
    """Stored readings flagged as violations with sample_time at or after ``start``."""
    df = _stored(spark, tables).filter((F.col("violation") == F.lit(True))
                                       & (F.col("sample_time") >= utc_timestamp(start)))
    return df.agg(F.count(F.lit(1)).alias("total_violations"))


TOTAL_VIOLATIONS_SQL = """
SELECT count(*)::BIGINT AS total_violations FROM measurements
WHERE violation AND sample_time >= TIMESTAMPTZ '2024-09-01 00:00:00+00'
"""


def total_records(spark: SparkSession, tables: str, start: str = DEFAULT_START) -> DataFrame:
    """Stored readings with sample_time at or after ``start``."""
    df = _stored(spark, tables).filter(F.col("sample_time") >= utc_timestamp(start))
    return df.agg(F.count(F.lit(1)).alias("total_records"))


TOTAL_RECORDS_SQL = """
SELECT count(*)::BIGINT AS total_records FROM measurements
WHERE sample_time >= TIMESTAMPTZ '2024-09-01 00:00:00+00'
"""


def top_determinands(spark: SparkSession, tables: str, start: str = DEFAULT_START,
                     k: int = TOP_DETERMINANDS) -> DataFrame:
    """The ``k`` determinands with the highest average value since ``start``.

    Null averages rank first (as a database sorting descending would put
    them), ties by determinand with null first.
    """
    per = (_stored(spark, tables).filter(F.col("sample_time") >= utc_timestamp(start))
           .groupBy("determinand").agg(F.avg("value").alias("avg_value")))
    ranked = reports.top_k(per, k, [F.col("avg_value").desc_nulls_first(),
                                    F.col("determinand").asc_nulls_first()])
    return ranked.select("rank", "determinand", "avg_value")


TOP_DETERMINANDS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY avg_value DESC NULLS FIRST, determinand ASC NULLS FIRST) AS INTEGER) AS rank,
         determinand, avg_value
  FROM (SELECT determinand, avg(value) AS avg_value FROM measurements
        WHERE sample_time >= TIMESTAMPTZ '2024-09-01 00:00:00+00' GROUP BY determinand) g
) r WHERE rank <= 10
"""


def series_summary(spark: SparkSession, tables: str, start: str = SERIES_START,
                   end: str = SERIES_END) -> DataFrame:
    """Points, mean and maximum of the BOD ATU series between two inclusive times."""
    df = _target(_stored(spark, tables)).filter(
        F.col("sample_time").between(utc_timestamp(start), utc_timestamp(end)))
    return df.agg(F.count(F.lit(1)).alias("points"), F.avg("value").alias("mean_value"),
                  F.max("value").alias("max_value"))


SERIES_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS points, avg(value) AS mean_value, max(value) AS max_value
FROM measurements
WHERE determinand = 'BOD ATU'
  AND sample_time BETWEEN TIMESTAMPTZ '2024-06-01 00:00:00+00' AND TIMESTAMPTZ '2024-07-01 00:00:00+00'
"""


def value_series(spark: SparkSession, tables: str, start: str = SERIES_START,
                 end: str = SERIES_END) -> DataFrame:
    """The BOD ATU series between two inclusive times, positioned by (time, id).

    The position comes from a range-partitioned global sort (no single-task
    window): each row's position is the count of rows in earlier sort
    partitions plus its index within its own partition.
    """
    df = _target(_stored(spark, tables)).filter(
        F.col("sample_time").between(utc_timestamp(start), utc_timestamp(end)))
    from samplestream.operators.ordering import global_position
    ranked = global_position(df.select("id", "sample_time", "value"), ["sample_time", "id"], "position")
    return ranked.select("position", "id", F.col("sample_time").alias("time"), "value")


VALUE_SERIES_SQL = """
SELECT row_number() OVER (ORDER BY sample_time, id)::BIGINT AS position, id, sample_time AS time, value
FROM measurements
WHERE determinand = 'BOD ATU'
  AND sample_time BETWEEN TIMESTAMPTZ '2024-06-01 00:00:00+00' AND TIMESTAMPTZ '2024-07-01 00:00:00+00'
"""


def hourly_aggregate(spark: SparkSession, tables: str, table_dir: str | None = None) -> DataFrame:
    """Write the table of hourly averages, minima and maxima per determinand, and read it back."""
    target = table_dir or f"{new_run_dir(spark, 'hourly_aggregate')}/hourly"
    reports.hourly_aggregate(_stored(spark, tables)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


HOURLY_AGGREGATE_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, sample_time, 'UTC') AS window_start, determinand,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM measurements WHERE sample_time IS NOT NULL
GROUP BY ALL
"""


def hourly_table_refresh(spark: SparkSession, tables: str, store_dir: str | None = None,
                         changes: DataFrame | None = None) -> DataFrame:
    """The hourly table after the change log, or after ``changes``, with the groups that were renewed.

    ``store_dir`` keeps versions of the readings and of their hourly table; a later
    run continues from the newest ones.  Readers take the newest complete
    version of the hourly table.
    """
    target = store_dir or new_run_dir(spark, "hourly_table_refresh")
    readings, hours = f"{target}/readings", f"{target}/hourly"
    stored = _stored(spark, tables) if store.current_version(spark, readings) is None else store.read_current(spark, readings)
    if store.current_version(spark, hours) is None:
        hourly = reports.hourly_aggregate(stored).withColumn("renewed", F.lit(False))
        hourly.write.mode("errorifexists").parquet(store.next_version(spark, hours))
    log = (read_table(spark, tables, "measurement_changes") if changes is None else changes).filter(F.col("id").isNotNull())

    work = new_run_dir(spark, "hourly_changes")
    stored.join(bounded_broadcast(log.select("id").distinct()), "id", "left_semi").write.parquet(f"{work}/before")
    before = spark.read.schema(store.MEASUREMENT_SCHEMA).parquet(f"{work}/before")
    store.merge_coalesce(before, log).write.parquet(f"{work}/after")
    after = spark.read.schema(store.MEASUREMENT_SCHEMA).parquet(f"{work}/after")
    groups = groups_of(before).unionByName(groups_of(after)).distinct()
    groups.write.parquet(f"{work}/groups")
    table = spark.read.parquet(store.current_version(spark, hours))
    path = store.next_version(spark, hours)
    refreshed(table, stored, before, after, spark.read.schema(groups.schema).parquet(f"{work}/groups")) \
        .write.mode("errorifexists").parquet(path)
    store.write_version(stored.join(bounded_broadcast(after.select("id")), "id", "left_anti").unionByName(after), spark, readings)
    return spark.read.parquet(path)


HOURLY_TABLE_REFRESH_SQL = """
WITH newest AS (
    SELECT id, arg_max(sample_time, seq) FILTER (sample_time IS NOT NULL) AS sample_time,
           arg_max(determinand, seq) FILTER (determinand IS NOT NULL) AS determinand,
           arg_max(value, seq) FILTER (value IS NOT NULL) AS value
    FROM measurement_changes WHERE id IS NOT NULL GROUP BY id),
merged AS (
    SELECT coalesce(n.sample_time, m.sample_time) AS sample_time, coalesce(n.determinand, m.determinand) AS determinand,
           coalesce(n.value, m.value) AS value, n.id IS NOT NULL AS touched
    FROM measurements m FULL JOIN newest n ON m.id = n.id),
groups AS (
    SELECT sample_time, determinand, touched FROM merged
    UNION ALL SELECT sample_time, determinand, true FROM measurements WHERE id IN (SELECT id FROM newest)),
renewed AS (
    SELECT DISTINCT time_bucket(INTERVAL 1 HOUR, sample_time, 'UTC') AS window_start, determinand
    FROM groups WHERE touched AND sample_time IS NOT NULL),
hourly AS (
    SELECT time_bucket(INTERVAL 1 HOUR, sample_time, 'UTC') AS window_start, determinand,
           avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
    FROM merged WHERE sample_time IS NOT NULL GROUP BY ALL)
SELECT h.*, r.window_start IS NOT NULL AS renewed
FROM hourly h LEFT JOIN renewed r ON h.window_start = r.window_start AND h.determinand IS NOT DISTINCT FROM r.determinand
"""


def hourly_series(spark: SparkSession, tables: str, start: str = RECENT_START) -> DataFrame:
    """Hourly BOD ATU aggregates from ``start``, ascending.

    The determinand filter is applied before aggregating, which gives the same
    groups as filtering the hourly table and reads only the target rows.
    """
    agg = reports.hourly_aggregate(_target(_stored(spark, tables)))
    return (agg.filter(F.col("window_start") >= utc_timestamp(start))
            .select(F.col("window_start").alias("time"), "avg_value", "min_value", "max_value")
            .orderBy("time"))


HOURLY_SERIES_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, sample_time, 'UTC') AS time,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM measurements
WHERE sample_time IS NOT NULL AND determinand = 'BOD ATU'
GROUP BY 1 HAVING time >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
ORDER BY 1
"""


def recent_records(spark: SparkSession, tables: str, start: str = RECENT_START,
                   k: int = RECENT_ROWS) -> DataFrame:
    """The ``k`` newest stored readings since ``start`` with a YES/NO violation column."""
    df = _stored(spark, tables).filter(F.col("sample_time") >= utc_timestamp(start)).select(
        "id", "sample_time", "sampling_point", "determinand", "value", "predicted_value",
        "predicted_model", "violation")
    ranked = reports.top_k(df, k, [F.col("sample_time").desc(), F.col("id").desc()])
    return ranked.select(
        "rank", "id", "sample_time", "sampling_point", "determinand", "value", "predicted_value",
        "predicted_model",
        F.when(F.col("violation") == F.lit(True), "YES").otherwise("NO").alias("violation"))


RECENT_RECORDS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sample_time DESC, id DESC) AS INTEGER) AS rank,
         id, sample_time, sampling_point, determinand, value, predicted_value, predicted_model,
         CASE WHEN violation THEN 'YES' ELSE 'NO' END AS violation
  FROM measurements WHERE sample_time >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
) r WHERE rank <= 50
"""


def training_readiness(spark: SparkSession, tables: str, threshold: int = TRAINING_THRESHOLD) -> DataFrame:
    """Whether stored history holds enough BOD ATU values to train the forest."""
    df = _target(_stored(spark, tables)).filter(F.col("value").isNotNull())
    return df.agg(F.count(F.lit(1)).alias("target_rows")).withColumn(
        "ready", F.col("target_rows") >= F.lit(threshold))


TRAINING_READINESS_SQL = """
SELECT count(*)::BIGINT AS target_rows, count(*) >= 500 AS ready
FROM measurements WHERE determinand = 'BOD ATU' AND value IS NOT NULL
"""


def throughput_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per streaming run: duration, records, batches, throughput and batch times."""
    return reports.throughput_summary(read_table(spark, tables, "batch_stats"))


THROUGHPUT_SUMMARY_SQL = """
WITH b AS (SELECT run_id, batch_id, started_at, records, batch_seconds,
                  epoch_us(started_at) AS start_us FROM batch_stats),
last AS (SELECT run_id, arg_max(start_us + coalesce(batch_seconds, 0) * 1e6,
                                (start_us, coalesce(batch_seconds, 0))) AS end_us
         FROM b GROUP BY run_id),
agg AS (SELECT run_id, min(start_us) AS first_us, sum(records)::BIGINT AS total_records,
               count(*)::BIGINT AS total_batches, avg(batch_seconds) AS a,
               min(batch_seconds) AS mn, max(batch_seconds) AS mx FROM b GROUP BY run_id)
SELECT agg.run_id,
       round((end_us - first_us) / 1e6, 2) AS duration_seconds,
       total_records, total_batches,
       CASE WHEN end_us = first_us THEN 0.0
            ELSE round(total_records / ((end_us - first_us) / 1e6), 2) END AS throughput_records_per_sec,
       round(coalesce(a, 0), 4) AS avg_batch_time_seconds,
       round(coalesce(mn, 0), 4) AS min_batch_time,
       round(coalesce(mx, 0), 4) AS max_batch_time
FROM agg JOIN last USING (run_id)
"""
