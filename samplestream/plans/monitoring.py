"""Reports that watch the data and the models: breaches, prediction errors and export quality.

The SQL constants state the same results for DuckDB over views named after
the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from samplestream.functions.numbers import clean_double, is_finite
from samplestream.functions.regions import producer_region
from samplestream.functions.times import month_start, parse_sample_time
from samplestream.operators import rules
from samplestream.operators.enrich import enrich_lines
from samplestream.operators.episodes import violation_runs
from samplestream.plans.lines_sql import export_quality_statement
from samplestream.sources.tables import read_table


def station_violation_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Violations per station and month, with their share of the readings that were checked.

    A reading counts as checked when it is flagged, or is unflagged and carries
    the details of a check: without a limit or a value there are none.
    """
    timed = read_table(spark, tables, "measurements").filter(F.col("sample_time").isNotNull())
    passed = ~F.col("violation") & F.col("violations").isNotNull()
    counts = timed.groupBy("sampling_point", month_start(F.col("sample_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("violation") | passed).alias("checked"),
        F.count_if("violation").alias("violations"))
    return counts.withColumn("violation_rate", F.try_divide("violations", "checked"))


STATION_VIOLATION_RATES_SQL = """
SELECT sampling_point, month, readings, checked, violations,
       CASE WHEN checked > 0 THEN violations / checked END AS violation_rate
FROM (
    SELECT sampling_point, date_trunc('month', sample_time AT TIME ZONE 'UTC')::DATE AS month, count(*) AS readings,
           count(*) FILTER (violation OR (NOT violation AND violations IS NOT NULL)) AS checked,
           count(*) FILTER (violation) AS violations
    FROM (SELECT * REPLACE (sample_time::TIMESTAMPTZ AS sample_time) FROM measurements)
    WHERE sample_time IS NOT NULL GROUP BY ALL)
"""


def prediction_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Bias, mean absolute and root mean squared error of stored predictions per model and month."""
    pairs = read_table(spark, tables, "measurements").filter(
        is_finite(F.col("value")) & is_finite(F.col("predicted_value")))
    error = F.col("predicted_value") - F.col("value")
    return pairs.groupBy("predicted_model", month_start(F.col("sample_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"))


PREDICTION_ERRORS_SQL = """
SELECT predicted_model, date_trunc('month', sample_time::TIMESTAMPTZ AT TIME ZONE 'UTC')::DATE AS month,
       count(*) AS readings, avg(predicted_value - value) AS bias, avg(abs(predicted_value - value)) AS mae,
       sqrt(avg(power(predicted_value - value, 2))) AS rmse
FROM measurements WHERE isfinite(value) AND isfinite(predicted_value) GROUP BY ALL
"""


def violation_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Successive violations of one substance at one station, joined into episodes.

    Stored values are checked against the limits anew.  An episode ends with the
    next compliant reading, however late that comes.
    """
    readings = read_table(spark, tables, "measurements").filter(
        F.col("sample_time").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value")).select(
        "id", F.coalesce("sampling_point", "region").alias("station"), "determinand", "sample_time", "value")
    checked = rules.check_limits(readings, read_table(spark, tables, "limits")).filter(F.col("limit").isNotNull())
    return violation_runs(checked)


VIOLATION_EPISODES_SQL = """
WITH checked AS (
    SELECT m.id, coalesce(m.sampling_point, m.region) AS station, m.determinand, m.sample_time,
           CASE WHEN l."limit" > 0 THEN m.value / l."limit" END AS severity
    FROM measurements m JOIN limits l ON m.determinand = l.determinand
    WHERE m.sample_time IS NOT NULL AND m.value IS NOT NULL AND NOT isnan(m.value)),
runs AS (
    SELECT *, coalesce(severity >= 1, false) AS violating,
           coalesce(count(*) FILTER (NOT coalesce(severity >= 1, false)) OVER (
               PARTITION BY station, determinand ORDER BY sample_time, id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
    FROM checked)
SELECT arg_min(id, (sample_time, id)) FILTER (violating) AS first_id, station, determinand,
       min(sample_time) FILTER (violating) AS started_at, max(sample_time) FILTER (violating) AS last_at,
       count(*) FILTER (violating) AS readings, max(severity) FILTER (violating) AS peak_severity,
       max(sample_time) FILTER (NOT violating) AS ended_at
FROM runs GROUP BY station, determinand, run HAVING count(*) FILTER (violating) > 0
"""


def export_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Missing and unreadable results, times and coordinates of the raw export per producer region."""
    lines = read_table(spark, tables, "sample_rows")
    readers = {"result": clean_double, "sample_date_time": parse_sample_time,
               "sampling_point_easting": clean_double, "sampling_point_northing": clean_double}
    counts = [F.count(F.lit(1)).alias("lines")]
    for field, read in readers.items():
        text = F.coalesce(F.col(field), F.lit(""))
        counts.append(F.struct(
            F.lit(field).alias("field"), F.count_if(text == "").alias("missing"),
            F.count_if((text != "") & read(F.col(field)).isNull()).alias("unreadable")).alias(field))
    regions = lines.groupBy(producer_region(F.col("sampling_point_notation")).alias("producer_region")).agg(*counts)
    return regions.select("producer_region", "lines", F.explode(F.array(*readers)).alias("f")) \
        .select("producer_region", "f.field", "lines", "f.missing", "f.unreadable")


EXPORT_QUALITY_SQL = export_quality_statement()


# Keeps the rank of a quantile right to about 0.1 per cent.
SKETCH_SIZE = 8192


def delivery_delays(spark: SparkSession, tables: str) -> DataFrame:
    """Seconds from sampling to storage per producer region and month, and per region over all months.

    Each month's delays are summed up in a quantile sketch.  The sketches of a
    region merge into its overall row, so the readings are read once.
    """
    stored = read_table(spark, tables, "measurements").filter(F.col("sample_time").isNotNull())
    delay = (F.unix_micros("inserted_at") - F.unix_micros("sample_time")) / F.lit(1e6)
    months = stored.select("producer_region", month_start(F.col("inserted_at")).alias("month"), delay.alias("delay")) \
        .groupBy("producer_region", "month").agg(
            F.count(F.lit(1)).alias("readings"), F.max("delay").alias("max_delay"), F.kll_sketch_agg_double("delay", SKETCH_SIZE).alias("sketch"))
    regions = months.groupBy("producer_region").agg(
        F.sum("readings").alias("readings"), F.max("max_delay").alias("max_delay"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    rows = months.unionByName(regions.withColumn("month", F.lit(None).cast("date")))
    return rows.select("producer_region", "month", "readings",
                       *[F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name)
                         for name, share in (("median_delay", 0.5), ("p99_delay", 0.99))], "max_delay")


def result_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that give an id another value than its line before, with the violation status of both."""
    lines = enrich_lines(read_table(spark, tables, "sample_rows")).filter(F.col("value").isNotNull())
    checked = rules.check_limits(lines.select("line_no", "id", "determinand", "value"), read_table(spark, tables, "limits"))
    same_id = Window.partitionBy("id").orderBy("line_no")
    return checked.select(
        "line_no", "id", "determinand", F.lag("value").over(same_id).alias("old_value"), F.col("value").alias("new_value"),
        F.lag("is_violation").over(same_id).alias("old_violation"), F.col("is_violation").alias("new_violation")) \
        .filter(F.col("old_value") != F.col("new_value"))
