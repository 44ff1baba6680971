"""DuckDB statements of the history, feature and as-of jobs' results.

Views: ``measurements``, ``sample_rows``, ``limits``.  Times are compared as
instants and calendar parts are taken in UTC.
"""

from __future__ import annotations

from samplestream.plans.lines_sql import CLEANED_LINES

_SOURCE_ID = ("coalesce(CASE WHEN coalesce(CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'OBJECT' END, "
              "false) THEN nullif(json_extract_string(raw_data, '$.\"@id\"'), '') END, id)")

_ELIGIBLE = ("determinand = 'BOD ATU' AND value IS NOT NULL AND sample_time IS NOT NULL")

READ_HISTORY_SQL = f"""
SELECT id, {_SOURCE_ID} AS source_id, sampling_point, region, sample_time, value
FROM measurements WHERE determinand = 'BOD ATU' AND value IS NOT NULL
"""

LATEST_VALUE_SQL = f"""
SELECT arg_max(id, (sample_time, id)) AS latest_id,
       coalesce(arg_max(value, (sample_time, id)), 0.0) AS latest_value
FROM measurements WHERE {_ELIGIBLE}
"""

_WINDOW = f"""
kept AS (SELECT id, {_SOURCE_ID} AS source_id, sample_time, value FROM measurements
         WHERE {_ELIGIBLE} ORDER BY sample_time DESC, id DESC LIMIT 50000),
lagged AS (SELECT *, coalesce(lag(value) OVER (ORDER BY sample_time, id), 0.0) AS prev_value FROM kept),
features AS (
  SELECT id, epoch_us(sample_time) / 1e6 AS unix_time, prev_value,
         CAST(hour(sample_time AT TIME ZONE 'UTC') AS INTEGER) AS hour,
         CAST(isodow(sample_time AT TIME ZONE 'UTC') - 1 AS INTEGER) AS day_of_week,
         CAST(month(sample_time AT TIME ZONE 'UTC') AS INTEGER) AS month, value
  FROM lagged)"""

TRAINING_WINDOW_SQL = f"""
WITH {_WINDOW}
SELECT row_number() OVER (ORDER BY sample_time, id)::BIGINT AS position, id, source_id, sample_time, value
FROM kept
"""

LAG_FEATURE_SQL = f"WITH {_WINDOW}\nSELECT id, prev_value FROM lagged"

BUILD_FEATURES_SQL = f"WITH {_WINDOW}\nSELECT * FROM features"


def _scaled(c: str) -> str:
    return (f"({c} - avg({c}) OVER ()) / coalesce(nullif(stddev_pop({c}) OVER (), 0), 1.0) AS {c}")


STANDARDIZE_FEATURES_SQL = f"""
WITH {_WINDOW}
SELECT id, {", ".join(_scaled(c) for c in ["unix_time", "prev_value", "hour", "day_of_week", "month"])}, value
FROM features
"""

RUNNING_ZSCORE_SQL = f"""
WITH rows AS (
  SELECT id, coalesce(sampling_point, region) AS model_key, sample_time,
         epoch_us(sample_time) / 1e6 AS x
  FROM measurements WHERE {_ELIGIBLE}),
stats AS (
  SELECT id, model_key, x,
         avg(x) OVER w AS running_mean,
         CASE WHEN count(*) OVER w = 1 THEN 1.0
              ELSE greatest(coalesce(stddev_samp(x) OVER w, 0.0), 1e-6) END AS running_std
  FROM rows
  WINDOW w AS (PARTITION BY model_key ORDER BY sample_time, id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT id, model_key, running_mean, running_std, (x - running_mean) / running_std AS z FROM stats
"""

_HISTORY = f"""
history AS (SELECT sampling_point, region, sample_time, id, value FROM measurements WHERE {_ELIGIBLE}),
probes AS (SELECT line_no, id, sampling_point, region, sample_time, value FROM enriched
           WHERE determinand = 'BOD ATU' AND value IS NOT NULL AND sample_time IS NOT NULL)"""

PREVIOUS_BY_STATION_SQL = f"""
WITH {CLEANED_LINES},{_HISTORY}
SELECT p.line_no,
       (SELECT arg_max(h.value, (h.sample_time, h.id)) FROM history h
        WHERE h.sampling_point = p.sampling_point AND h.sample_time < p.sample_time) AS previous_value
FROM probes p
"""

PREVIOUS_BY_REGION_SQL = f"""
WITH {CLEANED_LINES},{_HISTORY}
SELECT p.line_no, p.region,
       (SELECT arg_max(h.value, (h.sample_time, h.id)) FROM history h
        WHERE h.region = p.region AND h.sample_time < p.sample_time) AS previous_value
FROM probes p WHERE p.sampling_point IS NULL
"""

SCORING_FEATURES_SQL = f"""
WITH {CLEANED_LINES},{_HISTORY}
SELECT p.line_no, epoch_us(p.sample_time) / 1e6 AS unix_time,
       coalesce(CASE WHEN p.sampling_point IS NOT NULL THEN
                  (SELECT arg_max(h.value, (h.sample_time, h.id)) FROM history h
                   WHERE h.sampling_point = p.sampling_point AND h.sample_time < p.sample_time)
                ELSE (SELECT arg_max(h.value, (h.sample_time, h.id)) FROM history h
                      WHERE h.region = p.region AND h.sample_time < p.sample_time) END, 0.0) AS prev_value,
       CAST(hour(p.sample_time AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       CAST(isodow(p.sample_time AT TIME ZONE 'UTC') - 1 AS INTEGER) AS day_of_week,
       CAST(month(p.sample_time AT TIME ZONE 'UTC') AS INTEGER) AS month
FROM probes p
"""

ONLINE_REGRESSION_SQL = f"""
WITH RECURSIVE rows AS (
  SELECT id, coalesce(sampling_point, region) AS model_key, sample_time, value,
         epoch_us(sample_time) / 1e6 AS x
  FROM measurements WHERE {_ELIGIBLE}),
stats AS (
  SELECT *, row_number() OVER w AS step, avg(x) OVER w AS m,
         CASE WHEN count(*) OVER w = 1 THEN 1.0 ELSE greatest(coalesce(stddev_samp(x) OVER w, 0.0), 1e-6) END
           AS sd,
         coalesce(lag(value) OVER (PARTITION BY model_key ORDER BY sample_time, id), 0.0) AS label
  FROM rows
  WINDOW w AS (PARTITION BY model_key ORDER BY sample_time, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
zs AS (SELECT id, model_key, step, (x - m) / sd AS z, label FROM stats),
sgd(model_key, step, w, b) AS (
  SELECT DISTINCT model_key, 0::BIGINT, 0.0::DOUBLE, 0.0::DOUBLE FROM zs
  UNION ALL
  SELECT s.model_key, s.step + 1,
         s.w * (1 - 0.0001 * (0.01 / pow(s.step + 1, 0.25)))
           - (0.01 / pow(s.step + 1, 0.25)) * (s.w * z.z + s.b - z.label) * z.z,
         s.b - (0.01 / pow(s.step + 1, 0.25)) * (s.w * z.z + s.b - z.label)
  FROM sgd s JOIN zs z ON z.model_key IS NOT DISTINCT FROM s.model_key AND z.step = s.step + 1)
SELECT z.id, z.model_key, z.step::BIGINT AS step, z.z, z.label, s.w * z.z + s.b AS predicted_value,
       'online_sgd' AS predicted_model
FROM zs z JOIN sgd s ON s.model_key IS NOT DISTINCT FROM z.model_key AND s.step = z.step
"""
