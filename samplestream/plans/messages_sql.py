"""DuckDB statements of the feed decoding jobs' results over a view named ``feed_messages``."""

from __future__ import annotations

from samplestream.schemas import DECODED_FIELDS_ORDER

_OBJECT = "coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)"


def _field(key: str) -> str:
    return f"CASE WHEN {_OBJECT} THEN json_extract_string(payload, '$.\"{key}\"') END"


def _first(*keys: str) -> str:
    return "coalesce(" + ", ".join(f"nullif({_field(k)}, '')" for k in keys) + ")"


_DISTINCT = "records AS (SELECT DISTINCT * FROM feed_messages)"

DECODE_MESSAGES_SQL = f"""
WITH {_DISTINCT}
SELECT feed_partition, msg_offset, broker_time, NOT {_OBJECT} AS corrupt, payload AS raw_json,
       {", ".join(f"{_field(key)} AS {name}" for name, key in DECODED_FIELDS_ORDER)}
FROM records
"""

RESOLVE_FIELDS_SQL = f"""
WITH {_DISTINCT}
SELECT feed_partition, msg_offset,
       {_first("@id", "id")} AS id,
       {_first("sample.samplingPoint.label", "sample.samplingPoint.notation", "sampling_point")} AS sampling_point,
       {_first("sample.sampleDateTime", "sampleDateTime", "sample_time")} AS sample_time_text,
       {_first("determinand.label", "determinand")} AS determinand,
       {_first("determinand.unit.label", "unit")} AS unit,
       {_first("sample.samplingPoint.easting", "easting")} AS easting_text,
       {_first("sample.samplingPoint.northing", "northing")} AS northing_text,
       {_first("result")} AS result_text,
       {_first("_producer_region")} AS producer_region
FROM records WHERE {_OBJECT}
"""


def _clean_int_outside(text: str) -> str:
    from samplestream.plans.lines_sql import _clean
    d = _clean(text)
    return f"({d} >= 2147483648.0 OR {d} <= -2147483649.0)"


QUARANTINE_REJECTS_SQL = f"""
WITH {_DISTINCT},
fields AS (
  SELECT feed_partition, msg_offset, payload, {_OBJECT} AS is_object,
         {_first("@id", "id")} AS id,
         {_first("sample.samplingPoint.easting", "easting")} AS e,
         {_first("sample.samplingPoint.northing", "northing")} AS n
  FROM records),
reasons AS (
  SELECT feed_partition, msg_offset, payload,
         CASE WHEN NOT is_object THEN 'bad_json'
              WHEN id IS NULL THEN 'null_id'
              WHEN coalesce({_clean_int_outside("e")}, false) OR coalesce({_clean_int_outside("n")}, false)
                THEN 'bad_coordinates' END AS reason
  FROM fields)
SELECT feed_partition, msg_offset, reason, payload FROM reasons WHERE reason IS NOT NULL
"""


READ_FEED_STREAM_SQL = """
SELECT DISTINCT msg_offset, topic, feed_partition, broker_time, msg_key, payload FROM feed_messages
"""


def _feed_enriched_ctes() -> str:
    """CTEs ``fenriched`` (kept feed records, enriched) and ``fgeo`` (with positions)."""
    from samplestream.plans import lines_sql as L
    time_expr = L._PARSED_TIME.replace("sample_date_time", "sample_time_text")
    grid = L._GRID.replace("sampling_point_easting", "easting_text").replace("sampling_point_northing",
                                                                              "northing_text")
    ge = L._clean("easting_text", commas=False)
    gn = L._clean("northing_text", commas=False)
    return f"""{_DISTINCT},
resolved AS ({RESOLVE_FIELDS_SQL.split("WITH " + _DISTINCT, 1)[1].replace("SELECT feed_partition, msg_offset,",
                                                                         "SELECT feed_partition, msg_offset, payload, broker_time,", 1)}),
fcleaned AS (
  SELECT *, {L._clean("easting_text")} AS easting_value, {L._clean("northing_text")} AS northing_value
  FROM resolved),
fenriched AS (
  SELECT feed_partition, msg_offset, broker_time, coalesce(sampling_point, id) AS msg_key, id, sampling_point,
         {time_expr} AS sample_time, determinand, {L._clean("result_text")} AS value, unit,
         {L._int("easting_value")} AS easting, {L._int("northing_value")} AS northing,
         coalesce(sampling_point, {grid}) AS region, producer_region, payload AS raw_data,
         CASE WHEN isfinite({ge}) THEN {ge} END AS __ge, CASE WHEN isfinite({gn}) THEN {gn} END AS __gn
  FROM fcleaned
  WHERE id IS NOT NULL
    AND NOT coalesce(easting_value >= 2147483648.0 OR easting_value <= -2147483649.0, false)
    AND NOT coalesce(northing_value >= 2147483648.0 OR northing_value <= -2147483649.0, false)),
{L._geo_ctes("fenriched", "__ge", "__gn")}"""


PREPROCESS_STREAM_SQL = f"""
WITH {_feed_enriched_ctes()}
SELECT feed_partition, msg_offset, msg_key, id, sampling_point, sample_time, determinand, value, unit,
       easting, northing, latitude, longitude, region, producer_region, raw_data
FROM geo_out
"""

HOURLY_AGGREGATE_STREAM_SQL = f"""
WITH {_feed_enriched_ctes()}
SELECT time_bucket(INTERVAL 1 HOUR, sample_time, 'UTC') AS window_start, determinand,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM fenriched WHERE sample_time IS NOT NULL
GROUP BY ALL
"""

VIOLATION_STREAM_SQL = f"""
WITH {_feed_enriched_ctes()},
checked AS (
  SELECT g.*, CASE WHEN g.value IS NOT NULL THEN l."limit" END AS "limit",
         CASE WHEN g.value IS NOT NULL AND l."limit" > 0 THEN g.value / l."limit" END AS severity
  FROM geo_out g LEFT JOIN limits l ON g.determinand = l.determinand)
SELECT feed_partition, msg_offset, id, sampling_point, sample_time, determinand, value, unit, "limit", severity,
       coalesce(severity >= 1.0, false) AS is_violation,
       CASE WHEN severity >= 1.0 THEN 'critical' WHEN severity >= 0.8 THEN 'warning' ELSE 'none' END
         AS violation_level,
       region, producer_region, latitude, longitude
FROM checked WHERE "limit" IS NOT NULL AND value IS NOT NULL
"""
