"""DuckDB statements of the raw-line jobs' results, over a view named ``sample_rows``.

They restate the cleaning rules independently (DuckDB regular expressions and
casts) so tests can compare them with the Spark jobs.
"""

from __future__ import annotations


def _clean(col: str, commas: bool = True) -> str:
    s = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    if commas:
        s = f"replace({s}, ',', '')"
    for _ in range(2):
        s = f"regexp_replace({s}, '([0-9])_([0-9])', '\\1\\2', 'g')"
    pattern = "[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))"
    return (f"(CASE WHEN regexp_full_match({s}, '{pattern}') "
            f"THEN TRY_CAST({s} AS DOUBLE) END)")


def _int(dbl: str) -> str:
    return (f"(CASE WHEN isfinite({dbl}) AND trunc({dbl}) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST(trunc({dbl}) AS INTEGER) END)")


def _long(dbl: str) -> str:
    return f"(CASE WHEN isfinite({dbl}) AND abs({dbl}) < 9.2e18 THEN CAST(trunc({dbl}) AS BIGINT) END)"


_TIME = ("^(?:([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})|([0-9]{4})([0-9]{2})([0-9]{2}))"
         "(?:[T ](?:([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?|([0-9]{2})([0-9]{2})([0-9]{2}))"
         "(?:\\.([0-9]+))?)?(?:Z|[+-][0-9]{2}:[0-9]{2})?$")


_DATE = "^(?:([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})|([0-9]{4})([0-9]{2})([0-9]{2}))"
_CLOCK = ("^(?:[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{8})"
          "(?:[T ](?:([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?|([0-9]{2})([0-9]{2})([0-9]{2}))"
          "(?:\\.([0-9]+))?)?")


def _d(i: int) -> str:
    return f"nullif(regexp_extract(sample_date_time, '{_DATE}', {i}), '')"


def _c(i: int) -> str:
    return f"nullif(regexp_extract(sample_date_time, '{_CLOCK}', {i}), '')"


_PARSED_TIME = (
    f"(CASE WHEN regexp_matches(sample_date_time, '{_TIME}') THEN try_strptime("
    f"coalesce({_d(1)}, {_d(4)}) || '-' || lpad(coalesce({_d(2)}, {_d(5)}), 2, '0') || '-' || "
    f"lpad(coalesce({_d(3)}, {_d(6)}), 2, '0') || ' ' || coalesce({_c(1)}, {_c(4)}, '00') || ':' || "
    f"coalesce({_c(2)}, {_c(5)}, '00') || ':' || coalesce({_c(3)}, {_c(6)}, '00') || '.' || "
    f"rpad(coalesce(substr({_c(7)}, 1, 6), ''), 6, '0'), '%Y-%m-%d %H:%M:%S.%f') END)"
)
# The wall clock read as UTC, as an instant (independent of the DuckDB time zone).
_PARSED_TIME = f"timezone('UTC', {_PARSED_TIME})"

_ROUTE = ("CASE WHEN starts_with(sampling_point_notation, 'AN-') THEN 'AN' "
          "WHEN starts_with(sampling_point_notation, 'SO-') THEN 'SO' "
          "WHEN starts_with(sampling_point_notation, 'SW-') THEN 'SW' "
          "WHEN starts_with(sampling_point_notation, 'NW-') THEN 'NW' ELSE 'MD' END")

_GE = _long(_clean("sampling_point_easting", commas=False))
_GN = _long(_clean("sampling_point_northing", commas=False))
_GRID = (f"(CASE WHEN {_GE} IS NOT NULL AND {_GN} IS NOT NULL THEN "
         f"'E' || CAST({_GE} - (({_GE} % 10000) + 10000) % 10000 AS VARCHAR) || '_N' || "
         f"CAST({_GN} - (({_GN} % 10000) + 10000) % 10000 AS VARCHAR) END)")

# Cleaned and parsed raw lines, with the storability check.
CLEANED_LINES = f"""
cleaned AS (
  SELECT line_no, measurement_id AS id,
         coalesce(nullif(sampling_point_label, ''), nullif(sampling_point_notation, '')) AS sampling_point,
         {_PARSED_TIME} AS sample_time,
         nullif(determinand_label, '') AS determinand,
         nullif(determinand_unit, '') AS unit,
         {_clean("result")} AS value,
         {_clean("sampling_point_easting")} AS easting_value,
         {_clean("sampling_point_northing")} AS northing_value,
         {_GRID} AS grid_cell,
         {_ROUTE} AS producer_region
  FROM sample_rows
),
enriched AS (
  SELECT *, {_int("easting_value")} AS easting, {_int("northing_value")} AS northing,
         coalesce(sampling_point, grid_cell) AS region
  FROM cleaned
  WHERE nullif(id, '') IS NOT NULL
    AND NOT (easting_value IS NOT NULL AND {_int("easting_value")} IS NULL)
    AND NOT (northing_value IS NOT NULL AND {_int("northing_value")} IS NULL)
),
checked AS (
  SELECT e.*, CASE WHEN e.value IS NOT NULL THEN l."limit" END AS "limit",
         CASE WHEN e.value IS NOT NULL AND l."limit" > 0 THEN e.value / l."limit" END AS severity
  FROM enriched e LEFT JOIN limits l ON e.determinand = l.determinand
),
classified AS (
  SELECT *, CASE WHEN severity >= 1.0 THEN 'critical' WHEN severity >= 0.8 THEN 'warning' ELSE 'none' END
              AS violation_level,
         coalesce(severity >= 1.0, false) AS is_violation
  FROM checked
)"""


def _with(body: str) -> str:
    return f"WITH {CLEANED_LINES}\n{body}"


ROUTE_REGIONS_SQL = f"""
SELECT line_no, {_ROUTE} AS producer_region,
       CASE {_ROUTE} WHEN 'AN' THEN 'Anglian' WHEN 'SO' THEN 'Southern' WHEN 'SW' THEN 'South West'
                     WHEN 'NW' THEN 'North West' ELSE 'Midlands/Other' END AS region_name
FROM sample_rows
"""

MESSAGE_KEYS_SQL = """
SELECT line_no, coalesce(nullif(sampling_point_notation, ''), nullif(sampling_point_uri, ''),
                         nullif(measurement_id, '')) AS msg_key
FROM sample_rows
"""

CLEAN_NUMBERS_SQL = f"""
SELECT line_no, {_clean("result")} AS result_value,
       {_clean("sampling_point_easting")} AS easting_value,
       {_clean("sampling_point_northing")} AS northing_value,
       {_int(_clean("sampling_point_easting"))} AS easting_int,
       {_int(_clean("sampling_point_northing"))} AS northing_int
FROM sample_rows
"""

NORMALIZE_TIMES_SQL = f"SELECT line_no, {_PARSED_TIME} AS sample_time FROM sample_rows"

GRID_CELLS_SQL = f"SELECT line_no, {_GRID} AS grid_cell FROM sample_rows"

ASSIGN_REGION_SQL = _with("SELECT line_no, sampling_point, coalesce(sampling_point, grid_cell) AS region FROM cleaned")

REGION_COUNTS_SQL = f"""
SELECT producer_region, false AS is_total, count(*)::BIGINT AS records
FROM (SELECT {_ROUTE} AS producer_region FROM sample_rows) GROUP BY producer_region
UNION ALL
SELECT NULL, true, count(*)::BIGINT FROM sample_rows HAVING count(*) > 0
"""

ATTACH_LIMITS_SQL = _with('SELECT line_no, determinand, value, "limit" FROM checked')

CLASSIFY_LIMITS_SQL = _with(
    'SELECT line_no, determinand, value, "limit", severity, violation_level, is_violation FROM classified')

CLASSIFY_STRICT_SQL = _with("""
SELECT e.line_no, e.determinand, e.value,
       CASE WHEN e.value IS NOT NULL THEN l."limit" END AS "limit",
       CASE WHEN e.value IS NOT NULL AND l."limit" IS NOT NULL THEN e.value / l."limit" > 1.0 END AS violation
FROM enriched e LEFT JOIN (SELECT * FROM limits
                           WHERE determinand IN ('BOD ATU', 'Ammonia (N)', 'Oil', 'Grs Vs', 'Lead - as Pb')) l
  ON e.determinand = l.determinand
""")

CRITICAL_ALERTS_SQL = _with("""
SELECT line_no, sampling_point, determinand, value, "limit", severity FROM classified
WHERE violation_level = 'critical'
""")

SELECT_TARGET_SQL = _with("""
SELECT line_no, id, sampling_point, region, sample_time, value FROM enriched
WHERE determinand = 'BOD ATU' AND value IS NOT NULL AND sample_time IS NOT NULL
""")

VIOLATIONS_FROM_RAW_SQL = _with("""
SELECT count(*)::BIGINT AS total_violations FROM classified
WHERE is_violation AND sample_time >= TIMESTAMPTZ '2024-09-01 00:00:00+00'
""")

STAGE_COUNTS_SQL = _with("""
SELECT count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE violation_level = 'critical')::BIGINT AS critical_count,
       count(*) FILTER (WHERE violation_level = 'warning')::BIGINT AS warning_count,
       count(*) FILTER (WHERE determinand = 'BOD ATU' AND value IS NOT NULL
                          AND sample_time IS NOT NULL)::BIGINT AS target_count
FROM classified
""")

_REPLAY_ORDER = f"""
SELECT line_no, {_ROUTE} AS producer_region,
       row_number() OVER (PARTITION BY {_ROUTE} ORDER BY {_PARSED_TIME} ASC NULLS FIRST, line_no)::BIGINT AS position
FROM sample_rows
"""

ORDER_BY_TIME_SQL = _REPLAY_ORDER

FIRST_N_PER_REGION_SQL = f"SELECT * FROM ({_REPLAY_ORDER}) WHERE position <= 100"


def _geo_ctes(source: str, e_col: str, n_col: str, rounds: int = 10) -> str:
    """CTEs ``geo0`` … ``geo_out`` adding latitude/longitude (degrees) to ``source``.

    ``e_col``/``n_col`` are finite-or-null doubles.  The footpoint latitude is
    iterated a fixed number of rounds (each shrinks the error about 1000x).
    """
    import math
    a, b, f0 = 6377563.396, 6356256.909, 0.9996012717
    lat0, lon0, e0, n0 = math.radians(49.0), math.radians(-2.0), 400000.0, -100000.0
    e2 = 1 - b * b / (a * a)
    n = (a - b) / (a + b)

    def arc(p: str) -> str:
        d, s = f"({p} - {lat0!r})", f"({p} + {lat0!r})"
        return (f"({b * f0!r} * (({1 + n + 1.25 * n * n + 1.25 * n ** 3!r}) * {d}"
                f" - ({3 * n + 3 * n * n + 21 / 8 * n ** 3!r}) * sin({d}) * cos({s})"
                f" + ({15 / 8 * n * n + 15 / 8 * n ** 3!r}) * sin(2 * {d}) * cos(2 * {s})"
                f" - ({35 / 24 * n ** 3!r}) * sin(3 * {d}) * cos(3 * {s})))")

    ctes = [f"geo0 AS (SELECT *, CASE WHEN {e_col} IS NOT NULL AND {n_col} IS NOT NULL "
            f"THEN {lat0!r} END AS __phi FROM {source})"]
    for i in range(1, rounds + 1):
        ctes.append(f"geo{i} AS (SELECT * REPLACE (__phi + ({n_col} - ({n0!r}) - {arc('__phi')}) / {a * f0!r} "
                    f"AS __phi) FROM geo{i - 1})")
    ctes.append(f"""geo_t AS (SELECT *, tan(__phi) AS __t, 1 / cos(__phi) AS __sec, {e_col} - {e0!r} AS __de,
       {a * f0!r} / sqrt(1 - {e2!r} * sin(__phi) * sin(__phi)) AS __nu,
       {a * f0 * (1 - e2)!r} / pow(1 - {e2!r} * sin(__phi) * sin(__phi), 1.5) AS __rho FROM geo{rounds})""")
    ctes.append("""geo_out AS (SELECT * EXCLUDE (__phi, __t, __sec, __de, __nu, __rho),
       degrees(__phi - __t / (2 * __rho * __nu) * pow(__de, 2)
               + __t / (24 * __rho * pow(__nu, 3)) * (5 + 3 * __t * __t + (__nu / __rho - 1)
                                                        - 9 * __t * __t * (__nu / __rho - 1)) * pow(__de, 4)
               - __t / (720 * __rho * pow(__nu, 5)) * (61 + 90 * __t * __t + 45 * pow(__t, 4)) * pow(__de, 6))
         AS latitude,
       degrees(""" + f"{lon0!r}" + """ + __sec / __nu * __de
               - __sec / (6 * pow(__nu, 3)) * (__nu / __rho + 2 * __t * __t) * pow(__de, 3)
               + __sec / (120 * pow(__nu, 5)) * (5 + 28 * __t * __t + 24 * pow(__t, 4)) * pow(__de, 5)
               - __sec / (5040 * pow(__nu, 7)) * (61 + 662 * __t * __t + 1320 * pow(__t, 4)
                                                  + 720 * pow(__t, 6)) * pow(__de, 7))
         AS longitude
  FROM geo_t)""")
    return ",\n".join(ctes)


_COORDS = f"""coords AS (
  SELECT line_no,
         CASE WHEN isfinite({_clean("sampling_point_easting", commas=False)})
              THEN {_clean("sampling_point_easting", commas=False)} END AS __ge,
         CASE WHEN isfinite({_clean("sampling_point_northing", commas=False)})
              THEN {_clean("sampling_point_northing", commas=False)} END AS __gn
  FROM sample_rows)"""

GEOLOCATE_SQL = f"""
WITH {_COORDS},
{_geo_ctes("coords", "__ge", "__gn")}
SELECT line_no, latitude, longitude FROM geo_out
"""

VIOLATION_EVENTS_SQL = f"""
WITH {CLEANED_LINES},
{_COORDS},
{_geo_ctes("coords", "__ge", "__gn")}
SELECT c.line_no, c.id, c.sampling_point, c.sample_time, c.determinand, c.value, c.unit, c."limit", c.severity,
       c.is_violation, c.violation_level, c.region, c.producer_region, g.latitude, g.longitude
FROM classified c JOIN geo_out g USING (line_no)
WHERE c."limit" IS NOT NULL AND c.value IS NOT NULL
"""


def _raw_json() -> str:
    from samplestream.schemas import EXPORT_FIELDS
    parts = ", ".join(f"""CASE WHEN {c} IS NOT NULL THEN '"{f}":' || to_json({c}) END"""
                      for c, f in EXPORT_FIELDS.items())
    return f"('{{' || array_to_string(list_filter([{parts}], lambda x: x IS NOT NULL), ',') || '}}')"


ENRICH_READINGS_SQL = f"""
WITH {CLEANED_LINES},
{_COORDS},
{_geo_ctes("coords", "__ge", "__gn")},
raw AS (SELECT line_no, {_raw_json()} AS raw_data FROM sample_rows)
SELECT e.line_no, e.id, e.sampling_point, e.sample_time, e.determinand, e.value, e.unit, e.easting, e.northing,
       g.latitude, g.longitude, e.region, e.producer_region, r.raw_data
FROM enriched e JOIN geo_out g USING (line_no) JOIN raw r USING (line_no)
"""

VIOLATION_DETAILS_SQL = _with("""
SELECT line_no, id, is_violation AS violation,
       CASE WHEN "limit" IS NOT NULL AND value IS NOT NULL AND determinand IS NOT NULL
            THEN map([determinand], [{'value': value, 'limit': "limit", 'severity': severity,
                                      'is_violation': is_violation, 'level': violation_level}]) END AS violations
FROM classified
""")


def export_quality_statement() -> str:
    """Missing and unreadable texts per producer region and field."""
    readers = {"result": _clean("result"), "sample_date_time": _PARSED_TIME,
               "sampling_point_easting": _clean("sampling_point_easting"),
               "sampling_point_northing": _clean("sampling_point_northing")}
    return "\nUNION ALL ".join(
        f"""SELECT {_ROUTE} AS producer_region, '{field}' AS field, count(*) AS lines,
       count(*) FILTER (coalesce({field}, '') = '') AS missing,
       count(*) FILTER (coalesce({field}, '') <> '' AND {read} IS NULL) AS unreadable
FROM sample_rows GROUP BY 1""" for field, read in readers.items())
