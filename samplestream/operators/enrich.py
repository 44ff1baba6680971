"""Raw readings to enriched readings.

Raw export lines and decoded feed messages are both reduced to the same
canonical text fields (``id``, ``sampling_point``, ``sample_time_text``,
``determinand``, ``unit``, ``easting_text``, ``northing_text``,
``result_text``, ``producer_region``, ``raw_data``); :func:`enrich_fields`
then cleans, parses and geolocates them.  Rows that cannot be stored (no id,
or a coordinate that is infinite or beyond the INT range) get a
``reject_reason`` so callers can send them to quarantine instead of dropping
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplestream.functions.computed import with_computed
from samplestream.functions.geo import grid_cell_of_values, position_value, with_lat_lon_values
from samplestream.functions.numbers import clean_double, to_int
from samplestream.functions.regions import producer_region
from samplestream.functions.text import first_present, present
from samplestream.functions.times import parse_sample_time
from samplestream.schemas import ENRICHED_COLUMNS, EXPORT_FIELDS

CANONICAL_TEXT = ["id", "sampling_point", "sample_time_text", "determinand", "unit",
                  "easting_text", "northing_text", "result_text", "producer_region", "raw_data"]


def raw_data_json(lines: DataFrame) -> F.Column:
    """JSON object of a line's non-null columns under their export field names."""
    return F.to_json(F.struct(*[F.col(c).alias(f) for c, f in EXPORT_FIELDS.items()]))


def line_fields(lines: DataFrame) -> DataFrame:
    """Canonical text fields of raw export lines (keeps ``line_no``)."""
    return lines.select(
        "line_no",
        F.col("measurement_id").alias("id"),
        first_present(F.col("sampling_point_label"), F.col("sampling_point_notation")).alias("sampling_point"),
        F.col("sample_date_time").alias("sample_time_text"),
        present(F.col("determinand_label")).alias("determinand"),
        present(F.col("determinand_unit")).alias("unit"),
        F.col("sampling_point_easting").alias("easting_text"),
        F.col("sampling_point_northing").alias("northing_text"),
        F.col("result").alias("result_text"),
        producer_region(F.col("sampling_point_notation")).alias("producer_region"),
        raw_data_json(lines).alias("raw_data"),
    )


def _outside_int(d: F.Column) -> F.Column:
    """True when a readable value truncates outside the INT range (infinities included).

    Written with one reference to ``d`` so a filter that the optimizer moves
    down to the scan cleans each coordinate text only once.
    """
    return (d >= F.lit(2147483648.0)) | (d <= F.lit(-2147483649.0))


def reject_reason_of(id_col: F.Column, easting: F.Column, northing: F.Column) -> F.Column:
    """``null_id`` or ``bad_coordinates`` for rows that cannot be stored, else null.

    ``easting``/``northing`` are the cleaned doubles; a readable value that does
    not fit an INT (infinite or too large) cannot be stored.
    """
    bad_coord = _outside_int(easting) | _outside_int(northing)
    return (F.when(present(id_col).isNull(), F.lit("null_id"))
            .when(bad_coord, F.lit("bad_coordinates")))


def enrich_fields(fields: DataFrame) -> DataFrame:
    """Clean, parse and geolocate canonical text fields.

    Keeps every column of ``fields`` that is not a canonical text field (keys
    such as ``line_no``), adds the enriched columns and ``reject_reason``.
    Times and numbers are parsed once and reused, also by later filters.
    """
    keys = [c for c in fields.columns if c not in CANONICAL_TEXT]
    cleaned = with_computed(fields, {
        "sample_time": parse_sample_time(F.col("sample_time_text")),
        "value": clean_double(F.col("result_text")),
        "__e": clean_double(F.col("easting_text")),
        "__n": clean_double(F.col("northing_text")),
    })
    staged = cleaned.withColumns({
        "__ge": position_value(F.col("easting_text"), F.col("__e")),
        "__gn": position_value(F.col("northing_text"), F.col("__n")),
    })
    df = staged.select(
        *keys, "id", "sampling_point", "sample_time", "determinand", "value", "unit",
        to_int(F.col("__e")).alias("easting"),
        to_int(F.col("__n")).alias("northing"),
        "__ge", "__gn",
        F.coalesce(F.col("sampling_point"), grid_cell_of_values(F.col("__ge"), F.col("__gn"))).alias("region"),
        "producer_region", "raw_data",
        reject_reason_of(F.col("id"), F.col("__e"), F.col("__n")).alias("reject_reason"),
    )
    df = with_lat_lon_values(df, "__ge", "__gn")
    return df.select(*keys, *ENRICHED_COLUMNS, "reject_reason")


def enrich_lines_all(lines: DataFrame) -> DataFrame:
    """Enriched columns for every raw line, with ``reject_reason`` (null when kept)."""
    return enrich_fields(line_fields(lines))


def enrich_lines(lines: DataFrame) -> DataFrame:
    """Enriched readings of the raw lines that can be stored."""
    return enrich_lines_all(lines).filter(F.col("reject_reason").isNull()).drop("reject_reason")


def line_rejects(lines: DataFrame) -> DataFrame:
    """Raw lines that cannot be stored, with their reason."""
    return (enrich_lines_all(lines).filter(F.col("reject_reason").isNotNull())
            .select("line_no", "id", F.col("reject_reason").alias("reason"), "raw_data"))
