"""Column names, export field names and table schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a raw export line and the field name each carries in the CSV
# header, in JSON feed payloads and in the kept raw_data object.
EXPORT_FIELDS = {
    "measurement_id": "@id",
    "sampling_point_uri": "sample.samplingPoint",
    "sampling_point_notation": "sample.samplingPoint.notation",
    "sampling_point_label": "sample.samplingPoint.label",
    "sampling_point_easting": "sample.samplingPoint.easting",
    "sampling_point_northing": "sample.samplingPoint.northing",
    "sample_date_time": "sample.sampleDateTime",
    "sampled_material_type": "sample.sampledMaterialType.label",
    "sample_purpose": "sample.purpose.label",
    "is_compliance_sample": "sample.isComplianceSample",
    "determinand_label": "determinand.label",
    "determinand_notation": "determinand.notation",
    "determinand_unit": "determinand.unit.label",
    "result_qualifier": "resultQualifier.notation",
    "result": "result",
}
LINE_COLUMNS = list(EXPORT_FIELDS)

# Short aliases some feed producers use instead of the export field names.
SHORT_ALIASES = {
    "alias_id": "id",
    "alias_sampling_point": "sampling_point",
    "alias_sample_date_time": "sampleDateTime",
    "alias_determinand": "determinand",
    "alias_unit": "unit",
    "alias_easting": "easting",
    "alias_northing": "northing",
}
PROVENANCE_FIELDS = {
    "producer_region": "_producer_region",
    "producer_timestamp": "_producer_timestamp",
}

# Output column and payload key of every decoded field, in output order.
DECODED_FIELDS_ORDER = [*EXPORT_FIELDS.items(), *SHORT_ALIASES.items(), *PROVENANCE_FIELDS.items()]

TARGET_DETERMINAND = "BOD ATU"

VIOLATION_ENTRY = T.StructType([
    T.StructField("value", T.DoubleType()),
    T.StructField("limit", T.DoubleType()),
    T.StructField("severity", T.DoubleType()),
    T.StructField("is_violation", T.BooleanType()),
    T.StructField("level", T.StringType()),
])
VIOLATIONS = T.MapType(T.StringType(), VIOLATION_ENTRY)

ENRICHED_COLUMNS = [
    "id", "sampling_point", "sample_time", "determinand", "value", "unit",
    "easting", "northing", "latitude", "longitude", "region",
    "producer_region", "raw_data",
]

MEASUREMENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("sampling_point", T.StringType()),
    T.StructField("sample_time", T.TimestampType()),
    T.StructField("determinand", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("violation", T.BooleanType()),
    T.StructField("violations", VIOLATIONS),
    T.StructField("easting", T.IntegerType()),
    T.StructField("northing", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("raw_data", T.StringType()),
    T.StructField("predicted_value", T.DoubleType()),
    T.StructField("predicted_model", T.StringType()),
    T.StructField("producer_region", T.StringType()),
    T.StructField("inserted_at", T.TimestampType()),
])
MEASUREMENT_COLUMNS = [f.name for f in MEASUREMENT_SCHEMA.fields]
# Columns a merge updates: everything but the key and the first-write time.
MERGED_COLUMNS = [c for c in MEASUREMENT_COLUMNS if c not in ("id", "inserted_at")]

FEATURES_STRUCT = T.StructType([
    T.StructField("unix_time", T.DoubleType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])
