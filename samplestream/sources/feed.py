"""JSON message feeds: decode raw payloads, resolve aliases, encode and publish.

A feed record carries ``(topic, feed_partition, msg_offset, broker_time,
msg_key, payload)``.  A record may be delivered more than once; the pair
``(feed_partition, msg_offset)`` identifies it and repeats are exact copies.
Published feeds are folders of Parquet files with ``msg_key`` and ``payload``
columns, the file-based stand-in for a message topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from samplestream.functions.computed import with_computed
from samplestream.functions.numbers import clean_double
from samplestream.functions.text import first_present
from samplestream.schemas import EXPORT_FIELDS, PROVENANCE_FIELDS, SHORT_ALIASES

RECORD_KEY = ["feed_partition", "msg_offset"]

# Every payload key the decoder extracts, by output column.
DECODED_FIELDS = {**EXPORT_FIELDS, **SHORT_ALIASES, **PROVENANCE_FIELDS}
PAYLOAD_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in DECODED_FIELDS.values()])


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per record; redeliveries are exact copies and collapse.

    Because a redelivered record repeats the whole row, a row-level
    ``distinct`` gives one row per ``(feed_partition, msg_offset)``; it plans as
    a hash aggregate that collapses copies before the shuffle, where a keyed
    ``dropDuplicates`` would sort the whole feed twice.
    """
    return feed.distinct()


# A bare number after a key: the quote before the colon closes the key, since it follows neither
# a backslash nor anything that stands before an opening quote.  Looking back only from a quote saves most of the time.
_BARE_NUMBER = r'"(?<=[^\\:,{\[\s]")\s*:\s*(-?[0-9][0-9.eE+-]*)(?=\s*[,}])'


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(payload: Column) -> Column:
    """True for the text of one JSON object with nothing after it; repeated keys are allowed, single quotes are not.

    The parser ignores what follows the first value.  Text that is valid both
    as the only element of an array and as the only field of an object has
    nothing left to ignore.
    """
    element = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<string>", _STRICT)
    field = F.from_json(F.concat(F.lit('{"p":'), payload, F.lit("}")), "map<string,string>", _STRICT)
    only = payload.rlike("^\\s*\\{") & (F.size(element) == 1) & (F.size(field) == 1)
    return F.coalesce(only, F.lit(False))


def named_ids(records: DataFrame) -> DataFrame:
    """Records with the ``id`` that their payload names, without decoding the rest of it; unreadable payloads may name any."""
    names = [EXPORT_FIELDS["measurement_id"], SHORT_ALIASES["alias_id"]]
    parsed = F.from_json(F.regexp_replace("payload", _BARE_NUMBER, '":"$1"'), T.StructType([PAYLOAD_SCHEMA[n] for n in names]))
    return with_computed(records, {"__p": parsed}).withColumn("id", first_present(*[F.col("__p").getField(n) for n in names])).drop("__p")


def decode_payloads(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode JSON payloads into string columns named as in :data:`DECODED_FIELDS`.

    ``corrupt`` is true when the payload is null or not a JSON object; then
    every field is null.  Numbers keep their written text (``0`` stays ``0``).
    """
    keep = keep if keep is not None else [c for c in records.columns if c != "payload"]
    parsed = F.from_json(F.regexp_replace("payload", _BARE_NUMBER, '":"$1"'), PAYLOAD_SCHEMA)
    staged = with_computed(records.select(*keep, "payload"), {"corrupt": ~is_json_object(F.col("payload")), "__p": parsed}) \
        .withColumnRenamed("payload", "raw_json")
    fields = [F.when(~F.col("corrupt"), F.col("__p").getField(key)).alias(name)
              for name, key in DECODED_FIELDS.items()]
    return staged.select(*keep, "corrupt", "raw_json", *fields)


def resolve_fields(decoded: DataFrame, keep: list[str], only_objects: bool = True) -> DataFrame:
    """Canonical text fields from decoded payloads: first non-null, non-empty alias wins."""
    c = F.col
    if only_objects:
        decoded = decoded.filter(~c("corrupt"))
    return decoded.select(
        *keep,
        first_present(c("measurement_id"), c("alias_id")).alias("id"),
        first_present(c("sampling_point_label"), c("sampling_point_notation"),
                      c("alias_sampling_point")).alias("sampling_point"),
        first_present(c("sample_date_time"), c("alias_sample_date_time"),
                      F.get_json_object("raw_json", "$.sample_time")).alias("sample_time_text"),
        first_present(c("determinand_label"), c("alias_determinand")).alias("determinand"),
        first_present(c("determinand_unit"), c("alias_unit")).alias("unit"),
        first_present(c("sampling_point_easting"), c("alias_easting")).alias("easting_text"),
        first_present(c("sampling_point_northing"), c("alias_northing")).alias("northing_text"),
        first_present(c("result")).alias("result_text"),
        first_present(c("producer_region")).alias("producer_region"),
        c("raw_json").alias("raw_data"),
    )


def reject_reasons(decoded: DataFrame) -> Column:
    """First matching reason a decoded record cannot be processed or stored, else null."""
    c = F.col
    rid = first_present(c("measurement_id"), c("alias_id"))
    e = clean_double(first_present(c("sampling_point_easting"), c("alias_easting")))
    n = clean_double(first_present(c("sampling_point_northing"), c("alias_northing")))
    bad = (e >= F.lit(2147483648.0)) | (e <= F.lit(-2147483649.0)) \
        | (n >= F.lit(2147483648.0)) | (n <= F.lit(-2147483649.0))
    return (F.when(c("corrupt"), F.lit("bad_json"))
            .when(rid.isNull(), F.lit("null_id"))
            .when(bad, F.lit("bad_coordinates")))


def json_with_nulls(*cols: Column) -> Column:
    """JSON object text of the given named columns, keeping nulls as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def line_payload(lines: DataFrame, extra: list[Column] | None = None) -> Column:
    """A raw line as a JSON object under its export field names, nulls kept."""
    cols = [F.col(c).alias(f) for c, f in EXPORT_FIELDS.items()]
    return json_with_nulls(*cols, *(extra or []))


def with_raw_field(json: Column, name: str, raw: Column) -> Column:
    """Add ``raw``, the text of a JSON value, as the last field of a JSON object that has others; null stays null."""
    return F.concat(F.substring(json, F.lit(1), F.length(json) - 1), F.lit(f',"{name}":'), F.coalesce(raw, F.lit("null")), F.lit("}"))


def publish(messages: DataFrame, folder: str, partition_by: list[str] | None = None) -> None:
    """Append keyed messages to a feed folder (Parquet, one file set per write)."""
    writer = messages.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)


def keyed_messages(events: DataFrame, key: Column) -> DataFrame:
    """Events as keyed JSON messages (``msg_key``, ``value``), every field kept."""
    return events.select(key.alias("msg_key"), json_with_nulls(*[F.col(c) for c in events.columns]).alias("value"))
