"""Text helpers shared by the cleaning jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def present(c: Column) -> Column:
    """The text itself, or null when it is null or empty (white space counts as text)."""
    return F.when(c != F.lit(""), c)


def first_present(*cols: Column) -> Column:
    """The first value that is neither null nor the empty string, else null."""
    return F.coalesce(*[present(c) for c in cols])


def source_id(raw_data: Column, fallback: Column) -> Column:
    """The non-empty ``@id`` inside a raw-data JSON object, else ``fallback``."""
    inner = F.get_json_object(raw_data, "$['@id']")
    return F.coalesce(F.when(inner != F.lit(""), inner), fallback)
