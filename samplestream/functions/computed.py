"""Columns that are computed once per row, however many later steps read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` as values that later filters and columns read instead of computing them again.

    A filter on a plain column is moved towards the source and takes the
    column's whole expression along, once for each mention.  With parsing in
    it, that costs many times the parsing itself.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
