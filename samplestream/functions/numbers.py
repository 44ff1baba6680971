"""Free-text numbers to doubles and integers.

Rule: strip leading and trailing white space; null, empty, ``null``, ``none``
and ``nan`` (any case) are missing; delete every comma (optional); delete
underscores between digits; the rest must be a signed decimal with optional
fraction and exponent, or ``inf``/``infinity`` in any case.  Anything else,
including ``<0.5``, ``1d`` or ``0x1p3``, is null, and NaN never survives.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal with optional fraction and exponent, or inf/infinity in any
# case.  Words such as null, none and nan never match, so they come out null.
_READABLE = r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))$"


def normalize_number_text(text: Column, drop_commas: bool = True) -> Column:
    """Trimmed text with commas (optionally) and digit-separating underscores removed."""
    s = F.regexp_replace(text, r"^\s+|\s+$", "")
    if drop_commas:
        s = F.regexp_replace(s, ",", "")
    return F.regexp_replace(s, r"(?<=[0-9])_(?=[0-9])", "")


def parse_number_text(s: Column) -> Column:
    """Double of an already normalized number text, null unless it is readable."""
    return F.when(s.rlike(_READABLE), s.try_cast("double"))


def clean_double(text: Column, drop_commas: bool = True) -> Column:
    # Most texts can be read as they stand; only the others are normalized.
    return F.coalesce(parse_number_text(text), parse_number_text(normalize_number_text(text, drop_commas)))


def to_int(d: Column) -> Column:
    """Truncate toward zero to INT; infinite or out-of-range values give null."""
    return d.try_cast("int")


def to_long(d: Column) -> Column:
    """Truncate toward zero to BIGINT; infinite or out-of-range values give null."""
    return d.try_cast("long")


def is_finite(d: Column) -> Column:
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
