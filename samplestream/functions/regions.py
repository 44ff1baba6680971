"""Producer regions routed by station code prefix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Producer region codes and their names; a station code routes to a region
# when it starts with the code and a dash (case-sensitive), otherwise to MD.
REGION_NAMES = {
    "AN": "Anglian",
    "SO": "Southern",
    "SW": "South West",
    "NW": "North West",
    "MD": "Midlands/Other",
}
PREFIX_REGIONS = ["AN", "SO", "SW", "NW"]
FALLBACK_REGION = "MD"


def producer_region(notation: Column) -> Column:
    expr = F.lit(FALLBACK_REGION)
    for code in reversed(PREFIX_REGIONS):
        expr = F.when(notation.startswith(f"{code}-"), F.lit(code)).otherwise(expr)
    return expr


def region_name(code: Column) -> Column:
    pairs = []
    for k, v in REGION_NAMES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)[code]
