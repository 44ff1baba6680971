"""Cut an ordered table into contiguous shards whose largest is as small as possible.

Documents with equal texts form one atomic group; groups are ordered by a hash
of the text.  A binary search finds the smallest capacity with which a greedy
pass over the group sizes needs no more than the wanted number of shards, and
the cuts go there.  The search works on a summary of bounded size: groups are
summed over ranges of the hash, and only the ranges in which a cut can fall are
split further, until the cuts lie between single groups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplestream.llm.tables import numbered, saved

_FIRST_BITS, _STEP_BITS = 12, 8


@dataclass
class _Ranges:
    """Hash ranges in order: last hash, bytes and number of groups of each."""
    last: np.ndarray
    size: np.ndarray
    groups: np.ndarray
    bits: np.ndarray


def _greedy(ends: np.ndarray, capacity: int, shards: int, start: int = 0) -> list[int]:
    """Cuts (indices into the running totals ``ends``) when each shard takes all that fits."""
    cuts = [start]
    while len(cuts) <= shards and cuts[-1] < len(ends) - 1:
        cuts.append(int(np.searchsorted(ends, ends[cuts[-1]] + capacity, "right")) - 1)
    return cuts


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """Smallest capacity with which ``shards`` contiguous runs hold all ``sizes``."""
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    low, high = int(max(sizes.max(initial=0), -(-ends[-1] // shards))), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if _greedy(ends, middle, shards)[-1] == len(ends) - 1:
            high = middle
        else:
            low = middle + 1
    return low


def even_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Where each shard ends, at the smallest capacity.

    A greedy pass would fill the first shards and starve the last, so each
    shard stops at its even share of what is left, unless the rest would then
    not fit.
    """
    capacity = smallest_capacity(sizes, shards)
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    cuts, at = [], 0
    for left in range(shards, 0, -1):
        furthest = int(np.searchsorted(ends, ends[at] + capacity, "right")) - 1
        share = ends[at] + -(-(ends[-1] - ends[at]) // left)
        near = int(np.searchsorted(ends, share, "left"))
        if near > at + 1 and share - ends[near - 1] < ends[min(near, len(ends) - 1)] - share:
            near -= 1
        near = min(near, furthest)
        fits = left == 1 or _greedy(ends, capacity, left - 1, near)[-1] == len(ends) - 1
        at = near if fits and left > 1 else furthest
        cuts.append(at)
    return cuts


def _summary(groups: DataFrame, bits: int) -> _Ranges:
    rows = (groups.groupBy(F.shiftright("text_hash", 64 - bits).alias("range"))
            .agg(F.max("text_hash").alias("last"), F.sum("size").alias("size"), F.count("*").alias("groups"))
            .select("last", "size", "groups").toPandas().sort_values("last"))
    return _Ranges(*(rows[c].to_numpy(np.int64) for c in ("last", "size", "groups")), np.full(len(rows), bits))


def _undecided(now: _Ranges, shards: int) -> np.ndarray:
    """Ranges of several groups in which a cut may fall, or large enough to blur the capacity."""
    several = (now.groups > 1) & (now.bits < 64)
    ends = np.concatenate([[0], np.cumsum(now.size)])
    # The exact capacity lies between these two.
    low = int(max(-(-ends[-1] // shards), now.size[now.groups == 1].max(initial=0)))
    high = smallest_capacity(now.size, shards)
    large = several & (now.size > low // 64)
    if large.any():
        return large
    near = np.zeros(len(now.size), bool)
    for cut in even_cuts(now.size, shards)[:-1]:
        near[max(cut - 1, 0):cut + 1] = True
    if high > low:
        for number, cut in enumerate(_greedy(ends, low, shards)[1:], 1):
            near |= (ends[1:] > ends[cut]) & (ends[:-1] < number * high)
    return several & near


def shard_bounds(groups: DataFrame, shards: int) -> list[int]:
    """Last hash of each shard but the final one.  ``groups``: one row per ``text_hash`` with its ``size``."""
    now = _summary(groups, _FIRST_BITS)
    while len(now.size):
        split = _undecided(now, shards)
        if not split.any():
            break
        parts = [_Ranges(now.last[~split], now.size[~split], now.groups[~split], now.bits[~split])]
        for bits in np.unique(now.bits[split]):
            ranges = [int(x) >> (64 - int(bits)) for x in now.last[split & (now.bits == bits)]]
            inside = F.shiftright("text_hash", 64 - int(bits)).isin(ranges)
            parts.append(_summary(groups.filter(inside), min(64, int(bits) + _STEP_BITS)))
        order = np.argsort(np.concatenate([p.last for p in parts]))
        now = _Ranges(*(np.concatenate([getattr(p, f) for p in parts])[order] for f in ("last", "size", "groups", "bits")))
    cuts = even_cuts(now.size, shards)[:-1] if len(now.size) else []
    return [int(now.last[cut - 1]) if cut else -(1 << 63) for cut in cuts]


def _text_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def _shard(text_hash: Column, bounds: list[int]) -> Column:
    """Number of bounds that lie before the hash."""
    return F.size(F.filter(F.array(*[F.lit(b) for b in bounds]).cast("array<bigint>"), lambda b: b < text_hash))


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``docs`` with a column ``shard`` from 0, replacing one of that name; texts are never moved.

    Null texts form one group.  Empty tables stay empty.
    """
    groups = saved(docs.select(F.xxhash64("text").alias("text_hash"), _text_size(F.col("text")).alias("size"))
                   .groupBy("text_hash").agg(F.sum("size").alias("size")), "groups")
    return docs.withColumn("shard", _shard(F.xxhash64("text"), shard_bounds(groups, shards)))


def assign_in_order(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``docs`` with a column ``shard`` from 0 that rises along the order in which its rows were written.

    ``docs`` must come straight from Parquet files.  Every row is a group of its
    own here, so repeats of a text stay where the order has put them.  Null texts
    count as empty; empty tables stay empty.
    """
    part, row = F.regexp_extract("_metadata.file_name", "part-([0-9]+)", 1).try_cast("long"), F.col("_metadata.row_index")
    most = docs.agg(F.max(part), F.max(row)).first()
    row_bits = int(most[1] or 0).bit_length()
    spare = 62 - row_bits - int(most[0] or 0).bit_length()  # the search divides the whole range of longs
    place = F.shiftleft(F.shiftleft(F.coalesce(part, F.lit(0)), row_bits) + row, spare)
    groups = saved(docs.select(place.alias("text_hash"), _text_size(F.col("text")).alias("size")), "rows")
    return docs.withColumn("shard", _shard(place, shard_bounds(groups, shards)))


def shard_slots(docs: DataFrame, shards: int = 24) -> DataFrame:
    """One row per document: its size in bytes (8 for its record header included), shard and gapless slot there."""
    sized = saved(docs.select("doc_id", _text_size(F.col("text")).alias("size"), F.crc32("text").alias("text_crc32"),
                              F.xxhash64("text").alias("text_hash")), "sizes")
    bounds = shard_bounds(saved(sized.groupBy("text_hash").agg(F.sum("size").alias("size")), "groups"), shards)
    placed = numbered(sized.withColumn("shard", _shard(F.col("text_hash"), bounds)), "shard", "doc_id", "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
