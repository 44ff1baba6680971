"""Backward as-of lookup: the last history value strictly before each probe.

For every probe ``(key, time)`` the result is the value of the history row
with the same key and the latest time strictly earlier; among history rows
tied at that time the greatest tie-break id wins.  Probes or history rows
with a null key or time never match.

The lookup is split in two levels so that a key holding a large share of the
rows does not land in one task:

* inside each ``(key, time bucket)`` a window over probes and history (probes
  sort before history at equal times, which makes the match strict) finds the
  last earlier history value in the same bucket;
* a small table of each bucket's last history value, windowed per key over
  bucket order, gives the value carried in from earlier buckets.

The result is the in-bucket match, else the carried value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def previous_value(probes: DataFrame, history: DataFrame, probe_id: str, key: str, time: str,
                   value: str, tiebreak: str, out: str = "previous_value",
                   bucket_micros: int = DAY_MICROS) -> DataFrame:
    """``(probe_id, out)`` for every probe row.

    ``probes`` needs ``probe_id``, ``key`` and ``time``; ``history`` needs
    ``key``, ``time``, ``tiebreak`` and ``value`` (rows with a null value are
    ignored).
    """
    def bucket(t):
        return F.floor(F.unix_micros(t) / F.lit(bucket_micros))

    valid = F.col(key).isNotNull() & F.col(time).isNotNull()
    # Probes that cannot match get a key of their own, so they pass through the
    # same plan (the input is read once) without collecting in one partition.
    probe_key = F.when(valid, F.col(key).cast("string")) \
        .otherwise(F.concat(F.lit("\u0000"), F.col(probe_id).cast("string")))
    p = probes.select(F.col(probe_id).alias("__pid"), probe_key.alias("__k"), F.col(time).alias("__t"))
    h = history.filter(valid & F.col(value).isNotNull() & F.col(tiebreak).isNotNull()).select(
        F.col(key).cast("string").alias("__k"), F.col(time).alias("__t"),
        F.col(tiebreak).cast("string").alias("__id"), F.col(value).cast("double").alias("__v"))
    p = p.withColumn("__b", bucket(F.col("__t")))
    h = h.withColumn("__b", bucket(F.col("__t")))

    both = (p.select("__pid", "__k", "__b", "__t", F.lit(0).alias("__kind"),
                     F.lit(None).cast("string").alias("__id"), F.lit(None).cast("double").alias("__v"))
            .unionByName(h.select(F.lit(None).cast(p.schema["__pid"].dataType).alias("__pid"),
                                  "__k", "__b", "__t", F.lit(1).alias("__kind"), "__id", "__v")))
    w = (Window.partitionBy("__k", "__b").orderBy("__t", "__kind", "__id")
         .rowsBetween(Window.unboundedPreceding, -1))
    in_bucket = (both.withColumn("__in", F.last("__v", ignorenulls=True).over(w))
                 .filter(F.col("__kind") == 0).select("__pid", "__k", "__b", "__in"))

    last_per_bucket = h.groupBy("__k", "__b").agg(
        F.max_by("__v", F.struct("__t", "__id")).alias("__last"))
    probe_buckets = in_bucket.select("__k", "__b").distinct()
    buckets = (probe_buckets.select("__k", "__b", F.lit(0).alias("__kind"),
                                    F.lit(None).cast("double").alias("__last"))
               .unionByName(last_per_bucket.withColumn("__kind", F.lit(1))))
    wc = Window.partitionBy("__k").orderBy("__b", "__kind").rowsBetween(Window.unboundedPreceding, -1)
    carry = (buckets.withColumn("__carry", F.last("__last", ignorenulls=True).over(wc))
             .filter(F.col("__kind") == 0).select("__k", "__b", "__carry"))

    joined = in_bucket.join(carry, [in_bucket["__k"] == carry["__k"], in_bucket["__b"].eqNullSafe(carry["__b"])],
                            "left")
    return joined.select(F.col("__pid").alias(probe_id),
                         F.coalesce(F.col("__in"), F.col("__carry")).alias(out))
