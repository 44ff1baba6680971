"""Versions of a stored table that a running stream keeps changing.

A stream writes its change rows per micro-batch below ``changes``.  Finished
changes are folded into a new version of the whole table beside the running
stream.  A version counts from the moment its row in ``version_log`` exists;
the row also says up to where the version holds the changes.  Stream and
readers go by the newest row: they read that version and only the changes after
it, so the cost of reading does not grow with the length of the run.

Changes are cut off by a column that rises with the stream: the number of the
micro-batch, or that of the change log's own batches.  A later batch's rows
count as newer than all folded ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from samplestream.sources import store
from samplestream.streaming import io

MICRO_BATCH, LOG_BATCH = "batch_id", "log_batch"


def newest_version(spark: SparkSession, out: str) -> Row | None:
    """The newest version's row of the version log, or None while the stored table itself is current."""
    log = io.read_batches(spark, f"{out}/version_log", newest=True)
    return None if log is None else log.first()


def current(spark: SparkSession, stored: DataFrame, out: str, cut: str = MICRO_BATCH,
            before: int | None = None) -> tuple[DataFrame, DataFrame | None, Row | None]:
    """The newest version, the finished changes that it lacks (None without any), and its row.

    ``before`` leaves out the changes of that micro-batch and later ones.
    """
    version = newest_version(spark, out)
    if version is None:
        return stored, io.read_batches(spark, f"{out}/changes", before=before), None
    table = spark.read.schema(store.MEASUREMENT_SCHEMA).parquet(f"{out}/versions/batch_id={version['version']}")
    after = version["last_batch"] if cut == MICRO_BATCH else None
    changes = io.read_batches(spark, f"{out}/changes", before=before, after=after)
    return table, None if changes is None else changes.filter(F.col(cut) > version["last_batch"]), version


def live_table(spark: SparkSession, stored: DataFrame, out: str, how: Callable = store.merge_coalesce,
               cut: str = MICRO_BATCH) -> DataFrame:
    """The stored table merged with the change rows of every finished micro-batch."""
    table, changes, _ = current(spark, stored, out, cut)
    return store.conform(table) if changes is None else how(table, changes, F.col("record_order"))


def fold(spark: SparkSession, stored: DataFrame, out: str, how: Callable = store.merge_coalesce, cut: str = MICRO_BATCH,
         through: int | None = None) -> str:
    """Write all finished changes, or those up to batch ``through``, into the next version; return its folder."""
    table, changes, last = current(spark, stored, out, cut)
    number, merged, newest = last["version"] + 1 if last else 1, 0, None
    if changes is not None:
        changes = changes if through is None else changes.filter(F.col(cut) <= through)
        merged, newest = changes.agg(F.count(F.lit(1)), F.max(cut)).first()
        table = how(table, changes, F.col("record_order"))
    if newest is None:
        newest = last["last_batch"] if last else -1
    io.write_batch(store.conform(table).sortWithinPartitions("sample_time"), f"{out}/versions", number)
    folder = f"{out}/versions/batch_id={number}"
    io.write_batch(spark.read.schema(store.MEASUREMENT_SCHEMA).parquet(folder).agg(*totals()).select(
        F.lit(number).cast("long").alias("version"), F.lit(newest).cast("long").alias("last_batch"),
        F.lit(merged).cast("long").alias("merged_changes"), "*"), f"{out}/version_log", number)
    return folder


def totals() -> list[Column]:
    """What a version's row tells about its table."""
    return [F.count(F.lit(1)).alias("rows"), F.count_if("violation").alias("violations"),
            F.count("predicted_value").alias("predictions")]


def due(spark: SparkSession, stored: DataFrame, out: str, factor: int, ended: bool) -> int | None:
    """The log batch after which the next version is due, or None.

    It is due once ``factor`` times the changes that the newest version lacks
    reach its number of rows.  A batch counts when a later one has arrived, or
    when the stream has ``ended``, so the versions don't depend on when this is
    asked.
    """
    table, changes, version = current(spark, stored, out, LOG_BATCH)
    if changes is None:
        return None
    rows = version["rows"] if version else table.count()
    per_batch = changes.groupBy(LOG_BATCH).count()
    so_far = Window.orderBy(LOG_BATCH)  # one row per batch since the newest version
    growth = per_batch.select(LOG_BATCH, F.sum("count").over(so_far).alias("pending"),
                              F.lead(LOG_BATCH).over(so_far).isNotNull().alias("whole"))
    return growth.filter((F.col("pending") * factor >= rows) & (F.col("whole") | F.lit(ended))).agg(F.min(LOG_BATCH)).first()[0]


def version_log(spark: SparkSession, stored: DataFrame, out: str) -> DataFrame:
    """One row per version, with the batch after which it was made; version 0 is the stored table."""
    first = stored.agg(*totals()).select(F.lit(0).cast("long").alias("version"), F.lit(None).cast("long").alias("last_batch"),
                                         F.lit(0).cast("long").alias("merged_changes"), "*")
    later = io.read_batches(spark, f"{out}/version_log")
    return first if later is None else first.unionByName(later.drop("batch_id"))


def fold_beside(query: StreamingQuery, spark: SparkSession, stored: DataFrame, out: str, factor: int = 10,
                made: dict[int, int] | None = None, pause: float = 1.0) -> None:
    """Make every version that falls due while ``query`` runs, and those due at its end.

    ``made`` tells the newest log batch in each micro-batch that this run has
    written.  Those that the version before the newest already holds are
    removed, as no reader needs them any more: one that began with an older
    version has had the time of a whole version to finish.
    """
    while True:
        ended = query.awaitTermination(pause)
        while (through := due(spark, stored, out, factor, ended)) is not None:
            before = newest_version(spark, out)
            fold(spark, stored, out, cut=LOG_BATCH, through=through)
            for batch in [b for b, newest in list((made or {}).items()) if before and newest <= before["last_batch"]]:
                io.remove_batch(spark, f"{out}/changes", batch)
                del made[batch]
        if ended:
            return
