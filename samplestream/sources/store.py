"""The keyed measurement table as versioned Parquet folders.

Without a transactional table format, a merge never rewrites the data it
reads: each merge lands in a new folder ``v000001``, ``v000002`` … and the
newest folder holding Spark's ``_SUCCESS`` marker is the current version.
Appended rows go to new files of the current version.  Files are sorted by
sample time, so that readers of a period skip most of each file.
Readers always see a complete version; a failed write leaves an incomplete
folder that is simply never chosen.

Merges first aggregate the change rows to one per id; partial aggregation
collapses repeated changes before the shuffle, and replayed change rows
(identical rows with the same ``seq``) cannot change the result.  Changes to a
bounded number of ids then go to the stored rows, which stay where they are;
beyond that both sides shuffle once on the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samplestream.schemas import MEASUREMENT_COLUMNS, MEASUREMENT_SCHEMA, MERGED_COLUMNS

VERSION_PREFIX = "v"
# Aggregated change rows, of about 1 kB each, that may go to every executor.
BROADCAST_CHANGES = 50_000

# Columns the insert-if-absent rule fills for a new id.
INSERT_COLUMNS = ["id", "sampling_point", "sample_time", "determinand", "value",
                  "predicted_value", "predicted_model", "raw_data"]


def conform(df: DataFrame, inserted_at: Column | None = None) -> DataFrame:
    """Select the fixed measurement schema; missing columns become typed nulls."""
    cols = []
    for field in MEASUREMENT_SCHEMA.fields:
        if field.name in df.columns:
            c = F.col(field.name).cast(field.dataType)
            if field.name == "inserted_at":
                c = F.coalesce(c, inserted_at if inserted_at is not None else F.current_timestamp())
        elif field.name == "inserted_at":
            c = inserted_at if inserted_at is not None else F.current_timestamp()
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, store: str) -> list[tuple[int, bool]]:
    fs, root = _fs(spark, store)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX) and name[1:].isdigit():
            done = fs.exists(status.getPath().suffix("/_SUCCESS"))
            out.append((int(name[1:]), done))
    return sorted(out)


def current_version(spark: SparkSession, store: str) -> str | None:
    """Path of the newest complete version, or None when the store is empty."""
    complete = [n for n, done in _versions(spark, store) if done]
    return f"{store.rstrip('/')}/{VERSION_PREFIX}{complete[-1]:06d}" if complete else None


def next_version(spark: SparkSession, store: str) -> str:
    taken = [n for n, _ in _versions(spark, store)]
    return f"{store.rstrip('/')}/{VERSION_PREFIX}{(max(taken) + 1 if taken else 1):06d}"


def version_number(path: str) -> int:
    return int(path.rstrip("/").rsplit("/", 1)[1][len(VERSION_PREFIX):])


def read_current(spark: SparkSession, store: str) -> DataFrame:
    """The current version, or an empty table with the fixed schema."""
    path = current_version(spark, store)
    if path is None:
        return spark.createDataFrame([], MEASUREMENT_SCHEMA)
    return spark.read.schema(MEASUREMENT_SCHEMA).parquet(path)


def write_version(df: DataFrame, spark: SparkSession, store: str) -> str:
    """Write ``df`` (conformed) as the next version and return its path."""
    path = next_version(spark, store)
    conform(df).sortWithinPartitions("sample_time").write.mode("errorifexists").parquet(path)
    return path


def append(df: DataFrame, spark: SparkSession, store: str) -> str:
    """Add ``df`` to the current version as new files (table created if absent)."""
    path = current_version(spark, store)
    if path is None:
        return write_version(df, spark, store)
    conform(df).sortWithinPartitions("sample_time").write.mode("append").parquet(path)
    return path


def mark_merged(spark: SparkSession, version: str, seq: int) -> None:
    """Note beside a version's files that it holds all changes up to ``seq``."""
    fs, note = _fs(spark, f"{version}/_merged_seq")
    out = fs.create(note, False)
    out.write(bytearray(str(seq).encode()))
    out.close()


def pending_changes(spark: SparkSession, version: str | None, changes: DataFrame) -> DataFrame:
    """The change rows that readers of ``version`` must still merge into it.

    These are all of them as long as the version has no note.  That is safe,
    since merging a change again alters nothing.
    """
    if version is None:
        return changes
    fs, note = _fs(spark, f"{version}/_merged_seq")
    if not fs.exists(note):
        return changes
    stream = fs.open(note)
    merged = int(bytes(stream.readAllBytes()).decode())
    stream.close()
    return changes.filter(F.col("seq") > merged)


def _order_col(seq) -> Column:
    return F.col(seq) if isinstance(seq, str) else seq


def _changes(changes: DataFrame, seq) -> DataFrame:
    """Change rows with an id, in the stored layout, with ``__seq`` and ``__written``."""
    ch = changes.filter(F.col("id").isNotNull())
    cols = [F.col("id")]
    for field in MEASUREMENT_SCHEMA.fields:
        if field.name in ("id", "inserted_at"):
            continue
        src = F.col(field.name).cast(field.dataType) if field.name in ch.columns else F.lit(None).cast(field.dataType)
        cols.append(src.alias(field.name))
    written = F.col("written_at").cast("timestamp") if "written_at" in ch.columns else F.lit(None).cast("timestamp")
    return ch.select(*cols, _order_col(seq).alias("__seq"), written.alias("__written"))


def newest_values(columns: list[str], order: Column) -> list[Column]:
    """Aggregates taking the newest non-null value of each column."""
    return [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in columns]


def _join_stored(stored: DataFrame, per_id: DataFrame) -> DataFrame:
    """Full outer join of the stored table with one aggregated change row per id."""
    st = conform(stored).select(*[F.col(c).alias(f"__s_{c}") for c in MEASUREMENT_COLUMNS])
    if per_id.select("id").limit(BROADCAST_CHANGES + 1).count() > BROADCAST_CHANGES:
        return st.join(per_id, st["__s_id"] == per_id["id"], "full_outer")
    known = st.select("__s_id").join(F.broadcast(per_id.select("id")), F.col("__s_id") == F.col("id"), "left_semi")
    new = per_id.join(F.broadcast(known), F.col("id") == F.col("__s_id"), "left_anti")
    return st.join(F.broadcast(per_id), F.col("__s_id") == F.col("id"), "left").unionByName(new, allowMissingColumns=True)


def _first_write(now: Column | None) -> Column:
    return F.coalesce(F.col("__s_inserted_at"), F.col("__first_written"),
                      now if now is not None else F.current_timestamp()).alias("inserted_at")


def _merged(column: str, keep_stored: bool) -> Column:
    newest = F.coalesce(F.col(column), F.col(f"__s_{column}"))
    kept = F.when(F.col("__s_id").isNotNull(), F.col(f"__s_{column}")).otherwise(newest) if keep_stored else newest
    return kept.alias(column)


def merge_coalesce(stored: DataFrame, changes: DataFrame, seq="seq",
                   now: Column | None = None, only: list[str] | None = None) -> DataFrame:
    """Per id and column, the newest non-null change value wins, else the stored value.

    ``seq`` orders the change rows (a column name or an orderable column such
    as a struct of record positions).  ``false`` is a value and overwrites
    ``true``; a null never erases.  Stored ids keep ``inserted_at``; new ids
    take their earliest ``written_at`` when the changes carry one, else
    ``now`` (the merge time).  Replayed change rows (same ``seq``, same row)
    cannot change the result.  With ``only``, stored rows change in the columns
    that it names and keep all others.
    """
    ch = _changes(changes, seq)
    per_id = ch.groupBy("id").agg(
        *newest_values(MERGED_COLUMNS, F.col("__seq")),
        F.min("__written").alias("__first_written"))
    joined = _join_stored(stored, per_id)
    return joined.select(
        F.coalesce(F.col("__s_id"), F.col("id")).alias("id"),
        *[_merged(c, only is not None and c not in only) for c in MERGED_COLUMNS],
        _first_write(now)).select(*MEASUREMENT_COLUMNS)


def merge_replace(stored: DataFrame, changes: DataFrame, seq="seq",
                  now: Column | None = None) -> DataFrame:
    """Per id, the newest change row replaces the whole stored row, nulls included."""
    ch = _changes(changes, seq)
    per_id = ch.groupBy("id").agg(
        F.max_by(F.struct(*[F.col(c) for c in MERGED_COLUMNS]), F.col("__seq")).alias("__r"),
        F.min("__written").alias("__first_written"))
    joined = _join_stored(stored, per_id)
    changed = F.col("id").isNotNull()
    return joined.select(
        F.coalesce(F.col("__s_id"), F.col("id")).alias("id"),
        *[F.when(changed, F.col("__r").getField(c)).otherwise(F.col(f"__s_{c}")).alias(c) for c in MERGED_COLUMNS],
        _first_write(now)).select(*MEASUREMENT_COLUMNS)


def insert_missing(stored: DataFrame, changes: DataFrame, seq: str = "seq",
                   now: Column | None = None) -> DataFrame:
    """Stored rows unchanged, plus ids seen only in changes, from their first change row.

    Only the id column of the stored table is shuffled (for the anti join);
    stored rows pass through without moving.
    """
    ch = changes.filter(F.col("id").isNotNull())
    filled = [(F.col(c) if c in ch.columns else F.lit(None).cast(MEASUREMENT_SCHEMA[c].dataType)).alias(c)
              for c in INSERT_COLUMNS if c != "id"]
    first = ch.groupBy("id").agg(F.min_by(F.struct(*filled), _order_col(seq)).alias("__r"))
    first = first.select("id", *[F.col("__r").getField(c).alias(c) for c in INSERT_COLUMNS if c != "id"])
    new = first.join(stored.select("id"), "id", "left_anti")
    return conform(stored).unionByName(conform(new, inserted_at=now if now is not None else F.current_timestamp()))
