"""Shared helpers: saved intermediate tables, words of texts, and gapless positions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplestream.session import new_run_dir

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\v\f\r"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that every executor can read, whichever
    executors are lost, and no step is computed twice.
    """
    path = f"{new_run_dir(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words between blanks, as a long; 0 for null and blank texts."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, "[ \\t-\\r]+"))).otherwise(0).cast("long")


def raw_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null becomes the empty text."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def small_batches(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or one row if that is longer."""
    for batch in batches:
        start, held = 0, 0
        sizes = pc.binary_length(batch.column(column)).to_pylist()
        for row, size in enumerate(sizes):
            if row > start and held + (size or 0) > max_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def numbered(df: DataFrame, key: str, order: str, name: str, buckets: int = 1024) -> DataFrame:
    """Add ``name``: a gapless position from 0 within each ``key``.

    Rows go by a hash of ``order`` into buckets of even size.  One small table
    of row counts gives each bucket its first position, so that no task ever
    holds a whole key.  ``df`` is read twice and must give the same rows.
    """
    placed = df.withColumn("_bucket", F.pmod(F.xxhash64(order, F.lit(7)), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = (placed.groupBy(key, "_bucket").agg(F.count("*").alias("_rows"))
             .select(F.col(key).alias("_key"), F.col("_bucket").alias("_its"),
                     F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first")))
    inside = Window.partitionBy(key, "_bucket").orderBy(order)
    joined = placed.join(first, placed[key].eqNullSafe(first["_key"]) & (placed["_bucket"] == first["_its"]))
    return (joined.withColumn(name, F.col("_first") + F.row_number().over(inside) - 1)
            .drop("_bucket", "_key", "_its", "_first"))


def large_batches(batches: Iterator[pa.RecordBatch], rows: int = 200_000) -> Iterator[pa.RecordBatch]:
    """Join small batches of short values, for work whose cost is mostly per batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held = []
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
