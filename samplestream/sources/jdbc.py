"""The measurement table in a relational database, through Spark's JDBC source.

Reads are split into parallel range scans on a numeric or time column.
Merges write the merged rows to a staging table; the final upsert statement is
the database's own (for example ``INSERT ... ON CONFLICT (id) DO UPDATE``) and
runs there, outside Spark.  Connection settings have no defaults: pass the URL
and credentials from your own configuration.  No JDBC driver is bundled, so
these helpers are exercised only through the Parquet store here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from samplestream.sources.store import conform


def read_measurements(spark: SparkSession, url: str, table: str, properties: dict,
                      partition_column: str | None = None, lower: str | int | None = None,
                      upper: str | int | None = None, partitions: int = 1) -> DataFrame:
    """Read the stored table, in ``partitions`` range scans when bounds are given."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def write_staging(rows: DataFrame, url: str, table: str, properties: dict, batch_size: int = 1000) -> None:
    """Append rows in the fixed stored-table schema to a staging table (created if absent)."""
    props = dict(properties)
    props.setdefault("batchsize", str(batch_size))
    conform(rows).write.jdbc(url, table, mode="append", properties=props)
