"""CSV exports of raw readings: every column read as text, names kept as written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',          # inner quotes are doubled
    "multiLine": "true",    # quoted fields may hold line breaks
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_export_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a header CSV with all columns as strings, nothing trimmed or typed.

    ``multi_line`` allows line breaks inside quoted fields, but then each file
    is read by one task; exports known to have none can pass ``False`` so
    large files are split across the cluster.
    """
    return spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower()).csv(path)


def write_export_csv(df: DataFrame, path: str, rows_per_file: int = 250_000) -> None:
    """Write rows as header CSV that :func:`read_export_csv` reads back unchanged.

    The folder ``path`` gets files of at most ``rows_per_file`` rows, each with
    the header, as a file with line breaks inside fields is read by one task.

    The target must not exist yet; nothing is ever overwritten.
    """
    (df.write.mode("errorifexists").options(**CSV_OPTIONS).option("quoteAll", "false")
     .option("maxRecordsPerFile", rows_per_file)
     .option("emptyValue", '""').csv(path))
