"""Stream sources and idempotent micro-batch sinks.

Feeds are folders (or single files) of Parquet records.  Micro-batch outputs
are written to ``{root}/batch_id={n}``; a batch replayed after a failure
either finds its output complete and skips it, or replaces its own
incomplete attempt, so nothing is counted twice.  Readers see the folder as a
table partitioned by ``batch_id``.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplestream.sources.feed import RECORD_KEY

# Exact by default: every record key is remembered.  Set a delay such as
# "1 day" to bound the state when broker times only grow; a record whose broker
# time lags the newest seen by more than the delay is then treated as late.
DEDUPE_WATERMARK = None


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a one-file glob."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{name[:-1]}[{name[-1]}]"
    return path


def _start_marker(spark: SparkSession, checkpoint: str) -> int:
    """Start time (ms) of a stream begun at the latest position, kept with its checkpoint."""
    fs, marker = _fs(spark, f"{checkpoint.rstrip('/')}/_started_at_ms")
    if fs.exists(marker):
        stream = fs.open(marker)
        try:
            return int(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()
    now = int(time.time() * 1000)
    out = fs.create(marker, False)
    out.write(bytearray(str(now).encode()))
    out.close()
    return now


def read_feed_stream(spark: SparkSession, path: str | DataFrame, checkpoint: str, starting: str = "earliest",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of records, from the earliest or the latest position.

    A stream that is already open, such as a Kafka topic, is used as it is.
    """
    if isinstance(path, DataFrame):
        return path
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(stream_path(spark, path))
    if starting == "latest":
        started = _start_marker(spark, checkpoint)
        stream = stream.filter(F.col("_metadata.file_modification_time") > F.timestamp_millis(F.lit(started)))
    return stream


def distinct_stream_records(stream: DataFrame, watermark: str | None = DEDUPE_WATERMARK) -> DataFrame:
    """Drop redelivered records (exact copies sharing partition and offset).

    ``None`` (the default) keeps every record key in the state store, which is
    exact.  With a watermark on the broker append time the state is bounded: a
    copy is recognised while its broker time is within ``watermark`` of the
    newest seen, and older records are dropped as late.
    """
    if watermark:
        return stream.withWatermark("broker_time", watermark).dropDuplicates(RECORD_KEY + ["broker_time"])
    return stream.dropDuplicates(RECORD_KEY)


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> bool:
    """Write one micro-batch output exactly once; tell whether this call has written it.

    A replayed batch whose output is already complete (``_SUCCESS`` present)
    is skipped; an incomplete folder left by a failed attempt of this same
    batch is replaced.
    """
    path = f"{root.rstrip('/')}/batch_id={batch_id}"
    fs, done = _fs(df.sparkSession, f"{path}/_SUCCESS")
    if fs.exists(done):
        return False
    df.write.mode("overwrite").parquet(path, partitionBy=partition_by)
    return True


def remove_batch(spark: SparkSession, root: str, batch_id: int) -> None:
    """Remove one micro-batch output; only for outputs that the running job has itself written."""
    fs, folder = _fs(spark, f"{root.rstrip('/')}/batch_id={batch_id}")
    fs.delete(folder, True)


def finished_batches(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Number and folder of every finished micro-batch output under ``root``, oldest first."""
    fs, pattern = _fs(spark, f"{root.rstrip('/')}/batch_id=*/_SUCCESS")
    folders = [done.getPath().getParent() for done in fs.globStatus(pattern) or []]
    return sorted((int(folder.getName().split("=")[1]), folder.toString()) for folder in folders)


def read_batches(spark: SparkSession, root: str, before: int | None = None,
                 newest: bool = False, after: int | None = None) -> DataFrame | None:
    """Finished micro-batch outputs under ``root`` with their ``batch_id``, or None when there is none.

    ``before`` leaves out that batch and later ones, ``after`` that batch and
    earlier ones; ``newest`` takes only the last of the rest.
    """
    paths = [path for batch, path in finished_batches(spark, root)
             if (before is None or batch < before) and (after is None or batch > after)]
    if not paths:
        return None
    return spark.read.option("basePath", root).parquet(*(paths[-1:] if newest else paths))


def saved_batch(spark: SparkSession, batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Write one micro-batch and read it back as an ordinary table.

    What follows then reads only the columns it needs, is planned adaptively,
    and does not repeat the stream's own work when an executor is lost.
    """
    write_batch(batch, root, batch_id)
    return spark.read.parquet(f"{root.rstrip('/')}/batch_id={batch_id}")
