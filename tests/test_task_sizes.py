import glob

from pyspark.sql import functions as F
import pytest
from samplestream.schemas import EXPORT_FIELDS
from samplestream.sources.csv import read_export_csv, write_export_csv


def test_csv_export_is_cut_into_files_of_bounded_size(spark, tmp_path):
    rows = spark.range(0, 25, 1, 1).select(F.col("id").cast("string").alias("line_no"), F.lit('a "b",\nc').alias("label"))
    write_export_csv(rows, str(tmp_path / "csv"), rows_per_file=10)
    assert len(glob.glob(str(tmp_path / "csv/*.csv"))) == 3
    back = read_export_csv(spark, str(tmp_path / "csv"))
    assert back.count() == 25 and back.exceptAll(rows).isEmpty()


@pytest.fixture
def packed(spark, tmp_path):
    """Export lines in a single file, every other one without an id, while small partitions are not joined again."""
    lines = spark.range(0, 2000, 1, 1).select(
        F.col("id").alias("line_no"), F.when(F.col("id") % 2 == 0, F.concat(F.lit("M-"), "id")).alias("measurement_id"),
        *[F.lit("7").alias(c) for c in EXPORT_FIELDS if c != "measurement_id"])
    lines.write.parquet(str(tmp_path / "sample_rows.parquet"))
    spark.createDataFrame([("7", 5.0)], "determinand string, limit double").write.parquet(str(tmp_path / "limits.parquet"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield str(tmp_path)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
