"""A stored table that is folded into versions while its change log streams in."""

import os

import pytest
from pyspark.sql import functions as F

from samplestream.plans import streams
from samplestream.session import new_run_dir
from samplestream.sources import store
from samplestream.sources.tables import read_table
from samplestream.streaming import io, jobs, versions


def _expected(stored, log, factor):
    """Versions by the plain rule: merge everything so far whenever enough changes wait."""
    log = log.filter("id IS NOT NULL")
    sizes = {r.batch_id: r.n for r in log.groupBy("batch_id").agg(F.countDistinct("seq").alias("n")).collect()}
    rows, pending, out = stored.count(), 0, []
    for batch in sorted(sizes):
        pending += sizes[batch]
        if pending * factor >= rows:
            merged = store.merge_coalesce(stored, log.filter(F.col("batch_id") <= batch))
            rows, violations, predictions = merged.agg(*versions.totals()).first()
            out.append((len(out) + 1, batch, pending, rows, violations, predictions))
            pending = 0
    return out


@pytest.mark.parametrize("scale, factor", [("odd", 10), ("sf0.001", 4)])
def test_versions_follow_the_rule(spark, data_root, scale, factor):
    folder = os.path.join(data_root, scale)
    stored, log = read_table(spark, folder, "measurements"), read_table(spark, folder, "measurement_changes")
    found = [tuple(r) for r in streams.compact_while_streaming(spark, folder, factor).orderBy("version").collect()]
    assert found[0][:3] == (0, None, 0) and found[0][3] == stored.count()
    assert len(found) > 2 and found[1:] == _expected(stored, log, factor)


def test_pieces_and_restarts_give_the_same_versions_and_merged_batches_go(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    stored, log = read_table(spark, folder, "measurements"), read_table(spark, folder, "measurement_changes")
    pieces, out = new_run_dir(spark, "test_version_log"), new_run_dir(spark, "test_versions")
    borders = sorted(r[0] for r in log.select("batch_id").distinct().collect())
    cuts = [borders[i * len(borders) // 5] for i in range(1, 5)]
    for low, high in zip([-1, *cuts], [*cuts, borders[-1]]):
        log.filter((F.col("batch_id") > low) & (F.col("batch_id") <= high)).coalesce(1).write.mode("append").parquet(pieces)
    jobs.run_live_store(spark, pieces, stored, out, max_files_per_trigger=1, factor=4)
    found = [tuple(r) for r in versions.version_log(spark, stored, out).orderBy("version").collect()][1:]
    assert found == _expected(stored, log, 4)
    left = [batch for batch, _ in io.finished_batches(spark, f"{out}/changes")]
    assert left and 0 not in left and len(left) < 5
    live, merged = jobs.live_store(spark, stored, out), store.merge_coalesce(stored, log)
    for a, b in ((live, merged), (merged, live)):
        assert a.drop("inserted_at", "violations").exceptAll(b.drop("inserted_at", "violations")).isEmpty()
    jobs.run_live_store(spark, pieces, stored, out, factor=4)  # nothing new
    assert versions.version_log(spark, stored, out).count() == len(found) + 1


def test_merges_leave_untouched_rows_in_place(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    stored, log = read_table(spark, folder, "measurements"), read_table(spark, folder, "measurement_changes")
    plan = store.merge_coalesce(stored, log)._jdf.queryExecution().toString()
    assert "FullOuter" not in plan and "SortMergeJoin" not in plan
