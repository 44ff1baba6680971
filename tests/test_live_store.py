"""The stored table while its change log streams in, compaction, and recovery of lost readings."""

import os

import pytest
from pyspark.sql import functions as F

from samplestream.plans import streams
from samplestream.session import new_run_dir
from samplestream.sources import feed, store
from samplestream.sources.tables import read_table
from samplestream.streaming import jobs

from oracle import assert_same, duck


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_log_in_pieces_gives_the_same_totals_and_table(spark, folder):
    stored, log = read_table(spark, folder, "measurements"), read_table(spark, folder, "measurement_changes")
    pieces, out = new_run_dir(spark, "test_log"), new_run_dir(spark, "test_live")
    first, second = [r[0] for r in log.selectExpr("explode(percentile(seq, array(0.3, 0.6)))").collect()]
    parts = [log.filter(F.col("seq") <= first), log.filter((F.col("seq") > first) & (F.col("seq") <= second)),
             log.filter(F.col("seq") <= second), log.filter(F.col("seq") > second)]  # the third comes again
    held = []
    for part in parts:  # each run continues from the checkpoint
        part.coalesce(1).write.mode("append").parquet(pieces)
        jobs.run_live_store(spark, pieces, stored, out)
        held.append(jobs.stored_table(spark, stored, out).count())
    assert held == sorted(held) and held[1] == held[2] and held[0] < held[3]
    assert_same(jobs.live_totals(spark, out), duck(folder), streams.LIVE_STORE_STREAM_SQL)
    merged = store.merge_coalesce(stored, log).drop("inserted_at", "violations")
    live = jobs.stored_table(spark, stored, out).drop("inserted_at", "violations")
    assert merged.exceptAll(live).isEmpty() and live.exceptAll(merged).isEmpty()


def test_ids_named_by_payloads_match_the_full_decoding(spark):
    payloads = ['{"@id": "a", "id": "b"}', '{"@id": "", "id": "b"}', '{"id": 7.50}', '{"@id": null}', '{"result": 1}',
                '{"@id": "q\\"", "determinand": {"label": "x"}}']  # made up for this test
    records = spark.createDataFrame(list(enumerate(payloads)), "msg_offset long, payload string")
    full = feed.resolve_fields(feed.decode_payloads(records), ["msg_offset"]).select("msg_offset", "id")
    assert sorted(feed.named_ids(records).select("msg_offset", "id").collect()) == sorted(full.collect())
    assert [r.id for r in full.orderBy("msg_offset").limit(3).collect()] == ["a", "b", "7.50"]
