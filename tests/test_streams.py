"""Streaming jobs: batch equals stream, restarts neither lose nor repeat, state carries over."""

import math
import os

import pytest
from pyspark.sql import functions as F

from samplestream.operators.reports import hourly_aggregate
from samplestream.plans import streams
from samplestream.schemas import ENRICHED_COLUMNS
from samplestream.session import new_run_dir
from samplestream.sources import store
from samplestream.sources.feed import distinct_records
from samplestream.sources.tables import read_table
from samplestream.streaming import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _batch_kept(spark, folder):
    records = distinct_records(read_table(spark, folder, "feed_messages"))
    return jobs.kept_records(jobs.enrich_records(records))


def test_preprocess_stream_equals_batch(spark, folder):
    stream_out = streams.preprocess_stream(spark, folder)
    cols = ["feed_partition", "msg_offset", "msg_key", *ENRICHED_COLUMNS]
    batch_out = _batch_kept(spark, folder).select(*cols)
    a = stream_out.select(*cols)
    assert a.count() == batch_out.count()
    assert a.exceptAll(batch_out).count() == 0


def test_restart_neither_loses_nor_repeats(spark, folder):
    feed = read_table(spark, folder, "feed_messages")
    feed_dir = new_run_dir(spark, "test_feed_dir")
    out = new_run_dir(spark, "test_feed_out")
    middle = feed.selectExpr("percentile_approx(unix_micros(broker_time), 0.5) AS m").first().m
    feed.filter(F.unix_micros("broker_time") < middle).write.parquet(f"{feed_dir}/part=1")
    jobs.run_feed_reader(spark, feed_dir + "/part=1", out)
    first = spark.read.parquet(f"{out}/records").count()
    # after a restart the producer re-sends everything: copies of the first file plus newer records
    feed.write.mode("append").parquet(f"{feed_dir}/part=1")
    jobs.run_feed_reader(spark, feed_dir + "/part=1", out)
    records = spark.read.parquet(f"{out}/records")
    distinct = feed.select("feed_partition", "msg_offset").distinct().count()
    assert first < distinct
    assert records.count() == distinct
    assert records.select("feed_partition", "msg_offset").distinct().count() == distinct


def _one_pass(pdf):
    out = {}
    for key, grp in pdf.groupby(pdf["model_key"].fillna("\u0000"), sort=False):
        grp = grp.sort_values(["broker_time", "feed_partition", "msg_offset"])
        n, mean, m2, w, b, last = 0, 0.0, 0.0, 0.0, 0.0, None
        for r in grp.itertuples():
            x = r.sample_time.timestamp()
            n += 1
            d = x - mean
            mean += d / n
            m2 += d * (x - mean)
            std = 1.0 if n == 1 else max(math.sqrt(m2 / (n - 1)), 1e-6)
            z = (x - mean) / std
            label = 0.0 if last is None else last
            eta = 0.01 / n ** 0.25
            g = w * z + b - label
            w = w * (1 - 0.0001 * eta) - eta * g * z
            b = b - eta * g
            out[(r.feed_partition, r.msg_offset)] = (n, z, label, w * z + b)
            last = last if math.isnan(r.value) else r.value
    return out


def _in_parts(feed, folder, parts=3):
    """Feed records cut into ``parts`` by arrival, each a function that adds its part to ``folder``."""
    cuts = feed.select(F.percentile_approx(F.unix_micros("broker_time"),
                                           [i / parts for i in range(1, parts)]).alias("c")).first().c
    part = sum(F.when(F.unix_micros("broker_time") >= c, 1).otherwise(0) for c in cuts)
    return [lambda i=i: feed.filter(part == i).coalesce(1).write.mode("append").parquet(folder) for i in range(parts)]


def test_online_stream_in_batches_and_restarts_equals_one_pass(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    feed_dir, out = new_run_dir(spark, "test_online_feed"), new_run_dir(spark, "test_online_out")
    first, second, third = _in_parts(read_table(spark, folder, "feed_messages"), feed_dir)
    first()
    jobs.run_online(spark, feed_dir, out)
    second()
    jobs.run_online(spark, feed_dir, out)
    third()
    jobs.run_online(spark, feed_dir, out)
    online = spark.read.parquet(f"{out}/online")
    assert online.select("batch_id").distinct().count() == 3
    got = {(r.feed_partition, r.msg_offset): r for r in online.select(*jobs.ONLINE_COLUMNS).collect()}
    kept = jobs._targets(_batch_kept(spark, folder)).select(
        "feed_partition", "msg_offset", "broker_time", "sample_time", "value",
        F.coalesce("sampling_point", "region").alias("model_key"))
    want = _one_pass(kept.toPandas())
    assert set(got) == set(want)
    for k, (step, z, label, pred) in want.items():
        r = got[k]
        assert r.step == step and r.label == pytest.approx(label)
        assert r.z == pytest.approx(z, rel=1e-7, abs=1e-9)
        assert r.predicted_value == pytest.approx(pred, rel=1e-7, abs=1e-9)


def test_monolith_predicts_readings_without_a_value(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    limits, stored = read_table(spark, folder, "limits"), read_table(spark, folder, "measurements")
    feed_dir, out = new_run_dir(spark, "test_no_value_feed"), new_run_dir(spark, "test_no_value_out")
    for add in _in_parts(read_table(spark, folder, "feed_messages"), feed_dir, parts=2):
        add()
        jobs.run_monolith(spark, feed_dir, limits, stored, str(tmp_path / "none"), out)
    timed = _batch_kept(spark, folder).filter("determinand = 'BOD ATU' AND sample_time IS NOT NULL").select(
        "feed_partition", "msg_offset", "broker_time", "sample_time", "value",
        F.coalesce("sampling_point", "region").alias("model_key")).toPandas().replace(math.inf, math.nan)
    assert timed["value"].isna().any()
    want = _one_pass(timed)
    got = {(r.feed_partition, r.msg_offset): r for r in spark.read.parquet(f"{out}/online").collect()}
    assert set(got) == set(want)
    assert all(got[k].label == label and got[k].predicted_value == pytest.approx(pred, rel=1e-7, abs=1e-9)
               for k, (_, _, label, pred) in want.items())
    changes = spark.read.parquet(f"{out}/changes").filter("determinand = 'BOD ATU' AND sample_time IS NOT NULL")
    assert changes.count() == len(want) and changes.filter("predicted_value IS NULL").count() == 0
    odd = changes.limit(1).select("determinand", "sample_time", F.lit(math.inf).alias("value"), F.lit(0).alias("feed_partition"),
                                  F.lit(1).alias("msg_offset"))
    assert [r.value for r in jobs._targets(odd, without_value=True).collect()] == [None]


def test_hourly_stream_equals_batch(spark, folder):
    got = streams.hourly_aggregate_stream(spark, folder)
    want = hourly_aggregate(_batch_kept(spark, folder))
    cols = ["window_start", "determinand", "avg_value", "min_value", "max_value"]
    rounded = [F.col(c) if c in ("window_start", "determinand") else F.round(c, 9).alias(c) for c in cols]
    assert got.count() == want.count()
    assert got.select(*rounded).exceptAll(want.select(*rounded)).count() == 0


def test_batch_metrics_count_every_row(spark, folder):
    got = streams.batch_metrics_stream(spark, folder).collect()
    assert sum(r.records for r in got) == read_table(spark, folder, "feed_messages").count()
    assert sorted(r.batch_id for r in got) == list(range(len(got)))
    assert all(r.batch_seconds >= 0 for r in got)


def test_modular_stream_merges_every_id(spark, folder, tmp_path):
    table = streams.run_modular_stream(spark, folder, models_dir=str(tmp_path / "none"))
    stored_ids = {r.id for r in read_table(spark, folder, "measurements").select("id").collect()}
    fed_ids = {r.id for r in _batch_kept(spark, folder).select("id").collect()}
    ids = [r.id for r in table.select("id").collect()]
    assert len(ids) == len(set(ids)) and set(ids) == stored_ids | fed_ids
    models = {r.predicted_model for r in table.select("predicted_model").distinct().collect()}
    assert models <= {None, "online_sgd", "random_forest", "none"}
    assert table.filter(F.col("inserted_at").isNull()).count() == 0


@pytest.mark.parametrize("job, how", [(jobs.run_modular, store.merge_coalesce),
                                      (jobs.run_monolith, store.merge_replace)])
def test_stored_table_is_current_after_each_micro_batch(spark, folder, tmp_path, job, how):
    limits, stored = read_table(spark, folder, "limits"), read_table(spark, folder, "measurements")
    feed_dir, out = new_run_dir(spark, "test_merge_feed"), new_run_dir(spark, "test_merge_out")

    def table(where):
        rows = jobs.stored_table(spark, stored, where, how).drop("inserted_at", "violations", "raw_data").collect()
        return {r.id: tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows}

    feed = read_table(spark, folder, "feed_messages")
    tables = [table(out)]
    for add in _in_parts(feed, feed_dir, parts=2):
        add()
        job(spark, feed_dir, limits, stored, str(tmp_path / "none"), out)
        tables.append(table(out))
        arrived = distinct_records(spark.read.parquet(feed_dir))
        newest = jobs.kept_records(jobs.enrich_records(arrived)).filter(F.col("value").isNotNull()) \
            .groupBy("id").agg(F.max_by("value", F.struct(*jobs.RECORD_ORDER)).alias("value")).collect()
        if how is store.merge_coalesce:
            assert newest and all(tables[-1][r.id][4] == round(r.value, 6) for r in newest)
    assert tables[0] != tables[1] != tables[2]
    whole = new_run_dir(spark, "test_merge_whole")
    job(spark, os.path.join(folder, "feed_messages.parquet"), limits, stored, str(tmp_path / "none"), whole)
    assert table(whole) == tables[-1]


def test_running_stream_takes_new_records_and_publishes_until_stopped(spark, folder):
    feed_dir, out = new_run_dir(spark, "test_running_feed"), new_run_dir(spark, "test_running_out")
    first, second = _in_parts(read_table(spark, folder, "feed_messages"), feed_dir, parts=2)
    first()
    sent = []
    query = jobs.run_preprocess(spark, feed_dir, out, trigger={"processingTime": "1 second"},
                                publish=lambda messages, name, batch_id: sent.append((name, messages.count())))
    query.processAllAvailable()
    before = spark.read.parquet(f"{out}/enriched").count()
    assert query.isActive
    second()
    query.processAllAvailable()
    query.stop()
    total = _batch_kept(spark, folder).count()
    assert before < total == spark.read.parquet(f"{out}/enriched").count()
    assert sum(n for _, n in sent) == total and {name for name, _ in sent} == {"enriched_feed"}


def test_latest_start_sees_only_new_files(spark, folder):
    import time

    feed = read_table(spark, folder, "feed_messages")
    feed_dir = new_run_dir(spark, "test_latest_feed")
    out = new_run_dir(spark, "test_latest_out")
    feed.limit(100).write.parquet(feed_dir)
    jobs.run_feed_reader(spark, feed_dir, out, starting="latest")
    assert not os.path.exists(f"{out}/records") or spark.read.parquet(f"{out}/records").count() == 0
    time.sleep(1.5)
    feed.write.mode("append").parquet(feed_dir)
    jobs.run_feed_reader(spark, feed_dir, out, starting="latest")
    assert spark.read.parquet(f"{out}/records").count() == feed.dropDuplicates(["feed_partition", "msg_offset"]).count()


def test_prediction_stream_uses_newest_complete_forest(spark, data_root, tmp_path):
    from samplestream.plans import models

    folder = os.path.join(data_root, "sf0.01")
    models_dir = str(tmp_path / "models")
    assert models.retrain_and_publish(spark, folder, num_trees=5, models_dir=models_dir).first().trained
    events = streams.prediction_stream(spark, folder, models_dir=models_dir).collect()
    assert events and {e.predicted_model for e in events} == {"random_forest"}
    assert all(e.predicted_value is not None and math.isfinite(e.predicted_value) for e in events)
    online_only = streams.prediction_stream(spark, folder, models_dir=str(tmp_path / "empty")).collect()
    assert {e.predicted_model for e in online_only} == {"online_sgd"}
    assert len(online_only) == len(events)
