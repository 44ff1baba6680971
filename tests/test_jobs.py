"""Job-level laws: round trips, partitions of the input, merges and forest bounds."""

import glob
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from samplestream.operators.features import training_window
from samplestream.plans import feeds, lines, messages, models
from samplestream.schemas import EXPORT_FIELDS, LINE_COLUMNS, MEASUREMENT_COLUMNS
from samplestream.session import new_run_dir
from samplestream.sources.csv import read_export_csv, write_export_csv
from samplestream.sources.feed import is_json_object
from samplestream.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_enrich_and_quarantine_partition_the_lines(spark, folder):
    total = read_table(spark, folder, "sample_rows").count()
    kept = lines.enrich_readings(spark, folder)
    rejected = lines.line_quarantine(spark, folder)
    assert kept.count() + rejected.count() == total
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= {"null_id", "bad_coordinates"}
    sample = kept.filter(F.col("raw_data").isNotNull()).limit(50).collect()
    for row in sample:
        raw = json.loads(row.raw_data)
        assert raw["@id"] == row.id and "line_no" not in raw


def test_route_regions_partition(spark, folder):
    routed = lines.route_regions(spark, folder)
    assert routed.count() == read_table(spark, folder, "sample_rows").count()
    assert routed.select("line_no").distinct().count() == routed.count()
    only = lines.route_regions(spark, folder, regions=["AN", "SW"])
    assert set(r.producer_region for r in only.select("producer_region").distinct().collect()) <= {"AN", "SW"}


def test_encode_round_trip(spark, folder):
    enriched = {r.line_no: r for r in lines.enrich_readings(spark, folder).limit(300).collect()}
    encoded = messages.encode_messages(spark, folder).filter(F.col("line_no").isin(list(enriched))).collect()
    for row in encoded:
        value = json.loads(row.value)
        src = enriched[row.line_no]
        assert set(value) == {"id", "sampling_point", "sample_time", "determinand", "value", "unit", "easting",
                              "northing", "latitude", "longitude", "region", "producer_region", "raw_data"}
        assert value["id"] == src.id and value["region"] == src.region
        assert value["raw_data"] == (json.loads(src.raw_data) if src.raw_data else None)
        if src.value is not None and math.isfinite(src.value):
            assert value["value"] == pytest.approx(src.value, rel=1e-12)
        assert row.msg_key == (src.sampling_point or src.id)


def test_single_feed_round_trip(spark, folder):
    out = messages.produce_single_feed(spark, folder, feed_dir=new_run_dir(spark, "test_single_feed"))
    lines_by_no = {r.line_no: r for r in read_table(spark, folder, "sample_rows").collect()}
    rows = out.collect()
    assert len(rows) == len(lines_by_no)
    order = sorted(lines_by_no)
    for row in rows:
        assert row.send_order == order.index(row.line_no) + 1 if row.line_no < 50 else True
        payload = json.loads(row.payload)
        src = lines_by_no[row.line_no]
        assert payload == {EXPORT_FIELDS[c]: getattr(src, c) for c in LINE_COLUMNS}


def test_region_feeds_order_and_payload(spark, folder):
    out = messages.produce_region_feeds(spark, folder, limit=None,
                                        feed_dir=new_run_dir(spark, "test_region_feeds")).collect()
    positions = {(r.producer_region, r.send_order) for r in out}
    assert len(positions) == len(out)
    by_region = {}
    for r in out:
        by_region.setdefault(r.producer_region, []).append(r.send_order)
    for orders in by_region.values():
        assert sorted(orders) == list(range(1, len(orders) + 1))
    payload = json.loads(out[0].payload)
    assert payload["_producer_region"] == out[0].producer_region and "+00:00" in payload["_producer_timestamp"]
    limited = messages.produce_region_feeds(spark, folder, limit=5, feed_dir=new_run_dir(spark, "test_rf_limit"))
    assert limited.agg(F.max("send_order")).first()[0] == 5
    ordered = feeds.order_by_time(spark, folder).collect()
    assert len(ordered) == len(out)


def test_csv_round_trip(spark, folder):
    path = new_run_dir(spark, "test_csv")
    src = read_table(spark, folder, "sample_rows")
    text = src.select(F.col("line_no").cast("string").alias("line_no"), *LINE_COLUMNS)
    write_export_csv(text.coalesce(1), path)
    back = read_export_csv(spark, path)
    assert back.columns == ["line_no", *LINE_COLUMNS]
    norm = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in back.columns]
    assert text.select(*norm).exceptAll(back.select(*norm)).count() == 0
    assert back.select(*norm).exceptAll(text.select(*norm)).count() == 0


def test_union_feeds(spark, folder):
    src = read_table(spark, folder, "sample_rows").withColumn("producer_region", F.lit("AN"))
    a = src.filter(F.col("line_no") % 2 == 0).drop("result_qualifier")
    b = src.filter(F.col("line_no") % 2 == 1)
    merged = messages.union_feeds([a, b])
    assert merged.count() == src.count()
    assert merged.filter((F.col("line_no") % 2 == 0) & F.col("result_qualifier").isNotNull()).count() == 0


MERGE_SQL = """
WITH ch AS (SELECT DISTINCT * FROM measurement_changes WHERE id IS NOT NULL),
u AS (SELECT id, {cols}, 0 AS src, NULL::BIGINT AS seq FROM measurements
      UNION ALL SELECT id, {cols}, 1, seq FROM ch)
SELECT id, {aggs} FROM u GROUP BY id
"""
PLAIN = ["sampling_point", "sample_time", "determinand", "value", "unit", "violation", "easting", "northing",
         "latitude", "longitude", "region", "raw_data", "predicted_value", "predicted_model", "producer_region"]


def test_forest_laws_and_saved_version(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    models_dir = str(tmp_path / "models")
    fitted = models.train_forest(spark, folder, num_trees=20, models_dir=models_dir).collect()
    values = [r.value for r in fitted]
    lo, hi = min(values), max(values)
    assert all(lo <= r.fitted_value <= hi for r in fitted)
    mean = sum(values) / len(values)
    mse_fit = sum((r.value - r.fitted_value) ** 2 for r in fitted) / len(fitted)
    mse_mean = sum((v - mean) ** 2 for v in values) / len(values)
    assert mse_fit <= mse_mean
    report = models.retrain_and_publish(spark, folder, num_trees=10, models_dir=models_dir).first()
    assert report.trained and report.model_version == "v000002" and report.training_rows > 0
    none = models.retrain_and_publish(spark, folder, num_trees=10, threshold=10 ** 9, models_dir=models_dir).first()
    assert not none.trained and none.model_version is None and none.training_rows == 0
    from samplestream.operators import forest
    model = forest.load_latest(spark, models_dir)
    feats = models.training_features(read_table(spark, folder, "measurements"))
    preds = [r.p for r in forest.score(model, feats, ["id"], "p").collect()]
    assert all(math.isfinite(p) and lo <= p <= hi for p in preds)


def test_predict_best_paths(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    online_rows = models.predict_best(spark, folder, has_forest=False).collect()
    assert {r.predicted_model for r in online_rows} <= {"online_sgd", "none"}
    assert all(r.predicted_value is None for r in online_rows if r.predicted_model == "none")
    models_dir = str(tmp_path / "published")
    models.retrain_and_publish(spark, folder, num_trees=5, models_dir=models_dir)
    forest_rows = models.predict_best(spark, folder, models_dir=models_dir).collect()
    assert len(forest_rows) == len(online_rows)
    assert {r.predicted_model for r in forest_rows} <= {"random_forest", "none"}
    assert all(math.isfinite(r.predicted_value) for r in forest_rows if r.predicted_model == "random_forest")


def test_one_infinite_reading_leaves_later_predictions_finite(spark):
    import datetime as dt

    from samplestream.operators import online
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    made = [(str(i), "BOD ATU", "AN-1", "r", start + dt.timedelta(hours=i), math.inf if i == 5 else float(i % 4), i) for i in range(60)]
    rows = spark.createDataFrame(made, "id string, determinand string, sampling_point string, region string, sample_time timestamp, "
                                       "value double, line_no long")
    found = {r.line_no: r.predicted_value for r in models.best_predictions(rows, rows, None).collect()}
    assert len(found) == 60 and all(math.isfinite(p) for p in found.values())
    keyed, state, parts = rows.withColumn("model_key", F.col("sampling_point")), None, {}
    for part in (keyed.filter("line_no < 6"), keyed.filter("line_no >= 6")):  # the batch after the infinite reading goes on from its state
        scored = online.online_rows(part, "sample_time", ["sample_time", "id"], "line_no", carried=state).cache()
        parts |= {r.line_no: r.predicted_value for r in scored.collect()}
        state = online.next_state(scored, state)
    assert all(math.isfinite(p) for p in parts.values())


def test_repeated_runs_publish_events_once(spark, data_root, tmp_path):
    folder, none = os.path.join(data_root, "sf0.001"), str(tmp_path / "none")
    first, second = (models.prediction_events(spark, folder, models_dir=none) for _ in range(2))
    assert first.count() == second.count() > 0 and set(first.inputFiles()).isdisjoint(second.inputFiles())


def test_region_feeds_lie_in_send_order(spark, data_root):
    feed = messages.produce_region_feeds(spark, os.path.join(data_root, "sf0.001"))
    for path in feed.inputFiles():
        sent = [r[0] for r in spark.read.parquet(path).select("send_order").collect()]
        assert sent == sorted(sent)


def test_kafka_records_map_to_feed_layout(spark):
    import datetime as dt

    from samplestream.sources.kafka import _as_feed
    when = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    kafka_like = spark.createDataFrame(
        [(b"AN-1", b'{"@id": "M-1"}', "raw", 2, 7, when)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    row = _as_feed(kafka_like).first()
    assert (row.msg_offset, row.topic, row.feed_partition, row.msg_key, row.payload) == \
        (7, "raw", 2, "AN-1", '{"@id": "M-1"}')


def test_training_window_cuts_inside_an_hour(spark):
    # Made-up readings: forty a day in one hour, so that the limit falls between equal times.
    rows = spark.range(400).selectExpr(
        "CAST(id AS string) AS id", "CAST(NULL AS string) AS raw_data", "'BOD ATU' AS determinand",
        "CAST(id AS double) AS value", "timestamp_seconds(1700000000 + 86400 * (id DIV 40) + id % 4) AS sample_time")
    newest = rows.orderBy(F.col("sample_time").desc(), F.col("id").desc()).collect()
    for limit in (1, 50, 80, 400, 1000):
        got = training_window(rows, limit).orderBy("position").collect()
        assert [r.id for r in got] == [r.id for r in newest[:limit]][::-1]
    assert training_window(rows.limit(0), 5).count() == 0


def test_models_of_other_tables_are_not_used(spark, data_root):
    assert models.models_root(spark, f"{data_root}/sf0.01/") == models.models_root(spark, f"{data_root}/sf0.01")
    assert models.models_root(spark, f"{data_root}/sf0.01") != models.models_root(spark, f"{data_root}/sf0.001")


def test_enriching_quarantines_rejected_lines(spark, data_root):
    folder, target = os.path.join(data_root, "odd"), f"{new_run_dir(spark, 't_quarantine')}/rejects"
    kept = lines.enrich_readings(spark, folder, quarantine_dir=target).count()
    rejected = spark.read.parquet(target).count()
    assert rejected > 0 and kept + rejected == read_table(spark, folder, "sample_rows").count()


@pytest.mark.parametrize("payload, valid", [
    ('{"a":1}', True), (' {"a":"}"} ', True), ("{}", True), ('{"a":{"b":[1]}}', True), ("[1]", False), ("1", False),
    ('{"@id":"a","x":1,"x":2}', True), (' {"a": {"b": [1, {}]}}\n', True), ('{"a":NaN}', False), ('[1]', False), ('1', False),
    ("", False), (None, False), ("{'a':1}", False), ('{"a":1} more', False), ('{"a":1} {"b":2}', False),
    ('{"a":1}}', False), ('{"a":1}, {"b":2}', False), ('{"a":1}, "b":2', False), ('{"a":1}], [1', False), ('{"a":1', False)])
def test_only_whole_json_objects_are_accepted(spark, payload, valid):
    row = spark.createDataFrame([(payload,)], "payload string").select(is_json_object(F.col("payload")).alias("ok"))
    assert row.first().ok is valid
