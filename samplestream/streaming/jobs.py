"""Streaming jobs over the raw feed.

Every job reads the feed once as a stream with a checkpoint, drops redelivered
records, and hands each micro-batch to ``foreachBatch`` code that reuses the
batch operators.  Outputs are written per batch id (overwritten on replay), and
the online model's state is one small table per batch, so a restart from the
checkpoint neither loses nor repeats anything.

A job takes the feed as a folder or as an open stream of records.  By default
it processes what is there and stops.  With a ``trigger`` such as
``{"processingTime": "2 seconds"}`` it returns the running query at once; call
``stop()`` on that query to end it.  :func:`stored_table` shows the measurement
table as of the newest finished micro-batch at any time.  Keyed messages go to
folders below ``out``, or to ``publish(messages, feed_name, batch_id)``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from threading import Thread
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from samplestream.functions.numbers import is_finite
from samplestream.functions.times import hour_start
from samplestream.operators import forest, online, rules
from samplestream.operators.arrival import previous_known
from samplestream.operators.enrich import enrich_fields
from samplestream.schemas import ENRICHED_COLUMNS, FEATURES_STRUCT, TARGET_DETERMINAND
from samplestream.sources import feed, store
from samplestream.streaming import history, io, versions

RECORD = ["feed_partition", "msg_offset"]
RECORD_ORDER = ["broker_time", "feed_partition", "msg_offset"]
ONLINE_COLUMNS = [*RECORD, "id", "model_key", "step", "z", "label", "predicted_value"]
# A station's records of a micro-batch are cut by broker time, so that none meets in one task.
CHUNK_MICROS = 600_000_000

# How the change rows of predictions alter stored rows: only in these columns.
merge_predictions = partial(store.merge_coalesce, only=["predicted_value", "predicted_model"])


def _run(stream: DataFrame, checkpoint: str, handler, trigger: dict | None = None,
         output_mode: str = "append") -> StreamingQuery:
    """Start a job; without a trigger, process all that is there first."""
    query = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
             .foreachBatch(handler).trigger(**(trigger or {"availableNow": True})).start())
    if trigger is None:
        query.awaitTermination()
    return query


def _publisher(out: str, publish: Callable | None) -> Callable:
    return publish or (lambda messages, name, batch_id: io.write_batch(messages, f"{out}/{name}", batch_id))


def enriched_records(spark: SparkSession, feed_path: str | DataFrame, checkpoint: str, starting: str = "earliest",
                     watermark: str | None = io.DEDUPE_WATERMARK,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct feed records, decoded, enriched, with ``reject_reason`` (null when kept)."""
    records = io.distinct_stream_records(
        io.read_feed_stream(spark, feed_path, checkpoint, starting, max_files_per_trigger), watermark)
    return enrich_records(records)


def enrich_records(records: DataFrame) -> DataFrame:
    """Decode and enrich feed records (batch or stream); ``reject_reason`` is null when kept."""
    keys = ["feed_partition", "msg_offset", "broker_time", "corrupt"]
    decoded = feed.decode_payloads(records, keep=["feed_partition", "msg_offset", "broker_time"])
    fields = feed.resolve_fields(decoded, keep=keys, only_objects=False)
    enriched = enrich_fields(fields)
    return enriched.withColumn(
        "reject_reason", F.when(F.col("corrupt"), F.lit("bad_json")).otherwise(F.col("reject_reason"))) \
        .drop("corrupt")


def kept_records(batch: DataFrame) -> DataFrame:
    return batch.filter(F.col("reject_reason").isNull()).withColumn(
        "msg_key", F.coalesce(F.col("sampling_point"), F.col("id")))


def rejected_records(batch: DataFrame) -> DataFrame:
    return batch.filter(F.col("reject_reason").isNotNull()).select(
        *RECORD, F.col("reject_reason").alias("reason"), F.col("raw_data").alias("payload"))


def _enriched_feed(kept: DataFrame) -> DataFrame:
    from samplestream.plans.messages import encode_enriched
    return encode_enriched(kept.select(*RECORD, *ENRICHED_COLUMNS))


def _rule_rows(checked: DataFrame, batch_id: int) -> DataFrame:
    details = rules.violation_details(checked)
    return details.select(*ENRICHED_COLUMNS, "violation", "violations",
                          F.struct(*[F.col(c) for c in RECORD_ORDER], F.lit(0).alias("branch")).alias("record_order"),
                          F.current_timestamp().alias("written_at"), F.lit(batch_id).alias("batch"))


def _model_rows(events: DataFrame, batch_id: int) -> DataFrame:
    return events.select("id", "sampling_point", "sample_time", "determinand", "value", "predicted_value",
                         "predicted_model",
                         F.struct(*[F.col(c) for c in RECORD_ORDER], F.lit(1).alias("branch")).alias("record_order"),
                         F.current_timestamp().alias("written_at"), F.lit(batch_id).alias("batch"))


def _online_batch(spark: SparkSession, targets: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Online predictions of a micro-batch, continued from the state that the batch before left."""
    carried = io.read_batches(spark, f"{out}/online_state", before=batch_id, newest=True)
    carried = carried.drop("batch_id") if carried is not None else None
    rows = targets.select(
        "record_id", *RECORD_ORDER, "id", "sampling_point", "region", "sample_time", "value",
        F.coalesce(F.col("sampling_point"), F.col("region")).alias("model_key"))
    scored = online.online_rows(rows, "sample_time", RECORD_ORDER, "record_id", CHUNK_MICROS, carried)
    scored = io.saved_batch(spark, scored.drop("__b"), f"{out}/online", batch_id)
    io.write_batch(online.next_state(scored, carried), f"{out}/online_state", batch_id)
    return scored


def _with_forest(scored: DataFrame, past: DataFrame, model) -> DataFrame:
    """Predictions of the forest in place of the online model's, with previous values from ``past``."""
    from samplestream.plans.models import scoring_rows
    rows = forest.score(model, scoring_rows(scored, past, "record_id", only_probe_keys="station" not in past.columns),
                        ["record_id"], "predicted_value")
    return scored.drop("predicted_value").join(rows, "record_id", "left") \
        .withColumn("predicted_model", F.lit(forest.MODEL_NAME))


def _prediction_events(spark: SparkSession, kept: DataFrame, stored: DataFrame, models_dir: str, out: str,
                       batch_id: int) -> DataFrame:
    """Prediction events of a batch: from the newest complete forest, else from the online model."""
    from samplestream.operators.features import time_features
    from samplestream.plans.models import keyed_history, with_lookup_key
    rows = _online_batch(spark, _targets(kept), out, batch_id)
    model = forest.load_latest(spark, models_dir)
    if model is not None:
        history.add(keyed_history(stored), out)  # once; later batches read only their own stations' part of it
        rows = _with_forest(rows, history.of_stations(spark, with_lookup_key(rows), out, before=0), model)
    unix_time, hour, dow, month = time_features(F.col("sample_time"))
    events = rows.select(*RECORD, "broker_time", "id", "sampling_point", "sample_time",
                         F.lit(TARGET_DETERMINAND).alias("determinand"), "value", "predicted_value",
                         "predicted_model",
                         F.struct(unix_time, hour, dow, month).cast(FEATURES_STRUCT).alias("features"))
    return io.saved_batch(spark, events, f"{out}/prediction_events", batch_id)


def _targets(kept: DataFrame, without_value: bool = False) -> DataFrame:
    """Timed readings to predict.

    With ``without_value`` also those without a value; infinite values then count
    as none, since one of them as a label would spoil its station's model for good.
    """
    if without_value:
        kept = kept.withColumn("value", F.when(is_finite(F.col("value")), F.col("value")))
    return kept.filter((F.col("determinand") == F.lit(TARGET_DETERMINAND)) & F.col("sample_time").isNotNull()
                       & (F.col("value").isNotNull() | F.lit(without_value))) \
        .withColumn("record_id", F.concat_ws("/", F.col("feed_partition").cast("string"),
                                             F.col("msg_offset").cast("string")))


# --- jobs ----------------------------------------------------------------

def run_feed_reader(spark: SparkSession, feed_path: str | DataFrame, out: str, starting: str = "earliest",
                    watermark: str | None = io.DEDUPE_WATERMARK, trigger: dict | None = None) -> StreamingQuery:
    """Copy distinct feed records to ``out/records`` (exactly once across restarts)."""
    checkpoint = f"{out}/checkpoint"
    stream = io.distinct_stream_records(io.read_feed_stream(spark, feed_path, checkpoint, starting), watermark)
    query = (stream.select("msg_offset", "topic", "feed_partition", "broker_time", "msg_key", "payload")
             .writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start(f"{out}/records"))
    if trigger is None:
        query.awaitTermination()
    return query


def run_preprocess(spark: SparkSession, feed_path: str | DataFrame, out: str, trigger: dict | None = None,
                   publish: Callable | None = None, **opts) -> StreamingQuery:
    """Raw feed to enriched records, the keyed enriched feed and the quarantine."""
    checkpoint = f"{out}/checkpoint"
    send = _publisher(out, publish)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        kept = kept_records(batch)
        io.write_batch(kept.select(*RECORD, "msg_key", *ENRICHED_COLUMNS), f"{out}/enriched", batch_id)
        send(_enriched_feed(kept), "enriched_feed", batch_id)
        io.write_batch(rejected_records(batch), f"{out}/quarantine", batch_id)
        batch.unpersist()

    return _run(enriched_records(spark, feed_path, checkpoint, **opts), checkpoint, handle, trigger)


def _write_violations(checked: DataFrame, folder: str, send: Callable, batch_id: int) -> None:
    """Write a batch's limit-check events to ``folder`` and publish them keyed by station."""
    events = rules.violation_events(checked).select(
        *RECORD, "id", "sampling_point", "sample_time", "determinand", "value", "unit", "limit", "severity",
        "is_violation", "violation_level", "region", "producer_region", "latitude", "longitude")
    io.write_batch(events, folder, batch_id)
    send(feed.keyed_messages(events, F.col("sampling_point")), "violation_feed", batch_id)


def run_violations(spark: SparkSession, feed_path: str | DataFrame, limits: DataFrame, out: str,
                   trigger: dict | None = None, publish: Callable | None = None, **opts) -> StreamingQuery:
    """Limit checks on enriched records: events, critical alerts, counters and rule changes."""
    checkpoint = f"{out}/checkpoint"
    send = _publisher(out, publish)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = io.saved_batch(spark, batch, f"{out}/records", batch_id)
        checked = rules.check_limits(kept_records(batch), limits)
        _write_violations(checked, f"{out}/events", send, batch_id)
        io.write_batch(rules.critical_alerts(checked).select(*RECORD, "sampling_point", "determinand", "value",
                                                             "limit", "severity", "alert"),
                       f"{out}/alerts", batch_id)
        io.write_batch(checked.agg(F.count(F.lit(1)).alias("messages"),
                                   F.count_if(F.col("violation_level") == "critical").alias("critical_count"),
                                   F.count_if(F.col("violation_level") == "warning").alias("warning_count")),
                       f"{out}/counts", batch_id)
        io.write_batch(rejected_records(batch), f"{out}/quarantine", batch_id)
        io.write_batch(_rule_rows(checked, batch_id), f"{out}/changes", batch_id)

    return _run(enriched_records(spark, feed_path, checkpoint, **opts), checkpoint, handle, trigger)


def run_predictions(spark: SparkSession, feed_path: str | DataFrame, stored: DataFrame, models_dir: str, out: str,
                    trigger: dict | None = None, publish: Callable | None = None, **opts) -> StreamingQuery:
    """BOD ATU predictions: newest complete forest at batch start, else the online model."""
    checkpoint = f"{out}/checkpoint"
    send = _publisher(out, publish)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = io.saved_batch(spark, batch, f"{out}/records", batch_id)
        events = _prediction_events(spark, kept_records(batch), stored, models_dir, out, batch_id)
        send(feed.keyed_messages(events.drop("broker_time"), F.col("sampling_point")), "prediction_feed", batch_id)
        io.write_batch(_model_rows(events, batch_id), f"{out}/changes", batch_id)

    return _run(enriched_records(spark, feed_path, checkpoint, **opts), checkpoint, handle, trigger)


def run_retraining(spark: SparkSession, retrain: Callable[[], object], checkpoint: str, every: str = "60 seconds") -> StreamingQuery:
    """Call ``retrain`` on a clock, beside the streams that score.

    A scoring stream takes up the newest complete model with its next
    micro-batch.  A training that takes longer than ``every`` delays the next one.
    """
    clock = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return _run(clock, checkpoint, lambda batch, batch_id: retrain() and None, {"processingTime": every})


def run_dated_predictions(spark: SparkSession, feed_path: str | DataFrame, stored: DataFrame, out: str,
                          versions_of: dict, trigger: dict | None = None, **opts) -> StreamingQuery:
    """Predict each record with the newest model from before its broker time, below ``out/predictions``.

    ``versions_of`` has a function per time that waits for that time's model and
    gives ``(model, training_rows)``, or None if there was too little to learn from.
    Records from before a time are scored while its model is still being trained.
    """
    from samplestream.plans.models import keyed_history, with_lookup_key
    checkpoint = f"{out}/checkpoint"
    history.add(keyed_history(stored), out)
    results = [*RECORD, "id", "model_time", "training_rows", "predicted_model", "predicted_value"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _online_batch(spark, _targets(kept_records(io.saved_batch(spark, batch, f"{out}/records", batch_id))), out, batch_id)
        newest = rows.agg(F.max(F.unix_micros("broker_time"))).first()[0]
        left, scored = rows, []
        for time in sorted(versions_of, reverse=True):
            version = versions_of[time]() if newest is not None and newest >= time.timestamp() * 1_000_000 else None
            if version is not None:
                model, training_rows = version
                its = left.filter(F.col("broker_time") >= F.lit(time))
                left = left.filter(F.col("broker_time") < F.lit(time))
                past = history.of_stations(spark, with_lookup_key(its), out, before=0)
                scored.append(_with_forest(its, past, model).withColumns(
                    {"model_time": F.lit(time), "training_rows": F.lit(training_rows).cast("long")}).select(*results))
        scored.append(left.withColumns({"model_time": F.lit(None).cast("timestamp"), "training_rows": F.lit(None).cast("long")}).select(*results))
        io.write_batch(reduce(DataFrame.unionByName, scored), f"{out}/predictions", batch_id)

    return _run(enriched_records(spark, feed_path, checkpoint, **opts), checkpoint, handle, trigger)


def run_previous_values(spark: SparkSession, feed_path: str | DataFrame, stored: DataFrame, out: str,
                        trigger: dict | None = None, **opts) -> StreamingQuery:
    """The last value that each target record knew at its station when it arrived, below ``out/previous``.

    A record knows the stored history and all records before it; its own reading
    joins the history for the batches after it.
    """
    checkpoint = f"{out}/checkpoint"
    station = F.coalesce(F.col("sampling_point"), F.col("region"))
    past = stored.filter((F.col("determinand") == F.lit(TARGET_DETERMINAND)) & F.col("value").isNotNull())
    history.add(past.withColumn("station", station), out)
    arrival = F.struct(*RECORD_ORDER, "id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = io.saved_batch(spark, _targets(kept_records(batch)).select(
            F.col("record_id").alias("row_id"), *RECORD_ORDER, "id", station.alias("station"), "sample_time", "value"),
            f"{out}/targets", batch_id)
        known = history.of_stations(spark, records, out, before=batch_id)
        found = previous_known(records.withColumn("arrival", arrival), known.withColumn("arrival", arrival))
        io.write_batch(records.join(found, "row_id", "left").select(
            *RECORD, "id", "station", "sample_time", "previous_time", "previous_value"), f"{out}/previous", batch_id)
        history.add(records, out, batch_id)

    return _run(enriched_records(spark, feed_path, checkpoint, **opts), checkpoint, handle, trigger)


def run_online(spark: SparkSession, feed_path: str | DataFrame, out: str, trigger: dict | None = None,
               **opts) -> StreamingQuery:
    """The online regression alone, with its state per station kept between batches."""
    checkpoint = f"{out}/checkpoint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        targets = io.saved_batch(spark, _targets(kept_records(batch)), f"{out}/targets", batch_id)
        _online_batch(spark, targets, out, batch_id)

    return _run(enriched_records(spark, feed_path, checkpoint, **opts), checkpoint, handle, trigger)


def run_hourly(spark: SparkSession, feed_path: str | DataFrame, out: str, trigger: dict | None = None,
               publish: Callable | None = None, **opts) -> StreamingQuery:
    """Hourly tumbling aggregates per determinand, updated as records arrive (no watermark)."""
    checkpoint = f"{out}/checkpoint"
    send = _publisher(out, publish)
    kept = kept_records(enriched_records(spark, feed_path, checkpoint, **opts))
    agg = (kept.filter(F.col("sample_time").isNotNull())
           .groupBy(F.window("sample_time", "1 hour").alias("w"), "determinand")
           .agg(F.avg("value").alias("avg_value"), F.min("value").alias("min_value"),
                F.max("value").alias("max_value"))
           .select(F.col("w.start").alias("window_start"), "determinand", "avg_value", "min_value", "max_value"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = io.saved_batch(spark, batch, f"{out}/hourly_updates", batch_id)
        send(batch.select(F.col("determinand").alias("msg_key"),
                          feed.json_with_nulls(*[F.col(c) for c in batch.columns]).alias("payload")),
             "metrics_feed", batch_id)

    return _run(agg, checkpoint, handle, trigger, output_mode="update")


def hourly_table(spark: SparkSession, out: str) -> DataFrame:
    """The hourly aggregate table: the newest update of every (hour, determinand)."""
    updates = spark.read.parquet(f"{out}/hourly_updates")
    latest = updates.groupBy("window_start", "determinand").agg(
        F.max_by(F.struct("avg_value", "min_value", "max_value"), "batch_id").alias("r"))
    return latest.select("window_start", "determinand", "r.avg_value", "r.min_value", "r.max_value")


def run_closed_hours(spark: SparkSession, feed_path: str | DataFrame, out: str, grace: str = "24 hours",
                     trigger: dict | None = None, publish: Callable | None = None, **opts) -> StreamingQuery:
    """Aggregates of every hour of sampling, published once when the hour closes.

    An hour closes ``grace`` after its end, by the newest broker time of the feed.
    Records of closed hours that come later go to ``out/late``.  Only open hours
    are carried from one micro-batch to the next, as counts, sums and extremes.
    Broker times may lie in any order within a micro-batch, but a later one
    should not hold records from before an hour's close that an earlier one has seen.
    """
    checkpoint = f"{out}/checkpoint"
    send = _publisher(out, publish)
    closes = F.col("window_start") + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {grace}")
    sums = [F.sum("readings").alias("readings"), F.sum("valued").alias("valued"), F.sum("total").alias("total"),
            F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value")]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = io.saved_batch(spark, batch.select(*RECORD, "broker_time", "reject_reason", "id", "determinand", "value",
                                                   hour_start(F.col("sample_time")).alias("window_start")), f"{out}/records", batch_id)
        kept = batch.filter("reject_reason IS NULL AND window_start IS NOT NULL").drop("reject_reason")
        late = F.col("broker_time") >= closes
        io.write_batch(kept.filter(late), f"{out}/late", batch_id)
        hours = kept.filter(~late).select("window_start", "determinand", F.lit(1).cast("long").alias("readings"),
                                          F.col("value").isNotNull().cast("long").alias("valued"), F.col("value").alias("total"),
                                          F.col("value").alias("min_value"), F.col("value").alias("max_value"))
        before = io.read_batches(spark, f"{out}/open_hours", before=batch_id, newest=True)
        clock = io.read_batches(spark, f"{out}/clock", before=batch_id, newest=True)
        if before is not None:
            hours = hours.unionByName(before.drop("batch_id"))
        newest = batch.select("broker_time") if clock is None else batch.select("broker_time").unionByName(clock.select("broker_time"))
        now = io.saved_batch(spark, newest.agg(F.max("broker_time").alias("broker_time")), f"{out}/clock", batch_id).first()[0]
        over = F.coalesce(closes <= F.lit(now).cast("timestamp"), F.lit(False))
        hours = hours.groupBy("window_start", "determinand").agg(*sums)
        closed = io.saved_batch(spark, hours.filter(over).select(
            "window_start", "determinand", "readings", (F.col("total") / F.nullif("valued", F.lit(0))).alias("avg_value"),
            "min_value", "max_value"), f"{out}/closed", batch_id)
        send(feed.keyed_messages(closed, F.col("determinand")), "metrics_feed", batch_id)
        io.write_batch(hours.filter(~over), f"{out}/open_hours", batch_id)

    return _run(enriched_records(spark, feed_path, checkpoint, **opts), checkpoint, handle, trigger)


def closed_hours(spark: SparkSession, out: str) -> DataFrame:
    """The published hours, and the late records summed up per hour and determinand."""
    late = spark.read.parquet(f"{out}/late").groupBy("window_start", "determinand").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("avg_value"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))
    return spark.read.parquet(f"{out}/closed").drop("batch_id").withColumn("late", F.lit(False)) \
        .unionByName(late.withColumn("late", F.lit(True))) \
        .select("window_start", "determinand", "late", "readings", "avg_value", "min_value", "max_value")


def run_batch_metrics(spark: SparkSession, feed_path: str | DataFrame, out: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Count and time each micro-batch of the raw feed, one metrics row per batch."""
    checkpoint = f"{out}/checkpoint"
    stream = io.read_feed_stream(spark, feed_path, checkpoint)
    fields = F.from_json(F.col("payload"),
                         "`@id` string, `sample.sampleDateTime` string, `determinand.label` string, result string")
    parsed = stream.select(fields.alias("m"), "broker_time")

    def handle(batch: DataFrame, batch_id: int) -> None:
        started = time.perf_counter()
        records = batch.count()
        elapsed = time.perf_counter() - started
        row = spark.createDataFrame([(int(batch_id), int(records), float(elapsed))],
                                    "batch_id bigint, records bigint, batch_seconds double")
        io.write_batch(row, f"{out}/metrics", batch_id)

    return _run(parsed, checkpoint, handle, trigger)


def run_modular(spark: SparkSession, feed_path: str | DataFrame, limits: DataFrame, stored: DataFrame,
                models_dir: str, out: str, trigger: dict | None = None, publish: Callable | None = None,
                **opts) -> StreamingQuery:
    """The deployed flow in one query: enrich, rule and prediction branches, merged by id."""
    checkpoint = f"{out}/checkpoint"
    send = _publisher(out, publish)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = io.saved_batch(spark, batch, f"{out}/records", batch_id)
        kept = kept_records(batch)
        checked = rules.check_limits(kept, limits)
        io.write_batch(rejected_records(batch), f"{out}/quarantine", batch_id)
        send(_enriched_feed(kept), "enriched_feed", batch_id)
        _write_violations(checked, f"{out}/violation_events", send, batch_id)
        events = _prediction_events(spark, kept, stored, models_dir, out, batch_id)
        send(feed.keyed_messages(events.drop("broker_time"), F.col("sampling_point")), "prediction_feed", batch_id)
        io.write_batch(_rule_rows(checked, batch_id).unionByName(_model_rows(events, batch_id),
                                                                 allowMissingColumns=True),
                       f"{out}/changes", batch_id)

    return _run(enriched_records(spark, feed_path, checkpoint, **opts), checkpoint, handle, trigger)


def _known_flags(rows: DataFrame, keys: list[str], order: F.Column) -> DataFrame:
    """Per key: the newest violation flag with its place in the log, and whether a prediction exists."""
    return rows.groupBy(*keys).agg(
        F.max(F.when(F.col("violation").isNotNull(), F.struct(order.alias("at"), "violation"))).alias("flag"),
        F.max(F.col("predicted_value").isNotNull()).alias("predicted"))


def _table_totals(spark: SparkSession, batch: DataFrame, stored: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Rows, violations and predictions of the merged table after each log batch in ``batch``.

    Only the ids that the batch touches are looked up in the newest version and
    in the changes after it; the totals continue from those that the micro-batch
    before has written.
    """
    table, earlier, _ = versions.current(spark, stored, out, versions.LOG_BATCH, before=batch_id)
    changes = batch.filter(F.col("id").isNotNull())
    ids = changes.select("id").distinct()
    known = [_known_flags(changes, ["id", "log_batch"], F.col("record_order")),
             _known_flags(table.join(ids, "id", "left_semi"), ["id"], F.lit(None).cast("long"))]
    if earlier is not None:
        known.append(_known_flags(earlier.join(ids, "id", "left_semi"), ["id"], F.col("record_order")))
    states = known[0]
    for more in known[1:]:
        states = states.unionByName(more, allowMissingColumns=True)  # without a log batch: known before this one

    so_far = Window.partitionBy("id").orderBy(F.col("log_batch").asc_nulls_first())
    now = states.groupBy("id", "log_batch").agg(F.max("flag").alias("flag"), F.max("predicted").alias("predicted")) \
        .select("id", "log_batch", F.lit(1).alias("rows"),
                F.coalesce(F.max("flag").over(so_far)["violation"], F.lit(False)).cast("int").alias("violations"),
                F.max("predicted").over(so_far).cast("int").alias("predictions"))
    counts = ["rows", "violations", "predictions"]
    growth = now.select("log_batch", *[(F.col(c) - F.lag(c, 1, 0).over(so_far)).alias(c) for c in counts]) \
        .filter(F.col("log_batch").isNotNull())
    empty = batch.select("log_batch", *[F.lit(0).alias(c) for c in counts]).distinct()  # batches without any id
    per_batch = growth.unionByName(empty).groupBy("log_batch").agg(*[F.sum(c).alias(c) for c in counts])

    before = io.read_batches(spark, f"{out}/totals", before=batch_id)
    if before is None:
        start = stored.agg(F.count(F.lit(1)).alias("rows"), F.count_if("violation").alias("violations"),
                           F.count("predicted_value").alias("predictions")).first()
    else:
        start = before.orderBy(F.col("batch_id").desc(), F.col("log_batch").desc()).first()
    running = Window.orderBy("log_batch")
    return per_batch.select("log_batch", *[(F.sum(c).over(running) + F.lit(start[c])).alias(c) for c in counts])


def run_live_store(spark: SparkSession, log: str | DataFrame, stored: DataFrame, out: str,
                   trigger: dict | None = None, max_files_per_trigger: int | None = None,
                   factor: int | None = None) -> StreamingQuery:
    """Merge a change log into the stored table as it grows, with the table's totals after each log batch.

    The log arrives in the order of its ``batch_id``.  Changes delivered again are
    dropped by ``seq``; those without an id go to the quarantine.  Use
    :func:`live_store` for the table and :func:`live_totals` for the totals.

    With ``factor``, finished log batches are folded into new versions of the
    table beside the running stream, each time that ``factor`` times the changes
    since the newest version reach its number of rows.  A micro-batch then reads
    no more late in a long run than early.
    """
    checkpoint = f"{out}/checkpoint"
    changes = io.read_feed_stream(spark, log, checkpoint, max_files_per_trigger=max_files_per_trigger) \
        .dropDuplicates(["seq"]).withColumnsRenamed({"seq": "record_order", "batch_id": "log_batch"})
    made: dict[int, int] = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = io.saved_batch(spark, batch, f"{out}/log", batch_id)
        io.write_batch(batch.filter(F.col("id").isNull()), f"{out}/quarantine", batch_id)
        totals = _table_totals(spark, batch, stored, out, batch_id)
        newest = batch.agg(F.max("log_batch")).first()[0]
        if newest is not None:
            io.write_batch(totals, f"{out}/totals", batch_id)
        if io.write_batch(batch.filter(F.col("id").isNotNull()), f"{out}/changes", batch_id) and newest is not None:
            made[batch_id] = newest

    if factor is None:
        return _run(changes, checkpoint, handle, trigger)
    query = _run(changes, checkpoint, handle, trigger or {"availableNow": True})
    fold = partial(versions.fold_beside, query, spark, stored, out, factor, made)
    fold() if trigger is None else Thread(target=fold, daemon=True).start()
    return query


def live_store(spark: SparkSession, stored: DataFrame, out: str) -> DataFrame:
    """The table of :func:`run_live_store` as of the newest finished micro-batch."""
    return versions.live_table(spark, stored, out, cut=versions.LOG_BATCH)


def live_totals(spark: SparkSession, out: str) -> DataFrame:
    """What the table held after each log batch; a batch that came in pieces counts as of its last piece."""
    totals = spark.read.parquet(f"{out}/totals")
    return totals.groupBy(F.col("log_batch").alias("log")).agg(
        F.max_by(F.struct("rows", "violations", "predictions"), "batch_id").alias("t")) \
        .select(F.col("log").alias("batch_id"), "t.*")


def _history_so_far(spark: SparkSession, stored: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Stored target rows as the batches before ``batch_id`` left them."""
    columns = ["id", "sampling_point", "region", "sample_time", "determinand", "value"]
    target = F.col("determinand") == F.lit(TARGET_DETERMINAND)
    stored, changes, _ = versions.current(spark, stored, out, before=batch_id)
    if changes is None:
        return stored.filter(target).select(*columns)
    newest = changes.groupBy("id").agg(F.max_by(F.struct(*columns[1:]), "record_order").alias("r")) \
        .select("id", "r.*")
    untouched = stored.filter(target).select(*columns).join(newest.select("id"), "id", "left_anti")
    return untouched.unionByName(newest.filter(target))


def run_monolith(spark: SparkSession, feed_path: str | DataFrame, limits: DataFrame, stored: DataFrame,
                 models_dir: str, out: str, trigger: dict | None = None, **opts) -> StreamingQuery:
    """Single-process variant: strict rule, as-of previous value, predict, whole-row replace.

    The online model continues from batch to batch, and the forest's previous
    values come from the table as the batches before have left it.  Readings
    without a value are predicted too, as the replace would erase what is stored.
    """
    checkpoint = f"{out}/checkpoint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = io.saved_batch(spark, batch, f"{out}/records", batch_id)
        kept = kept_records(batch)
        scored = _online_batch(spark, _targets(kept, without_value=True), out, batch_id)
        model = forest.load_latest(spark, models_dir)
        if model is not None:
            scored = _with_forest(scored, _history_so_far(spark, stored, out, batch_id), model)
        untimed = (F.col("determinand") == F.lit(TARGET_DETERMINAND)) & F.col("value").isNotNull()
        rows = rules.classify_strict(kept, limits).join(
            scored.select(*RECORD, "predicted_value", "predicted_model"), RECORD, "left").select(
            *[c for c in ENRICHED_COLUMNS if c != "producer_region"], "violation", "predicted_value",
            F.coalesce(F.col("predicted_model"), F.when(untimed, F.lit("none"))).alias("predicted_model"),
            F.struct(*[F.col(c) for c in RECORD_ORDER], F.lit(0).alias("branch")).alias("record_order"),
            F.current_timestamp().alias("written_at"))
        io.write_batch(rejected_records(batch), f"{out}/quarantine", batch_id)
        io.write_batch(rows, f"{out}/changes", batch_id)

    return _run(enriched_records(spark, feed_path, checkpoint, **opts), checkpoint, handle, trigger)


def stored_table(spark: SparkSession, stored: DataFrame, out: str, how=store.merge_coalesce) -> DataFrame:
    """The stored table merged with the change rows of every finished micro-batch of a job.

    The merge takes change rows in record order, so it does not depend on how
    the feed was cut into batches, and replayed batches change nothing.  After
    :func:`compact` only the micro-batches since then are merged on read; their
    records count as newer than all earlier ones.
    """
    return versions.live_table(spark, stored, out, how)


def compact(spark: SparkSession, stored: DataFrame, out: str, how=store.merge_coalesce) -> str:
    """Write :func:`stored_table` as a new version and return its folder.

    Run it on a schedule of your own, also while the job goes on.
    """
    return versions.fold(spark, stored, out, how)
