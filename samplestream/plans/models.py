"""Feature, as-of, online-model and forest jobs for the BOD ATU prediction."""

from __future__ import annotations

from functools import reduce
import hashlib

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from samplestream.functions.numbers import is_finite
from samplestream.functions.times import utc_timestamp
from samplestream.operators import features as feat
from samplestream.operators import forest, online
from samplestream.operators.asof import previous_value
from samplestream.operators.enrich import enrich_lines
from samplestream.plans.rules import select_target_rows
from samplestream.schemas import FEATURES_STRUCT, TARGET_DETERMINAND
from samplestream.session import new_run_dir, work_root
from samplestream.sources import store
from samplestream.sources.feed import keyed_messages, publish
from samplestream.sources.tables import bounded_broadcast, read_table, spread

TRAINING_THRESHOLD = 500


def _stored(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "measurements")


def _targets(spark: SparkSession, tables: str) -> DataFrame:
    return select_target_rows(enrich_lines(read_table(spark, tables, "sample_rows")))


def _written(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows that several steps need, and read them back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def models_root(spark: SparkSession, tables: str) -> str:
    """Folder of the models fitted on the tables in ``tables``."""
    return f"{work_root(spark)}/samplestream/models/{hashlib.sha256(tables.rstrip('/').encode()).hexdigest()[:16]}"


# --- training rows -------------------------------------------------------

def training_window(spark: SparkSession, tables: str, limit: int = feat.TRAINING_LIMIT) -> DataFrame:
    """The newest ``limit`` stored BOD ATU rows, oldest first."""
    return feat.training_window(_stored(spark, tables), limit)


def lag_feature(spark: SparkSession, tables: str, limit: int = feat.TRAINING_LIMIT) -> DataFrame:
    """Previous BOD ATU value across all stations for each training row."""
    return feat.with_global_lag(feat.training_window(_stored(spark, tables), limit)).select("id", "prev_value")


def training_features(stored: DataFrame, limit: int = feat.TRAINING_LIMIT, determinand: str = TARGET_DETERMINAND) -> DataFrame:
    return feat.build_features(feat.with_global_lag(feat.training_window(stored, limit, determinand)))


def build_features(spark: SparkSession, tables: str, limit: int = feat.TRAINING_LIMIT) -> DataFrame:
    """Five training features and the label for each training row."""
    return training_features(_stored(spark, tables), limit)


def standardize_features(spark: SparkSession, tables: str, limit: int = feat.TRAINING_LIMIT) -> DataFrame:
    """Training features centred and scaled by mean and population deviation."""
    rows = training_features(_stored(spark, tables), limit)
    return feat.apply_scaling(rows, feat.scaling_stats(rows))


def train_forest(spark: SparkSession, tables: str, num_trees: int = forest.NUM_TREES,
                 models_dir: str | None = None) -> DataFrame:
    """Fit the forest on the training rows, save it, and report fitted values."""
    rows = _written(training_features(_stored(spark, tables)), new_run_dir(spark, "training_features"))
    model = forest.fit_forest(rows, num_trees=num_trees)
    forest.save_version(spark, model, models_dir or models_root(spark, tables))
    return forest.score(model, rows, ["id", "value"], "fitted_value")


# --- previous values -----------------------------------------------------

def _history(stored: DataFrame) -> DataFrame:
    return stored.filter((F.col("determinand") == F.lit(TARGET_DETERMINAND)) & F.col("value").isNotNull()
                         & F.col("sample_time").isNotNull())


def previous_by_station(spark: SparkSession, tables: str) -> DataFrame:
    """Last stored BOD ATU value at the same station strictly before each target line."""
    probes = _targets(spark, tables).select("line_no", "sampling_point", "sample_time")
    hist = _history(_stored(spark, tables)).select("sampling_point", "sample_time", "id", "value")
    return previous_value(probes, hist, "line_no", "sampling_point", "sample_time", "value", "id")


def previous_by_region(spark: SparkSession, tables: str) -> DataFrame:
    """For target lines without a station: last stored value in the same region, strictly earlier."""
    probes = _targets(spark, tables).filter(F.col("sampling_point").isNull()) \
        .select("line_no", "region", "sample_time")
    hist = _history(_stored(spark, tables)).select("region", "sample_time", "id", "value")
    found = previous_value(probes, hist, "line_no", "region", "sample_time", "value", "id")
    return probes.select("line_no", "region").join(found, "line_no").select("line_no", "region", "previous_value")


def with_lookup_key(probes: DataFrame) -> DataFrame:
    """Add ``station``, the key under which a probe's previous value is kept: its station, else its region."""
    return probes.withColumn("station", F.when(F.col("sampling_point").isNotNull(), F.concat(F.lit("S|"), F.col("sampling_point")))
                             .otherwise(F.concat(F.lit("R|"), F.col("region"))))


def keyed_history(stored: DataFrame) -> DataFrame:
    """Stored readings of the predicted determinand, once by their station and once by their region."""
    return _by_station_and_region(_history(stored))


def _by_station_and_region(readings: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        readings.filter(F.col(c).isNotNull()).select(F.concat(F.lit(kind), F.col(c)).alias("station"), "sample_time", "id", "value")
        for kind, c in (("S|", "sampling_point"), ("R|", "region"))])


def station_or_region_previous(probes: DataFrame, history: DataFrame, probe_id: str,
                               only_probe_keys: bool = False) -> DataFrame:
    """Previous value at the probe's station, or in its region when it has no station.

    Both lookups run as one as-of pass over the rows of :func:`keyed_history`.
    With ``only_probe_keys`` (small probe sets such as a micro-batch) the history
    is first cut to the probes' keys by a semi join, so only those stations'
    history is shuffled.
    """
    p = with_lookup_key(probes).select(probe_id, "station", "sample_time")
    if only_probe_keys:
        wanted = bounded_broadcast(p.select("station").filter(F.col("station").isNotNull()).distinct())
        history = history.join(wanted, "station", "left_semi")
    return previous_value(p, history, probe_id, "station", "sample_time", "value", "id")


def scoring_rows(targets: DataFrame, stored: DataFrame, probe_id: str = "line_no",
                 only_probe_keys: bool = False) -> DataFrame:
    """Target rows with the five prediction features (previous value 0.0 when none).

    ``stored`` is the stored table, or the rows that :func:`keyed_history` makes of it.
    """
    history = stored if "station" in stored.columns else keyed_history(stored)
    prev = station_or_region_previous(targets, history, probe_id, only_probe_keys)
    unix_time, hour, dow, month = feat.time_features(F.col("sample_time"))
    joined = targets.join(prev, probe_id, "left")
    return joined.select(probe_id, "id", "sampling_point", "region", "sample_time", "value",
                         unix_time, F.coalesce(F.col("previous_value"), F.lit(0.0)).alias("prev_value"),
                         hour, dow, month)


def scoring_features(spark: SparkSession, tables: str) -> DataFrame:
    """Prediction features for target lines."""
    return scoring_rows(_targets(spark, tables), _stored(spark, tables)).select(
        "line_no", "unix_time", "prev_value", "hour", "day_of_week", "month")


def latest_value(spark: SparkSession, tables: str) -> DataFrame:
    """Newest stored BOD ATU value from any station (ties: greatest id); 0.0 when none."""
    best = _history(_stored(spark, tables)).agg(
        F.max_by(F.struct("id", "value"), F.struct("sample_time", "id")).alias("r"))
    return best.select(F.col("r.id").alias("latest_id"),
                       F.coalesce(F.col("r.value"), F.lit(0.0)).alias("latest_value"))


# --- online model --------------------------------------------------------

def _keyed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("model_key", F.coalesce(F.col("sampling_point"), F.col("region")))


def running_zscore(spark: SparkSession, tables: str) -> DataFrame:
    """Running mean, sample deviation and z-score of sample time per station."""
    rows = _history(_stored(spark, tables))
    return online.running_zscore(_keyed(rows), "model_key", "sample_time", ["sample_time", "id"]) \
        .select("id", "model_key", "running_mean", "running_std", "z")


def online_rows(rows: DataFrame, order: list[str], row_id: str) -> DataFrame:
    needed = list(dict.fromkeys([row_id, *order, "sampling_point", "region", "value"]))
    return online.online_rows(_keyed(rows.select(*needed)), "sample_time", order, row_id)


def online_regression(spark: SparkSession, tables: str) -> DataFrame:
    """One SGD step per stored BOD ATU reading per station, then its prediction."""
    out = online_rows(_history(_stored(spark, tables)), ["sample_time", "id"], "id")
    return out.select("id", "model_key", "step", "z", "label", "predicted_value", "predicted_model")


# --- forest and best prediction -----------------------------------------

def fit_from_history(stored: DataFrame, num_trees: int):
    """A forest fitted on the newest stored readings."""
    rows = training_features(stored).cache()
    model = forest.fit_forest(rows, num_trees=num_trees)
    rows.unpersist()
    return model


def _parsed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Export lines of the predicted determinand with a value; kept, as looking up previous values reads them several times."""
    lines = enrich_lines(read_table(spark, tables, "sample_rows")).filter(
        (F.col("determinand") == F.lit(TARGET_DETERMINAND)) & F.col("value").isNotNull())
    return _written(lines.select("line_no", "id", "sampling_point", "region", "sample_time", "determinand", "value"),
                    new_run_dir(spark, "parsed_lines"))


def score_forest(spark: SparkSession, tables: str, num_trees: int = forest.NUM_TREES) -> DataFrame:
    """Score target lines with a forest fitted on stored history."""
    stored = _stored(spark, tables)
    model = fit_from_history(stored, num_trees)
    rows = scoring_rows(select_target_rows(_parsed_lines(spark, tables)), stored)
    return forest.score(model, rows, ["line_no"], "predicted_value") \
        .withColumn("predicted_model", F.lit(forest.MODEL_NAME))


def best_predictions(enriched: DataFrame, stored: DataFrame, model) -> DataFrame:
    """``(line_no, predicted_value, predicted_model)`` for BOD ATU lines with a value."""
    lines = enriched.filter((F.col("determinand") == F.lit(TARGET_DETERMINAND)) & F.col("value").isNotNull())
    untimed = lines.filter(F.col("sample_time").isNull()).select(
        "line_no", F.lit(None).cast("double").alias("predicted_value"), F.lit("none").alias("predicted_model"))
    timed = lines.filter(F.col("sample_time").isNotNull())
    if model is not None:
        scored = forest.score(model, scoring_rows(timed, stored), ["line_no"], "predicted_value") \
            .withColumn("predicted_model", F.lit(forest.MODEL_NAME))
    else:
        scored = online_rows(timed, ["sample_time", "id", "line_no"], "line_no") \
            .select("line_no", "predicted_value", "predicted_model")
    return scored.unionByName(untimed)


def _model_for(spark: SparkSession, tables: str, stored: DataFrame, has_forest: bool | None, num_trees: int,
               models_dir: str | None = None):
    """The forest to score with, or None for the online model.

    ``has_forest=False`` always means the online model.  Otherwise the newest
    published version under ``models_dir`` is used; without one, ``has_forest=True``
    fits a forest on stored history.
    """
    if has_forest is False:
        return None
    published = forest.load_latest(spark, models_dir or models_root(spark, tables))
    if published is not None:
        return published
    return fit_from_history(stored, num_trees) if has_forest else None


def predict_best(spark: SparkSession, tables: str, has_forest: bool | None = None,
                 num_trees: int = forest.NUM_TREES, models_dir: str | None = None) -> DataFrame:
    """Forest predictions when a forest is published or asked for, else online ones."""
    stored = _stored(spark, tables)
    model = _model_for(spark, tables, stored, has_forest, num_trees, models_dir)
    return best_predictions(_parsed_lines(spark, tables), stored, model)


def prediction_events(spark: SparkSession, tables: str, has_forest: bool | None = None,
                      num_trees: int = forest.NUM_TREES, store_dir: str | None = None,
                      models_dir: str | None = None) -> DataFrame:
    """Prediction events for target lines; predictions also merged into the stored table."""
    stored = _stored(spark, tables)
    model = _model_for(spark, tables, stored, has_forest, num_trees, models_dir)
    # The enriched lines feed both the predictions and the event rows; keep them
    # for the length of this job rather than enriching twice.
    enriched = enrich_lines(spread(read_table(spark, tables, "sample_rows"))).persist()
    preds = best_predictions(enriched, stored, model)
    targets = select_target_rows(enriched)
    unix_time, hour, dow, month = feat.time_features(F.col("sample_time"))
    events = targets.join(preds, "line_no").select(
        "line_no", "id", "sampling_point", "sample_time", "determinand", "value", "predicted_value",
        "predicted_model", F.struct(unix_time, hour, dow, month).cast(FEATURES_STRUCT).alias("features"))
    events = _written(events, new_run_dir(spark, "prediction_events"))
    enriched.unpersist()
    target = store_dir or new_run_dir(spark, "prediction_events")
    publish(keyed_messages(events, F.col("sampling_point")), f"{target}/prediction_feed")
    changes = events.select("id", "sampling_point", "sample_time", "determinand", "value",
                            "predicted_value", "predicted_model", F.col("line_no").alias("seq"))
    store.write_version(store.merge_coalesce(stored, changes, only=["predicted_value", "predicted_model"]), spark, target)
    return events


def retrain_and_publish(spark: SparkSession, tables: str, num_trees: int = forest.NUM_TREES,
                        threshold: int = TRAINING_THRESHOLD, limit: int = feat.TRAINING_LIMIT,
                        models_dir: str | None = None) -> DataFrame:
    """Retrain on stored history when enough rows exist, save a new version, report it."""
    stored = _stored(spark, tables)
    eligible = _history(stored).count()
    version, training_rows = None, 0
    if eligible >= threshold:
        rows = training_features(stored, limit).cache()
        training_rows = rows.count()
        model = forest.fit_forest(rows, num_trees=num_trees)
        version = forest.save_version(spark, model, models_dir or models_root(spark, tables))
        rows.unpersist()
    return spark.range(1).select(
        F.lit(eligible).cast("long").alias("eligible_rows"), F.lit(eligible >= threshold).alias("trained"),
        F.lit(training_rows).cast("long").alias("training_rows"), F.lit(version).cast("string").alias("model_version"))


def backtest_models(spark: SparkSession, tables: str, test_start: str = "2024-12-01 00:00:00",
                    num_trees: int = forest.NUM_TREES) -> DataFrame:
    """Errors of the forest, the online model and the plain previous value on readings from ``test_start`` on.

    The forest and its scaling see only earlier readings, and the forest is
    not saved, so the model in use for scoring stays as it is.
    """
    eligible = _history(_stored(spark, tables))
    start = utc_timestamp(test_start)
    train = _written(training_features(eligible.filter(F.col("sample_time") < start)), new_run_dir(spark, "training_features"))
    training_rows = train.count()
    test = _written(scoring_rows(eligible.filter(F.col("sample_time") >= start), eligible, "id").select("value", *feat.FEATURES),
                    new_run_dir(spark, "test_features"))
    steps = online_rows(eligible, ["sample_time", "id"], "id").filter(F.col("sample_time") >= start)
    nothing = test.select("value", F.lit(None).cast("double").alias("predicted"))
    scored = {
        forest.MODEL_NAME: forest.score(forest.fit_forest(train, num_trees=num_trees), test, ["value"], "predicted")
        if training_rows else nothing,
        online.MODEL_NAME: steps.select("value", F.col("predicted_value").alias("predicted")),
        "previous_value": test.select("value", F.col("prev_value").alias("predicted")),
    }
    error = F.col("predicted") - F.col("value")
    return reduce(DataFrame.unionByName, [
        rows.agg(F.count(F.lit(1)).alias("test_rows"), F.avg(F.abs(error)).alias("mae"),
                 F.sqrt(F.avg(error * error)).alias("rmse"))
        .select(F.lit(name).alias("model"), F.lit(training_rows).cast("long").alias("training_rows"),
                "test_rows", "mae", "rmse")
        for name, rows in scored.items()])


def determinand_models(spark: SparkSession, tables: str, test_start: str = "2024-12-01 00:00:00",
                       num_trees: int = forest.NUM_TREES, threshold: int = TRAINING_THRESHOLD,
                       models_dir: str | None = None) -> DataFrame:
    """Fit and save a forest for every determinand with a limit; compare its errors with those of the previous value.

    Readings before ``test_start`` train, at most the newest 50,000 of each
    determinand, and the later ones test.  A determinand with fewer than
    ``threshold`` training readings gets no forest.  Each forest is saved in a
    folder of its own below ``models_dir``, named by a hash of the determinand.
    """
    start = utc_timestamp(test_start)
    limited = read_table(spark, tables, "limits").select("determinand").filter("determinand IS NOT NULL").distinct()
    readings = _stored(spark, tables).filter(F.col("sample_time").isNotNull() & is_finite(F.col("value"))) \
        .join(bounded_broadcast(limited), "determinand")
    # One lookup serves all determinands: each has stations and regions of its own.
    own = F.concat(F.length("determinand"), F.lit("|"), "determinand", F.lit("|"))
    apart = readings.withColumns({c: F.concat(own, c) for c in ("sampling_point", "region")})
    tests = scoring_rows(apart.filter(F.col("sample_time") >= start), _by_station_and_region(apart), "id")
    tests = _written(tests.join(readings.select("id", "determinand"), "id"), new_run_dir(spark, "determinand_tests"))
    earlier = readings.filter(F.col("sample_time") < start)
    trains = limited.join(earlier.groupBy("determinand").agg(F.least(F.count(F.lit(1)), F.lit(feat.TRAINING_LIMIT)).alias("n")),
                          "determinand", "left").select("determinand", F.coalesce("n", F.lit(0)).cast("long").alias("training_rows"))

    def fitted(one: Row) -> tuple:
        name, count, mae = one.determinand, one.training_rows, None
        if count >= threshold:
            rows = _written(training_features(earlier, determinand=name), new_run_dir(spark, "training_features"))
            model = forest.fit_forest(rows, num_trees=num_trees)
            folder = hashlib.sha256(name.encode()).hexdigest()[:16]
            forest.save_version(spark, model, f"{models_dir or models_root(spark, tables)}/determinands/{folder}")
            scored = forest.score(model, tests.filter(F.col("determinand") == name), ["value"], "predicted")
            mae = scored.agg(F.avg(F.abs(F.col("predicted") - F.col("value")))).first()[0]
        return name, count, count >= threshold, mae

    found = forest.side_by_side(spark, fitted, trains.collect())  # one row per determinand with a limit
    models = spark.createDataFrame(found, "determinand string, training_rows long, trained boolean, model_mae double")
    previous = tests.groupBy("determinand").agg(F.count(F.lit(1)).alias("test_rows"),
                                                F.avg(F.abs(F.col("prev_value") - F.col("value"))).alias("previous_mae"))
    return models.join(previous, "determinand", "left").select(
        "determinand", "training_rows", "trained", F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows"),
        "model_mae", "previous_mae")


def fill_missing_predictions(spark: SparkSession, tables: str, num_trees: int = forest.NUM_TREES,
                             threshold: int = TRAINING_THRESHOLD, store_dir: str | None = None) -> DataFrame:
    """Predict the stored readings that never got a prediction, as after an outage, and store the results.

    With at least ``threshold`` readings that have a prediction, a forest learns
    from those alone, so it never saw a value that it predicts.  Otherwise the
    online model runs over all readings.  The table in ``store_dir`` starts as
    a copy of the stored one; a second run there finds nothing to predict.
    """
    target = store_dir or new_run_dir(spark, "fill_missing_predictions")
    stored = _stored(spark, tables) if store.current_version(spark, target) is None else store.read_current(spark, target)
    eligible = _history(stored).filter(is_finite(F.col("value")))
    missing, known = (eligible.filter(F.col("predicted_value").isNull() == absent) for absent in (True, False))
    if missing.isEmpty():
        return spark.createDataFrame([], "id string, predicted_value double, predicted_model string")
    if known.count() >= threshold:
        model = forest.fit_forest(_written(training_features(known), new_run_dir(spark, "training_features")), num_trees=num_trees)
        found = forest.score(model, scoring_rows(missing, eligible, "id"), ["id"], "predicted_value") \
            .withColumn("predicted_model", F.lit(forest.MODEL_NAME))
    else:
        found = online_rows(eligible, ["sample_time", "id"], "id").select("id", "predicted_value", "predicted_model") \
            .join(missing.select("id"), "id", "left_semi")
    found = _written(found, new_run_dir(spark, "filled_predictions"))
    store.write_version(store.merge_coalesce(stored, found.withColumn("seq", F.lit(0)), only=["predicted_value", "predicted_model"]),
                        spark, target)
    return found
