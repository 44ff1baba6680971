"""Online regression per model key: running z-score of time and one SGD step per reading.

Per key, in (time, id) order, with x the epoch seconds of the reading:

* running mean and sample deviation of x over the rows so far (current row
  included); the deviation is 1.0 for the first row and never below 1e-6;
  ``z = (x - mean) / deviation``;
* the label is the key's previous finite value (0.0 before there is one);
* at step t: ``eta = 0.01 / t**0.25``, ``g = w*z + b - label``,
  ``w <- w*(1 - 0.0001*eta) - eta*g*z``, ``b <- b - eta*g``, and the
  prediction is ``w*z + b`` with the updated weights.

Nothing here needs a key's rows in one task.  Rows are cut into chunks by
(key, time bucket).  Counts, sums and the previous value cross chunk borders
through small per-chunk tables windowed per key.  The SGD step is an affine
map of the state ``(w, b, 1)``, so each chunk reduces to one 3x3 matrix; a
per-key scan over those few matrices gives every chunk its entry state, and
the chunks then replay their rows in parallel.

Rows may arrive in several batches.  :func:`next_state` gives one small row per
key after a batch; passing it as ``carried`` makes the next batch continue
where that one stopped, so the results equal one pass over all rows.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from samplestream.functions.numbers import is_finite
from samplestream.functions.times import epoch_seconds

# The grouped pandas functions below run on executors; ship them by value so
# executors need only pandas and NumPy, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY_MICROS = 86_400_000_000
LEARNING_RATE = 0.01
POWER_T = 0.25
ALPHA = 0.0001
MIN_STD = 1e-6
MODEL_NAME = "online_sgd"

# State of a key after its rows so far: their number, the origin that times are
# measured from, the sums of times and squared times, the weights, the last value.
STATE = {"rows_seen": "long", "origin": "double", "sum_x": "double", "sum_xx": "double",
         "weight": "double", "bias": "double", "last_value": "double"}
BEFORE_ALL_TIMES = -(2 ** 53)


def _with_carried(df: DataFrame, key: str, carried: DataFrame | None, names: list[str]) -> DataFrame:
    """Add the key's carried state columns as ``__0_<name>``, null for a key without state."""
    if carried is None:
        return df.withColumns({f"__0_{c}": F.lit(None).cast(STATE[c]) for c in names})
    state = carried.select(F.col("model_key").alias("__0_key"), *[F.col(c).alias(f"__0_{c}") for c in names])
    return df.join(state, df[key].eqNullSafe(state["__0_key"]), "left").drop("__0_key")


def running_zscore(rows: DataFrame, key: str, time: str, order: list[str],
                   bucket_micros: int = DAY_MICROS, carried: DataFrame | None = None) -> DataFrame:
    """Add ``step``, ``running_mean``, ``running_std`` and ``z`` of ``time`` per ``key`` in ``order``.

    ``order`` must start with a timestamp, by which rows are cut into chunks.
    Sums are taken relative to each chunk's earliest time and shifted to the
    key's origin, so equal times give exactly zero spread and large epoch
    values do not cancel.
    """
    chunk = F.floor(F.unix_micros(F.col(order[0])) / F.lit(bucket_micros))
    df = rows.withColumns({"__x": epoch_seconds(F.col(time)),
                           "__b": F.coalesce(chunk, F.lit(BEFORE_ALL_TIMES)).cast("long")})
    whole = Window.partitionBy(key, "__b")
    df = df.withColumn("__mb", F.min("__x").over(whole))
    df = df.withColumn("__e", F.col("__x") - F.col("__mb"))
    wr = whole.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumns({"__n": F.count(F.lit(1)).over(wr), "__s1": F.sum("__e").over(wr),
                         "__s2": F.sum(F.col("__e") * F.col("__e")).over(wr)})

    per = df.groupBy(key, "__b").agg(
        F.first("__mb").alias("__bmin"),
        F.max_by(F.struct("__n", "__s1", "__s2"), F.col("__n")).alias("__tot"))
    wk = Window.partitionBy(key)
    wb = wk.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    per = _with_carried(per, key, carried, ["rows_seen", "origin", "sum_x", "sum_xx"])
    per = per.withColumn("__x0", F.coalesce(F.col("__0_origin"), F.min("__bmin").over(wk)))
    per = per.withColumn("__D", F.col("__bmin") - F.col("__x0"))
    bn, bs1, bs2 = (F.col("__tot").getField(f) for f in ("__n", "__s1", "__s2"))
    per = per.withColumns({"__bn": bn, "__bd1": bs1 + bn * F.col("__D"),
                           "__bd2": bs2 + F.lit(2.0) * F.col("__D") * bs1 + bn * F.col("__D") * F.col("__D")})
    carry = per.select(key, "__b", "__x0", "__D",
                       *[(F.coalesce(F.sum(c).over(wb), F.lit(0)) + F.coalesce(F.col(before), F.lit(0))).alias(out)
                         for c, before, out in (("__bn", "__0_rows_seen", "__cn"), ("__bd1", "__0_sum_x", "__cs1"),
                                                ("__bd2", "__0_sum_xx", "__cs2"))])
    df = df.join(carry, [df[key].eqNullSafe(carry[key]), df["__b"] == carry["__b"]], "inner") \
        .drop(carry[key]).drop(carry["__b"])
    d_b = F.col("__D")
    n = (F.col("__n") + F.col("__cn")).cast("double")
    s1 = F.col("__cs1") + F.col("__s1") + F.col("__n") * d_b
    s2 = F.col("__cs2") + F.col("__s2") + F.lit(2.0) * d_b * F.col("__s1") + F.col("__n") * d_b * d_b
    df = df.withColumns({"step": (F.col("__n") + F.col("__cn")).cast("long"),
                         "__sums": F.struct(F.col("__x0").alias("origin"), s1.alias("sum_x"), s2.alias("sum_xx")),
                         "__mean_d": s1 / n,
                         "__var": F.when(n > 1, (s2 - s1 * s1 / n) / (n - F.lit(1.0)))})
    std = F.when(F.col("step") == 1, F.lit(1.0)).otherwise(
        F.greatest(F.sqrt(F.greatest(F.col("__var"), F.lit(0.0))), F.lit(MIN_STD)))
    df = df.withColumns({"running_mean": F.col("__x0") + F.col("__mean_d"), "running_std": std})
    df = df.withColumn("z", (F.col("__e") + d_b - F.col("__mean_d")) / F.col("running_std"))
    return df.drop("__x", "__mb", "__e", "__n", "__s1", "__s2", "__x0", "__D", "__cn", "__cs1", "__cs2",
                   "__mean_d", "__var")


def with_previous_in_key(rows: DataFrame, key: str, order: list[str], value: str,
                         out: str = "label", default: float = 0.0,
                         carried: DataFrame | None = None) -> DataFrame:
    """The key's previous non-null ``value`` in ``order`` (``default`` before there is one).

    Expects the ``__b`` chunk column of :func:`running_zscore`.
    """
    w = Window.partitionBy(key, "__b").orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    df = rows.withColumn("__prev_in", F.last(value, ignorenulls=True).over(before))
    last_per = rows.groupBy(key, "__b").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*order))).alias("__last"))
    last_per = _with_carried(last_per, key, carried, ["last_value"])
    wc = Window.partitionBy(key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_per.select(key, "__b", F.last("__last", ignorenulls=True).over(wc).alias("__carry"),
                            "__0_last_value")
    df = df.join(carry, [df[key].eqNullSafe(carry[key]), df["__b"] == carry["__b"]], "inner") \
        .drop(carry[key]).drop(carry["__b"])
    prev = F.coalesce("__prev_in", "__carry", "__0_last_value", F.lit(default))
    return df.withColumn(out, prev.cast("double")).drop("__prev_in", "__carry", "__0_last_value")


def _step_matrices(t: np.ndarray, z: np.ndarray, y: np.ndarray) -> np.ndarray:
    eta = LEARNING_RATE / np.power(t.astype(float), POWER_T)
    m = np.zeros((len(t), 3, 3))
    m[:, 0, 0] = 1.0 - ALPHA * eta - eta * z * z
    m[:, 0, 1] = -eta * z
    m[:, 0, 2] = eta * z * y
    m[:, 1, 0] = -eta * z
    m[:, 1, 1] = 1.0 - eta
    m[:, 1, 2] = eta * y
    m[:, 2, 2] = 1.0
    return m


def _chunk_maps(batches):
    """Composed step matrix of every chunk in a partition sorted by (key, bucket, step).

    A chunk may continue across Arrow batches, so the running product is
    carried from one batch to the next and emitted when the chunk ends.
    """
    current, m = None, None
    out_k, out_b, out_m = [], [], []
    for pdf in batches:
        steps = _step_matrices(pdf["step"].to_numpy(), pdf["z"].to_numpy(dtype=float),
                               pdf["label"].to_numpy(dtype=float))
        for k, b, a in zip(pdf["__k"].to_numpy(), pdf["__b"].to_numpy(), steps):
            if (k, b) != current:
                if current is not None:
                    out_k.append(current[0])
                    out_b.append(current[1])
                    out_m.append(m.reshape(-1).tolist())
                current, m = (k, b), np.eye(3)
            m = a @ m
        if len(out_k) > 10_000:
            yield pd.DataFrame({"__k": out_k, "__b": out_b, "__m": out_m})
            out_k, out_b, out_m = [], [], []
    if current is not None:
        out_k.append(current[0])
        out_b.append(current[1])
        out_m.append(m.reshape(-1).tolist())
    yield pd.DataFrame({"__k": out_k, "__b": out_b, "__m": out_m})


def _entry_states(batches):
    """Entry state of every chunk from a partition of chunk maps sorted by (key, bucket)."""
    key, state = None, None
    for pdf in batches:
        ws, bs = [], []
        w0s, b0s = pdf["__0_weight"].to_numpy(dtype=float), pdf["__0_bias"].to_numpy(dtype=float)
        for i, (k, flat) in enumerate(zip(pdf["__k"].to_numpy(), pdf["__m"])):
            if k != key:
                key, state = k, np.array([w0s[i], b0s[i], 1.0])
            ws.append(state[0])
            bs.append(state[1])
            state = np.asarray(flat, dtype=float).reshape(3, 3) @ state
        yield pd.DataFrame({"__k": pdf["__k"].to_numpy(), "__b": pdf["__b"].to_numpy(),
                            "__w0": ws, "__b0": bs})


def _replay_chunks(batches):
    """Weights and prediction after every row of a partition sorted by (key, bucket, step)."""
    current, w, b = None, 0.0, 0.0
    for pdf in batches:
        keys, buckets = pdf["__k"].to_numpy(), pdf["__b"].to_numpy()
        w0s, b0s = pdf["__w0"].to_numpy(dtype=float), pdf["__b0"].to_numpy(dtype=float)
        t, z, y = pdf["step"].to_numpy(), pdf["z"].to_numpy(dtype=float), pdf["label"].to_numpy(dtype=float)
        preds, ws, bs = np.empty(len(pdf)), np.empty(len(pdf)), np.empty(len(pdf))
        for i in range(len(pdf)):
            if (keys[i], buckets[i]) != current:
                current, w, b = (keys[i], buckets[i]), w0s[i], b0s[i]
            eta = LEARNING_RATE / float(t[i]) ** POWER_T
            g = w * z[i] + b - y[i]
            w = w * (1.0 - ALPHA * eta) - eta * g * z[i]
            b = b - eta * g
            preds[i], ws[i], bs[i] = w * z[i] + b, w, b
        yield pd.DataFrame({"__rid": pdf["__rid"].to_numpy(), "predicted_value": preds, "weight": ws, "bias": bs})


def _key_text(key) -> F.Column:
    """A key as text that tells null from every other value."""
    return F.concat(key.isNull().cast("string"), F.lit(":"), F.coalesce(key.cast("string"), F.lit("")))


def online_predictions(rows: DataFrame, key: str, row_id: str, carried: DataFrame | None = None) -> DataFrame:
    """``(row_id, predicted_value, weight, bias)`` from rows carrying key, ``__b``, step, z and label.

    Three passes, each over partitions sorted by chunk so one Python call
    handles many chunks: chunk matrices, a per-key scan of the (few) chunk
    matrices giving entry states, and the parallel replay of every chunk.
    """
    base = rows.select(F.col(row_id).alias("__rid"), _key_text(F.col(key)).alias("__k"), "__b", "step", "z", "label")
    by_chunk = base.repartition("__k", "__b").sortWithinPartitions("__k", "__b", "step")
    maps = by_chunk.select("__k", "__b", "step", "z", "label").mapInPandas(
        _chunk_maps, "__k string, __b long, __m array<double>")
    if carried is not None:
        carried = carried.withColumn("model_key", _key_text(F.col("model_key")))
    maps = _with_carried(maps, "__k", carried, ["weight", "bias"]).fillna(0.0, ["__0_weight", "__0_bias"])
    entries = maps.repartition("__k").sortWithinPartitions("__k", "__b").mapInPandas(
        _entry_states, "__k string, __b long, __w0 double, __b0 double")
    with_entry = base.join(entries, ["__k", "__b"], "inner")
    replay = with_entry.repartition("__k", "__b").sortWithinPartitions("__k", "__b", "step")
    return replay.mapInPandas(
        _replay_chunks, f"__rid {rows.schema[row_id].dataType.simpleString()}, "
                        "predicted_value double, weight double, bias double").withColumnRenamed("__rid", row_id)


def online_rows(rows: DataFrame, time: str, order: list[str], row_id: str, bucket_micros: int = DAY_MICROS,
                carried: DataFrame | None = None) -> DataFrame:
    """``rows`` with step, z, label and prediction of the online model, one model per ``model_key``."""
    z = running_zscore(rows, "model_key", time, order, bucket_micros, carried)
    # One infinite value as a label would spoil its key's model for good.
    finite = z.withColumn("__finite", F.when(is_finite(F.col("value")), F.col("value")))
    labelled = with_previous_in_key(finite, "model_key", order, "__finite", "label", carried=carried).drop("__finite")
    preds = online_predictions(labelled, "model_key", row_id, carried)
    return labelled.join(preds, row_id).withColumn("predicted_model", F.lit(MODEL_NAME))


def next_state(scored: DataFrame, carried: DataFrame | None = None) -> DataFrame:
    """State of every key after the rows of :func:`online_rows`; keys without new rows keep theirs."""
    newest = F.struct(F.col("step").alias("rows_seen"), "__sums.origin", "__sums.sum_x", "__sums.sum_xx",
                      "weight", "bias", F.when(is_finite(F.col("value")), F.col("value").cast("double"))
                      .otherwise(F.col("label")).alias("last_value"))
    touched = scored.groupBy("model_key").agg(F.max_by(newest, "step").alias("s")).select("model_key", "s.*")
    if carried is None:
        return touched
    seen = touched.select(F.col("model_key").alias("__seen"))
    return carried.join(seen, carried["model_key"].eqNullSafe(seen["__seen"]), "left_anti").unionByName(touched)
