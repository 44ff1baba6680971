"""Operators on small hand-built rows, checked against worked examples and brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from samplestream.operators import online, rules
from samplestream.operators.asof import previous_value
from samplestream.operators.ordering import bucketed_position, time_bucket
from samplestream.sources import store


def ts(h, m=0, day=13):
    return dt.datetime(2025, 1, day, h, m, tzinfo=dt.timezone.utc)


LIMITS = [("BOD ATU", 20.0), ("Ammonia(N)", 5.0), ("Ammonia (N)", 5.0), ("Copper - Cu", 0.1),
          ("Oil", 10.0), ("Grs Vs", 10.0), ("Lead - as Pb", 0.5)]


def test_classify_examples(spark):
    rows = [("BOD ATU", 0.0), ("BOD ATU", 16.0), ("BOD ATU", 20.0), ("BOD ATU", 25.0), ("BOD ATU", None),
            ("Ammonia(N)", 10.0), ("Copper - Cu", 0.08), ("pH", 7.0), (None, 3.0)]
    df = spark.createDataFrame([(i, d, v) for i, (d, v) in enumerate(rows)], "line_no int, determinand string, value double")
    limits = spark.createDataFrame(LIMITS, "determinand string, limit double")
    got = {r.line_no: r for r in rules.violation_details(rules.check_limits(df, limits)).collect()}
    strict = {r.line_no: r.violation for r in rules.classify_strict(df, limits).collect()}
    expect = [(0.0, "none", False, False), (0.8, "warning", False, False), (1.0, "critical", True, False),
              (1.25, "critical", True, True), (None, "none", False, None), (2.0, "critical", True, None),
              (0.8, "none", False, None), (None, "none", False, None), (None, "none", False, None)]
    for i, (sev, level, flag, strict_flag) in enumerate(expect):
        r = got[i]
        if sev is None:
            assert r.severity is None
        else:
            assert r.severity == pytest.approx(sev, abs=1e-12)
        assert (r.violation_level, r.is_violation, strict[i]) == (level, flag, strict_flag), i
        assert (r.violations is None) == (r.limit is None)
    assert got[6].severity < 0.8
    assert got[4].limit is None and got[4].violations is None
    assert got[0].violations["BOD ATU"].level == "none"


STORED = "id string, value double, violation boolean, predicted_value double, inserted_at timestamp"
CHANGES = "seq long, id string, value double, violation boolean, predicted_value double"


def _merge_case(spark):
    stored = spark.createDataFrame([("a", 25.0, True, None, ts(1)), ("b", 1.0, False, 3.0, ts(1))], STORED)
    changes = spark.createDataFrame([
        (1, "a", 25.0, True, None), (2, "a", 25.0, None, 18.0), (2, "a", 25.0, None, 18.0),
        (3, "c", 7.0, None, None), (4, "c", None, False, 2.0), (5, None, 9.0, True, None),
        (6, "b", None, True, None), (7, "b", 2.0, False, None),
    ], CHANGES)
    return stored, changes


def _cols(rows):
    return {r.id: (r.value, r.violation, r.predicted_value) for r in rows}


def test_merge_rules_on_worked_example(spark):
    stored, changes = _merge_case(spark)
    co = _cols(store.merge_coalesce(stored, changes).collect())
    assert co == {"a": (25.0, True, 18.0), "b": (2.0, False, 3.0), "c": (7.0, False, 2.0)}
    rep = _cols(store.merge_replace(stored, changes).collect())
    assert rep == {"a": (25.0, None, 18.0), "b": (2.0, False, None), "c": (None, False, 2.0)}
    ins = _cols(store.insert_missing(stored, changes).collect())
    assert ins == {"a": (25.0, True, None), "b": (1.0, False, 3.0), "c": (7.0, None, None)}
    merged = store.merge_coalesce(stored, changes).collect()
    assert {r.id: r.inserted_at is not None for r in merged} == {"a": True, "b": True, "c": True}
    assert [r for r in merged if r.id == "a"][0].inserted_at.replace(tzinfo=None) == dt.datetime(2025, 1, 13, 1)


def test_merge_is_idempotent_and_matches_brute_force(spark):
    rng = random.Random(7)
    ids = [f"m{i}" for i in range(30)]
    stored_rows = [(i, rng.choice([None, 1.0, 2.0]), rng.choice([None, True, False]), None, ts(0)) for i in ids[:15]]
    change_rows = []
    for seq in range(200):
        change_rows.append((seq, rng.choice(ids + [None]), rng.choice([None, float(seq)]),
                            rng.choice([None, True, False]), rng.choice([None, float(-seq)])))
    stored = spark.createDataFrame(stored_rows, STORED)
    changes = spark.createDataFrame(change_rows, CHANGES)
    got = _cols(store.merge_coalesce(stored, changes).collect())
    expect = {r[0]: list(r[1:4]) for r in stored_rows}
    for seq, i, v, viol, p in sorted(change_rows):
        if i is None:
            continue
        cur = expect.setdefault(i, [None, None, None])
        for k, x in enumerate((v, viol, p)):
            if x is not None:
                cur[k] = x
    assert got == {k: tuple(v) for k, v in expect.items()}
    again = store.merge_coalesce(store.merge_coalesce(stored, changes), changes)
    assert _cols(again.collect()) == got


def test_previous_value_example_and_brute_force(spark):
    hist = spark.createDataFrame([("A", ts(10), "h1", 5.0), ("A", ts(11), "h2", None), ("A", ts(12), "h3", 7.0),
                                  ("B", ts(13), "h4", 9.0)], "k string, t timestamp, id string, v double")
    probes = spark.createDataFrame([(1, "A", ts(10)), (2, "A", ts(12)), (3, "A", ts(12, 30)), (4, None, ts(14)),
                                    (5, "C", ts(14)), (6, "A", ts(9, day=20))], "pid int, k string, t timestamp")
    got = {r.pid: r.previous_value for r in previous_value(probes, hist, "pid", "k", "t", "v", "id",
                                                            bucket_micros=3_600_000_000).collect()}
    assert got == {1: None, 2: 5.0, 3: 7.0, 4: None, 5: None, 6: 7.0}

    rng = random.Random(3)
    h_rows = [(rng.choice("XYZ"), ts(rng.randrange(24), rng.choice([0, 30]), day=rng.randrange(1, 6)),
               f"i{rng.randrange(40)}", float(rng.randrange(100))) for _ in range(300)]
    p_rows = [(n, rng.choice("XYZ"), ts(rng.randrange(24), rng.choice([0, 15, 30]), day=rng.randrange(1, 7)))
              for n in range(200)]
    h = spark.createDataFrame(h_rows, "k string, t timestamp, id string, v double")
    p = spark.createDataFrame(p_rows, "pid int, k string, t timestamp")
    got = {r.pid: r.previous_value for r in previous_value(p, h, "pid", "k", "t", "v", "id").collect()}
    for pid, k, t in p_rows:
        earlier = [(ht, hid, hv) for hk, ht, hid, hv in h_rows if hk == k and ht < t]
        want = max(earlier)[2] if earlier else None
        assert got[pid] == want, pid


def test_bucketed_position_matches_sort(spark):
    rng = random.Random(5)
    rows = [(n, rng.choice(["r1", "r2"]), rng.choice([None, ts(rng.randrange(24), day=rng.randrange(1, 4))]))
            for n in range(300)]
    df = spark.createDataFrame(rows, "line int, g string, t timestamp")
    bucket = F.when(F.col("t").isNull(), F.lit(-1)).otherwise(time_bucket(F.col("t")))
    got = {r.line: r.position for r in bucketed_position(
        df, [F.col("t").asc_nulls_first(), F.col("line")], bucket, "position", ["g"]).collect()}
    for g in ("r1", "r2"):
        mine = sorted([r for r in rows if r[1] == g],
                      key=lambda r: (r[2] is not None, r[2] or ts(0), r[0]))
        for pos, r in enumerate(mine, 1):
            assert got[r[0]] == pos


def _sequential(rows):
    """Brute force: the whole key in one loop (running mean/std, lag label, SGD)."""
    import math
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[1], []).append(r)
    for key, items in by_key.items():
        items.sort(key=lambda r: (r[2], r[0]))
        xs, w, b, last = [], 0.0, 0.0, None
        for t, (rid, _, when, value) in enumerate(items, 1):
            x = when.timestamp()
            xs.append(x)
            mean = sum(xs) / len(xs)
            std = 1.0 if len(xs) == 1 else max(math.sqrt(sum((v - mean) ** 2 for v in xs) / (len(xs) - 1)), 1e-6)
            z = (x - mean) / std
            label = 0.0 if last is None else last
            eta = 0.01 / t ** 0.25
            g = w * z + b - label
            w = w * (1 - 0.0001 * eta) - eta * g * z
            b = b - eta * g
            out[rid] = (t, z, label, w * z + b)
            last = value
    return out


def test_online_regression_two_row_example(spark):
    df = spark.createDataFrame([("r1", "k", ts(1), 10.0), ("r2", "k", ts(2), 10.0)],
                               "id string, model_key string, sample_time timestamp, value double")
    z = online.running_zscore(df, "model_key", "sample_time", ["sample_time", "id"])
    lab = z.withColumn("label", F.lit(10.0))
    preds = {r.id: r.predicted_value for r in online.online_predictions(lab, "model_key", "id").collect()}
    zs = {r.id: r.z for r in z.collect()}
    assert zs["r1"] == 0.0 and zs["r2"] == pytest.approx(0.707107, abs=1e-6)
    assert preds["r1"] == pytest.approx(0.1, abs=1e-9) and preds["r2"] == pytest.approx(0.224873, abs=1e-6)


def test_chunked_online_regression_equals_one_pass(spark):
    rng = random.Random(11)
    rows = []
    for n in range(400):
        key = rng.choice(["hot", "hot", "hot", "k2", None])
        when = ts(rng.randrange(24), rng.choice([0, 0, 30]), day=rng.randrange(1, 20))
        rows.append((f"r{n:03d}", key, when, float(rng.randrange(50))))
    df = spark.createDataFrame(rows, "id string, model_key string, sample_time timestamp, value double")
    z = online.running_zscore(df, "model_key", "sample_time", ["sample_time", "id"])
    lab = online.with_previous_in_key(z, "model_key", ["sample_time", "id"], "value", "label")
    preds = online.online_predictions(lab, "model_key", "id")
    got = {r.id: (r.step, r.z, r.label, r.predicted_value)
           for r in lab.join(preds, "id").collect()}
    want = _sequential(rows)
    assert set(got) == set(want)
    for rid, (t, zz, label, p) in want.items():
        g = got[rid]
        assert g[0] == t and g[2] == label
        assert g[1] == pytest.approx(zz, rel=1e-7, abs=1e-7)
        assert g[3] == pytest.approx(p, rel=1e-7, abs=1e-7)


def test_hot_key_window_is_split_by_bucket(spark):
    """The as-of plan partitions its big window by (key, bucket), never by key alone."""
    hist = spark.createDataFrame([("A", ts(10), "h1", 5.0)], "k string, t timestamp, id string, v double")
    probes = spark.createDataFrame([(1, "A", ts(11))], "pid int, k string, t timestamp")
    plan = previous_value(probes, hist, "pid", "k", "t", "v", "id")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(__k" in plan and "__b" in plan


def test_running_stats_windows_are_split_by_bucket(spark):
    """Row-level windows of the running statistics are partitioned by (key, bucket)."""
    df = spark.createDataFrame([("r1", "k", ts(1), 1.0), ("r2", "k", ts(2, day=14), 2.0)],
                               "id string, model_key string, sample_time timestamp, value double")
    z = online.running_zscore(df, "model_key", "sample_time", ["sample_time", "id"])
    plan = z._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(model_key" in plan and "__b" in plan
    assert [r.step for r in z.orderBy("sample_time").collect()] == [1, 2]
