"""The whole corpus pipeline on a small table made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from samplestream.llm import sharding
from samplestream.session import new_run_dir

WORDS = [a + b + c for a in ("ba", "ke", "li", "mo", "tu") for b in ("r", "s", "nd", "l") for c in ("a", "en", "or", "ish")]


@pytest.fixture(scope="module")
def folder(spark):
    rng = np.random.default_rng(8)
    text = lambda n: " ".join(rng.choice(WORDS, n))
    passage = text(30)
    rows = [(i, text(int(rng.integers(80, 200))), "en", f"s{i % 3}") for i in range(400)]
    rows += [(1000 + i, rows[7][1], "en", "s0") for i in range(20)]                                  # copies
    rows += [(2000 + i, f"{text(60)} {passage} {text(60)}", "en", "s1") for i in range(10)]          # benchmark passages
    rows += [(3000 + i, "spam " * 100, "en", "s2") for i in range(5)] + [(4000, None, "en", "s0"), (4001, "", None, None)]
    folder = new_run_dir(spark, "test_pipeline")
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_what_it_should(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        path = f"{new_run_dir(spark, 'test_stage')}/{name.replace(' ', '_')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        kept.append([r.doc_id for r in docs.select("doc_id").collect()])
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    ordinary, copies, leaks, junk = set(range(400)), {7, *range(1000, 1020)}, set(range(2000, 2010)), {*range(3000, 3005), 4000, 4001}
    assert not junk & set(kept[0]) and len(ordinary & set(kept[0])) > 350 and leaks & set(kept[0])
    assert len(copies & set(kept[1])) == 1 and len(kept[1]) == len(set(kept[1]))
    assert set(kept[1]) - set(kept[2]) == leaks & set(kept[1])
    assert set(kept[3]) <= set(kept[2]) and sorted(kept[4]) == sorted(kept[3])


def test_shards_rise_with_the_order_and_are_even(spark, folder):
    path = f"{new_run_dir(spark, 'test_order')}/documents"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs.withColumn("n_chars", F.hash("doc_id").cast("long")).repartitionByRange(5, "n_chars").sortWithinPartitions("n_chars").write.parquet(path)
    found = sharding.assign_in_order(spark.read.parquet(path), 7).toPandas().sort_values("n_chars")
    assert len(found) == docs.count() and found["shard"].is_monotonic_increasing and set(found["shard"]) == set(range(7))
    sizes = found["text"].fillna("").str.len() + 8
    most = sizes.groupby(found["shard"]).sum().max()
    assert most == sharding.smallest_capacity(sizes.to_numpy(), 7)
    empty = f"{path}_none"
    docs.limit(0).write.parquet(empty)
    assert sharding.assign_in_order(spark.read.parquet(empty)).count() == 0


def test_the_run_ends_in_shards(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.count() > 300 and found.filter("shard IS NULL").isEmpty()
