"""BOD ATU regression forest: fit, save as a versioned model, load and score.

A model is two small tables: the trees, one row each, and one row with the
training means, population deviations and range of the labels.  Saving writes
a new version folder and then a ``_COMPLETE`` marker; scorers load the newest
version that has the marker, so a half-written model is never used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
import numpy as np
import pandas as pd

from samplestream.operators import trees
from samplestream.operators.features import FEATURES, scaled_features, scaling_stats
from samplestream.session import new_run_dir

NUM_TREES = 200
SEED = 42
MAX_DEPTH = 30
TREES_PER_TASK = 4
SIDE_BY_SIDE = 4
COMPLETE_MARKER = "_COMPLETE"
MODEL_NAME = "random_forest"

_TREE = "tree long, depth int, left binary, feature binary, cut binary"


class Forest:
    """A forest saved in ``folder``; its trees are sent to the executors once, when it first scores."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    @cached_property
    def training(self) -> Row:
        """Means and deviations of the features and the range of the labels."""
        return self.table("training").first()

    @cached_property
    def grown(self):
        rows = sorted(self.table("trees").toLocalIterator(), key=lambda r: r.tree)
        return self.spark.sparkContext.broadcast([
            (r.depth, np.frombuffer(r.left, "int32"), np.frombuffer(r.feature, "int8"), np.frombuffer(r.cut, "float32"))
            for r in rows])


def side_by_side(spark: SparkSession, work: Callable, items: Iterable) -> list:
    """The results of ``work`` for every item, with the Spark jobs of a few items running at the same time."""
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        return list(pool.map(inheritable_thread_target(spark)(work), items))


def fit_forest(features: DataFrame, num_trees: int = NUM_TREES, seed: int = SEED, max_depth: int = MAX_DEPTH) -> Forest:
    """Fit scaling and forest on rows carrying the five features and ``value``.

    The training rows come from a bounded top-k, so every task gets all of them
    and grows a few trees, each on its own draw with replacement.  The same
    rows and seed give the same forest on any cluster.
    """
    spark = features.sparkSession
    folder = new_run_dir(spark, "forest")
    (scaling_stats(features).crossJoin(features.agg(F.min("value").alias("low"), F.max("value").alias("high")))
     .write.parquet(f"{folder}/training"))
    model = Forest(spark, folder)
    columns = ["value", *FEATURES]
    rows = features.select("value", *scaled_features(model.training)).agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("rows"))
    arrays = F.broadcast(rows.select(*[F.col("rows")[c].alias(c) for c in columns]))

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            x = np.column_stack([getattr(row, c) for c in FEATURES]).astype("float32")
            y = np.asarray(row.value, "float64")
            for tree in range(row.first, min(row.first + TREES_PER_TASK, num_trees)):
                drawn = np.bincount(np.random.default_rng([seed, tree]).integers(0, len(y), len(y)), minlength=len(y))
                depth, *nodes = trees.grown(x[drawn > 0], y[drawn > 0], drawn[drawn > 0], max_depth)
                yield pd.DataFrame([(tree, depth, *[part.tobytes() for part in nodes])],
                                   columns=["tree", "depth", "left", "feature", "cut"])

    # One row per task, so that the training rows reach each task once and not with every tree.
    (spark.range(0, num_trees, TREES_PER_TASK, -(-num_trees // TREES_PER_TASK)).withColumnRenamed("id", "first")
     .crossJoin(arrays).mapInPandas(grow, _TREE).write.parquet(f"{folder}/trees"))
    return model


def score(model: Forest, features: DataFrame, keep: list[str], out: str = "prediction") -> DataFrame:
    """The columns ``keep`` with the forest's prediction as ``out``.

    A row takes far longer to score than to read, so the rows are dealt out to
    all cores however few bytes they hold.
    """
    grown, low, high = model.grown, model.training.low, model.training.high

    @F.pandas_udf("double")
    def predicted(*scaled: pd.Series) -> pd.Series:
        # The average of equal numbers can differ from them in the last digit, hence the bounds.
        return pd.Series(np.clip(trees.average(grown.value, np.column_stack(scaled).astype("float32")), low, high))

    rows = features.select(*dict.fromkeys([*keep, *FEATURES])).repartition(model.spark.sparkContext.defaultParallelism)
    return rows.select(*keep, predicted(*scaled_features(model.training)).alias(out))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    out = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            out.append((int(name[1:]), fs.exists(status.getPath().suffix("/" + COMPLETE_MARKER))))
    return sorted(out)


def save_version(spark: SparkSession, model: Forest, root: str) -> str:
    """Save ``model`` as the next version under ``root`` and mark it complete."""
    taken = [n for n, _ in _versions(spark, root)]
    name = f"v{(max(taken) + 1 if taken else 1):06d}"
    path = f"{root.rstrip('/')}/{name}"
    for table in ("training", "trees"):
        model.table(table).write.parquet(f"{path}/{table}")
    fs, hpath = _fs(spark, path + "/" + COMPLETE_MARKER)
    fs.create(hpath, False).close()
    return name


def latest_complete(spark: SparkSession, root: str) -> str | None:
    done = [n for n, ok in _versions(spark, root) if ok]
    return f"{root.rstrip('/')}/v{done[-1]:06d}" if done else None


def load(spark: SparkSession, path: str) -> Forest:
    """The model of one complete version."""
    return Forest(spark, path)


# Loaded models by version path; a version never changes once marked complete,
# so micro-batches reuse the loaded model until a newer version appears.
_LOADED: dict[str, Forest] = {}


def load_latest(spark: SparkSession, root: str) -> Forest | None:
    """The newest complete model under ``root`` (loaded once per version), or None."""
    path = latest_complete(spark, root)
    if path is None:
        return None
    if path not in _LOADED:
        _LOADED.clear()
        _LOADED[path] = load(spark, path)
    return _LOADED[path]
