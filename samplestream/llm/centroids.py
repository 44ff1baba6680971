"""Cluster vectors around centroids (Lloyd's rounds), with the dimensions cut into shards.

A task holds some columns of the vectors and the same columns of the centroids,
and computes exact partial distances from them.  Adding the partial distances
of all shards by key gives each vector its nearest centroid.  Every shard then
moves its own slice of the centroids to the mean of their vectors.  So neither
a vector nor a centroid has to fit a task as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplestream.llm.tables import saved
from samplestream.llm.vectors import matrix

_ASSIGNED = "part long, clusters array<int>, distances array<long>"


def column_blocks(rows: DataFrame, width: int, shard_width: int = 16, part_rows: int = 2048) -> DataFrame:
    """``rows`` in parts of some thousand vectors, each cut into shards of columns; shard 0 also keeps the ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, part_rows):
                some = batch.slice(start, part_rows)
                values, ids = matrix(some.column("vector"), width), some.column("vec_id").to_pylist()
                shards = range(-(-width // shard_width))
                yield pa.record_batch([
                    pa.array([part] * len(shards), pa.int64()), pa.array(shards, pa.int32()),
                    pa.array([None if s else ids for s in shards], pa.list_(pa.int64())),
                    pa.array([values[:, s * shard_width:(s + 1) * shard_width].tobytes() for s in shards], pa.binary())],
                    ["part", "shard", "vec_ids", "columns"])
                part += 1

    return rows.mapInArrow(cut, "part long, shard int, vec_ids array<long>, columns binary")


def _nearest(blocks: DataFrame, slices: list[np.ndarray]) -> DataFrame:
    """Nearest centroid and squared distance of every vector, ties to the smaller number.

    Partial distances go as one matrix per part and shard; the sums of a part need
    its shards' matrices, of a few hundred kB each.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(slices)
    count = len(slices[0])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for shard, columns in zip(batch.column("shard").to_pylist(), batch.column("columns").to_pylist()):
                centroids = shared.value[shard]
                its = np.frombuffer(columns).reshape(-1, centroids.shape[1])
                squares = (its ** 2).sum(axis=1)[:, None] + (centroids ** 2).sum(axis=1) - 2 * its @ centroids.T
                sums.append(squares.astype(np.int64).tobytes())
            yield pa.record_batch([batch.column("part"), pa.array(sums, pa.binary())], ["part", "sums"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(sums, np.int64) for batch in batches for sums in batch.column("sums").to_pylist()).reshape(-1, count)
        nearest = total.argmin(axis=1)
        yield pa.record_batch([pa.array([key[0].as_py()], pa.int64()), pa.array([nearest], pa.list_(pa.int32())),
                               pa.array([total[np.arange(len(total)), nearest]], pa.list_(pa.int64()))],
                              ["part", "clusters", "distances"])

    return blocks.select("part", "shard", "columns").mapInArrow(partial, "part long, sums binary") \
        .groupBy("part").applyInArrow(add, _ASSIGNED)


def _moved(blocks: DataFrame, assigned: DataFrame, slices: list[np.ndarray]) -> list[np.ndarray]:
    """Each shard's slice of the centroids after the round: the mean of their vectors, rounded down."""
    count, widths = len(slices[0]), [s.shape[1] for s in slices]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                its = np.frombuffer(row["columns"]).reshape(-1, widths[row["shard"]])
                total = sums.setdefault(row["shard"], np.zeros((count, its.shape[1] + 1), np.int64))
                np.add.at(total, row["clusters"], np.c_[its, np.ones(len(its))].astype(np.int64))
        for shard, total in sums.items():
            yield pa.record_batch([pa.array(np.full(total.size, shard, np.int32)), pa.array(np.arange(total.size, dtype=np.int32)),
                                   pa.array(total.ravel())], ["shard", "cell", "total"])

    by_shard = assigned.select("part", "clusters", F.explode(F.sequence(F.lit(0), F.lit(len(slices) - 1))).alias("shard"))
    totals = blocks.select("shard", "part", "columns").join(by_shard, ["shard", "part"]).select("shard", "columns", "clusters") \
        .mapInArrow(add, "shard int, cell int, total long").groupBy("shard", "cell").agg(F.sum("total").alias("total")).toPandas()
    moved = []
    for shard, old in enumerate(slices):
        its = totals[totals["shard"] == shard].sort_values("cell")["total"].to_numpy().reshape(count, -1)
        members = its[:, -1:]
        moved.append(np.where(members > 0, its[:, :-1] // np.maximum(members, 1), old).astype(float))
    return moved


def clustered(rows: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, shard_width: int = 16) -> DataFrame:
    """Cluster, squared distance and totals of every vector after ``rounds`` rounds.

    ``rows`` has ``vec_id`` and ``vector`` (whole numbers, see :mod:`vectors`), all of
    one length.  The first centroids are the vectors whose ids, hashed with
    ``seed``, come first; of equal ids the smaller vector.  Repeated rows count
    each time.  A centroid that loses all its vectors stays where it is.  With
    fewer vectors than ``clusters``, every vector is a centroid.  No rows give an
    empty table.
    """
    spark = rows.sparkSession
    key = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    start = rows.select(key.alias("key"), "vector").orderBy("key", "vector").limit(clusters).toPandas()
    if not len(start):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")
    centroids = np.stack(start["vector"])
    width = centroids.shape[1]
    slices = [centroids[:, at:at + shard_width] for at in range(0, width, shard_width)]
    # The blocks keep their places, so that only the small assignments move between rounds.
    cut = saved(column_blocks(rows, width, shard_width), "columns")
    blocks = cut.repartition(max(1, cut.rdd.getNumPartitions()), "shard", "part").persist(StorageLevel.DISK_ONLY)
    for _ in range(rounds):
        slices = _moved(blocks, saved(_nearest(blocks, slices), "assigned"), slices)
    assigned = saved(_nearest(blocks, slices), "assigned")
    blocks.unpersist()

    final = np.concatenate(slices, axis=1).astype(np.int64)
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(final.tolist())]
    found = cut.filter("shard = 0").select("part", "vec_ids").join(assigned, "part") \
        .select(F.explode(F.arrays_zip("vec_ids", "clusters", "distances")).alias("r")) \
        .select(F.col("r.vec_ids").alias("vec_id"), F.col("r.clusters").alias("cluster"), F.col("r.distances").alias("distance"))
    sums = assigned.select(F.explode(F.arrays_zip("clusters", "distances")).alias("r")).groupBy(F.col("r.clusters").alias("cluster")) \
        .agg(F.sum("r.distances").alias("cluster_inertia"))
    sums = saved(sums, "inertia")
    total = F.lit(sums.agg(F.sum("cluster_inertia")).first()[0]).cast("long")
    per_centroid = sums.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")  # as many rows as centroids
    return found.join(F.broadcast(per_centroid), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", total.alias("inertia"), "centroid_sha256")
