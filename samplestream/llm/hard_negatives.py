"""Find hard negatives: rows of other labels that score almost as high with an anchor as its positives do.

All rows are laid along a Hilbert curve, label by label, and packed into blocks
with the smallest and largest value of every dimension.  Interval arithmetic on
these gives the lowest and highest score that an anchor can reach in a block,
and so the blocks that each of its score windows has to read.  Anchors come in
slabs of bounded size, and every task keeps only the best rows of each window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplestream.llm.tables import saved
from samplestream.llm.vectors import matrix

_BITS = 4
_CELLS = 1 << 20
_FOUND = "anchor_id long, positive_id long, positive_score double, vec_id long, score double"


def curve_places(cells: np.ndarray, bits: int = _BITS) -> list[bytes]:
    """Place of every grid cell along a Hilbert curve, as bytes that sort like the place.

    ``cells`` has one row per point and one whole number below ``2 ** bits``
    per dimension.  From the highest bit down, each dimension turns or swaps
    the lower bits of the first one; the Gray code of what is left is the place.
    """
    axes = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turn
    digits = np.concatenate([axes >> bit & 1 for bit in range(bits - 1, -1, -1)]).astype(np.uint8)
    return [row.tobytes() for row in np.packbits(digits.T, axis=1)]


def curve_blocks(rows: DataFrame, width: int, block_rows: int = 512) -> DataFrame:
    """``rows`` packed along the curve into blocks with the range of their labels and dimensions."""
    spread = rows.select(F.avg(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    cell = 2 * np.sqrt((spread or 1.0) / width) / (1 << _BITS - 1) or 1.0  # most components lie within twice their usual size

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.clip(np.floor(matrix(batch.column("vector"), width) / cell) + (1 << _BITS - 1), 0, (1 << _BITS) - 1)
            yield pa.record_batch([*batch.columns, pa.array(curve_places(cells), pa.binary())], [*batch.schema.names, "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held = TaskContext.get().partitionId() << 32, []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= block_rows:
                table = pa.Table.from_batches(held).combine_chunks()
                whole = table.num_rows - table.num_rows % block_rows
                for start in range(0, whole, block_rows):
                    yield _block(table.slice(start, block_rows), first, width)
                    first += 1
                held = table.slice(whole).to_batches()
        if any(b.num_rows for b in held):
            yield _block(pa.Table.from_batches(held), first, width)

    placed = saved(rows.mapInArrow(place, "vec_id long, label int, vector array<double>, place binary"), "placed")
    order = ["label", "place", "vec_id"]
    return saved(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        pack, "block long, low_label int, high_label int, lows array<double>, highs array<double>, "
              "vec_ids array<long>, labels array<int>, vectors binary"), "blocks")


def _block(rows: pa.Table, number: int, width: int) -> pa.RecordBatch:
    vectors, labels = matrix(rows.column("vector").combine_chunks(), width), rows.column("label").to_pylist()
    return pa.RecordBatch.from_pylist([{
        "block": number, "low_label": min(labels), "high_label": max(labels), "lows": vectors.min(axis=0).tolist(),
        "highs": vectors.max(axis=0).tolist(), "vec_ids": rows.column("vec_id").to_pylist(), "labels": labels,
        "vectors": vectors.tobytes()}], pa.schema([
            ("block", pa.int64()), ("low_label", pa.int32()), ("high_label", pa.int32()), ("lows", pa.list_(pa.float64())),
            ("highs", pa.list_(pa.float64())), ("vec_ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int32())),
            ("vectors", pa.binary())]))


def score_bounds(anchors: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest inner product of every anchor with any vector between ``lows`` and ``highs``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ lows.T + down @ highs.T, up @ highs.T + down @ lows.T


def _best(windows: np.ndarray, scores: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
    """Positions of the ``keep`` best rows of every window: highest scores, then smallest ids."""
    order = np.lexsort((ids, -scores, windows))
    ranked = windows[order]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(ranked) else ranked
    rank = np.arange(len(ranked)) - np.repeat(starts, np.diff(np.r_[starts, len(ranked)]))
    return order[rank < keep]


def _search(blocks: DataFrame, anchors: pd.DataFrame, windows: pd.DataFrame, same_label: bool, keep: int) -> DataFrame:
    """The best ``keep`` rows of every window, among those with the anchor's label or among all others.

    ``anchors`` has ``vec_id``, ``label`` and ``vector``; ``windows`` has the number of its
    anchor, the positive that it belongs to, and its lowest and highest score.
    """
    shared = blocks.sparkSession.sparkContext.broadcast({
        "ids": anchors["vec_id"].to_numpy(), "labels": anchors["label"].to_numpy(), "vectors": np.stack(anchors["vector"]),
        **{c: windows[c].to_numpy() for c in windows}})

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        its = shared.value
        for batch in batches:
            width = its["vectors"].shape[1]
            least, most = score_bounds(its["vectors"], matrix(batch.column("lows"), width), matrix(batch.column("highs"), width))
            low, high, label = np.asarray(batch.column("low_label")), np.asarray(batch.column("high_label")), its["labels"][:, None]
            fits = (low <= label) & (label <= high) if same_label else (low != label) | (high != label)
            at = its["anchor"]
            needed = fits[at] & (most[at] >= its["low"][:, None]) & (least[at] <= its["high"][:, None])
            masks = [bits.tobytes() if bits.any() else None for bits in np.packbits(needed, axis=0).T]
            yield pa.record_batch([batch.column("block"), pa.array(masks, pa.binary())], ["block", "needed"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        its = shared.value
        count = len(its["anchor"])
        lowest = its["low"].astype(float).copy()
        held = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]

        def trim() -> None:
            at, scores, ids = (np.concatenate(x) for x in zip(*held))
            best = _best(at, scores, ids, keep)
            held[:] = [(at[best], scores[best], ids[best])]
            full = np.bincount(at[best], minlength=count) == keep
            worst = np.full(count, np.inf)
            np.minimum.at(worst, at[best], scores[best])
            lowest[full] = np.maximum(lowest[full], worst[full])

        for batch in batches:
            for row in batch.to_pylist():
                ids, labels = np.array(row["vec_ids"]), np.array(row["labels"])
                vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                needed = np.flatnonzero(np.unpackbits(np.frombuffer(row["needed"], np.uint8), count=count))
                step = max(1, _CELLS // len(ids))
                for part in (needed[i:i + step] for i in range(0, len(needed), step)):
                    at, its_rows = np.unique(its["anchor"][part], return_inverse=True)
                    scores = its["vectors"][at] @ vectors.T
                    allowed = (its["labels"][at][:, None] == labels) == same_label
                    scores[~allowed | (its["ids"][at][:, None] == ids)] = np.nan
                    scores = scores[its_rows]
                    w, r = np.nonzero((scores >= lowest[part][:, None]) & (scores <= its["high"][part][:, None]))
                    held.append((part[w], scores[w, r], ids[r]))
                    if sum(len(x[0]) for x in held[1:]) > _CELLS // 4:
                        trim()
        trim()
        at, scores, ids = held[0]
        yield pa.record_batch([pa.array(x) for x in (its["ids"][its["anchor"][at]], its["positive_id"][at],
                                                     its["positive_score"][at].astype(float), ids, scores)],
                              ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    zones = blocks.select("block", "low_label", "high_label", "lows", "highs")
    needed = saved(zones.mapInArrow(choose, "block long, needed binary").filter("needed IS NOT NULL"), "needed")
    found = blocks.select("block", "vec_ids", "labels", "vectors").join(needed, "block").drop("block").mapInArrow(search, _FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= keep)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low_percent: int = 80,
                   high_percent: int = 100, anchors_at_once: int = 8192) -> DataFrame:
    """Per anchor and positive, the best rows of other labels whose score lies within a share of the positive's.

    ``rows`` has ``vec_id``, ``label`` and ``vector`` (whole numbers, see :mod:`vectors`).
    A row's score is its inner product with the anchor, ties go to the smaller
    ``vec_id``.  The positives are the anchor's best rows of its own label.  Rows
    without a label take no part; of rows that share a ``vec_id`` the one with
    the smallest label and vector stays.  A positive with a negative score has no
    window.  No rows or no anchors give an empty table.
    """
    whole = rows.filter("label IS NOT NULL").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r"))
    whole = saved(whole.select("vec_id", "r.*"), "vectors")
    width = max(1, whole.agg(F.max(F.size("vector"))).first()[0] or 1)
    blocks, anchors = curve_blocks(whole, width), whole.filter(is_anchor)
    slabs = -(-anchors.count() // anchors_at_once)
    results = []
    for slab in range(slabs):
        its = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(slabs)) == slab).toArrow()
        some = pd.DataFrame({"vec_id": its["vec_id"].to_numpy(), "label": its["label"].to_numpy(),
                             "vector": list(matrix(its["vector"].combine_chunks(), width))})
        if not len(some):
            continue
        all_scores = pd.DataFrame({"anchor": np.arange(len(some)), "positive_id": some["vec_id"], "positive_score": 0.0,
                                   "low": -np.inf, "high": np.inf})
        best = _search(blocks, some, all_scores, True, positives).select("anchor_id", "vec_id", "score").toPandas()
        if not len(best):
            continue
        score = best["score"].astype("int64")
        windows = pd.DataFrame({
            "anchor": best["anchor_id"].map(pd.Series(np.arange(len(some)), some["vec_id"])), "positive_id": best["vec_id"],
            "positive_score": best["score"], "low": -(-low_percent * score // 100), "high": high_percent * score // 100})
        results.append(saved(_search(blocks, some, windows, False, negatives).select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
            F.col("positive_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score")),
            "negatives"))
    nothing = rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                    "positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, results) if results else nothing
