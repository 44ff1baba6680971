"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplestream.llm.tables import saved


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every linked node.

    ``links`` has ``a`` and ``b``.  Each round first links the larger neighbours
    of every node to its smallest neighbour, then the smaller ones; the links
    become stars after a number of rounds that grows with the logarithm of the
    graph's diameter.
    """
    now = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        now = _to_least(both, now=both.filter("b > a"))
        now = saved(_to_least(now, now=now).unionByName(_least(now).select(F.col("node").alias("a"), F.col("least").alias("b")))
                    .filter("a <> b").distinct(), "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state


def _least(links: DataFrame) -> DataFrame:
    """Per node ``a``: the smallest of itself and its neighbours."""
    return links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("least"))


def _to_least(links: DataFrame, now: DataFrame) -> DataFrame:
    """Link the neighbour of each row of ``now`` to its node's smallest neighbour.

    The small side is saved first, so that the join can split a node with very many links.
    """
    return (now.join(saved(_least(links), "least"), F.col("a") == F.col("node"))
            .select(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b")).filter("a <> b").distinct())
