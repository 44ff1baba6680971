"""Reject documents whose text statistics lie far from those of their language and source.

Every document gets a vector of transformed statistics.  For each language and
source a minimum-covariance-determinant estimate finds the centre and scatter
of the most concentrated part of the vectors, so that junk does not shift what
counts as usual; documents at a large Mahalanobis distance from it are rejected.
The fewer documents a group has, the more the distances from the usual of its
language and of all documents count beside its own.

Parts of bounded size, dealt by a hash, give each group's first estimate.
Concentration steps over the whole group, each an ordinary aggregation, then
refine it: every document counts and no task holds a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from samplestream.llm.tables import BLANKS, saved
from samplestream.sources.tables import bounded_broadcast

_SYMBOLS = "#*$%&|<>"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_UPPER = bytes(b for b in range(256) if not chr(b).isascii() or not chr(b).isupper())
_MARKS = bytes(b for b in range(256) if not chr(b).isascii() or chr(b).isalnum() or chr(b) in BLANKS + ".,")
#: Statistics in the vector, and the least spread that each is given, so that near-constant ones reject nobody.
FEATURES = ("word_length", "symbols", "capitals", "marks", "repeats")
_LEAST_SPREAD = np.array([0.05, 0.05, 0.05, 0.05, 0.1])
#: Squared distance that one in a million normal vectors exceeds.
FAR = 37.5
#: Median squared distance of normal vectors: that of chi-square with one degree of freedom per statistic.
_USUAL_DISTANCE = len(FEATURES) * (1 - 2 / (9 * len(FEATURES))) ** 3


def _repeated(words: list[bytes]) -> int:
    """Words that lie in a three-word window found more than once."""
    if len(words) < 4:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    grams = (ids[:-2] * np.uint64(0x9E3779B97F4A7C15) + ids[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + ids[2:]
    order = np.argsort(grams)
    same = grams[order[1:]] == grams[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(len(words) + 2, bool)
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    for i in range(3):
        twice[starts + i] = True
    return int(twice.sum())


def _statistics(text: str | None) -> tuple:
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    chars = len(text) - sum(map(text.count, BLANKS))
    symbols, repeats, n = sum(map(text.count, _SYMBOLS)), _repeated(words), len(words)
    # Shares of few words vary much by chance, so they are damped by a few ordinary words.
    damped, letters = n + 20.0, chars + 100.0
    vector = (np.log((chars + 100.0) / damped), np.sqrt(symbols / letters), np.sqrt(len(raw.translate(None, _UPPER)) / letters),
              np.sqrt(len(raw.translate(None, _MARKS)) / letters), repeats / damped)
    return n, chars, symbols, len(lines) - len(set(lines)), repeats, *map(float, vector)


@F.arrow_udf(T.StructType([*(T.StructField(name, T.LongType()) for name in _COUNTS),
                           T.StructField("vector", T.ArrayType(T.DoubleType()))]))
def text_statistics(texts: pa.Array) -> pa.Array:
    """Counts of each text and its vector of transformed statistics; a null text counts as empty."""
    rows = [_statistics(t.as_py()) for t in texts]
    counts = [pa.array([r[i] for r in rows], pa.int64()) for i in range(len(_COUNTS))]
    vectors = pa.array([r[len(_COUNTS):] for r in rows], pa.list_(pa.float64()))
    return pa.StructArray.from_arrays([*counts, vectors], [*_COUNTS, "vector"])


def base_failed(stats: Column) -> Column:
    """Too few words, or more than half of them in repeated three-word windows."""
    return (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


def concentrated(vectors: np.ndarray, share: float = 0.75) -> tuple[np.ndarray, np.ndarray]:
    """Centre and scatter of the ``share`` of rows with the smallest covariance determinant.

    Starts from the rows nearest to the medians and repeats concentration
    steps, each of which can only shrink the determinant.
    """
    count, size = len(vectors), vectors.shape[1]
    centre = np.median(vectors, axis=0)
    spread = np.maximum(1.4826 * np.median(abs(vectors - centre), axis=0), _LEAST_SPREAD)
    distance = (((vectors - centre) / spread) ** 2).sum(axis=1)
    wanted, before = max(min(count, size + 1), int(np.ceil(share * count))), np.inf
    while True:
        inside = vectors[np.argsort(distance, kind="stable")[:wanted]]
        centre = inside.mean(axis=0)
        scatter = np.cov(inside, rowvar=False, bias=True) + np.diag(_LEAST_SPREAD ** 2)
        distance = np.einsum("ij,jk,ik->i", vectors - centre, np.linalg.inv(scatter), vectors - centre)
        now = np.linalg.slogdet(scatter)[1]
        if now >= before - 1e-9:
            return centre, scatter
        before = now


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _inverse(scatters: pa.Array) -> pa.Array:
    size = len(FEATURES)
    return pa.array([np.linalg.inv(np.reshape(x.as_py(), (size, size))).ravel() for x in scatters], pa.list_(pa.float64()))


def _distance(vector: Column, centre: Column, inverse: Column) -> Column:
    """Squared Mahalanobis distance."""
    size = len(FEATURES)
    return sum((vector[i] - centre[i]) * (vector[j] - centre[j]) * inverse[i * size + j] for i in range(size) for j in range(size))


@F.arrow_udf(T.StructType([T.StructField("centre", T.ArrayType(T.DoubleType())), T.StructField("inverse", T.ArrayType(T.DoubleType())),
                           T.StructField("least", T.DoubleType())]))
def _mixed(own: pa.Array, of_lang: pa.Array, of_all: pa.Array, wider_rows: pa.Array) -> pa.Array:
    """The weighted mean of the distances from three estimates, written as the distance from one point plus ``least``."""
    found = []
    for group, lang, everyone, wider in zip(*(x.to_pylist() for x in (own, of_lang, of_all, wider_rows))):
        size = len(group["centre"])
        a, b = (e["rows"] / (e["rows"] + wider) for e in (group, lang))
        weights = np.array([a, (1 - a) * b, (1 - a) * (1 - b)])
        centres = np.array([e["centre"] for e in (group, lang, everyone)])
        inverses = np.array([np.linalg.inv(np.reshape(e["scatter"], (size, size))) for e in (group, lang, everyone)]) * weights[:, None, None]
        inverse = inverses.sum(axis=0)
        centre = np.linalg.solve(inverse, np.einsum("eij,ej->i", inverses, centres))
        least = np.einsum("ei,eij,ej->", centres - centre, inverses, centres - centre)
        found.append({"centre": centre.tolist(), "inverse": inverse.ravel().tolist(), "least": float(least)})
    return pa.array(found, pa.struct([("centre", pa.list_(pa.float64())), ("inverse", pa.list_(pa.float64())), ("least", pa.float64())]))


def _near(groups: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add to every row its squared distance from its group's estimate."""
    its = estimates.select(F.col("key").alias("its"), "centre", "scatter")
    its = saved(its.withColumn("inverse", _inverse("scatter")).drop("scatter"), "inverses")
    return groups.join(bounded_broadcast(its), F.col("key").eqNullSafe(F.col("its"))).select(
        "key", "vector", _distance(F.col("vector"), F.col("centre"), F.col("inverse")).alias("distance"))


def _concentration_step(groups: DataFrame, estimates: DataFrame, share: float) -> DataFrame:
    """Centre and scatter of the ``share`` of each whole group that lies nearest to its present estimate."""
    near = _near(groups, estimates)
    limits = near.groupBy(F.col("key").alias("its")).agg(F.percentile_approx("distance", share, 10_000).alias("limit"))
    inside = near.join(bounded_broadcast(saved(limits, "limits")), F.col("key").eqNullSafe(F.col("its"))).filter("distance <= limit")
    x, size = [F.col("vector")[i] for i in range(len(FEATURES))], range(len(FEATURES))
    scatter = [F.covar_pop(x[min(i, j)], x[max(i, j)]) + F.lit(float(_LEAST_SPREAD[i] ** 2) if i == j else 0.0) for i in size for j in size]
    return saved(inside.groupBy("key").agg(F.array(*map(F.avg, x)).alias("centre"), F.array(*scatter).alias("scatter")), "estimates")


def usual_statistics(stats: DataFrame, part_rows: int = 2_000, wider_rows: int = 100, share: float = 0.75, steps: int = 3) -> DataFrame:
    """``centre``, ``inverse`` scatter (flattened) and ``least`` distance for each ``its_lang`` and ``its_source`` of ``stats``.

    ``stats`` has ``lang``, ``source``, ``seed`` (a hash of the row) and ``vector``.
    Parts of about ``part_rows`` rows give the start, and ``steps`` concentration
    steps over the whole group follow.  A row's distance is the mean of those from
    the estimates of its group, its language and all rows: the language counts
    like ``wider_rows`` rows beside the group's own, and all rows like as many
    beside the language's.
    """
    size = len(FEATURES)

    def estimate(table: pa.Table) -> pa.Table:
        vectors = np.stack(table["vector"].to_numpy())
        centre, scatter = concentrated(vectors, share)
        values = pa.array([np.concatenate([centre, scatter.ravel()])], pa.list_(pa.float64()))
        return pa.table({"key": table["key"].slice(0, 1), "rows": [len(vectors)], "values": values})

    none = F.lit(None).cast("string")
    levels = F.array(*[F.struct(F.lit(n).alias("level"), (F.col("lang") if n < 2 else none).alias("lang"),
                                (F.col("source") if n < 1 else none).alias("source")) for n in range(3)])
    groups = stats.select(F.explode(levels).alias("key"), "seed", "vector")
    sizes = groups.groupBy(F.col("key").alias("its")).agg(F.ceil(F.count("*") / part_rows).alias("parts"))
    dealt = groups.join(bounded_broadcast(sizes), F.col("key").eqNullSafe(F.col("its"))).select(
        "key", F.pmod("seed", "parts").alias("part"), "vector")
    parts = dealt.groupBy("key", "part").applyInArrow(
        estimate, "key struct<level: int NOT NULL, lang: string, source: string>, rows long, values array<double>")
    means = F.array(*[F.sum(F.col("values")[i] * F.col("rows")) / F.sum("rows") for i in range(size + size * size)])
    found = saved(parts.groupBy("key").agg(means.alias("values")).select(
        "key", F.slice("values", 1, size).alias("centre"), F.slice("values", size + 1, size * size).alias("scatter")), "estimates")
    for _ in range(steps):
        found = _concentration_step(groups, found, share)
    spread = _near(groups, found).groupBy(F.col("key").alias("its")).agg(
        F.count("*").alias("rows"), F.greatest(F.lit(1.0), F.percentile_approx("distance", 0.5, 10_000) / _USUAL_DISTANCE).alias("factor"))
    found = saved(found.join(spread, F.col("key").eqNullSafe(F.col("its"))).select(
        "key.*", F.struct("rows", "centre", F.transform("scatter", lambda v: v * F.col("factor")).alias("scatter")).alias("estimate")), "estimates")
    own, of_lang, of_all = (found.filter(F.col("level") == n).alias(f"e{n}") for n in range(3))
    best = (own.join(of_lang, F.col("e0.lang").eqNullSafe(F.col("e1.lang"))).join(F.broadcast(of_all))  # of_all is a single row
            .select(F.col("e0.lang").alias("its_lang"), F.col("e0.source").alias("its_source"),
                    _mixed(*[F.col(f"e{n}.estimate") for n in range(3)], F.lit(float(wider_rows))).alias("mixed")))
    return saved(best.select("its_lang", "its_source", "mixed.*"), "usual")


def _with_verdict(stats: DataFrame, usual: DataFrame) -> DataFrame:
    """Add ``distance`` and ``kept`` to rows with ``lang``, ``source`` and ``stats``."""
    known = stats.join(bounded_broadcast(usual), stats["lang"].eqNullSafe(usual["its_lang"]) & stats["source"].eqNullSafe(usual["its_source"]))
    distance = _distance(F.col("stats.vector"), F.col("centre"), F.col("inverse")) + F.col("least")
    return (known.withColumn("distance", distance)
            .withColumn("kept", ~base_failed(F.col("stats")) & (F.col("distance") <= FAR)))


def judged(docs: DataFrame) -> DataFrame:
    """Per document its counts, whether it fails the base rules, its distance and whether it is kept.

    Null and blank texts have no words and fail.  Null languages and sources
    form groups of their own; repeated rows are judged alike.
    """
    stats = saved(docs.select("doc_id", "lang", "source", F.xxhash64("doc_id", "text").alias("seed"),
                              text_statistics("text").alias("stats")), "statistics")
    usual = usual_statistics(stats.select("lang", "source", "seed", "stats.vector"))
    return _with_verdict(stats, usual).select("doc_id", *[F.col(f"stats.{c}") for c in _COUNTS],
                                              base_failed(F.col("stats")).alias("base_failed"), "kept", "distance")


def kept_documents(docs: DataFrame) -> DataFrame:
    """The documents that `judged` keeps, with the columns of ``docs``; texts are read again rather than shuffled."""
    usual = usual_statistics(saved(docs.select("lang", "source", F.xxhash64("doc_id", "text").alias("seed"),
                                               text_statistics("text")["vector"].alias("vector")), "statistics"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), "lang", "source", text_statistics("text").alias("stats"))
    return _with_verdict(rows, usual).filter("kept").select("doc.*")
