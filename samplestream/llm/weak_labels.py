"""Score document quality without labelled data.

Simple rules vote good, bad or nothing on every document.  Expectation
maximisation over the counts of all vote patterns estimates how reliable each
rule is, and so the probability that a document with a given pattern is good.
With these soft labels a linear scorer learns from hashed features, which also
sees what the rules overlook.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplestream.llm.quality import text_statistics
from samplestream.llm.tables import raw_texts, saved, small_batches

_PAIRS = 1 << 16   # one bucket for each pair of bytes
_WORDS = 1 << 17   # buckets shared by hashed words and word pairs
_FEATURES = _PAIRS + _WORDS
_REPEAT_STEPS = 8


def votes(stats: Column) -> list[Column]:
    """1 for good, 0 for bad, -1 for no opinion, from the counts and vector of a text."""
    def defect(found: Column) -> Column:
        return F.when(found, 0).otherwise(-1)

    words, vector = F.greatest(stats["n_words"], F.lit(1)), stats["vector"]
    symbols, repeats, letters = stats["n_symbols"] / words, stats["n_repeat_words"] / words, stats["word_chars"] / words
    ordinary = (symbols < 0.05) & (vector[2] < 0.3) & (vector[3] < 0.2) & (repeats < 0.2)
    return [defect(symbols > 0.3), defect(vector[2] > 0.5), defect(vector[3] > 0.25), defect(repeats > 0.4),
            defect((letters < 2) | (letters > 15)), F.when(ordinary, 1).otherwise(-1)]


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a document with each vote pattern is good.

    Each rule has its own chance of each vote for good and for bad documents.
    The start is the share of good votes, which fixes what good means.
    """
    cast = patterns >= 0
    good = (np.where(cast, patterns, 0).sum(axis=1) + 0.5) / (cast.sum(axis=1) + 1)
    for _ in range(rounds):
        weights = np.stack([counts * (1 - good), counts * good])
        logs = np.log(weights.sum(axis=1) + 1)[:, None] + np.zeros((2, len(counts)))
        for rule in range(patterns.shape[1]):
            for vote in (-1, 0, 1):
                same = patterns[:, rule] == vote
                chance = (weights[:, same].sum(axis=1) + 1) / (weights.sum(axis=1) + 3)
                logs[:, same] += np.log(chance)[:, None]
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return good


def hashed_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and values: shares of hashed words, word pairs and adjacent bytes, and one bucket for how often a word follows itself."""
    raw = np.frombuffer(text, np.uint8).astype(np.int64)
    words = np.fromiter(map(crc32, text.lower().split()), np.int64)
    pairs, counts = np.unique(raw[:-1] << 8 | raw[1:], return_counts=True)
    hashed, uses = np.unique(np.append(words, words[:-1] * 31 + words[1:] + 1) % _WORDS, return_counts=True)
    step = min(_REPEAT_STEPS - 1, int((words[1:] == words[:-1]).sum() / max(len(words), 1) * 2 * _REPEAT_STEPS))
    return (np.concatenate([pairs, hashed + _PAIRS, [step]]),  # pairs of control bytes lend the steps their buckets
            np.concatenate([np.sqrt(counts / max(len(raw) - 1, 1)), np.sqrt(uses / max(2 * len(words) - 1, 1)), [1.0]]))


def fitted(texts: list[bytes], labels: np.ndarray, rounds: int = 20, slices: int = 10, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic scorer, the last one constant, by adaptive gradient steps, each on one slice of all rows."""
    parts = []
    for own in np.array_split(np.random.default_rng(1).permutation(len(texts)), min(slices, len(texts))):
        rows = [hashed_features(texts[i]) for i in own]
        parts.append((np.concatenate([r[0] for r in rows]).astype(np.int32), np.concatenate([r[1] for r in rows]).astype(np.float32),
                      np.repeat(np.arange(len(rows), dtype=np.int32), [len(r[0]) for r in rows]), labels[own]))
    weights, squares = np.zeros(_FEATURES + 1), np.full(_FEATURES + 1, 1e-8)
    for buckets, values, row, wanted in parts * rounds:
        margin = np.bincount(row, weights[buckets] * values, len(wanted)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -50, 50))) - wanted
        slope = np.append(np.bincount(buckets, error[row] * values, _FEATURES), error.sum()) / len(wanted) + decay * weights
        squares += slope ** 2
        weights -= 0.5 * slope / np.sqrt(squares)
    return weights


def scored(docs: DataFrame, train_rows: int = 20_000) -> DataFrame:
    """Per document its score from 0 (junk) to 1, and whether it is kept (over one half).

    The rules' votes are counted over all documents.  The scorer is fitted on
    about ``train_rows`` of them, chosen by hash, in one task.  Null texts count as empty.
    """
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000))
    voted = saved(docs.select(draw.alias("draw"), text_statistics("text").alias("stats"))
                  .select("draw", F.array(*votes(F.col("stats"))).alias("votes")), "votes")
    patterns = voted.groupBy("votes").count().toPandas()  # at most 2 ** 6 rows
    total = int(patterns["count"].sum())
    good = posteriors(np.stack(patterns["votes"]).astype(int), patterns["count"].to_numpy()) if total else []
    labels = {tuple(map(int, v)): float(g) for v, g in zip(patterns["votes"], good)}

    sample = (docs.select("text", draw.alias("draw")).filter(F.col("draw") < max(1, 1_000_000 * train_rows // max(total, 1)))
              .select("text", text_statistics("text").alias("stats")).select("text", F.array(*votes(F.col("stats"))).alias("votes")))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(text.encode() if text else b"", labels[tuple(map(int, v))]) for batch in batches for text, v in zip(batch["text"], batch["votes"])]
        weights = fitted([r[0] for r in rows], np.array([r[1] for r in rows])) if rows else np.zeros(_FEATURES + 1)
        yield pd.DataFrame({"weights": [weights]})

    weights = saved(sample, "examples").coalesce(1).mapInPandas(fit, "weights array<double>").first()
    shared = docs.sparkSession.sparkContext.broadcast(np.array(weights["weights"] if weights else [0.0] * (_FEATURES + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            margins = np.array([shared.value[b] @ v + shared.value[-1] for b, v in map(hashed_features, raw_texts(batch.column("text")))])
            scores = 1 / (1 + np.exp(-np.clip(margins, -50, 50)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(scores > 0.5, pa.bool_())], ["doc_id", "score", "kept"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double, kept boolean")
