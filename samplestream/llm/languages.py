"""Predict the languages of a text as a mixture.

Counts of character sequences (n-grams) in labelled texts give each language's
distribution over hashed n-grams.  Expectation maximisation then estimates the
shares in which the languages make up a text.  Every further language has to
raise the text's likelihood by more than a penalty that grows with the
logarithm of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplestream.llm.tables import small_batches

BUCKETS = 1 << 15
UNDETERMINED = "und"
_MOST_COUNTS = 64  # languages whose counts a task holds before it passes them on


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's n-grams of three characters and how often each occurs; digits and marks count as blanks."""
    letters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    letters[(letters < 97) | ((letters > 122) & (letters < 170))] = 32
    odd = np.uint32(0x9E3779B1)
    hashed = ((letters[:-2] * odd + letters[1:-1]) * odd + letters[2:]) * odd >> np.uint32(17)
    return np.unique(hashed.astype(np.uint16), return_counts=True)


def shares(chances: np.ndarray, counts: np.ndarray, rounds: int = 20) -> tuple[np.ndarray, float]:
    """The languages' shares in a text by expectation maximisation, and the text's log-likelihood under them.

    ``chances`` has a row per n-gram and a column per language.
    """
    mix, total = np.full(chances.shape[1], 1 / chances.shape[1]), counts.sum()
    for _ in range(rounds if chances.shape[1] > 1 else 0):
        mix = mix * (chances.T @ (counts / (chances @ mix))) / total
    return mix, float(counts @ np.log(chances @ mix))


def language_set(chances: np.ndarray, counts: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """The languages that a text is written in, largest share first, and their shares.

    From the single likeliest language on, the set takes in the language towards
    which the likelihood rises most, as long as the penalised likelihood grows.
    The likelihood is concave, so its slope is the most that a language can add.
    """
    single = counts @ np.log(chances)
    best, mix, score = np.array([single.argmax()]), np.ones(1), single.max()
    cost = penalty * np.log(counts.sum() + 1)
    while len(best) < chances.shape[1]:
        slopes = (counts / (chances[:, best] @ mix)) @ chances - counts.sum()
        slopes[best] = -np.inf
        if slopes.max() <= cost:
            break
        wider = np.append(best, slopes.argmax())
        its, likelihood = shares(chances[:, wider], counts)
        if likelihood - cost * len(best) <= score:
            break
        best, mix, score = wider, its, likelihood - cost * len(best)
    ranked = np.argsort(-mix, kind="stable")
    return best[ranked], mix[ranked]


def language_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of all labelled documents, and the chance of every n-gram bucket in each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for lang, counts in held.items():
                found = np.flatnonzero(counts)
                yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int32()),
                                       pa.array(counts[found], pa.int64())], ["lang", "bucket", "n"])
            held.clear()

        for batch in small_batches(batches, "text"):
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                found, counts = ngram_counts(text)
                held.setdefault(lang, np.zeros(BUCKETS, np.int64))[found] += counts
            if len(held) > _MOST_COUNTS:
                yield from passed_on()
        yield from passed_on()

    found = docs.filter("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang") \
        .mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(found["lang"].unique())
    counts = np.full((BUCKETS, len(names)), 0.5)
    counts[found["bucket"], found["lang"].map({name: i for i, name in enumerate(names)})] += found["n"]
    return names, counts / counts.sum(axis=0)


def predicted(docs: DataFrame, learn: Column, penalty: float = 5.0) -> DataFrame:
    """Per document its main language, that language's share of the text, and all languages with their shares.

    Only documents that meet ``learn`` teach the languages, by ``text`` and
    ``lang``; one without a language teaches nothing.  The prediction sees the
    text alone.  Null texts and texts without a letter are ``und`` with score 0,
    and so are all if no document teaches a language.  Repeated rows count each
    time.  The model takes 256 kB per language and goes to every executor.
    """
    names, chances = language_model(docs.filter(learn))
    shared = docs.sparkSession.sparkContext.broadcast(chances)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found, its_shares = [], []
            for text, readable in zip(batch.column("text").to_pylist(), batch.column("readable").to_pylist()):
                languages, mix = np.empty(0, int), np.empty(0)
                if readable and names:
                    buckets, counts = ngram_counts(text)
                    languages, mix = language_set(shared.value[buckets], counts.astype(float), penalty)
                found.append([names[i] for i in languages])
                its_shares.append(mix.tolist())
            yield pa.record_batch([
                *batch.select(["doc_id", "learnt"]).columns, pa.array([x[0] if x else UNDETERMINED for x in found], pa.string()),
                pa.array([min(x[0], 1.0) if x else 0.0 for x in its_shares], pa.float64()), pa.array(found, pa.list_(pa.string())),
                pa.array(its_shares, pa.list_(pa.float64()))], ["doc_id", "learnt", "lang_pred", "score", "languages", "shares"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learnt"), "text",
                       F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("readable")).mapInArrow(
        predict, "doc_id long, learnt boolean, lang_pred string, score double, languages array<string>, shares array<double>")
