"""Score texts by the probability of all their segmentations into subword pieces.

The pieces of an existing vocabulary span a lattice over each word; a forward
recursion in log space adds up all paths.  The vocabulary's own scores are the
starting point, and the training documents' distinct words re-estimate them
for each language.  Words seen in training have one more path: the word as a
whole, with its frequency in the document's language.  The share of probability
left to the pieces is that of words seen once, the usual estimate for words
never seen.

Each distinct word is scored once.  The commonest words' scores go to every
task in a table of fixed size; the others reach their documents by a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from samplestream.llm.pieces import load_pieces
from samplestream.llm.tables import large_batches, raw_texts, saved, small_batches

_BASE, _SPREAD = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 20
_LONG_WORD = 64


class Lattice:
    """Sums over all segmentations of words into pieces with given log probabilities."""

    def __init__(self, pieces: dict[bytes, float]):
        self.names = list(pieces)
        self.scores = np.array(list(pieces.values()))
        self.numbers = {p: i for i, p in enumerate(self.names)}
        self.longest = max(map(len, self.names))
        hashes = np.array([self._hash(piece) for piece in self.names], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.taken = np.zeros(1 << _SLOT_BITS, bool)
        self.taken[self._slot(hashes)] = True

    def rescored(self, scores: np.ndarray) -> Lattice:
        """The same pieces with other log probabilities."""
        other = copy(self)
        other.scores = scores
        return other

    @staticmethod
    def _hash(piece: bytes) -> int:
        total = 0
        for byte in piece:
            total = (total * int(_BASE) + byte + 1) % (1 << 64)
        return total

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes * _SPREAD >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def _edges(self, letters: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Start, end, rows and piece numbers of all pieces in words of one length (one word a row)."""
        length = letters.shape[1]
        for start in range(length):
            hashes = np.zeros(len(letters), np.uint64)
            for end in range(start + 1, min(length, start + self.longest) + 1):
                hashes = hashes * _BASE + letters[:, end - 1] + np.uint64(1)
                rows = np.flatnonzero(self.taken[self._slot(hashes)])
                at = np.minimum(np.searchsorted(self.hashes, hashes[rows]), len(self.hashes) - 1)
                exact = self.hashes[at] == hashes[rows]
                if exact.any():
                    yield start, end, rows[exact], self.order[at[exact]]

    def _ending(self, word: bytes, end: int) -> list[tuple[int, int]]:
        """Start and piece number of all pieces that end at ``end``."""
        return [(start, number) for start in range(max(0, end - self.longest), end) if (number := self.numbers.get(word[start:end])) is not None]

    def _one(self, word: bytes, counts: np.ndarray | None = None) -> float:
        """The same sum and expected uses for a single, long word."""
        forward = [0.0] + [-math.inf] * len(word)
        for end in range(1, len(word) + 1):
            paths = [forward[start] + self.scores[number] for start, number in self._ending(word, end)]
            top = max(paths)
            forward[end] = top + math.log(sum(math.exp(p - top) for p in paths))
        if counts is not None:
            backward = [-math.inf] * len(word) + [0.0]
            for end in range(len(word), 0, -1):
                for start, number in self._ending(word, end):
                    path = self.scores[number] + backward[end]
                    backward[start] = np.logaddexp(backward[start], path)
                    counts[number] += math.exp(forward[start] + path - forward[-1])
        return forward[-1]

    def score(self, words: list[bytes], counts: np.ndarray | None = None) -> np.ndarray:
        """Log probability of each word; adds the expected uses of each piece to ``counts``, if given."""
        words = [b" " + w for w in words]
        result = np.zeros(len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            if length > _LONG_WORD:
                result[rows] = [self._one(words[i], counts) for i in rows]
                continue
            letters = np.frombuffer(b"".join(words[i] for i in rows), np.uint8).reshape(-1, length).astype(np.uint64)
            forward = np.full((length + 1, len(rows)), -np.inf)
            forward[0] = 0
            edges = []
            for start, end, at, numbers in self._edges(letters):
                forward[end, at] = np.logaddexp(forward[end, at], forward[start, at] + self.scores[numbers])
                if counts is not None:
                    edges.append((start, end, at, numbers))
            result[rows] = forward[length]
            backward = np.full((length + 1, len(rows)), -np.inf)
            backward[length] = 0
            for start, end, at, numbers in reversed(edges):
                path = self.scores[numbers] + backward[end, at]
                backward[start, at] = np.logaddexp(backward[start, at], path)
                counts += np.bincount(numbers, np.exp(forward[start, at] + path - forward[length, at]), len(counts))
        return result


def word_counts(docs: DataFrame, held_words: int = 300_000) -> DataFrame:
    """``lang``, ``word`` and how often training documents use it (0 for words of held-out ones alone).

    ``docs`` has ``lang``, ``text`` and ``held_out``.  Each task counts up to
    ``held_words`` distinct words before it passes them on.
    """
    def flushed(seen: dict[str, Counter[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, counts in seen.items():
            yield pa.record_batch([pa.array([lang] * len(counts), pa.string()), pa.array(counts.keys(), pa.binary()).cast(pa.string()),
                                   pa.array(counts.values(), pa.int64())], ["lang", "word", "uses"])
        seen.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter[bytes]] = {}
        for batch in small_batches(batches, "text"):
            for lang, text, held_out in zip(batch.column("lang").to_pylist(), raw_texts(batch.column("text")), batch.column("held_out").to_pylist()):
                words = text.lower().split()
                seen.setdefault(lang, Counter()).update(dict.fromkeys(words, 0) if held_out else words)
            if sum(map(len, seen.values())) > held_words:
                yield from flushed(seen)
        yield from flushed(seen)

    return (docs.select("lang", "text", "held_out").mapInArrow(run, "lang string, word string, uses long")
            .groupBy("word", "lang").agg(F.sum("uses").alias("uses")))


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """Rows and words of each language in the batch."""
    langs, words = np.array(batch.column("lang").to_pylist()), raw_texts(batch.column("word"))
    for lang in np.unique(langs).tolist():
        rows = np.flatnonzero(langs == lang)
        yield lang, rows, [words[i] for i in rows]


def fitted_scores(words: DataFrame, pieces: dict[bytes, float], rounds: int = 2) -> dict[str, np.ndarray]:
    """Log probabilities of ``pieces`` per language, re-estimated from ``words``, each distinct word counting once.

    New words resemble rare ones more than common ones, hence the equal weight.
    What comes to the driver is one number per language and piece.
    """
    scores: dict[str, np.ndarray] = {}
    for _ in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast((pieces, scores))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice, fitted = Lattice(shared.value[0]), shared.value[1]
            uses: dict[str, np.ndarray] = {}
            for batch in large_batches(batches):
                for lang, _, own in _by_language(batch):
                    lattice.rescored(fitted.get(lang, lattice.scores)).score(own, uses.setdefault(lang, np.zeros(len(lattice.names))))
            for lang, counts in uses.items():
                used = np.flatnonzero(counts)
                yield pa.record_batch([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])], ["lang", "piece", "uses"])

        uses = words.select("lang", "word").mapInArrow(run, "lang string, piece long, uses double").groupBy("lang", "piece").agg(
            F.sum("uses").alias("uses")).toPandas()
        for lang, own in uses.groupby("lang"):
            counts = np.full(len(pieces), 0.01)
            counts[own["piece"].to_numpy(np.int64)] += own["uses"].to_numpy()
            scores[lang] = np.log(counts / counts.sum())
    return scores


def _word_scores(words: DataFrame, pieces: dict[bytes, float], scores: dict[str, np.ndarray], unseen: float, elsewhere: float) -> DataFrame:
    """Per language and word its uses in all training documents, and what it adds to the two models' log10 scores.

    ``words`` has its ``share`` among the language's words and ``all_share`` among all.
    """
    shared = words.sparkSession.sparkContext.broadcast((pieces, scores))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, fitted = Lattice(shared.value[0]), shared.value[1]
        for batch in large_batches(batches):
            by_pieces = np.zeros(batch.num_rows)
            for lang, rows, own in _by_language(batch):
                by_pieces[rows] = lattice.rescored(fitted.get(lang, lattice.scores)).score(own)
            share, all_share, uses = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("share", "all_share", "all_uses"))
            with np.errstate(divide="ignore"):
                as_whole = np.log((1 - unseen) * ((1 - elsewhere) * share + elsewhere * all_share))
            model = np.logaddexp(as_whole, by_pieces + np.log(unseen)) / math.log(10)
            yield pa.record_batch([batch.column("lang"), batch.column("word"), pa.array(uses), pa.array(np.log10(uses + 0.1)), pa.array(model)],
                                  ["lang", "word", "uses", "base", "model"])

    return words.mapInArrow(run, "lang string, word string, uses long, base double, model double")


class _Known(dict):
    """Positions of a language's common words; -1 for all others."""

    def __missing__(self, word: bytes) -> int:
        return -1


def _partial_scores(docs: DataFrame, common: pa.Table) -> DataFrame:
    """Per document the sums over its common words, and its ``others`` as they stand."""
    shared = docs.sparkSession.sparkContext.broadcast((common["lang"].to_pylist(), raw_texts(common["word"].combine_chunks()), np.stack(
        [common[c].to_numpy() for c in ("known", "base", "model")])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, words, columns = shared.value
        positions: dict[str, _Known] = {}
        for at, (lang, word) in enumerate(zip(langs, words)):
            positions.setdefault(lang, _Known())[word] = at
        values = np.hstack([columns, np.zeros((3, 1))])  # position -1 adds nothing
        for batch in small_batches(batches, "text"):
            sums, lengths, others = np.zeros((batch.num_rows, 3)), [], []
            for row, (lang, text) in enumerate(zip(batch.column("lang").to_pylist(), raw_texts(batch.column("text")))):
                tokens = text.lower().split()
                at = np.fromiter(map(positions.get(lang, _Known()).__getitem__, tokens), np.int64, len(tokens))
                sums[row] = values[:, at].sum(axis=1)
                lengths.append(len(tokens))
                others.append([tokens[i] for i in np.flatnonzero(at < 0)])
            yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "held_out", "lang")), pa.array(lengths, pa.int64()), *map(pa.array, sums.T.copy()),
                                   pa.array(others, pa.list_(pa.binary())).cast(pa.list_(pa.string()))],
                                  ["doc_id", "held_out", "lang", "n_words", "known", "base", "model", "others"])

    return docs.mapInArrow(run, "doc_id long, held_out boolean, lang string, n_words long, known double, base double, model double, others array<string>")


def document_scores(docs: DataFrame, vocabulary: str | None = None, common_words: int = 200_000, languages: int = 20,
                    elsewhere: float = 0.02) -> DataFrame:
    """Per document its log10 probability under the lattice model, and under a smoothed word model.

    Texts are lower-cased (A-Z) and split at blanks; one end follows the words.
    Both models learn from the documents whose doc_id, as text, has a CRC-32
    that does not end in 0.  The ``languages`` with most documents have scores
    of their own, the others (and null) share theirs; ``elsewhere`` is the weight
    of a word's frequency in all languages.  Null texts count as empty and null
    doc_ids as held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(True))
    own = [r["lang"] for r in docs.filter("lang is not null").groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).collect()]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"),
                        F.when(F.col("lang").isin(own), F.col("lang")).otherwise("").alias("lang"), "text")
    counts = saved(word_counts(texts), "counts")
    ends = texts.filter(~F.col("held_out")).count()
    by_word = counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    uses, distinct, once = by_word.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count_if(F.col("uses") > 0), F.count_if(F.col("uses") == 1)).first()
    total, distinct = uses + ends, distinct + (ends > 0)
    unseen = min(1.0, max(once, 1) / max(total, 1))
    sizes = F.broadcast(counts.groupBy("lang").agg(F.sum("uses").alias("lang_uses")))  # at most languages + 1 rows
    all_uses = F.sum("uses").over(Window.partitionBy("word"))  # one row per language
    # Ends are words of every language, in the proportion in which they end its documents.
    whole = uses / max(total, 1)
    words = counts.join(sizes, "lang").select(
        "lang", "word", all_uses.alias("all_uses"), (F.col("uses") * whole / F.greatest("lang_uses", F.lit(1))).alias("share"),
        (all_uses / max(total, 1)).alias("all_share"))
    pieces = load_pieces(vocabulary)
    fitted = fitted_scores(counts.filter("uses > 0"), pieces)
    scores = saved(_word_scores(words, pieces, fitted, unseen, elsewhere), "scores")

    common = scores.orderBy(F.desc("uses"), "word", "lang").limit(common_words).withColumn("known", (F.col("uses") > 0).cast("double"))
    rows = saved(_partial_scores(texts, common.select("lang", "word", "known", "base", "model").toArrow())
                 .withColumn("row", F.monotonically_increasing_id()), "partial")
    rest = (rows.select("row", "lang", F.explode("others").alias("word")).join(scores, ["word", "lang"]).groupBy("row")
            .agg(F.count_if(F.col("uses") > 0).alias("more_known"), F.sum("base").alias("more_base"), F.sum("model").alias("more_model")))
    n_tokens = F.col("n_words") + 1
    end_model = math.log10((1 - unseen) * ends / total) if ends and unseen < 1 else 0.0
    sums = {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in ("known", "base", "model")}
    return rows.drop("others").join(rest, "row", "left").select(
        "doc_id", "held_out", n_tokens.alias("n_tokens"), (sums["known"] + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (sums["base"] + math.log10(ends + 0.1) - n_tokens * math.log10(total + 0.1 * (distinct + 1))).alias("base_score"),
        (sums["model"] + end_model).alias("score"))
