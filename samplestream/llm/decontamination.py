"""Find benchmark passages in documents by winnowed fingerprints.

A window is ``length`` successive words of a benchmark item.  Of the k-word
hashes in each window the smallest is kept as its fingerprint; documents keep
the smallest hash of each of their windows by the same rule, so a shared
window always shares its fingerprint, while most positions are never stored.
Hits on a fingerprint are extended to whole windows by comparing the words.
An item shorter than a window counts as one window and is matched whole.

A bitmap of fixed size tells each task which fingerprints may occur in the
benchmark at all; only those leave the task, and the join drops what the
bitmap let through by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplestream.llm.tables import raw_texts, saved, small_batches
from samplestream.sources.tables import bounded_broadcast

#: Bytes that belong to words (digits, lower-case letters and all non-ASCII) map to themselves,
#: capital letters to small ones, all others to a blank.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
                    for b in range(256))
_BITMAP_BITS = 22
_FACTOR, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def words_of(text: bytes) -> list[bytes]:
    """The text's words in lower case (A-Z only)."""
    return text.translate(_WORD_BYTES).split()


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _gram_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of each run of ``k`` words."""
    total = hashes[:len(hashes) - k + 1].copy()
    for i in range(1, k):
        total *= _FACTOR
        total += hashes[i:len(hashes) - k + 1 + i]
    total ^= total >> np.uint64(31)
    total *= _MIX
    total ^= total >> np.uint64(29)
    return total


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each run of ``window`` hashes, the index of the smallest; the last of equals."""
    count = len(hashes) - window + 1
    best, least = np.zeros(count, np.int64), hashes[:count].copy()
    for i in range(1, window):
        other = hashes[i:count + i]
        new = other <= least
        np.copyto(least, other, where=new)
        best[new] = i
    return best + np.arange(count)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _BITMAP_BITS)).astype(np.int64)


def item_windows(items: DataFrame, length: int = 10, k: int = 5) -> DataFrame:
    """Distinct windows: ``fingerprint``, ``offset`` of its k-gram in the window, ``window`` (words joined by blanks), ``n``, ``item_id``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 1 << 20):
            rows = {}
            for item, text in zip(batch.column("item_id").to_pylist(), raw_texts(batch.column("text"))):
                words = words_of(text)
                n, hashes = min(length, len(words)), _word_hashes(words)
                if not n:
                    continue
                gram = k if n == length else n
                grams = _gram_hashes(hashes, gram)
                for start, at in enumerate(winnow(grams, n - gram + 1).tolist()):
                    rows[item, b" ".join(words[start:start + n])] = int(grams[at].view(np.int64)), at - start, n
            yield pa.record_batch([pa.array([v[0] for v in rows.values()], pa.int64()), pa.array([v[1] for v in rows.values()], pa.int32()),
                                   pa.array([w.decode() for _, w in rows], pa.string()), pa.array([v[2] for v in rows.values()], pa.int32()),
                                   pa.array([i for i, _ in rows], pa.string())], ["fingerprint", "offset", "window", "n", "item_id"])

    return (items.select(F.col("item_id").cast("string").alias("item_id"), "text")
            .mapInArrow(run, "fingerprint long, offset int, window string, n int, item_id string").distinct())


def _candidates(docs: DataFrame, bitmap: np.ndarray, lengths: list[int], length: int, k: int) -> DataFrame:
    """Per document its number of words and the fingerprints that may occur in the benchmark, with the words around them."""
    found = pa.list_(pa.struct([("fingerprint", pa.int64()), ("position", pa.int32()), ("first", pa.int32()), ("words", pa.list_(pa.string()))]))
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(bitmap))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(shared.value).astype(bool)
        for batch in small_batches(batches, "text"):
            counts, hits = [], []
            for text in raw_texts(batch.column("text")):
                words = words_of(text)
                hashes, own = _word_hashes(words), []
                for n in lengths:
                    if n > len(words):
                        continue
                    gram = k if n == length else n
                    grams = _gram_hashes(hashes, gram)
                    maybe = np.flatnonzero(known[_slots(grams)])
                    if len(maybe) and n > gram:
                        maybe = np.intersect1d(maybe, winnow(grams, n - gram + 1))
                    for at in maybe.tolist():
                        first = max(0, at + gram - n)
                        own.append({"fingerprint": int(grams[at].view(np.int64)), "position": at, "first": first,
                                    "words": [w.decode() for w in words[first:at + n]]})
                counts.append(len(words))
                hits.append(own)
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(hits, found)],
                                  ["doc_id", "n_words", "found"])

    schema = "doc_id long, n_words long, found array<struct<fingerprint: long, position: int, first: int, words: array<string>>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def benchmark_hits(docs: DataFrame, items: DataFrame, length: int = 10, k: int = 5) -> DataFrame:
    """Per document: its words, those inside any benchmark window, and the items with such windows.

    Null and blank texts have no words and hit nothing; items without words
    have no window.  Rows that repeat a doc_id are judged one by one.
    """
    windows = saved(item_windows(items, length, k), "windows")
    lengths = sorted(r["n"] for r in windows.select("n").distinct().collect())  # at most `length` values
    slot = F.shiftrightunsigned("fingerprint", 64 - _BITMAP_BITS)
    bitmap = np.zeros(1 << _BITMAP_BITS, bool)
    for row in windows.groupBy(F.shiftright(slot, 10).alias("page")).agg(F.collect_set(slot).alias("slots")).toLocalIterator():
        bitmap[row["slots"]] = True
    rows = saved(_candidates(docs, bitmap, lengths, length, k).withColumn("row", F.monotonically_increasing_id()), "candidates")

    passages = (windows.select("fingerprint", "offset", "n", "window").distinct()
                .groupBy("fingerprint").agg(F.collect_list(F.struct("offset", "n", "window")).alias("windows")))
    found = rows.select("row", F.explode("found").alias("f")).select("row", "f.*")
    extended = found.join(bounded_broadcast(passages), "fingerprint").select("row", F.filter(
        F.transform("windows", lambda w: F.struct((F.col("position") - w["offset"]).alias("start"), w["n"].alias("n"), w["window"].alias("window"))),
        lambda w: (w["start"] >= F.col("first")) & (F.array_join(F.slice("words", F.greatest(w["start"] - F.col("first"), F.lit(0)) + 1, w["n"]), " ")
                                                    == w["window"])).alias("hits"))
    hits = saved(extended.filter(F.size("hits") > 0), "hits")
    # Windows of a document in order of their start; each adds the words that the earlier ones left out.
    ends = F.transform("hits", lambda h: F.struct(h["start"].alias("start"), (h["start"] + h["n"]).alias("end")))
    spans = F.array_sort(F.array_distinct(F.flatten(F.collect_list(ends))))
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))
    covered = F.aggregate("spans", zero, lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"),
        (a["words"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("words")))
    words_hit = hits.groupBy("row").agg(spans.alias("spans")).select(F.col("row").alias("_row"), covered["words"].alias("n_hit"))
    passage_items = windows.select("window", "item_id").distinct()
    items_hit = (hits.select("row", F.explode("hits.window").alias("window")).distinct().join(bounded_broadcast(passage_items), "window")
                 .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    judged = words_hit.join(items_hit.withColumnRenamed("row", "_its"), F.col("_row") == F.col("_its"))
    return rows.join(judged, rows["row"] == judged["_row"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))


def without_benchmark(docs: DataFrame, items: DataFrame, length: int = 10, k: int = 5) -> DataFrame:
    """The documents that repeat no benchmark window.  Rows without a doc_id are judged by their text's hash."""
    marked = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("doc_id"), "text")
    dirty = saved(benchmark_hits(marked, items, length, k).filter("contaminated").select(F.col("doc_id").alias("_dirty")).distinct(), "dirty")
    own = F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(docs["text"]))
    return docs.join(bounded_broadcast(dirty), own == dirty["_dirty"], "left_anti")
