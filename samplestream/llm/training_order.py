"""Write token sequences as fixed-stride shard files in a shuffled order that is known in advance.

Documents are encoded and cut into sequences of one length.  A keyed Feistel
permutation, repeated until it lands inside the range, maps each sequence's
index to its slot in the training order.  Shard s holds the slots from
s x records to (s + 1) x records, one record after another, so a reader finds
any slot by multiplication and can resume anywhere.

The texts are encoded twice, first for the counts that the indices need, so
that tokens are moved only once, to their shard.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from samplestream.llm.tables import raw_texts, saved, small_batches
from samplestream.session import new_run_dir

#: How the vocabulary splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Ends every document and fills its last sequence.
END = 50256
_ROUNDS = 4
_LEAST_TASKS, _SHARDS_AT_ONCE = 1000, 32
_RUN = re.compile(r" (?:\s|\Z)")


def rank_file(path: str | None = None) -> str:
    """``path``, or the byte-level rank file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class Encoder(dict):
    """Encodes texts to 16-bit token ids; remembers those of words that follow a blank."""

    def __init__(self, ranks: bytes, held_words: int = 400_000):
        super().__init__()
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        self.held_words = held_words

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self._ids(" " + word)
        return ids

    def _ids(self, text: str) -> bytes:
        return array("H", self.encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """A single blank before a word belongs to the word, so words can be encoded one by one.

        Runs of white space are tokens of their own; texts in which a blank
        starts a run or ends the text are encoded whole.
        """
        if len(self) > self.held_words:
            self.clear()
        if _RUN.search(text):
            return self._ids(text)
        first, *words = text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, words))


@lru_cache(1)
def worker_encoder(ranks: bytes) -> Encoder:
    """One encoder per Python worker, whose remembered words serve all its tasks."""
    return Encoder(ranks)


def permuted(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """Slot of each index: a permutation of 0 to ``count`` - 1 that ``key`` selects."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    slots, outside = index.astype(np.uint64), np.arange(len(index))
    while len(outside):
        left, right = slots[outside] >> half, slots[outside] & low
        for number in range(_ROUNDS):
            mixed = (right + np.uint64((key * _ROUNDS + number) * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed >> np.uint64(32) & low)
        slots[outside] = left << half | right
        outside = outside[slots[outside] >= count]
    return slots.astype(np.int64)


def write_shards(docs: DataFrame, folder: str, length: int = 512, records: int = 1 << 15, key: int = 1, ranks: str | None = None) -> DataFrame:
    """Write the shards below ``folder`` and return one row per sequence: where it is and what it holds.

    Shard s is the file in ``shard=s``.  A record is ``length`` token ids of two
    bytes and a line feed.  Documents keep their end token; null and empty
    texts are that token alone.  ``docs`` must deal the same rows to the same
    partitions when read again, as tables of files do.
    """
    session = docs.sparkSession
    with open(rank_file(ranks), "rb") as file:
        shared = session.sparkContext.broadcast(file.read())
    end, width = np.array([END], "<u2").tobytes(), 2 * length

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
        encoder = worker_encoder(shared.value)
        for batch in small_batches(batches, "text"):
            yield batch, [encoder.encode(text.decode()) + end for text in raw_texts(batch.column("text"))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, partition = 0, TaskContext.get().partitionId()
        for batch, texts in encoded(batches):
            tokens = np.fromiter(map(len, texts), np.int64, len(texts)) // 2
            after = first + np.cumsum(-(-tokens // length))
            yield pa.record_batch([batch.column("doc_id"), pa.array(tokens), pa.array(np.concatenate([[first], after[:-1]])[:len(texts)], pa.int64()),
                                   pa.array(after), pa.array([partition] * len(texts), pa.int32())], ["doc_id", "tokens", "first", "after", "partition"])
            first = int(after[-1]) if len(after) else first

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = saved(texts.mapInArrow(count, "doc_id long, tokens long, first long, after long, partition int"), "counts")
    sizes = {r["partition"]: r["n"] for r in counted.groupBy("partition").agg(F.max("after").alias("n")).orderBy("partition").collect()}
    starts = dict(zip(sizes, np.cumsum([0, *sizes.values()]).tolist()))
    total = sum(sizes.values())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = starts.get(TaskContext.get().partitionId(), 0)
        for _, texts in encoded(batches):
            sequences = [text[at:at + width] for text in texts for at in range(0, len(text), width)]
            slots = permuted(np.arange(index, index + len(sequences)), total, key)
            index += len(sequences)
            yield pa.record_batch([pa.array(slots), pa.array(sequences, pa.binary())], ["slot", "tokens"])

    @F.arrow_udf(T.LongType())
    def slot(index: pa.Array) -> pa.Array:
        return pa.array(permuted(index.to_numpy(zero_copy_only=False), total, key))

    shard, shards = F.floor(F.col("slot") / records).cast("int"), max(1, -(-total // records))
    tasks = min(shards, max(_LEAST_TASKS, -(-shards // _SHARDS_AT_ONCE)))  # each writes a range of shards, one after another
    padded = F.rpad("tokens", width, F.lit(end)).cast("string")
    (texts.mapInArrow(cut, "slot long, tokens binary").withColumn("shard", shard)
     .repartitionById(tasks, F.floor(F.col("shard") * tasks / shards).cast("int")).sortWithinPartitions("shard", "slot")
     .select("shard", padded.alias("record")).write.partitionBy("shard").text(folder))

    begins = session.createDataFrame(list(starts.items()), "partition int, begins long")
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("after") - F.col("first") - 1))
    return (counted.join(begins, "partition").select("doc_id", "tokens", (F.col("begins") + F.col("first")).alias("start"), parts.alias("part"))
            .select(slot(F.col("start") + F.col("part")).alias("slot"), "doc_id", "part",
                    F.least(F.lit(length), F.col("tokens") - F.col("part") * length).alias("n_tokens"))
            .select(shard.alias("shard"), (F.col("slot") % records).alias("record"), "slot", "doc_id", "part", "n_tokens"))


def materialised(docs: DataFrame) -> DataFrame:
    """`write_shards` into a new folder of the shared work folder."""
    return write_shards(docs, f"{new_run_dir(docs.sparkSession, 'llm')}/shards")
