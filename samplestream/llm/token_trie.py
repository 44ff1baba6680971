"""Count tokens under the likeliest segmentation into a vocabulary's pieces.

A task's distinct words are inserted in a trie and walked in order.  Each node
gets the best score of any segmentation of its prefix, once for all words that
share the prefix; the number of tokens is stored where a word ends.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplestream.llm.pieces import load_pieces
from samplestream.llm.tables import raw_texts, small_batches


def terminal_counts(words: Iterable[bytes], pieces: dict[bytes, float]) -> dict[bytes, int]:
    """Number of pieces in the likeliest segmentation of each word; of equals, that with the longest last piece.

    In sorted order a word shares its longest known prefix with the word before
    it, so one path from the root is all of the trie that is held at a time.
    """
    longest = max(map(len, pieces))
    path, scores, tokens = b" ", [0.0, pieces[b" "]], [0, 1]
    counts = {}
    for word in sorted(words):
        spelled = b" " + word
        shared, most = 1, min(len(path), len(spelled))
        while shared < most and path[shared] == spelled[shared]:
            shared += 1
        del scores[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(spelled) + 1):
            best, used = float("-inf"), 0
            for start in range(max(0, end - longest), end):
                score = pieces.get(spelled[start:end])
                if score is not None and scores[start] + score > best:
                    best, used = scores[start] + score, tokens[start] + 1
            scores.append(best)
            tokens.append(used)
        path = spelled
        counts[word] = tokens[-1]
    return counts


def token_counts(docs: DataFrame, vocabulary: str | None = None, held_words: int = 500_000) -> DataFrame:
    """Per document its words and tokens.  Null and blank texts have none.

    Words are what lies between blanks.  A task remembers the counts of about
    ``held_words`` words and starts anew beyond that.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in small_batches(batches, "text"):
            texts = [text.split() for text in raw_texts(batch.column("text"))]
            if len(known) > held_words:
                known = {}
            known |= terminal_counts(set().union(*texts).difference(known), shared.value)
            yield pa.record_batch([batch.column("doc_id"), pa.array(map(len, texts), pa.int64()),
                                   pa.array([sum(map(known.__getitem__, words)) for words in texts], pa.int64())], ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")
