"""Near-duplicate groups by SimHash fingerprints.

Fingerprints that differ in few bits are found with a covering code.  The 64
bits are cut into three blocks, so that two fingerprints at most 4 bits apart
differ by at most one bit in some block.  The words of the perfect binary Golay
code serve as anchors: every 23-bit value lies within 3 bits of exactly one of
them, its home.  Each fingerprint is copied, per block, to every anchor within
3 + 1 bits, and is compared there with the fingerprints at home.

Only distinct fingerprints are compared.  An anchor with many of them is cut
into parts that are compared pairwise in different tasks, and every task
reports a spanning forest of its links, not the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplestream.llm.components import connected
from samplestream.llm.tables import raw_texts, saved, small_batches

#: First bit and width of each block.
BLOCKS = ((0, 21), (21, 21), (42, 22))
#: Most differing bits for which the blocks above leave one block with at most one difference.
MAX_BITS = 5

_CODE_BITS, _CHECK_BITS = 23, 11
#: Generator polynomial of the Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
_GENERATOR = 0b101011100011


def _remainders(values: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit value on division by the generator polynomial."""
    rest = values.astype(np.int64)
    for bit in range(_CODE_BITS - 1, _CHECK_BITS - 1, -1):
        rest = np.where(rest >> bit & 1, rest ^ (_GENERATOR << bit - _CHECK_BITS), rest)
    return rest


def _nearest_errors() -> np.ndarray:
    """By remainder: the bits in which a value differs from its nearest code word."""
    ones = [1 << i for i in range(_CODE_BITS)]
    errors = [0, *ones, *(a | b for a in ones for b in ones if a < b),
              *(a | b | c for a in ones for b in ones for c in ones if a < b < c)]
    table = np.zeros(1 << _CHECK_BITS, np.int64)
    table[_remainders(np.array(errors))] = errors
    return table


def anchors(fingerprints: np.ndarray, block: int, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each fingerprint and anchor, for every anchor within the covering radius plus one bit; home anchors first."""
    first, width = BLOCKS[block]
    value = (fingerprints >> np.uint64(first)).astype(np.int64) & (1 << width) - 1
    near = np.stack([value, *(value ^ (1 << bit) for bit in range(width))])
    homes = near ^ errors[_remainders(near)]
    new = np.ones(homes.shape, bool)
    order = np.argsort(homes[1:], axis=0, kind="stable") + 1
    sorted_homes = np.take_along_axis(homes, order, axis=0)
    fresh = np.vstack([np.ones((1, homes.shape[1]), bool), sorted_homes[1:] != sorted_homes[:-1]]) & (sorted_homes != homes[0])
    np.put_along_axis(new, order, fresh, axis=0)
    row, column = np.nonzero(new)
    return column, homes[row, column]


def fingerprint(text: bytes, words: int = 4) -> int:
    """SimHash of the text's shingles; 0 for a text without words.

    Letters A-Z are lower-cased.  A shingle is ``words`` successive words joined
    by blanks (all of them, if there are fewer); a bit is set if it is set in
    over half of the shingles' 64-bit hashes, repeats included.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    span = min(words, len(tokens))
    starts, stops = (ends - lengths)[:len(tokens) - span + 1].tolist(), ends[span - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, stops)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            values = np.array([fingerprint(t, words) for t in raw_texts(batch.column("text"))], np.uint64).view(np.int64)
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(values)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _local_links(home: np.ndarray, guests: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between two sets: each fingerprint with the smallest it is connected to."""
    values = np.union1d(home, guests)
    label = np.arange(len(values))
    at_home, at_guests = np.searchsorted(values, home), np.searchsorted(values, guests)
    rows = [at_guests[np.bitwise_count(guests ^ value) <= max_bits] for value in home]
    linked = [(at, row) for at, row in zip(at_home, rows) if len(row) > 1 or len(row) and row[0] != at]
    changed = True
    while changed:
        changed = False
        for at, row in linked:
            least = min(label[at], label[row].min())
            if label[at] != least or (label[row] != least).any():
                label[at] = label[row] = least
                changed = True
    moved = np.nonzero(label != np.arange(len(values)))[0]
    return values[moved], values[label[moved]]


def links(distinct: DataFrame, max_bits: int = 4, part_rows: int = 1000) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``max_bits`` apart, directly or through others.

    ``distinct`` has each ``fingerprint`` once.  ``part_rows`` is the number of
    fingerprints that one comparison takes from each side, roughly.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the blocks cover at most {MAX_BITS} differing bits")
    errors = _nearest_errors()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for block in range(len(BLOCKS)):
                index, anchor = anchors(values, block, errors)
                home = np.arange(len(index)) < len(values)
                yield pa.record_batch([pa.array(anchor << 2 | block), pa.array(values[index].view(np.int64)), pa.array(home)],
                                      ["anchor", "fingerprint", "home"])

    def compare(table: pa.Table) -> pa.Table:
        values = table["fingerprint"].to_numpy().view(np.uint64)
        guest = table["guest"].to_numpy()
        a, b = _local_links(np.sort(values[~guest]), np.sort(values[guest]), max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    placed = saved(distinct.select("fingerprint").mapInArrow(place, "anchor long, fingerprint long, home boolean"), "anchors")
    # At most 3 x 4096 rows: one for each block and code word.
    parts = F.broadcast(placed.groupBy("anchor").agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts")))
    cut = placed.join(parts, "anchor").withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    hosts = cut.filter("home").select("anchor", F.col("part").alias("host_part"), every.alias("guest_part"), "fingerprint",
                                      F.lit(False).alias("guest"))
    guests = cut.select("anchor", every.alias("host_part"), F.col("part").alias("guest_part"), "fingerprint",
                        F.lit(True).alias("guest"))
    return hosts.union(guests).groupBy("anchor", "host_part", "guest_part").applyInArrow(compare, "a long, b long").distinct()


def duplicate_groups(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest doc_id of its group.

    Null and blank texts have fingerprint 0, which links like any other.  Rows
    without a doc_id join a group but never name it.
    """
    prints = saved(fingerprints(docs, words), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    groups = connected(saved(links(distinct, max_bits), "links"))
    members = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    named = saved(members, "members")
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = saved(named.join(names, "component").select(F.col("fingerprint").alias("its"), "component_id"), "groups")
    return prints.join(by_print, prints["fingerprint"] == by_print["its"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents of ``docs`` that name their group; the others are near-duplicates of them.

    Rows without a doc_id are kept.  Of rows that repeat both doc_id and text one is kept.
    """
    groups = duplicate_groups(docs.select("doc_id", "text"), words, max_bits)
    keep = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_keep")).distinct()
    named = docs.filter(docs["doc_id"].isNotNull()).join(keep, docs["doc_id"].cast("long") == keep["_keep"], "left_semi")
    rows = named.select(F.struct(*[named[c] for c in named.columns]).alias("doc"))
    once = rows.select("doc", "doc.doc_id", F.xxhash64("doc.text").alias("text")).dropDuplicates(["doc_id", "text"]).select("doc.*")
    return once.unionByName(docs.filter(docs["doc_id"].isNull()))
