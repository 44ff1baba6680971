"""The operators applied to whole tables with production parameters: functions of (session, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplestream.llm import (centroids, decontamination as leaks, hard_negatives as negatives, languages, lattice,
                              quality, sharding, simhash, token_trie, training_order as order, urls, vectors, weak_labels)
from samplestream.sources.tables import read_table


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with shards of near-equal bytes."""
    return sharding.shard_slots(read_table(spark, folder, "documents"))


def lattice_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under the subword lattice model, beside a smoothed word model."""
    return lattice.document_scores(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document under the likeliest segmentation."""
    return token_trie.token_counts(read_table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return quality.judged(read_table(spark, folder, "documents"))


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Shard files of token sequences in shuffled order, one row per sequence."""
    return order.materialised(read_table(spark, folder, "documents"))


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judged(read_table(spark, folder, "pages"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.duplicate_groups(read_table(spark, folder, "documents"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document from a scorer trained on weak labels."""
    return weak_labels.scored(read_table(spark, folder, "documents"))


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat passages of the benchmark."""
    return leaks.benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector, after every seventh label has moved on by one."""
    rows = vectors.whole_vectors(read_table(spark, folder, "embeddings"))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the labels of four fifths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    found = languages.predicted(read_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", (~F.col("learnt")).alias("held_out"), "lang_pred", "score", "languages", "shares")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector with 64 finite components, after five rounds over 40 centroids."""
    return centroids.clustered(vectors.whole_vectors(read_table(spark, folder, "embeddings")).filter(F.size("vector") == 64))
