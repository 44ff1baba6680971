"""Allow or block pages by their URL: rules first, then boosted trees on lexical features.

URLs that a rule covers are the labelled examples.  The trees see only the
shape of a URL (length, depth, digits, entropy, parameters) and of its host
(number of labels, length of the suffix).  How often a suffix is blocked is no
feature: the rules name suffixes, so the trees would only extend each rule to
the rest of its domain.  For the same reason the trees' odds count only as far
as they hold on hosts that the trees have not seen.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplestream.llm.tables import saved

#: Host and path prefix with the verdict for the host, its subdomains and all paths below the prefix.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
_FEATURES = ["length", "depth", "digits", "entropy", "parameters", "labels", "suffix_length"]
_PARTS = 4


def _host(url: Column) -> Column:
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def _path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that covers the URL, with its verdict; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, below = rule.partition("/")
        covers = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + below)
        found = F.when(covers, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    def share(c: Column) -> Column:
        return (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / F.length(text)

    characters = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")
    return F.coalesce(F.aggregate(characters, F.lit(0.0), lambda bits, c: bits - share(c) * F.log2(share(c))), F.lit(0.0))


def url_features(pages: DataFrame) -> DataFrame:
    """``page_id``, host, path, matching rule and lexical features of every URL."""
    url = F.coalesce(F.col("url"), F.lit(""))
    parts = pages.select("page_id", url.alias("url"), _host(F.col("url")).alias("host"), _path(F.col("url")).alias("path"))
    return parts.select(
        "page_id", "host", "path", matching_rule(F.col("host"), F.col("path")).alias("matched"),
        F.length("url").cast("double").alias("length"), F.regexp_count("path", F.lit("/")).cast("double").alias("depth"),
        (F.length(F.regexp_replace("url", "[^0-9]", "")) / F.greatest(F.length("url"), F.lit(1))).alias("digits"),
        _entropy(F.col("url")).alias("entropy"),
        F.regexp_count("url", F.lit("[?&][^=&#]+=")).cast("double").alias("parameters"),
        F.size(F.split("host", "[.]")).cast("double").alias("labels"),
        F.length(F.substring_index("host", ".", -2)).cast("double").alias("suffix_length"))


def drawn_examples(urls: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` labelled URLs, at most half of them of each verdict, weighted to keep the verdicts' true shares.

    A rare verdict is thus never missed, and pages that share one URL are drawn one by one.
    """
    labelled = urls.filter("matched is not null").withColumn("label", (F.col("matched.verdict") == "block").cast("double"))
    rate = F.lit(1.0)
    for label, count in labelled.groupBy("label").count().collect():
        rate = F.when(F.col("label") == label, min(1.0, rows / 2 / count)).otherwise(rate)
    draw = F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(1 << 40)) / (1 << 40)
    return labelled.filter(draw < rate).select("features", "label", (1 / rate).alias("weight"),
                                               F.pmod(F.xxhash64("host"), F.lit(_PARTS)).alias("part"))


def _margin(judged: DataFrame) -> DataFrame:
    """Add ``margin``, the trees' log-odds of a block, as a vector of one number."""
    return VectorAssembler(inputCols=["_odds"], outputCol="margin").transform(
        judged.withColumn("_odds", 2 * vector_to_array("rawPrediction")[1])).drop("_odds", "rawPrediction", "probability", "prediction")


def calibration(examples: DataFrame, trees: GBTClassifier) -> tuple[float, float, float]:
    """Intercept and slope that turn the trees' log-odds into true ones on unseen hosts, and the examples' own log-odds.

    Trees fitted without a quarter of the hosts judge that quarter.  The less
    they can tell there, the nearer the slope is to 0, and all URLs then get
    the plain share of blocked examples.
    """
    parts = examples.groupBy("part").agg(F.sum("weight").alias("rows"), F.sum(F.col("weight") * F.col("label")).alias("blocked")).collect()
    total, blocked = (sum(p[c] for p in parts) for c in ("rows", "blocked"))
    plain = math.log(blocked / (total - blocked))
    unseen = [_margin(trees.fit(examples.filter(F.col("part") != own["part"])).transform(examples.filter(F.col("part") == own["part"])))
              for own in parts if 0 < blocked - own["blocked"] < total - own["rows"]]
    if unseen:
        rows = saved(reduce(DataFrame.unionByName, unseen).select("margin", "label", "weight"), "unseen")
        if rows.select("label").distinct().count() == 2:
            line = LogisticRegression(featuresCol="margin", weightCol="weight", lowerBoundsOnCoefficients=DenseMatrix(1, 1, [0.0])).fit(rows)
            return line.intercept, line.coefficients[0], plain
    return plain, 0.0, plain


def judged(pages: DataFrame, train_rows: int = 20_000, trees: int = 20, depth: int = 4, clearly: float = 3.0) -> DataFrame:
    """Per page its host, path, rule and verdict, with the trees' probability that it should be blocked.

    The trees are fitted on about ``train_rows`` labelled URLs, chosen by hash,
    and their odds corrected by how they judge hosts that they have not seen.
    A URL without a rule is blocked if it is likelier to deserve it than not, at
    odds over ``clearly`` times those of the labelled examples.  URLs that are
    null or without ``://`` have an empty host and path; they are judged like
    any other, and repeated rows alike.  Without examples of both verdicts there
    is no probability, and URLs without a rule are allowed.
    """
    urls = saved(VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(url_features(pages)).drop(*_FEATURES), "features")
    examples = saved(drawn_examples(urls, train_rows), "examples")
    probability, blocked = F.lit(None).cast("double"), F.lit(False)
    if examples.select("label").distinct().count() == 2:
        learner = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7, weightCol="weight")
        intercept, slope, plain = calibration(examples, learner)
        urls = _margin(learner.fit(examples).transform(urls))
        odds = intercept + slope * vector_to_array("margin")[0]
        probability, blocked = 1 / (1 + F.exp(-odds)), odds > max(0.0, plain + math.log(clearly))
    return urls.select("page_id", "host", "path", F.col("matched.rule").alias("rule"),
                       F.coalesce("matched.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
                       probability.alias("block_probability"))
