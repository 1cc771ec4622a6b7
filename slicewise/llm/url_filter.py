"""URL filtering by rules and, where none fits, by boosted trees on the form of the URL."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.session import work_dir

FEATURES = ("n_chars", "host_chars", "n_labels", "depth", "digit_share", "dash_share", "entropy",
            "n_parameters", "suffix_blocked", "suffix_seen")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path, both without query and fragment.
    Both are empty for NULL and for texts without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.char_length(url)))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The struct ``rule``, ``verdict`` of the longest rule that fits, or NULL.

    A rule is a verdict (``allow`` or ``block``) and a host with a path. It fits the host and its
    subdomains where the URL's path starts with the rule's. Of equal rules ``block`` wins. Every
    rule is tried on every URL, so this suits hundreds of rules, not millions.
    """
    tests = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[0] != "block")):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) \
            & path.startswith(slash + rule_path)
        tests.append(F.when(fits, F.struct(F.lit(rule).alias("rule"),
                                           F.lit(verdict).alias("verdict"))))
    empty = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(*tests, empty)


def _described(urls: DataFrame) -> DataFrame:
    """Adds the features that one URL shows by itself, and ``suffix``, the end of its host."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.char_length(url), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(url, F.lit(pattern)) / size

    letters = F.filter(F.split(url, ""), lambda c: c != "")
    entropy = F.aggregate(
        F.array_distinct("letters"), F.lit(0.0),
        lambda total, c: total - (F.size("letters") - F.size(F.array_remove("letters", c))) / size
        * F.log2((F.size("letters") - F.size(F.array_remove("letters", c))) / size))
    labels = F.split("host", "\\.")
    return urls.withColumn("letters", letters).withColumns({
        "n_chars": F.char_length(url).cast("double"),
        "host_chars": F.char_length("host").cast("double"),
        "n_labels": F.size(labels).cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "digit_share": share("[0-9]"), "dash_share": share("[-_]"), "entropy": entropy,
        "n_parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        "suffix": F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(2)), 2), "."),
    }).drop("letters")


def _with_suffixes(described: DataFrame, suffixes: DataFrame) -> DataFrame:
    return described.join(suffixes, "suffix", "left").fillna(
        {"suffix_blocked": 0.5, "suffix_seen": 0.0})


def train_url_model(labelled: DataFrame, max_urls: int = 5_000
                    ) -> tuple[PipelineModel | None, DataFrame]:
    """Gradient-boosted trees from labelled URLs (``url``, ``host``, ``path``, ``blocked`` 0 or 1).

    Returns the model and the table of the host suffixes of all labelled URLs with their smoothed
    share of blocked ones; it is stored, so that Spark knows its size when it chooses how to join
    it. The trees are fitted on at most ``max_urls`` URLs, chosen by the hash of the URL. The model
    is None where these do not show both labels.
    """
    spark = labelled.sparkSession
    folder = f"{work_dir(spark)}/suffixes-{uuid.uuid4().hex}"
    _described(labelled).groupBy("suffix").agg(
        ((F.sum("blocked") + 1) / (F.count("*") + 2)).alias("suffix_blocked"),
        F.log1p(F.count("*")).alias("suffix_seen")).write.parquet(folder)
    suffixes = spark.read.parquet(folder)
    sample = _described(labelled.orderBy(F.xxhash64("url"), "url", "blocked").limit(max_urls)) \
        .coalesce(1).checkpoint()
    if sample.select("blocked").distinct().count() < 2:
        return None, suffixes
    trees = GBTClassifier(labelCol="blocked", maxIter=12, maxDepth=4, stepSize=0.2, seed=7)
    stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"), trees]
    return Pipeline(stages=stages).fit(_with_suffixes(sample, suffixes).coalesce(1)), suffixes


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """Judge every URL; one row per input row.

    Columns: the id, ``host``, ``path``, ``rule`` (the longest rule that fits, or NULL),
    ``verdict`` (``allow`` or ``block``) and ``score``, the trees' probability of ``block``.
    URLs that a rule fits are the labelled ones the trees learn from; the trees decide about all
    others. If the labelled URLs are all of one kind, or there are none, the others are allowed.
    """
    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        host.alias("host"), path.alias("path")) \
        .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    labelled = urls.where("found is not null").select(
        "url", "host", "path", (F.col("found.verdict") == "block").cast("double").alias("blocked"))
    model, suffixes = train_url_model(labelled)
    if model is None:
        scored = urls.withColumn("score", F.lit(0.0))
    else:
        scored = model.transform(_with_suffixes(_described(urls), suffixes)) \
            .withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select(
        F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("score") > 0.5, "block").otherwise("allow"))
        .alias("verdict"), "score")
