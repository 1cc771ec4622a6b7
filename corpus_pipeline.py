"""Prepares a text corpus: from raw documents to the pieces a language model is trained on.

``python corpus_pipeline.py DATA_DIR OUT_DIR`` runs it. Each stage gets what the one before it
kept. Rows that share a ``doc_id`` are one document and go or stay together.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from slicewise.llm import queries
from slicewise.llm.decontamination import find_passages
from slicewise.llm.ngram_join import near_duplicate_groups
from slicewise.llm.passage_classifier import score_quality, train_quality_model
from slicewise.llm.quality_rules import judge_quality
from slicewise.session import build_session, work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the learned quality score rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scores = score_quality(docs, train_quality_model(docs, labels))
    return _without(docs, scores.where(scores.score < queries.MIN_QUALITY))


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break the quality rules."""
    return _without(docs, judge_quality(docs).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    return _without(docs, near_duplicate_groups(docs).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(docs, find_passages(docs, benchmark))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of each document that is left, with the text decoded from them."""
    return queries.encode_and_decode(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_rule_breakers),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected ids. These are written first: Spark then knows how many they
    are, and moves whole texts only if they are too many to be sent to every task."""
    spark = docs.sparkSession
    folder = f"{work_dir(spark)}/rejected-{uuid.uuid4().hex}"
    rejected.select("doc_id").distinct().write.parquet(folder)
    return docs.join(spark.read.parquet(folder), "doc_id", "left_anti").select(*docs.columns)


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing what each keeps to the work folder."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
