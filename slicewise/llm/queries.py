"""The text operators applied to whole tables of a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.llm import (
    decontamination,
    html_text,
    licenses,
    ngram_join,
    passage_classifier,
    quality_rules,
    token_files,
    unigram,
    url_filter,
    warc,
    whitening,
)
from slicewise.session import work_dir

#: Verdicts on hosts and paths of the web pages; the trees judge all others.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Score from which a document counts as good.
MIN_QUALITY = 0.3
#: Id that ends each document in the token files.
END_OF_TEXT = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page may be used, judged by its URL alone."""
    return url_filter.filter_urls(_table(spark, data_dir, "pages"), URL_RULES)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their four-word shingles."""
    return ngram_join.near_duplicate_groups(_table(spark, data_dir, "documents"),
                                            shingle_words=4, percent=85)


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts of the quality rules for each document."""
    work_dir(spark)
    return quality_rules.judge_quality(_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in each document."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with its place and the edits."""
    return decontamination.find_passages(_table(spark, data_dir, "documents"),
                                         _table(spark, data_dir, "benchmark"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into token files, reads these back, and lists where each document
    starts, how many tokens it has and the checksum of their ids."""
    folder = _new_folder(spark, "tokens")
    token_files.write_token_files(_table(spark, data_dir, "documents"), folder,
                                  _tokenizer("byte_bpe_50k.json"), END_OF_TEXT)
    return token_files.read_token_files(spark, folder, with_tokens=False) \
        .withColumnRenamed("id", "doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document as learned from labels. A fifth of the documents, by the checksum
    of the id, is held out: their labels are never learned from and can test the scores."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = passage_classifier.train_quality_model(
        docs, _table(spark, data_dir, "labels").where(~held_out))
    return passage_classifier.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of each document and the text decoded from them."""
    return encode_and_decode(_table(spark, data_dir, "documents"))


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``pieces`` and the ``text`` decoded from them, per document."""
    return unigram.encode_and_decode(docs, _tokenizer("piece_bpe_32k.model")).select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract_text(_table(spark, data_dir, "pages"))


def archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all web pages, reads the archives back, and lists their records."""
    folder = _new_folder(spark, "archives")
    work_dir(spark)
    warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, f"{folder}/archives", with_payload=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main components of each embedding, scaled to variance 1."""
    return whitening.whiten_embeddings(_table(spark, data_dir, "embeddings")).withColumn(
        "deviation", F.expr("try_cast(deviation as long)"))
