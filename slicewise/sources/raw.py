"""Declared schemas of the raw feeds and their readers.

Every feed is read with its declared schema, never inferred, so a file with a drifted type fails
at the scan instead of silently changing a job's result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of each raw feed, column names and types as the feeds deliver them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "customer_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("pizza_id", T.LongType()),
        T.StructField("exclusions", T.StringType()),
        T.StructField("extras", T.StringType()),
        T.StructField("order_time", T.TimestampNTZType()),
    ]),
    "runner_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("runner_id", T.LongType()),
        T.StructField("pickup_time", T.StringType()),
        T.StructField("distance", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("cancellation", T.StringType()),
    ]),
    "runners": T.StructType([
        T.StructField("runner_id", T.LongType()),
        T.StructField("registration_date", T.DateType()),
    ]),
    "pizza_names": T.StructType([
        T.StructField("pizza_id", T.LongType()),
        T.StructField("pizza_name", T.StringType()),
    ]),
    "pizza_recipes": T.StructType([
        T.StructField("pizza_id", T.LongType()),
        T.StructField("toppings", T.StringType()),
    ]),
    "pizza_toppings": T.StructType([
        T.StructField("topping_id", T.LongType()),
        T.StructField("topping_name", T.StringType()),
    ]),
    "customerratings": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("rating", T.IntegerType()),
    ]),
    "stored_ratings": T.StructType([
        T.StructField("rating_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("rating", T.IntegerType()),
    ]),
    "line_receipts": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
    "trip_receipts": T.StructType([
        T.StructField("receipt_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
    "erasure_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]),
}

# Feeds kept as stored tables. Receipts only describe how other feeds arrived, and requests for
# erasure name people.
RAW_TABLES = tuple(name for name in RAW_SCHEMAS
                   if name not in ("line_receipts", "trip_receipts", "erasure_requests"))


def raw_path(data_dir: str, name: str) -> str:
    """Location of the first file of a raw feed inside a folder of feeds."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def feed_files(data_dir: str, name: str) -> str:
    """Pattern of all files of a raw feed: the first, and later ones that add to its name
    (``<feed>-0002.parquet``). Batch jobs and streams read the same files."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw feed with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(feed_files(data_dir, name))


def feed_parts(spark: SparkSession, data_dir: str, name: str) -> dict[str, str]:
    """The files (or folders of files) of a feed, and a name for the present content of each, from
    the names, sizes and times of its files."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(feed_files(data_dir, name))
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = {}
    for status in fs.globStatus(pattern) or []:
        found = []
        files = fs.listFiles(status.getPath(), True)
        while files.hasNext():
            file = files.next()
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
        parts[status.getPath().toString()] = hashlib.sha1(repr(sorted(found)).encode()).hexdigest()
    return parts


def feed_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """A name for the present content of one or more feeds."""
    parts = [sorted(feed_parts(spark, data_dir, name).items()) for name in names]
    return hashlib.sha1(repr(parts).encode()).hexdigest()


class RawFeeds:
    """The raw feeds of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.data_dir, name)
        raise AttributeError(name)
