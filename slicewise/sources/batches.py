"""A table that grows by whole batches, each in a partition of its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchedTable:
    """A Parquet table partitioned by ``batch``. Adding a batch writes its rows alone.

    Spark moves a partition into place when all of its files are written, so a job that stops part
    way adds nothing, and its next attempt starts the batch afresh.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        place = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return place.getFileSystem(conf).exists(place)

    def exists(self) -> bool:
        return self._exists(self.root)

    def has(self, batch: str) -> bool:
        """Whether the batch has been added and had rows."""
        return self._exists(f"{self.root}/batch={batch}")

    def add(self, batch: str | Column, rows: DataFrame) -> None:
        """Write the rows of a batch, in place of what an earlier attempt wrote for it. A column
        deals the rows to several batches."""
        name = F.lit(batch) if isinstance(batch, str) else batch
        rows.withColumn("batch", name).write.partitionBy("batch").mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").parquet(self.root)

    def scan(self) -> DataFrame:
        """All rows with the name of their ``batch``."""
        return self.spark.read.schema(f"{self.schema}, batch string").parquet(self.root)

    def read(self, without: str | None = None) -> DataFrame:
        """All rows, or all but those of one batch."""
        return (self.scan().where(F.col("batch") != without) if without else self.scan()).drop("batch")
