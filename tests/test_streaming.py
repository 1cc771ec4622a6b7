"""Streaming jobs: restarts with new files give the batch result, never losing or repeating rows."""

import datetime as dt
from pathlib import Path

from pyspark.sql import types as T
from slicewise.streaming import BatchLog


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _split(rows, keep):
    return [r for r in rows if keep(r)], [r for r in rows if not keep(r)]


def test_batch_log_ignores_a_replayed_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"))
    schema = T.StructType([T.StructField("x", T.LongType())])
    log.write(spark.range(3).toDF("x"), 0)
    log.write(spark.range(3).toDF("x"), 0)
    log.write(spark.range(2).toDF("x"), 1)
    assert log.committed_batches() == {0, 1}
    assert log.read(schema).count() == 5


def test_batch_log_compaction_keeps_the_sums(spark, tmp_path):
    from pyspark.sql import functions as F

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("n", T.LongType())])
    log = BatchLog(spark, str(tmp_path / "log"))
    for batch in range(5):
        log.write(spark.createDataFrame([(1, batch), (2, 1)], schema), batch)

    def total(df):
        return df.groupBy("k").agg(F.sum("n").cast("bigint").alias("n"))

    assert not log.compact(schema, total, min_batches=6)
    assert log.compact(schema, total, min_batches=3)
    log.write(spark.createDataFrame([(1, 100)], schema), 5)
    log.write(spark.createDataFrame([(1, 100)], schema), 5)
    assert log.read(schema).count() == 3
    assert sorted(tuple(r) for r in total(log.read(schema)).collect()) == [(1, 110), (2, 5)]
