"""Hours with far more or fewer orders than usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _median(values: Column) -> Column:
    """The median of an array that is not empty; of an even number, the mean of the middle two."""
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int"))
            + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def unusual_hours(lines: DataFrame, weeks: int = 12, times: float = 6) -> DataFrame:
    """Each hour's orders beside the median of the same hour in the ``weeks`` weeks before.

    An hour is unusual if it differs from that by more than ``times`` the usual spread (the median
    distance from the median, at least 1). Hours without orders count as 0. The first ``weeks``
    weeks have no row, and later orders change none.
    """
    placed = lines.where("order_time is not null") \
        .select(F.date_trunc("hour", "order_time").cast("timestamp_ntz").alias("hour"), "order_id").distinct()
    counts = placed.groupBy("hour").agg(F.count("order_id").alias("orders"))
    hours = counts.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).where("a is not null") \
        .select(F.explode(F.expr("sequence(a, b, interval 1 hour)")).alias("hour"))
    same_hour = Window.partitionBy(F.weekday("hour"), F.hour("hour")).orderBy("hour").rowsBetween(-weeks, -1)
    known = hours.join(counts, "hour", "left").select("hour", F.coalesce("orders", F.lit(0)).alias("orders")) \
        .withColumn("earlier", F.collect_list("orders").over(same_hour)).where(F.size("earlier") == weeks) \
        .withColumn("usual", _median(F.col("earlier")))
    spread = _median(F.transform("earlier", lambda orders: F.abs(orders - F.col("usual"))))
    return known.withColumn("spread", spread).select(
        "hour", "orders", "usual", "spread",
        (F.abs(F.col("orders") - F.col("usual")) > times * F.greatest("spread", F.lit(1.0))).alias("unusual"))
