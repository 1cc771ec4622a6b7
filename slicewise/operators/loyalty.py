"""How customers come back: time until the next order, and reach over ranges of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.time import microsecond_index

#: Size of a day's sketch of customers: 2^13 bytes, for a standard error of about 1.2 %.
SKETCH_BITS = 13


def reorder_time_curve(lines: DataFrame) -> DataFrame:
    """Share of customers still waiting to order again, by whole days since their last order.

    Every order starts a wait that ends with the same customer's next order. Waits after the last
    order are open: they count as at risk up to the end of the data, so customers who may still
    return are neither lost nor returned. Next orders are looked up within a customer's month and
    then from month to month, so that a customer of very many orders fills several tasks.
    """
    orders = lines.groupBy("customer_id", "order_id").agg(F.min("order_time").alias("placed")) \
        .select("customer_id", microsecond_index(F.col("placed")).alias("placed"),
                F.trunc("placed", "month").alias("month"))
    in_month = Window.partitionBy("customer_id", "month").orderBy("placed")
    within = orders.select("placed", F.lead("placed").over(in_month).alias("next")).where("next is not null")
    months = orders.groupBy("customer_id", "month").agg(F.min("placed").alias("first"),
                                                        F.max("placed").alias("placed"))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    between = months.select("placed", F.lead("first").over(by_month).alias("next"))
    # Open waits have no next order; they are observed up to the latest order of all.
    latest = orders.agg(F.max("placed").alias("latest"))
    waits = within.union(between).join(F.broadcast(latest)).select(
        F.expr("(coalesce(next, latest) - placed) div 86400000000").alias("day"),
        F.col("next").isNotNull().cast("long").alias("ended"))
    lengths = waits.groupBy("day").agg(F.count("*").alias("waits"), F.sum("ended").alias("returned"))
    # One row per length from here on, which the calendar bounds.
    longer = Window.orderBy(F.desc("day"))
    shorter = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return lengths.withColumn("at_risk", F.sum("waits").over(longer)).where("returned > 0").select(
        "day", "at_risk", "returned",
        F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter).alias("still_waiting"))


def daily_sketches(lines: DataFrame) -> DataFrame:
    """A sketch of the distinct customers of each day, which can be merged with others."""
    return lines.where("order_time is not null").groupBy(F.to_date("order_time").alias("day")) \
        .agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("sketch"))


def customer_reach(sketches: DataFrame, days: int) -> DataFrame:
    """Distinct customers, about, in the ``days`` days up to each date, from daily sketches alone.
    A date may have several sketches or none."""
    daily = sketches.groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))
    calendar = daily.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null") \
        .select(F.explode(F.sequence("a", "b")).alias("day"))
    # One row per date: the calendar bounds this window.
    recent = Window.orderBy("day").rowsBetween(1 - days, Window.currentRow)
    return calendar.join(daily, "day", "left").select(
        "day", F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch").over(recent)), F.lit(0))
        .cast("long").alias("customers"))
