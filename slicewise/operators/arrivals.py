"""How the line feed arrives: late orders, and daily volumes that grow with each load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.time import microsecond_index
from slicewise.operators.facts import dealt_by_order


def late_order_arrivals(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Orders whose lines were received after those of an order placed later.

    The earliest receipt among later orders is found in two steps: within the order's own hour,
    and over the summaries of later hours, whose number is bounded by the calendar.
    """
    orders = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time")) \
        .join(receipts.groupBy("order_id").agg(F.min("received_at").alias("received_at")),
              "order_id") \
        .where("order_time is not null and received_at is not null") \
        .withColumn("placed", microsecond_index(F.col("order_time"))) \
        .withColumn("hour", F.floor(F.col("placed") / 3_600_000_000))

    later_hours = Window.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = orders.groupBy("hour").agg(F.min("received_at").alias("first_received")) \
        .select("hour", F.min("first_received").over(later_hours).alias("later_hours"))
    later_in_hour = Window.partitionBy("hour").orderBy(F.desc("placed")) \
        .rangeBetween(Window.unboundedPreceding, -1)
    overtaken_by = F.least(F.min("received_at").over(later_in_hour), F.col("later_hours"))
    received = microsecond_index(F.col("received_at"))
    return orders.join(hours, "hour").withColumn("overtaken_by", overtaken_by) \
        .where("received_at > overtaken_by").select(
            "order_id", "order_time", "received_at",
            F.floor((received - F.col("placed")) / 1_000_000).alias("delay_s"),
            F.floor((received - microsecond_index(F.col("overtaken_by"))) / 1_000_000)
            .alias("behind_s"))


def order_volumes(lines: DataFrame, receipts: DataFrame, since: str | dt.datetime) -> DataFrame:
    """Per day and order, the ``older`` and the ``new`` pizzas: those of orders received at or after
    ``since``. Where no receipt tells, the time of ordering decides, line by line.
    """
    since = F.lit(dt.datetime.fromisoformat(since) if isinstance(since, str) else since) \
        .cast("timestamp_ntz")
    placed, receipts = dealt_by_order(
        lines.where("order_time is not null").select(
            "order_id", F.to_date("order_time").alias("day"),
            (F.col("order_time") >= since).alias("placed_new")), receipts)
    received = receipts.groupBy("order_id").agg(
        (F.min("received_at") >= since).alias("received_new"))
    pizzas = placed.groupBy("day", "order_id").agg(
        F.count("*").alias("pizzas"), F.count_if("placed_new").alias("placed_new"))
    new = F.when(F.col("received_new"), F.col("pizzas")).when(~F.col("received_new"), F.lit(0)) \
        .otherwise(F.col("placed_new"))
    return pizzas.join(received, "order_id", "left") \
        .select("day", "order_id", (F.col("pizzas") - new).alias("older"), new.alias("new"))


def daily_volume(volumes: DataFrame) -> DataFrame:
    """Pizzas and distinct orders per day over the older lines."""
    return volumes.where("older > 0").groupBy("day").agg(
        F.sum("older").alias("pizzas"), F.count("order_id").alias("orders"))


def volume_changes(volumes: DataFrame, stored: DataFrame) -> DataFrame:
    """Each day with new lines: its stored figures, and the same with the new lines added.

    An order that has older lines on that day is already among the stored orders.
    """
    added = volumes.where("new > 0").groupBy("day").agg(
        F.sum("new").alias("new_pizzas"),
        F.count_if(F.expr("order_id is not null and older = 0")).alias("new_orders"))
    before = {c: F.coalesce(c, F.lit(0)) for c in ("pizzas", "orders")}
    return added.join(stored, "day", "left").select(
        "day", before["pizzas"].alias("pizzas_before"),
        (before["pizzas"] + F.col("new_pizzas")).alias("pizzas_after"),
        before["orders"].alias("orders_before"),
        (before["orders"] + F.col("new_orders")).alias("orders_after"))


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored volumes with the figures of changed days replaced."""
    return stored.join(changes, "day", "left_anti").unionByName(changes.select(
        "day", F.col("pizzas_after").alias("pizzas"), F.col("orders_after").alias("orders")))
