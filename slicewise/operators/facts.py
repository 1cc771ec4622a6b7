"""Order-grain building blocks shared by the reports.

Most reports relate order lines to the order's trip. Lines are reduced to one row per order
(or per order and one more key) before they meet the trips, so the join moves one row per
order instead of one per pizza, and both join inputs come out of the aggregation already
hash-partitioned on ``order_id``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.functions.numbers import DEFAULT_PRICE, DEFAULT_PRICES, pizza_price
from slicewise.functions.time import minute_index


#: Rows that one task takes where orders are dealt out by the size of the feeds.
ROWS_PER_TASK = 500_000


def dealt_by_order(*tables: DataFrame) -> list[DataFrame]:
    """The tables with their orders dealt to tasks alike, ready to be grouped and joined by order.

    The number of tasks grows with the rows, so the memory that a task needs does not.
    """
    tasks = 1 + sum(table.count() for table in tables) // ROWS_PER_TASK
    return [table.repartition(tasks, "order_id") for table in tables]


def order_facts(lines: DataFrame, prices: Mapping[int, int] = DEFAULT_PRICES,
                default_price: int = DEFAULT_PRICE) -> DataFrame:
    """One row per order of the line feed.

    Columns: order_id, pizzas (lines, repeats included), revenue (sum of prices), placed
    (earliest order_time), customer_id (smallest), and minute indexes of the lines' order times
    (earliest, latest, sum) so per-line minute gaps can be derived after the join.
    """
    minute = minute_index(F.col("order_time"))
    return lines.groupBy("order_id").agg(
        F.count("*").alias("pizzas"),
        F.sum(pizza_price(F.col("pizza_id"), prices, default_price)).cast("bigint")
        .alias("revenue"),
        F.min("order_time").alias("placed"),
        F.min("customer_id").alias("customer_id"),
        F.min(minute).alias("first_minute"),
        F.max(minute).alias("last_minute"),
        F.sum(minute).alias("minute_sum"),
    )


def delivered_orders(deliveries: DataFrame) -> DataFrame:
    """Order ids whose trip was not cancelled."""
    return deliveries.where(F.col("delivered")).select("order_id")


def with_delivered_flag(df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add ``delivered`` (false for orders with no trip) to an order-keyed frame."""
    status = deliveries.select("order_id", F.col("delivered").alias("_delivered"))
    return df.join(status, "order_id", "left").withColumn(
        "delivered", F.coalesce(F.col("_delivered"), F.lit(False))).drop("_delivered")
