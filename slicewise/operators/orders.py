"""Order volume reports over the cleaned order lines.

Each line is one pizza; identical lines are separate pizzas and always count. Reports that
compare ordered with delivered pizzas reduce lines to the order grain first, then attach the
trip outcome with one join on ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.functions.time import sunday_week_of_year
from slicewise.operators.facts import delivered_orders, with_delivered_flag


def _changed(c_excl: str = "exclusion_ids", c_extra: str = "extra_ids"):
    return (F.size(c_excl) > 0) | (F.size(c_extra) > 0)


def pizza_count(lines: DataFrame) -> DataFrame:
    """Number of pizzas ordered, cancelled orders included."""
    return lines.agg(F.count("*").alias("pizzas"))


def unique_orders(lines: DataFrame) -> DataFrame:
    """Exact number of distinct orders."""
    return lines.agg(F.count_distinct("order_id").alias("orders"))


def pizzas_by_type(lines: DataFrame, deliveries: DataFrame, names: DataFrame) -> DataFrame:
    """Pizzas per menu item, ordered and delivered; lines with unknown items are left out."""
    per_order = lines.where(F.col("pizza_id").isNotNull()) \
        .groupBy("order_id", "pizza_id").agg(F.count("*").alias("n"))
    flagged = with_delivered_flag(per_order, deliveries)
    per_item = flagged.groupBy("pizza_id").agg(
        F.sum("n").alias("ordered"),
        F.sum(F.when(F.col("delivered"), F.col("n")).otherwise(0)).alias("delivered"))
    named = per_item.join(names.select("pizza_id", "pizza_name"), "pizza_id")
    return named.groupBy("pizza_name").agg(
        F.sum("ordered").cast("bigint").alias("ordered"),
        F.sum("delivered").cast("bigint").alias("delivered"))


def customer_pizza_mix(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Pizzas per customer and menu item, all orders, sorted by item name."""
    counts = lines.groupBy("customer_id", "pizza_id").agg(F.count("*").alias("n"))
    named = counts.join(names.select("pizza_id", "pizza_name"), "pizza_id")
    return named.groupBy("customer_id", "pizza_name") \
        .agg(F.sum("n").cast("bigint").alias("pizzas")) \
        .orderBy("pizza_name", "customer_id")


def order_sizes(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(F.count("*").alias("pizzas"))


def max_pizzas_per_order(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Largest order size over all orders and over delivered ones."""
    flagged = with_delivered_flag(order_sizes(lines), deliveries)
    return flagged.agg(
        F.max("pizzas").alias("max_ordered"),
        F.max(F.when(F.col("delivered"), F.col("pizzas"))).alias("max_delivered"))


def customer_change_counts(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per customer, delivered pizzas with at least one change and with none."""
    per_order = lines.groupBy("order_id", "customer_id").agg(
        F.count_if(_changed()).alias("changed"),
        F.count_if(~_changed()).alias("unchanged"))
    delivered = per_order.join(delivered_orders(deliveries), "order_id", "left_semi")
    return delivered.groupBy("customer_id").agg(
        F.sum("changed").cast("bigint").alias("changed"),
        F.sum("unchanged").cast("bigint").alias("unchanged"))


def pizzas_with_both_changes(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Pizzas with both an exclusion and an extra, ordered and delivered."""
    both = lines.where((F.size("exclusion_ids") > 0) & (F.size("extra_ids") > 0)) \
        .groupBy("order_id").agg(F.count("*").alias("n"))
    flagged = with_delivered_flag(both, deliveries)
    return flagged.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("ordered"),
        F.coalesce(F.sum(F.when(F.col("delivered"), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("delivered"))


def volume_by_hour(lines: DataFrame) -> DataFrame:
    """Pizzas per hour of day, empty hours absent, sorted by hour."""
    return lines.groupBy(F.hour("order_time").alias("hour")) \
        .agg(F.count("*").alias("pizzas")).orderBy("hour")


def volume_by_week(lines: DataFrame) -> DataFrame:
    """Pizzas per Sunday-start week number of the year, years merged, sorted by week."""
    return lines.groupBy(sunday_week_of_year(F.col("order_time")).alias("week")) \
        .agg(F.count("*").alias("pizzas")).orderBy("week")


def _weekday(ts: str = "order_time"):
    return F.date_format(ts, "EEEE")


def volume_by_weekday(lines: DataFrame) -> DataFrame:
    """Pizzas per English day name."""
    return lines.groupBy(_weekday().alias("weekday")).agg(F.count("*").alias("pizzas"))


def weekday_hour_volume(lines: DataFrame) -> DataFrame:
    """Pizzas and distinct orders per weekday and hour of day."""
    per_order = lines.groupBy(_weekday().alias("weekday"), F.hour("order_time").alias("hour"),
                              "order_id").agg(F.count("*").alias("n"))
    return per_order.groupBy("weekday", "hour").agg(
        F.sum("n").cast("bigint").alias("pizzas"), F.count("*").alias("orders"))


def order_size_distribution(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders by number of pizzas, placed and delivered."""
    flagged = with_delivered_flag(order_sizes(lines), deliveries)
    return flagged.groupBy("pizzas").agg(
        F.count("*").alias("orders"), F.count_if("delivered").alias("delivered_orders"))


def customer_order_frequency(lines: DataFrame) -> DataFrame:
    """Customers by how many distinct orders they placed."""
    per_customer = lines.select("customer_id", "order_id").distinct() \
        .groupBy("customer_id").agg(F.count("*").alias("orders"))
    return per_customer.groupBy("orders").agg(F.count("*").alias("customers"))


def approx_daily_customers(lines: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per day, from HyperLogLog++ sketches.

    Each task keeps one fixed-size sketch per day, so the cost does not grow with the number of
    customers, and a hot customer adds nothing to the shuffle.
    """
    return lines.groupBy(F.to_date("order_time").alias("day")).agg(
        F.approx_count_distinct("customer_id", relative_sd).cast("bigint").alias("customers"))


def customer_monthly_retention(lines: DataFrame) -> DataFrame:
    """Loyalty by cohort: for customers grouped by the month of their first order, how many
    ordered in that month and in each later month (``months_after`` 0, 1, ...).

    Customers are reduced to one row per active month (map-side partial aggregation, so a
    customer with a very large share of all lines adds at most one row per month and task),
    and the first month comes from the same rows.
    """
    month = F.trunc(F.to_date("order_time"), "month")
    active = lines.groupBy("customer_id", month.alias("month")).agg(F.count("*").alias("_n"))
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    joined = active.join(first, "customer_id")
    offset = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    return joined.groupBy("cohort_month", offset.alias("months_after")) \
        .agg(F.count("*").alias("customers"))
