"""One-row-per-entity summaries: customers and couriers.

Each summary joins several per-entity aggregates. The aggregates are computed at the order
grain first, so the joins that build the summary move one row per order or per entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.functions.numbers import PAY_PER_KM, mileage_pay, pizza_price
from slicewise.operators.facts import order_facts


def customer_summary(lines: DataFrame, deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per customer: orders, pizzas, delivered orders, revenue, first and last order time and
    mean rating of its orders."""
    per_order = lines.groupBy("customer_id", "order_id").agg(
        F.count("*").alias("pizzas"),
        F.sum(pizza_price(F.col("pizza_id"))).alias("revenue"),
        F.min("order_time").alias("first_order"),
        F.max("order_time").alias("last_order"))
    status = deliveries.select("order_id", "delivered")
    order_rating = ratings.groupBy("order_id").agg(F.sum("rating").alias("rating_sum"),
                                                   F.count("rating").alias("rating_n"))
    joined = per_order.join(status, "order_id", "left").join(order_rating, "order_id", "left")
    delivered = F.coalesce(F.col("delivered"), F.lit(False))
    return joined.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.sum("pizzas").cast("bigint").alias("pizzas"),
        F.count_if(delivered).alias("delivered_orders"),
        F.coalesce(F.sum(F.when(delivered, F.col("revenue"))), F.lit(0)).cast("bigint")
        .alias("revenue"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        (F.sum("rating_sum") / F.sum("rating_n")).cast("double").alias("avg_rating"))


def customer_favourite_pizza(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Each customer's most ordered menu item (ties to the smaller id), with its line count.

    The choice is a ``max`` over (count, -pizza_id) per customer, an aggregation with a map-side
    partial step, so a customer with a large share of all lines is no hot spot.
    """
    item_names = names.select("pizza_id", "pizza_name")
    counts = lines.groupBy("customer_id", "pizza_id").agg(F.count("*").alias("pizzas")) \
        .join(item_names.select("pizza_id"), "pizza_id", "left_semi")
    best = counts.groupBy("customer_id").agg(
        F.max(F.struct(F.col("pizzas"), (-F.col("pizza_id")).alias("neg_id"))).alias("b"))
    chosen = best.select("customer_id", (-F.col("b.neg_id")).alias("pizza_id"),
                         F.col("b.pizzas").alias("pizzas"))
    return chosen.join(item_names, "pizza_id").select("customer_id", "pizza_id", "pizza_name",
                                                      "pizzas")


def runner_scorecard(runners: DataFrame, deliveries: DataFrame, lines: DataFrame,
                     ratings: DataFrame, per_km: str = PAY_PER_KM) -> DataFrame:
    """Per courier (registered or seen on a trip): registration, orders, deliveries, success
    rate, delivered km, revenue, mileage pay and mean rating.

    Every measure comes from one row per trip (with its order's revenue and ratings attached),
    grouped once by courier, so the trips are deduplicated and shuffled once for all measures.
    """
    revenue = order_facts(lines).select("order_id", "revenue")
    rated = ratings.groupBy("order_id").agg(F.sum("rating").alias("rating_sum"),
                                            F.count("rating").alias("rating_n"))
    trips = deliveries.select("order_id", "runner_id", "delivered", "distance_km") \
        .join(revenue, "order_id", "left").join(rated, "order_id", "left")
    delivered = F.col("delivered")
    per_runner = trips.groupBy("runner_id").agg(
        F.count("*").alias("orders"),
        F.count_if(delivered).alias("delivered"),
        F.sum(F.when(delivered, F.col("distance_km"))).alias("total_km"),
        F.sum(F.when(delivered, F.col("revenue"))).alias("revenue"),
        (F.sum("rating_sum") / F.sum("rating_n")).alias("avg_rating"))
    # Runner ids of the registry are never NULL, so trips without a courier keep their own row.
    card = runners.select("runner_id", "registration_date") \
        .join(per_runner, "runner_id", "full_outer")
    total_km = F.coalesce(F.col("total_km"), F.lit(0)).cast("decimal(20,3)")
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    delivered_orders = F.coalesce(F.col("delivered"), F.lit(0)).cast("bigint")
    return card.select(
        "runner_id", "registration_date",
        orders.alias("orders"), delivered_orders.alias("delivered"),
        F.when(orders > 0, F.floor(delivered_orders * 100 / orders)).cast("bigint")
        .alias("success_pct"),
        total_km.alias("total_km"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
        mileage_pay(total_km, per_km).cast("double").alias("pay"),
        F.col("avg_rating").cast("double").alias("avg_rating"))
