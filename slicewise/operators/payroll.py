"""Courier pay per month of receipt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.functions.numbers import mileage_pay

PAY_SCHEMA = "runner_id long, pay_month date, trips long, late_trips long, km decimal(20,3), pay double"


def courier_pay(deliveries: DataFrame, receipts: DataFrame) -> DataFrame:
    """Trips, km and pay (0.30 per km) of each courier and month.

    A delivered order is paid in the month in which its trip was first received, so a trip that
    arrives late is paid late, and one sent again is not paid again. Trips without a receipt have
    not arrived yet.
    """
    received = receipts.groupBy("order_id").agg(F.min("received_at").alias("received_at"))
    trips = deliveries.where("delivered and runner_id is not null").join(received, "order_id") \
        .where("received_at is not null").select(
            "runner_id", F.trunc("received_at", "month").alias("pay_month"), "distance_km",
            (F.trunc("pickup_time", "month") < F.trunc("received_at", "month")).alias("is_late"))
    km = F.coalesce(F.sum("distance_km"), F.lit(0)).cast("decimal(20,3)")
    return trips.groupBy("runner_id", "pay_month").agg(
        F.count("*").alias("trips"), F.count_if(F.coalesce("is_late", F.lit(False))).alias("late_trips"),
        km.alias("km")).withColumn("pay", mileage_pay(F.col("km")).cast("double"))
