"""Erasing customers from tables without changing any figure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def erase_customers(table: DataFrame, requested: DataFrame, customer: Column) -> DataFrame:
    """``table`` with NULL as ``customer_id`` in the rows of requested customers.

    ``customer`` gives a row's customer as a number; ``requested`` holds each ``customer_id`` once.
    """
    named = table.withColumn("_customer", customer).join(
        requested.select(F.col("customer_id").alias("_customer"), F.lit(True).alias("_erased")),
        "_customer", "left")
    kept = F.when(F.col("_erased").isNull(), F.col("customer_id")).alias("customer_id")
    return named.select(*(kept if name == "customer_id" else F.col(name) for name in table.columns))


def rows_of_customers(table: DataFrame, requested: DataFrame, customer: Column, name: str) -> DataFrame:
    """How many rows each requested customer has, if any."""
    return table.select(customer.alias("customer_id")).groupBy("customer_id") \
        .agg(F.count("*").alias(name)).join(requested, "customer_id", "left_semi")
