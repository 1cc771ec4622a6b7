"""Jobs that keep tables or models from run to run: courier pay, customer reach, erased copies,
customer segments and the forecast of returns.

Like the reports they take ``(spark, data_dir)``. A repeated run finds what the last one stored and
adds only what is new.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.functions.text import id_from_text
from slicewise.operators import erasure, habits, loyalty, payroll
from slicewise.plans.inputs import Inputs, release_dir
from slicewise.sources.batches import BatchedTable
from slicewise.sources.raw import RAW_SCHEMAS, feed_parts, feed_version, read_raw


def courier_pay_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay per courier and month in which the trips were received.

    Months before that of the latest receipt are closed: their pay is stored once and read from then
    on. The latest month is still open and is worked out anew.
    """
    i = Inputs(spark, data_dir)
    table = BatchedTable(spark, f"{i.store.root}/courier_pay", payroll.PAY_SCHEMA)
    pay = payroll.courier_pay(i.deliveries, i.raw.trip_receipts)
    latest = i.raw.trip_receipts.agg(F.trunc(F.max("received_at"), "month")).first()[0]
    if latest is None:
        return pay
    closed = [row.batch for row in table.scan().select("batch").distinct().collect()] if table.exists() else []
    month = F.col("pay_month").cast("string")
    table.add(month, pay.where((F.col("pay_month") < F.lit(latest)) & ~month.isin(closed)))
    return table.read().where(F.col("pay_month") < F.lit(latest)).union(pay.where(F.col("pay_month") == F.lit(latest)))


def customer_reach(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Distinct customers, about, who ordered in the ``days`` days up to each date.

    Each file of the line feed is summed up once, as one sketch per day; ranges of any length are
    answered from the sketches.
    """
    table = BatchedTable(spark, f"{Inputs(spark, data_dir).store.root}/customer_sketches",
                         "day date, sketch binary")
    parts = feed_parts(spark, data_dir, "customer_orders")
    for path, version in parts.items():
        if not table.has(version):
            lines = spark.read.schema(RAW_SCHEMAS["customer_orders"]).parquet(path)
            table.add(version, loyalty.daily_sketches(lines))
    return loyalty.customer_reach(table.scan().where(F.col("batch").isin(list(parts.values()))), days)


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store copies of order lines and ratings that no longer name the customers who asked to be
    erased, and count the rows cleared for each."""
    store = Inputs(spark, data_dir).store
    requested = read_raw(spark, data_dir, "erasure_requests").select("customer_id").distinct()
    counts = requested
    for feed, count in (("customer_orders", "order_lines"), ("customerratings", "new_ratings"),
                        ("stored_ratings", "old_ratings")):
        table = read_raw(spark, data_dir, feed)
        customer = F.col("customer_id") if feed == "customer_orders" else id_from_text(F.col("customer_id"))
        erased, _ = store.replace_counted(
            f"erased/{feed}", erasure.erase_customers(table, requested, customer),
            feed_version(spark, data_dir, feed, "erasure_requests"))
        if not erasure.rows_of_customers(erased, requested, customer, count).isEmpty():
            raise RuntimeError(f"the stored copy of {feed} still names customers to be erased")
        counts = counts.join(erasure.rows_of_customers(table, requested, customer, count), "customer_id", "left")
    return counts.na.fill(0, ["order_lines", "new_ratings", "old_ratings"])


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped by how recently, how often and how much they order. The scores of all
    numbers of segments and the centres, which can place new customers, are stored beside them."""
    i = Inputs(spark, data_dir)
    known = i.store.replace("customer_habits", habits.customer_habits(i.lines))
    segments, scores, centres = habits.segment_customers(known)
    i.store.replace("segment_scores", scores)
    i.store.replace("segment_centres", centres)
    return segments


def customer_return_forecast(spark: SparkSession, data_dir: str, since: str = "2021-12-01",
                             days: int = 28) -> DataFrame:
    """Each customer's chance of ordering again within ``days`` days of a date, and whether they did.

    Learned from who returned in the period of equal length before that date, so from nothing later.
    The trained estimator is kept in the work folder.
    """
    lines, start = Inputs(spark, data_dir).lines, dt.datetime.fromisoformat(since)
    earlier = habits.return_signs(lines, start - dt.timedelta(days=days), days)
    now = habits.return_signs(lines, start, days)
    model = habits.train_return(earlier)
    if model is None:
        share = earlier.agg(F.coalesce(F.avg(F.col("returned").cast("double")), F.lit(0.5))).first()[0]
        return now.select("customer_id", F.lit(share).alias("chance"), "returned")
    model.save(f"{release_dir(spark)}/return-forecast/{uuid.uuid4().hex}")
    return habits.return_chances(now, model)
