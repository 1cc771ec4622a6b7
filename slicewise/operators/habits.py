"""Customers by their ordering habits: segments, and the chance that they order again."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.functions.time import microsecond_index

_DAY = 86_400_000_000
_HABITS = ["recency_days", "orders", "pizzas_per_order"]
_SIGNS = ["recency", "tenure", "orders", "recent", "last_month", "pizzas"]
#: Smallest share of customers that a segment may hold.
MIN_SHARE = 0.01


def customer_habits(lines: DataFrame) -> DataFrame:
    """Per customer: whole days since the latest order, number of orders, and pizzas per order."""
    orders = lines.groupBy("customer_id", "order_id").agg(
        F.max("order_time").alias("placed"), F.count("*").alias("pizzas"))
    latest = lines.agg(microsecond_index(F.max("order_time")).alias("latest"))
    return orders.groupBy("customer_id").agg(
        microsecond_index(F.max("placed")).alias("last"), F.count("*").alias("orders"),
        F.sum("pizzas").alias("pizzas")).join(F.broadcast(latest)).select(
            "customer_id", F.expr(f"(latest - last) div {_DAY}").alias("recency_days"), "orders",
            (F.col("pizzas") / F.col("orders")).alias("pizzas_per_order"))


def segment_customers(habits: DataFrame, most: int = 8) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Group customers by similar habits.

    Each number of segments from 2 to ``most`` is tried on the standardised logarithms of the habits;
    the one with the best silhouette among those without tiny segments is taken. Returns the habits
    with ``segment`` (1 has the most orders on average), the score of each number, and the centre of
    each segment in the scaled space. Where all customers are alike there is one segment.
    """
    spark = habits.sparkSession
    logs = habits.select("*", *(F.log1p(name).alias(f"log_{name}") for name in _HABITS))
    inputs = [VectorAssembler(inputCols=[f"log_{name}" for name in _HABITS], outputCol="logs"),
              StandardScaler(inputCol="logs", outputCol="scaled", withMean=True, withStd=True)]
    alike = habits.select(*_HABITS).distinct().limit(most + 1).count()
    scaled = Pipeline(stages=inputs).fit(logs).transform(logs).select("customer_id", *_HABITS, "scaled") \
        if alike else None
    tried, best = [], None
    for k in range(2, min(most, alike) + 1):
        model = KMeans(k=k, featuresCol="scaled", predictionCol="group", seed=k, maxIter=40).fit(scaled)
        sizes = [size for size in model.summary.clusterSizes if size]
        if len(sizes) < 2:
            continue
        score = ClusteringEvaluator(featuresCol="scaled", predictionCol="group").evaluate(model.transform(scaled))
        tried.append((k, float(score), min(sizes) / sum(sizes)))
        rank = (min(sizes) >= MIN_SHARE * sum(sizes), score)
        if best is None or rank > best[0]:
            best = rank, model
    scores = spark.createDataFrame(tried, "segments int, silhouette double, smallest_share double")
    if best is None:
        nothing = spark.createDataFrame([], "segment int, centre array<double>")
        return habits.withColumn("segment", F.lit(1)), scores, nothing
    grouped = best[1].transform(scaled)
    order = [row.group for row in grouped.groupBy("group").agg(F.avg("orders").alias("mean"))
             .orderBy(F.desc("mean"), "group").collect()]
    number = F.array_position(F.array(*map(F.lit, order)), F.col("group")).cast("int")
    centres = best[1].clusterCenters()
    return grouped.select("customer_id", *_HABITS, number.alias("segment")), scores, spark.createDataFrame(
        [(at + 1, centres[group].tolist()) for at, group in enumerate(order)], "segment int, centre array<double>")


def return_signs(lines: DataFrame, since: dt.datetime, days: int) -> DataFrame:
    """What is known before ``since`` of each customer who ordered by then, and ``returned``: whether
    they ordered in the ``days`` days from then on."""
    start, end = F.lit(since).cast("timestamp_ntz"), F.lit(since + dt.timedelta(days=days)).cast("timestamp_ntz")
    orders = lines.where(F.col("order_time") < end).groupBy("customer_id", "order_id").agg(
        F.min("order_time").alias("first"), F.max("order_time").alias("last"), F.count("*").alias("pizzas"))
    before = F.col("first") < start
    age = (microsecond_index(start) - microsecond_index(F.col("first"))) / _DAY

    def log(value):
        return F.log1p(F.greatest(value, F.lit(0.0)))

    return orders.groupBy("customer_id").agg(
        log(F.min(F.when(before, age))).alias("recency"), log(F.max(F.when(before, age))).alias("tenure"),
        log(F.count_if(before)).alias("orders"), log(F.count_if(before & (age <= 3 * days))).alias("recent"),
        log(F.count_if(before & (age <= days))).alias("last_month"),
        log(F.avg(F.when(before, F.col("pizzas")))).alias("pizzas"),
        F.max(F.col("last") >= start).alias("returned")).where("orders > 0")


def train_return(signs: DataFrame) -> PipelineModel | None:
    """Boosted trees for the chance to return; None if all customers did the same."""
    labelled = signs.withColumn("label", F.col("returned").cast("double"))
    if labelled.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=_SIGNS, outputCol="signs"),
        GBTClassifier(featuresCol="signs", labelCol="label", maxIter=20, maxDepth=4, stepSize=0.2, seed=1),
    ]).fit(labelled)


def return_chances(signs: DataFrame, model: PipelineModel) -> DataFrame:
    """``customer_id``, ``chance`` and ``returned``."""
    return model.transform(signs).select(
        "customer_id", vector_to_array("probability")[1].alias("chance"), "returned")
