"""Rating validation and append, and the reports built on the ratings table.

A batch of customer ratings is validated against the trips and the stored ratings. For each
delivered order that has no stored rating, one rating is kept (the highest, then the smallest
valid customer id), and the kept ratings are appended with consecutive ids after the largest
stored one, in ascending order id. Because an order that already has a stored rating is never
accepted again, appending the same batch twice adds nothing the second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.numbers import metres, round_ratio
from slicewise.functions.text import id_from_text
from slicewise.functions.time import minute_index
from slicewise.operators.facts import order_facts
from slicewise.session import work_dir

RATING_COLUMNS = ["rating_id", "customer_id", "order_id", "rating"]
RATING_SCHEMA = "rating_id long, customer_id long, order_id long, rating int"


def typed_stored_ratings(stored: DataFrame) -> DataFrame:
    """Stored ratings with their text ids typed as bigint."""
    return stored.select(
        F.col("rating_id").cast("bigint").alias("rating_id"),
        id_from_text(F.col("customer_id").cast("string")).alias("customer_id"),
        id_from_text(F.col("order_id").cast("string")).alias("order_id"),
        F.col("rating").cast("int").alias("rating"))


def _checked_batch(batch: DataFrame, stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The batch with typed ids and the facts its validation needs."""
    typed = batch.withColumn("order_key", id_from_text(F.col("order_id"))) \
        .withColumn("customer_key", id_from_text(F.col("customer_id")))
    trips = deliveries.select(F.col("order_id").alias("order_key"),
                              F.col("delivered").alias("is_delivered"))
    rated = stored.select(F.col("order_id").alias("order_key")).distinct() \
        .withColumn("is_stored", F.lit(True))
    # Rows without a valid order id skip the joins: a NULL key would send them all to one task.
    keyed = typed.where(F.col("order_key").isNotNull()) \
        .join(trips, "order_key", "left").join(rated, "order_key", "left")
    unkeyed = typed.where(F.col("order_key").isNull()) \
        .withColumn("is_delivered", F.lit(None).cast("boolean")) \
        .withColumn("is_stored", F.lit(None).cast("boolean"))
    return keyed.unionByName(unkeyed)


def _eligible():
    return (F.col("order_key").isNotNull() & F.col("rating").between(1, 5)
            & F.coalesce(F.col("is_delivered"), F.lit(False)) & F.col("is_stored").isNull())


def _best():
    """Ordering key of the row to keep: highest rating, then smallest customer id (NULL last).
    Taken with ``max`` so the choice is a plain aggregation with a map-side partial step, even
    for an order rated very many times."""
    return F.struct(F.col("rating").alias("rating"),
                    (-F.col("customer_key")).alias("neg_customer"))


def accepted_ratings(batch: DataFrame, stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One kept rating per newly rated delivered order: order_id, customer_id, rating."""
    # The row-level checks run first and the best row per order is chosen by an aggregation
    # (map-side partial step), so the order-level checks join one row per order, however many
    # times an order was rated.
    typed = batch.select(id_from_text(F.col("order_id")).alias("order_id"),
                         id_from_text(F.col("customer_id")).alias("customer_key"), "rating")
    valid = typed.where(F.col("order_id").isNotNull() & F.col("rating").between(1, 5))
    best = valid.groupBy("order_id").agg(F.max(_best()).alias("best"))
    delivered = deliveries.where(F.col("delivered")).select("order_id")
    fresh = best.join(delivered, "order_id", "left_semi") \
        .join(stored.select("order_id"), "order_id", "left_anti")
    return fresh.select("order_id", (-F.col("best.neg_customer")).alias("customer_id"),
                        F.col("best.rating").alias("rating"))


def number_consecutively(df: DataFrame, order_col: str, start: F.Column,
                         id_col: str = "rating_id") -> DataFrame:
    """Give ``df`` ids ``start + 1, start + 2, ...`` in ascending ``order_col``.

    A global ``row_number`` would pull every row into one task. Instead the rows are range
    partitioned and sorted, checkpointed so partition contents are fixed, counted per
    partition (one small row per partition), and each row's id is its partition's offset plus
    its position inside the partition.
    """
    work_dir(df.sparkSession)
    ordered = df.orderBy(order_col).checkpoint(eager=True)
    indexed = ordered.withColumn("_part", F.spark_partition_id()) \
        .withColumn("_pos", F.monotonically_increasing_id() - (F.spark_partition_id()
                                                               .cast("bigint") * (1 << 33)))
    sizes = indexed.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(_partition_window()) - F.col("_n")).alias("_offset"))
    numbered = indexed.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(id_col, (start + F.col("_offset") + F.col("_pos") + 1)
                               .cast("bigint")).drop("_part", "_pos", "_offset")


def _partition_window():
    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def new_ratings(stored: DataFrame, batch: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The batch's accepted ratings, numbered on from the largest stored id.

    ``stored`` is the typed stored table (see ``typed_stored_ratings``). The per-partition
    offsets table has one row per partition of the checkpointed new ratings, which bounds what
    is broadcast.
    """
    new = accepted_ratings(batch, stored, deliveries)
    start = stored.select(F.coalesce(F.max("rating_id"), F.lit(0)).cast("bigint")).scalar()
    return number_consecutively(new, "order_id", start).select(*RATING_COLUMNS)


def rating_rejects(batch: DataFrame, stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every batch row that the append does not use, with the first reason that applies.

    Rows get an id and are checkpointed, so the row chosen as kept among identical candidates is
    the same row in both uses below.
    """
    work_dir(batch.sparkSession)
    checked = _checked_batch(batch.withColumn("_row", F.monotonically_increasing_id()),
                             stored, deliveries).checkpoint(eager=True)
    # Same choice as the append (highest rating, smallest customer id, NULL last); remaining
    # ties go to the smaller raw order and customer text, then to any one of identical rows.
    choice = F.struct((-F.col("rating")).alias("neg_rating"),
                      F.col("customer_key").isNull().alias("no_customer"),
                      F.col("customer_key").alias("customer_key"),
                      F.col("order_id").alias("raw_order"), F.col("customer_id").alias("raw_customer"),
                      F.col("_row").alias("row"))
    kept = checked.where(_eligible()).groupBy("order_key").agg(F.min(choice).alias("best")) \
        .select("order_key", F.col("best.row").alias("_kept_row"))
    joined = checked.join(kept, "order_key", "left")
    reason = (F.when(F.col("order_key").isNull(), F.lit("bad_order_id"))
              .when(~F.coalesce(F.col("rating").between(1, 5), F.lit(False)), F.lit("bad_rating"))
              .when(~F.coalesce(F.col("is_delivered"), F.lit(False)), F.lit("not_delivered"))
              .when(F.col("is_stored").isNotNull(), F.lit("already_rated"))
              .when(F.col("_row") != F.col("_kept_row"), F.lit("duplicate")))
    return joined.select("customer_id", "order_id", "rating", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def delivery_report(lines: DataFrame, deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per rated order with lines: customer, courier, rating, times, distance, speed
    and pizza count. The order grain is formed before the joins."""
    facts = order_facts(lines).select("order_id", "customer_id", "placed", "pizzas")
    rated = facts.join(ratings.select("order_id", "rating"), "order_id")
    trips = deliveries.select("order_id", "runner_id", "pickup_time", "duration_min",
                              "distance_km")
    joined = rated.join(trips, "order_id", "left")
    return joined.select(
        "customer_id", "order_id", "runner_id", "rating",
        F.col("placed").alias("order_time"), "pickup_time",
        (minute_index(F.col("pickup_time")) - minute_index(F.col("placed"))).alias("pickup_min"),
        "duration_min", "distance_km",
        round_ratio(metres(F.col("distance_km")) * 60, F.col("duration_min").cast("bigint") * 1000)
        .alias("km_per_hour"),
        "pizzas")


def unrated_deliveries(lines: DataFrame, deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Delivered orders with lines that have no rating yet."""
    customers = lines.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"))
    delivered = deliveries.where(F.col("delivered")).select("order_id", "runner_id")
    return customers.join(delivered, "order_id") \
        .join(ratings.select("order_id"), "order_id", "left_anti") \
        .select("order_id", "customer_id", "runner_id")


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Ratings per score and each score's share of all ratings."""
    # The per-score counts are checkpointed (a handful of rows), so the total and the shares
    # read them instead of running the ratings pipeline twice.
    work_dir(ratings.sparkSession)
    counts = ratings.groupBy("rating").agg(F.count("*").alias("ratings")).checkpoint(eager=True)
    total = counts.select(F.sum("ratings")).scalar()
    return counts.select("rating", "ratings", (F.col("ratings") / total).alias("share"))


def runner_avg_rating(ratings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rated orders and mean rating per courier; ratings of orders without a trip are left out."""
    joined = ratings.select("order_id", "rating") \
        .join(deliveries.select("order_id", "runner_id"), "order_id")
    return joined.groupBy("runner_id").agg(F.count("*").alias("rated_orders"),
                                           F.avg("rating").alias("avg_rating"))
