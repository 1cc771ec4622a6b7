"""Cleaning of the raw feeds into typed tables, lookups and data-quality reports.

Raw feeds spell a missing value as NULL, '' or 'null' (any case, any padding), carry units
inside numbers and hold id lists as text. The cleaning jobs settle all of that once, so every
report downstream works on typed columns:

- ``lines``: one row per raw order line (identical lines are separate pizzas and all stay),
  exclusions and extras parsed to ``array<bigint>``.
- ``deliveries``: one row per order with a trip; re-sent copies dropped, units stripped, pickup
  time typed, ``delivered`` true exactly when there is no cancellation reason.
- ``recipes``: one row per menu item with its standard topping ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.functions.text import (
    MISSING_TOKENS,
    id_list,
    missing_spelling,
    strip_white_space,
)

_DISTANCE = r"\A([0-9]+(?:\.[0-9]+)?) *(?:km)?\z"
_DURATION = r"\A([0-9]+) *(?:min|mins|minute|minutes)?\z"
_PICKUP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"

LINE_COLUMNS = ["order_id", "customer_id", "pizza_id", "exclusion_ids", "extra_ids", "order_time"]
DELIVERY_COLUMNS = ["order_id", "runner_id", "pickup_time", "distance_km", "duration_min",
                    "cancellation", "delivered"]


def clean_order_lines(raw_lines: DataFrame) -> DataFrame:
    """Typed order lines; a pure projection, so it runs in the scan's tasks with no shuffle."""
    return raw_lines.select(
        "order_id", "customer_id", "pizza_id",
        id_list(F.col("exclusions")).alias("exclusion_ids"),
        id_list(F.col("extras")).alias("extra_ids"),
        "order_time",
    )


def parse_trip_columns(raw_trips: DataFrame) -> DataFrame:
    """Type one raw trip row; no deduplication (the streaming job dedupes with state).

    The texts are trimmed once in a first projection and parsed in a second one. Keeping the
    two apart (Catalyst does not merge projections when that would repeat the regex work)
    keeps each generated method small enough for the JVM to compile.
    """
    trimmed = raw_trips.select(
        "order_id", "runner_id",
        strip_white_space(F.col("pickup_time")).alias("_pickup"),
        F.lower(strip_white_space(F.col("distance"))).alias("_distance"),
        F.lower(strip_white_space(F.col("duration"))).alias("_duration"),
        strip_white_space(F.col("cancellation")).alias("_cancellation"))
    pickup, distance, duration = F.col("_pickup"), F.col("_distance"), F.col("_duration")
    reason = F.col("_cancellation")
    # 'null', '' and NULL never match the number and time patterns, so only the cancellation
    # needs the explicit missing-value test.
    cancellation = F.when(~F.lower(reason).isin(*MISSING_TOKENS), reason)
    return trimmed.select(
        "order_id", "runner_id",
        F.when(pickup.rlike(_PICKUP), F.regexp_replace(pickup, "T", " "))
        .try_cast("timestamp_ntz").alias("pickup_time"),
        F.when(distance.rlike(_DISTANCE), F.regexp_extract(distance, _DISTANCE, 1))
        .try_cast("decimal(10,3)").alias("distance_km"),
        F.when(duration.rlike(_DURATION), F.regexp_extract(duration, _DURATION, 1))
        .try_cast("int").alias("duration_min"),
        cancellation.alias("cancellation"),
        cancellation.isNull().alias("delivered"),
    )


def clean_deliveries(raw_trips: DataFrame) -> DataFrame:
    """One typed trip per order.

    Copies of a trip are identical rows, so deduplicating on ``order_id`` keeps any of them. The
    dedupe is an aggregation keyed on ``order_id`` alone with a map-side partial step: copies
    collapse inside each input task before the shuffle, so even a trip re-sent a huge number of
    times moves once per task. Keeping the key to ``order_id`` also keeps filters on parsed
    columns above the dedupe, so each kept row is parsed once, and lets Catalyst drop columns a
    report does not use.
    """
    return parse_trip_columns(raw_trips.dropDuplicates(["order_id"]))


def clean_recipes(raw_recipes: DataFrame) -> DataFrame:
    """Each menu item's recipe text as ``array<bigint>`` of topping ids."""
    return raw_recipes.select("pizza_id", id_list(F.col("toppings")).alias("topping_ids"))


def delivery_lookup(deliveries: DataFrame, order_id: int = 4) -> DataFrame:
    """The cleaned trip of one order, or no row."""
    return deliveries.where(F.col("order_id") == F.lit(order_id).cast("bigint"))


def topping_lookup(toppings: DataFrame, name: str = "Cheese") -> DataFrame:
    """Topping ids whose name equals ``name`` once both are trimmed and lower-cased."""
    def folded(text):
        # lower() gives a capital sigma at the end of a word another form than elsewhere.
        return F.lower(F.translate(strip_white_space(text), "\u03a3", "\u03c3"))

    return toppings.where(folded(F.col("topping_name")) == folded(F.lit(name))) \
        .select("topping_id", "topping_name")


def missing_value_audit(raw_lines: DataFrame, raw_trips: DataFrame) -> DataFrame:
    """How each dirty text column spells missing values, over all raw rows.

    Each table is read once into a single global aggregate of conditional counts (partial counts
    per task, one tiny merge), then unpivoted to one row per column and spelling.
    """
    spellings = ("null", "empty", "null_text", "value")

    def audit(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
        counts = df.agg(*[
            F.count_if(missing_spelling(F.col(c)) == s).alias(f"{c}:{s}")
            for c in columns for s in spellings
        ])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(s).alias("spelling"),
                     F.col(f"`{c}:{s}`").alias("rows"))
            for c in columns for s in spellings
        ])).alias("r"))
        return stacked.select(F.lit(table).alias("table_name"), "r.column_name", "r.spelling",
                              "r.rows").where(F.col("rows") > 0)

    return audit(raw_lines, "customer_orders", ["exclusions", "extras"]).unionByName(
        audit(raw_trips, "runner_orders", ["pickup_time", "distance", "duration", "cancellation"]))


def unknown_reference_ids(lines: DataFrame, deliveries: DataFrame, names: DataFrame,
                          toppings: DataFrame, runners: DataFrame) -> DataFrame:
    """References to menu items, toppings and couriers that the menu and courier tables do not know.

    Always four rows (pizza, exclusion, extra, runner). Lines are read once, and references are
    counted per id before they meet the known ids.
    """
    def tagged(kind: str, ids) -> Column:
        return F.transform(ids, lambda i: F.struct(F.lit(kind).alias("kind"), i.alias("id")))

    def counted(df: DataFrame, references: Column) -> DataFrame:
        return df.select(F.explode(references).alias("r")).select("r.kind", "r.id") \
            .where("id is not null").groupBy("kind", "id").agg(F.count("*").alias("n"))

    def known(df: DataFrame, column: str, *kinds: str) -> DataFrame:
        return df.select(F.explode(F.array(*map(F.lit, kinds))).alias("kind"),
                         F.col(column).alias("id"))

    references = counted(lines, F.concat(
        tagged("pizza", F.array("pizza_id")), tagged("exclusion", F.col("exclusion_ids")),
        tagged("extra", F.col("extra_ids")))) \
        .unionByName(counted(deliveries, tagged("runner", F.array("runner_id"))))
    unknown = references.join(
        known(names, "pizza_id", "pizza").unionByName(known(runners, "runner_id", "runner"))
        .unionByName(known(toppings, "topping_id", "exclusion", "extra")),
        ["kind", "id"], "left_anti")
    kinds = ("pizza", "exclusion", "extra", "runner")
    totals = unknown.agg(F.array(*[
        F.struct(F.lit(kind).alias("kind"),
                 F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).alias("rows"),
                 F.count_if(F.col("kind") == kind).alias("distinct_ids"))
        for kind in kinds]).alias("kinds"))
    return totals.select(F.inline("kinds"))


def orphan_orders(raw_lines: DataFrame, raw_trips: DataFrame) -> DataFrame:
    """Orders present in only one of the line feed and the trip feed.

    Both sides are reduced to one row per order first; the full outer join then meets two inputs
    already hash-partitioned on ``order_id``.
    """
    per_order = raw_lines.groupBy("order_id").agg(F.count("*").alias("pizzas"))
    trips = raw_trips.select("order_id").distinct().withColumn("has_trip", F.lit(True))
    joined = per_order.join(trips, "order_id", "full_outer")
    return joined.where(F.col("pizzas").isNull() | F.col("has_trip").isNull()).select(
        "order_id",
        F.when(F.col("has_trip").isNull(), F.lit("no_trip")).otherwise(F.lit("no_lines"))
        .alias("side"),
        F.coalesce(F.col("pizzas"), F.lit(0).cast("bigint")).alias("pizzas"),
    )
