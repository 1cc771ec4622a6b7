"""Ingredient reports: recipes, popular changes, labels and ingredient usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.operators.facts import delivered_orders


def _known_pizzas(lines: DataFrame, names: DataFrame) -> DataFrame:
    return lines.join(names.select("pizza_id"), "pizza_id", "left_semi")


def standard_ingredients(names: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """One row per menu item and distinct standard topping that the topping table knows."""
    items = names.join(recipes, "pizza_id")
    ids = items.select("pizza_id", "pizza_name",
                       F.explode(F.array_distinct("topping_ids")).alias("topping_id"))
    return ids.join(toppings.select("topping_id", "topping_name"),
                    "topping_id").select("pizza_id", "pizza_name", "topping_id", "topping_name")


def _top_topping(lines: DataFrame, toppings: DataFrame, column: str, k: int) -> DataFrame:
    uses = lines.select(F.explode(column).alias("topping_id")) \
        .groupBy("topping_id").agg(F.count("*").alias("uses"))
    top = uses.orderBy(F.desc("uses"), F.asc("topping_id")).limit(k)
    return top.join(toppings.select("topping_id", "topping_name"), "topping_id") \
        .select("topping_name", "topping_id", "uses")


def top_extra(lines: DataFrame, toppings: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most requested extras (ties to the smaller id), then named."""
    return _top_topping(lines, toppings, "extra_ids", k)


def top_exclusion(lines: DataFrame, toppings: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most requested exclusions (ties to the smaller id), then named."""
    return _top_topping(lines, toppings, "exclusion_ids", k)


def _tagged(column: str, kind: str) -> Column:
    return F.transform(column, lambda x: F.struct(F.lit(kind).alias("kind"),
                                                  x.alias("topping_id")))


def order_labels(lines: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """One label per order and menu item: name, two spaces, 'Exclude-' and the excluded names,
    ',  Extra ' and the added names; names distinct, in ascending id order, joined by ','.

    Each group's collected sets are bounded by the number of known toppings.
    """
    known = lines.join(names.select("pizza_id", "pizza_name"), "pizza_id")
    tagged = F.concat(_tagged("exclusion_ids", "X"), _tagged("extra_ids", "A"))
    changes = known.select("order_id", "pizza_name", F.explode_outer(tagged).alias("c")) \
        .select("order_id", "pizza_name", "c.kind", "c.topping_id") \
        .join(toppings.select("topping_id", "topping_name"), "topping_id", "left")

    def names_of(kind: str) -> Column:
        entry = F.when((F.col("kind") == kind) & F.col("topping_name").isNotNull(),
                       F.struct("topping_id", "topping_name"))
        return F.array_join(F.transform(F.array_sort(F.collect_set(entry)),
                                        lambda e: e["topping_name"]), ",")

    groups = changes.groupBy("order_id", "pizza_name") \
        .agg(names_of("X").alias("x"), names_of("A").alias("a"))
    label = F.concat(
        F.col("pizza_name"), F.lit("  "),
        F.when(F.col("x") != "", F.concat(F.lit("Exclude-"), F.col("x"))).otherwise(""),
        F.when(F.col("a") != "", F.concat(F.lit(",  Extra "), F.col("a"))).otherwise(""))
    return groups.select("order_id", "pizza_name", label.alias("label"))


def _list_key(column: str) -> Column:
    """The list to join by. Empty lists, which most lines have, get keys that no list has and that
    differ from order to order, so they never meet in one task."""
    nothing = F.array(F.lit(None).cast("int"), F.pmod("order_id", F.lit(1_000)).cast("int"))
    return F.when(F.size(column) > 0, F.col(column)).otherwise(nothing)


def line_labels(lines: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """A readable label per line: 'Name - Exclude A, B - Extra C', list order and repeats kept.

    Customers ask for the same lists again and again, so each distinct list is named once and the
    names are joined to the lines.
    """
    lists = lines.select(F.explode(F.array("exclusion_ids", "extra_ids")).alias("ids")) \
        .where(F.size("ids") > 0).distinct()
    entry = F.struct("pos", "topping_name")
    named = lists.select("ids", F.posexplode("ids").alias("pos", "topping_id")) \
        .join(toppings.select("topping_id", "topping_name"), "topping_id") \
        .groupBy("ids").agg(F.array_join(F.transform(F.array_sort(F.collect_list(entry)),
                                                     lambda e: e["topping_name"]), ", ")
                            .alias("names"))
    labelled = lines.select("order_id", "pizza_id", _list_key("exclusion_ids").alias("exclusion_ids"),
                            _list_key("extra_ids").alias("extra_ids")) \
        .join(names.select("pizza_id", "pizza_name"), "pizza_id") \
        .join(named.select(F.col("ids").alias("exclusion_ids"), F.col("names").alias("x")),
              "exclusion_ids", "left") \
        .join(named.select(F.col("ids").alias("extra_ids"), F.col("names").alias("a")),
              "extra_ids", "left")
    label = F.concat(
        F.col("pizza_name"),
        F.when(F.col("x") != "", F.concat(F.lit(" - Exclude "), F.col("x"))).otherwise(""),
        F.when(F.col("a") != "", F.concat(F.lit(" - Extra "), F.col("a"))).otherwise(""))
    return labelled.select("order_id", "pizza_id", label.alias("label"))


def extra_topping_pairs(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """How many lines ask for two extra toppings together, and the lift: how often that is, set
    against what chance would give.

    Lines with the same extras are counted before anything else, so popular choices cost no more
    than rare ones.
    """
    chosen = lines.where(F.size("extra_ids") > 0) \
        .groupBy(F.array_sort(F.array_distinct("extra_ids")).alias("ids")) \
        .agg(F.count("*").alias("n"))
    # What is left of a list once unknown ids are gone; ids stay in ascending order.
    known = chosen.select("ids", "n", F.explode("ids").alias("topping_id")) \
        .join(toppings.select("topping_id"), "topping_id", "left_semi") \
        .groupBy("ids", "n").agg(F.array_sort(F.collect_set("topping_id")).alias("known"))
    uses = known.select("n", F.explode("known").alias("topping_id")) \
        .groupBy("topping_id").agg(F.sum("n").alias("uses"))
    pairs = known.select("n", "known", F.posexplode("known").alias("pos", "topping_a")) \
        .select("n", "topping_a",
                F.explode(F.expr("slice(known, pos + 2, size(known))")).alias("topping_b")) \
        .groupBy("topping_a", "topping_b").agg(F.sum("n").alias("pizzas"))
    total = known.agg(F.sum("n").cast("double")).scalar()
    return pairs \
        .join(uses.select(F.col("topping_id").alias("topping_a"), F.col("uses").alias("uses_a")),
              "topping_a") \
        .join(uses.select(F.col("topping_id").alias("topping_b"), F.col("uses").alias("uses_b")),
              "topping_b") \
        .select("topping_a", "topping_b", "pizzas",
                (F.col("pizzas") * total / (F.col("uses_a").cast("double") * F.col("uses_b")))
                .alias("lift"))


def ingredients_used(lines: DataFrame, deliveries: DataFrame, recipes: DataFrame,
                     *keys: str) -> DataFrame:
    """Uses of each topping id in delivered pizzas, per value of the key columns of ``lines``.

    A line's ingredients are its recipe with every excluded id removed, plus its extras. They are
    exploded and summed with map-side partial aggregation; only per-topping sums shuffle.
    """
    # Identical lines of an order collapse to one weighted row before the join, so an order with
    # a great many repeated lines moves once per task.
    weighted = lines.groupBy("order_id", "pizza_id", "exclusion_ids", "extra_ids", *keys) \
        .agg(F.count("*").alias("n"))
    delivered = weighted.join(delivered_orders(deliveries), "order_id", "left_semi")
    with_recipe = delivered.join(recipes.select("pizza_id", "topping_ids"),
                                 "pizza_id", "left")
    kept = F.filter(F.coalesce(F.col("topping_ids"), F.array().cast("array<bigint>")),
                    lambda t: ~F.array_contains(F.col("exclusion_ids"), t))
    return with_recipe \
        .select(*keys, "n", F.explode(F.concat(kept, F.col("extra_ids"))).alias("topping_id")) \
        .groupBy(*keys, "topping_id").agg(F.sum("n").alias("uses"))


def ingredient_usage(lines: DataFrame, deliveries: DataFrame, recipes: DataFrame,
                     toppings: DataFrame) -> DataFrame:
    """How often each known topping went into delivered pizzas, after removals and additions."""
    return ingredients_used(lines, deliveries, recipes) \
        .join(toppings.select("topping_id", "topping_name"), "topping_id") \
        .select("topping_id", "topping_name", "uses").orderBy(F.desc("uses"), "topping_id")


def topping_changes_by_pizza(lines: DataFrame, names: DataFrame,
                             toppings: DataFrame) -> DataFrame:
    """Per menu item and known topping, how often it was added and removed."""
    tagged = F.concat(_tagged("exclusion_ids", "X"), _tagged("extra_ids", "A"))
    changes = _known_pizzas(lines, names).select("pizza_id", F.explode(tagged).alias("c")) \
        .select("pizza_id", "c.kind", "c.topping_id") \
        .join(toppings.select("topping_id"), "topping_id", "left_semi")
    return changes.groupBy("pizza_id", "topping_id").agg(
        F.count_if(F.col("kind") == "A").alias("added"),
        F.count_if(F.col("kind") == "X").alias("removed"))
