"""Courier and trip reports over the cleaned deliveries.

Times from order to pickup are counted in minute boundaries (both times truncated to the minute,
then subtracted). Lines enter these reports only as per-order summaries (see ``facts``), so the
per-line gap of an order is derived from its line minute statistics without a line-grain join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.functions.numbers import metres, round_ratio
from slicewise.functions.time import (
    anchored_period_start,
    date_literal,
    minute_index,
    sunday_on_or_before,
    sunday_weeks_between,
)
from slicewise.operators.facts import order_facts
from slicewise.session import work_dir

DEFAULT_ANCHOR = dt.date(2021, 1, 1)


def runner_order_counts(deliveries: DataFrame) -> DataFrame:
    """Each courier's orders by outcome."""
    return deliveries.groupBy("runner_id").agg(
        F.count_if(~F.col("delivered")).alias("cancelled"),
        F.count_if("delivered").alias("successful"))


def runner_success_rate(deliveries: DataFrame) -> DataFrame:
    """Whole percentage of each courier's orders that were delivered, truncated."""
    return deliveries.groupBy("runner_id").agg(
        F.floor(F.count_if("delivered") * 100 / F.count("*")).cast("bigint").alias("success_pct"))


def weekly_signups(runners: DataFrame, anchor: dt.date | str = DEFAULT_ANCHOR) -> DataFrame:
    """Sign-ups per Sunday-cut week, each week labelled as the anchor plus whole weeks."""
    a = date_literal(anchor)
    d = F.col("registration_date")
    label = F.date_add(a, sunday_weeks_between(a, d) * 7)
    return runners.where(d.isNotNull()).groupBy(label.alias("week_label")) \
        .agg(F.count("*").alias("signups"))


def weekly_signups_anchored(runners: DataFrame,
                            anchor: dt.date | str = DEFAULT_ANCHOR) -> DataFrame:
    """Sign-ups per seven-day period starting on the anchor date."""
    d = F.col("registration_date")
    start = anchored_period_start(date_literal(anchor), d)
    return runners.where(d.isNotNull()).groupBy(start.alias("week_start")) \
        .agg(F.count("*").alias("signups"))


def _delivered_with_lines(deliveries: DataFrame, lines: DataFrame, how: str) -> DataFrame:
    delivered = deliveries.where(F.col("delivered"))
    return delivered.join(order_facts(lines), "order_id", how)


def _order_gap():
    """Minutes from the order's earliest line to pickup."""
    return minute_index(F.col("pickup_time")) - F.col("first_minute")


def runner_avg_times(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Per courier: truncated mean ride time, and mean order-to-pickup gap (2 places)."""
    joined = _delivered_with_lines(deliveries, lines, "left")
    gap = _order_gap()
    return joined.groupBy("runner_id").agg(
        F.floor(F.sum("duration_min") / F.count("duration_min")).cast("bigint")
        .alias("avg_duration_min"),
        round_ratio(F.sum(gap), F.count(gap)).alias("avg_pickup_min"))


def order_prep_time(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Size and truncated mean line gap of each order that is not cancelled.

    Orders with no trip stay, with a NULL time. The sum of the lines' gaps is
    ``pizzas * pickup_minute - sum(line minutes)``, so no line-grain join is needed.
    """
    facts = order_facts(lines)
    trips = deliveries.select("order_id", "pickup_time", "delivered")
    joined = facts.join(trips, "order_id", "left") \
        .where(F.col("delivered").isNull() | F.col("delivered"))
    gap_sum = F.col("pizzas") * minute_index(F.col("pickup_time")) - F.col("minute_sum")
    # Truncation toward zero of gap_sum / pizzas.
    prep = F.when(gap_sum >= 0, F.floor(gap_sum / F.col("pizzas"))) \
        .otherwise(-F.floor(-gap_sum / F.col("pizzas")))
    return joined.select("order_id", "pizzas", prep.cast("bigint").alias("prep_min"))


def prep_time_by_size(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders and mean preparation time (2 places) per order size, sorted by size."""
    prep = order_prep_time(lines, deliveries).where(F.col("prep_min").isNotNull())
    return prep.groupBy("pizzas").agg(
        F.count("*").alias("orders"),
        round_ratio(F.sum("prep_min"), F.count("prep_min")).alias("avg_prep_min")) \
        .orderBy("pizzas")


def prep_time_size_fit(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Least-squares line of preparation minutes against order size, with correlation."""
    prep = order_prep_time(lines, deliveries).where(F.col("prep_min").isNotNull())
    x = F.col("pizzas").cast("double")
    y = F.col("prep_min").cast("double")
    stats = prep.agg(
        F.count("*").alias("orders"),
        F.covar_pop(x, y).alias("cxy"), F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"),
        F.avg(x).alias("mx"), F.avg(y).alias("my"),
        (F.min(x) < F.max(x)).alias("x_varies"), (F.min(y) < F.max(y)).alias("y_varies"))
    # Variances merged from several tasks can miss zero by rounding, so the extremes decide.
    slope = F.when(F.col("x_varies"), F.col("cxy") / F.col("vx"))
    return stats.select(
        "orders",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(F.col("x_varies") & F.col("y_varies"),
               F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy"))).alias("correlation"))


def customer_avg_distance(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Mean delivery distance per customer, weighted per pizza and per order (2 places).

    Delivered orders without lines form one group with a NULL customer, weighted per order.
    """
    per_customer_order = lines.groupBy("order_id", "customer_id").agg(F.count("*").alias("n"))
    delivered = deliveries.where(F.col("delivered")).select("order_id", "distance_km")
    joined = delivered.join(per_customer_order, "order_id", "left")
    m = metres(F.col("distance_km"))
    weight = F.coalesce(F.col("n"), F.lit(1))
    known = F.col("distance_km").isNotNull()
    return joined.groupBy("customer_id").agg(
        round_ratio(F.sum(m * weight), F.sum(F.when(known, weight)) * 1000)
        .alias("avg_km_per_pizza"),
        round_ratio(F.sum(m), F.count(m) * 1000).alias("avg_km_per_order"))


def delivery_time_range(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Extremes and spread of line gaps over delivered orders, and spread of ride times."""
    joined = _delivered_with_lines(deliveries, lines, "left")
    pickup = minute_index(F.col("pickup_time"))
    stats = joined.agg(
        F.max(pickup - F.col("first_minute")).alias("max_pickup_min"),
        F.min(pickup - F.col("last_minute")).alias("min_pickup_min"),
        (F.max("duration_min") - F.min("duration_min")).cast("bigint")
        .alias("duration_range_min"))
    return stats.select(
        F.col("max_pickup_min").cast("bigint").alias("max_pickup_min"),
        F.col("min_pickup_min").cast("bigint").alias("min_pickup_min"),
        (F.col("max_pickup_min") - F.col("min_pickup_min")).cast("bigint")
        .alias("pickup_range_min"),
        "duration_range_min")


def delivery_speed(deliveries: DataFrame) -> DataFrame:
    """Speed of every delivered trip in km per minute, rounded half up to 2 places."""
    return deliveries.where(F.col("delivered")).select(
        "order_id", "runner_id",
        round_ratio(metres(F.col("distance_km")), F.col("duration_min").cast("bigint") * 1000)
        .alias("km_per_min"))


def _km_per_hour():
    return F.col("distance_km").cast("double") * 60 / F.col("duration_min")


def _timed_trips(deliveries: DataFrame) -> DataFrame:
    return deliveries.where(F.col("delivered") & F.col("distance_km").isNotNull()
                            & (F.col("duration_min") > 0))


def speed_by_distance_band(deliveries: DataFrame, band_km: int = 5) -> DataFrame:
    """Trip count, mean ride time and mean speed per distance band."""
    band = (F.floor(F.col("distance_km") / band_km) * band_km).cast("int")
    return _timed_trips(deliveries).groupBy(band.alias("band_km")).agg(
        F.count("*").alias("orders"),
        F.avg("duration_min").alias("avg_duration_min"),
        F.avg(_km_per_hour()).alias("avg_km_per_hour"))


def runner_monthly_speed(deliveries: DataFrame) -> DataFrame:
    """Each courier's mean speed per month of pickup."""
    trips = _timed_trips(deliveries).where(F.col("pickup_time").isNotNull())
    month = F.trunc(F.to_date("pickup_time"), "month")
    return trips.groupBy("runner_id", month.alias("month")).agg(
        F.count("*").alias("orders"), F.avg(_km_per_hour()).alias("avg_km_per_hour"))


def runner_weekly_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each courier's deliveries and km per Sunday-start week of pickup."""
    trips = deliveries.where(F.col("delivered") & F.col("pickup_time").isNotNull())
    return trips.groupBy("runner_id",
                         sunday_on_or_before(F.col("pickup_time")).alias("week_start")).agg(
        F.count("*").alias("deliveries"), F.sum("distance_km").alias("km"))


def runner_first_delivery_lag(runners: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Days from sign-up to first delivery for every registered courier."""
    first = deliveries.where(F.col("delivered") & F.col("pickup_time").isNotNull()) \
        .groupBy("runner_id").agg(F.min(F.to_date("pickup_time")).alias("first_delivery"))
    registered = runners.where(F.col("registration_date").isNotNull()) \
        .select("runner_id", "registration_date")
    return registered.join(first, "runner_id", "left").select(
        "runner_id", "registration_date", "first_delivery",
        F.datediff("first_delivery", "registration_date").alias("lag_days"))


def signup_cohort_activity(runners: DataFrame, deliveries: DataFrame,
                           anchor: dt.date | str = DEFAULT_ANCHOR) -> DataFrame:
    """Per sign-up period: couriers, couriers with a delivery, and their deliveries."""
    per_runner = deliveries.where(F.col("delivered")).groupBy("runner_id") \
        .agg(F.count("*").alias("delivered_orders"))
    cohorts = runners.where(F.col("registration_date").isNotNull()).select(
        "runner_id",
        anchored_period_start(date_literal(anchor), F.col("registration_date"))
        .alias("week_start"))
    joined = cohorts.join(per_runner, "runner_id", "left")
    return joined.groupBy("week_start").agg(
        F.count("*").alias("runners"),
        F.count("delivered_orders").alias("active_runners"),
        F.coalesce(F.sum("delivered_orders"), F.lit(0)).cast("bigint").alias("delivered_orders"))


def cancellation_breakdown(deliveries: DataFrame) -> DataFrame:
    """Orders per cancellation reason (case-folded), or 'delivered', with each share."""
    reason = F.coalesce(F.lower("cancellation"), F.lit("delivered"))
    # The per-reason counts are checkpointed (one row per reason), so the total and the shares
    # read them instead of deduplicating the trips twice.
    work_dir(deliveries.sparkSession)
    counts = deliveries.groupBy(reason.alias("reason")).agg(F.count("*").alias("orders")) \
        .checkpoint(eager=True)
    total = counts.select(F.sum("orders")).scalar()
    return counts.select("reason", "orders", (F.col("orders") / total).alias("share"))


def cancellation_rate_by_hour(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Share of orders cancelled per hour the order was placed."""
    placed = lines.groupBy("order_id").agg(F.min("order_time").alias("placed"))
    joined = placed.join(deliveries.select("order_id", "delivered"), "order_id")
    return joined.groupBy(F.hour("placed").alias("hour")).agg(
        F.count("*").alias("orders"), F.count_if(~F.col("delivered")).alias("cancelled")) \
        .withColumn("cancelled_pct", F.col("cancelled") * 100.0 / F.col("orders"))


def approx_prep_time_quantiles(deliveries: DataFrame, lines: DataFrame,
                               accuracy: int = 10_000) -> DataFrame:
    """Per courier, order count and approximate median and 90th percentile of order gaps.

    ``percentile_approx`` keeps a bounded sketch per courier and task, so a courier with a large
    share of all trips costs no more than one with a few.
    """
    joined = _delivered_with_lines(deliveries, lines, "inner") \
        .where(F.col("pickup_time").isNotNull())
    gap = _order_gap()
    return joined.groupBy("runner_id").agg(
        F.count("*").alias("orders"),
        F.percentile_approx(gap, 0.5, accuracy).cast("bigint").alias("p50_min"),
        F.percentile_approx(gap, 0.9, accuracy).cast("bigint").alias("p90_min"))


def cancellation_reasons_by_runner(deliveries: DataFrame) -> DataFrame:
    """Cancelled orders per courier and reason (case-folded), to see who is hit by restaurant,
    customer or courier cancellations."""
    cancelled = deliveries.where(~F.col("delivered"))
    return cancelled.groupBy("runner_id", F.lower("cancellation").alias("reason")) \
        .agg(F.count("*").alias("orders"))


def runner_duration_outliers(deliveries: DataFrame, band_km: int = 5,
                             deviations: float = 3.0) -> DataFrame:
    """Delivered trips whose ride time is more than ``deviations`` standard deviations above the
    mean ride time of the same courier and distance band.

    The per-(courier, band) statistics are an aggregation with a map-side partial step, joined
    back to the trips on their keys; no window collects a courier's trips into one task.
    """
    trips = _timed_trips(deliveries).select(
        "order_id", "runner_id", "duration_min",
        (F.floor(F.col("distance_km") / band_km) * band_km).cast("int").alias("band_km"))
    stats = trips.groupBy(F.col("runner_id").alias("stat_runner"),
                          F.col("band_km").alias("stat_band")).agg(
        F.avg("duration_min").alias("band_mean_min"),
        F.stddev_pop("duration_min").alias("band_sd_min"))
    keys = F.col("runner_id").eqNullSafe(F.col("stat_runner")) & \
        (F.col("band_km") == F.col("stat_band"))
    joined = trips.join(stats, keys).select(
        "order_id", "runner_id", "band_km", "duration_min", "band_mean_min", "band_sd_min")
    limit = F.col("band_mean_min") + F.lit(deviations) * F.col("band_sd_min")
    return joined.where((F.col("band_sd_min") > 0) & (F.col("duration_min") > limit))
