"""Entry points: each reads a folder of raw feeds and returns one report as a DataFrame.

Every function takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet file per feed
(``customer_orders.parquet``, ``runner_orders.parquet``, ...). Cleaning is part of each plan,
so Catalyst prunes the columns a report does not need right at the scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.operators import (
    arrivals,
    cleaning,
    couriers,
    forecasts,
    ingredients,
    loyalty,
    orders,
    pricing,
    ratings,
    shifts,
    summaries,
    unusual,
)
from slicewise.plans.inputs import Inputs, release_dir, store_for
from slicewise.session import work_dir

# Loading, cleaning and lookups.


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the order lines and store them as the ``lines`` table."""
    return store_for(spark, data_dir).replace("lines", Inputs(spark, data_dir).lines)


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the courier trips and store them as the ``deliveries`` table."""
    return store_for(spark, data_dir).replace("deliveries", Inputs(spark, data_dir).deliveries)


def clean_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the recipes and store them as the ``recipes`` table."""
    return store_for(spark, data_dir).replace("recipes", Inputs(spark, data_dir).recipes)


def delivery_lookup(spark: SparkSession, data_dir: str, order_id: int = 4) -> DataFrame:
    """The cleaned trip of one order (default order 4), or no row."""
    return cleaning.delivery_lookup(Inputs(spark, data_dir).deliveries, order_id)


def topping_lookup(spark: SparkSession, data_dir: str, name: str = "Cheese") -> DataFrame:
    """Topping ids whose name matches, ignoring case and surrounding white space."""
    return cleaning.topping_lookup(Inputs(spark, data_dir).toppings, name)


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the dirty text columns of lines and trips spell missing values, before cleaning."""
    raw = Inputs(spark, data_dir).raw
    return cleaning.missing_value_audit(raw.customer_orders, raw.runner_orders)


def unknown_reference_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu items, toppings and couriers that lines and trips reference but the menu and
    courier tables do not know."""
    i = Inputs(spark, data_dir)
    return cleaning.unknown_reference_ids(i.lines, i.deliveries, i.names, i.toppings, i.runners)


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that have lines but no trip, or a trip but no lines."""
    raw = Inputs(spark, data_dir).raw
    return cleaning.orphan_orders(raw.customer_orders, raw.runner_orders)


# Order volume.


def pizza_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pizzas ordered, cancelled orders included."""
    return orders.pizza_count(Inputs(spark, data_dir).lines)


def unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct orders."""
    return orders.unique_orders(Inputs(spark, data_dir).lines)


def pizzas_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas per menu item, ordered and delivered."""
    i = Inputs(spark, data_dir)
    return orders.pizzas_by_type(i.lines, i.deliveries, i.names)


def customer_pizza_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas per customer and menu item, sorted by item name."""
    i = Inputs(spark, data_dir)
    return orders.customer_pizza_mix(i.lines, i.names)


def max_pizzas_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest order size, over all orders and over delivered ones."""
    i = Inputs(spark, data_dir)
    return orders.max_pizzas_per_order(i.lines, i.deliveries)


def customer_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, delivered pizzas with and without changes."""
    i = Inputs(spark, data_dir)
    return orders.customer_change_counts(i.lines, i.deliveries)


def pizzas_with_both_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas with both an exclusion and an extra, ordered and delivered."""
    i = Inputs(spark, data_dir)
    return orders.pizzas_with_both_changes(i.lines, i.deliveries)


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas per hour of day."""
    return orders.volume_by_hour(Inputs(spark, data_dir).lines)


def volume_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas per Sunday-start week number, years merged."""
    return orders.volume_by_week(Inputs(spark, data_dir).lines)


def volume_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas per day of the week."""
    return orders.volume_by_weekday(Inputs(spark, data_dir).lines)


def weekday_hour_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas and orders per weekday and hour of day."""
    return orders.weekday_hour_volume(Inputs(spark, data_dir).lines)


def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by number of pizzas, placed and delivered."""
    i = Inputs(spark, data_dir)
    return orders.order_size_distribution(i.lines, i.deliveries)


def customer_order_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by how many orders they placed."""
    return orders.customer_order_frequency(Inputs(spark, data_dir).lines)


def approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per day (HyperLogLog sketches)."""
    return orders.approx_daily_customers(Inputs(spark, data_dir).lines)


def customer_monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of each first-order month still ordering in later months."""
    return orders.customer_monthly_retention(Inputs(spark, data_dir).lines)


# Couriers and trips.


def runner_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per courier, cancelled and delivered orders."""
    return couriers.runner_order_counts(Inputs(spark, data_dir).deliveries)


def runner_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per courier, truncated whole percentage of orders delivered."""
    return couriers.runner_success_rate(Inputs(spark, data_dir).deliveries)


def weekly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courier sign-ups per Sunday-cut week, labelled from 2021-01-01."""
    return couriers.weekly_signups(Inputs(spark, data_dir).runners)


def weekly_signups_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courier sign-ups per seven-day period starting on 2021-01-01."""
    return couriers.weekly_signups_anchored(Inputs(spark, data_dir).runners)


def runner_avg_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per courier, mean ride time and mean time from order to pickup."""
    i = Inputs(spark, data_dir)
    return couriers.runner_avg_times(i.deliveries, i.lines)


def order_prep_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and preparation time of every order that was not cancelled."""
    i = Inputs(spark, data_dir)
    return couriers.order_prep_time(i.lines, i.deliveries)


def prep_time_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean preparation time per order size."""
    i = Inputs(spark, data_dir)
    return couriers.prep_time_by_size(i.lines, i.deliveries)


def prep_time_size_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line and correlation of preparation time against order size."""
    i = Inputs(spark, data_dir)
    return couriers.prep_time_size_fit(i.lines, i.deliveries)


def customer_avg_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, mean delivery distance weighted per pizza and per order."""
    i = Inputs(spark, data_dir)
    return couriers.customer_avg_distance(i.deliveries, i.lines)


def delivery_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest, shortest and spread of order-to-pickup times, and spread of ride times."""
    i = Inputs(spark, data_dir)
    return couriers.delivery_time_range(i.deliveries, i.lines)


def delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed of every delivered trip in km per minute."""
    return couriers.delivery_speed(Inputs(spark, data_dir).deliveries)


def speed_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean ride time and mean speed per 5 km distance band."""
    return couriers.speed_by_distance_band(Inputs(spark, data_dir).deliveries)


def runner_monthly_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per courier and month, mean speed of delivered trips."""
    return couriers.runner_monthly_speed(Inputs(spark, data_dir).deliveries)


def runner_weekly_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per courier and Sunday-start week, deliveries and km."""
    return couriers.runner_weekly_deliveries(Inputs(spark, data_dir).deliveries)


def runner_first_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each courier's sign-up to first delivery."""
    i = Inputs(spark, data_dir)
    return couriers.runner_first_delivery_lag(i.runners, i.deliveries)


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sign-up period, couriers, active couriers and their deliveries."""
    i = Inputs(spark, data_dir)
    return couriers.signup_cohort_activity(i.runners, i.deliveries)


def cancellation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per case-folded cancellation reason (or 'delivered') with shares."""
    return couriers.cancellation_breakdown(Inputs(spark, data_dir).deliveries)


def cancellation_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders cancelled per hour the order was placed."""
    i = Inputs(spark, data_dir)
    return couriers.cancellation_rate_by_hour(i.lines, i.deliveries)


def approx_prep_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per courier, approximate median and 90th percentile of order-to-pickup minutes."""
    i = Inputs(spark, data_dir)
    return couriers.approx_prep_time_quantiles(i.deliveries, i.lines)


def cancellation_reasons_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled orders per courier and case-folded reason."""
    return couriers.cancellation_reasons_by_runner(Inputs(spark, data_dir).deliveries)


def runner_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered trips far slower than the courier's usual time for their distance band."""
    return couriers.runner_duration_outliers(Inputs(spark, data_dir).deliveries)


# Ingredients.


def standard_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each menu item's recipe, one row per known standard topping."""
    i = Inputs(spark, data_dir)
    return ingredients.standard_ingredients(i.names, i.recipes, i.toppings)


def top_extra(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The most requested extra topping(s), ties to the smaller id."""
    i = Inputs(spark, data_dir)
    return ingredients.top_extra(i.lines, i.toppings, k)


def top_exclusion(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The most requested excluded topping(s), ties to the smaller id."""
    i = Inputs(spark, data_dir)
    return ingredients.top_exclusion(i.lines, i.toppings, k)


def order_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per order and menu item listing removed and added toppings."""
    i = Inputs(spark, data_dir)
    return ingredients.order_labels(i.lines, i.names, i.toppings)


def line_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """A readable label for every pizza line."""
    i = Inputs(spark, data_dir)
    return ingredients.line_labels(i.lines, i.names, i.toppings)


def ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each topping went into delivered pizzas, after removals and additions."""
    i = Inputs(spark, data_dir)
    return ingredients.ingredient_usage(i.lines, i.deliveries, i.recipes, i.toppings)


def topping_changes_by_pizza(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per menu item and topping, how often it was added and removed."""
    i = Inputs(spark, data_dir)
    return ingredients.topping_changes_by_pizza(i.lines, i.names, i.toppings)


# Pricing and profit.


def revenue_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu price of delivered pizzas per courier."""
    i = Inputs(spark, data_dir)
    return pricing.revenue_by_runner(i.lines, i.deliveries)


def line_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line priced plainly, with a cheese surcharge, and with a surcharge per extra."""
    i = Inputs(spark, data_dir)
    return pricing.line_prices(i.lines, i.toppings)


def runner_gross_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per courier, delivered pizza prices plus a per-km charge counted per pizza."""
    i = Inputs(spark, data_dir)
    return pricing.runner_gross_total(i.lines, i.deliveries)


def net_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, courier mileage pay and the profit left."""
    i = Inputs(spark, data_dir)
    return pricing.net_profit(i.lines, i.deliveries)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders, pizzas and revenue per day of ordering."""
    i = Inputs(spark, data_dir)
    return pricing.daily_revenue(i.lines, i.deliveries)


def monthly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, courier pay and profit per month of ordering."""
    i = Inputs(spark, data_dir)
    return pricing.monthly_profit(i.lines, i.deliveries)


def top_customers_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The customers with the most delivered revenue, ranked (default top 10)."""
    i = Inputs(spark, data_dir)
    return pricing.top_customers_by_revenue(i.lines, i.deliveries, k)


def pizza_revenue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered pizzas and revenue per menu item and month."""
    i = Inputs(spark, data_dir)
    return pricing.pizza_revenue_mix(i.lines, i.deliveries, i.names)


# Ratings.


def ratings_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the rating batch and append the accepted ratings to the stored ratings table.

    The table starts as a copy of the ``stored_ratings`` feed; each batch is then written apart and
    under its own name, so running the job again with the same batch appends nothing.
    """
    work_dir(spark)
    return Inputs(spark, data_dir).append_ratings()


def rating_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the batch rows the append does not use, with reasons, as ``rating_rejects``."""
    i = Inputs(spark, data_dir)
    work_dir(spark)
    rejects = ratings.rating_rejects(i.raw.customerratings, i.stored_ratings, i.deliveries)
    return store_for(spark, data_dir).replace("rating_rejects", rejects)


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-rated-order report and store it as ``delivery_report``."""
    i = Inputs(spark, data_dir)
    report = ratings.delivery_report(i.lines, i.deliveries, i.ratings)
    return store_for(spark, data_dir).replace("delivery_report", report)


def unrated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders that still have no rating."""
    i = Inputs(spark, data_dir)
    return ratings.unrated_deliveries(i.lines, i.deliveries, i.ratings)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per score with each score's share."""
    return ratings.rating_distribution(Inputs(spark, data_dir).ratings)


def runner_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per courier, rated orders and mean rating."""
    i = Inputs(spark, data_dir)
    return ratings.runner_avg_rating(i.ratings, i.deliveries)


# Summaries.


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer: orders, pizzas, deliveries, revenue, first and last order and
    mean rating."""
    i = Inputs(spark, data_dir)
    return summaries.customer_summary(i.lines, i.deliveries, i.ratings)


def customer_favourite_pizza(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most ordered menu item."""
    i = Inputs(spark, data_dir)
    return summaries.customer_favourite_pizza(i.lines, i.names)


def runner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per courier: volume, success rate, km, revenue, pay and mean rating."""
    i = Inputs(spark, data_dir)
    return summaries.runner_scorecard(i.runners, i.deliveries, i.lines, i.ratings)


# Staffing, arrivals and forecasts.


def runner_shift_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per courier and hour of pickup, how many trips were in flight at once."""
    return shifts.runner_shift_load(Inputs(spark, data_dir).deliveries)


def runner_work_sessions(spark: SparkSession, data_dir: str, break_min: int = 240) -> DataFrame:
    """Each courier's stretches of work, separated by breaks of more than ``break_min`` minutes."""
    return shifts.runner_work_sessions(Inputs(spark, data_dir).deliveries, break_min)


def extra_topping_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra toppings that customers ask for together on one pizza."""
    i = Inputs(spark, data_dir)
    return ingredients.extra_topping_pairs(i.lines, i.toppings)


def reorder_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers take to order again, with those who have not returned yet counted in."""
    return loyalty.reorder_time_curve(Inputs(spark, data_dir).lines)


def unusual_hours(spark: SparkSession, data_dir: str, weeks: int = 12, times: float = 6) -> DataFrame:
    """Orders per hour beside the usual number for that weekday and hour."""
    return unusual.unusual_hours(Inputs(spark, data_dir).lines, weeks, times)


def late_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose lines were received after those of later-placed orders, with the delay."""
    i = Inputs(spark, data_dir)
    return arrivals.late_order_arrivals(i.lines, i.raw.line_receipts)


def incremental_daily_volume(spark: SparkSession, data_dir: str,
                             since: str = "2021-12-31 00:00:00") -> DataFrame:
    """Load the order lines received since a time into the stored daily volumes, and report the
    days that changed. Loading the same lines again stores and reports the same."""
    i = Inputs(spark, data_dir)
    store = store_for(spark, data_dir)
    volumes = arrivals.order_volumes(i.lines, i.raw.line_receipts, since)
    older = store.replace("daily_volume_before", arrivals.daily_volume(volumes))
    changes = store.replace("daily_volume_changes", arrivals.volume_changes(volumes, older))
    store.replace("daily_volume", arrivals.apply_changes(older, changes))
    return changes


def ingredient_demand_forecast(spark: SparkSession, data_dir: str, start: str = "2021-12-01",
                               weeks: int = 4) -> DataFrame:
    """Forecast use of each ingredient in the coming weeks, beside what was used."""
    i = Inputs(spark, data_dir)
    return forecasts.ingredient_demand_forecast(i.lines, i.deliveries, i.recipes, i.toppings,
                                                start, weeks)


def delivery_eta(spark: SparkSession, data_dir: str, since: str = "2021-10-01") -> DataFrame:
    """Estimated and actual minutes from placing to the door for orders placed since a day, as
    learned from all earlier orders. The trained estimator is kept in the work folder.

    Training reads its orders many times, so their times are worked out and stored once."""
    i = Inputs(spark, data_dir)
    times = store_for(spark, data_dir).replace(
        "delivery_times", forecasts.delivery_times(i.lines, i.deliveries))
    is_test = F.col("placed") >= F.lit(since).cast("timestamp_ntz")
    earlier, later = times.where(~is_test), times.where(is_test)
    if earlier.isEmpty():
        return later.select("order_id", "actual_min", F.lit(None).cast("double").alias("eta_min"))
    model = forecasts.train_eta(earlier)
    model.save(f"{release_dir(spark)}/delivery-eta/{uuid.uuid4().hex}")
    return forecasts.estimate_eta(later, model)
