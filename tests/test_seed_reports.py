"""Further reports on the service's original seed feeds. The answers were worked out by hand from
the 14 order lines and 10 trips in ``seed.py``."""

import datetime as dt

import pytest

from seed import write_feeds
from slicewise.plans import reports

JAN = dt.date(2020, 1, 1)
WEEK_1, WEEK_2 = dt.date(2019, 12, 29), dt.date(2020, 1, 5)


def day(number):
    return dt.date(2020, 1, number)


def at(text):
    return dt.datetime.fromisoformat(f"2020-01-{text}")


ANSWERS = {
    "missing_value_audit": ("table_name column_name spelling rows", [
        ("customer_orders", "exclusions", "empty", 4), ("customer_orders", "exclusions", "null_text", 5),
        ("customer_orders", "exclusions", "value", 5), ("customer_orders", "extras", "empty", 6),
        ("customer_orders", "extras", "null", 1), ("customer_orders", "extras", "null_text", 3),
        ("customer_orders", "extras", "value", 4), ("runner_orders", "pickup_time", "null_text", 2),
        ("runner_orders", "pickup_time", "value", 8), ("runner_orders", "distance", "null_text", 2),
        ("runner_orders", "distance", "value", 8), ("runner_orders", "duration", "null_text", 2),
        ("runner_orders", "duration", "value", 8), ("runner_orders", "cancellation", "empty", 2),
        ("runner_orders", "cancellation", "null", 3), ("runner_orders", "cancellation", "null_text", 3),
        ("runner_orders", "cancellation", "value", 2)]),
    "unknown_reference_ids": ("kind rows distinct_ids", [
        ("pizza", 0, 0), ("exclusion", 0, 0), ("extra", 0, 0), ("runner", 0, 0)]),
    "orphan_orders": ("order_id", []),
    "delivery_lookup": ("order_id runner_id pickup_time duration_min cancellation delivered", [
        (4, 2, at("04 13:53:03"), 40, None, True)]),
    "topping_lookup": ("topping_id topping_name", [(4, "Cheese")]),
    "weekday_hour_volume": ("weekday hour pizzas orders", [
        ("Wednesday", 18, 1, 1), ("Wednesday", 19, 1, 1), ("Wednesday", 21, 3, 3),
        ("Thursday", 23, 3, 2), ("Friday", 11, 1, 1), ("Saturday", 13, 3, 1), ("Saturday", 18, 2, 1)]),
    "order_size_distribution": ("pizzas orders delivered_orders", [(1, 7, 5), (2, 2, 2), (3, 1, 1)]),
    "customer_order_frequency": ("orders customers", [(1, 1), (2, 3), (3, 1)]),
    "approx_daily_customers": ("day customers", [
        (day(1), 1), (day(2), 1), (day(4), 1), (day(8), 3), (day(9), 1), (day(10), 1), (day(11), 1)]),
    "speed_by_distance_band": ("band_km orders avg_duration_min avg_km_per_hour", [
        (10, 3, 15.0, 140.2 / 3), (20, 4, 28.5, (37.5 + 400 / 9 + 35.1 + 93.6) / 4), (25, 1, 25.0, 60.0)]),
    "runner_monthly_speed": ("runner_id month orders avg_km_per_hour", [
        (1, JAN, 4, (37.5 + 400 / 9 + 40.2 + 60) / 4), (2, JAN, 3, 62.9), (3, JAN, 1, 40.0)]),
    "runner_weekly_deliveries": ("runner_id week_start deliveries km", [
        (1, WEEK_1, 3, 53.4), (1, WEEK_2, 1, 10), (2, WEEK_1, 1, 23.4), (2, WEEK_2, 2, 48.4),
        (3, WEEK_2, 1, 10)]),
    "runner_first_delivery_lag": ("runner_id first_delivery lag_days", [
        (1, day(1), -366), (2, day(4), -365), (3, day(8), -366), (4, None, None)]),
    "signup_cohort_activity": ("week_start runners active_runners delivered_orders", [
        (dt.date(2021, 1, 1), 2, 2, 7), (dt.date(2021, 1, 8), 1, 1, 1), (dt.date(2021, 1, 15), 1, 0, 0)]),
    "cancellation_breakdown": ("reason orders share", [
        ("delivered", 8, 0.8), ("restaurant cancellation", 1, 0.1), ("customer cancellation", 1, 0.1)]),
    "cancellation_rate_by_hour": ("hour orders cancelled cancelled_pct", [
        (11, 1, 1, 100.0), (13, 1, 0, 0.0), (18, 2, 0, 0.0), (19, 1, 0, 0.0), (21, 3, 1, 100 / 3),
        (23, 2, 0, 0.0)]),
    "prep_time_size_fit": ("orders slope intercept correlation", [(8, 8.25, 3.625, 33 / 1560 ** 0.5)]),
    "ingredient_usage": ("topping_id uses", [
        (1, 12), (2, 8), (3, 9), (4, 10), (5, 9), (6, 11), (7, 3), (8, 9), (9, 3), (10, 9), (11, 3),
        (12, 3)]),
    "topping_changes_by_pizza": ("pizza_id topping_id added removed", [
        (1, 1, 3, 0), (1, 2, 0, 1), (1, 4, 1, 3), (1, 5, 1, 0), (1, 6, 0, 1), (2, 1, 1, 0), (2, 4, 0, 1)]),
    "daily_revenue": ("day orders pizzas revenue", [
        (day(1), 2, 2, 24), (day(2), 1, 2, 22), (day(4), 1, 3, 34), (day(8), 2, 2, 22), (day(9), 1, 1, 12),
        (day(11), 1, 2, 24)]),
    "monthly_profit": ("month revenue runner_pay profit", [(JAN, 138, 43.56, 94.44)]),
    "top_customers_by_revenue": ("rank customer_id revenue", [
        (1, 104, 36), (2, 102, 34), (3, 103, 34), (4, 101, 24), (5, 105, 10)]),
    "pizza_revenue_mix": ("month pizza_name pizzas revenue", [
        (JAN, "Meatlovers", 9, 108), (JAN, "Vegetarian", 3, 30)]),
    "rating_rejects": ("order_id", []),
    "unrated_deliveries": ("order_id", []),
    "rating_distribution": ("rating ratings share", [
        (2, 1, 0.125), (3, 1, 0.125), (4, 3, 0.375), (5, 3, 0.375)]),
    "runner_avg_rating": ("runner_id rated_orders avg_rating", [(1, 4, 3.5), (2, 3, 14 / 3), (3, 1, 4.0)]),
    "customer_summary": (
        "customer_id orders pizzas delivered_orders revenue first_order last_order avg_rating", [
            (101, 3, 3, 2, 24, at("01 18:05:02"), at("08 21:03:13"), 3.5),
            (102, 2, 3, 2, 34, at("02 23:51:23"), at("09 23:54:33"), 3.0),
            (103, 2, 4, 1, 34, at("04 13:23:46"), at("10 11:22:59"), 5.0),
            (104, 2, 3, 2, 36, at("08 21:00:29"), at("11 18:34:49"), 4.5),
            (105, 1, 1, 1, 10, at("08 21:20:29"), at("08 21:20:29"), 5.0)]),
    "customer_favourite_pizza": ("customer_id pizza_id pizza_name pizzas", [
        (101, 1, "Meatlovers", 2), (102, 1, "Meatlovers", 2), (103, 1, "Meatlovers", 3),
        (104, 1, "Meatlovers", 3), (105, 2, "Vegetarian", 1)]),
    "runner_scorecard": ("runner_id orders delivered success_pct total_km revenue pay avg_rating", [
        (1, 4, 4, 100, 63.4, 70, 19.02, 3.5), (2, 4, 3, 75, 71.8, 56, 21.54, 14 / 3),
        (3, 2, 1, 50, 10, 12, 3.0, 4.0), (4, 0, 0, None, 0, 0, 0.0, None)]),
}


@pytest.fixture(scope="module")
def seed_dir(spark, tmp_path_factory):
    return write_feeds(str(tmp_path_factory.mktemp("seed")))


@pytest.mark.parametrize("report", ANSWERS)
def test_report(spark, seed_dir, report):
    columns, answer = ANSWERS[report]
    got = getattr(reports, report)(spark, seed_dir).select(*columns.split()).collect()
    assert len(got) == len(answer)
    for row, want in zip(sorted(map(tuple, got), key=key_text), sorted(answer, key=key_text), strict=True):
        for value, expected in zip(row, want, strict=True):
            if isinstance(expected, (int, float)) and not isinstance(expected, bool):
                assert float(value) == pytest.approx(expected)
            else:
                assert value == expected


def key_text(row):
    """Sorts rows by their first columns, which hold the key."""
    return [str(value) for value in row[:3]]
