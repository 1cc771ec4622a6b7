"""Reports on the service's original seed feeds, against hand-checked answers."""

import datetime as dt

import pytest

from seed import write_feeds
from slicewise.plans import refresh, reports


@pytest.fixture(scope="module")
def seed_dir(spark, tmp_path_factory):
    return write_feeds(str(tmp_path_factory.mktemp("seed")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in (cols or df.columns)) for r in df.collect())


def test_counts(spark, seed_dir):
    assert rows(reports.pizza_count(spark, seed_dir)) == [(14,)]
    assert rows(reports.unique_orders(spark, seed_dir)) == [(10,)]
    assert rows(reports.runner_order_counts(spark, seed_dir)) == [(1, 0, 4), (2, 1, 3), (3, 1, 1)]
    assert rows(reports.pizzas_by_type(spark, seed_dir)) == [("Meatlovers", 10, 9),
                                                             ("Vegetarian", 4, 3)]
    assert rows(reports.max_pizzas_per_order(spark, seed_dir)) == [(3, 3)]
    assert rows(reports.customer_change_counts(spark, seed_dir)) == [
        (101, 0, 2), (102, 0, 3), (103, 3, 0), (104, 2, 1), (105, 1, 0)]
    assert rows(reports.pizzas_with_both_changes(spark, seed_dir)) == [(2, 1)]
    assert rows(reports.volume_by_hour(spark, seed_dir)) == [
        (11, 1), (13, 3), (18, 3), (19, 1), (21, 3), (23, 3)]
    assert rows(reports.volume_by_week(spark, seed_dir)) == [(1, 7), (2, 7)]
    assert rows(reports.volume_by_weekday(spark, seed_dir)) == sorted(
        [("Wednesday", 5), ("Thursday", 3), ("Friday", 1), ("Saturday", 5)])


def test_customer_pizza_mix_sorted_by_name(spark, seed_dir):
    out = [tuple(r) for r in reports.customer_pizza_mix(spark, seed_dir).collect()]
    assert [r[1] for r in out] == sorted(r[1] for r in out)
    assert sorted(out) == sorted([
        (101, "Meatlovers", 2), (102, "Meatlovers", 2), (103, "Meatlovers", 3),
        (104, "Meatlovers", 3), (101, "Vegetarian", 1), (102, "Vegetarian", 1),
        (103, "Vegetarian", 1), (105, "Vegetarian", 1)])


def test_courier_reports(spark, seed_dir):
    d = dt.date
    assert rows(reports.weekly_signups(spark, seed_dir)) == [
        (d(2021, 1, 1), 1), (d(2021, 1, 8), 2), (d(2021, 1, 15), 1)]
    assert rows(reports.weekly_signups_anchored(spark, seed_dir)) == [
        (d(2021, 1, 1), 2), (d(2021, 1, 8), 1), (d(2021, 1, 15), 1)]
    assert rows(reports.runner_avg_times(spark, seed_dir)) == [
        (1, 22, 14.25), (2, 26, 20.33), (3, 15, 10.0)]
    assert rows(reports.order_prep_time(spark, seed_dir)) == [
        (1, 1, 10), (2, 1, 10), (3, 2, 21), (4, 3, 30), (5, 1, 10), (7, 1, 10), (8, 1, 21),
        (10, 2, 16)]
    assert rows(reports.prep_time_by_size(spark, seed_dir)) == [
        (1, 5, 12.2), (2, 2, 18.5), (3, 1, 30.0)]
    assert rows(reports.customer_avg_distance(spark, seed_dir)) == [
        (101, 20.0, 20.0), (102, 16.73, 18.4), (103, 23.4, 23.4), (104, 10.0, 10.0),
        (105, 25.0, 25.0)]
    assert rows(reports.delivery_time_range(spark, seed_dir)) == [(30, 10, 20, 30)]
    assert rows(reports.delivery_speed(spark, seed_dir)) == [
        (1, 1, 0.63), (2, 1, 0.74), (3, 1, 0.67), (4, 2, 0.59), (5, 3, 0.67), (7, 2, 1.0),
        (8, 2, 1.56), (10, 1, 1.0)]
    assert rows(reports.runner_success_rate(spark, seed_dir)) == [(1, 100), (2, 75), (3, 50)]


def test_ingredient_reports(spark, seed_dir):
    assert reports.standard_ingredients(spark, seed_dir).count() == 14
    assert rows(reports.top_extra(spark, seed_dir)) == [("Bacon", 1, 4)]
    assert rows(reports.top_exclusion(spark, seed_dir)) == [("Cheese", 4, 4)]
    labels = {(r["order_id"], r["pizza_name"]): r["label"]
              for r in reports.order_labels(spark, seed_dir).collect()}
    assert len(labels) == 12
    assert labels[(1, "Meatlovers")] == "Meatlovers  "
    assert labels[(4, "Meatlovers")] == "Meatlovers  Exclude-Cheese"
    assert labels[(5, "Meatlovers")] == "Meatlovers  ,  Extra Bacon"
    assert labels[(10, "Meatlovers")] == \
        "Meatlovers  Exclude-BBQ Sauce,Mushrooms,  Extra Bacon,Cheese"
    line = [(r["order_id"], r["label"]) for r in reports.line_labels(spark, seed_dir).collect()]
    assert len(line) == 14
    assert (1, "Meatlovers") in line
    assert line.count((4, "Meatlovers - Exclude Cheese")) == 2
    assert (5, "Meatlovers - Extra Bacon") in line
    assert (9, "Meatlovers - Exclude Cheese - Extra Bacon, Chicken") in line


def test_pricing_and_ratings(spark, seed_dir):
    assert rows(reports.revenue_by_runner(spark, seed_dir)) == [(1, 70), (2, 56), (3, 12)]
    prices = reports.line_prices(spark, seed_dir).collect()
    assert len(prices) == 14
    assert sum(r["base_price"] for r in prices) == 160
    assert sum(r["price_with_cheese"] for r in prices) == 161
    assert sum(r["price_with_extras"] for r in prices) == 166
    gross = rows(reports.runner_gross_total(spark, seed_dir))
    assert [(r, round(t, 2)) for r, t in gross] == [(1, 96.04), (2, 91.58), (3, 15.0)]
    (rev, pay, profit), = rows(reports.net_profit(spark, seed_dir))
    assert (rev, round(pay, 2), round(profit, 2)) == (138, 43.56, 94.44)
    appended = rows(reports.ratings_append(spark, seed_dir), "rating_id", "order_id")
    assert appended == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 7), (7, 8), (8, 10)]
    report = rows(reports.delivery_report(spark, seed_dir), "customer_id", "order_id",
                  "runner_id", "rating", "pickup_min", "duration_min", "distance_km",
                  "km_per_hour", "pizzas")
    assert [(a, b, c, e, f, g, float(h), i, j) for a, b, c, e, f, g, h, i, j in report] == [
        (101, 1, 1, 3, 10, 32, 20.0, 37.5, 1), (101, 2, 1, 4, 10, 27, 20.0, 44.44, 1),
        (102, 3, 1, 2, 21, 20, 13.4, 40.2, 2), (102, 8, 2, 4, 21, 15, 23.4, 93.6, 1),
        (103, 4, 2, 5, 30, 40, 23.4, 35.1, 3), (104, 5, 3, 4, 10, 15, 10.0, 40.0, 1),
        (104, 10, 1, 5, 16, 10, 10.0, 60.0, 2), (105, 7, 2, 5, 10, 25, 25.0, 60.0, 1)]


def test_nightly_refresh_counts(spark, seed_dir, tmp_path):
    out = dict(rows(refresh.nightly_refresh(spark, seed_dir, str(tmp_path / "store"))))
    assert out == {"lines": 14, "deliveries": 10, "recipes": 2, "ratings": 8,
                   "delivery_report": 8}
