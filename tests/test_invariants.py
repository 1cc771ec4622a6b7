"""Relations that must hold between reports, on the smallest data set and the 'odd' copy."""

import pytest

from slicewise.plans import Inputs, reports


def total(df, col):
    return sum(r[col] or 0 for r in df.collect())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_reports_add_up(spark, request, folder):
    d = request.getfixturevalue(folder)
    pizzas = reports.pizza_count(spark, d).collect()[0]["pizzas"]
    assert total(reports.volume_by_hour(spark, d), "pizzas") == pizzas
    assert total(reports.volume_by_week(spark, d), "pizzas") == pizzas
    assert total(reports.volume_by_weekday(spark, d), "pizzas") == pizzas
    assert total(reports.weekday_hour_volume(spark, d), "pizzas") == pizzas

    lines = Inputs(spark, d).lines
    known = lines.join(Inputs(spark, d).names.select("pizza_id"), "pizza_id", "left_semi").count()
    assert total(reports.pizzas_by_type(spark, d), "ordered") == known
    assert total(reports.customer_pizza_mix(spark, d), "pizzas") == known
    assert reports.line_labels(spark, d).count() == known

    orders = reports.unique_orders(spark, d).collect()[0]["orders"]
    assert total(reports.order_size_distribution(spark, d), "orders") == orders

    revenue = reports.net_profit(spark, d).collect()[0]["revenue"] or 0
    assert total(reports.revenue_by_runner(spark, d), "revenue") == revenue
    assert total(reports.daily_revenue(spark, d), "revenue") == revenue
    assert total(reports.monthly_profit(spark, d), "revenue") == revenue
    assert total(reports.customer_summary(spark, d), "revenue") == revenue

    trips = Inputs(spark, d).deliveries.count()
    counts = reports.runner_order_counts(spark, d).collect()
    assert sum(r["cancelled"] + r["successful"] for r in counts) == trips
    assert total(reports.cancellation_breakdown(spark, d), "orders") == trips

    batch = Inputs(spark, d).raw.customerratings.count()
    stored = Inputs(spark, d).raw.stored_ratings.count()
    appended = reports.ratings_append(spark, d).count() - stored
    assert reports.rating_rejects(spark, d).count() + appended == batch
    shares = reports.rating_distribution(spark, d).collect()
    assert abs(sum(r["share"] for r in shares) - 1.0) < 1e-9
