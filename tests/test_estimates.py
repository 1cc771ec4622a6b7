"""Estimating reports against exact answers computed with plain DataFrame code."""

import math

import pytest

from pyspark.sql import functions as F

from slicewise.plans import Inputs, reports
from slicewise.functions import minute_index


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_daily_customer_estimates_are_within_bounds(spark, request, folder):
    small_dir = request.getfixturevalue(folder)
    lines = Inputs(spark, small_dir).lines
    exact = dict(tuple(r) for r in lines.groupBy(F.to_date("order_time")).agg(
        F.count_distinct("customer_id")).collect())
    estimate = dict(tuple(r) for r in reports.approx_daily_customers(spark, small_dir).collect())
    assert set(estimate) == set(exact)
    errors = [abs(estimate[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_prep_time_quantiles_are_within_rank_bounds(spark, request, folder):
    small_dir = request.getfixturevalue(folder)
    i = Inputs(spark, small_dir)
    placed = i.lines.groupBy("order_id").agg(F.min("order_time").alias("placed"))
    gaps = i.deliveries.where("delivered and pickup_time is not null").join(placed, "order_id") \
        .select("runner_id", (minute_index(F.col("pickup_time")) - minute_index(F.col("placed")))
                .alias("gap"))
    values: dict = {}
    for r in gaps.collect():
        values.setdefault(r["runner_id"], []).append(r["gap"])
    out = {r["runner_id"]: r for r in reports.approx_prep_time_quantiles(spark, small_dir).collect()}
    assert set(out) == set(values)
    for runner, vals in values.items():
        vals.sort()
        n = len(vals)
        assert out[runner]["orders"] == n
        slack = 0.01 * n + 1
        for q, col in ((0.5, "p50_min"), (0.9, "p90_min")):
            target = math.ceil(q * n)
            ranks = [k + 1 for k, v in enumerate(vals) if v == out[runner][col]]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_size_fit_matches_closed_form(spark, small_dir):
    prep = reports.order_prep_time(spark, small_dir).where("prep_min is not null").collect()
    xs = [r["pizzas"] for r in prep]
    ys = [r["prep_min"] for r in prep]
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    sxx = sum((x - mx) ** 2 for x in xs)
    sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    syy = sum((y - my) ** 2 for y in ys)
    (row,) = reports.prep_time_size_fit(spark, small_dir).collect()
    assert row["orders"] == n
    assert math.isclose(row["slope"], sxy / sxx, rel_tol=1e-9)
    assert math.isclose(row["intercept"], my - sxy / sxx * mx, rel_tol=1e-9, abs_tol=1e-9)
    assert math.isclose(row["correlation"], sxy / math.sqrt(sxx * syy), rel_tol=1e-9)


def test_duration_outliers_match_a_direct_computation(spark, small_dir):
    import statistics

    trips = [r for r in Inputs(spark, small_dir).deliveries.collect()
             if r["delivered"] and r["distance_km"] is not None and (r["duration_min"] or 0) > 0]
    groups: dict = {}
    for r in trips:
        groups.setdefault((r["runner_id"], int(r["distance_km"] // 5) * 5), []).append(r)
    expected = set()
    for key, rows in groups.items():
        durations = [r["duration_min"] for r in rows]
        mean, sd = statistics.fmean(durations), statistics.pstdev(durations)
        expected |= {r["order_id"] for r in rows if sd > 0 and r["duration_min"] > mean + 3 * sd}
    got = {r["order_id"] for r in reports.runner_duration_outliers(spark, small_dir).collect()}
    assert got == expected and got
