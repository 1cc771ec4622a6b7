"""Physical plans: no Python in the plans, filters reach the scan, scans read only the needed
columns, and results do not depend on partitioning."""

import pytest

from oracle import normalise
from slicewise.plans import reports

PLANNED = ["pizza_count", "pizzas_by_type", "customer_change_counts", "runner_avg_times",
           "order_prep_time", "customer_avg_distance", "order_labels", "line_labels",
           "ingredient_usage", "revenue_by_runner", "net_profit", "customer_summary",
           "runner_scorecard", "unknown_reference_ids", "approx_prep_time_quantiles"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_in_plan(spark, small_dir, name):
    plan = plan_text(getattr(reports, name)(spark, small_dir))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_lookup_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = plan_text(reports.delivery_lookup(spark, small_dir))
    assert "PushedFilters: [IsNotNull(order_id), EqualTo(order_id,4)]" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(reports.volume_by_hour(spark, small_dir))
    assert "ReadSchema: struct<order_time:timestamp_ntz>" in plan


def test_small_menu_tables_are_broadcast(spark, small_dir):
    plan = plan_text(reports.pizzas_by_type(spark, small_dir))
    assert "BroadcastHashJoin" in plan


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = normalise(reports.customer_summary(spark, small_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        after = normalise(reports.customer_summary(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert before == after


@pytest.mark.parametrize("name", ["order_labels", "line_labels", "pizzas_by_type",
                                  "unknown_reference_ids", "ingredient_usage",
                                  "customer_favourite_pizza", "standard_ingredients"])
def test_large_menu_tables_give_the_same_rows(spark, small_dir, name):
    broadcast = normalise(getattr(reports, name)(spark, small_dir).collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = getattr(reports, name)(spark, small_dir)
        assert "BroadcastHashJoin" not in plan_text(df)
        joined = normalise(df.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert joined == broadcast


@pytest.mark.parametrize("name", ["runner_avg_times", "order_prep_time", "delivery_time_range",
                                  "volume_by_hour", "weekday_hour_volume", "daily_revenue",
                                  "runner_weekly_deliveries"])
def test_results_do_not_depend_on_session_time_zone(spark, small_dir, name):
    utc = normalise(getattr(reports, name)(spark, small_dir).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        local = normalise(getattr(reports, name)(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert local == utc
