"""Courier shifts, late arrivals, volume loads and forecasts, against hand-worked answers."""

import datetime as dt

import pytest

from seed import SEED, write_feeds
from slicewise.operators import arrivals, facts, shifts
from slicewise.plans import reports
from slicewise.plans.inputs import store_for


def at(text):
    return dt.datetime.fromisoformat(f"2021-03-{text}")


def trips(spark, rows):
    return spark.createDataFrame(
        [(runner, at(pickup), minutes, None, True) for runner, pickup, minutes in rows],
        "runner_id long, pickup_time timestamp_ntz, duration_min int, distance_km decimal(10,3), "
        "delivered boolean")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_trip_that_ends_as_another_begins_is_not_in_flight(spark):
    load = shifts.runner_shift_load(trips(spark, [
        (1, "01 18:50", 30), (1, "01 19:10", 15), (1, "01 19:20", 10)]))
    assert rows(load) == [(1, at("01 18:00"), 1, 1), (1, at("01 19:00"), 2, 2)]


def test_trips_of_earlier_hours_count_until_they_end(spark):
    # Three are in flight as 19:00 begins; they have ended by the pickup at 19:30.
    load = shifts.runner_shift_load(trips(spark, [
        (1, "01 17:00", 125), (1, "01 18:10", 60), (1, "01 18:20", 45), (1, "01 19:30", 5),
        (2, "01 18:30", 30), (2, "01 19:00", 10), (2, "01 20:00", 0)]))
    assert rows(load) == [
        (1, at("01 17:00"), 1, 1), (1, at("01 18:00"), 2, 3), (1, at("01 19:00"), 1, 3),
        (2, at("01 18:00"), 1, 1), (2, at("01 19:00"), 1, 1)]


def test_sessions_end_with_a_break_longer_than_the_limit(spark):
    sessions = shifts.runner_work_sessions(trips(spark, [
        (1, "01 10:00", 20), (1, "01 14:00", None), (1, "01 18:01", 10),
        (1, "01 22:00", 500), (1, "02 01:30", 5), (2, "01 10:00", 1)]))
    assert rows(sessions) == [
        (1, at("01 10:00"), at("01 14:00"), 2, None),
        (1, at("01 18:01"), at("02 06:20"), 3, None),
        (2, at("01 10:00"), at("01 10:01"), 1, None)]


def test_late_orders(spark):
    lines = spark.createDataFrame(
        [(1, at("01 10:00:00")), (1, at("01 10:00:00")), (2, at("01 10:05:00")),
         (3, at("03 09:00:00")), (4, at("03 09:00:00")), (5, at("01 09:00:00"))],
        "order_id long, order_time timestamp_ntz")
    receipts = spark.createDataFrame(
        [(1, at("01 12:00:00")), (2, at("01 10:05:30")), (3, at("04 00:00:00")),
         (4, at("03 09:00:10")), (5, None)], "order_id long, received_at timestamp_ntz")
    assert rows(arrivals.late_order_arrivals(lines, receipts)) == [
        (1, at("01 10:00:00"), at("01 12:00:00"), 7200, 6870)]


@pytest.fixture()
def seed_dir(tmp_path):
    received = [(order, dt.datetime(2020, 1, 12)) for order in (3, 10)]
    return write_feeds(str(tmp_path / "seed"), SEED | {"line_receipts": received})


def test_loading_the_same_lines_again_changes_nothing(spark, seed_dir):
    def load():
        changes = reports.incremental_daily_volume(spark, seed_dir, "2020-01-10 00:00:00")
        return rows(changes), rows(store_for(spark, seed_dir).read("daily_volume"))

    day = [dt.date(2020, 1, d) for d in range(1, 13)]
    changes, stored = load()
    assert changes == [(day[1], 0, 2, 0, 1), (day[9], 0, 1, 0, 1), (day[10], 0, 2, 0, 1)]
    assert stored == [(day[0], 2, 2), (day[1], 2, 1), (day[3], 3, 1), (day[7], 3, 3),
                      (day[8], 1, 1), (day[9], 1, 1), (day[10], 2, 1)]
    assert load() == (changes, stored)


def test_a_volume_load_takes_more_tasks_for_more_orders(spark, monkeypatch):
    monkeypatch.setattr(facts, "ROWS_PER_TASK", 2)
    lines = spark.createDataFrame(
        [(1, at("01 10:00")), (1, at("01 12:00")), (1, at("02 09:00")), (2, at("01 10:00")),
         (3, at("01 12:00")), (4, None)], "order_id long, order_time timestamp_ntz")
    receipts = spark.createDataFrame(
        [(2, at("03 00:00")), (3, at("01 10:30")), (1, None)], "order_id long, received_at timestamp_ntz")
    volumes = arrivals.order_volumes(lines, receipts, "2021-03-01 11:00:00")
    day = [dt.date(2021, 3, 1), dt.date(2021, 3, 2)]
    assert rows(volumes) == [(day[0], 1, 1, 1), (day[0], 2, 0, 1), (day[0], 3, 1, 0), (day[1], 1, 0, 1)]
    parts = [t.rdd.getNumPartitions() for t in facts.dealt_by_order(lines, receipts)]
    assert parts == [5, 5]


def test_extra_topping_pairs(spark, seed_dir):
    # Four lines have extras: 1; 1; 1 and 5; 1 and 4.
    assert rows(reports.extra_topping_pairs(spark, seed_dir)) == [(1, 4, 1, 1.0), (1, 5, 1, 1.0)]


def test_demand_forecast_rests_on_earlier_orders(spark, seed_dir):
    found = {(r.topping_id, r.week_start.day): (r.forecast_uses, r.actual_uses) for r in
             reports.ingredient_demand_forecast(spark, seed_dir, "2020-01-08", 1).collect()}
    # Cheese before the 8th: orders 1 to 3 (four pizzas); order 4 leaves it out. After: orders
    # 5, 7, 8 and both pizzas of order 10, one of them with more cheese. 6 and 9 were cancelled.
    assert found[4, 8] == (1.0, 6)
    assert len(found) == 12


def test_delivery_times_without_earlier_orders_are_unknown(spark, seed_dir):
    found = reports.delivery_eta(spark, seed_dir, "2019-01-01").collect()
    assert {r.order_id: (r.actual_min, r.eta_min) for r in found}[1] == (42, None)
    assert len(found) == 8


def test_delivery_times_are_worked_out_once_for_training(spark, seed_dir):
    found = reports.delivery_eta(spark, seed_dir, "2020-01-08")
    stored = store_for(spark, seed_dir).read("delivery_times")
    assert stored.count() == 8
    assert rows(found.select("order_id", "actual_min")) == \
        rows(stored.where("placed >= '2020-01-08'").select("order_id", "actual_min"))


def test_delivery_times_are_learned_from_earlier_orders(spark, small_dir):
    found = reports.delivery_eta(spark, small_dir).toPandas()
    middle = found.actual_min.median()
    assert (found.eta_min - found.actual_min).abs().median() \
        < 0.65 * (found.actual_min - middle).abs().median()
