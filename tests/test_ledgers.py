"""Jobs that keep tables from run to run. All rows are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from seed import write_feeds
from slicewise.operators import habits, loyalty, unusual
from slicewise.plans import Inputs, ledgers


def at(text):
    return dt.datetime.fromisoformat(text)


def trip(order, pickup, km="10km"):
    return (order, 7, pickup, km, "20 minutes", None)


def test_closed_months_stay_and_late_trips_are_paid_later(spark, tmp_path):
    folder = write_feeds(str(tmp_path), {
        "runner_orders": [trip(1, "2021-01-05 10:00:00"), trip(2, "2021-01-31 23:50:00"),
                          trip(3, "2021-02-03 10:00:00", "5")],
        "trip_receipts": [(1, 1, at("2021-01-05 11:00:00")), (2, 2, at("2021-02-01 00:10:00")),
                          (3, 3, at("2021-02-03 11:00:00")), (4, 1, at("2021-02-04 11:00:00"))]})

    def pay():
        return sorted((str(r.pay_month), r.trips, r.late_trips, float(r.km), r.pay)
                      for r in ledgers.courier_pay_run(spark, folder).collect())

    assert pay() == pay() == [("2021-01-01", 1, 0, 10.0, 3.0), ("2021-02-01", 2, 1, 15.0, 4.5)]
    # A trip of January that arrives in March is paid in March; January and February stay.
    write_feeds(folder, {"runner_orders": [trip(4, "2021-01-06 10:00:00")],
                         "trip_receipts": [(5, 4, at("2021-03-01 11:00:00"))]}, suffix="-0002")
    assert pay() == pay() == [("2021-01-01", 1, 0, 10.0, 3.0), ("2021-02-01", 2, 1, 15.0, 4.5),
                              ("2021-03-01", 1, 1, 10.0, 3.0)]


def test_reach_is_close_to_the_exact_count(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = Inputs(spark, folder).lines.select(F.to_date("order_time").alias("day"), "customer_id").distinct()
    for days in (1, 28):
        exact = {r.day: r.n for r in lines.withColumn(
            "day", F.explode(F.sequence("day", F.date_add("day", days - 1)))).groupBy("day")
            .agg(F.count_distinct("customer_id").alias("n")).collect()}
        got = {r.day: r.customers for r in ledgers.customer_reach(spark, folder, days).collect()}
        assert len(got) == (max(got) - min(got)).days + 1 > 700
        near = [abs(n - exact.get(day, 0)) <= max(1, 0.05 * exact.get(day, 0)) for day, n in got.items()]
        assert sum(near) >= 0.99 * len(near)


def test_new_files_add_to_reach_and_days_without_orders_count(spark, tmp_path):
    def line(customer, day):
        return (customer * 100, customer, 1, None, None, at(f"2021-01-{day:02} 10:00:00"))

    folder = write_feeds(str(tmp_path), {"customer_orders": [line(1, 1), line(2, 1), line(1, 2)]})
    assert [r.customers for r in ledgers.customer_reach(spark, folder, 2).collect()] == [2, 2]
    write_feeds(folder, {"customer_orders": [line(3, 1), line(1, 6)]}, suffix="-0002")
    assert [r.customers for r in ledgers.customer_reach(spark, folder, 2).orderBy("day").collect()] \
        == [3, 3, 1, 0, 0, 1]


def test_erased_copies_name_nobody_who_asked(spark, tmp_path):
    folder = write_feeds(str(tmp_path), {
        "customer_orders": [(1, 5, 1, "4", None, at("2021-01-01 10:00:00"))] * 2
        + [(2, 6, 1, None, None, at("2021-01-01 11:00:00"))],
        "customerratings": [(" 0005\t", "1", 4), ("5x", "1", 4), (None, "2", 3)],
        "stored_ratings": [(1, "6", "2", 5)],
        "erasure_requests": [(1, 5, at("2022-01-01 00:00:00")), (2, 5, None), (3, 99, None)]})
    rows = sorted(tuple(r) for r in ledgers.customer_erasure(spark, folder).collect())
    assert rows == sorted(tuple(r) for r in ledgers.customer_erasure(spark, folder).collect()) \
        == [(5, 2, 1, 0), (99, 0, 0, 0)]
    store = Inputs(spark, folder).store
    lines = store.read("erased/customer_orders").collect()
    assert sorted((r.order_id, r.customer_id, r.exclusions) for r in lines if r.order_id == 1) \
        == [(1, None, "4")] * 2
    assert {r.customer_id for r in store.read("erased/customerratings").collect()} == {"5x", None}


def test_open_waits_stay_at_risk(spark):
    lines = spark.createDataFrame(
        [(1, 10, at("2021-01-01 00:00:00")), (1, 11, at("2021-01-31 23:00:00")), (1, 12, at("2021-02-01 22:00:00")),
         (2, 13, at("2021-02-01 22:00:00")), (2, 13, at("2021-02-01 22:00:00")), (3, 14, at("2021-01-30 22:00:00"))],
        "customer_id long, order_id long, order_time timestamp_ntz")
    got = [tuple(r) for r in loyalty.reorder_time_curve(lines).orderBy("day").collect()]
    assert got == [(0, 5, 1, 0.8), (30, 1, 1, 0.0)]


def test_an_hour_far_from_its_usual_orders(spark):
    start = at("2021-01-04 10:00:00")
    counts = [10, 12, 11, 10, 30]
    rows = [(100 * week + n, start + dt.timedelta(weeks=week)) for week, count in enumerate(counts)
            for n in range(count)]
    lines = spark.createDataFrame(rows, "order_id long, order_time timestamp_ntz")
    last = unusual.unusual_hours(lines, weeks=4).orderBy(F.desc("hour")).first()
    assert tuple(last)[1:] == (30, 10.5, 0.5, True)
    assert unusual.unusual_hours(lines, weeks=5).count() == 0


def test_segments_separate_customers_clearly(spark):
    rows = [(f"{kind}", recency, orders, pizzas) for kind, recency, orders, pizzas, size in
            (("a", 2, 60, 1.5, 300), ("b", 300, 2, 1.0, 500), ("c", 310, 3, 6.0, 200)) for _ in range(size)]
    table = spark.createDataFrame([(i, r + i % 7, o, p) for i, (_, r, o, p) in enumerate(rows)],
                                  "customer_id long, recency_days long, orders long, pizzas_per_order double")
    segments, scores, centres = habits.segment_customers(table)
    got = {r.customer_id: r.segment for r in segments.collect()}
    assert [len({got[i] for i in part}) for part in (range(300), range(300, 800), range(800, 1_000))] == [1, 1, 1]
    assert (got[0], got[800], got[300]) == (1, 2, 3)
    assert [r.segments for r in scores.collect()] == list(range(2, 9)) and centres.count() == 3
    alone = habits.segment_customers(table.limit(1))[0].collect()
    assert [r.segment for r in alone] == [1] and habits.segment_customers(table.limit(0))[0].count() == 0


def test_chances_to_return_know_nothing_later(spark, data_root):
    lines = Inputs(spark, os.path.join(data_root, "sf0.01")).lines
    since = at("2021-12-01 00:00:00")
    model = habits.train_return(habits.return_signs(lines, since - dt.timedelta(days=28), 28))
    rows = habits.return_chances(habits.return_signs(lines, since, 28), model).collect()
    share = sum(r.returned for r in rows) / len(rows)
    error = sum((r.chance - r.returned) ** 2 for r in rows) / len(rows)
    assert len(rows) > 1_000 and error <= 0.8 * share * (1 - share)
    cut = habits.return_signs(lines.where(F.col("order_time") < F.lit(since).cast("timestamp_ntz")), since, 28)
    assert {r.customer_id: r.chance for r in habits.return_chances(cut, model).collect()} \
        == {r.customer_id: r.chance for r in rows}
