"""Later feed files, later rating batches and extreme values. All rows are made up for the tests."""

from seed import SEED, write_feeds

from slicewise.operators import cleaning, couriers
from slicewise.plans import reports


def test_batch_jobs_read_later_files(spark, tmp_path):
    folder = write_feeds(str(tmp_path), SEED)
    before = reports.pizza_count(spark, folder).collect()[0][0]
    write_feeds(folder, {"customer_orders": SEED["customer_orders"][:3]}, suffix="-0002")
    assert reports.pizza_count(spark, folder).collect()[0][0] == before + 3


def test_reports_use_the_ratings_of_all_batches(spark, tmp_path):
    tables = dict(SEED, customerratings=[("101", "1", 4)], stored_ratings=[(5, "101", "2", 3)])
    folder = write_feeds(str(tmp_path), tables)
    reports.ratings_append(spark, folder).collect()
    write_feeds(folder, {"customerratings": [("101", "1", 2), ("102", "3", 5)]})
    early = sorted(map(tuple, reports.rating_rejects(spark, folder).collect()))
    stored = reports.ratings_append(spark, folder)
    assert sorted((r.order_id, r.rating) for r in stored.collect()) == [(1, 4), (2, 3), (3, 5)]
    late = sorted(map(tuple, reports.rating_rejects(spark, folder).collect()))
    assert early == late == [("101", "1", 2, "already_rated")]
    assert {r.rating: r.ratings for r in reports.rating_distribution(spark, folder).collect()} \
        == {3: 1, 4: 1, 5: 1}


def test_a_row_repeated_in_the_next_batch_is_rejected(spark, tmp_path):
    tables = dict(SEED, customerratings=[("101", "1", 4)], stored_ratings=[(5, "101", "2", 3)])
    folder = write_feeds(str(tmp_path), tables)
    assert reports.ratings_append(spark, folder).count() == 2
    write_feeds(folder, {"customerratings": [("101", "1", 4), ("102", "3", 5)]})
    assert reports.ratings_append(spark, folder).count() == 3
    rejects = [tuple(row) for row in reports.rating_rejects(spark, folder).collect()]
    assert rejects == [("101", "1", 4, "already_rated")]


def test_appending_writes_new_ratings_only(spark, tmp_path):
    tables = dict(SEED, customerratings=[("101", "1", 4)], stored_ratings=[(5, "101", "2", 3)])
    folder = write_feeds(str(tmp_path), tables)
    before = set(reports.ratings_append(spark, folder).inputFiles())
    assert set(reports.ratings_append(spark, folder).inputFiles()) == before
    write_feeds(folder, {"customerratings": [("102", "3", 5)]})
    after = reports.ratings_append(spark, folder)
    assert before < set(after.inputFiles())
    assert sorted((r.rating_id, r.order_id) for r in after.collect()) == [(5, 2), (6, 1), (7, 3)]


def test_a_very_long_ride_has_a_speed(spark):
    trips = spark.createDataFrame([(1, 1, True, 3_000_000, 6.0)],
                                  "order_id long, runner_id long, delivered boolean, "
                                  "duration_min int, distance_km double") \
        .selectExpr("order_id", "runner_id", "delivered", "duration_min",
                    "cast(distance_km as decimal(10,3)) as distance_km")
    assert couriers.delivery_speed(trips).first().km_per_min == 0


def test_toppings_are_found_by_capital_sigma(spark):
    toppings = spark.createDataFrame([(1, "ΟΔΟΣ")], "topping_id long, topping_name string")
    assert cleaning.topping_lookup(toppings, "οδοσ").count() == 1
