"""Rating append: validation, consecutive ids, restart safety and quarantine accounting."""

import datetime as dt

from pyspark.sql import functions as F

from seed import SEED, write_feeds
from slicewise.operators.ratings import number_consecutively
from slicewise.plans import reports


def test_number_consecutively_matches_sorting(spark):
    # Many small partitions, unsorted input, gaps in the key.
    df = spark.range(0, 5000, 1, 37).select((F.col("id") * 7919 % 100003).alias("k"))
    out = number_consecutively(df, "k", F.lit(41)).collect()
    got = sorted((r["k"], r["rating_id"]) for r in out)
    assert [i for _, i in got] == list(range(42, 42 + 5000))


def _feeds_with_batch(tmp_path, batch, stored):
    tables = dict(SEED)
    tables["customerratings"] = batch
    tables["stored_ratings"] = stored
    return write_feeds(str(tmp_path), tables)


def test_append_validates_and_is_idempotent(spark, tmp_path):
    # Made-up rating rows: junk ids, out-of-range scores, a cancelled order, an already rated
    # order, a twice rated order and exact copies.
    batch = [
        (" 101", "0001", 3), ("101", "1", 5), ("999", "1", 5), ("101", "1", 5),
        ("102", " 3\t", 2), ("103", "#", 4), ("104", "5", 0), ("104", "5", 6),
        ("101", "6", 4), ("105", "7", 5), ("102", "8", None), (None, "10", 4),
        ("x", "10", 4), ("104", "2", 5), ("104", "42", 5),
    ]
    stored = [(17, "104", "2", 1)]
    folder = _feeds_with_batch(tmp_path, batch, stored)
    first = sorted(tuple(r) for r in reports.ratings_append(spark, folder).collect())
    assert first == [(17, 104, 2, 1), (18, 101, 1, 5), (19, 102, 3, 2), (20, 105, 7, 5),
                     (21, None, 10, 4)]
    again = sorted(tuple(r) for r in reports.ratings_append(spark, folder).collect())
    assert again == first
    rejects = reports.rating_rejects(spark, folder).collect()
    reasons = sorted((r["order_id"], r["reason"]) for r in rejects)
    assert reasons == sorted([
        ("0001", "duplicate"), ("1", "duplicate"), ("1", "duplicate"), ("#", "bad_order_id"),
        ("5", "bad_rating"), ("5", "bad_rating"), ("6", "not_delivered"), ("8", "bad_rating"),
        ("10", "duplicate"), ("2", "already_rated"), ("42", "not_delivered")])
    assert len(rejects) + (len(first) - len(stored)) == len(batch)


def test_delivery_report_times(spark, tmp_path):
    folder = _feeds_with_batch(tmp_path, [("101", "1", 4)], [])
    (row,) = reports.delivery_report(spark, folder).collect()
    assert row["order_time"] == dt.datetime(2020, 1, 1, 18, 5, 2)
    assert row["pickup_min"] == 10 and row["km_per_hour"] == 37.5
