"""Column expressions checked against plain-Python versions on rows the tests build."""

import datetime as dt
from fractions import Fraction

from pyspark.sql import functions as F
from pyspark.sql import types as T

from slicewise.functions import (
    anchored_period_start,
    id_from_text,
    id_list,
    minute_gap,
    round_ratio,
    sunday_on_or_before,
    sunday_week_of_year,
    sunday_weeks_between,
)
from slicewise.operators.cleaning import clean_deliveries, clean_order_lines


def test_id_list_parses_dirty_lists(spark):
    cases = [
        ("7, 11,,x", [7, 11]), (" 2 , 2", [2, 2]), ("0", [0]), (None, []), ("", []),
        ("null", []), ("n/a", []), ("12a", []), ("1;5", []), ("\t4\t, 5 ", [4, 5]),
        ("99999999999999999999, 3", [3]), ("+3, -4, 5", [5]), ("007", [7]),
    ]
    df = spark.createDataFrame([(s,) for s, _ in cases], "s string")
    got = [r[0] for r in df.select(id_list(F.col("s"))).collect()]
    assert got == [want for _, want in cases]


def test_id_from_text(spark):
    cases = [(" 0012\t", 12), ("#", None), ("", None), (None, None), ("1 2", None),
             ("+5", None), ("99999999999999999999", None), ("9223372036854775807", 2**63 - 1)]
    df = spark.createDataFrame([(s,) for s, _ in cases], "s string")
    assert [r[0] for r in df.select(id_from_text(F.col("s"))).collect()] == [w for _, w in cases]


def test_clean_deliveries_rules(spark):
    # Made-up trips covering every spelling rule of the trip feed.
    rows = [
        (1, 7, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
        (2, 7, "2020-01-01 19:10:54 ", " 12.6KM ", " 12 Minutes", "null"),
        (3, 8, "2020-01-03T00:12:37", "13.4 km", "20mins", " NULL "),
        (4, 8, "null", "null", "null", "Customer Cancellation "),
        (5, None, "", "6,7km", "12m", None),
        (6, 9, "2020-13-01 00:00:00", "6.70", "0.2 hours", "Null"),
        (7, 9, None, "6.7 miles", "0", "restaurant cancellation"),
        (7, 9, None, "6.7 miles", "0", "restaurant cancellation"),
        (8, 9, "2020-01-01 10:00", "7", "12 minute", "\t"),
    ]
    schema = ("order_id bigint, runner_id bigint, pickup_time string, distance string, "
              "duration string, cancellation string")
    got = {r["order_id"]: r for r in clean_deliveries(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == 8
    assert got[1]["pickup_time"] == dt.datetime(2020, 1, 1, 18, 15, 34)
    assert float(got[1]["distance_km"]) == 20.0 and got[1]["duration_min"] == 32
    assert got[1]["delivered"] and got[1]["cancellation"] is None
    assert got[2]["pickup_time"] == dt.datetime(2020, 1, 1, 19, 10, 54)
    assert float(got[2]["distance_km"]) == 12.6 and got[2]["duration_min"] == 12
    assert got[3]["pickup_time"] == dt.datetime(2020, 1, 3, 0, 12, 37) and got[3]["delivered"]
    assert got[4]["cancellation"] == "Customer Cancellation" and not got[4]["delivered"]
    assert got[4]["pickup_time"] is None and got[4]["distance_km"] is None
    assert got[5]["distance_km"] is None and got[5]["duration_min"] is None
    assert got[5]["runner_id"] is None and got[5]["delivered"]
    assert got[6]["pickup_time"] is None and float(got[6]["distance_km"]) == 6.7
    assert got[6]["duration_min"] is None and got[6]["delivered"]
    assert got[7]["distance_km"] is None and got[7]["duration_min"] == 0
    assert got[7]["cancellation"] == "restaurant cancellation"
    assert got[8]["pickup_time"] is None and got[8]["duration_min"] == 12 and got[8]["delivered"]


def test_clean_order_lines_keeps_identical_lines(spark):
    t = dt.datetime(2020, 1, 4, 13, 23, 46)
    rows = [(4, 103, 1, "4", "", t), (4, 103, 1, "4", "", t), (4, 103, 2, "4", None, t),
            (5, 104, None, "null", "1, 1", t)]
    schema = ("order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, "
              "extras string, order_time timestamp_ntz")
    out = clean_order_lines(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 4
    assert [r["exclusion_ids"] for r in out] == [[4], [4], [4], []]
    assert [r["extra_ids"] for r in out] == [[], [], [], [1, 1]]
    assert out[3]["pizza_id"] is None


def test_minute_gap_counts_boundaries(spark):
    pairs = [
        (dt.datetime(2020, 1, 1, 9, 0, 50), dt.datetime(2020, 1, 1, 9, 7, 10), 7),
        (dt.datetime(2020, 1, 1, 9, 7, 10), dt.datetime(2020, 1, 1, 9, 0, 50), -7),
        (dt.datetime(2020, 1, 1, 23, 59, 59), dt.datetime(2020, 1, 2, 0, 0, 0), 1),
        (dt.datetime(2020, 1, 1, 9, 0, 0), dt.datetime(2020, 1, 1, 9, 0, 59), 0),
        (dt.datetime(1969, 12, 31, 23, 59, 30), dt.datetime(1970, 1, 1, 0, 0, 10), 1),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(minute_gap(F.col("a"), F.col("b"))).collect()]
    assert got == [g for _, _, g in pairs]


def _sunday_week(d: dt.date) -> int:
    week, day = 1, dt.date(d.year, 1, 1)
    while day < d:
        day += dt.timedelta(days=1)
        if day.isoweekday() == 7:
            week += 1
    return week


def test_week_numbers_match_day_by_day_count(spark):
    days = [dt.date(1999, 12, 25) + dt.timedelta(days=i) for i in range(0, 3000, 3)]
    days += [dt.date(2022, 1, 1), dt.date(2000, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(sunday_week_of_year(F.col("d"))).collect()]
    assert got == [_sunday_week(d) for d in days]
    assert got[-2:] == [1, 54]


def _sunday_start(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=d.isoweekday() % 7)


def test_weeks_between_and_anchored_periods(spark):
    anchor = dt.date(2021, 1, 1)
    days = [anchor + dt.timedelta(days=i) for i in range(-40, 41)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    a = F.lit(anchor)
    rows = df.select(sunday_weeks_between(a, F.col("d")), anchored_period_start(a, F.col("d")),
                     sunday_on_or_before(F.col("d"))).collect()
    for d, (weeks, start, sunday) in zip(days, rows):
        assert weeks == (_sunday_start(d) - _sunday_start(anchor)).days // 7
        assert start == d - dt.timedelta(days=(d - anchor).days % 7)
        assert sunday == _sunday_start(d)
    labels = {d: anchor + dt.timedelta(days=7 * w) for d, (w, _, _) in zip(days, rows)}
    assert labels[dt.date(2020, 12, 31)] == labels[dt.date(2021, 1, 2)] == anchor
    assert labels[dt.date(2021, 1, 3)] == labels[dt.date(2021, 1, 8)] == dt.date(2021, 1, 8)


def _half_away(num: int, den: int) -> float:
    q = Fraction(abs(num), abs(den)) * 100
    whole = int(q + Fraction(1, 2))
    sign = -1 if (num < 0) != (den < 0) and num != 0 else 1
    return sign * whole / 100


def test_round_ratio_is_exact_half_away_from_zero(spark):
    cases = [(20000, 32000), (23400, 40000), (585, 1000), (-585, 1000), (1, 3), (2, 3),
             (-7, 2), (0, 5), (5, 0), (123456789, 7), (10**12 + 5, 2 * 10**13),
             (4999999, 10**9), (5000000, 10**9)]
    df = spark.createDataFrame(cases, T.StructType([T.StructField("n", T.LongType()),
                                                    T.StructField("d", T.LongType())]))
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"))).collect()]
    want = [None if d == 0 else _half_away(n, d) for n, d in cases]
    assert got == want
    assert got[0] == 0.63 and got[1] == 0.59 and got[2] == 0.59
