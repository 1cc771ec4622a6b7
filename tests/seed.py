"""The service's original seed feeds: a small, fully hand-checked data set."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from slicewise.sources.raw import RAW_SCHEMAS, raw_path


def _t(s):
    return dt.datetime.fromisoformat(s)


SEED = {
    "runners": [(1, dt.date(2021, 1, 1)), (2, dt.date(2021, 1, 3)), (3, dt.date(2021, 1, 8)),
                (4, dt.date(2021, 1, 15))],
    "customer_orders": [
        (1, 101, 1, "", "", _t("2020-01-01 18:05:02")),
        (2, 101, 1, "", "", _t("2020-01-01 19:00:52")),
        (3, 102, 1, "", "", _t("2020-01-02 23:51:23")),
        (3, 102, 2, "", None, _t("2020-01-02 23:51:23")),
        (4, 103, 1, "4", "", _t("2020-01-04 13:23:46")),
        (4, 103, 1, "4", "", _t("2020-01-04 13:23:46")),
        (4, 103, 2, "4", "", _t("2020-01-04 13:23:46")),
        (5, 104, 1, "null", "1", _t("2020-01-08 21:00:29")),
        (6, 101, 2, "null", "null", _t("2020-01-08 21:03:13")),
        (7, 105, 2, "null", "1", _t("2020-01-08 21:20:29")),
        (8, 102, 1, "null", "null", _t("2020-01-09 23:54:33")),
        (9, 103, 1, "4", "1, 5", _t("2020-01-10 11:22:59")),
        (10, 104, 1, "null", "null", _t("2020-01-11 18:34:49")),
        (10, 104, 1, "2, 6", "1, 4", _t("2020-01-11 18:34:49")),
    ],
    "runner_orders": [
        (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
        (2, 1, "2020-01-01 19:10:54", "20km", "27 minutes", ""),
        (3, 1, "2020-01-03 00:12:37", "13.4km", "20 mins", None),
        (4, 2, "2020-01-04 13:53:03", "23.4", "40", None),
        (5, 3, "2020-01-08 21:10:57", "10", "15", None),
        (6, 3, "null", "null", "null", "Restaurant Cancellation"),
        (7, 2, "2020-01-08 21:30:45", "25km", "25mins", "null"),
        (8, 2, "2020-01-10 00:15:02", "23.4 km", "15 minute", "null"),
        (9, 2, "null", "null", "null", "Customer Cancellation"),
        (10, 1, "2020-01-11 18:50:20", "10km", "10minutes", "null"),
    ],
    "pizza_names": [(1, "Meatlovers"), (2, "Vegetarian")],
    "pizza_recipes": [(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")],
    "pizza_toppings": [(1, "Bacon"), (2, "BBQ Sauce"), (3, "Beef"), (4, "Cheese"), (5, "Chicken"),
                       (6, "Mushrooms"), (7, "Onions"), (8, "Pepperoni"), (9, "Peppers"),
                       (10, "Salami"), (11, "Tomatoes"), (12, "Tomato Sauce")],
    "customerratings": [("101", "1", 3), ("101", "2", 4), ("102", "3", 2), ("103", "4", 5),
                        ("104", "5", 4), ("105", "7", 5), ("102", "8", 4), ("104", "10", 5)],
    "stored_ratings": [],
    "line_receipts": [],
}


_ARROW = {"bigint": pa.int64(), "string": pa.string(), "int": pa.int32(), "date": pa.date32(),
          "timestamp_ntz": pa.timestamp("us")}


def write_feeds(folder: str, tables: dict | None = None, suffix: str = "") -> str:
    """Write feeds (default: the seed) as one Parquet file per feed into ``folder``; a suffix
    names a later file of the same feed (``<feed><suffix>.parquet``)."""
    os.makedirs(folder, exist_ok=True)
    for name, rows in (tables or SEED).items():
        schema = pa.schema([(f.name, _ARROW[f.dataType.simpleString()])
                            for f in RAW_SCHEMAS[name].fields])
        columns = list(zip(*rows)) if rows else [[] for _ in schema]
        table = pa.table({f.name: pa.array(list(col), f.type) for f, col in zip(schema, columns)},
                         schema=schema)
        pq.write_table(table, raw_path(folder, name + suffix))
    return folder
