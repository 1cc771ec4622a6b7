"""Table jobs: storing the raw feeds, and the nightly rebuild of every cleaned table.

Each stored table is written as a new version and becomes visible only once Spark has
committed all of its files (see ``TableStore``), so a job that stops part way never leaves a
half-written table behind, and starting it again gives the tables of one uninterrupted run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from slicewise.operators import ratings
from slicewise.plans.inputs import Inputs, store_for
from slicewise.session import work_dir
from slicewise.sources.raw import RAW_TABLES, feed_version, read_raw


_COUNTS = T.StructType([T.StructField("table_name", T.StringType()),
                        T.StructField("rows", T.LongType())])


def _counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    """One row per stored table with the row count observed while it was written."""
    return spark.createDataFrame(counts, _COUNTS)


def load_raw_tables(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Store each raw feed, read with its declared schema and otherwise unchanged, replacing the
    previous copy; returns each table's stored row count. A feed whose files have not changed since
    its copy was made is not copied again."""
    store = store_for(spark, data_dir, store_root)

    def store_feed(name: str) -> tuple[str, int]:
        return name, store.replace_counted(f"raw/{name}", read_raw(spark, data_dir, name),
                                           feed_version(spark, data_dir, name))[1]

    # The feeds are independent, so their copy jobs run side by side on the cluster.
    with ThreadPoolExecutor(max_workers=4) as pool:
        return _counts(spark, list(pool.map(store_feed, RAW_TABLES)))


def nightly_refresh(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Rebuild every stored table from the feeds: raw copies, ``lines``, ``deliveries`` and
    ``recipes``; append the validated rating batch to ``ratings``; rebuild ``delivery_report``.

    Later steps read the stored tables of earlier steps rather than recomputing them, which
    also cuts the lineage between steps. The rating step starts from the stored ``ratings``
    table when there is one and knows the batches in it, so a restart after the append appends
    nothing again. Copies and cleaned tables of feeds that have not changed are kept.
    """
    work_dir(spark)
    store = store_for(spark, data_dir, store_root)
    raw = Inputs(spark, data_dir, store)
    # The raw copies and the three cleaned tables do not depend on each other: their write
    # jobs run side by side. Ratings need the stored trips, and the report needs all of them.
    jobs = {f"raw/{name}": read_raw(spark, data_dir, name) for name in RAW_TABLES}
    # Lines and trips are stored sorted by order id inside each file (a sort within the write
    # tasks, no shuffle), so Parquet row-group statistics let order lookups skip most data.
    jobs.update({"lines": raw.lines.sortWithinPartitions("order_id"),
                 "deliveries": raw.deliveries.sortWithinPartitions("order_id"),
                 "recipes": raw.recipes})
    feeds = {"lines": "customer_orders", "deliveries": "runner_orders", "recipes": "pizza_recipes"}

    def store_table(name: str) -> tuple[DataFrame, int]:
        feed = feeds.get(name) or name.removeprefix("raw/")
        return store.replace_counted(name, jobs[name], feed_version(spark, data_dir, feed))

    with ThreadPoolExecutor(max_workers=4) as pool:
        written = dict(zip(jobs, pool.map(store_table, jobs)))
    lines, n_lines = written["lines"]
    deliveries, n_deliveries = written["deliveries"]
    n_recipes = written["recipes"][1]
    ratings_table = raw.append_ratings(written["raw/customerratings"][0], deliveries)
    _, n_report = store.replace_counted(
        "delivery_report", ratings.delivery_report(lines, deliveries, ratings_table))
    return _counts(spark, [("lines", n_lines), ("deliveries", n_deliveries),
                           ("recipes", n_recipes), ("ratings", ratings_table.count()),
                           ("delivery_report", n_report)])
