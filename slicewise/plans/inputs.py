"""The cleaned inputs of one folder of raw feeds, built lazily and shared within a job."""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from slicewise import __version__
from slicewise.operators import cleaning, ratings
from slicewise.session import work_dir
from slicewise.sources.batches import BatchedTable
from slicewise.sources.raw import RawFeeds, feed_version
from slicewise.sources.store import TableStore


def dataset_key(data_dir: str) -> str:
    """A short stable name for a folder of feeds, so stores of different folders never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]


def release_dir(spark: SparkSession) -> str:
    """This release's folder inside the shared work folder."""
    return f"{work_dir(spark)}/slicewise-{__version__}"


def store_for(spark: SparkSession, data_dir: str, store_root: str | None = None) -> TableStore:
    """The table store of one folder of feeds, under the session's shared work folder unless a
    root is given."""
    root = store_root or f"{release_dir(spark)}/tables/{dataset_key(data_dir)}"
    return TableStore(spark, root)


class Inputs:
    """Raw feeds of ``data_dir`` and the cleaned tables derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str, store: TableStore | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.raw = RawFeeds(spark, data_dir)
        self._store = store

    @cached_property
    def store(self) -> TableStore:
        return self._store or store_for(self.spark, self.data_dir)

    @cached_property
    def rating_table(self) -> BatchedTable:
        """The stored ratings table: a copy of the feed of accepted ratings, then one part for each
        batch of customer ratings."""
        return BatchedTable(self.spark, f"{self.store.root}/ratings", ratings.RATING_SCHEMA)

    @cached_property
    def rating_batch(self) -> str:
        """The name of the present batch of customer ratings."""
        return feed_version(self.spark, self.data_dir, "customerratings")

    @cached_property
    def lines(self) -> DataFrame:
        return cleaning.clean_order_lines(self.raw.customer_orders)

    @cached_property
    def deliveries(self) -> DataFrame:
        return cleaning.clean_deliveries(self.raw.runner_orders)

    @cached_property
    def recipes(self) -> DataFrame:
        return cleaning.clean_recipes(self.raw.pizza_recipes)

    @property
    def names(self) -> DataFrame:
        return self.raw.pizza_names

    @property
    def toppings(self) -> DataFrame:
        return self.raw.pizza_toppings

    @property
    def runners(self) -> DataFrame:
        return self.raw.runners

    @cached_property
    def stored_ratings(self) -> DataFrame:
        """The ratings table as earlier batches left it; before the first, the feed of accepted
        ratings. Ratings that the present batch has added are taken out, so jobs see the same
        start whether or not it has been appended yet."""
        if self.rating_table.exists():
            return self.rating_table.read(without=self.rating_batch)
        return ratings.typed_stored_ratings(self.raw.stored_ratings)

    @cached_property
    def ratings(self) -> DataFrame:
        """Stored ratings plus the batch's accepted ones, without new ids: enough for every
        report that reads ratings by order."""
        if self.rating_table.exists() and self.rating_table.has(self.rating_batch):
            return self.rating_table.read().select("customer_id", "order_id", "rating")
        accepted = ratings.accepted_ratings(self.raw.customerratings, self.stored_ratings,
                                            self.deliveries)
        return self.stored_ratings.select("customer_id", "order_id", "rating") \
            .unionByName(accepted.select("customer_id", "order_id", "rating"))

    def append_ratings(self, batch: DataFrame | None = None,
                       deliveries: DataFrame | None = None) -> DataFrame:
        """Validate the present batch, add its accepted ratings to the stored table, and return the
        whole table. A batch that has been added already adds nothing more."""
        table = self.rating_table
        if not table.exists():
            table.add("start", ratings.typed_stored_ratings(self.raw.stored_ratings))
        if not table.has(self.rating_batch):
            table.add(self.rating_batch, ratings.new_ratings(
                self.stored_ratings, batch or self.raw.customerratings, deliveries or self.deliveries))
        return table.read()


class StoredInputs(Inputs):
    """Like ``Inputs``, but the cleaned tables come from the store that ``nightly_refresh``
    filled, when it holds them: reports then scan typed Parquet instead of re-parsing the raw
    feeds, and every report of a night sees the same tables."""

    def _stored(self, name: str, computed):
        return self.store.read(name) if self.store.exists(name) else computed

    @cached_property
    def lines(self) -> DataFrame:
        return self._stored("lines", super().lines)

    @cached_property
    def deliveries(self) -> DataFrame:
        return self._stored("deliveries", super().deliveries)

    @cached_property
    def recipes(self) -> DataFrame:
        return self._stored("recipes", super().recipes)

    @cached_property
    def ratings(self) -> DataFrame:
        if self.rating_table.exists():
            return self.rating_table.read().select("customer_id", "order_id", "rating")
        return super().ratings
