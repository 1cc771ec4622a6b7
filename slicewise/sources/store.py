"""A folder of stored tables that are replaced atomically.

Each write of a table goes to a fresh version folder. Only when Spark has committed every file
of it does the store create an empty marker under ``_commits``; readers take the newest marked
version. A job that dies part way therefore leaves the previous version in place, and a restart
simply writes a new one. Old versions are kept; retention is left to the operator of the store.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# A version's folder, and behind a dot what it was made from, if that is known.
_VERSION = re.compile(r"^(\d{12})-([0-9a-f]{32})(?:\.([0-9a-f]{40}))?$")


class TableStore:
    """Versioned Parquet tables under one root folder (any Hadoop-compatible file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # File system access goes through Hadoop's FileSystem, so HDFS, object stores and local
    # folders behave alike.
    def _path(self, *parts: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path("/".join((self.root,) + parts))

    def _fs(self):
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return self._path().getFileSystem(conf)

    def _committed(self, name: str) -> list[str]:
        fs = self._fs()
        commits = self._path(name, "_commits")
        if not fs.exists(commits):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(commits)]
        return sorted(n for n in names if _VERSION.match(n))

    def exists(self, name: str) -> bool:
        return bool(self._committed(name))

    def current_version(self, name: str) -> str | None:
        versions = self._committed(name)
        return versions[-1].partition(".")[0] if versions else None

    def location(self, name: str) -> str:
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name} has no committed version in {self.root}")
        return f"{self.root}/{name}/{version}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and return a scan of what was stored."""
        return self.replace_counted(name, df)[0]

    def replace_counted(self, name: str, df: DataFrame,
                        source: str | None = None) -> tuple[DataFrame, int]:
        """Like ``replace``, also returning the number of rows stored, observed during the write
        itself rather than by scanning the table again.

        ``source`` names what ``df`` is made from (see ``feed_version``). If the present version was
        made from the same, it is kept as it is, so repeated runs do not pile up equal copies.
        """
        versions = self._committed(name)
        if source and versions and _VERSION.match(versions[-1]).group(3) == source:
            table = self.read(name)
            return table, table.count()
        sequence = int(_VERSION.match(versions[-1]).group(1)) + 1 if versions else 1
        version = f"{sequence:012d}-{uuid.uuid4().hex}"
        target = f"{self.root}/{name}/{version}"
        observed = Observation(f"rows-{version}")
        df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists") \
            .parquet(target)
        marker = f"{version}.{source}" if source else version
        self._fs().create(self._path(name, "_commits", marker)).close()
        return self.spark.read.parquet(target), int(observed.get["rows"])
