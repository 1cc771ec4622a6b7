"""An exactly-once log of micro-batch outputs, for ``foreachBatch`` sinks.

Each micro-batch writes its rows to a fresh folder and then creates a commit marker named after
the batch id. A replayed batch (after a restart, Structured Streaming re-runs the last
uncommitted batch with the same id and the same input) finds its marker and writes nothing, so
every batch's rows are in the log exactly once. Readers only see committed batches.

A log can be compacted: all committed rows up to a batch are reduced (for example summed per
key) into one folder, marked like a batch. Readers then take the newest compaction and only the
batches after it, so reading stays one folder plus a bounded tail however long the stream runs.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MARKER = re.compile(r"^(\d{12})-([0-9a-f]{32})$")


class BatchLog:
    """Committed micro-batch outputs under one folder (any Hadoop-compatible file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, *parts: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path("/".join((self.root,) + parts))

    def _fs(self):
        return self._path().getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _markers(self) -> list[str]:
        fs = self._fs()
        commits = self._path("_commits")
        if not fs.exists(commits):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(commits)]
        return sorted(n for n in names if _MARKER.match(n))

    def committed_batches(self) -> set[int]:
        return {int(_MARKER.match(m).group(1)) for m in self._markers()}

    def write(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in self.committed_batches():
            return
        marker = f"{batch_id:012d}-{uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(f"{self.root}/{marker}")
        self._fs().create(self._path("_commits", marker)).close()

    def _compactions(self) -> list[str]:
        fs = self._fs()
        folder = self._path("_compactions")
        if not fs.exists(folder):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(folder)]
        return sorted(n for n in names if _MARKER.match(n))

    def _live_paths(self) -> tuple[int, list[str]]:
        """The newest compaction (as the last batch id it covers) and the folders to read."""
        compactions = self._compactions()
        upto, paths = -1, []
        if compactions:
            upto = int(_MARKER.match(compactions[-1]).group(1))
            paths.append(f"{self.root}/compact-{compactions[-1]}")
        seen: dict[int, str] = {}
        for m in self._markers():
            batch = int(_MARKER.match(m).group(1))
            if batch > upto:
                seen.setdefault(batch, m)
        paths += [f"{self.root}/{m}" for _, m in sorted(seen.items())]
        return upto, paths

    def read(self, schema) -> DataFrame:
        """All committed rows; an empty frame of ``schema`` before the first commit."""
        _, paths = self._live_paths()
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def compact(self, schema, reduce: Callable[[DataFrame], DataFrame],
                min_batches: int = 100) -> bool:
        """Reduce the committed rows into one folder once at least ``min_batches`` batches have
        accumulated after the last compaction. ``reduce`` must keep the log's meaning (for
        additive partial results: sum per key). Returns True when it compacted."""
        upto, paths = self._live_paths()
        batches = sorted(b for b in self.committed_batches() if b > upto)
        if len(batches) < min_batches:
            return False
        marker = f"{batches[-1]:012d}-{uuid.uuid4().hex}"
        rows = self.spark.read.schema(schema).parquet(*paths)
        reduce(rows).select(*schema.fieldNames()).write.mode("errorifexists") \
            .parquet(f"{self.root}/compact-{marker}")
        self._fs().create(self._path("_compactions", marker)).close()
        return True

    def sink(self, transform: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that logs ``transform(batch)``."""
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            self.write(transform(batch), batch_id)
        return write_batch
