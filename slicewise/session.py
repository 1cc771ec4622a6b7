"""Session settings the jobs are written for, and the shared work folder they write to."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session time, adaptive execution with skew handling, no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_LOCAL_WORK_DIRS: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "slicewise",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder jobs keep stored tables and stream checkpoints in.

    It is the cluster's ``spark.checkpoint.dir``, which stays the same across sessions, so a
    restarted job finds what an earlier attempt wrote. Only a local-mode session without one gets
    a temporary folder (kept for the life of the session), so that tests and laptops work; a
    cluster session must name a shared folder, because executors may be lost and machine-local
    folders would go with them.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    key = sc.applicationId
    if key not in _LOCAL_WORK_DIRS:
        _LOCAL_WORK_DIRS[key] = tempfile.mkdtemp(prefix="slicewise-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(_LOCAL_WORK_DIRS[key] + "/rdd-checkpoints")
    return _LOCAL_WORK_DIRS[key]
