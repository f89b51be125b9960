"""Session helpers: a configured session for jobs and tests, UTC time and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"
PACKAGE_PARENT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def build_session(master: str | None = None, app_name: str = "chatpulse",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session set up the way the jobs expect: UTC, adaptive execution, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All times in this library are UTC instants; render and truncate them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def share_package(spark: SparkSession) -> None:
    """Let Python workers that start from now on find this package where the driver found it, also
    when it is not installed and the session was started from another folder."""
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if PACKAGE_PARENT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [PACKAGE_PARENT, *paths]))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (spark.checkpoint.dir).

    Stores, quarantines, stream checkpoints and lineage cuts live below it, so that every
    executor and a restarted driver see them. Only a local session without the setting gets a
    fresh temporary folder, which is then recorded as its checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        found = spark.sparkContext.getCheckpointDir()
        if found:
            return found.rstrip("/")
    if not path:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="chatpulse-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` below the shared folder; nothing else writes there."""
    return f"{shared_dir(spark)}/chatpulse/{job}/{uuid.uuid4().hex}"
