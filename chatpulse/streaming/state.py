"""Width of streaming state.

A stateful stream keeps its state in as many partitions as `spark.sql.shuffle.partitions`
says when it first starts; the checkpoint fixes that number for the life of the query. These
jobs pick it from the cluster's parallelism (one partition per core, at least 8 and at most
4,000), or from `spark.chatpulse.statePartitions` when set, and apply it only while the query
starts, leaving the session's own setting unchanged.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTING = "spark.chatpulse.statePartitions"


def state_partitions(spark: SparkSession) -> int:
    chosen = spark.conf.get(SETTING, None)
    if chosen:
        return int(chosen)
    return max(8, min(4000, spark.sparkContext.defaultParallelism))


@contextmanager
def state_width(spark: SparkSession):
    """Start a stateful query inside this block to give it `state_partitions` partitions."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions(spark)))
    try:
        yield
    finally:
        spark.conf.set(key, before)
