"""The JSON-lines landing folder where captured chat records wait for the relay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators.payload import RECORD_FIELDS, RECORD_SCHEMA


def write_landing(records: DataFrame, folder: str, mode: str = "overwrite") -> None:
    """Write chat records as JSON lines, one object per record with all four keys."""
    (records.select(*RECORD_FIELDS).write.mode(mode)
     .option("ignoreNullFields", "false").json(folder))


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Read every JSON-lines file below `folder` (batch subfolders included)."""
    return (spark.read.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true")
            .json(folder).select(*RECORD_FIELDS))
