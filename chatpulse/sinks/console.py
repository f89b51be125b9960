"""A human-readable copy of records on the executors' consoles."""

from __future__ import annotations

from pyspark.sql import DataFrame


def print_lines(lines: DataFrame) -> None:
    """Print the single text column of every row where the row is processed: each executor's log
    holds its share, and no row passes through the driver."""
    def show(rows) -> None:
        for row in rows:
            print(row[0], flush=False)

    lines.foreachPartition(show)
