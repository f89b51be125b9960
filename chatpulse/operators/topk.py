"""Top-k reports with deterministic ties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(counts: DataFrame, key_col: str, n_col: str, k: int, rank_col: str = "rank",
          descending_key: bool = False) -> DataFrame:
    """The k rows with the highest `n_col`, ties by `key_col` (ascending unless
    `descending_key`), numbered 1..k in `rank_col`.

    The order-and-limit runs as a per-partition top-k followed by a merge of k rows per
    partition (TakeOrderedAndProject), so no full sort happens; numbering then touches k rows.
    """
    key_order = F.col(key_col).desc() if descending_key else F.col(key_col).asc()
    best = counts.orderBy(F.col(n_col).desc(), key_order).limit(k)
    numbered = best.withColumn(rank_col, F.row_number().over(
        Window.orderBy(F.col(n_col).desc(), key_order)).cast("int"))
    return numbered


def top_k_per_group(counts: DataFrame, group_col: str, key_col: str, n_col: str, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The k best keys in every group, ranked 1..k, ties by key ascending.

    Spark turns the row-number filter into a group limit that runs before the shuffle too,
    so a group holding a large share of the keys sends at most k rows per input partition.
    """
    w = Window.partitionBy(group_col).orderBy(F.col(n_col).desc(), F.col(key_col).asc())
    return (counts.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .filter(F.col(rank_col) <= k))
