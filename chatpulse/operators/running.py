"""Running totals over an aggregated series, without funnelling the series through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(series: DataFrame, order_col: str, value_col: str, out_col: str,
                  block: F.Column, partition_cols: tuple[str, ...] = ()) -> DataFrame:
    """Add `out_col` = sum of `value_col` over rows up to and including this one.

    Rows are ordered by `order_col` within `partition_cols`. The series is cut into blocks
    (for time series, one block per day): a window inside each block gives the running sum
    there, a window over the per-block totals (one row per block, a much smaller table) gives
    each block's starting offset, and a join adds the two. Every step is partitioned, so a
    long series is never sorted by a single task. `order_col` must be unique within the
    partition, and `block` must not decrease as `order_col` grows; rows with a null block are
    left out.
    """
    # Both branches read one shuffle by block: the window sorts inside each block and the
    # block totals aggregate the same partitions, so the series upstream is computed once.
    # The null filter is the one the join below would infer; stating it here keeps the two
    # branches' plans identical, which is what lets Spark reuse the shuffle.
    keyed = (series.withColumn("__block", block).filter(F.col("__block").isNotNull())
             .repartition(*partition_cols, "__block"))
    within = Window.partitionBy(*partition_cols, "__block").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    inner = keyed.withColumn("__inner", F.sum(value_col).over(within))
    totals = keyed.groupBy(*partition_cols, "__block").agg(F.sum(value_col).alias("__block_total"))
    before = Window.partitionBy(*partition_cols).orderBy("__block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__offset", F.coalesce(F.sum("__block_total").over(before), F.lit(0)))
    return (inner.join(offsets.select(*partition_cols, "__block", "__offset"),
                       [*partition_cols, "__block"])
            .withColumn(out_col, (F.col("__inner") + F.col("__offset")).cast("bigint"))
            .drop("__block", "__inner", "__offset"))


def running_max_before(series: DataFrame, order_col: str, value_col: str, out_col: str,
                       block: F.Column) -> DataFrame:
    """Add `out_col` = max of `value_col` over rows strictly before this one in `order_col`
    order (null for the first row). `order_col` must be unique.

    Same scheme as `running_total`: a window inside each block, the maximum of all earlier
    blocks from a one-row-per-block table, and the larger of the two.
    """
    keyed = (series.withColumn("__block", block).filter(F.col("__block").isNotNull())
             .repartition("__block"))
    within = Window.partitionBy("__block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inner = keyed.withColumn("__inner", F.max(value_col).over(within))
    block_max = keyed.groupBy("__block").agg(F.max(value_col).alias("__block_max"))
    before = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_max.withColumn("__offset", F.max("__block_max").over(before))
    return (inner.join(offsets.select("__block", "__offset"), "__block")
            .withColumn(out_col, F.greatest("__inner", "__offset"))
            .drop("__block", "__inner", "__offset"))
