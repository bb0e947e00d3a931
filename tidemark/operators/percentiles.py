"""Exact rank percentiles for whole-number measures such as latencies.

The load test's rule: sort a group's n values ascending and take the value at
zero-based position ``floor(n * K / 100)``. Sorting every group would put a
big group into one task, so the values are first counted per distinct value
(a map-side combined aggregate whose size is bounded by the number of
distinct values), and the percentile is the smallest value whose running
count passes the wanted position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_percentiles(df: DataFrame, group_cols: list[str], value_col: str, percents: list[int]) -> DataFrame:
    """Per group: ``n``, ``p<K>`` for each K, and ``max`` over non-null values."""
    hist = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.count("*").alias("_c"))
    running = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group_cols)
    hist = hist.withColumn("_cum", F.sum("_c").over(running)).withColumn("_n", F.sum("_c").over(whole))
    aggs = [
        F.min(F.when(F.col("_cum") > F.floor(F.col("_n") * F.lit(k) / F.lit(100)), F.col(value_col))).alias(f"p{k}")
        for k in percents
    ]
    return hist.groupBy(*group_cols).agg(
        F.max("_n").cast("long").alias("n"), *aggs, F.max(value_col).alias("max")
    )
