"""Count rollups: hourly counts from raw events, daily sums from hours.

A rollup only covers closed buckets: the hourly one counts events before the
start of the current hour, the daily one sums hours before the start of the
current day. Its *frontier* is the first instant it does not cover, one
bucket past its newest bucket, taken over the whole table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.clock import floor_day, floor_hour, in_range, ts

KEYS = ["bucket_time", "event_type"]
UNITS = {"hour": "INTERVAL 1 HOUR", "day": "INTERVAL 1 DAY"}


def hourly_rollup(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Events per (UTC hour, type) for every event before ``H(as_of)``."""
    closed = in_range(raw, "timestamp", hi=ts(floor_hour(as_of)), hi_open=True)
    return closed.groupBy(F.date_trunc("hour", "timestamp").alias("bucket_time"), "event_type").agg(
        F.count("*").alias("event_count")
    )


def daily_rollup(hourly: DataFrame, as_of: datetime) -> DataFrame:
    """Stored hours summed per (UTC day, type) for hours before ``D(as_of)``."""
    closed = in_range(hourly, "bucket_time", hi=ts(floor_day(as_of)), hi_open=True)
    return closed.groupBy(F.date_trunc("day", "bucket_time").alias("bucket_time"), "event_type").agg(
        F.sum("event_count").cast("long").alias("event_count")
    )


def newest_bucket(counts: DataFrame) -> Column:
    """Newest bucket of a rollup as a scalar subquery (null when empty)."""
    return counts.agg(F.max("bucket_time")).scalar()


def frontier(counts: DataFrame, unit: str) -> Column:
    """First instant not covered by a rollup, as a scalar subquery."""
    return counts.agg(F.max("bucket_time") + F.expr(UNITS[unit])).scalar()


def lower_bound(counts: DataFrame, unit: str, cap: Column, when_empty: Column) -> Column:
    """``least(cap, frontier)`` as one scalar subquery, ``when_empty`` for an empty rollup."""
    newest = F.max("bucket_time")
    bound = F.when(newest.isNull(), when_empty).otherwise(F.least(cap, newest + F.expr(UNITS[unit])))
    return counts.agg(bound).scalar()


def frontier_table(counts: DataFrame, grain: str) -> DataFrame:
    """One row: grain, newest bucket, frontier and row count of a rollup."""
    return counts.agg(
        F.lit(grain).alias("grain"),
        F.max("bucket_time").alias("newest_bucket"),
        (F.max("bucket_time") + F.expr(UNITS[grain])).alias("frontier"),
        F.count("*").alias("rows"),
    )


def merge_counts(stored: DataFrame, fresh: DataFrame, frozen_before: datetime | None = None) -> DataFrame:
    """Merge fresh counts into a stored rollup, one row per key.

    A stored key without a fresh count is ``kept``; a fresh key not stored is
    ``inserted``; a key in both is ``replaced`` by the fresh count, unless its
    bucket starts before ``frozen_before`` (the cutoff of an earlier purge,
    whose raw rows are partly gone), where the stored count stays (``frozen``).
    """
    s = stored.select(*KEYS, F.col("event_count").alias("_stored"))
    f = fresh.select(*KEYS, F.col("event_count").alias("_fresh"))
    joined = s.join(f, KEYS, "full_outer")
    frozen = F.lit(False) if frozen_before is None else F.col("bucket_time") < ts(frozen_before)
    action = (
        F.when(F.col("_fresh").isNull(), "kept")
        .when(F.col("_stored").isNull(), "inserted")
        .when(frozen, "frozen")
        .otherwise("replaced")
    )
    return (
        joined.withColumn("action", action)
        .withColumn(
            "event_count",
            F.when(F.col("action").isin("kept", "frozen"), F.col("_stored")).otherwise(F.col("_fresh")).cast("long"),
        )
        .select(*KEYS, "event_count", "action")
    )
