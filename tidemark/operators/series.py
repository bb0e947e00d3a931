"""Tiered count queries: stored rollups plus the raw events they miss.

Each tier is filtered on the bare time column, so the bounds reach the
Parquet scan, and projected to ``(bucket, event_type, count)`` rows. The tiers
are unioned and aggregated once: partial sums are computed before the single
shuffle on the bucket key.

Stored buckets count whole when their start lies in the range (the start is
floored to the bucket), while raw events are clipped to the range exactly.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.clock import EPOCH_DAY_AFTER, HOUR, floor_day, floor_hour, in_range, ts
from tidemark.functions.text import trim_text
from tidemark.operators.rollup import frontier, lower_bound

SERIES_COLUMNS = ["bucket", "event_type", "count"]


def type_filter(event_type: str | None) -> str | None:
    """The type a query is restricted to: none for a missing or empty argument.

    A blank argument trims to the empty string, which matches no stored type.
    """
    if event_type is None or event_type == "":
        return None
    return trim_text(event_type)


def _typed(df: DataFrame, wanted: str | None) -> DataFrame:
    return df if wanted is None else df.where(F.col("event_type") == F.lit(wanted))


def _check_range(start: datetime, end: datetime) -> None:
    if start > end:
        raise ValueError("start_date cannot be after end_date")


def _total(tiers: list[DataFrame], keys: list[str]) -> DataFrame:
    union = tiers[0]
    for tier in tiers[1:]:
        union = union.unionByName(tier)
    return (
        union.groupBy(*keys)
        .agg(F.sum("count").cast("long").alias("count"))
        .where(F.col("count") != 0)
    )


def _raw_rows(raw: DataFrame, start: datetime, end: datetime, lower: Column | None, unit: str, wanted: str | None) -> DataFrame:
    rows = in_range(raw, "timestamp", ts(start), ts(end))
    if lower is not None:
        rows = in_range(rows, "timestamp", lower)
    rows = _typed(rows, wanted)
    return rows.select(F.date_trunc(unit, "timestamp").alias("bucket"), "event_type", F.lit(1).cast("long").alias("count"))


def _stored_rows(counts: DataFrame, low: datetime, end: datetime, lower: Column | None, unit: str, wanted: str | None) -> DataFrame:
    rows = in_range(counts, "bucket_time", ts(low), ts(end))
    if lower is not None:
        rows = in_range(rows, "bucket_time", lower)
    rows = _typed(rows, wanted)
    return rows.select(F.date_trunc(unit, "bucket_time").alias("bucket"), "event_type", F.col("event_count").alias("count"))


def series_hourly(
    raw: DataFrame,
    hourly: DataFrame,
    start: datetime,
    end: datetime,
    as_of: datetime,
    event_type: str | None = None,
) -> DataFrame:
    """Hourly counts per type from the hourly rollup plus the raw tail.

    Raw events count from the hourly frontier, or from the current hour if
    that is earlier; with an empty rollup every raw event in range counts.
    """
    _check_range(start, end)
    wanted = type_filter(event_type)
    lower = lower_bound(hourly, "hour", ts(floor_hour(as_of)), ts(start))
    tiers = [
        _stored_rows(hourly, floor_hour(start), end, None, "hour", wanted),
        _raw_rows(raw, start, end, lower, "hour", wanted),
    ]
    return _total(tiers, ["bucket", "event_type"]).orderBy("bucket", "event_type")


def series_daily(
    raw: DataFrame,
    hourly: DataFrame,
    daily: DataFrame,
    start: datetime,
    end: datetime,
    as_of: datetime,
    event_type: str | None = None,
    compat: bool = False,
) -> DataFrame:
    """Daily counts per type from the daily rollup, newer stored hours and raw events.

    Stored hours count from the daily frontier (or the current day if that
    is earlier). Raw events count from the later of the two frontiers, so no
    event is counted by two tiers. With ``compat`` the raw tier starts at the
    daily frontier instead (the compatibility rule), which counts
    already rolled-up hours of the current day twice.
    """
    _check_range(start, end)
    wanted = type_filter(event_type)
    if compat:
        hour_lower = lower_bound(daily, "day", ts(floor_day(as_of)), F.least(ts(floor_day(as_of)), ts(EPOCH_DAY_AFTER)))
        raw_lower = lower_bound(daily, "day", ts(floor_hour(as_of)), F.least(ts(floor_hour(as_of)), ts(EPOCH_DAY_AFTER)))
    else:
        hour_lower = lower_bound(daily, "day", ts(floor_day(as_of)), ts(floor_day(start)))
        raw_lower = F.coalesce(F.greatest(frontier(hourly, "hour"), frontier(daily, "day")), ts(start))
    day0 = floor_day(start)
    tiers = [
        _stored_rows(daily, day0, end, None, "day", wanted),
        _stored_rows(hourly, day0, end, hour_lower, "day", wanted),
        _raw_rows(raw, start, end, raw_lower, "day", wanted),
    ]
    return _total(tiers, ["bucket", "event_type"]).orderBy("bucket", "event_type")


def dashboard_summary(raw: DataFrame, hourly: DataFrame, as_of: datetime) -> DataFrame:
    """Per-type totals of the trailing 24 hours, largest first.

    Stored hours starting at or after ``as_of - 24h`` count whole; raw events
    count from one hour past the newest of those hours (from the cutoff when
    there is none). There is no upper bound, so future-dated events count.
    """
    cutoff = as_of - 24 * HOUR
    recent = in_range(hourly, "bucket_time", ts(cutoff))
    newest = recent.agg(F.max("bucket_time")).scalar()
    raw_lower = F.coalesce(newest + F.expr("INTERVAL 1 HOUR"), ts(cutoff))
    raw_rows = in_range(in_range(raw, "timestamp", ts(cutoff)), "timestamp", raw_lower)
    tiers = [
        recent.select("event_type", F.col("event_count").alias("count")),
        raw_rows.select("event_type", F.lit(1).cast("long").alias("count")),
    ]
    totals = _total(tiers, ["event_type"]).withColumnRenamed("count", "last_24h_count")
    return totals.orderBy(F.desc("last_24h_count"), F.asc("event_type"))


def read_rollup(counts: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Stored buckets whose start lies in ``[start, end]``; no flooring, no raw tail."""
    rows = in_range(counts, "bucket_time", ts(start), ts(end))
    return rows.select(F.col("bucket_time").alias("bucket"), "event_type", F.col("event_count").alias("count"))


def dense_hourly(series: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Fill a sparse hourly series with zero rows for every hour and type.

    Each type present in the series gets the full hour sequence by a
    generator (no join); the filled rows and the series are summed in one
    aggregation.
    """
    hours = F.sequence(ts(floor_hour(start)), ts(floor_hour(end)), F.expr("INTERVAL 1 HOUR"))
    types = series.select("event_type").distinct()
    filler = types.select(F.explode(hours).alias("bucket"), "event_type", F.lit(0).cast("long").alias("count"))
    return (
        series.select(*SERIES_COLUMNS)
        .unionByName(filler)
        .groupBy("bucket", "event_type")
        .agg(F.sum("count").cast("long").alias("count"))
        .orderBy("bucket", "event_type")
    )
