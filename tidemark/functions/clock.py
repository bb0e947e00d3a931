"""Instants given as arguments: parsing, flooring and literals.

All arguments are UTC. ``as_of`` stands for the service's clock and is always
passed in, so that every job is reproducible.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH_DAY_AFTER = datetime(1970, 1, 2, tzinfo=timezone.utc)


def instant(value: str | datetime) -> datetime:
    """A UTC datetime from ISO text (``2026-06-09 12:30``) or a datetime."""
    if isinstance(value, datetime):
        dt = value
    else:
        text = value.strip().replace("Z", "+00:00")
        dt = datetime.fromisoformat(text)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def floor_hour(dt: datetime) -> datetime:
    return dt.replace(minute=0, second=0, microsecond=0)


def floor_day(dt: datetime) -> datetime:
    return dt.replace(hour=0, minute=0, second=0, microsecond=0)


def ts(dt: datetime) -> Column:
    """A timestamp literal; folded to a constant, so it reaches Parquet filters."""
    return F.lit(dt.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


# Partition columns derived from a time column, each a non-decreasing
# function of it, so a time bound implies a partition bound.
_PARTITION_OF = {
    "timestamp": {"event_date": lambda c: F.to_date(c)},
    "bucket_time": {"bucket_month": lambda c: F.date_format(c, "yyyy-MM"), "bucket_year": lambda c: F.year(c)},
}


def in_range(df, col: str, lo: Column | None = None, hi: Column | None = None, hi_open: bool = False):
    """Filter ``lo <= col <= hi`` (``< hi`` when ``hi_open``), adding partition bounds.

    When ``df`` carries a partition column derived from ``col`` (a store
    table), the same bounds are applied to it so that whole partitions are
    skipped before any file is opened.
    """
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= lo)
    if hi is not None:
        cond = cond & ((F.col(col) < hi) if hi_open else (F.col(col) <= hi))
    for part, of in _PARTITION_OF.get(col, {}).items():
        if part in df.columns:
            if lo is not None:
                cond = cond & (F.col(part) >= of(lo))
            if hi is not None:
                cond = cond & (F.col(part) <= of(hi))
    return df.where(cond)
