"""How event volumes develop: week over week, and one week ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.clock import instant, ts
from tidemark.sources import tables

WEEK_HOURS = 168


def type_trend_weekly(spark: SparkSession, tables_dir: str, factor: float = 2) -> DataFrame:
    """Each type's stored daily count beside that of the same weekday a week earlier.

    Every stored count is entered twice, under its own day and a week later,
    and the entries are added up, so that a type without events on either day
    keeps its row. Types that are gone are flagged ``vanished``; those at
    ``factor`` times the week before, or new, ``jumped``.
    """
    daily = tables.daily_stats(spark, tables_dir)
    span = daily.agg(F.struct((F.min("bucket_time") + F.expr("INTERVAL 7 DAYS")).alias("first"), F.max("bucket_time").alias("last"))).scalar()
    entry = lambda day, now, before: F.struct(day.alias("bucket_time"), now.alias("event_count"), before.alias("week_before"))
    day, n, none = F.col("bucket_time"), F.col("event_count"), F.lit(0).cast("long")
    entries = daily.select("event_type", F.explode(F.array(entry(day, n, none), entry(day + F.expr("INTERVAL 7 DAYS"), none, n))).alias("e"))
    sides = entries.select("event_type", "e.*").groupBy("bucket_time", "event_type").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("event_count", "week_before")]
    )
    compared = sides.withColumn("_span", span).where(
        "bucket_time between _span.first and _span.last and (event_count != 0 or week_before != 0)"
    )
    return compared.select(
        "bucket_time", "event_type", "event_count", "week_before", (n - F.col("week_before")).alias("change"),
        F.try_divide("event_count", "week_before").cast("double").alias("ratio"),
        F.when(n == 0, "vanished").when(n >= factor * F.col("week_before"), "jumped").alias("flag"),
    )


def forecast_hourly(spark: SparkSession, tables_dir: str, origin: str | None = None, weeks: int = 4) -> DataFrame:
    """Expected events per type for each of the 168 hours from ``origin`` on.

    The forecast is the mean count at the same weekday and hour in the
    ``weeks`` before, hours without events counting 0. Nothing from
    ``origin`` on is used. By default the origin lies a week before the end of
    the stored hours, so that the forecast can be compared with them.
    """
    hourly = tables.hourly_stats(spark, tables_dir)
    newest = hourly.agg(F.max("bucket_time") + F.expr(f"INTERVAL {1 - WEEK_HOURS} HOURS")).scalar()
    start = newest if origin is None else ts(instant(origin))
    past = hourly.withColumn("_origin", start).where("bucket_time < _origin")
    hours_back = F.ceil((F.unix_seconds("_origin") - F.unix_seconds("bucket_time")) / 3600)
    weeks_back = F.ceil(hours_back / WEEK_HOURS)
    same_hour = past.where(weeks_back <= weeks).groupBy(
        "event_type", (F.col("bucket_time") + F.make_dt_interval(weeks_back.cast("int") * 7)).alias("bucket_time")
    ).agg((F.sum("event_count") / weeks).alias("mean"))
    ahead = past.groupBy("event_type").agg(F.first("_origin").alias("_origin")).select(
        "event_type", F.explode(F.sequence("_origin", F.col("_origin") + F.expr(f"INTERVAL {WEEK_HOURS - 1} HOURS"), F.expr("INTERVAL 1 HOUR"))).alias("bucket_time")
    )
    return ahead.join(same_hour, ["event_type", "bucket_time"], "left").select("event_type", "bucket_time", F.coalesce("mean", F.lit(0.0)).alias("forecast"))
