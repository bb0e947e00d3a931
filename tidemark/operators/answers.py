"""Answering many range queries in one job.

Each request carries its own range, type filter and clock. Rather than run
one query per request, the requests are exploded into the buckets their
range covers and equi-joined with the stored rollups and with raw events
counted per (hour, type). Hours only partly inside a request's raw range (at
most two per request, since the raw tier's lower bounds are whole hours or
the request's own start) are split into whole minutes and at most two
partial minutes, counted exactly without pairing requests with rows (see
:func:`raw_counts`).
Requests meet the tables through an equi-join on hour or day keys chosen by
the length of their range, so a request reaching back years does not
explode into every hour and a short one does not read whole days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _interval(text: str) -> Column:
    return F.expr(f"INTERVAL {text}")


def HOUR() -> Column:
    return _interval("1 HOUR")


def DAY() -> Column:
    return _interval("1 DAY")


def MINUTE() -> Column:
    return _interval("1 MINUTE")


def MICRO() -> Column:
    return _interval("1 MICROSECOND")


def SHORT_SPAN() -> Column:
    return _interval("2 DAYS")


def _match_type(filter_col: str) -> Column:
    return F.col(filter_col).isNull() | (F.col("event_type") == F.col(filter_col))


def _buckets(df: DataFrame, lo: Column, hi: Column, step: Column, name: str) -> DataFrame:
    """One row per bucket start from ``lo`` to ``hi`` (both already floored)."""
    seq = F.when(lo <= hi, F.sequence(lo, hi, step))
    return df.withColumn(name, F.explode_outer(seq)).where(F.col(name).isNotNull())


def _whole(bucket: str, step: Column) -> Column:
    return (F.col(bucket) >= F.col("raw_lo")) & (F.col(bucket) + step - MICRO() <= F.col("raw_hi"))


def _by_month(requests: DataFrame, lo: Column, hi: Column, table: DataFrame, time_col: str) -> DataFrame:
    """Rows of ``table`` with ``lo <= time_col <= hi`` and the request's type, if it has one, paired with each request.

    Requests are exploded into the hours (ranges up to two days) or days
    (longer ranges) they cover and equi-joined on that key, so the fan-out
    follows the rows present: short ranges do not read whole days, and long
    ones do not explode into every hour. Each row stands once under its type
    and once under null, which is what requests for all types look for.
    """
    spread = requests.withColumn("_lo", lo).withColumn("_hi", hi).where(F.col("_lo") <= F.col("_hi"))
    short = F.col("_hi") - F.col("_lo") <= SHORT_SPAN()
    parts = []
    for unit, step, cond in (("hour", HOUR(), short), ("day", DAY(), ~short)):
        keys = F.sequence(F.date_trunc(unit, "_lo"), F.date_trunc(unit, "_hi"), step)
        side = spread.where(cond).withColumn("_key", F.explode(keys))
        names = F.array_distinct(F.array("event_type", F.lit(None).cast("string")))
        keyed = table.withColumn("_of", F.date_trunc(unit, time_col)).withColumn("_name", F.explode(names))
        parts.append(side.join(keyed, (F.col("_key") == F.col("_of")) & F.col("type_filter").eqNullSafe(F.col("_name"))))
    joined = parts[0].unionByName(parts[1])
    return joined.where(F.col(time_col).between(F.col("_lo"), F.col("_hi"))).drop("_key", "_of", "_name", "_lo", "_hi")


def raw_counts(requests: DataFrame, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw events per request, hour and type inside ``[raw_lo, raw_hi]``: those of whole hours, and those of edge hours.

    A whole hour has one row for each type. An edge hour has several, which are still to be summed.

    ``requests``: ``request_id, raw_lo, raw_hi, type_filter``. Whole hours
    come from counts per (hour, type) and whole minutes of the (at most two)
    edge hours from counts per (minute, type). The few minutes only partly
    inside a range are counted exactly: their bounds become marker rows
    merged into the (minute, type) group of raw rows, and a running count
    read at the two markers gives the rows between them, with no pairing of
    requests and rows.
    """
    out = ["request_id", "hour", "event_type", "n"]
    # Ranges may reach far beyond the stored events.
    first, last = raw.agg(F.min("timestamp")).scalar(), raw.agg(F.max("timestamp")).scalar()
    requests = requests.withColumn("raw_lo", F.greatest("raw_lo", F.date_trunc("hour", first))).withColumn(
        "raw_hi", F.least("raw_hi", F.date_trunc("hour", last) + HOUR() - MICRO())
    ).checkpoint(eager=True)
    per_hour = raw.groupBy(F.date_trunc("hour", "timestamp").alias("hour"), "event_type").agg(F.count("*").alias("n"))
    first_whole = F.when(
        F.date_trunc("hour", "raw_lo") == F.col("raw_lo"), F.col("raw_lo")
    ).otherwise(F.date_trunc("hour", "raw_lo") + HOUR())
    last_whole = F.date_trunc("hour", F.col("raw_hi") + MICRO()) - HOUR()
    full_hours = _by_month(requests, first_whole, last_whole, per_hour, "hour")

    # Edge hours: the hour holding each bound when that hour is not whole.
    lo_edge = F.when(F.date_trunc("hour", "raw_lo") != F.col("raw_lo"), F.date_trunc("hour", "raw_lo"))
    hi_edge = F.when(F.date_trunc("hour", F.col("raw_hi") + MICRO()) != F.col("raw_hi") + MICRO(), F.date_trunc("hour", "raw_hi"))
    edges = (
        requests.where(F.col("raw_lo") <= F.col("raw_hi"))
        .withColumn("hour", F.explode(F.array_distinct(F.array(lo_edge, hi_edge))))
        .where(F.col("hour").isNotNull())
    )
    minutes = _buckets(
        edges,
        F.greatest(F.col("hour"), F.date_trunc("minute", "raw_lo")),
        F.least(F.col("hour") + HOUR() - MINUTE(), F.date_trunc("minute", "raw_hi")),
        MINUTE(),
        "minute",
    ).checkpoint(eager=True)
    rows = raw.select(F.date_trunc("minute", "timestamp").alias("minute"), "event_type", "timestamp")
    edge_rows = rows.join(minutes.select("minute").distinct(), "minute", "left_semi")
    per_minute = edge_rows.groupBy("minute", "event_type").agg(F.count("*").alias("n"))
    full_minutes = minutes.where(_whole("minute", MINUTE())).join(per_minute, "minute").where(_match_type("type_filter"))

    parts = minutes.where(~_whole("minute", MINUTE()))
    part_rows = edge_rows.join(parts.select("minute").distinct(), "minute", "left_semi")
    types_there = part_rows.select("minute", "event_type").distinct()
    marks = parts.join(types_there, "minute").where(_match_type("type_filter"))
    # Kind orders ties: the lower bound before rows at the same instant, the upper after.
    merged = (
        part_rows.select("minute", "event_type", F.col("timestamp").alias("at"), F.lit(0).alias("kind"),
                         F.lit(None).cast("long").alias("request_id"), F.lit(None).cast("timestamp").alias("hour"))
        .unionByName(marks.select("minute", "event_type", F.col("raw_lo").alias("at"), F.lit(-1).alias("kind"), "request_id", "hour"))
        .unionByName(marks.select("minute", "event_type", F.col("raw_hi").alias("at"), F.lit(1).alias("kind"), "request_id", "hour"))
    )
    running = Window.partitionBy("minute", "event_type").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = merged.withColumn("_c", F.sum(F.when(F.col("kind") == 0, 1).otherwise(0)).over(running))
    partial = (
        counted.where(F.col("kind") != 0)
        .groupBy("request_id", "hour", "minute", "event_type")
        .agg((F.sum(F.when(F.col("kind") == 1, F.col("_c"))) - F.sum(F.when(F.col("kind") == -1, F.col("_c")))).alias("n"))
        .where(F.col("n") > 0)
    )
    return full_hours.select(*out), full_minutes.select(*out).unionByName(partial.select(*out))


def answer_requests(requests: DataFrame, raw: DataFrame, hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Tiered answer of every request: ``request_id, interval, bucket, event_type, count``.

    A tier ends at the request's clock or at the end of what is stored,
    whichever is earlier, and the next tier begins there. So no event counts twice,
    and no bucket of a request comes from two tiers, except days put together from
    hours. Only those and hours at the edge of a range are summed per request. All
    other rows, by far the most, are final where they are joined and not shuffled.

    ``requests``: ``request_id, interval, start_ts, end_ts, type_filter, as_of``,
    a row for each ``request_id``.
    """
    # A bucket and type that is stored in several rows counts with all of them.
    hourly, daily = (t.groupBy("bucket_time", "event_type").agg(F.sum("event_count").alias("event_count")) for t in (hourly, daily))
    reqs = requests.select("request_id", "interval", "start_ts", "end_ts", "type_filter", "as_of")
    # Where stored hours and days end for a request; null for an empty table.
    hours_end = F.least(F.date_trunc("hour", "as_of"), hourly.agg(F.max("bucket_time") + HOUR()).scalar())
    days_end = F.least(F.date_trunc("day", "as_of"), daily.agg(F.max("bucket_time") + DAY()).scalar())
    reqs = reqs.withColumn("hours_end", F.when(hourly.agg(F.count("*")).scalar() > 0, hours_end)).withColumn(
        "days_end", F.when(daily.agg(F.count("*")).scalar() > 0, days_end)
    ).checkpoint(eager=True)
    hour_reqs = reqs.where(F.col("interval") == "hour")
    day_reqs = reqs.where(F.col("interval") == "day")

    def stored(asked: DataFrame, table: DataFrame, begin: Column, end: str) -> DataFrame:
        first, last = table.agg(F.min("bucket_time")).scalar(), table.agg(F.max("bucket_time")).scalar()
        until = F.least(F.col("end_ts"), F.col(end) - MICRO(), last)
        return _by_month(asked, F.greatest(begin, first), until, table, "bucket_time")

    def counted(asked: DataFrame, begin: Column) -> tuple[DataFrame, DataFrame]:
        return raw_counts(asked.select("request_id", begin.alias("raw_lo"), F.col("end_ts").alias("raw_hi"), "type_filter"), raw)

    def rows(tier: DataFrame, interval: str, bucket: str | Column, count: str) -> DataFrame:
        bucket = F.col(bucket) if isinstance(bucket, str) else bucket
        return tier.select("request_id", F.lit(interval).alias("interval"), bucket.alias("bucket"), "event_type", F.col(count).cast("long").alias("count"))

    # Hourly requests: stored hours from H(start), then raw events.
    hours = stored(hour_reqs, hourly, F.date_trunc("hour", "start_ts"), "hours_end")
    whole_hours, edge_hours = counted(hour_reqs, F.greatest("start_ts", "hours_end"))

    # Daily requests: stored days from D(start), then stored hours, then raw events.
    first_day = F.date_trunc("day", "start_ts")
    days = stored(day_reqs, daily, first_day, "days_end")
    day_hours = stored(day_reqs, hourly, F.greatest(first_day, "days_end"), "hours_end")
    day_raw = counted(day_reqs, F.greatest("start_ts", "hours_end", "days_end"))

    final = [rows(hours, "hour", "bucket_time", "event_count"), rows(whole_hours, "hour", "hour", "n"), rows(days, "day", "bucket_time", "event_count")]
    parts = [rows(edge_hours, "hour", "hour", "n"), rows(day_hours, "day", F.date_trunc("day", "bucket_time"), "event_count")]
    parts += [rows(tier, "day", F.date_trunc("day", "hour"), "n") for tier in day_raw]
    summed = reduce(DataFrame.unionByName, parts).groupBy("request_id", "interval", "bucket", "event_type").agg(F.sum("count").alias("count"))
    return reduce(DataFrame.unionByName, [*final, summed]).where(F.col("count") != 0)
