"""Jobs answering count queries from the stored rollups and raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.clock import in_range, instant
from tidemark.functions.timefmt import iso_millis
from tidemark.operators import rollup as R
from tidemark.operators import series as S
from tidemark.plans import defaults as D
from tidemark.sources import store, tables
from tidemark.sources.schemas import SNAPSHOT
from tidemark.sources.workspace import run_dir


def _inputs(spark: SparkSession, tables_dir: str):
    return tables.raw_events(spark, tables_dir), tables.hourly_stats(spark, tables_dir), tables.daily_stats(spark, tables_dir)


def hourly_rollup(spark: SparkSession, tables_dir: str, as_of: str = D.AS_OF) -> DataFrame:
    """Events per closed UTC hour and type, counted from raw events."""
    return R.hourly_rollup(tables.raw_events(spark, tables_dir), instant(as_of))


def daily_rollup(spark: SparkSession, tables_dir: str, as_of: str = D.AS_OF) -> DataFrame:
    """Stored hours summed per closed UTC day and type."""
    return R.daily_rollup(tables.hourly_stats(spark, tables_dir), instant(as_of))


def rollup_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest bucket, frontier and size of each stored rollup."""
    hourly = R.frontier_table(tables.hourly_stats(spark, tables_dir), "hour")
    daily = R.frontier_table(tables.daily_stats(spark, tables_dir), "day")
    return hourly.unionByName(daily)


def series_hourly(
    spark: SparkSession,
    tables_dir: str,
    start: str = D.HOURLY_START,
    end: str = D.RANGE_END,
    as_of: str = D.AS_OF,
    event_type: str | None = None,
) -> DataFrame:
    """Hourly counts per type over a range, rollup plus raw tail."""
    raw, hourly, _ = _inputs(spark, tables_dir)
    return S.series_hourly(raw, hourly, instant(start), instant(end), instant(as_of), event_type)


def series_daily(
    spark: SparkSession,
    tables_dir: str,
    start: str = D.DAILY_START,
    end: str = D.RANGE_END,
    as_of: str = D.AS_OF,
    event_type: str | None = None,
) -> DataFrame:
    """Daily counts per type from daily rollup, newer hours and raw tail."""
    raw, hourly, daily = _inputs(spark, tables_dir)
    return S.series_daily(raw, hourly, daily, instant(start), instant(end), instant(as_of), event_type)


def series_daily_compat(
    spark: SparkSession,
    tables_dir: str,
    start: str = D.DAILY_START,
    end: str = D.RANGE_END,
    as_of: str = D.AS_OF,
    event_type: str | None = None,
) -> DataFrame:
    """Daily counts under the compatibility rule: the raw tail starts at the daily frontier."""
    raw, hourly, daily = _inputs(spark, tables_dir)
    return S.series_daily(raw, hourly, daily, instant(start), instant(end), instant(as_of), event_type, compat=True)


def dashboard_summary(spark: SparkSession, tables_dir: str, as_of: str = D.AS_OF) -> DataFrame:
    """Per-type totals for the trailing 24 hours."""
    raw, hourly, _ = _inputs(spark, tables_dir)
    return S.dashboard_summary(raw, hourly, instant(as_of))


def read_rollup(spark: SparkSession, tables_dir: str, start: str = D.READ_ROLLUP_START, end: str = D.RANGE_END) -> DataFrame:
    """Stored hourly buckets starting inside a range."""
    return S.read_rollup(tables.hourly_stats(spark, tables_dir), instant(start), instant(end))


def read_rollup_daily(spark: SparkSession, tables_dir: str, start: str = D.READ_DAILY_START, end: str = D.RANGE_END) -> DataFrame:
    """Stored daily buckets starting inside a range."""
    return S.read_rollup(tables.daily_stats(spark, tables_dir), instant(start), instant(end))


def dense_series_hourly(
    spark: SparkSession, tables_dir: str, start: str = D.HOURLY_START, end: str = D.RANGE_END, as_of: str = D.AS_OF
) -> DataFrame:
    """Hourly tiered counts with a zero row for every hour and type, for charts."""
    series = series_hourly(spark, tables_dir, start, end, as_of)
    return S.dense_hourly(series, instant(start), instant(end))


def direct_hourly_counts(spark: SparkSession, tables_dir: str, start: str = D.HOURLY_START, end: str = D.RANGE_END) -> DataFrame:
    """Raw events per hour and type over a range, a direct count to check the tiered answer against."""
    return _direct(spark, tables_dir, start, end, "hour")


def direct_daily_counts(spark: SparkSession, tables_dir: str, start: str = D.DAILY_START, end: str = D.RANGE_END) -> DataFrame:
    """Raw events per day and type over a range."""
    return _direct(spark, tables_dir, start, end, "day")


def _direct(spark: SparkSession, tables_dir: str, start: str, end: str, unit: str) -> DataFrame:
    raw = tables.raw_events(spark, tables_dir)
    lo, hi = instant(start), instant(end)
    rows = in_range(raw, "timestamp", S.ts(lo), S.ts(hi))
    return rows.groupBy(F.date_trunc(unit, "timestamp").alias("bucket"), "event_type").agg(F.count("*").alias("count"))


def render_series(series: DataFrame) -> DataFrame:
    """Series rows as the service's JSON objects, with ISO millisecond buckets."""
    iso = series.withColumn("bucket_iso", iso_millis(F.col("bucket")))
    return iso.select(
        "bucket_iso",
        "event_type",
        "count",
        F.to_json(F.struct(F.col("bucket_iso").alias("bucket"), "event_type", "count")).alias("json"),
    )


def format_series_json(
    spark: SparkSession,
    tables_dir: str,
    start: str = D.HOURLY_START,
    end: str = D.RANGE_END,
    as_of: str = D.AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Render the hourly series as JSON and write it as JSON lines in bucket order."""
    out_dir = out_dir or run_dir(spark, "series_json")
    rendered = render_series(series_hourly(spark, tables_dir, start, end, as_of))
    rendered.orderBy("bucket_iso", "event_type").select("json").write.mode("errorifexists").text(out_dir)
    return rendered


def render_summary(summary: DataFrame) -> DataFrame:
    """The summary as one ``{"metrics": [...]}`` document, largest total first.

    The document holds one entry per event type seen in the last 24 hours,
    so its size follows the type catalogue, not the event volume.
    """
    entry = F.struct(
        (-F.col("last_24h_count")).alias("k1"),
        F.col("event_type").alias("k2"),
        F.struct("event_type", "last_24h_count").alias("item"),
    )
    items = F.transform(F.sort_array(F.collect_list(entry)), lambda e: e["item"])
    return summary.agg(items.alias("metrics")).select(
        F.to_json(F.struct("metrics")).alias("json"), F.size("metrics").cast("int").alias("types")
    )


def format_summary_json(spark: SparkSession, tables_dir: str, as_of: str = D.AS_OF) -> DataFrame:
    """The trailing-24-hour summary as one JSON document."""
    return render_summary(dashboard_summary(spark, tables_dir, as_of))


SNAPSHOT_TTL_SECONDS = 60


def dashboard_snapshot(
    spark: SparkSession, tables_dir: str, as_of: str = D.AS_OF, snapshot_dir: str | None = None
) -> DataFrame:
    """The summary stored with its computation time, reused while under 60 s old.

    A stored snapshot younger than the time to live is returned unchanged,
    even if events arrived since; otherwise the summary is recomputed at
    ``as_of`` and replaces the stored one.
    """
    clock = instant(as_of)
    path = snapshot_dir or f"{run_dir(spark, 'dashboard')}/snapshot"
    if store.exists(spark, path):
        stored = spark.read.schema(SNAPSHOT).parquet(path)
        age = stored.agg(
            ((F.unix_micros(S.ts(clock)) - F.unix_micros(F.max("computed_at"))) / F.lit(1e6)).alias("age")
        ).first()["age"]
        if age is not None and age < SNAPSHOT_TTL_SECONDS:
            return stored
    fresh = dashboard_summary(spark, tables_dir, as_of).withColumn("computed_at", S.ts(clock))
    store.replace_table(fresh, path)
    return spark.read.schema(SNAPSHOT).parquet(path)


# Reference SQL (DuckDB dialect) for the default arguments, used to test the
# jobs above against a plain statement over the same tables. Times are
# converted to UTC wall time first so that the session zone does not matter.

HOURLY_ROLLUP_SQL = """
SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS bucket_time, event_type,
       count(*) AS event_count
FROM raw_events
WHERE "timestamp" AT TIME ZONE 'UTC' < TIMESTAMP '2026-06-09 12:00:00'
GROUP BY 1, 2
"""

DAILY_ROLLUP_SQL = """
SELECT date_trunc('day', bucket_time AT TIME ZONE 'UTC') AS bucket_time, event_type,
       CAST(sum(event_count) AS BIGINT) AS event_count
FROM hourly_stats
WHERE bucket_time AT TIME ZONE 'UTC' < TIMESTAMP '2026-06-09 00:00:00'
GROUP BY 1, 2
"""

ROLLUP_FRONTIER_SQL = """
SELECT 'hour' AS grain, max(bucket_time AT TIME ZONE 'UTC') AS newest_bucket,
       max(bucket_time AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS frontier, count(*) AS "rows"
FROM hourly_stats
UNION ALL
SELECT 'day', max(bucket_time AT TIME ZONE 'UTC'), max(bucket_time AT TIME ZONE 'UTC') + INTERVAL 1 DAY, count(*)
FROM daily_stats
"""

SERIES_HOURLY_SQL = """
WITH f AS (SELECT max(bucket_time AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS f_h FROM hourly_stats),
tiers AS (
  SELECT bucket_time AT TIME ZONE 'UTC' AS bucket, event_type, event_count AS n
  FROM hourly_stats
  WHERE bucket_time AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2026-06-07 00:00:00' AND TIMESTAMP '2026-06-09 12:30:00'
  UNION ALL
  SELECT date_trunc('hour', r."timestamp" AT TIME ZONE 'UTC'), r.event_type, 1
  FROM raw_events r, f
  WHERE r."timestamp" AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2026-06-07 00:00:00' AND TIMESTAMP '2026-06-09 12:30:00'
    AND (f.f_h IS NULL OR r."timestamp" AT TIME ZONE 'UTC' >= least(TIMESTAMP '2026-06-09 12:00:00', f.f_h))
)
SELECT bucket, event_type, CAST(sum(n) AS BIGINT) AS count
FROM tiers GROUP BY 1, 2 HAVING sum(n) <> 0 ORDER BY 1, 2
"""

SERIES_DAILY_SQL = """
WITH f AS (
  SELECT (SELECT max(bucket_time AT TIME ZONE 'UTC') + INTERVAL 1 HOUR FROM hourly_stats) AS f_h,
         (SELECT max(bucket_time AT TIME ZONE 'UTC') + INTERVAL 1 DAY FROM daily_stats) AS f_d
),
tiers AS (
  SELECT bucket_time AT TIME ZONE 'UTC' AS bucket, event_type, event_count AS n
  FROM daily_stats
  WHERE bucket_time AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2026-05-25 00:00:00' AND TIMESTAMP '2026-06-09 12:30:00'
  UNION ALL
  SELECT date_trunc('day', h.bucket_time AT TIME ZONE 'UTC'), h.event_type, h.event_count
  FROM hourly_stats h, f
  WHERE h.bucket_time AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2026-05-25 00:00:00' AND TIMESTAMP '2026-06-09 12:30:00'
    AND (f.f_d IS NULL OR h.bucket_time AT TIME ZONE 'UTC' >= least(TIMESTAMP '2026-06-09 00:00:00', f.f_d))
  UNION ALL
  SELECT date_trunc('day', r."timestamp" AT TIME ZONE 'UTC'), r.event_type, 1
  FROM raw_events r, f
  WHERE r."timestamp" AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2026-05-25 00:00:00' AND TIMESTAMP '2026-06-09 12:30:00'
    AND (coalesce(f.f_h, f.f_d) IS NULL
         OR r."timestamp" AT TIME ZONE 'UTC' >= greatest(coalesce(f.f_h, f.f_d), coalesce(f.f_d, f.f_h)))
)
SELECT bucket, event_type, CAST(sum(n) AS BIGINT) AS count
FROM tiers GROUP BY 1, 2 HAVING sum(n) <> 0 ORDER BY 1, 2
"""

SERIES_DAILY_COMPAT_SQL = """
WITH f AS (
  SELECT coalesce(max(bucket_time AT TIME ZONE 'UTC') + INTERVAL 1 DAY, TIMESTAMP '1970-01-02 00:00:00') AS f_d
  FROM daily_stats
),
tiers AS (
  SELECT bucket_time AT TIME ZONE 'UTC' AS bucket, event_type, event_count AS n
  FROM daily_stats
  WHERE bucket_time AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2026-05-25 00:00:00' AND TIMESTAMP '2026-06-09 12:30:00'
  UNION ALL
  SELECT date_trunc('day', h.bucket_time AT TIME ZONE 'UTC'), h.event_type, h.event_count
  FROM hourly_stats h, f
  WHERE h.bucket_time AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2026-05-25 00:00:00' AND TIMESTAMP '2026-06-09 12:30:00'
    AND (h.bucket_time AT TIME ZONE 'UTC' >= TIMESTAMP '2026-06-09 00:00:00' OR h.bucket_time AT TIME ZONE 'UTC' >= f.f_d)
  UNION ALL
  SELECT date_trunc('day', r."timestamp" AT TIME ZONE 'UTC'), r.event_type, 1
  FROM raw_events r, f
  WHERE r."timestamp" AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2026-05-25 00:00:00' AND TIMESTAMP '2026-06-09 12:30:00'
    AND (r."timestamp" AT TIME ZONE 'UTC' >= TIMESTAMP '2026-06-09 12:00:00' OR r."timestamp" AT TIME ZONE 'UTC' >= f.f_d)
)
SELECT bucket, event_type, CAST(sum(n) AS BIGINT) AS count
FROM tiers GROUP BY 1, 2 HAVING sum(n) <> 0 ORDER BY 1, 2
"""

DASHBOARD_SUMMARY_SQL = """
WITH recent AS (
  SELECT event_type, event_count, bucket_time AT TIME ZONE 'UTC' AS b
  FROM hourly_stats WHERE bucket_time AT TIME ZONE 'UTC' >= TIMESTAMP '2026-06-08 12:30:00'
),
tiers AS (
  SELECT event_type, event_count AS n FROM recent
  UNION ALL
  SELECT event_type, 1 FROM raw_events
  WHERE "timestamp" AT TIME ZONE 'UTC' >= TIMESTAMP '2026-06-08 12:30:00'
    AND "timestamp" AT TIME ZONE 'UTC' >= coalesce((SELECT max(b) + INTERVAL 1 HOUR FROM recent),
                                                   TIMESTAMP '2026-06-08 12:30:00')
)
SELECT event_type, CAST(sum(n) AS BIGINT) AS last_24h_count
FROM tiers GROUP BY 1 HAVING sum(n) <> 0 ORDER BY 2 DESC, 1
"""

READ_ROLLUP_SQL = """
SELECT bucket_time AT TIME ZONE 'UTC' AS bucket, event_type, event_count AS count
FROM hourly_stats
WHERE bucket_time AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2026-06-07 12:30:00' AND TIMESTAMP '2026-06-09 12:30:00'
"""

READ_ROLLUP_DAILY_SQL = """
SELECT bucket_time AT TIME ZONE 'UTC' AS bucket, event_type, event_count AS count
FROM daily_stats
WHERE bucket_time AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2026-01-15 00:00:00' AND TIMESTAMP '2026-06-09 12:30:00'
"""

DIRECT_HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS bucket, event_type, count(*) AS count
FROM raw_events
WHERE "timestamp" AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2026-06-07 00:00:00' AND TIMESTAMP '2026-06-09 12:30:00'
GROUP BY 1, 2
"""

DIRECT_DAILY_COUNTS_SQL = """
SELECT date_trunc('day', "timestamp" AT TIME ZONE 'UTC') AS bucket, event_type, count(*) AS count
FROM raw_events
WHERE "timestamp" AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2026-05-25 00:00:00' AND TIMESTAMP '2026-06-09 12:30:00'
GROUP BY 1, 2
"""

DENSE_SERIES_HOURLY_SQL = """
WITH f AS (SELECT max(bucket_time AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS f_h FROM hourly_stats),
tiers AS (
  SELECT bucket_time AT TIME ZONE 'UTC' AS bucket, event_type, event_count AS n
  FROM hourly_stats
  WHERE bucket_time AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2026-06-07 00:00:00' AND TIMESTAMP '2026-06-09 12:30:00'
  UNION ALL
  SELECT date_trunc('hour', r."timestamp" AT TIME ZONE 'UTC'), r.event_type, 1
  FROM raw_events r, f
  WHERE r."timestamp" AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2026-06-07 00:00:00' AND TIMESTAMP '2026-06-09 12:30:00'
    AND (f.f_h IS NULL OR r."timestamp" AT TIME ZONE 'UTC' >= least(TIMESTAMP '2026-06-09 12:00:00', f.f_h))
),
series AS (SELECT bucket, event_type, sum(n) AS count FROM tiers GROUP BY 1, 2 HAVING sum(n) <> 0),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2026-06-07 00:00:00', TIMESTAMP '2026-06-09 12:00:00', INTERVAL 1 HOUR)) AS bucket),
types AS (SELECT DISTINCT event_type FROM series)
SELECT h.bucket, t.event_type, CAST(coalesce(s.count, 0) AS BIGINT) AS count
FROM hours h CROSS JOIN types t LEFT JOIN series s ON s.bucket = h.bucket AND s.event_type = t.event_type
ORDER BY 1, 2
"""
