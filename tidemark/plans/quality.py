"""Checks of the stored tables: drift, holes, repeats, spelling, constraints."""

from __future__ import annotations

import re
from decimal import MAX_EMAX, MIN_EMIN, Context, Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import json as J
from tidemark.functions.clock import floor_hour, instant, ts
from tidemark.functions.timefmt import iso_millis
from tidemark.operators import rollup as R
from tidemark.plans import defaults as D
from tidemark.sources import schemas, store, tables
from tidemark.sources.schemas import MAX_TYPE_LENGTH
from tidemark.sources.workspace import run_dir

KEYS = R.KEYS
def _recount(raw: DataFrame, cond: Column) -> DataFrame:
    return raw.where(cond).groupBy(F.date_trunc("hour", "timestamp").alias("bucket_time"), "event_type").agg(
        F.count("*").alias("recount")
    )


def rollup_drift_hourly(
    spark: SparkSession, tables_dir: str, as_of: str = D.AS_OF, check_from: str = D.DRIFT_CHECK_FROM
) -> DataFrame:
    """Stored hourly counts that differ from a recount of raw events.

    Checks closed hours from ``check_from`` up to the hourly frontier.
    """
    raw, hourly = tables.raw_events(spark, tables_dir), tables.hourly_stats(spark, tables_dir)
    lo = ts(instant(check_from))
    hi = F.least(R.frontier(hourly, "hour"), ts(floor_hour(instant(as_of))))
    recount = _recount(raw, (F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
    stored = hourly.where((F.col("bucket_time") >= lo) & (F.col("bucket_time") < hi)).select(
        *KEYS, F.col("event_count").alias("stored")
    )
    joined = stored.join(recount, KEYS, "full_outer").select(
        *KEYS, F.coalesce("stored", F.lit(0)).alias("stored"), F.coalesce("recount", F.lit(0)).alias("recount")
    )
    return joined.withColumn("diff", F.col("recount") - F.col("stored")).where(F.col("diff") != 0)


def daily_vs_hourly_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored days whose count differs from the sum of their stored hours."""
    hourly, daily = tables.hourly_stats(spark, tables_dir), tables.daily_stats(spark, tables_dir)
    newest_day = R.newest_bucket(daily)
    sums = hourly.groupBy(F.date_trunc("day", "bucket_time").alias("bucket_time"), "event_type").agg(
        F.sum("event_count").cast("long").alias("hourly_sum")
    )
    hour_days = sums.select("bucket_time").distinct()
    days = daily.join(hour_days, "bucket_time", "left_semi").select(*KEYS, F.col("event_count").alias("daily"))
    joined = days.join(sums, KEYS, "full_outer").where(F.col("bucket_time") <= newest_day)
    return joined.select(
        *KEYS,
        F.coalesce("daily", F.lit(0)).alias("daily"),
        F.coalesce("hourly_sum", F.lit(0)).alias("hourly_sum"),
    ).withColumn("diff", F.col("hourly_sum") - F.col("daily")).where(F.col("diff") != 0)


def frontier_holes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours inside the hourly rollup's span with raw events but no stored row."""
    raw, hourly = tables.raw_events(spark, tables_dir), tables.hourly_stats(spark, tables_dir)
    first = hourly.agg(F.min("bucket_time")).scalar()
    f_h = R.frontier(hourly, "hour")
    per_hour = (
        raw.where((F.col("timestamp") >= first) & (F.col("timestamp") < f_h))
        .groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
        .agg(F.count("*").alias("raw_events"), F.count_distinct("event_type").alias("types"))
    )
    stored_hours = hourly.select(F.col("bucket_time").alias("hour")).distinct()
    return per_hour.join(stored_hours, "hour", "left_anti")


def future_dated_events(spark: SparkSession, tables_dir: str, as_of: str = D.AS_OF) -> DataFrame:
    """Events dated after the clock, per day and type."""
    raw = tables.raw_events(spark, tables_dir)
    ahead = raw.where(F.col("timestamp") > ts(instant(as_of)))
    return ahead.groupBy(F.to_date("timestamp").alias("day"), "event_type").agg(
        F.count("*").alias("events"), F.min("timestamp").alias("earliest"), F.max("timestamp").alias("latest")
    )


def canonical_json(text: Column) -> Column:
    """JSON text with keys sorted and numbers in one spelling, for comparing values.

    Only texts that may hold a number with a point, an exponent, a negative
    zero or many digits are respelled in Python.
    """

    def respell(texts: pd.Series) -> pd.Series:
        def number(found: re.Match) -> str:
            if found[0][0] == '"':
                return found[0]
            value = Decimal(found[0])
            if not value:
                return "0"
            value = value.normalize(Context(prec=len(found[0]), Emax=MAX_EMAX, Emin=MIN_EMIN))
            return format(value, "f") if 0 <= value.adjusted() < 38 and value == value.to_integral_value() else str(value)

        token = re.compile(r'"(?:[^"\\]|\\.)*"|-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?')
        return texts.map(lambda text: token.sub(number, text), na_action="ignore")

    unusual = F.when(text.rlike(r"\d[.eE]|-0|\d{18}"), text)
    spelled = F.coalesce(F.pandas_udf(respell, T.StringType())(unusual), text)
    return F.coalesce(F.to_json(F.try_parse_json(spelled)), text)


def repeated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events repeating type, time and metadata under different ids.

    Equal texts are counted first. Only where one type and time has several
    texts are these brought into one spelling and counted again.
    """
    raw = tables.raw_events(spark, tables_dir)
    moment = ["event_type", "timestamp"]
    counted = raw.groupBy(*moment, "metadata").agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
    texts = counted.withColumn("_texts", F.count("*").over(Window.partitionBy(*moment)))
    respelled = texts.where("_texts > 1").withColumn("_meta_key", canonical_json(F.col("metadata"))).groupBy(*moment, "_meta_key").agg(
        F.min_by("metadata", "first_id").alias("metadata"), F.sum("copies").alias("copies"), F.min("first_id").alias("first_id")
    )
    columns = [*moment, "metadata", "copies", "first_id"]
    return texts.where("_texts = 1").select(columns).unionByName(respelled.select(columns)).where("copies >= 2")


def case_fold(col: Column) -> Column:
    """Unicode case folding, which Spark's functions lack; meant for distinct values."""

    def fold(values: pd.Series) -> pd.Series:
        return values.map(str.casefold, na_action="ignore")

    return F.pandas_udf(fold, T.StringType())(col)


def event_type_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored types that differ only in letter case, with their counts."""
    raw, hourly = tables.raw_events(spark, tables_dir), tables.hourly_stats(spark, tables_dir)
    raw_counts = raw.groupBy("event_type").agg(F.count("*").alias("raw_events"), F.lit(0).cast("long").alias("stored_count"))
    stored = hourly.groupBy("event_type").agg(
        F.lit(0).cast("long").alias("raw_events"), F.sum("event_count").cast("long").alias("stored_count")
    )
    per_type = raw_counts.unionByName(stored).groupBy("event_type").agg(
        F.sum("raw_events").cast("long").alias("raw_events"), F.sum("stored_count").cast("long").alias("stored_count")
    )
    folded = per_type.withColumn("folded", case_fold(F.col("event_type")))
    spellings = F.count("*").over(Window.partitionBy("folded"))
    return folded.withColumn("_n", spellings).where(F.col("_n") >= 2).select(
        "folded", "event_type", "raw_events", "stored_count"
    )


def event_type_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored event type with its count, first and last time and length."""
    raw = tables.raw_events(spark, tables_dir)
    return raw.groupBy("event_type").agg(
        F.count("*").alias("events"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.char_length(F.first("event_type")).cast("int").alias("length"),
    )


def frozen_late_events(
    spark: SparkSession, tables_dir: str, as_of: str = D.AS_OF, frozen_before: str = D.FROZEN_BEFORE
) -> DataFrame:
    """Raw events a protected merge leaves uncounted in hours before the purge cutoff."""
    raw, hourly = tables.raw_events(spark, tables_dir), tables.hourly_stats(spark, tables_dir)
    bound = ts(min(instant(frozen_before), floor_hour(instant(as_of))))
    recount = _recount(raw, F.col("timestamp") < bound)
    stored = hourly.where(F.col("bucket_time") < bound).select(*KEYS, F.col("event_count").alias("stored"))
    joined = stored.join(recount, KEYS, "inner").where(F.col("recount") > F.col("stored"))
    return joined.select(*KEYS, "stored", "recount", (F.col("recount") - F.col("stored")).alias("uncounted"))


# Constraints ---------------------------------------------------------------

def _counts_key(df: DataFrame) -> Column:
    return F.concat_ws(
        " | ", F.coalesce(iso_millis(F.col("bucket_time")), F.lit("null")), F.coalesce(F.col("event_type"), F.lit("null"))
    )


def _rule_rows(table: str, df: DataFrame, rules: dict[str, Column], key: Column) -> DataFrame:
    """One row per rule broken: offending rows and the smallest offending key."""
    aggs = []
    for name, broken in rules.items():
        aggs += [F.count_if(broken).alias(f"n_{name}"), F.min(F.when(broken, key)).alias(f"x_{name}")]
    totals = df.agg(*aggs)
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(name).alias("rule"), F.col(f"n_{name}").alias("violations"), F.col(f"x_{name}").alias("example"))
            for name in rules
        ])
    )
    return totals.select(stacked.alias("r")).select(
        F.lit(table).alias("table_name"), "r.rule", "r.violations", "r.example"
    ).where(F.col("violations") > 0)


def _unique_rows(table: str, df: DataFrame, cols: list[str], key: Column, rule: str) -> DataFrame:
    groups = df.groupBy(*cols).agg(F.count("*").alias("n"), F.min(key).alias("k")).where(F.col("n") > 1)
    return groups.agg(F.sum("n").cast("long").alias("violations"), F.min("k").alias("example")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations", "example"
    ).where(F.col("violations") > 0)


def raw_event_rules() -> dict[str, Column]:
    return {
        "not_null:id": F.col("id").isNull(),
        "not_null:event_type": F.col("event_type").isNull(),
        "not_null:timestamp": F.col("timestamp").isNull(),
        "not_null:metadata": F.col("metadata").isNull(),
        "max_length:event_type": F.char_length("event_type") > MAX_TYPE_LENGTH,
        "json_object:metadata": F.col("metadata").isNotNull()
        & (J.text_kind(F.btrim("metadata", F.lit(J.JSON_SPACE)), J.parse(F.btrim("metadata", F.lit(J.JSON_SPACE)))) != "object"),
    }


def count_rules() -> dict[str, Column]:
    return {
        "not_null:bucket_time": F.col("bucket_time").isNull(),
        "not_null:event_type": F.col("event_type").isNull(),
        "not_null:event_count": F.col("event_count").isNull(),
        "non_negative:event_count": F.col("event_count") < 0,
    }


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the stored tables breaking not-null, length, key and unique rules."""
    raw = tables.raw_events(spark, tables_dir)
    raw_key = F.coalesce(F.col("id"), F.lit("null"))
    parts = [
        _rule_rows("raw_events", raw, raw_event_rules(), raw_key),
        _unique_rows("raw_events", raw.where(F.col("id").isNotNull()), ["id"], F.col("id"), "unique:id"),
    ]
    for name in ("hourly_stats", "daily_stats"):
        counts = tables.read_table(spark, tables_dir, name)
        parts.append(_rule_rows(name, counts, count_rules(), _counts_key(counts)))
        parts.append(_unique_rows(name, counts, KEYS, _counts_key(counts), "unique:bucket_time,event_type"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_raw_events(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Check stored events against the declared rules and write a date-partitioned store.

    Rows breaking a rule go to a ``rejected`` table with the first rule they
    break; valid rows are written once, sorted by time within files, and a
    rerun replaces the store. Returns per-day figures read back from the store.
    """
    store_dir = store_dir or run_dir(spark, "load")
    raw = tables.raw_events(spark, tables_dir)
    dup_ids = (
        raw.where(F.col("id").isNotNull()).groupBy("id").agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    ).checkpoint(eager=True)
    flagged = raw.join(dup_ids, "id", "left")
    reason = None
    for name, broken in {**raw_event_rules(), "unique:id": F.col("_n").isNotNull()}.items():
        reason = F.when(broken, F.lit(name)) if reason is None else reason.when(broken, F.lit(name))
    checked = flagged.withColumn("rule", reason).drop("_n").checkpoint(eager=True)
    valid = checked.where(F.col("rule").isNull()).drop("rule").withColumn("event_date", F.to_date("timestamp"))
    store.write_table(valid, f"{store_dir}/raw_events", "event_date", ["timestamp"])
    store.replace_table(checked.where(F.col("rule").isNotNull()), f"{store_dir}/rejected")
    stored = spark.read.schema(schemas.STORED_EVENTS).parquet(f"{store_dir}/raw_events")
    return stored.groupBy("event_date").agg(
        F.count("*").alias("rows"),
        F.count_distinct("event_type").alias("types"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


# Reference SQL (DuckDB dialect) for the default arguments.

ROLLUP_DRIFT_HOURLY_SQL = """
WITH hi AS (SELECT least(max(bucket_time AT TIME ZONE 'UTC') + INTERVAL 1 HOUR, TIMESTAMP '2026-06-09 12:00:00') AS f
            FROM hourly_stats),
recount AS (
  SELECT date_trunc('hour', r."timestamp" AT TIME ZONE 'UTC') AS bucket_time, r.event_type, count(*) AS recount
  FROM raw_events r, hi
  WHERE r."timestamp" AT TIME ZONE 'UTC' >= TIMESTAMP '2026-05-01 00:00:00' AND r."timestamp" AT TIME ZONE 'UTC' < hi.f
  GROUP BY 1, 2
),
stored AS (
  SELECT h.bucket_time AT TIME ZONE 'UTC' AS bucket_time, h.event_type, h.event_count AS stored
  FROM hourly_stats h, hi
  WHERE h.bucket_time AT TIME ZONE 'UTC' >= TIMESTAMP '2026-05-01 00:00:00' AND h.bucket_time AT TIME ZONE 'UTC' < hi.f
)
SELECT coalesce(s.bucket_time, r.bucket_time) AS bucket_time, coalesce(s.event_type, r.event_type) AS event_type,
       coalesce(s.stored, 0) AS stored, coalesce(r.recount, 0) AS recount,
       coalesce(r.recount, 0) - coalesce(s.stored, 0) AS diff
FROM stored s FULL OUTER JOIN recount r ON s.bucket_time = r.bucket_time AND s.event_type = r.event_type
WHERE coalesce(r.recount, 0) <> coalesce(s.stored, 0)
"""

DAILY_VS_HOURLY_CHECK_SQL = """
WITH sums AS (
  SELECT date_trunc('day', bucket_time AT TIME ZONE 'UTC') AS bucket_time, event_type,
         CAST(sum(event_count) AS BIGINT) AS hourly_sum
  FROM hourly_stats GROUP BY 1, 2
),
days AS (SELECT DISTINCT bucket_time FROM sums),
daily AS (
  SELECT d.bucket_time AT TIME ZONE 'UTC' AS bucket_time, d.event_type, d.event_count AS daily
  FROM daily_stats d WHERE d.bucket_time AT TIME ZONE 'UTC' IN (SELECT bucket_time FROM days)
)
SELECT coalesce(d.bucket_time, s.bucket_time) AS bucket_time, coalesce(d.event_type, s.event_type) AS event_type,
       coalesce(d.daily, 0) AS daily, coalesce(s.hourly_sum, 0) AS hourly_sum,
       coalesce(s.hourly_sum, 0) - coalesce(d.daily, 0) AS diff
FROM daily d FULL OUTER JOIN sums s ON d.bucket_time = s.bucket_time AND d.event_type = s.event_type
WHERE coalesce(d.bucket_time, s.bucket_time) <= (SELECT max(bucket_time AT TIME ZONE 'UTC') FROM daily_stats)
  AND coalesce(s.hourly_sum, 0) <> coalesce(d.daily, 0)
"""

FRONTIER_HOLES_SQL = """
WITH b AS (SELECT min(bucket_time AT TIME ZONE 'UTC') AS first, max(bucket_time AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS f
           FROM hourly_stats),
per_hour AS (
  SELECT date_trunc('hour', r."timestamp" AT TIME ZONE 'UTC') AS hour, count(*) AS raw_events,
         count(DISTINCT r.event_type) AS types
  FROM raw_events r, b
  WHERE r."timestamp" AT TIME ZONE 'UTC' >= b.first AND r."timestamp" AT TIME ZONE 'UTC' < b.f
  GROUP BY 1
)
SELECT * FROM per_hour
WHERE hour NOT IN (SELECT bucket_time AT TIME ZONE 'UTC' FROM hourly_stats)
"""

FUTURE_DATED_EVENTS_SQL = """
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, event_type, count(*) AS events,
       min("timestamp" AT TIME ZONE 'UTC') AS earliest, max("timestamp" AT TIME ZONE 'UTC') AS latest
FROM raw_events WHERE "timestamp" AT TIME ZONE 'UTC' > TIMESTAMP '2026-06-09 12:30:00'
GROUP BY 1, 2
"""

EVENT_TYPE_CATALOG_SQL = """
SELECT event_type, count(*) AS events, min("timestamp" AT TIME ZONE 'UTC') AS first_ts,
       max("timestamp" AT TIME ZONE 'UTC') AS last_ts, CAST(length(event_type) AS INTEGER) AS length
FROM raw_events GROUP BY event_type
"""

FROZEN_LATE_EVENTS_SQL = """
WITH recount AS (
  SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS bucket_time, event_type, count(*) AS recount
  FROM raw_events WHERE "timestamp" AT TIME ZONE 'UTC' < TIMESTAMP '2026-05-10 02:00:00'
  GROUP BY 1, 2
)
SELECT h.bucket_time AT TIME ZONE 'UTC' AS bucket_time, h.event_type, h.event_count AS stored, r.recount,
       r.recount - h.event_count AS uncounted
FROM hourly_stats h JOIN recount r
  ON h.bucket_time AT TIME ZONE 'UTC' = r.bucket_time AND h.event_type = r.event_type
WHERE r.recount > h.event_count
"""


def _day(col: str) -> Column:
    return F.date_trunc("day", col).alias("day")


def tier_reconciliation_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and type: raw events, sum of stored hours and stored day count.

    Days where the three tiers disagree show where a query's answer depends
    on which tier serves it (late events, purged raw rows, stale rollups).
    """
    raw, hourly, daily = (
        tables.raw_events(spark, tables_dir),
        tables.hourly_stats(spark, tables_dir),
        tables.daily_stats(spark, tables_dir),
    )
    parts = [
        raw.select(_day("timestamp"), "event_type", F.lit(1).cast("long").alias("raw_events"),
                   F.lit(0).cast("long").alias("hourly_sum"), F.lit(0).cast("long").alias("daily_count")),
        hourly.select(_day("bucket_time"), "event_type", F.lit(0).cast("long").alias("raw_events"),
                      F.col("event_count").alias("hourly_sum"), F.lit(0).cast("long").alias("daily_count")),
        daily.select(_day("bucket_time"), "event_type", F.lit(0).cast("long").alias("raw_events"),
                     F.lit(0).cast("long").alias("hourly_sum"), F.col("event_count").alias("daily_count")),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    totals = union.groupBy("day", "event_type").agg(
        F.sum("raw_events").cast("long").alias("raw_events"),
        F.sum("hourly_sum").cast("long").alias("hourly_sum"),
        F.sum("daily_count").cast("long").alias("daily_count"),
    )
    return totals.withColumn(
        "agree", (F.col("raw_events") == F.col("hourly_sum")) & (F.col("hourly_sum") == F.col("daily_count"))
    )


TIER_RECONCILIATION_DAILY_SQL = """
WITH u AS (
  SELECT date_trunc('day', "timestamp" AT TIME ZONE 'UTC') AS day, event_type, 1 AS r, 0 AS h, 0 AS d FROM raw_events
  UNION ALL
  SELECT date_trunc('day', bucket_time AT TIME ZONE 'UTC'), event_type, 0, event_count, 0 FROM hourly_stats
  UNION ALL
  SELECT date_trunc('day', bucket_time AT TIME ZONE 'UTC'), event_type, 0, 0, event_count FROM daily_stats
)
SELECT day, event_type, CAST(sum(r) AS BIGINT) AS raw_events, CAST(sum(h) AS BIGINT) AS hourly_sum,
       CAST(sum(d) AS BIGINT) AS daily_count, sum(r) = sum(h) AND sum(h) = sum(d) AS agree
FROM u GROUP BY 1, 2
"""
