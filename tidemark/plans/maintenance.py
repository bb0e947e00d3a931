"""Maintenance: hourly recount and merge, daily sum and merge, retention purge.

The jobs work on an *event store*: a folder holding ``raw_events``
(partitioned by ``event_date``), ``hourly_stats`` (by ``bucket_month``),
``daily_stats`` (by ``bucket_year``), ``purge_log``, the cutoffs of past
purges, and ``run_log``, the rows that each step of each run changed. A store
can be seeded from a folder of tables.

Every job takes one clock, ``as_of``. Hourly merges run before daily ones and
both before the purge, so the rollups always hold what the purge removes.
Hours that start before the last recorded purge cutoff are frozen: their raw
events are partly gone, so a recount would shrink them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.clock import floor_day, instant, ts
from tidemark.operators import rollup as R
from tidemark.plans import defaults as D
from tidemark.sources import schemas, store, tables
from tidemark.sources.workspace import run_dir

PARTITIONS = {
    "raw_events": ("event_date", lambda: F.to_date("timestamp"), ["timestamp"]),
    "hourly_stats": ("bucket_month", lambda: F.date_format("bucket_time", "yyyy-MM"), ["bucket_time", "event_type"]),
    "daily_stats": ("bucket_year", lambda: F.year("bucket_time"), ["bucket_time", "event_type"]),
}


@dataclass
class EventStore:
    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return store.exists(self.spark, self.path(name))

    def seed(self, tables_dir: str, names=("raw_events", "hourly_stats", "daily_stats")) -> "EventStore":
        """Copy the named tables from a folder of tables unless already stored."""
        for name in names:
            if not self.has(name):
                self.write(name, tables.read_table(self.spark, tables_dir, name))
        return self

    def read(self, name: str) -> DataFrame:
        schema = schemas.TABLES[name]
        # The declared schema also reads an empty table, which has no files to infer from.
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.fieldNames())

    def partition_of(self, name: str) -> F.Column:
        """The partition value of a row of the named table."""
        return PARTITIONS[name][1]()

    def in_partitions_of(self, name: str, stored: DataFrame, rows: DataFrame) -> DataFrame:
        """Stored rows lying in the partitions that ``rows`` fall in."""
        touched = rows.select(self.partition_of(name).alias("_p")).distinct()
        return stored.join(touched, self.partition_of(name) == touched["_p"], "left_semi")

    def outside_partitions_of(self, name: str, stored: DataFrame, rows: DataFrame) -> DataFrame:
        """Stored rows lying outside the partitions that ``rows`` fall in."""
        touched = rows.select(self.partition_of(name).alias("_p")).distinct()
        return stored.join(touched, self.partition_of(name) == touched["_p"], "left_anti")

    def _partitioned(self, name: str, df: DataFrame) -> DataFrame:
        part, expr, _ = PARTITIONS[name]
        return df.select(*schemas.TABLES[name].fieldNames()).withColumn(part, expr())

    def write(self, name: str, df: DataFrame) -> None:
        part, _, order = PARTITIONS[name]
        store.write_table(self._partitioned(name, df), self.path(name), part, order)

    def overwrite(self, name: str, df: DataFrame, materialised: bool = False) -> None:
        """Replace the partitions ``df`` has rows for."""
        part, _, order = PARTITIONS[name]
        store.overwrite_partitions(self._partitioned(name, df), self.path(name), part, order, materialised)

    def last_cutoff(self) -> datetime | None:
        if not self.has("purge_log"):
            return None
        value = self.spark.read.parquet(self.path("purge_log")).agg(
            F.date_format(F.max("cutoff"), "yyyy-MM-dd HH:mm:ss.SSSSSS")
        ).first()[0]
        return None if value is None else instant(value)

    def record_cutoff(self, cutoff: datetime, as_of: datetime) -> None:
        row = self.spark.range(1).select(ts(cutoff).alias("cutoff"), ts(as_of).alias("as_of"))
        path = self.path("purge_log")
        row.write.mode("append").parquet(path)
        store._mark(self.spark, path)


@dataclass
class MergeResult:
    table: DataFrame
    inserted: int
    replaced: int


def _merge_into(es: EventStore, name: str, fresh: DataFrame, frozen_before: datetime | None) -> MergeResult:
    """Merge fresh counts into the stored partitions they touch; leave the rest.

    Only touched partitions are rewritten. The returned table is the whole
    rollup after the merge: the merged rows plus the untouched stored rows,
    which are ``kept``.
    """
    fresh = fresh.checkpoint(eager=True)
    stored = es.read(name)
    touched = es.in_partitions_of(name, stored, fresh)
    # The affected-row count is observed while the merged rows are materialised.
    counts = Observation(f"merge_{name}")
    merged = (
        R.merge_counts(touched, fresh, frozen_before)
        .observe(counts, F.count("*").alias("rows"), *[F.count_if(F.col("action") == kind).alias(kind) for kind in ("inserted", "replaced")])
        .checkpoint(eager=True)
    )
    stats = counts.get
    if stats["rows"] > 0:
        es.overwrite(name, merged, materialised=True)
    # Read after the write, so the file listing is current; the partitions the
    # merge did not rewrite hold the kept rows.
    untouched = es.outside_partitions_of(name, es.read(name), fresh).select(*R.KEYS, "event_count").withColumn(
        "action", F.lit("kept")
    )
    return MergeResult(merged.unionByName(untouched), int(stats["inserted"]), int(stats["replaced"]))


def merge_hourly(es: EventStore, as_of: datetime, frozen_before: datetime | None, protect: bool = True) -> MergeResult:
    """Recount closed hours from the stored raw events and merge them in."""
    fresh = R.hourly_rollup(es.read("raw_events"), as_of)
    return _merge_into(es, "hourly_stats", fresh, frozen_before if protect else None)


def merge_daily(es: EventStore, as_of: datetime) -> MergeResult:
    """Sum the stored closed hours per day and merge them into the daily table."""
    fresh = R.daily_rollup(es.read("hourly_stats"), as_of)
    return _merge_into(es, "daily_stats", fresh, None)


@dataclass
class PurgeResult:
    cutoff: datetime
    deleted: int


def purge(es: EventStore, as_of: datetime, retention_days: int = D.RETENTION_DAYS) -> PurgeResult:
    """Delete raw events older than the retention period; rollups are untouched.

    The cutoff is recorded before anything is deleted. Days wholly before
    the cutoff are dropped as partitions; the day holding the cutoff is
    rewritten with its surviving rows.
    """
    cutoff = as_of - timedelta(days=retention_days)
    es.record_cutoff(cutoff, as_of)
    raw_path = es.path("raw_events")
    stored = es.spark.read.schema(schemas.STORED_EVENTS).parquet(raw_path)
    cut_day = floor_day(cutoff).date()
    cut_date = F.lit(cut_day.isoformat()).cast("date")
    deleted = stored.where((F.col("event_date") <= cut_date) & (F.col("timestamp") < ts(cutoff))).count()
    days = store.partition_values(es.spark, raw_path, "event_date")
    whole = [d for d in days if d < cut_day.isoformat()]
    if cutoff != floor_day(cutoff) and cut_day.isoformat() in days:
        boundary = stored.where(F.col("event_date") == cut_date)
        survivors = boundary.where(F.col("timestamp") >= ts(cutoff)).checkpoint(eager=True)
        if survivors.isEmpty():
            whole.append(cut_day.isoformat())
        elif survivors.count() < boundary.count():
            es.overwrite("raw_events", survivors.drop("event_date"))
    store.drop_partitions(es.spark, raw_path, "event_date", whole)
    return PurgeResult(cutoff, deleted)


def _store(spark: SparkSession, store_dir: str | None, job: str) -> EventStore:
    return EventStore(spark, store_dir or run_dir(spark, job))


def upsert_hourly(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = D.AS_OF,
    frozen_before: str | None = D.FROZEN_BEFORE,
    store_dir: str | None = None,
) -> DataFrame:
    """Merge a recount of closed hours into the stored hourly table, protecting purged hours."""
    es = _store(spark, store_dir, "upsert_hourly").seed(tables_dir)
    frozen = None if frozen_before is None else instant(frozen_before)
    return merge_hourly(es, instant(as_of), frozen).table


def upsert_hourly_compat(spark: SparkSession, tables_dir: str, as_of: str = D.AS_OF, store_dir: str | None = None) -> DataFrame:
    """The unprotected hourly merge: recounts replace stored counts however old the hour."""
    es = _store(spark, store_dir, "upsert_hourly_compat").seed(tables_dir, names=("raw_events", "hourly_stats"))
    return merge_hourly(es, instant(as_of), None, protect=False).table


def upsert_daily(spark: SparkSession, tables_dir: str, as_of: str = D.AS_OF, store_dir: str | None = None) -> DataFrame:
    """Merge daily sums of the stored hours into the stored daily table."""
    es = _store(spark, store_dir, "upsert_daily").seed(tables_dir, names=("hourly_stats", "daily_stats"))
    return merge_daily(es, instant(as_of)).table


def purge_expired(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = D.PURGE_AS_OF,
    retention_days: int = D.RETENTION_DAYS,
    store_dir: str | None = None,
) -> DataFrame:
    """Delete events older than the retention period; return the survivors."""
    es = _store(spark, store_dir, "purge").seed(tables_dir, names=("raw_events",))
    purge(es, instant(as_of), retention_days)
    return es.read("raw_events")


def retention_preview(
    spark: SparkSession, tables_dir: str, as_of: str = D.PURGE_AS_OF, retention_days: int = D.RETENTION_DAYS
) -> DataFrame:
    """Per day, how many events a purge would delete and how many would stay."""
    cutoff = ts(instant(as_of) - timedelta(days=retention_days))
    raw = tables.raw_events(spark, tables_dir)
    return (
        raw.groupBy(F.to_date("timestamp").alias("day"))
        .agg(
            F.count_if(F.col("timestamp") < cutoff).alias("expiring"),
            F.count_if(F.col("timestamp") >= cutoff).alias("staying"),
        )
        .withColumn("whole", F.col("staying") == 0)
    )


@dataclass
class CycleResult:
    hourly: MergeResult
    daily: MergeResult
    purge: PurgeResult


def run_cycle(es: EventStore, as_of: datetime, retention_days: int = D.RETENTION_DAYS, frozen_before: datetime | None = None) -> CycleResult:
    frozen = frozen_before or es.last_cutoff()
    hourly = merge_hourly(es, as_of, frozen)
    daily = merge_daily(es, as_of)
    purged = purge(es, as_of, retention_days)
    return CycleResult(hourly, daily, purged)


@dataclass
class StepCounts:
    """Rows that a step of a run added, replaced and deleted."""

    step: str
    inserted: int = 0
    replaced: int = 0
    deleted: int = 0


def record_run(es: EventStore, as_of: datetime, steps: list[StepCounts]) -> DataFrame:
    """Add a run's steps to the store's run log, which later runs keep; return them in order."""
    run, path = uuid.uuid4().hex, es.path("run_log")
    rows = es.spark.createDataFrame(
        [(run, as_of, n, s.step, s.inserted, s.replaced, s.deleted) for n, s in enumerate(steps)], schemas.RUN_LOG
    ).coalesce(1)
    rows.write.mode("append").parquet(path)
    store._mark(es.spark, path)
    return rows


def run_log(es: EventStore) -> DataFrame:
    return es.spark.read.schema(schemas.RUN_LOG).parquet(es.path("run_log"))


def rollup_tables(es: EventStore) -> DataFrame:
    hourly = es.read("hourly_stats").select(F.lit("hour").alias("grain"), *R.KEYS, "event_count")
    daily = es.read("daily_stats").select(F.lit("day").alias("grain"), *R.KEYS, "event_count")
    return hourly.unionByName(daily)


def maintenance_cycle(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = D.AS_OF,
    retention_days: int = D.RETENTION_DAYS,
    frozen_before: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Hourly merge, daily merge, then purge, all with one clock; return both rollups."""
    es = _store(spark, store_dir, "maintenance").seed(tables_dir)
    run_cycle(es, instant(as_of), retention_days, None if frozen_before is None else instant(frozen_before))
    return rollup_tables(es)


def maintenance_run_log(
    spark: SparkSession, tables_dir: str, as_of: str = D.AS_OF, retention_days: int = D.RETENTION_DAYS, store_dir: str | None = None
) -> DataFrame:
    """Run the whole maintenance job; return how many rows each step inserted, replaced or deleted."""
    es = _store(spark, store_dir, "maintenance").seed(tables_dir)
    done = run_cycle(es, instant(as_of), retention_days)
    steps = [StepCounts(name, merge.inserted, merge.replaced) for name, merge in (("hourly", done.hourly), ("daily", done.daily))]
    rows = record_run(es, instant(as_of), [*steps, StepCounts("retention", deleted=done.purge.deleted)])
    return rows.select("step", "inserted", "replaced", "deleted")


# Reference SQL (DuckDB dialect) for the default arguments.

RETENTION_PREVIEW_SQL = """
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE "timestamp" AT TIME ZONE 'UTC' < TIMESTAMP '2026-05-10 02:00:00') AS expiring,
       count(*) FILTER (WHERE "timestamp" AT TIME ZONE 'UTC' >= TIMESTAMP '2026-05-10 02:00:00') AS staying,
       count(*) FILTER (WHERE "timestamp" AT TIME ZONE 'UTC' >= TIMESTAMP '2026-05-10 02:00:00') = 0 AS whole
FROM raw_events GROUP BY 1
"""

PURGE_EXPIRED_SQL = """
SELECT id, event_type, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", metadata
FROM raw_events WHERE "timestamp" AT TIME ZONE 'UTC' >= TIMESTAMP '2026-05-10 02:00:00'
"""

UPSERT_HOURLY_SQL = """
WITH fresh AS (
  SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS bucket_time, event_type, count(*) AS n
  FROM raw_events WHERE "timestamp" AT TIME ZONE 'UTC' < TIMESTAMP '2026-06-09 12:00:00' GROUP BY 1, 2
),
stored AS (SELECT bucket_time AT TIME ZONE 'UTC' AS bucket_time, event_type, event_count FROM hourly_stats)
SELECT coalesce(s.bucket_time, f.bucket_time) AS bucket_time, coalesce(s.event_type, f.event_type) AS event_type,
       CASE WHEN f.n IS NULL THEN s.event_count WHEN s.event_count IS NULL THEN f.n
            WHEN s.bucket_time < TIMESTAMP '2026-05-10 02:00:00' THEN s.event_count ELSE f.n END AS event_count,
       CASE WHEN f.n IS NULL THEN 'kept' WHEN s.event_count IS NULL THEN 'inserted'
            WHEN s.bucket_time < TIMESTAMP '2026-05-10 02:00:00' THEN 'frozen' ELSE 'replaced' END AS action
FROM stored s FULL OUTER JOIN fresh f ON s.bucket_time = f.bucket_time AND s.event_type = f.event_type
"""

UPSERT_HOURLY_COMPAT_SQL = """
WITH fresh AS (
  SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS bucket_time, event_type, count(*) AS n
  FROM raw_events WHERE "timestamp" AT TIME ZONE 'UTC' < TIMESTAMP '2026-06-09 12:00:00' GROUP BY 1, 2
),
stored AS (SELECT bucket_time AT TIME ZONE 'UTC' AS bucket_time, event_type, event_count FROM hourly_stats)
SELECT coalesce(s.bucket_time, f.bucket_time) AS bucket_time, coalesce(s.event_type, f.event_type) AS event_type,
       coalesce(f.n, s.event_count) AS event_count,
       CASE WHEN f.n IS NULL THEN 'kept' WHEN s.event_count IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM stored s FULL OUTER JOIN fresh f ON s.bucket_time = f.bucket_time AND s.event_type = f.event_type
"""

UPSERT_DAILY_SQL = """
WITH fresh AS (
  SELECT date_trunc('day', bucket_time AT TIME ZONE 'UTC') AS bucket_time, event_type,
         CAST(sum(event_count) AS BIGINT) AS n
  FROM hourly_stats WHERE bucket_time AT TIME ZONE 'UTC' < TIMESTAMP '2026-06-09 00:00:00' GROUP BY 1, 2
),
stored AS (SELECT bucket_time AT TIME ZONE 'UTC' AS bucket_time, event_type, event_count FROM daily_stats)
SELECT coalesce(s.bucket_time, f.bucket_time) AS bucket_time, coalesce(s.event_type, f.event_type) AS event_type,
       coalesce(f.n, s.event_count) AS event_count,
       CASE WHEN f.n IS NULL THEN 'kept' WHEN s.event_count IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM stored s FULL OUTER JOIN fresh f ON s.bucket_time = f.bucket_time AND s.event_type = f.event_type
"""
