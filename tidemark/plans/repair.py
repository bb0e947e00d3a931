"""Bringing the stored counts back in line with the raw events after an outage or drift.

A merge never removes a count, so a key whose events are gone or were counted
by mistake stays for good. A repair replaces a whole span of time instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.clock import floor_day, floor_hour, in_range, instant, ts
from tidemark.operators import rollup as R
from tidemark.plans import defaults as D
from tidemark.plans.maintenance import PARTITIONS, EventStore, StepCounts, record_run, rollup_tables
from tidemark.sources import store
from tidemark.sources.workspace import run_dir


@dataclass
class Repair:
    added: int
    changed: int
    removed: int

    def __bool__(self) -> bool:
        return bool(self.added or self.changed or self.removed)


def replace_span(es: EventStore, name: str, fresh: DataFrame, start: datetime, end: datetime) -> Repair:
    """Make the rows of a stored rollup from ``start`` to before ``end`` equal ``fresh``; others stay.

    Only partitions with a difference are written again, and one that is left
    without rows is dropped.
    """
    fresh = fresh.select(*R.KEYS, "event_count").checkpoint(eager=True)
    stored = in_range(es.read(name), "bucket_time", lo=ts(start), hi=ts(end), hi_open=True)
    both = stored.select(*R.KEYS, F.col("event_count").alias("old")).join(fresh.withColumnRenamed("event_count", "new"), R.KEYS, "full_outer")
    part = PARTITIONS[name][0]
    differences = both.where("not old <=> new").groupBy(es.partition_of(name).alias(part)).agg(
        F.count_if(F.col("old").isNull()).alias("added"), F.count_if(F.expr("old is not null and new is not null")).alias("changed"),
        F.count_if(F.col("new").isNull()).alias("removed"),
    ).collect()  # one row for each month or year with a difference
    touched = [r[part] for r in differences]
    result = Repair(*(sum(r[kind] for r in differences) for kind in ("added", "changed", "removed")))
    if result:
        outside = es.read(name).where((F.col("bucket_time") < ts(start)) | (F.col("bucket_time") >= ts(end)))
        rows = outside.select(fresh.columns).unionByName(fresh).where(es.partition_of(name).isin(touched)).checkpoint(eager=True)
        es.overwrite(name, rows, materialised=True)
        left = {str(r[0]) for r in rows.select(es.partition_of(name)).distinct().collect()}
        store.drop_partitions(es.spark, es.path(name), part, [str(p) for p in touched if str(p) not in left])
    return result


def repair(es: EventStore, start: datetime, as_of: datetime) -> dict[str, Repair]:
    """Recount the closed hours from ``start`` on, then sum the closed days from the repaired hours."""
    if start != floor_day(start):
        raise ValueError("a repair starts at midnight, so that it covers whole days")
    raw = in_range(es.read("raw_events"), "timestamp", lo=ts(start))
    hourly = replace_span(es, "hourly_stats", R.hourly_rollup(raw, as_of), start, floor_hour(as_of))
    repaired = in_range(es.read("hourly_stats"), "bucket_time", lo=ts(start))
    daily = replace_span(es, "daily_stats", R.daily_rollup(repaired, as_of), start, floor_day(as_of))
    return {"repair_hourly": hourly, "repair_daily": daily}


def repair_rollups(
    spark: SparkSession, tables_dir: str, start: str = D.REPAIR_FROM, as_of: str = D.AS_OF, store_dir: str | None = None
) -> DataFrame:
    """Make the stored counts from ``start`` on agree with the raw events; return both rollups.

    Raw events must be complete from ``start`` on. The rows added, changed and
    removed are kept in the store's run log.
    """
    es = EventStore(spark, store_dir or run_dir(spark, "repair")).seed(tables_dir)
    done = repair(es, instant(start), instant(as_of))
    record_run(es, instant(as_of), [StepCounts(step, r.added, r.changed, r.removed) for step, r in done.items()])
    return rollup_tables(es)
