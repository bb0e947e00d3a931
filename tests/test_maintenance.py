"""Merges, purge and snapshot on a small store built by the test."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidemark.functions.clock import instant
from tidemark.operators import rollup as R
from tidemark.plans import maintenance as M
from tidemark.plans import series as SP
from tests.test_tiers import AS_OF, EVENTS


@pytest.fixture()
def tables_dir(spark, tmp_path):
    raw = spark.createDataFrame(
        [(f"id-{i}", e, t, "{}") for i, t, e in EVENTS], "id string, event_type string, timestamp timestamp, metadata string"
    )
    hourly = R.hourly_rollup(raw, AS_OF)
    daily = R.daily_rollup(hourly, AS_OF)
    folder = str(tmp_path / "tables")
    raw.write.parquet(os.path.join(folder, "raw_events.parquet"))
    hourly.write.parquet(os.path.join(folder, "hourly_stats.parquet"))
    daily.write.parquet(os.path.join(folder, "daily_stats.parquet"))
    return folder


def test_purge_then_recount(spark, tables_dir, tmp_path):
    es = M.EventStore(spark, str(tmp_path / "store")).seed(tables_dir)
    first = M.purge(es, instant("2023-10-31 14:30"))
    assert first.deleted == 1 and first.cutoff == instant("2023-10-01 14:30")
    assert es.read("raw_events").count() == len(EVENTS) - 1
    again = M.purge(es, instant("2023-10-31 14:30"))
    assert again.deleted == 0
    key = (F.col("bucket_time") == F.lit("2023-10-01 14:00:00").cast("timestamp")) & (F.col("event_type") == "pageview")
    frozen = M.merge_hourly(es, AS_OF, es.last_cutoff()).table
    assert frozen.where(key).first()["event_count"] == 2
    assert frozen.where(key).first()["action"] == "frozen"
    blind_result = M.merge_hourly(es, AS_OF, None, protect=False)
    blind = blind_result.table
    assert blind.where(key).first()["event_count"] == 1
    assert blind_result.inserted + blind_result.replaced == blind.where(F.col("action").isin("inserted", "replaced")).count() == 5


def test_cycle_is_idempotent(spark, tables_dir, tmp_path):
    store_dir = str(tmp_path / "cycle")
    first = sorted(M.maintenance_cycle(spark, tables_dir, as_of="2023-10-03 10:30", store_dir=store_dir).collect())
    second = sorted(M.maintenance_cycle(spark, tables_dir, as_of="2023-10-03 10:30", store_dir=store_dir).collect())
    assert first == second
    hours = [r for r in first if r["grain"] == "hour"]
    assert len(hours) == 5


def test_upsert_twice_changes_nothing(spark, tables_dir, tmp_path):
    store_dir = str(tmp_path / "upsert")
    a = sorted(M.upsert_hourly(spark, tables_dir, as_of="2023-10-03 11:30", frozen_before=None, store_dir=store_dir).select("bucket_time", "event_type", "event_count").collect())
    b = sorted(M.upsert_hourly(spark, tables_dir, as_of="2023-10-03 11:30", frozen_before=None, store_dir=store_dir).select("bucket_time", "event_type", "event_count").collect())
    assert a == b
    assert (datetime(2023, 10, 3, 10), "pageview", 1) in [tuple(r) for r in a]


def test_snapshot_reuse(spark, tables_dir, tmp_path):
    path = str(tmp_path / "snap")
    first = SP.dashboard_snapshot(spark, tables_dir, as_of="2023-10-03 10:30:00", snapshot_dir=path).collect()
    reused = SP.dashboard_snapshot(spark, tables_dir, as_of="2023-10-03 10:30:59", snapshot_dir=path).collect()
    assert {r["computed_at"] for r in reused} == {datetime(2023, 10, 3, 10, 30)}
    fresh = SP.dashboard_snapshot(spark, tables_dir, as_of="2023-10-03 10:31:01", snapshot_dir=path).collect()
    assert {r["computed_at"] for r in fresh} == {datetime(2023, 10, 3, 10, 31, 1)}
    assert sorted((r["event_type"], r["last_24h_count"]) for r in first) == [("pageview", 3), ("signup", 3)]


def test_ingest_rerun_stores_nothing_twice(spark, data_root, tmp_path):
    from tidemark.plans import ingest

    folder, store_dir = f"{data_root}/sf0.001", str(tmp_path / "ingest")
    first = ingest.ingest_events(spark, folder, store_dir)
    accepted = first.where(F.col("status") == 201).count()
    events = spark.read.parquet(f"{store_dir}/raw_events")
    assert events.count() == accepted and events.select("id").distinct().count() == accepted
    rejected = spark.read.parquet(f"{store_dir}/quarantine").count()
    assert rejected == first.count() - accepted
    ingest.ingest_events(spark, folder, store_dir)
    assert spark.read.parquet(f"{store_dir}/raw_events").count() == accepted
    assert spark.read.parquet(f"{store_dir}/quarantine").count() == rejected
