"""Checks of the stored tables against plain-Python versions, including injected violations."""

import json
import os
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.test_ingest_brute_force import client_of
from tidemark.plans import ingest, quality
from tidemark.sources import tables


def test_approx_distinct_clients_within_bound(spark, data_root):
    folder = f"{data_root}/odd"
    seen, per_hour = set(), defaultdict(set)
    counts = Counter()
    for seq, received, xff, remote, _ in tables.event_requests(spark, folder).collect():
        if seq in seen:
            continue
        seen.add(seq)
        hour = received.replace(minute=0, second=0, microsecond=0)
        per_hour[hour].add(client_of(xff, remote))
        counts[hour] += 1
    for r in ingest.approx_distinct_clients_hourly(spark, folder).collect():
        exact = len(per_hour[r["hour"]])
        assert r["attempts"] == counts[r["hour"]]
        assert abs(r["clients"] - exact) <= 0.05 * exact


def test_repeated_events_and_variants(spark, data_root):
    folder = f"{data_root}/sf0.01"
    raw = tables.raw_events(spark, folder).collect()
    groups = defaultdict(list)
    for r in raw:
        groups[(r["event_type"], r["timestamp"], json.dumps(json.loads(r["metadata"]), sort_keys=True))].append(r["id"])
    want = {min(ids): (k[0], k[1], len(ids)) for k, ids in groups.items() if len(ids) > 1}
    got = {r["first_id"]: (r["event_type"], r["timestamp"], r["copies"]) for r in quality.repeated_events(spark, folder).collect()}
    assert got == want

    raw_n = Counter(r["event_type"] for r in raw)
    stored = Counter()
    for r in tables.hourly_stats(spark, folder).collect():
        stored[r["event_type"]] += r["event_count"]
    by_fold = defaultdict(set)
    for t in set(raw_n) | set(stored):
        by_fold[t.casefold()].add(t)
    want = {t: (f, raw_n[t], stored[t]) for f, ts in by_fold.items() if len(ts) > 1 for t in ts}
    got = {r["event_type"]: (r["folded"], r["raw_events"], r["stored_count"]) for r in quality.event_type_variants(spark, folder).collect()}
    assert got == want


@pytest.fixture()
def broken_tables(spark, tmp_path):
    """Small tables with one row breaking each rule, made up for the test."""
    folder = str(tmp_path / "tables")
    t = datetime(2026, 5, 1, 10, 0)
    raw = spark.createDataFrame(
        [
            ("a", "click", t, "{}"),
            ("a", "click", t, "{}"),
            (None, "view", t, "{}"),
            ("b", None, t, "{}"),
            ("c", "x" * 51, t, "{}"),
            ("d", "view", t, "[1]"),
            ("e", "view", None, "{}"),
            ("f", "view", t, "{bad"),
            ("g", "view", t, "{\"ok\":1}"),
        ],
        "id string, event_type string, timestamp timestamp, metadata string",
    )
    raw.write.parquet(os.path.join(folder, "raw_events.parquet"))
    counts = spark.createDataFrame(
        [(t, "click", 3), (t, "click", 4), (t, "view", -1), (None, "view", 1)],
        "bucket_time timestamp, event_type string, event_count long",
    )
    counts.write.parquet(os.path.join(folder, "hourly_stats.parquet"))
    counts.limit(1).write.parquet(os.path.join(folder, "daily_stats.parquet"))
    return folder


def test_constraints_report_each_broken_rule(spark, broken_tables):
    got = {(r["table_name"], r["rule"]): r["violations"] for r in quality.check_constraints(spark, broken_tables).collect()}
    assert got == {
        ("raw_events", "not_null:id"): 1,
        ("raw_events", "not_null:event_type"): 1,
        ("raw_events", "not_null:timestamp"): 1,
        ("raw_events", "max_length:event_type"): 1,
        ("raw_events", "json_object:metadata"): 2,
        ("raw_events", "unique:id"): 2,
        ("hourly_stats", "not_null:bucket_time"): 1,
        ("hourly_stats", "non_negative:event_count"): 1,
        ("hourly_stats", "unique:bucket_time,event_type"): 2,
    }


def test_load_rejects_and_stores_valid_rows(spark, broken_tables, tmp_path):
    store_dir = str(tmp_path / "load")
    summary = quality.load_raw_events(spark, broken_tables, store_dir).collect()
    assert [(r["event_date"].isoformat(), r["rows"], r["types"]) for r in summary] == [("2026-05-01", 1, 1)]
    stored = spark.read.parquet(f"{store_dir}/raw_events")
    assert [r["id"] for r in stored.collect()] == ["g"]
    rejected = {r["id"]: r["rule"] for r in spark.read.parquet(f"{store_dir}/rejected").collect()}
    assert len(rejected) == 7 and rejected["c"] == "max_length:event_type" and rejected["a"] == "unique:id"
    again = quality.load_raw_events(spark, broken_tables, store_dir).collect()
    assert [(r["rows"]) for r in again] == [1]
    assert spark.read.parquet(f"{store_dir}/raw_events").where(F.col("id") == "g").count() == 1
