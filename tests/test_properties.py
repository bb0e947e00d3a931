"""Properties that must hold on the real tables."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tidemark.functions.clock import instant
from tidemark.operators import ingest as I
from tidemark.operators import rollup as R
from tidemark.operators import series as S
from tidemark.sources import tables


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return tables.raw_events(spark, f"{data_root}/sf0.01").cache()


@pytest.mark.parametrize("rolled_at", ["2026-06-01 00:30", "2026-06-08 17:05", "2026-06-09 12:30"])
def test_aligned_query_equals_direct_count(spark, raw, rolled_at):
    as_of = instant(rolled_at)
    hourly = R.hourly_rollup(raw, as_of)
    start, query_clock = instant("2026-05-30 00:00"), instant("2026-06-09 12:30")
    end = query_clock + timedelta(days=2)
    tiered = S.series_hourly(raw, hourly, start, end, query_clock)
    direct = (
        raw.where((F.col("timestamp") >= S.ts(start)) & (F.col("timestamp") <= S.ts(end)))
        .groupBy(F.date_trunc("hour", "timestamp").alias("bucket"), "event_type")
        .agg(F.count("*").alias("count"))
    )
    assert sorted(map(tuple, tiered.collect())) == sorted(map(tuple, direct.collect()))


def test_daily_query_equals_direct_count_with_fresh_rollups(spark, raw):
    as_of = instant("2026-06-05 10:30")
    hourly = R.hourly_rollup(raw, as_of)
    daily = R.daily_rollup(hourly, as_of)
    start, clock = instant("2026-05-20 00:00"), instant("2026-06-09 12:30")
    end = clock + timedelta(days=3)
    tiered = S.series_daily(raw, hourly, daily, start, end, clock)
    direct = (
        raw.where((F.col("timestamp") >= S.ts(start)) & (F.col("timestamp") <= S.ts(end)))
        .groupBy(F.date_trunc("day", "timestamp").alias("bucket"), "event_type")
        .agg(F.count("*").alias("count"))
    )
    assert sorted(map(tuple, tiered.collect())) == sorted(map(tuple, direct.collect()))


def test_every_attempt_gets_one_outcome(spark, data_root):
    requests = tables.event_requests(spark, f"{data_root}/odd")
    outcome = I.classify(requests)
    assert outcome.count() == requests.select("seq").distinct().count()
    assert outcome.select("seq").distinct().count() == outcome.count()
    accepted = outcome.where(F.col("reason") == "accepted")
    assert accepted.where(F.col("event_type").isNull() | F.col("timestamp").isNull() | F.col("metadata").isNull()).count() == 0
    assert accepted.where(F.char_length("event_type") > 50).count() == 0


def test_purge_leaves_rollups(spark, data_root, tmp_path):
    from tidemark.plans import maintenance as M

    es = M.EventStore(spark, str(tmp_path / "store")).seed(f"{data_root}/sf0.001")
    before = sorted(map(tuple, M.rollup_tables(es).collect()))
    result = M.purge(es, instant("2026-06-09 02:00"))
    assert sorted(map(tuple, M.rollup_tables(es).collect())) == before
    assert es.read("raw_events").where(F.col("timestamp") < S.ts(result.cutoff)).count() == 0
