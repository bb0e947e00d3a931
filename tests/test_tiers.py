"""Tier boundaries of the range and dashboard queries on hand-made events."""

from datetime import datetime

import pytest

from tidemark.operators import rollup as R
from tidemark.operators import series as S
from tidemark.operators.percentiles import rank_percentiles

AS_OF = datetime(2023, 10, 3, 10, 30)
P, SG = "pageview", "signup"
EVENTS = [
    (1, datetime(2023, 10, 1, 14, 10), P),
    (2, datetime(2023, 10, 1, 14, 50), P),
    (3, datetime(2023, 10, 2, 10, 15), P),
    (4, datetime(2023, 10, 2, 10, 45), P),
    (5, datetime(2023, 10, 2, 11, 0), SG),
    (6, datetime(2023, 10, 3, 0, 0), P),
    (7, datetime(2023, 10, 3, 9, 59, 59, 999000), P),
    (8, datetime(2023, 10, 3, 10, 0), P),
    (9, datetime(2023, 10, 3, 10, 20), SG),
    (10, datetime(2023, 10, 3, 12, 0), SG),
]


def d(day, hour=0):
    return datetime(2023, 10, day, hour)


@pytest.fixture(scope="module")
def tables(spark):
    raw = spark.createDataFrame(
        [(str(i), e, t, "{}") for i, t, e in EVENTS], "id string, event_type string, timestamp timestamp, metadata string"
    )
    hourly = R.hourly_rollup(raw, AS_OF).cache()
    daily = R.daily_rollup(hourly, AS_OF).cache()
    empty = hourly.limit(0)
    return raw, hourly, daily, empty


def rows(df, cols=("bucket", "event_type", "count")):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_hourly_rollup(tables):
    _, hourly, _, _ = tables
    assert rows(hourly, ("bucket_time", "event_type", "event_count")) == [
        (d(1, 14), P, 2), (d(2, 10), P, 2), (d(2, 11), SG, 1), (d(3, 0), P, 1), (d(3, 9), P, 1)
    ]


def test_daily_rollup(tables):
    _, _, daily, _ = tables
    assert rows(daily, ("bucket_time", "event_type", "event_count")) == [(d(1), P, 2), (d(2), P, 2), (d(2), SG, 1)]


def test_series_hourly_full_range(tables):
    raw, hourly, _, _ = tables
    got = rows(S.series_hourly(raw, hourly, d(1), AS_OF, AS_OF))
    assert got == [
        (d(1, 14), P, 2), (d(2, 10), P, 2), (d(2, 11), SG, 1), (d(3, 0), P, 1), (d(3, 9), P, 1),
        (d(3, 10), P, 1), (d(3, 10), SG, 1),
    ]


def test_stored_buckets_count_whole(tables):
    raw, hourly, _, _ = tables
    assert rows(S.series_hourly(raw, hourly, datetime(2023, 10, 1, 14, 30), datetime(2023, 10, 1, 14, 40), AS_OF)) == [(d(1, 14), P, 2)]
    assert rows(S.series_hourly(raw, hourly, datetime(2023, 10, 3, 10, 10), AS_OF, AS_OF)) == [(d(3, 10), SG, 1)]


def test_series_daily_and_compat(tables):
    raw, hourly, daily, empty = tables
    base = [(d(1), P, 2), (d(2), P, 2), (d(2), SG, 1)]
    assert rows(S.series_daily(raw, hourly, daily, d(1), AS_OF, AS_OF)) == base + [(d(3), P, 3), (d(3), SG, 1)]
    assert rows(S.series_daily(raw, hourly, daily, d(1), AS_OF, AS_OF, compat=True)) == base + [(d(3), P, 5), (d(3), SG, 1)]
    assert rows(S.series_daily(raw, hourly, empty, d(1), AS_OF, AS_OF, compat=True)) == [
        (d(1), P, 4), (d(2), P, 4), (d(2), SG, 2), (d(3), P, 5), (d(3), SG, 1)
    ]


def test_dashboard(tables):
    raw, hourly, _, empty = tables
    assert rows(S.dashboard_summary(raw, hourly, AS_OF), ("event_type", "last_24h_count")) == [(P, 3), (SG, 3)]
    assert rows(S.dashboard_summary(raw, empty, AS_OF), ("event_type", "last_24h_count")) == [(P, 4), (SG, 3)]


def test_type_filter(tables):
    raw, hourly, _, _ = tables
    assert rows(S.series_hourly(raw, hourly, d(1), AS_OF, AS_OF, event_type=" signup ")) == [(d(2, 11), SG, 1), (d(3, 10), SG, 1)]
    assert rows(S.series_hourly(raw, hourly, d(1), AS_OF, AS_OF, event_type="  ")) == []
    with pytest.raises(ValueError):
        S.series_hourly(raw, hourly, AS_OF, d(1), AS_OF)


def test_aligned_query_equals_direct_count(tables):
    raw, hourly, _, _ = tables
    got = rows(S.series_hourly(raw, hourly, d(1), datetime(2023, 10, 3, 23, 59), AS_OF))
    direct = {}
    for _, t, e in EVENTS:
        key = (t.replace(minute=0, second=0, microsecond=0), e)
        direct[key] = direct.get(key, 0) + 1
    assert got == sorted((b, e, n) for (b, e), n in direct.items())


def test_rank_percentiles(spark):
    df = spark.createDataFrame([("r", v) for v in range(100, 0, -1)], "g string, v long")
    r = rank_percentiles(df, ["g"], "v", [50, 90, 95]).first()
    assert (r["n"], r["p50"], r["p90"], r["p95"], r["max"]) == (100, 51, 91, 96, 100)
