"""Reports over classified attempts against plain-Python versions."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.test_ingest_brute_force import classify, parse_instant
from tidemark.plans import ingest, series
from tidemark.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    details = {}
    outcome = classify([tuple(r) for r in tables.event_requests(spark, folder).collect()], details)
    return folder, outcome, details


def _day(t):
    return t.date()


def test_admission_summary_and_peaks(spark, case):
    folder, outcome, details = case
    per = defaultdict(lambda: [0, 0, 0, None, None])
    for seq, (reason, _, _) in outcome.items():
        if reason == "malformed":
            continue
        d = details[seq]
        row = per[d["client"]]
        row[0] += 1
        row[1 if reason != "limited" else 2] += 1
        if row[3] is None or d["window"] > row[3] or (d["window"] == row[3] and d["t_ms"] < row[4]):
            row[3], row[4] = d["window"], d["t_ms"]
    got = {r["client"]: (r["attempts"], r["admitted"], r["limited"], r["hit_limit"]) for r in ingest.admission_summary(spark, folder).collect()}
    assert got == {c: (v[0], v[1], v[2], v[2] > 0) for c, v in per.items()}
    peaks = {r["client"]: (r["peak"], r["peak_at"], r["over_limit"]) for r in ingest.peak_client_rate(spark, folder).collect()}
    assert peaks == {c: (v[3], datetime(1970, 1, 1) + timedelta(milliseconds=v[4]), v[3] > 200) for c, v in per.items()}


def test_totals_and_daily_limited(spark, case):
    folder, outcome, details = case
    counted = [s for s, (r, _, _) in outcome.items() if r != "malformed"]
    limited = [s for s in counted if outcome[s][0] == "limited"]
    t = ingest.admission_totals(spark, folder).first()
    assert (t["attempts"], t["admitted"], t["limited"], t["hit_limit"], t["clients"], t["malformed"]) == (
        len(counted), len(counted) - len(limited), len(limited), bool(limited),
        len({details[s]["client"] for s in counted}), len(outcome) - len(counted),
    )
    want = defaultdict(lambda: [0, 0, None, None])
    for s in counted:
        d = details[s]
        at = datetime(1970, 1, 1) + timedelta(milliseconds=d["t_ms"])
        row = want[(d["client"], at.date())]
        row[0] += 1
        if outcome[s][0] == "limited":
            row[1] += 1
            row[2] = at if row[2] is None else min(row[2], at)
            row[3] = at if row[3] is None else max(row[3], at)
    got = {(r["client"], r["day"]): (r["attempts"], r["limited"], r["first_limited"], r["last_limited"]) for r in ingest.limited_clients_daily(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in want.items() if v[1] > 0}


def test_hourly_and_daily_outcome_reports(spark, case):
    folder, outcome, details = case
    reasons = ["accepted", "malformed", "limited", "bad_type", "bad_timestamp", "too_long"]
    hourly = defaultdict(Counter)
    daily = defaultdict(Counter)
    for seq, (reason, _, _) in outcome.items():
        rec = details[seq]["received"]
        hourly[rec.replace(minute=0, second=0, microsecond=0)][reason] += 1
        daily[rec.date()][reason] += 1
    got = {r["hour"]: tuple(r[c] for c in ["attempts", *reasons]) for r in ingest.admission_hourly(spark, folder).collect()}
    assert got == {h: (sum(c.values()), *[c[x] for x in reasons]) for h, c in hourly.items()}
    q = {(r["day"], r["reason"]): (r["rejected"], r["share"]) for r in ingest.quarantine_report(spark, folder).collect()}
    want = {
        (d, x): (c[x], pytest.approx(c[x] / sum(c.values())))
        for d, c in daily.items() for x in reasons if x != "accepted" and c[x] > 0
    }
    assert q == want


def test_late_submissions(spark, case):
    folder, _, details = case
    per = defaultdict(list)
    for seq, d in details.items():
        kind, value = d["body"]
        if kind != "object":
            continue
        ts = value.get("timestamp")
        if not isinstance(ts, str) or parse_instant(ts) is None:
            continue
        lag = d["received"] - parse_instant(ts)
        per[d["received"].date()].append(lag)
    hour, day = timedelta(hours=1), timedelta(days=1)
    want = {}
    for k, lags in per.items():
        positive = [x for x in lags if x > timedelta(0)]
        want[k] = (len(lags), sum(x > hour for x in lags), sum(x > day for x in lags), sum(x < timedelta(0) for x in lags),
                   pytest.approx(max(positive) / hour) if positive else None)
    got = {r["day"]: (r["timed"], r["late_1h"], r["late_1d"], r["ahead"], r["max_lag_hours"]) for r in ingest.late_submissions(spark, folder).collect()}
    assert got == want


def test_json_renderings_round_trip(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = series.series_hourly(spark, folder).collect()
    rendered = series.format_series_json(spark, folder).collect()
    assert len(rendered) == len(rows)
    back = sorted((datetime.strptime(json.loads(r["json"])["bucket"], "%Y-%m-%dT%H:%M:%S.%fZ"), json.loads(r["json"])["event_type"], json.loads(r["json"])["count"]) for r in rendered)
    assert back == sorted(tuple(r) for r in rows)
    summary = series.dashboard_summary(spark, folder).collect()
    doc = series.format_summary_json(spark, folder).first()
    metrics = json.loads(doc["json"])["metrics"]
    assert doc["types"] == len(metrics) == len(summary)
    assert [(m["event_type"], m["last_24h_count"]) for m in metrics] == [(r["event_type"], r["last_24h_count"]) for r in summary]
