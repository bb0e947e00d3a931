"""Classification of the real submission logs against a plain-Python version."""

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from tidemark.operators import ingest as I
from tidemark.sources import tables

SPACES = "\t\n\x0b\x0c\r \xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　﻿"
ISO = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\Z"
)


def _reject_constant(name):
    raise ValueError(name)


def parse_body(body):
    text = "{}" if body is None or body == "" else body
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "malformed", None
    if isinstance(value, dict):
        return "object", value
    if isinstance(value, list):
        return "array", value
    return "scalar", value


def parse_instant(text):
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        wall = datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0))
    except ValueError:
        return None
    wall += timedelta(milliseconds=int((frac or "0")[:3].ljust(3, "0")))
    offset = 0
    if zone and zone != "Z":
        zh, zm = int(zone[1:3]), int(zone[-2:])
        if zh > 23 or zm > 59:
            return None
        offset = (zh * 60 + zm) * (-1 if zone[0] == "-" else 1)
    return wall - timedelta(minutes=offset)


def falsy(obj, key):
    if key not in obj:
        return True
    v = obj[key]
    return v is None or v is False or v == "" or (type(v) in (int, float) and v == 0)


def client_of(xff, remote):
    if xff is not None:
        first = xff.split(",")[0].strip(SPACES)
        if first:
            return first
    return remote if remote is not None else "127.0.0.1"


def classify(rows, details=None):
    """Outcome per seq; ``details`` (a dict), when given, gets client, t_ms and window count."""
    out = {}
    attempts = defaultdict(list)
    details = {} if details is None else details
    for seq, received, xff, remote, body in rows:
        if seq in out:
            continue
        kind, value = parse_body(body)
        t_ms = int(received.replace(tzinfo=timezone.utc).timestamp() * 1000) if received.tzinfo is None else int(received.timestamp() * 1000)
        received_ms = received.replace(microsecond=received.microsecond // 1000 * 1000)
        client = client_of(xff, remote)
        details[seq] = {"client": client, "t_ms": t_ms, "received": received, "window": None, "body": (kind, value)}
        if kind not in ("object", "array"):
            out[seq] = ["malformed", None, None]
            continue
        obj = value if kind == "object" else {}
        reason, et, ts = "accepted", None, None
        raw_type = obj.get("event_type")
        if not isinstance(raw_type, str) or raw_type.strip(SPACES) == "":
            reason = "bad_type"
        elif not falsy(obj, "timestamp") and (not isinstance(obj["timestamp"], str) or parse_instant(obj["timestamp"]) is None):
            reason = "bad_timestamp"
        elif len(raw_type.strip(SPACES)) > 50:
            reason = "too_long"
        else:
            et = raw_type.strip(SPACES)
            ts = received_ms if falsy(obj, "timestamp") else parse_instant(obj["timestamp"])
        out[seq] = [reason, et, ts]
        attempts[client].append((t_ms, seq))
    for client, items in attempts.items():
        items.sort()
        times = [t for t, _ in items]
        lo = 0
        for i, (t, seq) in enumerate(items):
            while times[lo] <= t - 60_000:
                lo += 1
            details[seq]["window"] = i - lo + 1
            if i - lo + 1 > 200:
                out[seq] = ["limited", None, None]
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_classification_matches_plain_python(spark, data_root, folder):
    requests = tables.event_requests(spark, f"{data_root}/{folder}")
    want = classify([tuple(r) for r in requests.collect()])
    got = {r["seq"]: [r["reason"], r["event_type"], r["timestamp"]] for r in I.classify(requests).collect()}
    assert set(got) == set(want)
    wrong = [(seq, got[seq], want[seq]) for seq in want if got[seq] != want[seq]]
    assert not wrong, wrong[:5]
