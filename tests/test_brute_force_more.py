"""More jobs against plain-Python versions over the real tables."""

import json

import pytest

from tests.test_ingest_brute_force import SPACES, parse_body
from tidemark.plans import ingest
from tidemark.sources import tables


def kind_of(value, present=True):
    if not present:
        return "absent"
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, str):
        return "string"
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    return "number"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_parse_events(spark, folder):
    want = {}
    for seq, _, _, _, body in tables.event_requests(spark, folder).collect():
        kind, value = parse_body(body)
        if kind == "scalar":
            kind = kind_of(value)
        fields = value if kind == "object" else {}
        want[seq] = (kind, *[kind_of(fields.get(k), k in fields) for k in ("event_type", "timestamp", "metadata")])
    got = {r[0]: tuple(r[1:]) for r in ingest.parse_events(spark, folder).collect()}
    assert got == want


def test_normalize_metadata(spark, folder):
    want = {}
    for seq, _, _, _, body in tables.event_requests(spark, folder).collect():
        kind, value = parse_body(body)
        if kind == "object":
            meta = value.get("metadata")
            want[seq] = (isinstance(meta, dict), meta if isinstance(meta, dict) else {})
    got = {r["seq"]: (r["is_object"], json.loads(r["metadata"])) for r in ingest.normalize_metadata(spark, folder).collect()}
    assert got == want


def test_check_event_type(spark, folder):
    want = {}
    for seq, _, _, _, body in tables.event_requests(spark, folder).collect():
        kind, value = parse_body(body)
        if kind in ("object", "array"):
            raw = value.get("event_type") if kind == "object" else None
            clean = raw.strip(SPACES) if isinstance(raw, str) else ""
            valid = clean != ""
            want[seq] = (valid, clean if valid else None, len(clean) if valid else None, valid and len(clean) > 50)
    got = {r["seq"]: (r["valid"], r["type_clean"], r["length"], r["too_long"]) for r in ingest.check_event_type(spark, folder).collect()}
    assert got == want
