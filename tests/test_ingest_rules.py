"""Outcome rules of event submissions on hand-made request rows."""

from datetime import datetime

import pytest

from tidemark.operators import ingest as I

RECEIVED = datetime(2023, 10, 3, 10, 30, 0, 123456)

# Invented request bodies for the test, one per rule.
BODIES = {
    1: '{"timestamp":"2023-10-01T14:30:00Z"}',
    2: '{"event_type":"click","timestamp":"invalid-date-string"}',
    3: '{"event_type":"pageview","metadata":{"url":"/home"}}',
    4: '{"event_type":5}',
    5: '{"event_type":" \\t","timestamp":"x"}',
    6: '{"event_type":"\\tclick\\n","timestamp":0}',
    7: '{"event_type":"a","timestamp":1696170600000}',
    8: '{"event_type":"a","timestamp":"2023-10-01T16:30:00.123999+02:00"}',
    9: '{"event_type":"a","timestamp":"2023-10-01T14:30Z"}',
    10: '{"event_type":"a","metadata":[1]}',
    11: '{"event_type":"a","timestamp":"Oct 1 2023"}',
    12: "{bad",
    13: '{"event_type":"' + "x" * 51 + '"}',
    14: '{"event_type":"' + "x" * 50 + '"}',
    15: None,
    16: "1 2",
    17: '"s"',
    18: '{"event_type":"a","event_type":"b"}',
    19: '{"event_type":"\\ufeffclick\\u00a0"}',
    20: "  ",
    21: '[{"event_type":"a"}]',
    22: '{"event_type":"a","timestamp":"2023-02-30T00:00:00Z"}',
    23: '{"event_type":"a","timestamp":"2023-10-01T24:00:00Z"}',
    24: '{"event_type":"a","timestamp":"2023-10-01 14:30:05"}',
    25: '{"event_type":"a","timestamp":"2023-10-01"}',
    26: '{"event_type":"a","timestamp":false,"metadata":"text"}',
    27: '{"event_type":"a","timestamp":"","metadata":{"n":{"deep":[1,2]}}}',
    28: '{"event_type":"a","timestamp":" 2023-10-01T14:30:00Z"}',
    29: '{"event_type":"a","timestamp":"2023-10-01T14:30:00-0500"}',
    30: "",
    31: "null",
}

EXPECTED = {
    1: ("bad_type", 400),
    2: ("bad_timestamp", 400),
    3: ("accepted", 201),
    4: ("bad_type", 400),
    5: ("bad_type", 400),
    6: ("accepted", 201),
    7: ("bad_timestamp", 400),
    8: ("accepted", 201),
    9: ("accepted", 201),
    10: ("accepted", 201),
    11: ("bad_timestamp", 400),
    12: ("malformed", 500),
    13: ("too_long", 500),
    14: ("accepted", 201),
    15: ("bad_type", 400),
    16: ("malformed", 500),
    17: ("malformed", 500),
    18: ("accepted", 201),
    19: ("accepted", 201),
    20: ("malformed", 500),
    21: ("bad_type", 400),
    22: ("bad_timestamp", 400),
    23: ("bad_timestamp", 400),
    24: ("accepted", 201),
    25: ("accepted", 201),
    26: ("accepted", 201),
    27: ("accepted", 201),
    28: ("bad_timestamp", 400),
    29: ("accepted", 201),
    30: ("bad_type", 400),
    31: ("malformed", 500),
}


@pytest.fixture(scope="module")
def outcome(spark):
    rows = [(seq, RECEIVED, "10.0.0.1", None, body) for seq, body in BODIES.items()]
    rows.append((3, RECEIVED, "10.0.0.1", None, BODIES[3]))  # a logged copy
    df = spark.createDataFrame(rows, "seq long, received_at timestamp, x_forwarded_for string, remote_addr string, body string")
    return {r["seq"]: r for r in I.classify(df).collect()}


def test_one_row_per_attempt(outcome):
    assert sorted(outcome) == sorted(BODIES)


@pytest.mark.parametrize("seq", sorted(EXPECTED))
def test_reason_and_status(outcome, seq):
    assert (outcome[seq]["reason"], outcome[seq]["status"]) == EXPECTED[seq]


def test_normalised_values(outcome):
    ms = RECEIVED.replace(microsecond=123000)
    assert outcome[3]["timestamp"] == ms and outcome[3]["metadata"] == '{"url":"/home"}'
    assert outcome[6]["event_type"] == "click" and outcome[6]["timestamp"] == ms
    assert outcome[8]["timestamp"] == datetime(2023, 10, 1, 14, 30, 0, 123000)
    assert outcome[9]["timestamp"] == datetime(2023, 10, 1, 14, 30)
    assert outcome[10]["metadata"] == "{}"
    assert outcome[18]["event_type"] == "b"
    assert outcome[19]["event_type"] == "click"
    assert outcome[24]["timestamp"] == datetime(2023, 10, 1, 14, 30, 5)
    assert outcome[25]["timestamp"] == datetime(2023, 10, 1)
    assert outcome[26]["timestamp"] == ms and outcome[26]["metadata"] == "{}"
    assert outcome[27]["timestamp"] == ms
    assert outcome[29]["timestamp"] == datetime(2023, 10, 1, 19, 30)
    assert outcome[14]["event_type"] == "x" * 50
    for seq, (reason, _) in EXPECTED.items():
        if reason != "accepted":
            assert outcome[seq]["event_type"] is None and outcome[seq]["timestamp"] is None


def test_body_kinds(spark):
    # Invented bodies covering every JSON kind.
    bodies = ['{"a":1}', "[1]", '"s"', "-1.5e3", "true", "null", "{bad", "1 2", None, ""]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "seq long, body string")
    kinds = [r["body_kind"] for r in I.parse_bodies(df).orderBy("seq").collect()]
    assert kinds == ["object", "array", "string", "number", "boolean", "null", "malformed", "malformed", "object", "object"]


def test_field_kinds(spark):
    body = '{"event_type":"x","timestamp":null,"metadata":{"a":[1]},"other":1}'
    df = spark.createDataFrame([(1, body), (2, "[1]")], "seq long, body string")
    rows = {r["seq"]: r for r in I.parse_bodies(df).collect()}
    assert (rows[1]["event_type_kind"], rows[1]["timestamp_kind"], rows[1]["metadata_kind"]) == ("string", "null", "object")
    assert (rows[2]["event_type_kind"], rows[2]["timestamp_kind"], rows[2]["metadata_kind"]) == ("absent", "absent", "absent")


def test_client_key(spark):
    from tidemark.functions.clients import client_key

    rows = [
        (1, " 203.0.113.45 , 10.0.0.1", "1.1.1.1"),
        (2, " , 10.0.0.1", "::ffff:192.0.2.1"),
        (3, None, None),
        (4, "", "10.0.0.9"),
        (5, "2001:DB8::1", None),
    ]
    df = spark.createDataFrame(rows, "seq long, xff string, remote string")
    got = {r["seq"]: r["c"] for r in df.select("seq", client_key(df.xff, df.remote).alias("c")).collect()}
    assert got == {1: "203.0.113.45", 2: "::ffff:192.0.2.1", 3: "127.0.0.1", 4: "10.0.0.9", 5: "2001:DB8::1"}


def test_hot_client_windows_against_direct_count(spark, data_root):
    from collections import Counter

    from tidemark.plans import ingest
    from tidemark.sources import tables

    folder = f"{data_root}/sf0.001"
    outcome = I.classify(tables.event_requests(spark, folder)).where("reason != 'malformed'").collect()
    per = Counter((r["client"], r["received_at"].replace(second=0, microsecond=0)) for r in outcome)
    limited = Counter((r["client"], r["received_at"].replace(second=0, microsecond=0)) for r in outcome if r["reason"] == "limited")
    want = sorted(per.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:50]
    got = ingest.hot_client_windows(spark, folder).orderBy("rank").collect()
    assert [(r["client"], r["minute"], r["attempts"]) for r in got] == [(c, m, n) for (c, m), n in want]
    assert all(r["limited"] == limited[(r["client"], r["minute"])] for r in got)
