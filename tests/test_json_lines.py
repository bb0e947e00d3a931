"""Submissions from text files give the same outcomes as from the table; broken lines are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators import ingest as I
from tidemark.plans.ingest import ingest_json_lines
from tidemark.sources import tables

BROKEN = ["{", '"text"', "[1]", '{"seq": "x", "received_at": "2026-05-01T00:00:00Z"}', '{"seq": 5}', '{"seq": 5, "received_at": "soon"}', "{"]
RESULT = ["seq", "status", "event_type", "timestamp", "metadata"]


@pytest.fixture(scope="module")
def landing(spark, data_root, tmp_path_factory):
    """The log as lines in three files, with blank and unreadable lines, and what the table gives."""
    folder = str(tmp_path_factory.mktemp("lines") / "landing")
    requests = tables.event_requests(spark, os.path.join(data_root, "sf0.001"))
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    lines = requests.select(F.to_json(F.struct("*"), options).alias("value"))
    lines.union(spark.createDataFrame([(line,) for line in [*BROKEN, "", "  "]], "value string")).repartition(3).write.text(folder)
    return folder, sorted(map(tuple, I.classify(requests).select(RESULT).collect()))


def stored(spark, store_dir):
    events = spark.read.parquet(f"{store_dir}/raw_events")
    unreadable = spark.read.parquet(f"{store_dir}/unreadable_lines")
    return sorted(r["seq"] for r in events.collect()), sorted(r["line"] for r in unreadable.collect())


def test_batch_equals_the_table_and_stores_nothing_twice(spark, landing, tmp_path):
    folder, want = landing
    for _ in range(2):
        assert sorted(map(tuple, ingest_json_lines(spark, folder, str(tmp_path)).collect())) == want
        assert stored(spark, str(tmp_path)) == ([r[0] for r in want if r[1] == 201], sorted(set(BROKEN)))
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == sum(r[1] != 201 for r in want)
