"""Streams equal their batch twins across batch splits, late rows and a restart."""

import os

import pytest
from pyspark.sql import functions as F
from tidemark.plans import maintenance as M
from tidemark.sources import tables
from tidemark.streaming import rollups as SR


def _split(df, folder, parts, key):
    """Write ``df`` as ``parts`` files in a scrambled order of ``key``."""
    os.makedirs(folder, exist_ok=True)
    tagged = df.withColumn("_part", F.abs(F.hash(F.col(key))) % parts)
    for i in range(parts):
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_rollup_stream_matches_batch(spark, small_dir, tmp_path):
    raw = tables.raw_events(spark, small_dir)
    source = str(tmp_path / "events")
    os.makedirs(source)
    es = M.EventStore(spark, str(tmp_path / "store")).seed(small_dir, names=("hourly_stats", "daily_stats"))
    for i, part in enumerate(_split(raw, str(tmp_path / "parts"), 3, "id")):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(source, f"p{i}-{name}"))
        events = spark.readStream.schema(raw.schema).parquet(source)
        SR.start(es, events, str(tmp_path / "ck"), M.instant("2026-06-09 12:30")).awaitTermination()
    got = sorted(map(tuple, M.rollup_tables(es).collect()))
    batch = M.EventStore(spark, str(tmp_path / "batch")).seed(small_dir)
    M.merge_hourly(batch, M.instant("2026-06-09 12:30"), None)
    M.merge_daily(batch, M.instant("2026-06-09 12:30"))
    want = sorted(map(tuple, M.rollup_tables(batch).collect()))
    assert got == want


def test_rollup_stream_merges_hours_closed_since_last_batch(spark, tmp_path):
    from datetime import datetime

    schema = "id string, event_type string, timestamp timestamp, metadata string"
    empty = spark.createDataFrame([], "bucket_time timestamp, event_type string, event_count long")
    tables_dir = str(tmp_path / "tables")
    empty.write.parquet(f"{tables_dir}/hourly_stats.parquet")
    empty.write.parquet(f"{tables_dir}/daily_stats.parquet")
    es = M.EventStore(spark, str(tmp_path / "store")).seed(tables_dir, names=("hourly_stats", "daily_stats"))
    source = str(tmp_path / "events")
    spark.createDataFrame([("e1", "click", datetime(2026, 5, 1, 10, 10), "{}")], schema).write.parquet(f"{source}/a")

    def run(clock):
        events = spark.readStream.schema(schema).parquet(f"{source}/*")
        SR.start(es, events, str(tmp_path / "ck"), M.instant(clock)).awaitTermination()

    run("2026-05-01 10:30")
    assert es.read("hourly_stats").count() == 0
    spark.createDataFrame([("e2", "click", datetime(2026, 5, 1, 11, 5), "{}")], schema).write.parquet(f"{source}/b")
    run("2026-05-01 11:30")
    hours = {(r["bucket_time"], r["event_count"]) for r in es.read("hourly_stats").collect()}
    assert hours == {(datetime(2026, 5, 1, 10), 1)}


REQUESTS = "seq long, received_at timestamp, x_forwarded_for string, remote_addr string, body string"


def made_up_attempts(seed, n):
    """Submissions of a few clients within some minutes, some of them logged twice or not JSON."""
    import random
    from datetime import datetime, timedelta

    rng, start = random.Random(seed), datetime(2026, 5, 1, 23, 57)
    bodies = ['{"event_type":"click"}', '{"event_type":" "}', "{", None, '{"event_type":"view","timestamp":"never"}']
    rows = [(i, start + timedelta(milliseconds=rng.randrange(400_000)), None, rng.choice("abc"), rng.choice(bodies)) for i in range(n)]
    return rows + rng.sample(rows, n // 20)


def test_days_that_close_without_new_events_get_their_rows(spark, tmp_path):
    from datetime import datetime

    schema = "id string, event_type string, timestamp timestamp, metadata string"
    tables_dir = str(tmp_path / "tables")
    for name in ("hourly_stats", "daily_stats"):
        spark.createDataFrame([], "bucket_time timestamp, event_type string, event_count long").write.parquet(f"{tables_dir}/{name}.parquet")
    es = M.EventStore(spark, str(tmp_path / "store")).seed(tables_dir, names=("hourly_stats", "daily_stats"))
    batches = [("2026-05-01 20:30", datetime(2026, 5, 1, 9)), ("2026-05-02 20:30", datetime(2026, 5, 2, 9)), ("2026-05-03 20:30", datetime(2026, 5, 3, 9))]
    events = []
    for n, (clock, at) in enumerate(batches):
        events.append((f"e{n}", "click", at, "{}"))
        spark.createDataFrame(events[-1:], schema).write.parquet(f"{tmp_path}/events/{n}")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/events/*")
        SR.start(es, stream, str(tmp_path / "ck"), M.instant(clock)).awaitTermination()
    spark.createDataFrame(events, schema).write.parquet(f"{tables_dir}/raw_events.parquet")
    batch = M.EventStore(spark, str(tmp_path / "batch")).seed(tables_dir)
    M.merge_hourly(batch, M.instant(clock), None)
    M.merge_daily(batch, M.instant(clock))
    assert es.read("daily_stats").count() == 2
    assert sorted(map(tuple, M.rollup_tables(es).collect())) == sorted(map(tuple, M.rollup_tables(batch).collect()))


def _in_files(table, folder, name, parts):
    table.repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
