"""Keeping the hourly and daily rollups current from a stream of events.

Events are counted per (hour, type) by a streaming aggregation whose state is
kept in the checkpoint, so a replayed batch re-delivers the same totals. In
update mode each batch delivers the keys whose total changed; ``foreachBatch``
then, with one clock:

1. records the new totals in ``streamed_counts``;
2. merges the totals of closed hours, plus those of hours that closed since
   the previous batch, into ``hourly_stats`` (replacing stored counts);
3. recomputes the days those hours fall in, and those that closed since the
   previous batch, from the merged hourly table and merges them into
   ``daily_stats`` (all days on the first batch).

No watermark is used: an event is counted however late it is.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.clock import floor_day, floor_hour, instant, ts
from tidemark.operators import rollup as R
from tidemark.plans.maintenance import EventStore
from tidemark.sources import schemas, store

KEYS = R.KEYS


def _progress(es: EventStore) -> datetime | None:
    path = es.path("stream_progress")
    if not store.exists(es.spark, path):
        return None
    value = es.spark.read.parquet(path).agg(F.date_format(F.max("as_of"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    return None if value is None else instant(value)


def merge_batch(es: EventStore, totals: DataFrame, batch_id: int, as_of: datetime) -> None:
    spark = es.spark
    counts_path = es.path("streamed_counts")
    totals = totals.select(*KEYS, F.col("event_count").cast("long").alias("event_count")).checkpoint(eager=True)
    previous = _progress(es)

    if store.exists(spark, counts_path):
        old = es.in_partitions_of("hourly_stats", spark.read.schema(schemas.COUNTS).parquet(counts_path).select(*KEYS, "event_count"), totals)
        merged_counts = old.join(totals, KEYS, "left_anti").unionByName(totals)
    else:
        merged_counts = totals
    store.overwrite_partitions(
        merged_counts.withColumn("bucket_month", es.partition_of("hourly_stats")), counts_path, "bucket_month", ["bucket_time"]
    )

    closed_before = ts(floor_hour(as_of))
    fresh = totals.where(F.col("bucket_time") < closed_before)
    if previous is not None and floor_hour(previous) < floor_hour(as_of):
        newly_closed = spark.read.schema(schemas.COUNTS).parquet(counts_path).where(
            (F.col("bucket_time") >= ts(floor_hour(previous))) & (F.col("bucket_time") < closed_before)
        ).select(*KEYS, "event_count")
        fresh = fresh.unionByName(newly_closed).dropDuplicates(KEYS)
    fresh = fresh.checkpoint(eager=True)

    stored_touched = es.in_partitions_of("hourly_stats", es.read("hourly_stats"), fresh)
    merged_hours = R.merge_counts(stored_touched, fresh).select(*KEYS, "event_count")
    if not fresh.isEmpty():
        es.overwrite("hourly_stats", merged_hours)

    day_cut = ts(floor_day(as_of))
    hourly_now = es.read("hourly_stats")
    if previous is None:
        day_fresh = R.daily_rollup(hourly_now, as_of)
    else:
        closed_since = hourly_now.where((F.col("bucket_time") >= ts(floor_day(previous))) & (F.col("bucket_time") < day_cut))
        days = fresh.select("bucket_time").union(closed_since.select("bucket_time")).select(
            F.date_trunc("day", "bucket_time").alias("day")
        ).where(F.col("day") < day_cut).distinct()
        in_days = hourly_now.join(days, F.date_trunc("day", hourly_now["bucket_time"]) == days["day"], "left_semi")
        day_fresh = R.daily_rollup(in_days, as_of)
    day_fresh = day_fresh.checkpoint(eager=True)
    if not day_fresh.isEmpty():
        daily_touched = es.in_partitions_of("daily_stats", es.read("daily_stats"), day_fresh)
        es.overwrite("daily_stats", R.merge_counts(daily_touched, day_fresh).select(*KEYS, "event_count"))

    progress = spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"), ts(as_of).alias("as_of"))
    progress.write.mode("append").parquet(es.path("stream_progress"))
    store._mark(spark, es.path("stream_progress"))


def start(
    es: EventStore, events: DataFrame, checkpoint_dir: str, as_of: datetime | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the rollup stream; ``as_of`` fixes the clock, else each batch uses its start time."""
    totals = events.groupBy(F.date_trunc("hour", "timestamp").alias("bucket_time"), "event_type").agg(
        F.count("*").alias("event_count")
    )

    def handle(df: DataFrame, batch_id: int) -> None:
        clock = as_of or datetime.now(timezone.utc).replace(microsecond=0)
        merge_batch(es, df, batch_id, clock)

    writer = totals.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()
