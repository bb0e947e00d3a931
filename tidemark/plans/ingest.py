"""Jobs over the log of event submissions (``event_requests``).

Every job reads the log with its declared schema. A logged line can appear
twice with the same ``seq``; those copies are one attempt. Per-row results are
computed before copies are dropped, so the shuffle that drops them carries
only the narrow result columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import ingest as I
from tidemark.operators.limiter import DEFAULT_LIMIT, DEFAULT_WINDOW_MS
from tidemark.sources import json_lines, schemas, store, tables
from tidemark.sources.workspace import run_dir

# Namespace mixed into ids of events created from the submission log, so that
# a rerun gives every attempt the same id again.
ID_NAMESPACE = "tidemark:event_requests:"


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.event_requests(spark, tables_dir)


def parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON kind of each body and of its event_type, timestamp and metadata."""
    parsed = I.parse_bodies(_requests(spark, tables_dir))
    return parsed.select("seq", "body_kind", "event_type_kind", "timestamp_kind", "metadata_kind").dropDuplicates(["seq"])


def _objects(rows: DataFrame, *kinds: str) -> DataFrame:
    """Drop copies, then keep bodies of the given kinds.

    Filtering after the de-duplicating aggregate keeps the optimizer from
    pushing the kind test below the projection, where it would parse every
    body a second time.
    """
    deduped = rows.dropDuplicates(["seq"])
    return deduped.where(F.col("body_kind").isin(*kinds)).drop("body_kind")


def _checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.validate(I.parse_bodies(_requests(spark, tables_dir)))


def check_event_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity, trimmed value and length of each body's event_type."""
    checked = _checked(spark, tables_dir).select(
        "seq",
        "body_kind",
        F.col("type_valid").alias("valid"),
        "type_clean",
        F.col("type_length").alias("length"),
        F.coalesce(F.col("too_long"), F.lit(False)).alias("too_long"),
    )
    return _objects(checked, "object", "array")


def normalize_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each object body's timestamp as a UTC millisecond instant, default or rejection."""
    checked = _checked(spark, tables_dir).select(
        "seq", "body_kind", F.col("timestamp_outcome").alias("outcome"), "event_time"
    )
    return _objects(checked, "object")


def normalize_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each object body's metadata as compact JSON text, ``{}`` unless an object."""
    checked = _checked(spark, tables_dir).select(
        "seq", "body_kind", F.col("metadata_is_object").alias("is_object"), F.col("metadata_text").alias("metadata")
    )
    return _objects(checked, "object")


def client_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client of every logged submission."""
    return I.with_client(_requests(spark, tables_dir)).select("seq", "client").dropDuplicates(["seq"])


def classify_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and reason of every attempt, first failure wins."""
    return I.classify(_requests(spark, tables_dir)).select("seq", "client", "status", "reason")


def _limited(spark: SparkSession, tables_dir: str, limit: int, window_ms: int) -> DataFrame:
    attempts = I.limiter_attempts(_requests(spark, tables_dir), window_ms)
    return attempts.withColumn("admitted", F.col("window_count") <= F.lit(limit))


def rate_limit(spark: SparkSession, tables_dir: str, limit: int = DEFAULT_LIMIT, window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Window count and admission of every non-malformed attempt."""
    return _limited(spark, tables_dir, limit, window_ms).select("seq", "client", "window_count", "admitted")


def rate_limit_custom(spark: SparkSession, tables_dir: str, limit: int = 3, window_ms: int = 86_400_000) -> DataFrame:
    """The limiter with a caller-chosen limit and window (here 3 per 24 hours)."""
    return rate_limit(spark, tables_dir, limit=limit, window_ms=window_ms)


def admission_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and limited attempts per client."""
    limited = _limited(spark, tables_dir, DEFAULT_LIMIT, DEFAULT_WINDOW_MS)
    return (
        limited.groupBy("client")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("admitted")).alias("admitted"),
            F.count_if(~F.col("admitted")).alias("limited"),
        )
        .withColumn("hit_limit", F.col("limited") > 0)
    )


def admission_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of limiter totals over the whole log."""
    outcome = I.classify(_requests(spark, tables_dir))
    counted = F.col("reason") != "malformed"
    return outcome.agg(
        F.count_if(counted).alias("attempts"),
        F.count_if(counted & (F.col("reason") != "limited")).alias("admitted"),
        F.count_if(F.col("reason") == "limited").alias("limited"),
        (F.count_if(F.col("reason") == "limited") > 0).alias("hit_limit"),
        F.count_distinct(F.when(counted, F.col("client"))).alias("clients"),
        F.count_if(~counted).alias("malformed"),
    )


def peak_client_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest sliding-window count of each client and when it was first reached."""
    limited = _limited(spark, tables_dir, DEFAULT_LIMIT, DEFAULT_WINDOW_MS)
    peak = F.max(F.struct(F.col("window_count"), (-F.col("t_ms")).alias("neg_t")))
    return (
        limited.groupBy("client")
        .agg(F.count("*").alias("attempts"), peak.alias("_peak"))
        .select(
            "client",
            "attempts",
            F.col("_peak.window_count").alias("peak"),
            F.timestamp_millis(-F.col("_peak.neg_t")).alias("peak_at"),
            (F.col("_peak.window_count") > F.lit(DEFAULT_LIMIT)).alias("over_limit"),
        )
    )


def limited_clients_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client and day, attempts and limited attempts, for days with any limited."""
    limited = _limited(spark, tables_dir, DEFAULT_LIMIT, DEFAULT_WINDOW_MS)
    t = F.timestamp_millis("t_ms")
    hit = ~F.col("admitted")
    return (
        limited.groupBy("client", F.to_date(t).alias("day"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(hit).alias("limited"),
            F.min(F.when(hit, t)).alias("first_limited"),
            F.max(F.when(hit, t)).alias("last_limited"),
        )
        .where(F.col("limited") > 0)
    )


def _distinct_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.with_client(_requests(spark, tables_dir)).select("seq", "received_at", "client").dropDuplicates(["seq"])


def top_clients(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k clients with most attempts, malformed ones included, and their share."""
    per_client = _distinct_attempts(spark, tables_dir).groupBy("client").agg(F.count("*").alias("attempts"))
    total = per_client.agg(F.sum("attempts")).scalar()
    top = per_client.orderBy(F.desc("attempts"), F.asc("client")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("attempts"), F.asc("client")))
    return top.select(
        rank.cast("int").alias("rank"), "client", "attempts", (F.col("attempts") / total).cast("double").alias("share")
    )


def approx_distinct_clients_hourly(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Attempts per UTC hour and an estimate of the distinct clients behind them.

    Uses a mergeable HLL sketch (2**14 buckets, about 0.8% standard error).
    While an hour has few clients the sketch still holds them as a list, so
    small counts come out exact.
    """
    attempts = _distinct_attempts(spark, tables_dir)
    return attempts.groupBy(F.date_trunc("hour", "received_at").alias("hour")).agg(
        F.count("*").alias("attempts"),
        F.hll_sketch_estimate(F.hll_sketch_agg("client", lg_config_k)).cast("double").alias("clients"),
    )


def admission_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival hour, attempts and the count of each outcome."""
    outcome = I.classify(_requests(spark, tables_dir))
    reasons = ["accepted", "malformed", "limited", "bad_type", "bad_timestamp", "too_long"]
    return outcome.groupBy(F.date_trunc("hour", "received_at").alias("hour")).agg(
        F.count("*").alias("attempts"), *[F.count_if(F.col("reason") == r).alias(r) for r in reasons]
    )


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected attempts per arrival day and reason, with their share of the day."""
    outcome = I.classify(_requests(spark, tables_dir))
    per_reason = outcome.groupBy(F.to_date("received_at").alias("day"), "reason").agg(F.count("*").alias("n"))
    day_total = F.sum("n").over(Window.partitionBy("day"))
    return (
        per_reason.withColumn("share", (F.col("n") / day_total).cast("double"))
        .where(F.col("reason") != "accepted")
        .select("day", "reason", F.col("n").alias("rejected"), "share")
    )


def late_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far parsed event times lag or lead arrival, per UTC arrival day."""
    checked = _checked(spark, tables_dir).select(
        "seq",
        "body_kind",
        F.to_date("received_at").alias("day"),
        F.when(
            F.col("timestamp_outcome") == "parsed",
            F.unix_micros("received_at") - F.unix_micros("event_time"),
        ).alias("lag_us"),
    )
    lag = _objects(checked, "object").where(F.col("lag_us").isNotNull())
    hour_us = 3_600_000_000
    return lag.groupBy("day").agg(
        F.count("*").alias("timed"),
        F.count_if(F.col("lag_us") > hour_us).alias("late_1h"),
        F.count_if(F.col("lag_us") > 24 * hour_us).alias("late_1d"),
        F.count_if(F.col("lag_us") < 0).alias("ahead"),
        (F.max(F.when(F.col("lag_us") > 0, F.col("lag_us"))) / F.lit(float(hour_us))).alias("max_lag_hours"),
    )


# Writers -------------------------------------------------------------------

def event_ids(seq: F.Column) -> F.Column:
    """Name-based UUID (version 3 layout) of a submission's ``seq``.

    Stable across reruns, so re-ingesting the same log finds its rows already
    stored; random stored ids are version 4 and cannot collide with these.
    """
    h = F.md5(F.concat(F.lit(ID_NAMESPACE), seq.cast("string")))
    variant = F.element_at(
        F.array(*[F.lit(c) for c in "89ab"]),
        (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1,
    )
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("3"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def stored_rows(outcome: DataFrame) -> DataFrame:
    """Accepted attempts shaped as stored events, with ``seq`` and ``event_date``."""
    accepted = outcome.where(F.col("reason") == "accepted")
    return accepted.select(
        event_ids(F.col("seq")).alias("id"),
        "seq",
        "event_type",
        "timestamp",
        "metadata",
        F.to_date("timestamp").alias("event_date"),
    )


def quarantine_rows(outcome: DataFrame) -> DataFrame:
    rejected = outcome.where(F.col("reason") != "accepted")
    return rejected.select(
        "seq", "received_at", "client", "status", "reason", F.to_date("received_at").alias("arrival_date")
    )


def store_outcome(outcome: DataFrame, store_dir: str, materialised: bool = False) -> tuple[DataFrame, DataFrame]:
    """Append accepted events and quarantine rejected attempts, skipping stored seqs.

    ``materialised`` says ``outcome`` reads from a checkpoint already.
    """
    events = store.append_new(
        stored_rows(outcome), f"{store_dir}/raw_events", "event_date", ["id"], ["timestamp"], materialised
    )
    rejected = store.append_new(
        quarantine_rows(outcome), f"{store_dir}/quarantine", "arrival_date", ["seq"], ["received_at"], materialised
    )
    return events, rejected


def ingest_events(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Whole ingest job: classify every attempt, store accepted, quarantine the rest.

    Returns one row per attempt with its status and, when accepted, the
    stored type, time and metadata.
    """
    store_dir = store_dir or run_dir(spark, "ingest")
    outcome = I.classify(_requests(spark, tables_dir)).checkpoint(eager=True)
    store_outcome(outcome, store_dir, materialised=True)
    return outcome.select("seq", "status", "event_type", "timestamp", "metadata")


def ingest_json_lines(spark: SparkSession, path: str, store_dir: str | None = None) -> DataFrame:
    """Ingest submissions from text files with a JSON object on each line.

    Returns what :func:`ingest_events` returns. Lines that can't be read go to
    the store's ``unreadable_lines``. Reading a file again stores nothing
    twice.
    """
    store_dir = store_dir or run_dir(spark, "ingest_lines")
    found = json_lines.read_lines(spark, path)
    outcome = I.classify(found.where("line is null")).checkpoint(eager=True)
    store_outcome(outcome, store_dir, materialised=True)
    json_lines.keep_unreadable(found, store_dir)
    return outcome.select("seq", "status", "event_type", "timestamp", "metadata")


def append_events(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Copy the stored events into a store, append accepted attempts, return the store."""
    store_dir = store_dir or run_dir(spark, "append")
    path = f"{store_dir}/raw_events"
    if not store.exists(spark, path):
        existing = tables.raw_events(spark, tables_dir).select(
            "id", F.lit(None).cast("long").alias("seq"), "event_type", "timestamp", "metadata",
            F.to_date("timestamp").alias("event_date"),
        )
        store.write_table(existing, path, "event_date", ["timestamp"])
    outcome = I.classify(_requests(spark, tables_dir))
    store.append_new(stored_rows(outcome), path, "event_date", ["id"], ["timestamp"])
    return spark.read.schema(schemas.APPENDED_EVENTS).parquet(path).select("id", "seq", "event_type", "timestamp", "metadata")


# Reference SQL (DuckDB dialect). DuckDB's JSON validity test stands in for
# the body check: a null or empty body, or a valid JSON object or array, is
# an attempt the limiter counts.

CLIENT_KEY_SQL = r"""
SELECT DISTINCT seq,
       coalesce(nullif(regexp_replace(split_part(x_forwarded_for, ',', 1),
                                      '^[\s\x0B\p{Z}\x{FEFF}]+|[\s\x0B\p{Z}\x{FEFF}]+$', '', 'g'), ''),
                remote_addr, '127.0.0.1') AS client
FROM event_requests
"""

RATE_LIMIT_SQL = r"""
WITH a AS (
  SELECT DISTINCT seq,
         coalesce(nullif(regexp_replace(split_part(x_forwarded_for, ',', 1),
                                        '^[\s\x0B\p{Z}\x{FEFF}]+|[\s\x0B\p{Z}\x{FEFF}]+$', '', 'g'), ''),
                  remote_addr, '127.0.0.1') AS client,
         epoch_ms(received_at) AS t
  FROM event_requests
  WHERE body IS NULL OR body = ''
     OR (json_valid(body) AND json_type(CAST(body AS JSON)) IN ('OBJECT', 'ARRAY'))
)
SELECT seq, client,
       count(*) OVER (PARTITION BY client ORDER BY t, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       - coalesce(count(*) OVER (PARTITION BY client ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 60000 PRECEDING), 0)
         AS window_count,
       count(*) OVER (PARTITION BY client ORDER BY t, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       - coalesce(count(*) OVER (PARTITION BY client ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 60000 PRECEDING), 0)
         <= 200 AS admitted
FROM a
"""

TOP_CLIENTS_SQL = r"""
WITH a AS (
  SELECT DISTINCT seq,
         coalesce(nullif(regexp_replace(split_part(x_forwarded_for, ',', 1),
                                        '^[\s\x0B\p{Z}\x{FEFF}]+|[\s\x0B\p{Z}\x{FEFF}]+$', '', 'g'), ''),
                  remote_addr, '127.0.0.1') AS client
  FROM event_requests
),
c AS (SELECT client, count(*) AS attempts FROM a GROUP BY client)
SELECT CAST(row_number() OVER (ORDER BY attempts DESC, client) AS INTEGER) AS rank, client, attempts,
       attempts / (SELECT sum(attempts) FROM c) AS share
FROM c ORDER BY attempts DESC, client LIMIT 20
"""

RATE_LIMIT_CUSTOM_SQL = r"""
WITH a AS (
  SELECT DISTINCT seq,
         coalesce(nullif(regexp_replace(split_part(x_forwarded_for, ',', 1),
                                        '^[\s\x0B\p{Z}\x{FEFF}]+|[\s\x0B\p{Z}\x{FEFF}]+$', '', 'g'), ''),
                  remote_addr, '127.0.0.1') AS client,
         epoch_ms(received_at) AS t
  FROM event_requests
  WHERE body IS NULL OR body = ''
     OR (json_valid(body) AND json_type(CAST(body AS JSON)) IN ('OBJECT', 'ARRAY'))
),
c AS (
  SELECT seq, client,
         count(*) OVER (PARTITION BY client ORDER BY t, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         - coalesce(count(*) OVER (PARTITION BY client ORDER BY t
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 86400000 PRECEDING), 0) AS window_count
  FROM a
)
SELECT seq, client, window_count, window_count <= 3 AS admitted FROM c
"""


def hot_client_windows(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The k busiest (client, UTC minute) windows, with attempts and limited share.

    Shows which clients and minutes drive the limiter and where its work
    concentrates. Ranked by attempts, then client and minute.
    """
    outcome = I.classify(_requests(spark, tables_dir)).where(F.col("reason") != "malformed")
    minute = F.date_trunc("minute", "received_at").alias("minute")
    per = outcome.groupBy("client", minute).agg(
        F.count("*").alias("attempts"), F.count_if(F.col("reason") == "limited").alias("limited")
    )
    order = [F.desc("attempts"), F.asc("client"), F.asc("minute")]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "client",
        "minute",
        "attempts",
        "limited",
        (F.col("limited") / F.col("attempts")).cast("double").alias("limited_share"),
    )
