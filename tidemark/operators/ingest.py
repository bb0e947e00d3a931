"""Validation and normalisation of logged event submissions.

Each logged POST carries a body meant to be ``{event_type, timestamp?,
metadata?}``. The outcome of an attempt is the first failure in this order:

1. ``malformed`` (500): the body is not one JSON value, or is a JSON scalar.
   A null or empty body is ``{}``. Malformed bodies never reach the limiter.
2. ``limited`` (429): the client is over its sliding-window limit.
3. ``bad_type`` (400): ``event_type`` absent, not a string, or blank.
4. ``bad_timestamp`` (400): ``timestamp`` truthy and not an accepted ISO text.
5. ``too_long`` (500): the trimmed type has more than 50 characters.
6. ``accepted`` (201).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.clients import client_key
from tidemark.functions.text import unicode_trim
from tidemark.functions.timefmt import parse_iso_instant, to_millis
from tidemark.operators.limiter import DEFAULT_LIMIT, DEFAULT_WINDOW_MS, sliding_window_counts
from tidemark.sources.schemas import MAX_TYPE_LENGTH

STATUS = {
    "accepted": 201,
    "malformed": 500,
    "limited": 429,
    "bad_type": 400,
    "bad_timestamp": 400,
    "too_long": 500,
}

FIELDS = ("event_type", "timestamp", "metadata")


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Add the JSON kind of each body and of its three fields.

    Adds ``body_kind`` and ``<field>_kind`` (``absent`` when the key is
    missing or the body is not an object), plus private value columns used by
    :func:`validate`.
    """
    df = requests.withColumn("_text", J.body_text(F.col("body"))).withColumn("_v", J.parse(F.col("_text")))
    df = df.withColumn("body_kind", J.text_kind(F.col("_text"), F.col("_v")))
    for name in FIELDS:
        value = F.when(F.col("body_kind") == "object", J.field(F.col("_v"), name))
        df = df.withColumn(f"_{name}", value).withColumn(f"{name}_kind", J.value_kind(F.col(f"_{name}")))
    df = df.withColumn(
        "_metadata_json", F.when(F.col("metadata_kind") == "object", J.value_json(F.col("_metadata")))
    )
    return df.drop("_text", "_v")


def validate(parsed: DataFrame) -> DataFrame:
    """Add the per-field checks to the output of :func:`parse_bodies`.

    Adds ``type_valid``, ``type_clean``, ``type_length``, ``too_long``,
    ``timestamp_outcome`` (default, parsed or rejected), ``event_time``,
    ``metadata_is_object``, ``metadata_text``, and ``pre_limit_reason``: the
    outcome the attempt gets if the limiter lets it through.
    """
    type_text = F.when(F.col("event_type_kind") == "string", J.as_string(F.col("_event_type")))
    trimmed = unicode_trim(type_text)
    df = (
        parsed.withColumn("_type_trimmed", trimmed)
        .withColumn("type_valid", F.coalesce(F.col("_type_trimmed") != F.lit(""), F.lit(False)))
        .withColumn("type_clean", F.when(F.col("type_valid"), F.col("_type_trimmed")))
        .withColumn("type_length", F.char_length("type_clean").cast("int"))
        .withColumn("too_long", F.col("type_length") > F.lit(MAX_TYPE_LENGTH))
    )
    ts_kind = F.col("timestamp_kind")
    # Each is computed once as a column and then referenced, so the optimizer
    # does not copy the expressions into every place that uses them.
    df = df.withColumn("_falsy", J.is_falsy(F.col("_timestamp"), ts_kind)).withColumn(
        "_ts_text", F.when(ts_kind == "string", J.as_string(F.col("_timestamp")))
    )
    falsy = F.col("_falsy")
    df = df.withColumn("_ts_parsed", F.when(~falsy, parse_iso_instant(F.col("_ts_text"))))
    df = df.withColumn(
        "timestamp_outcome",
        F.when(falsy, "default").when(F.col("_ts_parsed").isNull(), "rejected").otherwise("parsed"),
    ).withColumn(
        "event_time",
        F.when(falsy, to_millis(F.col("received_at"))).otherwise(F.col("_ts_parsed")),
    )
    df = df.withColumn("metadata_is_object", F.col("metadata_kind") == "object").withColumn(
        "metadata_text", F.when(F.col("metadata_is_object"), F.col("_metadata_json")).otherwise(F.lit("{}"))
    )
    reason = (
        F.when(~F.col("body_kind").isin("object", "array"), "malformed")
        .when(~F.col("type_valid"), "bad_type")
        .when(F.col("timestamp_outcome") == "rejected", "bad_timestamp")
        .when(F.col("too_long"), "too_long")
        .otherwise("accepted")
    )
    return df.withColumn("pre_limit_reason", reason).drop("_type_trimmed", "_ts_parsed", "_falsy", "_ts_text")


def with_client(requests: DataFrame) -> DataFrame:
    """Add ``client`` and the attempt time ``t_ms`` (epoch milliseconds)."""
    return requests.withColumn("client", client_key(F.col("x_forwarded_for"), F.col("remote_addr"))).withColumn(
        "t_ms", F.unix_millis("received_at")
    )


def status_of(reason) -> F.Column:
    expr = None
    for name, code in STATUS.items():
        expr = (F.when(reason == name, F.lit(code)) if expr is None else expr.when(reason == name, F.lit(code)))
    return expr.cast("int")


def checked_attempts(requests: DataFrame) -> DataFrame:
    """Every logged line with its client, time and what it would come to if the limiter let it through.

    ``counted`` says whether the limiter counts it; ``_type``, ``_time`` and
    ``_meta`` are what would be stored.
    """
    return validate(parse_bodies(with_client(requests))).select(
        "seq",
        "received_at",
        "client",
        "t_ms",
        (F.col("pre_limit_reason") != "malformed").alias("counted"),
        "pre_limit_reason",
        F.col("type_clean").alias("_type"),
        F.col("event_time").alias("_time"),
        F.col("metadata_text").alias("_meta"),
    )


def decide(checked: DataFrame, limit: int = DEFAULT_LIMIT, window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """The outcome of each of the :func:`checked_attempts`, one row per distinct ``seq``."""
    counted = sliding_window_counts(checked, window_ms, counted="counted", distinct=True)
    reason = (
        F.when(~F.col("counted"), "malformed")
        .when(F.col("window_count") > F.lit(limit), "limited")
        .otherwise(F.col("pre_limit_reason"))
    )
    accepted = F.col("reason") == "accepted"
    return (
        counted.withColumn("reason", reason)
        .withColumn("status", status_of(F.col("reason")))
        .withColumn("event_type", F.when(accepted, F.col("_type")))
        .withColumn("timestamp", F.when(accepted, F.col("_time")))
        .withColumn("metadata", F.when(accepted, F.col("_meta")))
        .drop("_type", "_time", "_meta", "pre_limit_reason")
    )


def classify(
    requests: DataFrame,
    limit: int = DEFAULT_LIMIT,
    window_ms: int = DEFAULT_WINDOW_MS,
) -> DataFrame:
    """One row per distinct ``seq`` with its outcome.

    Columns: ``seq, received_at, client, t_ms, window_count, reason, status``
    and, for accepted attempts only, ``event_type, timestamp, metadata``.
    Copies of a logged line are dropped inside the limiter's shuffle.
    """
    return decide(checked_attempts(requests), limit, window_ms)


def limiter_attempts(requests: DataFrame, window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Non-malformed attempts, one per ``seq``, with ``client`` and ``window_count``."""
    kinds = parse_bodies(with_client(requests))
    narrow = kinds.select(
        "seq", "received_at", "client", "t_ms", F.col("body_kind").isin("object", "array").alias("counted")
    )
    counted = sliding_window_counts(narrow, window_ms, counted="counted", distinct=True)
    return counted.where(F.col("counted")).drop("counted")
