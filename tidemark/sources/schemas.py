"""Declared schemas of the service's tables and logs.

Every read goes through one of these; nothing is inferred from the files.
"""

from pyspark.sql import types as T

EVENT_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("x_forwarded_for", T.StringType()),
    T.StructField("remote_addr", T.StringType()),
    T.StructField("body", T.StringType()),
])

RAW_EVENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

COUNTS = T.StructType([
    T.StructField("bucket_time", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_count", T.LongType()),
])

API_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client_ip", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("latency_ms", T.LongType()),
])

# Longest event type the stored table accepts.
MAX_TYPE_LENGTH = 50

TABLES = {
    "event_requests": EVENT_REQUESTS,
    "raw_events": RAW_EVENTS,
    "hourly_stats": COUNTS,
    "daily_stats": COUNTS,
    "api_requests": API_REQUESTS,
}

# Partition column of each table as the store writes it.
PARTITION_COLUMNS = {
    "raw_events": "event_date",
    "hourly_stats": "bucket_month",
    "daily_stats": "bucket_year",
}


def with_partition(schema: T.StructType, name: str, data_type: T.DataType) -> T.StructType:
    """A table schema plus the partition column it is stored under."""
    return T.StructType([*schema.fields, T.StructField(name, data_type)])


STORED_EVENTS = with_partition(RAW_EVENTS, "event_date", T.DateType())
APPENDED_EVENTS = with_partition(
    T.StructType([RAW_EVENTS["id"], T.StructField("seq", T.LongType()), *RAW_EVENTS.fields[1:]]),
    "event_date",
    T.DateType(),
)
SNAPSHOT = T.StructType([
    T.StructField("event_type", T.StringType()),
    T.StructField("last_24h_count", T.LongType()),
    T.StructField("computed_at", T.TimestampType()),
])
RUN_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("as_of", T.TimestampType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("step", T.StringType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("replaced", T.LongType()),
    T.StructField("deleted", T.LongType()),
])
