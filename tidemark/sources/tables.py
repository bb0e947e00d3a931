"""Readers for the service's tables, always with the declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import configure
from tidemark.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table inside a folder of tables.

    A table is either ``<dir>/<name>.parquet`` (a file or folder) or a
    partitioned folder ``<dir>/<name>``.
    """
    base = tables_dir.rstrip("/")
    plain = f"{base}/{name}"
    if "://" not in base and not os.path.exists(f"{base}/{name}.parquet") and os.path.exists(plain):
        return plain
    return f"{base}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared columns.

    A partitioned store table also keeps its partition column, so that time
    filters can be paired with partition filters (see
    :func:`tidemark.functions.clock.in_range`).
    """
    configure(spark)
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    extra = [c for c in schemas.PARTITION_COLUMNS.values() if c in df.columns]
    return df.select(*schema.fieldNames(), *extra)


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_bytes: int = 64 << 20) -> DataFrame:
    """A table's files as a stream, read with the declared schema.

    A batch takes files up to ``max_bytes``, at least one. The table may be one file or a folder of files:
    Spark streams a single file only through a pattern, and a single choice in braces matches both.
    """
    path = table_path(tables_dir, name)
    if path.endswith(".parquet"):
        path = f"{path.removesuffix('.parquet')}{{.parquet}}"
    return spark.readStream.schema(schemas.TABLES[name]).option("maxBytesPerTrigger", max_bytes).parquet(path)


def event_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_requests")


def raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_events")


def hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hourly_stats")


def daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_stats")


def api_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_requests")
