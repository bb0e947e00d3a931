"""What the free-form metadata of stored events holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.sources import tables
from tidemark.sources.workspace import shared_dir


def metadata_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields each event type's metadata carries, of what kind, how often and since when.

    A field is named by its JSON Pointer. Objects are opened level by level,
    one pass over the events for each level that any of them has. Objects
    nested in arrays aren't opened.
    """
    raw = tables.raw_events(spark, tables_dir)
    shared_dir(spark)
    text = J.body_text(F.col("metadata"))
    parsed = raw.select("event_type", "timestamp", text.alias("_text")).withColumn("_v", J.parse(F.col("_text")))
    level = parsed.where(J.text_kind(F.col("_text"), F.col("_v")) == "object").select(
        "event_type", "timestamp", F.lit("").alias("above"), F.try_variant_get("_v", "$[0]", "variant").alias("object")
    )
    found = []
    while True:
        members = level.lateralJoin(spark.tvf.variant_explode(F.col("object").outer()))
        name = F.replace(F.replace("key", F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))
        fields = members.select(
            "event_type", "timestamp", F.concat("above", F.lit("/"), name).alias("path"), J.value_kind(F.col("value")).alias("kind"), "value"
        )
        found.append(fields.groupBy("event_type", "path", "kind").agg(
            F.count("*").alias("events"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
        ))
        level = fields.where("kind = 'object'").select("event_type", "timestamp", F.col("path").alias("above"), F.col("value").alias("object")).checkpoint()
        if level.isEmpty():
            break
    every = found[0]
    for deeper in found[1:]:
        every = every.unionByName(deeper)
    totals = raw.groupBy("event_type").agg(F.count("*").alias("rows"))
    return every.join(totals, "event_type").select(
        "event_type", "path", "kind", "events", (F.col("events") / F.col("rows")).alias("share"), "first_ts", "last_ts"
    )


def purchase_revenue_daily(spark: SparkSession, tables_dir: str, event_type: str = "purchase") -> DataFrame:
    """Purchases and the sum of their amounts per UTC day and currency.

    Events with equal time and metadata are retries of one purchase. Only
    amounts that are JSON numbers count; a currency that isn't a JSON string
    is null.
    """
    bought = tables.raw_events(spark, tables_dir).where(F.col("event_type") == event_type).select("timestamp", "metadata").distinct()
    found = J.with_object_fields(bought, "metadata", ["amount", "currency"])
    currency = F.when(J.value_kind(F.col("_currency")) == "string", J.as_string(F.col("_currency")))
    return (
        found.where(J.value_kind(F.col("_amount")) == "number")
        .groupBy(F.to_date("timestamp").alias("day"), currency.alias("currency"))
        .agg(F.count("*").alias("purchases"), F.sum(F.try_variant_get("_amount", "$", "double")).alias("revenue"))
    )
