"""What users do, from the user ids in the stored events' metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.sources import tables


def events_of_users(raw: DataFrame) -> DataFrame:
    """``(user, event_type, timestamp)`` of the events whose metadata names a user.

    A user is a top-level ``user_id`` that is a JSON string and not empty.
    """
    # without the name itself, only an escaped spelling of it could still be there
    named = raw.where(F.col("metadata").contains("user_id") | F.col("metadata").contains("\\"))
    found = J.with_object_fields(named, "metadata", ["user_id"])
    user = F.when(J.value_kind(F.col("_user_id")) == "string", J.as_string(F.col("_user_id")))
    return found.select(user.alias("user"), "event_type", "timestamp").where("user != ''")


def active_users_daily(spark: SparkSession, tables_dir: str, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Distinct users per UTC day and over the 7 and 30 days that end with it.

    An active day counts for a span of days from then on, but only up to the
    user's next active day, so that each user counts once on any day. These
    stretches are added up as one entry where each begins and one where it
    ends; no event is copied for every day it counts for.
    """
    active = events_of_users(tables.raw_events(spark, tables_dir)).select("user", F.to_date("timestamp").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("user").orderBy("day"))
    ends = [F.least(F.date_add("day", span), "next") for span in spans]
    entries = F.array(
        F.struct(F.col("day").alias("day"), *[F.lit(1).alias(f"n{span}") for span in spans], F.lit(1).alias("active")),
        *[
            F.struct(end.alias("day"), *[F.lit(-1 if other == span else 0).alias(f"n{other}") for other in spans], F.lit(0).alias("active"))
            for span, end in zip(spans, ends)
        ],
    )
    changes = active.withColumn("next", following).select(F.explode(entries).alias("e")).select("e.*")
    per_day = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in (*[f"n{span}" for span in spans], "active")])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row for each day
    totals = per_day.select("day", "active", *[F.sum(f"n{span}").over(so_far).cast("long").alias(f"users_{span}d") for span in spans])
    return totals.where("active > 0").drop("active")


def purchase_funnel_weekly(
    spark: SparkSession, tables_dir: str, steps: Sequence[str] = ("page_view", "add_to_cart", "purchase")
) -> DataFrame:
    """Per week of their first page view, how many users went on to the cart and to a purchase.

    A user reaches a step with the first event of its type at or after the
    time they reached the step before. Each step reads only its own type and
    meets one row per user, so a user with very many events isn't gathered.
    """
    raw = tables.raw_events(spark, tables_dir)
    of_type = lambda step: events_of_users(raw.where(F.col("event_type") == step))
    reached = of_type(steps[0]).groupBy("user").agg(F.min("timestamp").alias("at_0"))
    for n, step in enumerate(steps[1:], start=1):
        before = F.col(f"at_{n - 1}")
        later = of_type(step).join(reached, "user").where(F.col("timestamp") >= before).groupBy("user").agg(F.min("timestamp").alias(f"at_{n}"))
        reached = reached.join(later, "user", "left")
    names = ("viewers", "carts", "buyers") if len(steps) == 3 else [f"reached_{n}" for n in range(len(steps))]
    return reached.groupBy(F.to_date(F.date_trunc("week", "at_0")).alias("week")).agg(
        *[F.count(f"at_{n}").alias(name) for n, name in enumerate(names)]
    )
