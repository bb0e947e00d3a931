"""What the vector searches share: which vectors take part, and how equal ones are kept from piling up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import checkpointed


def usable(vectors: DataFrame, value, zeros: bool) -> DataFrame:
    """``(vec_id, v)`` of the vectors that can be searched, with ``value`` applied to each component as a double.

    Vectors that are null, empty or hold a null or non-finite component are
    left out, as are those of another length than most, and zero vectors
    unless ``zeros``.
    """
    v = F.col("embedding")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & (F.size(v) > 0) & ~bad).select("vec_id", v.cast("array<double>").alias("v"))
    if not zeros:
        whole = whole.where(F.exists("v", lambda x: x != 0))
    length = whole.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return checkpointed(whole.where(F.size("v") == (length["n"] if length else 0)).select("vec_id", F.transform("v", value).alias("v")))


def first_copies(vectors: DataFrame, k: int) -> DataFrame:
    """Of equal vectors only the k + 1 with the smallest ids: no answer of k others can hold more of them."""
    equal = Window.partitionBy("v").orderBy("vec_id")
    return vectors.withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= k + 1).drop("nth")


def answers(found: DataFrame, asked: DataFrame, k: int, order: Column) -> DataFrame:
    """Turn ``(q, vec_id, score)`` of distinct questions into k ranked rows for each ``(query_id, q)``, without itself."""
    ranked = Window.partitionBy("query_id").orderBy(order, "vec_id")
    return (
        asked.join(found, "q").where("vec_id != query_id").select("query_id", "vec_id", "score").dropDuplicates(["query_id", "vec_id"])
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
