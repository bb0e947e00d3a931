"""Distributed union-find over a table of links, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node of its connected component.

    ``links`` has two columns of one orderable type, a link in each row. The
    result has a row ``(node, component)`` for each node with a link to
    another node. Null ends, self-links and repeated links are ignored; an
    empty table gives an empty result.

    Each pass moves links towards the smallest known neighbour: first those of
    larger neighbours, then those of smaller ones. The links become stars
    around the smallest nodes after a number of passes that grows with the
    logarithm of the longest chain. A node with very many links is never
    gathered: minima are combined before the shuffle, and the joins have one
    row per node on one side, so that large partitions can be split.
    """
    a, b = links.columns
    edges = checkpointed(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct()
    )
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = edges.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = checkpointed(lowest.select("u", F.col("m").alias("v")).union(moved).distinct())
