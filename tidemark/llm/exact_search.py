"""Exact search for the highest inner products, in three phases with a uniform threshold.

Vectors are cut into slices, and each slice gives a list of partial scores for
each query. The best entries of each list, scored in full, give a floor that the k-th
best score can't be under. A vector that reaches the floor must reach an equal
part of it in one slice at least, so only such entries are collected, and
those are scored in full.

Blocks of queries and vectors meet in one task with all their slices, and only
the best of each block leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import checkpointed, read
from tidemark.llm.vectors import answers, first_copies, usable


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, slices: int = 2, block: int = 2048) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query its k highest inner products with other vectors.

    Both tables have ``(vec_id, v)`` with integral components of one length. Ties go to
    the smaller ``vec_id``. Fewer rows come back if there are fewer candidates.
    Vectors and queries meet in blocks of about ``block`` each.
    """
    asked = checkpointed(queries.select(F.col("vec_id").alias("query_id"), "v").withColumn("q", F.min("query_id").over(Window.partitionBy("v"))))
    distinct = asked.where("q = query_id").select("q", F.col("v").alias("q_v"))
    candidates = checkpointed(first_copies(vectors.distinct(), k))
    row_blocks = candidates.count() // block + 1
    query_blocks = distinct.count() // block + 1

    def packed(table: DataFrame, key: str, blocks: int, to: str) -> DataFrame:
        """Each block as one row."""
        return table.groupBy(F.pmod(F.xxhash64(key), F.lit(blocks)).alias(to)).agg(F.collect_list(F.struct(*table.columns)).alias(f"{to}_rows"))

    rows = packed(candidates, "vec_id", row_blocks, "row_block")

    def scored(questions: DataFrame, pick) -> DataFrame:
        """``(q, vec_id, score)``: of the entries that ``pick`` takes from the lists of a block, the k + 1 best in full."""
        def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for asking, others in zip(batch["query_block_rows"], batch["row_block_rows"]):
                    one, other = np.array([x["q_v"] for x in asking], np.float64), np.array([x["v"] for x in others], np.float64)
                    parts = np.array_split(np.arange(one.shape[1]), slices)
                    taken = pick([one[:, part] @ other[:, part].T for part in parts], np.array([x["floor"] for x in asking], np.float64))
                    i, j = np.nonzero(taken)
                    full = np.concatenate([np.einsum("ij,ij->i", one[i[n:n + 65536]], other[j[n:n + 65536]]) for n in range(0, len(i), 65536)] or [np.zeros(0)])
                    ids = np.array([x["q"] for x in asking], np.int64), np.array([x["vec_id"] for x in others], np.int64)
                    found = pd.DataFrame({"q": ids[0][i], "vec_id": ids[1][j], "score": full.astype(np.int64)})
                    # an id may repeat, always within one block, and counts once
                    yield found.sort_values(["score", "vec_id"], ascending=[False, True]).drop_duplicates(["q", "vec_id"]).groupby("q").head(k + 1)

        blocks = packed(questions, "q", query_blocks, "query_block").withColumn("row_block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))))
        # Merged, as a broadcast would gather all vectors in the driver.
        return blocks.join(rows.hint("merge"), "row_block").select("query_block_rows", "row_block_rows").mapInPandas(meet, "q long, vec_id long, score long")

    def best(lists: list[np.ndarray], floor: np.ndarray) -> np.ndarray:
        taken = np.zeros(lists[0].shape, bool)
        for partial in lists:
            np.put_along_axis(taken, np.argpartition(-partial, min(k, partial.shape[1] - 1), axis=1)[:, : k + 1], True, axis=1)
        return taken

    def sufficient(lists: list[np.ndarray], floor: np.ndarray) -> np.ndarray:
        # what is under the floor in all lists together needs no full score; 1e-6 covers rounding
        return np.any([partial >= floor[:, None] / slices - 1e-6 for partial in lists], axis=0) & (sum(lists) >= floor[:, None] - 1e-6)

    # One of the best may be the query itself, so the floor is the score in place k + 1.
    place = Window.partitionBy("q").orderBy(F.desc("score"), "vec_id")
    heads = scored(distinct.withColumn("floor", F.lit(0.0)), best)
    floors = heads.withColumn("nth", F.row_number().over(place)).where(F.col("nth") <= k + 1).groupBy("q").agg(
        F.when(F.count("*") > k, F.min("score").cast("double")).otherwise(F.lit(-1e300)).alias("floor")
    )
    found = scored(checkpointed(distinct.join(floors.hint("merge"), "q")), sufficient)
    nearest = found.withColumn("nth", F.row_number().over(place)).where(F.col("nth") <= k + 1).drop("nth")
    return answers(nearest, asked.select("query_id", "q"), k, F.desc("score"))


def quantised_search(spark: SparkSession, tables_dir: str, every: int = 50) -> DataFrame:
    """The five highest products of each fiftieth vector with all others, on components rounded down to 1/256."""
    whole = usable(read(spark, tables_dir, "embeddings"), lambda x: F.floor(x * 256).cast("double"), zeros=True)
    return highest_products(whole, whole.where(F.col("vec_id") % every == 0))
