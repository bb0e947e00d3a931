"""Approximate nearest neighbours by balanced posting lists.

A bounded sample is halved again and again, so its clusters are of equal size;
their centres name the posting lists. Every vector joins the list of its
nearest centre, and those of all centres hardly further away. A query finds near
centres by walking a graph of them in memory, and searches the lists whose
centres are within a ratio of the nearest one's distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import checkpointed, read
from tidemark.llm.vectors import answers, first_copies, usable


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def balanced_centres(sample: np.ndarray, lists: int) -> np.ndarray:
    """Means of equal parts of the sample, each split at the median of its main direction."""
    parts = [sample]
    while len(parts) < lists and max(map(len, parts)) > 1:
        halved = []
        for part in parts:
            if len(part) < 2:
                halved.append(part)
                continue
            centred = part - part.mean(0)
            along = np.argsort(centred @ np.linalg.svd(centred[:512], full_matrices=False)[2][0], kind="stable")
            halved += [part[along[: len(part) // 2]], part[along[len(part) // 2 :]]]
        parts = halved
    return np.array([part.mean(0) for part in parts])


class CentreGraph:
    """Centres linked to their nearest ones; searched from link to link."""

    def __init__(self, centres: np.ndarray, links: int = 16):
        apart = distances(centres, centres)
        self.centres = centres
        self.links = np.argsort(apart, axis=1, kind="stable")[:, 1 : links + 1].tolist()
        # long links from a spread of entry points keep separate groups within reach
        self.entries = list(range(0, len(centres), max(1, int(len(centres) ** 0.5))))

    def nearest(self, query: np.ndarray, width: int) -> tuple[list[int], np.ndarray]:
        """About the ``width`` nearest centres, nearest first, with their distances."""
        def away(some: list[int]) -> list[float]:
            return np.sqrt(((self.centres[some] - query) ** 2).sum(1)).tolist()

        seen = set(self.entries)
        open_ = list(zip(away(self.entries), self.entries))
        heapq.heapify(open_)
        best = heapq.nsmallest(width, open_)
        while open_:
            near, at = heapq.heappop(open_)
            if len(best) == width and near > best[-1][0]:
                break
            new = [link for link in self.links[at] if link not in seen]
            if new:
                seen.update(new)
                found = list(zip(away(new), new))
                best = heapq.nsmallest(width, best + found)
                for item in found:
                    heapq.heappush(open_, item)
        return [at for _, at in best], np.array([near for near, _ in best])


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 10, sample: int = 20_000, list_size: int = 256, most_lists: int = 4096,
    border: float = 1.05, width: int = 48, reach: float = 1.35, part_size: int = 4096,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: about the k nearest other vectors of each query, by Euclidean distance.

    Both tables have ``(vec_id, v)`` with components of one length. The centres
    are fitted on at most ``sample`` vectors, picked by a hash of their id, and
    number at most ``most_lists``, which bounds what is sent to executors. All
    vectors are indexed. A vector is copied to lists whose centres are at most
    ``border`` times as far as its nearest; a query searches up to ``width``
    lists at most ``reach`` times as far. Long lists are searched in parts.
    """
    spark = vectors.sparkSession
    asked = checkpointed(queries.select(F.col("vec_id").alias("query_id"), "v").withColumn("q", F.min("query_id").over(Window.partitionBy("v"))))
    candidates = checkpointed(first_copies(vectors, k))
    picked = np.array(candidates.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()["v"].tolist(), np.float64)
    if not len(picked):
        return asked.select("query_id", F.lit(1).alias("rank"), F.col("query_id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    lists = min(most_lists, max(1, candidates.count() // list_size), len(picked))
    graph = spark.sparkContext.broadcast(CentreGraph(balanced_centres(picked, lists)))

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 1024):
                rows = batch.iloc[begin : begin + 1024]
                apart = distances(np.array(rows["v"].tolist(), np.float64), graph.value.centres)
                at, to = np.nonzero(apart <= border * apart.min(1, keepdims=True) + 1e-9)
                yield pd.DataFrame({"list": to, "vec_id": rows["vec_id"].to_numpy()[at], "v": rows["v"].to_numpy()[at]})

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for q, v in zip(batch["q"], batch["v"]):
                centres, apart = graph.value.nearest(np.array(v, np.float64), width)
                near = [at for at, d in zip(centres, apart) if d <= reach * apart[0] + 1e-9]
                yield pd.DataFrame({"list": near, "q": q, "q_v": [v] * len(near)})

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(held):
            return pd.DataFrame({"q": [], "vec_id": [], "score": []}).astype({"q": "int64", "vec_id": "int64"})
        rows, ids, found = np.array(held["v"].tolist(), np.float64), held["vec_id"].to_numpy(), []
        for q, v in zip(asking["q"], asking["q_v"]):
            apart = np.sqrt(((rows - np.array(v, np.float64)) ** 2).sum(1))
            top = np.lexsort((ids, apart))[: k + 1]
            found.append(pd.DataFrame({"q": q, "vec_id": ids[top], "score": apart[top]}))
        return pd.concat(found)

    posted = checkpointed(candidates.mapInPandas(post, "list long, vec_id long, v array<double>"))
    # one row per list, so at most ``most_lists`` rows
    parts = F.broadcast(posted.groupBy("list").agg(F.ceil(F.count("*") / part_size).alias("parts")))
    held = posted.join(parts, "list").select("list", "vec_id", "v", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"))
    probes = asked.where("q = query_id").select("q", "v").mapInPandas(probe, "list long, q long, q_v array<double>")
    asking = probes.join(parts, "list").select("list", "q", "q_v", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"))
    found = asking.groupBy("list", "part").cogroup(held.groupBy("list", "part")).applyInPandas(search, "q long, vec_id long, score double")
    return answers(found, asked.select("query_id", "q"), k, F.col("score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str, every: int = 100) -> DataFrame:
    """The ten nearest vectors found for each hundredth one."""
    whole = usable(read(spark, tables_dir, "embeddings"), lambda x: x, zeros=False)
    return nearest_vectors(whole, whole.where(F.col("vec_id") % every == 0))
