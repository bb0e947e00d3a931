"""Quality scores learned from preferences, in the manner of Bradley and Terry.

A good document should score above a poor one. The logistic loss of the
difference of their features, over many such pairs, gives the weights. A
quantile of the scores then becomes the threshold between poor and good.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import checkpointed, held_out, read

#: The score that stands for the threshold; from there on a document counts as good.
THRESHOLD = 0.3


def features(text: str) -> list[float]:
    """Shares and means over the whole text, none of which depends on its language."""
    words = text.split()
    if not words:
        return [0.0] * 9
    counts, n = Counter(words), len(words)
    distinct = len(counts)
    letters = sum(k for word, k in counts.items() if any(map(str.isalpha, word)))
    shouted = sum(k for word, k in counts.items() if len(word) > 1 and word.isupper())
    marked = sum(k for word, k in counts.items() if not word[-1].isalnum() and word[-1] not in ".,;:?)\"'»")
    stopped = sum(k for word, k in counts.items() if word[-1] in ".,;:?")
    digits = sum(k for word, k in counts.items() if word[0].isdigit())
    return [
        letters / n, shouted / n, marked / n, stopped / n, digits / n, counts.most_common(1)[0][1] / n,
        distinct / n ** 0.8, min(len(text) / n, 30) / 30, np.log1p(n) / 10,
    ]


def learn(docs: DataFrame, labels: DataFrame) -> dict:
    """Weights and threshold from documents ``(doc_id, text)`` and their labels ``(doc_id, label)``, 0 or 1.

    Every labelled document takes part. They are dealt into groups by a hash of their id, and each
    good one is compared with each poor one of its group. Without both kinds there is no
    preference to learn, and every text scores alike.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "x": [features(text) for text in batch["text"]]})

    known = labels.where("label in (0, 1) and doc_id is not null").select("doc_id", F.col("label").cast("int").alias("label")).distinct()
    measured = docs.where("text is not null").select("doc_id", "text").mapInPandas(measure, "doc_id long, x array<double>")
    found = checkpointed(measured.join(known, "doc_id").distinct())
    spread = [F.coalesce(F.stddev_pop(F.col("x")[i]), F.lit(0.0)) for i in range(9)]
    totals = found.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0), *spread).first()
    good, poor = totals[:2]
    if not good or not poor:
        return {"weights": [0.0] * 9, "threshold": 0.0}
    scale = np.array(totals[2:]) + 1e-6
    groups = max(min(good, poor) // 32, (good + poor) // 4096) + 1
    side = lambda label: F.collect_list(F.when(F.col("label") == label, F.col("x")))
    dealt = checkpointed(found.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group")).agg(side(1).alias("good"), side(0).alias("poor")))
    weights = np.zeros(9)
    for _ in range(25):  # Newton steps on the logistic loss with a small ridge
        n, slope, curve = _slope_and_curve(dealt, weights, scale)
        step = np.linalg.solve(curve / max(n, 1) + 1e-3 * np.eye(9), slope / max(n, 1) - 1e-3 * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    weights /= scale
    margin = sum((F.col("x")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))
    # halfway between the margins in the places where the poor end and the good begin
    shares = [(poor + half) / (good + poor) for half in (-0.5, 0.5)]
    threshold = np.mean(found.agg(F.percentile_approx(margin, shares, 100_000)).first()[0])
    return {"weights": weights.tolist(), "threshold": float(threshold)}


def _slope_and_curve(groups: DataFrame, weights: np.ndarray, scale: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of pairs, and the sums of the first and second derivatives of their loss."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(91)
        for batch in batches:
            for good, poor in zip(batch["good"], batch["poor"]):
                if len(good) and len(poor):
                    d = ((np.stack(good)[:, None] - np.stack(poor)[None]) / scale).reshape(-1, 9)
                    upset = 1 / (1 + np.exp(np.clip(d @ weights, -30, 30)))
                    total += np.concatenate([[len(d)], d.T @ upset, ((d * (upset * (1 - upset))[:, None]).T @ d).ravel()])
        yield pd.DataFrame({"sums": [total]})

    parts = groups.select("good", "poor").mapInPandas(add_up, "sums array<double>")
    total = np.array(parts.agg(*(F.sum(F.col("sums")[i]) for i in range(91))).first(), np.float64)
    return int(total[0]), total[1:10], total[10:].reshape(9, 9)


def score(docs: DataFrame, model: dict) -> DataFrame:
    """``(doc_id, score)`` with a score from 0 to 1 for every whole text; the threshold lies at 0.3.

    Null and blank texts score 0.
    """
    weights, threshold = np.array(model["weights"]), model["threshold"]

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        offset = np.log(THRESHOLD / (1 - THRESHOLD))
        for batch in batches:
            x = np.array([features(text or "") for text in batch["text"]]).reshape(-1, 9)
            margin = np.clip(x @ weights - threshold + offset, -500, 500)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": np.where(x.any(axis=1), 1 / (1 + np.exp(-margin)), 0.0)})

    return docs.select("doc_id", "text").mapInPandas(rate, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of those that aren't held out."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read(spark, tables_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    scored = score(docs, learn(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
