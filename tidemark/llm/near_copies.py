"""Near copies of documents by Order MinHash, confirmed by a banded alignment.

Texts are compared by their windows of five words. A sketch entry samples the
lowest few windows under its own order and keeps them as they stand in the
text, so it responds to moved passages as well as to changed ones. Texts that
share an entry are candidates. They are near copies if at least 0.8 of their
windows agree (Jaccard) and an alignment of their words agrees to at least 0.8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.near_sets import fine_bits, linked_sets, parity_bits
from tidemark.llm.tables import checkpointed, read, text_key

#: Odd multipliers that mix the bits of a hash.
MIX, STEP = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x9E3779B97F4A7C15)

#: A character of a script that is written without spaces between words.
SPACELESS = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


def word_hashes(text: str = "text") -> Column:
    """A hash for each word of a text, in its order; none for a null text.

    In scripts that are written without spaces each character is a word.
    """
    plain = F.lower(F.coalesce(F.col(text), F.lit("")))
    apart = F.when(plain.rlike(SPACELESS), F.regexp_replace(plain, f"({SPACELESS})", " $1 ")).otherwise(plain)
    return F.transform(F.array_remove(F.split(apart, r"[\s\p{Z}]+"), ""), lambda word: F.xxhash64(word))


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; a shorter text has one window."""
    size = min(size, len(words))
    if size == 0:
        return words
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = mixed(out * STEP + words[i : i + len(out)])
    return out


def occurrence_labelled(found: np.ndarray) -> np.ndarray:
    """The hashes, with the second, third and later occurrences of a window made different from the first."""
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    if len(starts) == len(found):
        return found
    nth = np.empty(len(found), np.uint64)
    nth[order] = np.arange(len(found)) - np.repeat(starts, np.diff(np.r_[starts, len(found)]))
    return mixed(found + nth * STEP)


def order_minhash(found: np.ndarray, entries: int, lowest: int) -> np.ndarray:
    """One hash per entry, of the ``lowest`` smallest windows in text order."""
    labelled = occurrence_labelled(found)
    keys = np.arange(entries, dtype=np.uint64)
    if len(found) <= lowest:
        at = np.tile(np.arange(len(found)), (entries, 1))
    else:
        orders = STEP * np.arange(1, entries + 1, dtype=np.uint64)
        at = np.sort(np.argpartition(mixed(labelled ^ orders[:, None]), lowest, axis=1)[:, :lowest], axis=1)
    for column in found[at].T:
        keys = mixed(keys * STEP + column)
    return keys


def matched_in_order(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """How many words two texts have in common in one order, if none moves further than ``band`` words.

    One number holds a row of the alignment, a bit for each word of ``a``
    within the band; a bit becomes 0 where the row gains a match. A row costs
    a few operations on that number.
    """
    places: dict[int, list[int]] = {}
    for place, word in enumerate(a.tolist()):
        places.setdefault(word, []).append(place)
    masks: dict[int, int] = {}
    row, low, found = (1 << len(a)) - 1, 0, 0
    for at, word in enumerate(b.tolist()):
        if at - band > low:  # words that the band has passed
            passed = at - band - low
            found += passed - (row & ((1 << passed) - 1)).bit_count()
            row, low = row >> passed, at - band
        own = places.get(word)
        if own is None:
            continue
        if len(own) > 4:
            if word not in masks:
                masks[word] = sum(1 << place for place in own)
            matches = masks[word] >> low
        else:
            matches = sum(1 << place - low for place in own if place >= low)
        gained = row & matches
        row = row + gained | row - gained
    left = max(len(a) - low, 0)
    return found + left - (row & ((1 << left) - 1)).bit_count()


def aligned(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether the words that an alignment leaves unmatched are few enough.

    The alignment stays within the band of diagonals that the similarity allows.
    """
    allowed = int((1 - similarity) * (len(a) + len(b)) + 1e-9)
    if abs(len(a) - len(b)) > allowed:
        return False
    return len(a) + len(b) - 2 * matched_in_order(a, b, allowed) <= allowed


def near(a: np.ndarray, b: np.ndarray, size: int, similarity: float) -> bool:
    """Whether two texts, as word hashes, are near copies."""
    one, other = (np.unique(occurrence_labelled(windows(words, size))) for words in (a, b))
    common = len(np.intersect1d(one, other, assume_unique=True)) + 1e-6
    return common >= similarity * (len(one) + len(other) - common) and aligned(a, b, similarity)


def classified(docs: DataFrame, words: int, similarity: float, entries: int, lowest: int) -> DataFrame:
    """``(doc_id, text_key, class_id, kept)`` of every document; ``kept`` marks one text of each class."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for hashes in batch.pop("hashes"):
                found = windows(hashes.view(np.uint64), words)
                members = np.unique(occurrence_labelled(found))
                rows.append((len(members), parity_bits(members), fine_bits(members), order_minhash(found, entries, lowest).view(np.int64)))
            yield batch.assign(**dict(zip(("size", "bits", "fine", "keys"), map(list, zip(*rows)))))

    firsts = docs.where("doc_id is not null").groupBy(text_key().alias("text_key")).agg(F.min("doc_id").alias("doc_id"))
    texts = docs.select("doc_id", text_key().alias("text_key"), word_hashes().alias("hashes")).join(firsts, ["doc_id", "text_key"], "left_semi")
    facts = checkpointed(
        texts.mapInPandas(sketch, "doc_id long, text_key binary, size long, bits binary, fine binary, keys array<long>")
        .dropDuplicates(["text_key"]).withColumn("id", F.monotonically_increasing_id())
    )
    alike = lambda a, b: near(a, b, words, similarity)
    components = connected_components(linked_sets(facts, docs, word_hashes(), alike, similarity, shared=2 / entries))
    placed = facts.select("doc_id", "text_key", "id").join(components, F.col("id") == F.col("node"), "left").select(
        "doc_id", "text_key", F.coalesce("component", "id").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    classes = placed.join(smallest, "component").select("text_key", F.col("first.doc_id").alias("class_id"), F.col("first.text_key").alias("first_key"))
    own = docs.select("doc_id", text_key().alias("text_key")).join(classes, "text_key", "left")
    return own.select(
        "doc_id", "text_key", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"),
        F.expr("doc_id <=> class_id and text_key <=> first_key").alias("kept"),
    )


def near_copy_classes(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, entries: int = 12, lowest: int = 3
) -> DataFrame:
    """``(doc_id, class_id)`` of every document; near copies share the smallest ``doc_id`` among them as their class.

    Equal texts are one class and are compared as one text. Texts with a
    common sketch entry are candidates, and are compared until no possible
    pair of different classes is left. At the similarity of 0.8 an entry
    agrees in half of all cases, and 12 entries miss one pair in 5,000.

    Null and blank texts are near copies of each other. A document without
    ``doc_id`` isn't compared and has a null class. Rows that repeat a
    ``doc_id`` are each compared by their own text.
    """
    return classified(docs, words, similarity, entries, lowest).select("doc_id", "class_id")


def without_near_copies(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, entries: int = 12, lowest: int = 3
) -> DataFrame:
    """The documents, of each class of near copies only one with the smallest ``doc_id``.

    Takes and returns any columns, among them ``doc_id`` and ``text``.
    Different texts that share a ``doc_id`` all stay, unless they are near
    copies. Documents without ``doc_id`` all stay.
    """
    kept = classified(docs, words, similarity, entries, lowest).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    own = docs.where("doc_id is not null")
    left = own.join(kept, (own["doc_id"] == kept["_id"]) & (text_key() == kept["_key"]), "left_semi")
    copies = Window.partitionBy("doc_id", text_key()).orderBy(F.lit(1))
    one = left.select(F.struct("*").alias("row"), F.row_number().over(copies).alias("n")).where("n = 1").select("row.*")
    return one.union(docs.where("doc_id is null"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_copy_classes(read(spark, tables_dir, "documents"))
