"""Links between sets that are alike, found in groups of sets with a common key.

No group is compared pair by pair as long as its members can be linked through
others. What is still unlinked is then compared with its nearest neighbours
first, by small bitmaps that never reject a pair that is alike, and in the end
with every member that the bitmaps leave possible. So no link between different
components is lost, and a large group of near copies costs little.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import checkpointed, text_key

#: Bits by which two sets are compared; each tells whether an odd number of members fell on it.
BITS = 1024
#: Members of a group that are compared at once, and texts that are compared with one other.
BLOCK = 1000
#: Members of a group up to which all its possible pairs are compared at once.
SMALL_GROUP = 32
#: Up to so many texts are looked up while the table is read; more are joined by a shuffle.
LOOKED_UP = 500_000

Confirm = Callable[[np.ndarray, np.ndarray], bool]


def parity_bits(members: np.ndarray, bits: int = BITS) -> bytes:
    """A bitmap of a set of hashes. Two of them differ in at most as many bits as the sets have members apart."""
    return np.packbits(np.bincount((members % np.uint64(bits)).astype(np.int64), minlength=bits).astype(np.uint8) & 1).tobytes()


def fine_bits(members: np.ndarray) -> bytes:
    """A bitmap with room for all members, which tells large sets apart."""
    return parity_bits(members, max(BITS, 2 << max(len(members) - 1, 1).bit_length()))


def bits_apart(one: bytes, other: bytes) -> int:
    """In how many bits two bitmaps differ, the longer one folded to the length of the other."""
    short, long = sorted((np.frombuffer(bits, np.uint64) for bits in (one, other)), key=len)
    return int(np.bitwise_count(short ^ np.bitwise_xor.reduce(long.reshape(-1, len(short)))).sum())


def fewest_common(sizes: np.ndarray | int, similarity: float) -> np.ndarray:
    """The common members that two sets with so many members together need for their Jaccard similarity."""
    return np.ceil(similarity / (1 + similarity) * sizes - 1e-6)


def possible_in_small_groups(rows: pd.DataFrame, starts: np.ndarray, ends: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """All possible pairs of different components, for many small groups at once; side 0 comes first in each."""
    ids, sides, components, sizes, largest = (rows[c].to_numpy() for c in ("id", "side", "component", "size", "largest"))
    before = np.r_[0, np.cumsum(sides)]
    others = before[ends] - before[starts]
    inside = np.repeat(np.arange(len(starts)), ends - starts)
    at = np.concatenate([np.arange(0), *map(np.arange, starts, ends)])
    own = (sides[at] == 0) & (components[at] != largest[at])
    one, group = at[own], inside[own]
    times = others[group]
    other = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(ends[group] - times, times)
    one = np.repeat(one, times)
    total = sizes[one] + sizes[other]
    allowed = total - 2 * fewest_common(total, similarity)
    near = (components[one] != components[other]) & (np.abs(sizes[one] - sizes[other]) <= allowed)
    one, other, allowed = one[near], other[near], allowed[near]
    bits = np.frombuffer(b"".join(rows["bits"]), np.uint64).reshape(len(rows), -1)
    close = np.bitwise_count(bits[one] ^ bits[other]).sum(axis=1) <= allowed
    return ids[one[close]], ids[other[close]]


def possible_partners(group: pd.DataFrame, similarity: float, partners: int) -> tuple[np.ndarray, np.ndarray, bool]:
    """For members outside the largest component of a group, the ``partners`` nearest possible ones of other components.

    Rows of side 0 are compared with those of side 1. Returns the pairs and
    whether any member has more possible partners.
    """
    ids, sides, components, sizes = (group[c].to_numpy() for c in ("id", "side", "component", "size"))
    own, others = np.flatnonzero((sides == 0) & (components != group["largest"].iat[0])), np.flatnonzero(sides == 1)
    if not len(own) or not len(others):
        return ids[:0], ids[:0], False
    bits = np.unpackbits(np.frombuffer(b"".join(group["bits"]), np.uint8).reshape(len(group), -1), axis=1).astype(np.float32)
    weights = bits.sum(axis=1)
    apart = weights[own][:, None] + weights[others] - 2 * bits[own] @ bits[others].T
    total = sizes[own][:, None] + sizes[others]
    possible = (apart <= total - 2 * fewest_common(total, similarity)) & (components[own][:, None] != components[others])
    apart[~possible] = np.inf
    counts = possible.sum(axis=1)
    nearest = np.argsort(apart, axis=1, kind="stable")[:, :partners]
    row, column = np.nonzero(np.arange(nearest.shape[1]) < counts[:, None])
    return ids[own[row]], ids[others[nearest[row, column]]], bool((counts > partners).any())


def unlinked_pairs(groups: DataFrame, facts: DataFrame, components: DataFrame, similarity: float, partners: int) -> DataFrame:
    """Pairs ``(a, b)`` of different components to compare next; ``more`` says that others are left for later."""
    placed = groups.join(components, F.col("id") == F.col("node"), "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    counts = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = counts.groupBy("key").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("components"), F.ceil(F.sum("n") / BLOCK).alias("blocks")
    ).where("components > 1")
    dealt = placed.join(largest, "key").join(facts.select("id", "size", "bits"), "id").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    columns = ["key", "id", "component", "largest", "size", "bits"]
    own = dealt.where("component != largest").select(*columns, F.lit(0).alias("side"), F.col("block").alias("a_block"), F.explode(every).alias("b_block"))
    others = dealt.select(*columns, F.lit(1).alias("side"), F.explode(every).alias("a_block"), F.col("block").alias("b_block"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, kept = ["key", "a_block", "b_block"], None
        for batch in batches:
            batch = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            keys = batch[place].to_numpy()
            starts = np.r_[0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1]
            kept = batch.iloc[starts[-1]:]  # the last group may go on in the next batch
            yield pairs_of(batch, starts[:-1], starts[1:])
        if kept is not None:
            yield pairs_of(kept, np.array([0]), np.array([len(kept)]))

    def pairs_of(rows: pd.DataFrame, starts: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
        small = ends - starts <= SMALL_GROUP
        found = [(*possible_in_small_groups(rows, starts[small], ends[small], similarity), False)]
        found += [possible_partners(rows.iloc[start:end], similarity, partners) for start, end in zip(starts[~small], ends[~small])]
        one, other = (np.concatenate([pairs[side] for pairs in found]) for side in (0, 1))
        more = np.repeat([pairs[2] for pairs in found], [len(pairs[0]) for pairs in found])
        return pd.DataFrame({"a": np.minimum(one, other), "b": np.maximum(one, other), "more": more}).drop_duplicates()

    together = own.unionByName(others).repartition("key", "a_block", "b_block").sortWithinPartitions("key", "a_block", "b_block", "side", "id")
    return together.mapInPandas(compare, "a long, b long, more boolean").groupBy("a", "b").agg(F.max("more").alias("more"))


def still_possible(pairs: DataFrame, facts: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose finer bitmaps allow the similarity, before any text is sent."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total = batch["size_a"] + batch["size_b"]
            apart = np.array([bits_apart(one, other) for one, other in zip(batch["fine_a"], batch["fine_b"])])
            yield batch.loc[apart <= total - 2 * fewest_common(total, similarity), ["a", "b"]]

    pairs = checkpointed(pairs)
    if pairs.count() <= LOOKED_UP:  # only the bitmaps of these sets are sent then
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        facts = facts.join(F.broadcast(wanted), "id", "left_semi")
    side = lambda name: facts.select(F.col("id").alias(name), F.col("size").alias(f"size_{name}"), F.col("fine").alias(f"fine_{name}"))
    return checkpointed(pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(compare, "a long, b long"))


def confirmed(pairs: DataFrame, facts: DataFrame, docs: DataFrame, words: Column, confirm: Confirm) -> DataFrame:
    """The pairs ``(a, b)`` whose texts are alike, as ``confirm`` judges the hashes of their words.

    The texts that are compared with one and the same text follow it in one
    partition, in blocks, so that it is sent once for many pairs.
    """
    blocks = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    with_block = pairs.join(blocks, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.col("blocks")).alias("block"), "blocks")
    wanted = with_block.select("a", "block", F.col("b").alias("id")).unionByName(
        blocks.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.col("a").alias("id"))
    )
    asked = checkpointed(wanted.join(facts.select("id", F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")), "id"))
    if asked.count() <= LOOKED_UP:
        asked = F.broadcast(asked)
    own = docs.select("doc_id", "text").where("doc_id is not null")
    found = own.join(asked, (F.col("doc_id") == F.col("_doc")) & (text_key() == F.col("_key")))
    rows = found.select("a", "block", "id", "text").repartition("a", "block").sortWithinPartitions("a", "block", F.col("id") != F.col("a"), "id")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centre, known = None, None
        for batch in batches:
            links = []
            for a, b, hashes in zip(batch["a"], batch["id"], batch["hashes"]):
                if a == b:
                    centre, known = a, hashes.view(np.uint64)
                elif centre == a and confirm(known, hashes.view(np.uint64)):
                    links.append((a, b))
            yield pd.DataFrame(links, columns=["a", "b"]).astype("int64")

    return rows.select("a", "id", words.alias("hashes")).mapInPandas(compare, "a long, b long").distinct()


def linked_sets(
    facts: DataFrame, docs: DataFrame, words: Column, confirm: Confirm, similarity: float,
    known: DataFrame | None = None, shared: float = 0.5, compared: DataFrame | None = None,
) -> DataFrame:
    """Links ``(a, b)`` after which any two alike sets with a common key are in one component.

    ``facts`` has ``(id, doc_id, text_key, size, bits, fine, keys)`` of different
    texts, ``docs`` the texts themselves. ``words`` makes the column ``text``
    an array of hashes, from which ``confirm`` tells whether two texts are
    alike; their sets then have at least the Jaccard ``similarity``. Links
    that are ``known`` already are taken over. Members that share the part
    ``shared`` of their keys with the first one of a group are compared first.
    ``compared`` has ``(id, size, keys)`` of the sets to link, if these are not all of ``facts``.
    """
    group, by_size = Window.partitionBy("key"), Window.partitionBy("key").orderBy("size")
    listed = (facts if compared is None else compared).select("id", "size", F.size("keys").alias("keys"), F.explode(F.array_distinct("keys")).alias("key"))
    # a member whose neighbours by size are too small or too large has no partner in the group
    beside = listed.withColumns({"smaller": F.lag("size").over(by_size), "larger": F.lead("size").over(by_size)}).where(
        (F.col("smaller") >= similarity * F.col("size") - 1e-6) | (F.col("size") >= similarity * F.col("larger") - 1e-6)
    )
    groups = checkpointed(beside.select("key", "id", "keys", F.min("id").over(group).alias("first"), F.count("*").over(group).alias("members")))
    # most members share many keys with the first of their groups
    pairs = groups.where("first != id").groupBy(F.col("first").alias("a"), F.col("id").alias("b")).agg(F.count("*").alias("n"), F.first("keys").alias("keys")).where(F.col("n") >= shared * F.col("keys")).select("a", "b")
    tried = still_possible(pairs, facts, similarity)
    links = confirmed(tried, facts, docs, words, confirm)
    links, partners = checkpointed(links if known is None else links.union(known)), 2
    while True:
        pairs = checkpointed(unlinked_pairs(groups.select("key", "id"), facts, connected_components(links), similarity, partners))
        new = still_possible(pairs.select("a", "b").join(tried, ["a", "b"], "left_anti"), facts, similarity)
        if not new.isEmpty():
            links, tried = checkpointed(links.union(confirmed(new, facts, docs, words, confirm))), tried.union(new)
        if pairs.where("more").isEmpty():
            return links
        groups = groups.where(F.col("members") > SMALL_GROUP)  # smaller ones are compared in full by now
        partners *= 16
