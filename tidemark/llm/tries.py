"""A trie of conversations: every distinct beginning is a node, with what sharing it would save.

The trie is built by bursting. Containers hold the rest of each conversation
below a head of the trie. A container with too many turns bursts: the turns
that all its conversations go on with become nodes of the head, and the
conversations move on into a container for each turn that follows. The
containers that remain are sorted, and one sweep turns each into its nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import checkpointed, read

#: Bytes that stand for a turn in a path: 16 of a fingerprint, then the number of characters.
TURN = 20
#: Conversations with one path are listed in blocks of at most so many ids.
BLOCK = 1000
NO_ENDS = hashlib.sha256().hexdigest()
NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def turn_entry() -> Column:
    """A turn in 20 bytes; equal turns, and only those, have equal bytes."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")), F.lpad(F.hex(F.length(text)), 8, "0"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path)``: each conversation's turns in their order, as one binary value; a null role or text counts as empty."""
    told = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", turn_entry().alias("entry")))).alias("said"))
    paths = told.select("conv_id", F.unhex(F.array_join("said.entry", "")).alias("path"))
    if conversations is None:
        return paths
    every = conversations.where("conv_id is not null").select("conv_id").distinct()
    return every.join(paths, "conv_id", "left").select("conv_id", F.coalesce("path", F.unhex(F.lit(""))).alias("path"))


def distinct_paths(paths: DataFrame) -> DataFrame:
    """``(path, n, first, ends)``: how many conversations have a path, the smallest, and a checksum of all their ids.

    Ids are listed in blocks, which one pass in their order then adds to the
    checksum, so that a path of very many conversations is never held whole.
    """
    blocks = paths.groupBy("path", F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("first"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = None
        for batch in batches:
            done = []
            for following, n, first, ids in zip(batch["path"], batch["n"], batch["first"], batch["ids"]):
                if following != path:
                    if path is not None:
                        done.append((path, count, smallest, digest.hexdigest()))
                    path, count, smallest, digest = following, n, first, hashlib.sha256(ids.encode())
                else:
                    count += n
                    digest.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["path", "n", "first", "ends"])
        if path is not None:
            yield pd.DataFrame([(path, count, smallest, digest.hexdigest())], columns=["path", "n", "first", "ends"])

    return blocks.repartition("path").sortWithinPartitions("path", "block").mapInPandas(add_up, "path binary, n long, first long, ends string")


def shared_turns() -> Column:
    """How many turns the paths ``low`` and ``high`` begin with alike, and so all paths that sort between them."""
    turns = F.least(F.length("low"), F.length("high")) / TURN
    same = F.expr(f"transform(sequence(0, cast(least(length(low), length(high)) / {TURN} as int)), i -> substring(low, i * {TURN} + 1, {TURN}) = substring(high, i * {TURN} + 1, {TURN}))")
    differs = F.array_position(same, False)
    return F.when(differs > 0, F.least(differs - 1, turns)).otherwise(turns).cast("long")


def container_key(turns: Column) -> Column:
    return F.unhex(F.md5(F.substring(F.col("path"), F.lit(1), (turns * TURN).cast("int"))))


def burst(paths: DataFrame, container_turns: int) -> tuple[DataFrame, DataFrame | None]:
    """The containers' paths, and the heads of the trie above them, if any container was too large.

    A path's ``top`` is its container, whose highest node has ``depth`` turns
    and hangs below a node of the conversation ``parent``. ``heads`` are the
    heads above the container, from the root down.
    """
    start = paths.select(
        "*", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("string").alias("parent"),
        F.lit(None).cast("array<binary>").alias("heads"), container_key(F.lit(0)).alias("top"),
    )
    open_paths, whole, heads = checkpointed(start), [], []
    while True:
        sizes = open_paths.groupBy("top").agg(
            F.sum(F.length("path") / TURN - F.col("depth") + 1).alias("turns"), F.count("*").alias("paths"),
            F.min("path").alias("low"), F.max("path").alias("high"), F.sum("n").alias("n_convs"), F.min("first").alias("conv_id"),
        )
        large = checkpointed(sizes.where((F.col("turns") > container_turns) & (F.col("paths") > 1)).select("top", "low", "n_convs", "conv_id", shared_turns().alias("shared")))
        if large.isEmpty():
            whole.append(open_paths)
            break
        placed = checkpointed(open_paths.join(large, "top", "left"))
        whole.append(placed.where("shared is null").select(open_paths.columns))
        moved = placed.where("shared is not null")
        ended = moved.where(F.length("path") == F.col("shared") * TURN).select("top", "ends")
        above = moved.groupBy("top").agg(F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("heads").alias("heads"))
        heads.append(large.join(above, "top").join(ended, "top", "left"))
        open_paths = checkpointed(moved.where(F.length("path") > F.col("shared") * TURN).select(
            "path", "n", "first", "ends", (F.col("shared") + 1).alias("depth"), F.col("conv_id").cast("string").alias("parent"),
            F.concat(F.coalesce("heads", F.array().cast("array<binary>")), F.array("top")).alias("heads"), container_key(F.col("shared") + 1).alias("top"),
        ))
    together = lambda parts: parts[0] if len(parts) == 1 else together([parts[0].unionByName(parts[1]), *parts[2:]])
    return together(whole), together(heads) if heads else None


class OpenNode:
    """A node whose conversations are still being read."""

    __slots__ = ("first", "n", "children", "leaves", "saved", "chars", "ends", "below")

    def __init__(self, chars: int):
        self.first, self.n, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.chars, self.ends, self.below = chars, NO_ENDS, []

    def add(self, first: int, n: int) -> None:
        self.first, self.n = first if self.first is None else min(self.first, first), self.n + n


def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of containers whose paths come in order; the highest node of each keeps the heads above it."""
    columns = [c.split()[0] for c in NODE.split(", ")] + ["heads"]

    def table(rows: list[tuple]) -> pd.DataFrame:
        found = pd.DataFrame(rows, columns=columns, dtype=object)
        return found.assign(parent_conv_id=pd.array(found["parent_conv_id"], "Int64"))  # without a detour through floats

    stack, top, path, done = [], None, b"", []

    def close(until: int) -> None:
        while len(stack) > until:
            node = stack.pop()
            if not node.children:
                node.leaves = 1
            node.saved += (node.n - 1) * node.chars
            done.extend((c[0], c[1], node.first, *c[2:]) for c in node.below)
            facts = (node.n, node.children, node.leaves, node.saved, node.ends)
            if stack:
                over = stack[-1]
                over.add(node.first, node.n)
                over.children, over.leaves, over.saved = over.children + 1, over.leaves + node.leaves, over.saved + node.saved
                over.below.append((node.first, depth + len(stack), *facts, None))
            else:
                done.append((node.first, depth, parent, *facts, heads))

    for batch in batches:
        for row in batch.itertuples(index=False):
            if row.top != top:
                close(0)
                top, depth, parent, heads = row.top, row.depth, row.parent and int(row.parent), row.heads
                shared = depth - 1
            else:
                shared, most = depth, min(len(path), len(row.path)) // TURN
                while shared < most and path[shared * TURN : (shared + 1) * TURN] == row.path[shared * TURN : (shared + 1) * TURN]:
                    shared += 1
                close(shared - depth + 1)
            path = row.path
            for end in range(shared + 1, len(path) // TURN + 1):
                stack.append(OpenNode(int.from_bytes(path[end * TURN - 4 : end * TURN], "big") if end else 0))
            stack[-1].add(row.first, row.n)
            stack[-1].ends = row.ends
        yield table(done)
        done = []
    close(0)
    yield table(done)


def head_nodes(heads: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes of all heads, with the sums of the containers and heads below them.

    A head is a chain of nodes that the same conversations go through, of
    which only the last has more than one way on.
    """
    def with_savings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ends = zip(batch["low"], batch["depth"], batch["shared"], batch["n_convs"])
            chars = [[int.from_bytes(low[i * TURN - 4 : i * TURN], "big") if i else 0 for i in range(a, b + 1)] for low, a, b, _ in ends]
            own = [np.cumsum(np.array(c[::-1], np.int64))[::-1] * (n - 1) for c, n in zip(chars, batch["n_convs"])]
            yield batch.drop(columns="low").assign(own=own)

    kept = "top binary, conv_id long, n_convs long, shared long, depth long, parent string, heads array<binary>, ends string"
    columns = [c.split()[0] for c in kept.split(", ")]
    known = checkpointed(heads.select("low", *columns).mapInPandas(with_savings, f"{kept}, own array<long>").select(*columns, "own"))
    below = tops.select("heads", F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saved")).unionByName(
        known.where("heads is not null").select("heads", F.lit(0).cast("long").alias("leaves"), F.get("own", F.lit(0)).alias("saved"))
    )
    sums = below.select("leaves", "saved", F.size("heads").alias("level"), F.posexplode("heads").alias("at", "top")).groupBy("top").agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved"), F.count_if(F.col("at") == F.col("level") - 1).alias("ways")
    )
    nodes = known.join(sums, "top").select("*", F.posexplode("own").alias("step", "saved_here"))
    last = F.col("depth") + F.col("step") == F.col("shared")
    return nodes.select(
        "conv_id", (F.col("depth") + F.col("step")).alias("depth"), F.when(F.col("step") == 0, F.col("parent").cast("long")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", F.when(last, F.col("ways")).otherwise(1).alias("n_children"), "n_leaves", (F.col("saved") + F.col("saved_here")).alias("saved_tokens"),
        F.when(last, F.coalesce("ends", F.lit(NO_ENDS))).otherwise(NO_ENDS).alias("ends_sha256"),
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = 100_000) -> DataFrame:
    """The nodes of the trie of all conversations, a row for each distinct beginning.

    ``turns`` has ``(conv_id, turn, role, text)`` and any other columns.
    ``conversations``, if given, lists all ``conv_id``, so that those without
    a turn are counted at the root. A node is named by its smallest
    conversation and its depth in turns. ``n_convs`` go through it,
    ``n_children`` turns follow it, ``n_leaves`` beginnings below it are not
    continued. ``saved_tokens`` are the characters of its and all lower nodes'
    last turns that needn't be read again for each further conversation.
    ``ends_sha256`` is a checksum of the ids that end there, ascending and
    separated by commas.

    Turns are ordered by ``turn``, null first; those with an equal number stand
    in the order of their fingerprints, and repeated rows are repeated turns.
    Null roles and texts count as empty. Rows without ``conv_id`` take no part.
    An empty table has no nodes. A container is at most ``container_turns``
    long, unless a single path is longer.
    """
    paths, heads = burst(distinct_paths(conversation_paths(turns, conversations)), container_turns)
    nodes = paths.repartition("top").sortWithinPartitions("top", "path").mapInPandas(sweep, f"{NODE}, heads array<binary>")
    if heads is None:
        return nodes.drop("heads")
    nodes = checkpointed(nodes)
    return nodes.drop("heads").unionByName(head_nodes(heads, nodes.where("heads is not null")))


def shared_beginnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of the conversations of a folder of tables."""
    return conversation_trie(read(spark, tables_dir, "conversations"))
