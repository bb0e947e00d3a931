"""The conversation trie against a plain one in memory; all turns are made up for the tests."""

import hashlib
import random

import pytest

from tidemark.llm.tries import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(turns, conversations=()):
    """Every node as a row, from the lists of all beginnings."""
    told = {c: [] for c in conversations}
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            told.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: tuple((role, text) for _, _, role, text in sorted(said)) for c, said in told.items()}
    members = {}
    for conv, said in told.items():
        for depth in range(len(said) + 1):
            members.setdefault(said[:depth], []).append(conv)
    nodes = {}
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = ",".join(map(str, sorted(c for c in convs if told[c] == path)))
        nodes[min(convs), len(path)] = (
            min(members[path[:-1]]) if path else None, len(convs), sum(len(p) == len(path) + 1 for p in below),
            sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return nodes


def found(trie):
    rows = trie.collect()
    nodes = {(r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"], r["ends_sha256"]) for r in rows}
    assert len(nodes) == len(rows)
    return nodes


def made_up(seed, conversations, letters, copies=0):
    """Short random conversations, some cut short, and ``copies`` of one of them."""
    rng, rows = random.Random(seed), []
    for conv in range(conversations):
        for turn in range(rng.randint(1, 7)):
            rows.append((conv, turn, rng.choice(["user", "assistant"]) if turn % 3 else "system", rng.choice(letters) * (turn + 1), "x"))
    return rows + [(5000 + i, turn, "user", f"same {turn}", "x") for i in range(copies) for turn in range(4)]


ODD = [
    (1, None, None, None, None), (1, 0, "user", "", None), (2, None, "", "", None), (3, 5, "user", "hi 🙂", None), (3, 5, "user", "hi 🙂", None),
    (None, 0, "user", "nobody's", None), (2**60 + 1, 5, "user", "hi 🙂", None), (2**60 + 1, 6, "user", "?", None), (2**60 + 3, 6, "user", "!", None), (2**60 + 3, 7, "user", "!", None), (4, 5, "user", "hi 🙂", None), (-7, 5, "user", "hi 🙂", None), (6, 1, "a", "bc", None), (7, 1, "ab", "c", None),
    *((8, turn, "user", "long " * 300, None) for turn in range(300)),
]


@pytest.mark.parametrize("container_turns", [1, 7, 40, 100_000])
@pytest.mark.parametrize("rows", [made_up(1, 60, "ab"), made_up(2, 40, "abcdef", copies=1500), ODD], ids=["branching", "copies", "odd"])
def test_equals_the_plain_trie(spark, rows, container_turns):
    assert found(conversation_trie(spark.createDataFrame(rows, TURNS), container_turns=container_turns)) == plain_trie(rows)


def test_conversations_without_turns_are_at_the_root(spark):
    rows = made_up(3, 5, "a")
    every = spark.createDataFrame([(i,) for i in [*range(8), None, 3]], "conv_id long")
    for size in (1, 1000):
        assert found(conversation_trie(spark.createDataFrame(rows, TURNS), every, size)) == plain_trie(rows, range(8))


def test_no_conversations_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
