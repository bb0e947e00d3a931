"""Repeated lines against a comparison of all pairs, on lines made up for the tests."""

import random

import pytest

from tidemark.llm import lines
from tidemark.llm.components import connected_components
from tidemark.llm.tables import text_key


def shingles(line):
    return {line[i : i + lines.SHINGLE] for i in range(max(len(line) - lines.SHINGLE + 1, 1))}


def alike(a, b):
    return 10 * len(a & b) >= 8 * len(a | b)


@pytest.fixture(scope="module")
def made_up():
    """One template with one to nine changed words, so that many pairs lie around the threshold; rulers; other scripts."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 8)))
    template, found = [word() for _ in range(120)], []
    for i in range(150):
        changed = list(template)
        for place in rng.sample(range(120), 1 + i % 9):
            changed[place] = word()
        found.append(" ".join(changed))
    found += ["-" * 30, "-" * 31, "-" * 300, "漢字かな交じり文の長い行がここにあります。🙂終わり", "漢字かな交じり文の長い行がここにあります。🙂終わり!"]
    return found + [" ".join(word() for _ in range(30)) for _ in range(100)] + ["short", "short!"]


def test_alike_lines_meet_and_others_do_not(spark, made_up):
    table = spark.createDataFrame([(line,) for line in made_up * 2], "line string").select(text_key("line").alias("line_id"), "line")
    names = {bytes(r["line_id"]): r["line"] for r in table.collect()}
    links = lines.similar_lines(table)
    sets = {line: shingles(line) for line in made_up}
    for a, b in links.collect():
        assert alike(sets[names[bytes(a)]], sets[names[bytes(b)]])
    component = {line: line for line in made_up}
    component |= {names[bytes(r["node"])]: names[bytes(r["component"])] for r in connected_components(links).collect()}
    pairs = [(a, b) for i, a in enumerate(made_up) for b in made_up[:i] if alike(sets[a], sets[b])]
    together = sum(component[a] == component[b] for a, b in pairs)
    assert len(pairs) > 500 and together >= 0.98 * len(pairs)
    assert component["-" * 30] == component["-" * 31] == component["-" * 300]


def test_one_line_of_a_component_stays(spark):
    line = "a line that stands in several documents of this small collection"
    rows = [(3, f"own words of three\n{line}"), (1, f"{line}\nshort\nshort"), (2, line + "!"), (2, "another text under the same id"), (None, line), (4, None), (5, "")]
    left = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(((r["doc_id"] or 0, r["text"] or "", r["lines_dropped"]) for r in left.collect())) == [
        (0, line, 0), (1, f"{line}\nshort\nshort", 0), (2, "", 1), (2, "another text under the same id", 0), (3, "own words of three", 1), (4, "", 0), (5, "", 0)
    ]


def test_lines_are_compared_with_the_first_and_the_previous_of_their_group(spark, monkeypatch):
    """What stays unlinked after that is compared pair by pair, which takes long in a large group."""
    text = "a made-up line of many words, long enough for one changed sign to leave nearly all of its shingles as they are, "
    table = spark.createDataFrame([(i, text * 3 + end) for i, end in enumerate(["one", "ones", "onest"])], "line_id long, line string")
    compared, confirmed = [], lines.confirmed

    def counted(pairs, *others):
        compared.append(pairs.count())
        return confirmed(pairs, *others)

    monkeypatch.setattr(lines, "confirmed", counted)
    assert lines.similar_lines(table).count() == 3
    assert compared[0] == 3
