"""Text jobs on small tables made up for the tests, odd rows included."""

import math
import random

import numpy as np
import pandas as pd
import pytest
import regex
import tiktoken
from pyspark.sql import Window
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import bpe, exact_search, hosts, language, licences, lines, mixing, near_copies, near_search, quality
from tidemark.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, score double"


def words(rng, n):
    return " ".join("".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Twenty texts, each with an exact copy, a near copy, and odd rows; ``score`` is a column of the caller."""
    rng, rows = random.Random(5), []
    for i in range(20):
        text = "\n".join(words(rng, 40) for _ in range(4))
        changed = text.split(" ")
        changed[70] = "changed"
        rows += [(i, text, "en", "a"), (100 + i, text, "en", "b"), (200 + i, " ".join(changed), "en", None)]
    rows += [(300, None, None, "b"), (301, "", "en", "b"), (302, "12 !", "en", "b"), (None, "no id", "en", "b"), (303, "x" * 50_000, "en", "b")]
    return spark.createDataFrame([(*row, 0.5) for row in rows], DOCS)


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(50, 51), (51, 50), (60, 60), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a int, b int")).collect()
    assert {r["node"]: r["component"] for r in found} == {**{i: 1 for i in range(2, 31)}, 51: 50}


def test_near_copies_share_a_class(docs):
    classes = {r["doc_id"]: r["class_id"] for r in near_copies.near_copy_classes(docs).collect()}
    for i in range(20):
        assert classes[i] == classes[100 + i] == classes[200 + i] == i
    assert classes[302] == 302 and classes[303] == 303 and classes[None] is None and classes[301] == classes[300] == 300
    kept = near_copies.without_near_copies(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {None, *range(20), 300, 302, 303}


def test_repeated_lines_stay_once(docs):
    left = {r["doc_id"]: r for r in lines.drop_repeated_lines(docs).collect()}
    original = {r["doc_id"]: r["text"] for r in docs.collect()}
    for i in range(20):
        assert left[i]["text"] == original[i] and left[100 + i]["text"] == left[200 + i]["text"] == ""
    assert all(left[i]["text"] == original[i] for i in (300, 301, 302, 303, None))


def test_mixing_reads_everything_and_meets_the_weights(docs):
    schedule = mixing.mix_sources(docs, evenness=1.0, max_repeats=3.0, block_tokens=500).toPandas()
    assert len(schedule[schedule["pass"] == 0]) == docs.count()
    read = schedule.groupby("source", dropna=False)["tokens"].sum() / schedule["tokens"].sum()
    aimed = schedule.groupby("source", dropna=False)["weight"].first()
    assert ((read - aimed).abs() < 0.05).all() and math.isclose(aimed.sum(), 1.0)


def test_tokens_equal_those_of_tiktoken(spark, docs):
    vocabulary = bpe.Vocabulary(bpe._rank_file(None))
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})
    texts = ["It's  1234\n\n ünïcode 漢字 🙂<|endoftext|>  ", None, "", "a" * 3000] + [r["text"] for r in docs.limit(5).collect()]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe.tokenized(table).collect():
        text, ids = texts[row["doc_id"]] or "", row["token_ids"]
        assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == known.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text
    rng = random.Random(3)
    for _ in range(200):
        piece = bytes(rng.choice(b"aeinsthrol ") for _ in range(rng.randint(1, 200)))
        start = rng.randint(0, len(piece))
        end = rng.randint(start, len(piece))
        edited = bpe.PrefixEncoding(vocabulary, piece)
        edited.replace(start, end, b"then")
        assert edited.ids() == bpe.PrefixEncoding(vocabulary, piece[:start] + b"then" + piece[end:]).ids()


def test_tokens_leave_a_worker_in_portions():
    # A batch can hold many long texts; their tokens and decoded bytes must not all be held at once.
    vocabulary = bpe.Vocabulary(bpe._rank_file(None))
    texts = pd.Series([f"made up text {i}" for i in range(2 * bpe.PORTION + 1)])
    portions = list(bpe.encoded_and_decoded(texts, bpe.packer(vocabulary), vocabulary.tokens))
    assert [len(p) for p in portions] == [bpe.PORTION, bpe.PORTION, 1]
    assert [d.decode() for p in portions for d in p["decoded"]] == list(texts)


def test_texts_are_encoded_without_large_batches(docs):
    # An Arrow batch of 10,000 long texts takes more memory than the encoder itself.
    plan = bpe.tokenized(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BatchEvalPython") == 1 and "Arrow" not in plan


def test_pieces_of_varied_texts_are_encoded_once(monkeypatch):
    # made-up words, more of them than common ones of any language
    vocabulary, encoded = bpe.Vocabulary(bpe._rank_file(None)), []

    class Counted(bpe.PrefixEncoding):
        def __init__(self, vocabulary, piece):
            encoded.append(piece)
            super().__init__(vocabulary, piece[:1])

    monkeypatch.setattr(bpe, "PrefixEncoding", Counted)
    packed, text = bpe.packer(vocabulary), "".join(f" {chr(0x4E00 + i // 500)}{chr(0x4E00 + i % 500)}" for i in range(200_000))
    assert packed(text) == packed(text)
    assert len(encoded) == len(set(encoded)) > 190_000


def test_ascii_texts_are_split_like_others():
    rng, split = random.Random(4), bpe.splitter()
    signs = [chr(i) for i in range(128)] + list("  \n'strevmld") * 6
    for _ in range(20_000):
        text = "".join(rng.choices(signs, k=8))
        assert split(text) == regex.findall(bpe.SPLIT, text)


def test_languages_are_told_apart(spark):
    rng = random.Random(9)
    make = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(30))
    rows = [(i, make("abcdefg") if i % 2 else make("opqrstu"), "xx" if i % 2 else "yy") for i in range(60)] + [(90, None, "xx"), (91, "1 2!", None)]
    found = {r["doc_id"]: r for r in language.learn_and_identify(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[i]["lang_pred"] == ("xx" if i % 2 else "yy") for i in range(60))
    assert found[90]["lang_pred"] == found[91]["lang_pred"] == "und"


def test_quality_follows_preferences(spark):
    rng = random.Random(2)
    rows = [(i, words(rng, 50) + "." if i % 4 else words(rng, 50).upper().replace(" ", "!! "), int(i % 4 > 0)) for i in range(80)]
    table = spark.createDataFrame(rows + [(99, None, None)], "doc_id long, text string, label int")
    found = {r["doc_id"]: r["score"] for r in quality.score(table, quality.learn(table, table)).collect()}
    assert all((found[i] >= quality.THRESHOLD) == (i % 4 > 0) for i in range(80)) and found[99] == 0


def test_searches_against_brute_force(spark):
    rng = random.Random(4)
    rows = [(i, [float(rng.randint(-9, 9)) for _ in range(8)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(30)]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>")
    asked = table.where("vec_id % 50 = 7 or vec_id = 310")
    product = lambda a, b: -sum(x * y for x, y in zip(a, b))
    distance = lambda a, b: math.dist(a, b)
    for search, far in ((exact_search.highest_products(table, asked, 5), product), (near_search.nearest_vectors(table, asked, 5), distance)):
        got = {}
        for r in search.orderBy("query_id", "rank").collect():
            got.setdefault(r["query_id"], []).append(r["vec_id"])
        for q in [r["vec_id"] for r in asked.collect()]:
            assert got[q] == [i for _, i in sorted((far(rows[q][1], v), i) for i, v in rows if i != q)[:5]]


def test_vectors_are_not_gathered_in_the_driver(spark):
    table = spark.range(300).select(F.col("id").alias("vec_id"), F.array(*(F.pmod(F.hash("id", F.lit(i)), F.lit(50)).cast("double") for i in range(8))).alias("v"))
    found = exact_search.highest_products(table, table.where("vec_id % 50 = 0"), block=64)
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
    assert [("SortMergeJoin" in line) for line in joins if "[row_block" in line] == [True]
    assert not any("vec_id" in line.split("Inner")[0] for line in joins)


def test_repeated_rows_count_once_in_a_search(spark):
    rows = [(i, [float(20 - i), 1.0]) for i in range(12)]
    table = spark.createDataFrame(rows + rows[:6] * 2, "vec_id long, v array<double>")
    found = exact_search.highest_products(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(i, i) for i in range(1, 6)]


def test_quality_is_learned_from_every_label(spark):
    # Made-up texts: of 30,000 documents only the last ones in the order of their hash tell good from poor.
    rows = spark.range(30_000).withColumn("late", F.percent_rank().over(Window.orderBy(F.xxhash64("id"), "id")) > 0.7)
    table = rows.select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("label"), F.when(F.col("late") & (F.col("id") % 2 == 0), "AA 12 %% 77").otherwise("some words here.").alias("text"))
    assert any(quality.learn(table, table)["weights"])


def test_hosts_and_rules(spark):
    rows = [(i, f"http://a.bad.net/{i}", True) for i in range(40)] + [(50 + i, f"http://b{i % 9}.good.net/x", False) for i in range(200)]
    rows += [(900, "https://X.example.ORG/es/1?q", False), (901, None, None), (902, "http://u.com", False), (903, "http://u.com/de/#a", False)]
    found = {r["page_id"]: r for r in hosts.filter_urls(spark.createDataFrame(rows, "page_id long, url string, poor boolean")).collect()}
    assert found[3]["verdict"] == "block" and found[60]["verdict"] == "allow" and found[901]["host"] == ""
    assert (found[900]["host"], found[900]["path"], found[900]["rule"], found[900]["verdict"]) == ("x.example.org", "/es/1", "example.org/es/", "block")
    assert found[902]["rule"] is None and found[903]["verdict"] == "block"


def test_licences_are_inherited_from_the_nearest_folder(spark):
    rows = [("p/LICENSE", "Released under the MIT License."), ("p/a/b/x.txt", "text"), ("p/a/COPYING", "Licensed under the Apache License, Version 2.0."),
            ("p/y.txt", None), ("q/z.txt", "words"), ("p/own.txt", "words\nLicensed under CC BY-NC 4.0.\nwords"), (None, "")]
    found = {r["path"]: r["licence"] for r in licences.file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"p/LICENSE": "MIT", "p/a/b/x.txt": "Apache-2.0", "p/a/COPYING": "Apache-2.0", "p/y.txt": "MIT", "q/z.txt": None, "p/own.txt": "CC-BY-NC-4.0", None: None}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for job in (near_copies.without_near_copies, lines.drop_repeated_lines, mixing.repeat_by_source, language.learn_and_identify, bpe.tokenized):
        assert job(none).collect() == []


def test_words_summed_together_equal_the_forward_algorithm():
    chances = {piece: (0.5 / (i + 1), 0.1 * (i + 1)) for i, piece in enumerate([b" ", b"a", b"b", b" a", b"ab", b" ab", "é".encode()])}
    words = ["a", "ab", "abba", "é", "aé", "xa", "b" * 12]
    found = np.exp(language.WordChances(chances, 2).logs(words))
    expected = [language.forward(language.spelled(word), chances, 2)[-1] for word in words]
    assert np.allclose(found, np.maximum(expected, 1e-300))


def test_documents_that_share_an_id_lose_their_own_lines_only(spark):
    line = "a line that several documents have in common"
    rows = [(1, line), (2, f"something that only this document says\n{line}\nshort"), (2, f"{line}\nanother thing that nobody else says\nshort\nshort")]
    left = {r["text"] for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left == {line, "something that only this document says\nshort", "another thing that nobody else says\nshort\nshort"}


def test_own_short_lines_outlive_a_shared_footer(spark):
    footer = "a footer line that two documents have in common"
    rows = [(1, f"first\n{footer}"), (2, f"a rose\n\nis a rose\n{footer}"), (3, f"\n{footer}\n ")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(table).collect()}
    assert left == {1: rows[0][1], 2: "a rose\n\nis a rose", 3: "\n "}
    assert {r["doc_id"] for r in corpus_pipeline.drop_lines(spark, table, "").collect()} == {1, 2}


def test_alike_lines_of_one_template_are_all_linked(spark):
    """Made-up notices share most of their words; each has one partner that differs in a character."""
    rng = random.Random(8)
    template = words(rng, 26)
    rows = []
    for i in range(150):
        own = words(rng, 10)
        rows += [(2 * i + n, f"{template} {own[:25]}{n}{own[25:]}") for n in (0, 1)]
    table = spark.createDataFrame(rows, "line_id long, line string")
    found = {(min(r), max(r)) for r in lines.similar_lines(table, 0.8).collect()}
    assert found == {(2 * i, 2 * i + 1) for i in range(150)}


def test_near_copies_of_one_template_share_a_class(spark):
    """Made-up forms share most of their words; each has one near copy."""
    rng = random.Random(6)
    template = words(rng, 160)
    rows = []
    for i in range(100):
        own = words(rng, 40).split(" ")
        rows += [(2 * i, f"{template} {' '.join(own)}"), (2 * i + 1, f"{template} {' '.join([*own[:10], 'changed', *own[11:30], 'twice', *own[31:]])}")]
    found = near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string"), entries=4).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i - i % 2 for i in range(200)}


def test_short_lines_are_compared_by_every_character(spark):
    rows = [(1, "Please contact our office for details."), (2, "Please contact our office for details!"), (3, "".join(map(chr, range(65, 110)))), (4, "".join(map(chr, range(69, 114))))]
    table = spark.createDataFrame(rows, "line_id long, line string")
    assert {(min(r), max(r)) for r in lines.similar_lines(table, 0.8).collect()} == {(1, 2), (3, 4)}


def test_short_lines_of_other_documents_go(spark):
    rows = [(1, "Home\n\n今日は天気がいいです。\nHome"), (2, "Home\n\nHomes\n今日は天気がいいです。")]
    left = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left == {1: rows[0][1], 2: "\nHomes"}


def test_lines_of_few_different_shingles_are_compared(spark):
    table = spark.createDataFrame([(1, "-" * 30), (2, "-" * 31), (3, "=" * 30), (4, "-=" * 15), (5, "-=" * 18)], "line_id long, line string")
    assert {(min(r), max(r)) for r in lines.similar_lines(table, 0.8).collect()} == {(1, 2), (4, 5)}


def test_alike_lines_against_brute_force(spark):
    """Made-up lines with a growing number of changed words; alike ones with a common band key must be in one component."""
    rng, rows = random.Random(12), []
    for _ in range(40):
        own = words(rng, 30).split(" ")
        for changes in range(6):
            rows.append(" ".join("😀changed" if n % 30 < changes else word for n, word in enumerate(own)))
    sets = [{line[i : i + 10] for i in range(len(line) - 9)} for line in rows]
    alike = [(a, b) for a in range(len(rows)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    table = spark.createDataFrame(list(enumerate(rows)), "line_id long, line string")
    links = lines.similar_lines(table.union(table), 0.8)
    assert {(max(r), min(r)) for r in links.collect()} <= set(alike)
    component = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert sum(component.get(a, a) == component.get(b, b) for a, b in alike) >= 0.98 * len(alike)


def test_columns_of_the_caller_may_have_any_name(spark):
    line = "a line that several documents have in common"
    names = ["doc_id", "text", "own", "left", "dropped", "places", "row", "id", "hash", "row_key", "line_id"]
    table = spark.createDataFrame([(i, line, *range(9)) for i in (1, 2)], names)
    left = sorted(lines.drop_repeated_lines(table).drop("lines_dropped").collect())
    assert [tuple(r) for r in left] == [(1, line, *range(9)), (2, "", *range(9))]
