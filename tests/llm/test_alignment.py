"""Token alignment against a plain version that encodes whole texts."""

import hashlib
import os
from collections import Counter

import pyarrow as pa
import pytest
import regex
import sentencepiece
import tokenizers

from tidemark.llm.alignment import CUT, align_tokens, byte_level, pieces, portions, tokenizer_paths


def plain(texts):
    """The result of each text, from whole texts and a dictionary of all pair counts."""
    a_path, b_path = tokenizer_paths()
    a = tokenizers.Tokenizer.from_file(a_path)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=b_path)
    a_bytes, b_bytes = (t.tokens.to_pylist() for t in (byte_level(a_path), pieces(b_path)))
    found, counts = [], Counter()
    for text in texts:
        spelled = (" " + (text or "")).encode()
        a_ids, b_ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if b"".join(a_bytes[i] for i in a_ids) != spelled or b"".join(b_bytes[i] for i in b_ids) != spelled:
            found.append(([], [], [], []))
            continue
        ends = [{sum(len(names[i]) for i in ids[: n + 1]): n for n in range(len(ids))} for names, ids in ((a_bytes, a_ids), (b_bytes, b_ids))]
        common = sorted(set(ends[0]) & set(ends[1]))
        links = [(a_ids[ends[0][end]], b_ids[ends[1][end]]) for end in common]
        counts.update(links)
        cuts = [(0, 0)] + [(ends[0][end] + 1, ends[1][end] + 1) for end in common]
        groups = [(a_ids[i:k], b_ids[j:m]) for (i, j), (k, m) in zip(cuts, cuts[1:])]
        found.append((a_ids, b_ids, links, groups))
    best = Counter()
    for (_, b_id), n in counts.items():
        best[b_id] = max(best[b_id], n)
    rows = []
    for a_ids, b_ids, links, groups in found:
        text = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        rows.append((
            len(a_ids), len(b_ids), len(groups), len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links),
            hashlib.sha256(text.encode()).hexdigest() if text else "",
        ))
    return rows


TEXTS = [
    "It's  a test, isn't it?", "It's  a test, isn't it?", None, "", " ", "   ", "\n", " \n a\n\n  b \t c ", "tail  ", "a. b", "<|endoftext|> </s> <s> <unk> <0x41>",
    "ünïcode   漢字 かな 🙂 é ▁ x▁y ▁", "﻿ zero​width ﬁ ½ Å", "null\x00byte", "x" * 5000, "word " * 3000, "1234 56,78 $9.00 !!! ... ''s 'll", "　wide  spaces   here",
]


def test_texts_are_aligned_in_portions():
    lists = pa.array([["a"] * n for n in (3, 0, 4, 9, 0, 1, 2)], pa.list_(pa.string()))
    batch = pa.record_batch({"doc_id": pa.array(range(7)), "segments": lists})
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tidemark.llm.alignment.ALIGNED", 4)
        assert [p["doc_id"].to_pylist() for p in portions([batch, batch.slice(2, 3)])] == [[0, 1], [2], [3], [4, 5, 6], [2], [3], [4]]


def test_equals_the_plain_version(spark):
    table = spark.createDataFrame([(i, text, 1) for i, text in enumerate(TEXTS)], "doc_id long, text string, segments int")
    rows = {r["doc_id"]: tuple(r)[1:] for r in align_tokens(table).collect()}
    assert [rows[i] for i in range(len(TEXTS))] == plain(TEXTS)


def test_documents_of_the_tables(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).limit(60)
    texts = [(r["doc_id"], r["text"]) for r in docs.collect()]
    rows = {r["doc_id"]: tuple(r)[1:] for r in align_tokens(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [rows[i] for i, _ in texts] == plain([text for _, text in texts])


def test_repeated_and_missing_ids_and_no_rows(spark):
    rows = [(1, "one text"), (1, "one text"), (None, "another"), (None, None)]
    found = align_tokens(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_a"]) for r in found) == [(0, 0), (0, 1), (1, 2), (1, 2)]
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("load", [byte_level, pieces])
def test_no_token_crosses_a_cut(load):
    tokens = load(tokenizer_paths()[load is pieces]).tokens.to_pylist()
    assert not any(regex.search(CUT, token.decode(errors="replace")) for token in tokens)
