"""Which tokens of two tokenizers stand for the same text, and how often in a whole collection.

Both tokenizers cut a text where a space follows a word, so the segments
between such places can be encoded on their own, and only once however often
they occur. Their tokens are kept in Arrow tables: positions are cumulative
sums within a segment, and a join on segment and end finds the tokens that end
together. Counts are added up for each task and merged by Spark.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import SPLIT
from tidemark.llm.tables import read

#: A text may be cut before a space that follows a letter, a digit or a mark.
CUT = r"(?<=[\p{L}\p{N}\p{P}])(?= )"
#: Segments that a tokenizer is given at once, and those of all texts that are aligned together.
ENCODED, ALIGNED = 5_000, 1_500_000
#: Segments whose ids a worker keeps from task to task, give or take those of one portion.
REMEMBERED = 300_000
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Tokenizer:
    """Encodes segments to lists of ids; ``tokens`` holds the bytes of every id."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: Iterable[bytes]):
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = pc.binary_length(self.tokens)
        self._encode, self._known = encode, {}

    def encode(self, segments: list[str]) -> pa.ListArray:
        """Ids of segments that begin with a space, each as it is encoded after a word."""
        if len(self._known) > REMEMBERED:
            self._known.clear()
        known, new = self._known, [segment for segment in segments if segment not in self._known]
        for start in range(0, len(new), ENCODED):  # the libraries' results take much more memory than the ids
            some = new[start : start + ENCODED]
            for segment, ids in zip(some, self._encode(["x" + segment for segment in some])):
                known[segment] = pack(f"{len(ids)}i", *ids)[4:]
        found = list(map(known.__getitem__, segments))
        offsets = np.zeros(len(found) + 1, np.int32)
        np.cumsum([len(ids) // 4 for ids in found], out=offsets[1:])
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(found), np.int32))


@cache
def byte_level(path: str) -> Tokenizer:
    """A byte-level BPE file of the ``tokenizers`` library, whose tokens spell bytes as printable characters.

    Its ids must follow the order of its merges. Special tokens are never
    used: a text that holds the mark of one means the mark itself.
    """
    import tiktoken

    with open(path, "rb") as f:
        model = json.load(f)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {token["id"]: token["content"].encode() for token in model["added_tokens"]}
    ids = {bytes(spelled[c] for c in token): i for token, i in model["model"]["vocab"].items() if i not in special}
    encoding = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})
    tokens = {i: token for token, i in ids.items()} | special
    return Tokenizer(lambda texts: [encoding.encode_ordinary(text) for text in texts], [tokens[i] for i in range(len(tokens))])


@cache
def pieces(path: str) -> Tokenizer:
    """A sentencepiece model, which puts a space before each text by itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)

    def token(i: int) -> bytes:
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

    return Tokenizer(lambda texts: model.encode(texts, num_threads=1), map(token, range(model.get_piece_size())))


def tokenizer_paths(folder: str | None = None) -> tuple[str, str]:
    folder = folder or os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def placed(tokenizer: Tokenizer, ids: pa.ListArray, name: str) -> pa.Table:
    """A row for each token with its segment and where in it the token ends, in bytes."""
    flat, segment = ids.flatten(), pc.list_parent_indices(ids)
    ends = np.cumsum(tokenizer.lengths.take(flat), dtype=np.int64)
    before = np.r_[0, ends][np.asarray(ids.offsets)[:-1]]
    return pa.table({"segment": segment.cast(pa.int64()), "end": ends - before[np.asarray(segment)], name: flat})


def spelled_alike(tokenizer: Tokenizer, ids: pa.ListArray, segments: pa.Array) -> pa.Array:
    """Whether the tokens' bytes make up the segment."""
    parts = pa.LargeListArray.from_arrays(ids.offsets.cast(pa.int64()), tokenizer.tokens.take(ids.flatten()))
    return pc.equal(pc.binary_join(parts, pa.scalar(b"", pa.large_binary())), segments.cast(pa.large_binary()))


def in_groups(tokens: pa.Table, name: str, links: np.ndarray) -> pa.Array:
    """For each group of tokens its ids, separated by commas; ``links`` are the sorted keys of the groups' ends."""
    group = np.searchsorted(links, sort_key(tokens))
    offsets = np.searchsorted(group, np.arange(len(links) + 1)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens[name].combine_chunks().cast(pa.string())), ",")


def sort_key(tokens: pa.Table) -> np.ndarray:
    """One number for segment and end, in their order."""
    return np.asarray(tokens["segment"]) << 32 | np.asarray(tokens["end"])


class Alignment:
    """The aligned tokens of different segments; a segment is given by its place in ``segments``."""

    def __init__(self, a: Tokenizer, b: Tokenizer, segments: pa.Array):
        texts = segments.to_pylist()
        a_ids, b_ids = a.encode(texts), b.encode(texts)
        self.whole = np.asarray(pc.and_(spelled_alike(a, a_ids, segments), spelled_alike(b, b_ids, segments)))
        self.n_a, self.n_b = (np.diff(np.asarray(ids.offsets)) for ids in (a_ids, b_ids))
        self._a, self._b = placed(a, a_ids, "a"), placed(b, b_ids, "b")
        self.links = self._a.join(self._b, ["segment", "end"], join_type="inner", use_threads=False).sort_by([("segment", "ascending"), ("end", "ascending")])
        self.n_links = np.bincount(np.asarray(self.links["segment"]), minlength=len(segments))

    def spelled_out(self) -> pa.Array:
        """Each segment's groups as text, such as ``5,6|7;8|9,10``."""
        ends = sort_key(self.links)
        groups = pc.binary_join_element_wise(in_groups(self._a, "a", ends), in_groups(self._b, "b", ends), "|")
        offsets = np.r_[0, np.cumsum(self.n_links)].astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, groups), ";")


class Batch:
    """Texts as lists of segments, and the alignment of those that differ."""

    def __init__(self, a: Tokenizer, b: Tokenizer, batch: pa.RecordBatch):
        lists = batch["segments"]
        coded = lists.flatten().dictionary_encode()
        self.segment, self.doc = np.asarray(coded.indices), np.asarray(pc.list_parent_indices(lists))
        self.aligned, self.docs = Alignment(a, b, coded.dictionary), len(batch)
        broken = np.unique(self.doc[~self.aligned.whole[self.segment]])
        if len(broken):  # a text that isn't spelled out by its tokens has none
            stays = ~np.isin(self.doc, broken)
            self.segment, self.doc = self.segment[stays], self.doc[stays]

    def total(self, per_segment: np.ndarray) -> np.ndarray:
        """Sums for each document of what its segments have."""
        sums = np.r_[0, np.cumsum(per_segment[self.segment], dtype=np.int64)]
        ends = np.searchsorted(self.doc, np.arange(self.docs + 1))
        return sums[ends[1:]] - sums[ends[:-1]]

    def pair_counts(self) -> pa.Table:
        """How often each pair of ids is linked in these texts."""
        uses = np.bincount(self.segment, minlength=len(self.aligned.n_a))
        links = self.aligned.links.append_column("n", pa.array(uses[np.asarray(self.aligned.links["segment"])], pa.int64()))
        return links.group_by(["a", "b"], use_threads=False).aggregate([("n", "sum")]).select(["a", "b", "n_sum"]).rename_columns(["a", "b", "n"])

    def checksums(self) -> list[str]:
        groups = self.aligned.spelled_out().take(pa.array(self.segment))
        ends = np.searchsorted(self.doc, np.arange(self.docs + 1)).astype(np.int64)
        texts = pc.binary_join(pa.LargeListArray.from_arrays(ends, groups.cast(pa.large_string())), pa.scalar(";", pa.large_string()))
        return [hashlib.sha256(text.as_buffer()).hexdigest() if text.as_buffer().size else "" for text in texts]


def portions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a bounded number of segments; a longer text has one of its own."""
    for batch in batches:
        ends, start = np.asarray(batch["segments"].offsets)[1:], 0
        while start < len(batch):
            begin = ends[start - 1] if start else batch["segments"].offsets[0].as_py()
            end = max(start + 1, int(np.searchsorted(ends, begin + ALIGNED, side="right")))
            yield batch.slice(start, end - start)
            start = end


def segmented(docs: DataFrame) -> DataFrame:
    """``(doc_id, segments)``: a space and the text, cut before spaces; a null or empty text has no segments."""
    some = F.col("text").isNotNull() & (F.col("text") != "")
    return docs.select("doc_id", F.when(some, F.split(F.concat(F.lit(" "), "text"), CUT)).otherwise(F.array().cast("array<string>")).alias("segments"))


def align_tokens(docs: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each text.

    ``a_path`` is a byte-level file of the ``tokenizers`` library and
    ``b_path`` a sentencepiece model, by default those in the folder
    ``TOKENIZER_DIR``; executors read them by the same paths. Neither may have
    tokens with a space after a letter, a digit or a mark.

    A link is a pair of tokens, one of each, that end at the same byte. Links
    cut a text into groups. ``n_best`` counts the links whose pair is the most
    frequent one, in all texts, of its second id, ties included. ``count_sum``
    adds up how often the pairs are linked in all texts. ``groups_sha256`` is
    the checksum of the groups written as ``5,6|7;8|9,10``.

    Null and empty texts, and those that either tokenizer doesn't spell out
    byte by byte, have no tokens: their counts are 0 and the checksum is
    empty. Rows are never merged: one that repeats or lacks a ``doc_id`` has
    a result of its own. An empty table has an empty result.
    """
    defaults = tokenizer_paths() if a_path is None or b_path is None else (None, None)
    a_path, b_path = a_path or defaults[0], b_path or defaults[1]
    texts = segmented(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level(a_path), pieces(b_path)
        found = pa.table({"a": pa.array([], pa.int32()), "b": pa.array([], pa.int32()), "n": pa.array([], pa.int64())})
        for batch in portions(batches):
            more = pa.concat_tables([found, Batch(a, b, batch).pair_counts()])
            found = more.group_by(["a", "b"], use_threads=False).aggregate([("n", "sum")]).select(["a", "b", "n_sum"]).rename_columns(["a", "b", "n"])
        yield from found.to_batches()

    # of two tokens that end together one ends like the other, so the vocabularies bound the number of pairs
    counts = texts.mapInArrow(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).where("n > 0").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast({name: np.asarray(counts[name]) for name in ("a", "b", "n")})

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, known = byte_level(a_path), pieces(b_path), shared.value
        key = known["a"].astype(np.int64) << 32 | known["b"]
        order = np.argsort(key)
        key, n = key[order], known["n"][order]
        highest = np.zeros(len(b.tokens), np.int64)
        np.maximum.at(highest, known["b"], known["n"])
        for batch in portions(batches):
            texts = Batch(a, b, batch)
            aligned, links = texts.aligned, texts.aligned.links
            b_id = np.asarray(links["b"])
            at = np.searchsorted(key, np.asarray(links["a"]).astype(np.int64) << 32 | b_id)
            times = np.r_[n, 0][at]  # pairs that stand only in texts without tokens aren't known
            start = np.r_[0, np.cumsum(aligned.n_links)]
            within = lambda values: np.diff(np.r_[0, np.cumsum(values, dtype=np.int64)][start])
            n_links = texts.total(aligned.n_links)
            columns = [
                batch["doc_id"], texts.total(aligned.n_a), texts.total(aligned.n_b), n_links, n_links,
                texts.total(within(times == highest[b_id])), texts.total(within(times)), texts.checksums(),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) if not isinstance(c, pa.Array) else c for c in columns], names=[c.split()[0] for c in RESULT.split(", ")])

    return texts.mapInArrow(describe, RESULT)


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer line up in every document."""
    return align_tokens(read(spark, tables_dir, "documents"))
