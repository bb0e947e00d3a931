"""Byte-level BPE that keeps the last token of every prefix.

Each prefix of a byte string has one valid BPE encoding, and so one last token.
The last token of a longer prefix follows from those of shorter ones. A text
can therefore be appended to, or edited in the middle, without encoding the
whole of it again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read

#: How texts are split before encoding with the public rank files; no token crosses a split.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same split for texts of ASCII characters only.
ASCII_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^ \t-\rA-Za-z0-9]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+"""
NEVER = 1 << 62
#: Token pairs remembered by a worker; its memory stays bounded on any text.
REMEMBERED = 150_000
#: Pieces whose ids a worker remembers, about 200 bytes each. Forgetting them too soon costs most of the time.
PIECES = 500_000
#: Prefixes of up to so many bytes are looked up among those of earlier pieces.
SHARED_PREFIX = 24
#: Texts of a batch whose tokens are held at once; memory then doesn't depend on how many come in one batch.
PORTION = 500


class TokenLengths(dict):
    """For the last three bytes of a text, or fewer if it has no more: how long a token at its end can be, longest first."""

    def __init__(self, tokens: Iterable[bytes]):
        self.by_tail: dict[bytes, set[int]] = {}
        for token in tokens:
            self.by_tail.setdefault(token[-3:], set()).add(len(token))

    def __missing__(self, tail: bytes) -> list[int]:
        if len(self) >= REMEMBERED:
            self.clear()
        shorter = {len(tail) - i for i in range(1, len(tail)) if tail[i:] in self.by_tail}
        self[tail] = found = sorted(self.by_tail.get(tail, set()) | shorter, reverse=True)
        return found


def ranks_of(rank_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


class Vocabulary:
    """Tokens with their merge ranks, which are also their ids."""

    def __init__(self, rank_file: bytes):
        self.ranks = ranks_of(rank_file)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self._halves: dict[bytes, tuple[bytes, bytes]] = {}
        self._edges: dict[tuple[int, bool], list[tuple[bytes, int]]] = {}
        self.known_fits: dict[tuple[int, int], bool] = {}
        self.lengths = TokenLengths(self.ranks)
        self.prefixes: dict[bytes, int] = {}

    def halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge makes a token of two bytes or more."""
        if token not in self._halves:
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                _, at = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._halves[token] = parts[0], parts[1]
        return self._halves[token]

    def edge(self, token: int, right: bool) -> list[tuple[bytes, int]]:
        """The tokens that stood at one edge while a token was merged, each with the rank of the merge that ended it."""
        seen = self._edges.get((token, right))
        if seen is None:
            part, ended_by = self.tokens[token], NEVER
            seen = self._edges[token, right] = [(part, ended_by)]
            while len(part) > 1:
                ended_by, part = self.ranks[part], self.halves(part)[right]
                seen.append((part, ended_by))
        return seen

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are side by side.

        They don't if a merge across their border would have come before the
        merges that took its two parts away. Of equal merges the left one
        comes first.
        """
        known = self.known_fits.get((left, right))
        if known is None:
            if len(self.known_fits) >= 2 * REMEMBERED:
                self.known_fits.clear()
            known = self.known_fits[left, right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        rank_of, starts = self.ranks.get, self.edge(right, False)
        for a, a_ended in self.edge(left, True):
            for b, b_ended in starts:
                merge = rank_of(a + b)
                if merge is not None and merge < a_ended and merge <= b_ended:
                    return False
        return True


class PrefixEncoding:
    """The encoding of one piece of text, with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b""):
        self.vocabulary, self.piece, self.last = vocabulary, b"", [-1]
        self.append(piece)

    def _last_token(self, end: int) -> int:
        vocabulary, piece, last = self.vocabulary, self.piece, self.last
        token_of, known = vocabulary.ranks.get, vocabulary.known_fits.get
        for length in vocabulary.lengths[piece[max(0, end - 3) : end]]:
            start = end - length
            if start < 0:
                continue
            token = token_of(piece[start:end])
            if token is None:
                continue
            if start == 0:
                return token
            fit = known((last[start], token))
            if fit or fit is None and vocabulary.fits(last[start], token):
                return token
        raise ValueError("the vocabulary lacks a byte")

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is known of the old prefixes still holds."""
        begin = len(self.piece) + 1
        self.piece = piece = self.piece + more
        last, prefixes = self.last, self.vocabulary.prefixes
        for end in range(begin, len(piece) + 1):
            if end > SHARED_PREFIX:
                last.append(self._last_token(end))
                continue
            prefix = piece[:end]
            token = prefixes.get(prefix)
            if token is None:
                if len(prefixes) >= 2 * REMEMBERED:
                    prefixes.clear()
                token = prefixes[prefix] = self._last_token(end)
            last.append(token)

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in the place of the bytes from ``start`` to ``end``.

        Encodes on from the edit until as many prefixes as the longest token
        has bytes end as they did before; from there on nothing changes.
        """
        old, moved = self.last, len(new) - (end - start)
        self.piece = self.piece[:start] + new + self.piece[end:]
        self.last = old[: start + 1]
        same = 0
        for at in range(start + 1, len(self.piece) + 1):
            self.last.append(self._last_token(at))
            same = same + 1 if at > start + len(new) and self.last[at] == old[at - moved] else 0
            if same == self.vocabulary.longest:
                self.last += old[at - moved + 1 :]
                return

    def ids(self) -> list[int]:
        """Token ids, found by walking back from the end."""
        found, end = [], len(self.piece)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[self.last[end]])
        return found[::-1]


def _rank_file(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encoder(spark: SparkSession, rank_file: str | None = None):
    """A column function from texts to token ids, packed as little-endian unsigned 32-bit integers.

    ``rank_file`` is a rank file on the machine that starts the job, by
    default ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``. A null
    text is encoded as an empty one. Marks of special tokens are plain text.
    """
    shared = spark.sparkContext.broadcast(_rank_file(rank_file))

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        packed = packer(Vocabulary(shared.value))
        for texts in batches:
            yield pd.Series(map(packed, texts), dtype=object)

    return encode


class PieceIds(dict):
    """Packed token ids of the pieces of text seen so far; a new piece is encoded when it is looked up."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.vocabulary.ranks.get(data)
        tokens = PrefixEncoding(self.vocabulary, data).ids() if whole is None else [whole]
        ids = b"".join(token.to_bytes(4, "little") for token in tokens)
        if len(self) >= PIECES:
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids


def splitter() -> Callable[[str], list[str]]:
    """A function that cuts a text by ``SPLIT``; plain ASCII texts take a faster way to the same pieces."""
    import regex

    every, ascii_only = regex.compile(SPLIT).findall, re.compile(ASCII_SPLIT).findall
    return lambda text: ascii_only(text) if text.isascii() else every(text)


def packer(vocabulary: Vocabulary) -> Callable[[str | None], bytes]:
    """A function from a text to its packed token ids, which remembers pieces of text that it has seen."""
    split, ids_of = splitter(), PieceIds(vocabulary).__getitem__
    return lambda text: b"".join(map(ids_of, split(text or "")))


def spelled_out(ids: bytes | None, tokens: Mapping[int, bytes]) -> bytes:
    """The bytes that packed token ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def decoder(spark: SparkSession, rank_file: str | None = None):
    """A column function from packed token ids back to the bytes of the text."""
    shared = spark.sparkContext.broadcast(_rank_file(rank_file))

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = {rank: token for token, rank in ranks_of(shared.value).items()}
        for packed in batches:
            yield pd.Series([spelled_out(ids, tokens) for ids in packed], dtype=object)

    return decode


def encoded_and_decoded(texts: pd.Series, packed: Callable[[str | None], bytes], tokens: Mapping[int, bytes]) -> Iterator[pd.DataFrame]:
    """Token ids and the bytes they stand for, in portions of a batch of texts, for pandas functions that get whole batches."""
    for start in range(0, len(texts), PORTION):
        ids = list(map(packed, texts.iloc[start : start + PORTION]))
        yield pd.DataFrame({"token_ids": ids, "decoded": [spelled_out(i, tokens) for i in ids]}, dtype=object)


class BothWays:
    """A function from a text to its packed token ids and the bytes they stand for; each task reads the vocabulary once."""

    def __init__(self, rank_file: Broadcast[bytes]):
        self.rank_file = rank_file

    @cached_property
    def tools(self) -> tuple[Callable[[str | None], bytes], Mapping[int, bytes]]:
        vocabulary = Vocabulary(self.rank_file.value)
        return packer(vocabulary), vocabulary.tokens

    def __call__(self, text: str | None) -> tuple[bytes, bytes]:
        packed, tokens = self.tools
        ids = packed(text)
        return ids, spelled_out(ids, tokens)


def tokenized(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``(doc_id, token_ids, n_tokens, decoded)`` of every document; ``decoded`` holds the bytes that the ids stand for."""
    shared = docs.sparkSession.sparkContext.broadcast(_rank_file(rank_file))

    # not a pandas function: its batches of 10,000 texts take more memory than the encoder, in Spark and in Python
    both_ways = F.udf(BothWays(shared), "token_ids binary, decoded binary", useArrow=False)
    return docs.select("doc_id", both_ways("text").alias("_both")).select(
        "doc_id", "_both.token_ids", (F.length("_both.token_ids") / 4).cast("long").alias("n_tokens"), "_both.decoded"
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and checksums of every document's tokens and of the text decoded from them."""
    return digests(tokenized(read(spark, tables_dir, "documents")))


def digests(tokens: DataFrame, *kept: str) -> DataFrame:
    """Checksums of token ids and decoded bytes, for comparing runs and tokenizers, with any columns to keep."""
    return tokens.select(
        "doc_id", *kept, "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
