"""Language identification by unigram pieces, summed over all segmentations of a word.

Each language has a probability for every piece of a fixed public vocabulary. A
word's probability is the sum over all ways to cut it into pieces, by the
forward algorithm. The probabilities are learned by expectation maximisation
from a bounded sample of labelled documents.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import checkpointed, held_out, read

#: A word or a stretch of a long one. Its pieces don't cross the border.
WORD = r"\p{L}[\p{L}\p{M}]{0,11}"
LONGEST_PIECE = 16
SCHEMA = "doc_id long, lang_pred string, score double"


def read_pieces(rank_file: str | None = None) -> list[bytes]:
    """The vocabulary's pieces: by default those of ``byte_bpe_multi_50k.tiktoken`` in the folder ``TOKENIZER_DIR``."""
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return [piece for piece in (base64.b64decode(line.split()[0]) for line in f) if len(piece) <= LONGEST_PIECE]


def spelled(word: str) -> bytes:
    return b" " + word.encode()


def forward(word: bytes, chances: dict[bytes, tuple[float, ...]], languages: int) -> list[list[float]]:
    """For each prefix, its probability in each language over all segmentations."""
    sums = [[1.0] * languages]
    for end in range(1, len(word) + 1):
        total = [0.0] * languages
        for start in range(max(0, end - LONGEST_PIECE), end):
            chance = chances.get(word[start:end])
            if chance is not None:
                total = [t + s * c for t, s, c in zip(total, sums[start], chance)]
        sums.append(total)
    return sums


def expected_pieces(word: bytes, chances: dict[bytes, tuple[float, ...]]) -> Iterator[tuple[bytes, float]]:
    """How often each piece is expected in a word of the one language that ``chances`` has."""
    ahead = [s[0] for s in forward(word, chances, 1)]
    behind = [0.0] * len(word) + [1.0]
    for start in range(len(word) - 1, -1, -1):
        for end in range(start + 1, min(len(word), start + LONGEST_PIECE) + 1):
            chance = chances.get(word[start:end])
            if chance is not None:
                behind[start] += chance[0] * behind[end]
    for start in range(len(word)):
        for end in range(start + 1, min(len(word), start + LONGEST_PIECE) + 1):
            chance = chances.get(word[start:end])
            if chance is not None and ahead[-1] > 0:
                yield word[start:end], ahead[start] * chance[0] * behind[end] / ahead[-1]


def learn(labelled: DataFrame, pieces: list[bytes], documents: int = 200, rounds: int = 2) -> tuple[list[str], dict[bytes, tuple[float, ...]]]:
    """Languages, and each piece's probability in each of them.

    ``labelled`` has ``(doc_id, text, lang)``. At most ``documents`` texts of each
    language are used, picked by a hash of their id. What returns to the driver
    is bounded by the vocabulary times the languages.
    """
    spark = labelled.sparkSession
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = labelled.where("lang is not null and text is not null").select("doc_id", "lang")
    picked = picked.withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= documents).select("doc_id").distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import regex

        for batch in batches:
            found = Counter((lang, word) for text, lang in zip(batch["text"], batch["lang"]) for word in regex.findall(WORD, text.lower()))
            yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["lang", "word", "n"])

    sample = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang").join(picked, "doc_id")
    words = checkpointed(sample.mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).repartition(32))
    languages = sorted(row["lang"] for row in words.select("lang").distinct().collect())
    chances = {piece: (1 / len(pieces),) * len(languages) for piece in pieces}
    for _ in range(rounds if languages else 0):
        shared = spark.sparkContext.broadcast(chances)

        def expect(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            own = [{piece: (chance[k],) for piece, chance in shared.value.items()} for k in range(len(languages))]
            for batch in batches:
                found = Counter()
                for lang, word, n in zip(batch["lang"], batch["word"], batch["n"]):
                    for piece, times in expected_pieces(spelled(word), own[languages.index(lang)]):
                        found[lang, piece] += n * times
                yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["lang", "piece", "n"])

        counts = words.mapInPandas(expect, "lang string, piece binary, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
        seen = {(lang, bytes(piece)): n for lang, piece, n in zip(counts["lang"], counts["piece"], counts["n"])}
        totals = counts.groupby("lang")["n"].sum()
        chances = {
            piece: tuple((seen.get((lang, piece), 0.0) + 0.01) / (totals[lang] + 0.01 * len(pieces)) for lang in languages)
            for piece in pieces
        }
    return languages, chances


class WordChances:
    """The forward algorithm over many words at once.

    Pieces are found by a 64-bit polynomial hash, which grows by a byte for all
    words of one length together.
    """

    STEP = np.uint64(0x9E3779B97F4A7C15)
    SLOT_BITS = np.uint64(44)

    def __init__(self, chances: dict[bytes, tuple[float, ...]], languages: int):
        hashes = np.zeros(len(chances), np.uint64)
        for i, piece in enumerate(chances):
            value = 0
            for byte in piece:
                value = (value * int(self.STEP) + byte + 1) & 0xFFFFFFFFFFFFFFFF
            hashes[i] = value
        order = np.argsort(hashes)
        self.hashes, self.languages = hashes[order], languages
        self.chances = np.array(list(chances.values()), np.float64).reshape(len(chances), languages)[order]
        self.slots = np.zeros(1 << (64 - int(self.SLOT_BITS)), bool)  # rules most strings out before the search
        self.slots[self.hashes >> self.SLOT_BITS] = True

    def logs(self, words: list[str]) -> np.ndarray:
        """The logarithm of each word's probability in each language."""
        out = np.empty((len(words), self.languages))
        spellings = [spelled(word) for word in words]
        lengths = np.fromiter(map(len, spellings), np.int64, len(words))
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            letters = np.frombuffer(b"".join(spellings[i] for i in at), np.uint8).reshape(len(at), length).astype(np.uint64) + np.uint64(1)
            out[at] = np.log(np.maximum(self._forward(letters), 1e-300))
        return out

    def _forward(self, letters: np.ndarray) -> np.ndarray:
        sums = [np.ones((len(letters), self.languages))]
        running: list[np.ndarray] = []
        for end in range(1, letters.shape[1] + 1):
            running.append(np.zeros(len(letters), np.uint64))
            total = np.zeros((len(letters), self.languages))
            for start in range(max(0, end - LONGEST_PIECE), end):
                running[start] = running[start] * self.STEP + letters[:, end - 1]
                maybe = np.flatnonzero(self.slots[running[start] >> self.SLOT_BITS])
                wanted = running[start][maybe]
                place = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
                found = self.hashes[place] == wanted
                maybe, place = maybe[found], place[found]
                total[maybe] += sums[start][maybe] * self.chances[place]
            sums.append(total)
        return sums[-1]


class Numbered(dict):
    """Numbers words in the order of their first lookup."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def identify(docs: DataFrame, languages: list[str], chances: dict[bytes, tuple[float, ...]], together: int = 1000) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every whole text.

    ``score`` is the language's probability given the text, all languages being
    equally likely before. A text without a letter, and any text if no language
    was learned, is ``und`` with the score 0. Ties go to the first language.
    The different words of ``together`` texts are summed up at once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chances)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import regex

        find, model = regex.compile(WORD).findall, WordChances(shared.value, len(languages)) if languages else None
        for batch in batches:
            for begin in range(0, len(batch), together):
                rows, numbers = batch.iloc[begin : begin + together], Numbered()
                texts = [np.array([numbers[word] for word in find((text or "").lower())], np.int64) for text in rows["text"]]
                logs = model.logs(list(numbers)) if model else None
                found = []
                for words in texts:
                    if model is None or not len(words):
                        found.append(("und", 0.0))
                        continue
                    totals = logs[words].sum(axis=0)
                    best = int(totals.argmax())
                    found.append((languages[best], 1 / float(np.exp(totals - totals[best]).sum())))
                yield pd.DataFrame({"doc_id": rows["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    return docs.select("doc_id", "text").mapInPandas(score, SCHEMA)


def learn_and_identify(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Learn from the labelled documents that aren't held out, then identify all of them."""
    return identify(docs, *learn(docs.where(~held_out()), read_pieces(rank_file)))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, and whether the document was kept away from learning."""
    return learn_and_identify(read(spark, tables_dir, "documents")).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
