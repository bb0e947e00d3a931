"""From raw documents to token ids, in stages that are each written and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import digests, tokenized
from tidemark.llm.language import learn_and_identify
from tidemark.llm.lines import drop_repeated_lines
from tidemark.llm.mixing import repeat_by_source
from tidemark.llm.near_copies import without_near_copies
from tidemark.llm.tables import read
from tidemark.sources.workspace import run_dir


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that was learned; those without a letter go. Without any labels all stay."""
    if docs.where("lang is not null and text is not null").isEmpty():
        return docs
    unknown = learn_and_identify(docs).where("lang_pred = 'und' and doc_id is not null").select("doc_id")
    return docs.join(unknown, "doc_id", "left_anti").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that others have too; those that lost some and have no text left go."""
    left = drop_repeated_lines(docs)
    return left.where(F.expr("lines_dropped = 0") | F.col("text").rlike(r"[^\s\p{Z}]")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return without_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, those of small sources repeated."""
    return repeat_by_source(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every reading of a document, with checksums of the ids and of the text decoded from them."""
    return digests(tokenized(docs), "token_ids")


STAGES = [
    ("languages", keep_languages),
    ("repeated_lines", drop_lines),
    ("near_copies", drop_near_copies),
    ("source_mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables; the result's rows are token ids."""
    folder, docs = run_dir(spark, "corpus"), read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
