"""Turns raw documents into a deduplicated, decontaminated and tokenised training corpus.

Each stage takes the documents that its predecessor kept and returns them with
the same columns; the last returns their tokens. Stages keep rows with a null
id; rows that repeat an id stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import byte_pairs, decontamination, language_id, near_duplicates, repeated_passages, tables
from tallyframe.session import cut_lineage


def keep_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters, and those far from every language that the labelled documents are in."""
    return language_id.with_language(docs, language_id.train_filters(docs))


def keep_first_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates: four fifths of their five-word shingles."""
    copies = near_duplicates.near_duplicates(docs.select("doc_id", "text"), shingle_words=5, percent=80).where("not kept")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds."""
    return repeated_passages.without_repeats(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more comes from benchmark items."""
    found = decontamination.find_contamination(docs.select("doc_id", "text"), tables.read(spark, base_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Byte-pair tokens of each document, with digests of the tokens and of the text decoded from them."""
    return byte_pairs.encode_texts(docs, byte_pairs.read_definition())


STAGES = [
    ("language_id", keep_languages),
    ("near_duplicates", keep_first_copies),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("byte_pairs", tokenise),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read back."""
    docs = tables.read(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, base_dir))
    return docs
