"""From raw documents to tokens: filter, de-duplicate, mix and encode a text corpus.

Each stage takes the session, the documents that the stage before it kept, and the folder of
the other tables. ``run`` writes every stage's result as a table in the shared folder and
reads it back for the next, so that no stage repeats the work of another.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from nilometer.llm import byte_bpe, exact_copies, jobs, mixing, quality, simhash
from nilometer.llm.tables import stored
from nilometer.session import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of nearly equal texts."""
    return simhash.drop_near_duplicates(docs)


def mixed_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that rare languages gain weight; none is dropped."""
    return mixing.repeat_to_targets(docs, jobs.language_model(spark, sf_dir))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and whether they decode to its text."""
    ranks = byte_bpe.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    encoded = byte_bpe.encode_table(docs.select("doc_id", "lang", "source", "text"), ranks)
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"),
                          "ids", (F.col("decoded") == F.col("text")).alias("decodes"))


STAGES = [
    ("quality rules", good_documents),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mixing", mixed_languages),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of the corpus in ``sf_dir`` after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
