"""Jobs over a folder of tables: each applies one operator to a whole table.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic) and
``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from nilometer.llm import (byte_bpe, classifier, exact_copies, language, main_text, mixing,
                           packing, passages, quality, sharding, simhash)
from nilometer.llm.tables import small_batches
from nilometer.session import read_table

SHARDS = tuple(f"shard-{i:03d}" for i in range(64))
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: The ranks of the vocabulary in ``byte_bpe_50k.json``.
PACKED_VOCABULARY = "byte_bpe_50k.tiktoken"


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    tree = main_text.train(main_text.labelled_blocks(spark))
    return small_batches(read_table(spark, root, "pages")).select(
        "page_id", "url", main_text.extract(F.col("html"), tree).alias("text")
    ).withColumn("n_chars", F.length("text").cast("long"))


def language_model(spark: SparkSession, root: str) -> classifier.Model:
    """A classifier of languages, from documents whose language is known."""
    documents = read_table(spark, root, "documents")
    return classifier.train(classifier.labelled_sample(documents, "lang"))


def mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often each document is used for the languages to reach their target shares."""
    model = language_model(spark, root)
    mixed = mixing.mix(read_table(spark, root, "documents").select("doc_id", "text"), model)
    shares = [F.round(F.get("members", F.lit(i)), 6).alias(f"share_{name}")
              for i, name in enumerate(model.classes)]
    return mixed.select("row.doc_id", "n_words", *shares, "rate", "copies", "gap")


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document."""
    return sharding.place(read_table(spark, root, "documents"), F.col("doc_id"), SHARDS).select(
        "doc_id", "slot", "shard")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document in long passages that repeat an earlier place, and a digest of
    the text without them."""
    return passages.remove_repeated(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every page, from its words, markup and host."""
    return language.identify(read_table(spark, root, "pages"), language_model(spark, root))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def token_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the decoded text."""
    ranks = byte_bpe.load_ranks(
        spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = byte_bpe.encode_table(read_table(spark, root, "documents").select("doc_id", "text"),
                                    ranks)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return quality.judge(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The copy of every document that stays, with the size of its group."""
    return exact_copies.find_copies(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The training sequence of every piece of a document, and a checksum of the piece's tokens."""
    ranks = byte_bpe.load_ranks(
        spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PACKED_VOCABULARY))
    pieces = packing.token_pieces(read_table(spark, root, "documents"), ranks)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length",
                                      F.crc32("ids").alias("ids_crc32")))
