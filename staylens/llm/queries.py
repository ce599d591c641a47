"""The corpus operators with production parameters, over the ``documents`` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (
    alignment,
    byte_pairs,
    collocations,
    exact_duplicates,
    fingerprints,
    language_model,
    languages,
    near_duplicates,
    packing,
    quality,
    repeats,
    sharding,
    token_counts,
)

CONTEXT_TOKENS = 1024
SEQUENCE_TOKENS = 2048
REPEATED_BYTES = 50
SHARDS = 8
GOOD_FROM = 0.3


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remainder(of: int) -> Column:
    """Part of the corpus that a document belongs to: the CRC32 of its written id modulo ``of``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % of


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in 50-byte strings that earlier documents hold, and a digest of the rest."""
    return repeats.repeated_passages(documents(spark, folder), REPEATED_BYTES).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 1024 tokens."""
    counts = token_counts.count_tokens(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards with the corpus's mixture of sources, whose row counts differ by one at most."""
    return sharding.stratified_shards(documents(spark, folder), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of its text with the last half replaced, and how alike they are."""
    return fingerprints.edit_resistance(documents(spark, folder)).select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of texts that are equal but for white space."""
    return exact_duplicates.exact_duplicates(documents(spark, folder))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests, SEQUENCE_TOKENS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model that has not seen a third of them."""
    docs, held_out = documents(spark, folder), remainder(3) == 1
    pieces = languages.vocabulary_pieces(tokenizer_file("piece_bpe_32k.model"))
    model = languages.train(docs.where(~held_out), pieces)
    return languages.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in two bits at most."""
    return near_duplicates.near_duplicates(documents(spark, folder), words=3, distance=2)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document by a language model that has not seen a tenth of them."""
    docs, held_out = documents(spark, folder), remainder(10) == 0
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def document_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_pairs.decode(byte_pairs.encode(documents(spark, folder), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two to four words that hold together most firmly in each language."""
    return collocations.collocations(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, by a model that has not seen the labels of a fifth of them."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = (remainder(5) == 0).alias("held_out")
    scores = quality.quality_scores(documents(spark, folder), labels.where(remainder(5) != 0))
    return scores.select("doc_id", held_out, "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and a piece tokenizer match in each document."""
    files = map(tokenizer_file, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.token_alignment(documents(spark, folder), *files)
