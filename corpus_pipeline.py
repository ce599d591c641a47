"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, written as Parquet and read
again: documents without a recognisable language go, then exact copies, then
near copies, then passages that other documents hold already; what is left is
tokenized and packed.

    TOKENIZER_DIR=<folder of vocabularies> python corpus_pipeline.py <folder with documents.parquet>
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import exact_duplicates, languages, near_duplicates, packing, repeats
from staylens.llm.queries import SEQUENCE_TOKENS, documents, tokenizer_file
from staylens.plans.session import build_session, output_dir

LANGUAGES: tuple[str, ...] | None = None  # those to keep; None for all that documents are labelled with
LEAST_LANGUAGE_SCORE = 0.5
REPEATED_BYTES = 100


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of ``LANGUAGES``, as far as the text tells; a text without a letter has no language.

    If no document is labelled, all texts with a letter stay.
    """
    model = languages.train(docs, languages.vocabulary_pieces(tokenizer_file("piece_bpe_32k.model")))
    return languages.in_languages(docs, model, LANGUAGES, LEAST_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of texts that are equal but for white space, the document with the smallest id."""
    return exact_duplicates.without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of texts that differ in a few words, the document with the smallest id."""
    return near_duplicates.without_near_duplicates(docs, words=3, distance=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages of 100 bytes or more that documents with smaller ids hold too."""
    return repeats.without_repeats(docs, REPEATED_BYTES).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents and their places in sequences of 2048 tokens."""
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the documents in ``folder``.

    Every stage's result stays in the session's output folder, in a new
    subfolder for each run.
    """
    out, docs = f"{output_dir(spark)}/corpus-{uuid.uuid4().hex}", documents(spark, folder)
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    session = build_session(app_name="corpus-pipeline")
    print(run(session, sys.argv[1]).selectExpr("count(DISTINCT sequence_id) AS sequences", "sum(length) AS tokens").first())
