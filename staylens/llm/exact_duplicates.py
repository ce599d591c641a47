"""Exact duplicates, with frequent texts taken out before the shuffle.

A page copied a million times would put a million rows into one shuffle
partition. A frequent-items sketch (Misra-Gries counters, one mergeable
sketch per task) names the digests that may be that frequent. Their exact
counts and first ids are verified with a map-side aggregate and broadcast, at
most ``HEAVY`` rows, so copies of frequent texts are resolved where they are
read. All other digests meet in an ordinary shuffle of ids and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.rows import chosen_documents, documents, with_missing_ids
from staylens.plans.session import reliable_checkpoint

HEAVY = 1000
COUNTERS = 20_000


def normalized(text: Column) -> Column:
    """The text with every run of ASCII white space as one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Returns ``doc_id``, ``keep_id`` (smallest id with that text),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalized text. Null
    and empty texts are equal.
    """
    digests = reliable_checkpoint(
        documents(docs).select("doc_id", F.sha2(normalized(F.col("text")), 256).alias("text_sha256"))
    )
    frequent = digests.agg(F.expr(f"approx_top_k(text_sha256, {HEAVY}, {COUNTERS})").alias("top")).select(
        F.explode("top.item").alias("text_sha256")
    )
    group = [F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    winners = (
        digests.join(F.broadcast(frequent), "text_sha256", "left_semi")
        .groupBy("text_sha256").agg(*group).where("group_size > 1")
    )
    marked = digests.join(F.broadcast(winners), "text_sha256", "left")
    same_text = Window.partitionBy("text_sha256")
    rest = marked.where("keep_id IS NULL").select(
        "doc_id", "text_sha256", F.min("doc_id").over(same_text).alias("keep_id"),
        F.count(F.lit(1)).over(same_text).alias("group_size"),
    )
    found = marked.where("keep_id IS NOT NULL").unionByName(rest).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )
    return with_missing_ids(found, "doc_id", "keep_id")


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that stay of each group of equal texts."""
    return chosen_documents(docs, exact_duplicates(docs).where("kept").select("doc_id"))
