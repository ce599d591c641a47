"""What the operators read of a documents table, and how they choose rows of it.

Ids are unique and texts are given as a rule. Where they are not, rows without
an id count as documents with the smallest id, and a missing text is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_ID = -(2**63)


def documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` without nulls."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )


def with_missing_ids(result: DataFrame, *ids: str) -> DataFrame:
    """Turn the ids that :func:`documents` filled in back into nulls; ``ids`` are the columns, ``doc_id`` by default."""
    return result.withColumns({c: F.nullif(F.col(c), F.lit(NO_ID)) for c in ids or ["doc_id"]})


def free_name(docs: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = "_" + name
    return name


def chosen_documents(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is among ``doc_id`` of ``chosen``, with all their columns.

    A row that repeats with its id and text is given once.
    """
    key, content = free_name(docs, "_key"), free_name(docs, "_content")
    rows = docs.withColumns({key: F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), content: F.xxhash64("text")})
    wanted = chosen.select(F.coalesce("doc_id", F.lit(NO_ID)).alias(key))
    return rows.join(wanted, key, "left_semi").dropDuplicates([key, content]).select(docs.columns)
