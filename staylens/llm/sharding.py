"""Shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash within their source and numbered there.
Row r of a source with n rows gets the fractional rank (r - 1/2) / n, so
sorting by it spreads every source evenly over the whole order. Cutting that
order into equal parts gives shards whose row counts differ by one at most
and whose share of each source is that of the table.

Both orders are computed in parallel over narrow rows: no text is shuffled,
and a source with a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.ranking import global_rank


def stratified_shards(docs: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (place in the shard, from 0).

    ``size`` is the text's UTF-8 bytes plus one. Rows without a source are a
    source of their own. The result depends on the rows and the seed only.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", "source",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(F.lit(seed), "doc_id").alias("_mix"),
    )
    within = global_rank(rows, [F.col("source").asc_nulls_first(), F.col("_mix").asc(), F.col("doc_id").asc()], total_col="_rows")
    sources = within.groupBy(F.col("source").alias("_source")).agg(
        F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_count")
    )
    placed = (
        within.join(sources, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_fraction", (F.col("_rank") - F.col("_first") + 0.5) / F.col("_count"))
        .drop("_rank", "_rows", "_first", "_count", "_source")
    )
    order = [F.col("_fraction").asc(), F.col("_mix").asc(), F.col("doc_id").asc()]
    position = F.col("_rank") - 1
    return (
        global_rank(placed, order)
        .withColumn("shard", F.expr(f"((_rank - 1) * {shards}) div _n").cast("int"))
        .withColumn("slot", position - F.expr(f"(shard * _n + {shards - 1}) div {shards}"))
        .select("doc_id", "source", "size", "text_crc32", "shard", "slot")
    )
