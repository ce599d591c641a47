"""Ranking over a whole table without a single-partition window.

``ntile(5).over(Window.orderBy(x))`` and "top 10 percent" both need one
global order. A window without ``partitionBy`` computes it in a single task,
which does not survive a table of hundreds of millions of customers. Here
the order is computed in parallel:

1. ``repartitionByRange`` splits the rows into contiguous ranges of the sort
   key (sampled boundaries, so a hot value is split by the tie-breaker);
2. rows are sorted within each range and numbered locally;
3. the result is checkpointed to the shared checkpoint folder, so that the
   range boundaries cannot move if a stage is recomputed after an executor
   is lost;
4. the per-range row counts (one row per range) give each range's offset,
   and global rank = offset + local number.

Only the table of range sizes, one row per partition, is ever broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.plans.session import reliable_checkpoint

_PART_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "_rank", total_col: str = "_n",
                partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` (1..n in the total ``order``) and ``total_col`` (n).

    ``order`` must be a total order (end it with a unique key) for the
    ranks to be reproducible.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), _PART_SHIFT) + F.lit(1),
        )
    )
    local = reliable_checkpoint(local)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(everything).alias(total_col),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )


def ntile_of_rank(rank: Column | str, total: Column | str, tiles: int) -> Column:
    """The ``ntile(tiles)`` bucket of a 1-based rank among ``total`` rows.

    With q, r = divmod(total, tiles) the first r tiles hold q + 1 rows and
    the rest q, exactly as SQL's NTILE.
    """
    i = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(total) if isinstance(total, str) else total
    q = F.floor(n / tiles)
    r = n - q * tiles
    big = r * (q + 1)
    return (
        F.when(i <= big, F.floor((i - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((i - 1 - big) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )


def ntile(df: DataFrame, order: list[Column], tiles: int, out: str) -> DataFrame:
    """Add column ``out`` holding the NTILE bucket of each row in ``order``."""
    ranked = global_rank(df, order, rank_col="_tile_rank", total_col="_tile_n")
    return ranked.withColumn(out, ntile_of_rank("_tile_rank", "_tile_n", tiles)).drop("_tile_rank", "_tile_n")


def ntiles(df: DataFrame, keys: dict[str, Column], tie: str, tiles: int) -> DataFrame:
    """Add one NTILE column per entry of ``keys``, all from a single ranked pass.

    Each key is ranked ascending with NULL first, ties broken by ``tie``
    (NULL first), which must identify the rows of ``df``. Rather than one
    range shuffle and one checkpoint per key, the rows are stacked once per
    key (the key's position leads the sort, the other keys are blanked) and
    ranked together; the row counts of earlier keys are then subtracted and
    the tiles are pivoted back to one row per ``tie``. Only the first copy
    of a row carries the other columns through the shuffles.
    """
    names = list(keys)
    if not names:
        return df
    sort_cols = [f"_s{i}" for i in range(len(names))]
    carried = [c for c in df.columns if c != tie]
    base = df.select(F.col(tie), *[F.col(c) for c in carried], *[keys[n].alias(s) for n, s in zip(names, sort_cols)])
    position = F.col("_m")
    stacked = base.select(F.explode(F.sequence(F.lit(0), F.lit(len(names) - 1))).alias("_m"), "*").select(
        "_m",
        tie,
        *[F.when(position == 0, F.col(c)).alias(c) for c in carried],
        *[F.when(position == i, F.col(s)).alias(s) for i, s in enumerate(sort_cols)],
    )
    order = [position.asc(), *[F.col(s).asc_nulls_first() for s in sort_cols], F.col(tie).asc_nulls_first()]
    ranked = global_rank(stacked, order, rank_col="_tile_rank", total_col="_tile_n")
    per_key = (F.col("_tile_n") / len(names)).cast("long")
    tiled = ranked.withColumn(
        "_tile", ntile_of_rank(F.col("_tile_rank") - position * per_key, per_key, tiles)
    )
    return tiled.groupBy(tie).agg(
        *[F.first(F.when(position == 0, F.struct(F.col(c).alias("v"))), ignorenulls=True)["v"].alias(c) for c in carried],
        *[F.max(F.when(position == i, F.col("_tile"))).alias(n) for i, n in enumerate(names)],
    ).select(*df.columns, *names)


def top_percent_sum(df: DataFrame, value: str, key: str, percent: float) -> DataFrame:
    """Sum of ``value`` over the top ``ceil(n * percent / 100)`` rows by ``value``.

    NULL values rank lowest. Ties at the cut-off do not change the sum, so
    the tie-breaker ``key`` only makes the ranking reproducible. Returns one
    row with column ``top``.
    """
    order = [F.col(value).desc_nulls_last(), F.col(key).asc_nulls_first()]
    ranked = global_rank(df.select(value, key), order)
    cut = F.ceil(F.col("_n") * F.lit(percent) / F.lit(100))
    return ranked.where(F.col("_rank") <= cut).agg(F.sum(value).alias("top"))
