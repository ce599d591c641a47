"""RFM customer segmentation: recency, frequency and monetary value.

Customers are scored 1 to 5 on each metric with NTILE over all customers,
computed in parallel by ``ranking`` rather than in one task, and named by
the first matching segment rule.

Two variants exist. The original report ranks recency ascending, so the
most recent payers score 1 while the rules treat 5 as best, and its
distribution counts score cells rather than customers. The ``*_fixed``
variants rank recency so that recent payers score high and count customers.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions import rounded_share
from staylens.operators.common import one_row
from staylens.operators.ranking import ntiles

DEFAULT_AS_OF = dt.date(2025, 2, 11)

# Sort-key stand-ins that order NULL metrics and NULL customer ids first.
_NULL_KEY = -(2**62)
_NULL_ID = -(2**63)


@dataclass(frozen=True)
class SegmentRule:
    """A named segment taking inclusive score ranges of r, f and m."""

    name: str
    r: tuple[int, int]
    f: tuple[int, int]
    m: tuple[int, int]


# Segment rules in the order they are tried; the first match wins.
SEGMENT_RULES: tuple[SegmentRule, ...] = (
    SegmentRule("Champions", (4, 5), (4, 5), (4, 5)),
    SegmentRule("Loyal Customers", (3, 5), (3, 5), (3, 5)),
    SegmentRule("Potential Loyalists", (3, 5), (3, 5), (1, 3)),
    SegmentRule("Recent Customers", (3, 5), (1, 2), (1, 2)),
    SegmentRule("Promising", (3, 5), (1, 2), (1, 5)),
    SegmentRule("Customers Need Attention", (3, 5), (2, 4), (3, 5)),
    SegmentRule("About To Sleep", (2, 3), (1, 3), (1, 3)),
    SegmentRule("At Risk", (1, 2), (2, 5), (2, 5)),
    SegmentRule("Can't Lose Them", (1, 2), (1, 5), (3, 5)),
    SegmentRule("Hibernating", (1, 3), (1, 5), (1, 3)),
    SegmentRule("Lost", (1, 1), (1, 5), (1, 2)),
)
FALLBACK_SEGMENT = "Unclassified"


def rfm_metrics(bookings: DataFrame, payments: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per booking customer, any status.

    recency = days from the latest payment to ``as_of``; frequency = payment
    rows; monetary = total paid. A customer without payments gets NULL, 0,
    NULL. NULL customer ids form one group. Payments are summed per booking
    before they meet bookings.
    """
    per_booking = (
        payments.where(F.col("booking_id").isNotNull())
        .groupBy("booking_id")
        .agg(
            F.count("payment_date").alias("rows"),
            F.sum("amount").alias("paid"),
            F.max("payment_date").alias("last_payment"),
        )
    )
    per_customer = (
        bookings.select("booking_id", "customer_id")
        .join(per_booking, "booking_id", "left")
        .groupBy("customer_id")
        .agg(
            F.max("last_payment").alias("last_payment"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("frequency"),
            F.sum("paid").alias("monetary"),
        )
    )
    return per_customer.select(
        "customer_id",
        F.datediff(F.lit(as_of), F.col("last_payment")).cast("int").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary").cast("decimal(38,2)").alias("monetary"),
    )


def _score(metrics: DataFrame, recency_key: Column, tiles: int = 5) -> DataFrame:
    """r, f and m tiles; every key ascending with NULL first, ties by customer id."""
    scored = ntiles(
        metrics.select("customer_id", "recency", "frequency", "monetary"),
        {"r": recency_key, "f": F.col("frequency"), "m": F.col("monetary")},
        "customer_id",
        tiles,
    )
    return scored.select("customer_id", "recency", "frequency", "monetary", "r", "f", "m")


def rfm_scores(metrics: DataFrame, tiles: int = 5) -> DataFrame:
    """Five-tile scores with every metric ranked ascending, NULL first, as originally written."""
    return _score(metrics, F.col("recency"), tiles)


def rfm_scores_fixed(metrics: DataFrame, tiles: int = 5) -> DataFrame:
    """Five-tile scores with recency ranked descending (NULL first), so recent payers score high."""
    # Negated recency ascending is recency descending, and NULL stays first.
    return _score(metrics, -F.col("recency").cast("long"), tiles)


def _approx_tile(metrics: DataFrame, key: Column, tiles: int, out: str, accuracy: int) -> DataFrame:
    """Tile from approximate cut-offs on the total order (key, customer_id).

    ``percentile_approx`` gives the key at each tile boundary. Where a
    boundary falls inside a run of equal keys, a second sketch over that
    run's customer ids splits the run the way NTILE does. Every statistic is
    a bounded-size aggregate: four small results reach the driver, rows
    never do.
    """
    keyed = metrics.withColumn("_key", key).withColumn("_id", F.coalesce(F.col("customer_id"), F.lit(_NULL_ID)))
    n = keyed.count()
    if n == 0:
        return keyed.withColumn(out, F.lit(None).cast("int")).drop("_key", "_id")
    q, s = divmod(n, tiles)
    ends = [(i + 1) * (q + 1) if i < s else s * (q + 1) + (i + 1 - s) * q for i in range(tiles - 1)]
    cuts = keyed.agg(F.percentile_approx("_key", [e / n for e in ends], accuracy).alias("c")).first()["c"]
    counts = keyed.agg(
        *[F.count_if(F.col("_key") < F.lit(c)).alias(f"below{i}") for i, c in enumerate(cuts)],
        *[F.count_if(F.col("_key") == F.lit(c)).alias(f"equal{i}") for i, c in enumerate(cuts)],
    ).first()
    splits = {}
    for i, (end, cut) in enumerate(zip(ends, cuts)):
        below, equal = counts[f"below{i}"], counts[f"equal{i}"]
        if below < end < below + equal:
            splits[i] = (end - below) / equal
    id_cuts = {}
    if splits:
        row = keyed.agg(
            *[
                F.percentile_approx(F.when(F.col("_key") == F.lit(cuts[i]), F.col("_id")), F.lit(frac), accuracy).alias(
                    f"id{i}"
                )
                for i, frac in splits.items()
            ]
        ).first()
        id_cuts = {i: row[f"id{i}"] for i in splits}
    tile = F.lit(1)
    for i, (end, cut) in enumerate(zip(ends, cuts)):
        if i in id_cuts:
            past = (F.col("_key") > F.lit(cut)) | ((F.col("_key") == F.lit(cut)) & (F.col("_id") > F.lit(id_cuts[i])))
        elif end <= counts[f"below{i}"]:
            past = F.col("_key") >= F.lit(cut)
        else:
            past = F.col("_key") > F.lit(cut)
        tile = tile + F.when(past, 1).otherwise(0)
    return keyed.withColumn(out, tile.cast("int")).drop("_key", "_id")


def rfm_scores_approx(metrics: DataFrame, tiles: int = 5, accuracy: int = 1_000_000) -> DataFrame:
    """Scores like ``rfm_scores_fixed`` from approximate ranks, for very large customer counts.

    Each metric becomes a whole-number sort key with NULL lowest (recency is
    negated so that recent payers rank high); tile boundaries come from
    ``percentile_approx``. A customer's score never decreases as the metric
    improves, and misplaced customers sit next to a boundary, one tile off.
    The metrics are checkpointed once so the statistics and the scoring
    read the same rows without recomputing the payment aggregation.
    """
    from staylens.plans.session import reliable_checkpoint

    low = F.lit(_NULL_KEY)
    keys = {
        "r": F.coalesce(-F.col("recency").cast("long"), low),
        "f": F.coalesce(F.col("frequency").cast("long"), low),
        "m": F.coalesce((F.col("monetary") * 100).cast("long"), low),
    }
    scored = reliable_checkpoint(metrics)
    for out, key in keys.items():
        scored = _approx_tile(scored, key, tiles, out, accuracy)
    return scored.select("customer_id", "recency", "frequency", "monetary", "r", "f", "m")


def segment_of(r: Column | str, f: Column | str, m: Column | str, rules=SEGMENT_RULES) -> Column:
    """Name of the first rule whose ranges hold (r, f, m)."""
    r, f, m = (F.col(c) if isinstance(c, str) else c for c in (r, f, m))
    expr = None
    for rule in rules:
        cond = r.between(*rule.r) & f.between(*rule.f) & m.between(*rule.m)
        expr = F.when(cond, F.lit(rule.name)) if expr is None else expr.when(cond, F.lit(rule.name))
    return expr.otherwise(F.lit(FALLBACK_SEGMENT))


def rfm_cells(scores: DataFrame) -> DataFrame:
    """Customers per three-digit score cell (for example ``323``)."""
    return scores.groupBy("r", "f", "m").agg(F.count(F.lit(1)).cast("bigint").alias("rfm_count")).select(
        "r", "f", "m", F.concat_ws("", "r", "f", "m").alias("rfm"), "rfm_count"
    )


def rfm_segments(scores: DataFrame, rules=SEGMENT_RULES) -> DataFrame:
    """Each customer's segment by the first matching rule."""
    return scores.select("customer_id", "r", "f", "m", segment_of("r", "f", "m", rules).alias("rfm_segment"))


def _distribution(per_segment: DataFrame) -> DataFrame:
    total = one_row(per_segment.agg(F.sum("count").alias("total")))
    rows = per_segment.crossJoin(total).select(
        "rfm_segment",
        F.col("count").cast("bigint").alias("count"),
        rounded_share("count", "total", 1).alias("percent"),
    )
    total_row = per_segment.agg(
        F.lit("Total").alias("rfm_segment"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("count"),
        F.lit(100.0).alias("percent"),
    )
    return rows.unionByName(total_row)


def rfm_distribution(cells: DataFrame, rules=SEGMENT_RULES) -> DataFrame:
    """Score cells per segment with their share, plus a Total row, as originally written.

    This counts cells (at most 125), not customers; ``rfm_distribution_fixed``
    counts customers.
    """
    per_segment = (
        cells.select(segment_of("r", "f", "m", rules).alias("rfm_segment"))
        .groupBy("rfm_segment")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return _distribution(per_segment)


def rfm_distribution_fixed(segments: DataFrame) -> DataFrame:
    """Customers per segment with their share, plus a Total row."""
    per_segment = segments.groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("count"))
    return _distribution(per_segment)


# Reference SQL (DuckDB) for the reports above, over views named after the tables.

RFM_METRICS_SQL = """
SELECT b.customer_id,
       CAST(datediff('day', max(p.payment_date), DATE '2025-02-11') AS INTEGER) AS recency,
       count(p.payment_date) AS frequency,
       CAST(sum(p.amount) AS DECIMAL(38,2)) AS monetary
FROM bookings b LEFT JOIN payments p ON p.booking_id = b.booking_id
GROUP BY b.customer_id
"""

_SCORES = """
SELECT customer_id, recency, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency {r_order}, customer_id ASC NULLS FIRST) AS INTEGER) AS r,
       CAST(ntile(5) OVER (ORDER BY frequency ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS INTEGER) AS f,
       CAST(ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS INTEGER) AS m
FROM ({metrics}) t
"""

RFM_SCORES_SQL = _SCORES.format(r_order="ASC NULLS FIRST", metrics=RFM_METRICS_SQL)
RFM_SCORES_FIXED_SQL = _SCORES.format(r_order="DESC NULLS FIRST", metrics=RFM_METRICS_SQL)

_SEGMENT_CASE = """CASE
  WHEN r BETWEEN 4 AND 5 AND f BETWEEN 4 AND 5 AND m BETWEEN 4 AND 5 THEN 'Champions'
  WHEN r BETWEEN 3 AND 5 AND f BETWEEN 3 AND 5 AND m BETWEEN 3 AND 5 THEN 'Loyal Customers'
  WHEN r BETWEEN 3 AND 5 AND f BETWEEN 3 AND 5 AND m BETWEEN 1 AND 3 THEN 'Potential Loyalists'
  WHEN r BETWEEN 3 AND 5 AND f BETWEEN 1 AND 2 AND m BETWEEN 1 AND 2 THEN 'Recent Customers'
  WHEN r BETWEEN 3 AND 5 AND f BETWEEN 1 AND 2 AND m BETWEEN 1 AND 5 THEN 'Promising'
  WHEN r BETWEEN 3 AND 5 AND f BETWEEN 2 AND 4 AND m BETWEEN 3 AND 5 THEN 'Customers Need Attention'
  WHEN r BETWEEN 2 AND 3 AND f BETWEEN 1 AND 3 AND m BETWEEN 1 AND 3 THEN 'About To Sleep'
  WHEN r BETWEEN 1 AND 2 AND f BETWEEN 2 AND 5 AND m BETWEEN 2 AND 5 THEN 'At Risk'
  WHEN r BETWEEN 1 AND 2 AND f BETWEEN 1 AND 5 AND m BETWEEN 3 AND 5 THEN 'Can''t Lose Them'
  WHEN r BETWEEN 1 AND 3 AND f BETWEEN 1 AND 5 AND m BETWEEN 1 AND 3 THEN 'Hibernating'
  WHEN r = 1 AND f BETWEEN 1 AND 5 AND m BETWEEN 1 AND 2 THEN 'Lost'
  ELSE 'Unclassified' END"""

RFM_CELLS_SQL = f"""
SELECT r, f, m, CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(m AS VARCHAR) AS rfm, count(*) AS rfm_count
FROM ({RFM_SCORES_SQL}) s
GROUP BY r, f, m
"""

RFM_SEGMENTS_SQL = f"""
SELECT customer_id, r, f, m, {_SEGMENT_CASE} AS rfm_segment FROM ({RFM_SCORES_SQL}) s
"""

RFM_SEGMENTS_FIXED_SQL = f"""
SELECT customer_id, r, f, m, {_SEGMENT_CASE} AS rfm_segment FROM ({RFM_SCORES_FIXED_SQL}) s
"""

_DISTRIBUTION = """
WITH seg AS ({per_segment}),
tot AS (SELECT sum(count) AS total FROM seg)
SELECT rfm_segment, count, CAST((2000 * count + total) // (2 * total) AS DOUBLE) / 10 AS percent FROM seg, tot
UNION ALL
SELECT 'Total', CAST(coalesce(sum(count), 0) AS BIGINT), 100.0 FROM seg
"""

RFM_DISTRIBUTION_SQL = _DISTRIBUTION.format(
    per_segment=f"SELECT {_SEGMENT_CASE} AS rfm_segment, count(*) AS count FROM ({RFM_CELLS_SQL}) c GROUP BY 1"
)

RFM_DISTRIBUTION_FIXED_SQL = _DISTRIBUTION.format(
    per_segment=f"SELECT rfm_segment, count(*) AS count FROM ({RFM_SEGMENTS_FIXED_SQL}) s GROUP BY 1"
)
