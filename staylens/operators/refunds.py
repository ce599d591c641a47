"""Refunds against the payments they give back: an audit for fraud, and revenue with each refund where it belongs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.text import trimmed
from staylens.operators.common import money


def _paid(payments: DataFrame) -> DataFrame:
    """Each payment once, with its month and its method in lower case."""
    return payments.dropDuplicates(["payment_id"]).select(
        "payment_id", "booking_id", "amount", F.col("payment_date").alias("day"),
        F.trunc("payment_date", "month").alias("month"), F.lower(trimmed("method")).alias("method"),
    )


def _linked(paid: DataFrame, refunds: DataFrame) -> DataFrame:
    """Each refund with its first filing and, as ``original_...``, the payment that this one names; NULL where either is unknown."""
    filed = refunds.groupBy("payment_id").agg(F.min(F.struct("refund_id", "reverses_payment_id")).alias("filed"))
    original = paid.where("amount > 0").select(*[F.col(c).alias(f"original_{c}") for c in paid.columns])
    return (
        paid.where("amount < 0").join(filed, "payment_id", "left")
        .withColumns({"refund_id": F.col("filed.refund_id"), "reverses": F.col("filed.reverses_payment_id")})
        .join(original, F.col("reverses") == F.col("original_payment_id"), "left")
    )


def refund_audit(payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Every refund paid out, checked against the payment it gives back.

    ``refunded`` is what all refunds of the same payment add up to. ``finding``
    is the first that holds: not filed, no payment, other booking, too early (paid
    out before the payment came), too much, or fine. Of several filings the one
    with the smallest id counts.
    """
    linked = _linked(_paid(payments), refunds)
    given_back = linked.where("original_payment_id IS NOT NULL").groupBy(F.col("original_payment_id").alias("given")).agg(
        (-F.sum("amount")).cast("decimal(38,2)").alias("refunded")
    )
    same_booking = F.coalesce(F.col("booking_id") == F.col("original_booking_id"), F.lit(False))
    finding = (
        F.when(F.col("refund_id").isNull(), "not filed").when(F.col("original_payment_id").isNull(), "no payment")
        .when(~same_booking, "other booking").when(F.col("day") < F.col("original_day"), "too early")
        .when(F.col("refunded") > F.col("original_amount"), "too much").otherwise("fine")
    )
    return linked.join(given_back, F.col("original_payment_id") == F.col("given"), "left").select(
        "payment_id", "amount", "refund_id", F.col("original_payment_id").alias("original_id"), "original_amount", "refunded", finding.alias("finding")
    )


def revenue_by_payment_month(payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Money received per month and method of payment, less the refunds of payments received then.

    A refund counts in the month and method of the payment it gives back. Where
    that is unknown it counts in its own, and under ``unlinked`` too.
    """
    paid = _paid(payments)
    received = paid.select("month", "method", F.when(F.col("amount") > 0, F.col("amount")).alias("received"))
    linked, known = _linked(paid, refunds), F.col("original_payment_id").isNotNull()
    taken_off = linked.select(
        *[F.when(known, F.col(f"original_{c}")).otherwise(F.col(c)).alias(c) for c in ("month", "method")],
        (-F.col("amount")).alias("refunded"), F.when(~known, -F.col("amount")).alias("unlinked"),
    )
    names = ["received", "refunded", "unlinked"]
    summed = received.unionByName(taken_off, allowMissingColumns=True).groupBy("month", "method").agg(*[F.sum(c).alias(c) for c in names])
    return summed.select("month", "method", *[money(c).alias(c) for c in names]).withColumn(
        "net_revenue", (F.col("received") - F.col("refunded")).cast("decimal(38,2)")
    )
