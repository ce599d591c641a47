"""Small building blocks shared by several reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import CONFIRMED, is_status, room_type_label


def room_types(rooms: DataFrame) -> DataFrame:
    """rooms with the display form of room_type: room_id, room_type, price_per_night."""
    return rooms.select("room_id", room_type_label("room_type").alias("room_type"), "price_per_night")


def confirmed(bookings: DataFrame) -> DataFrame:
    """Bookings whose status is Confirmed, trimmed and ignoring case."""
    return bookings.where(is_status("status", CONFIRMED))


def paid_per_booking(payments: DataFrame) -> DataFrame:
    """``booking_id`` and ``paid``: the sum of its payments, re-delivered copies once and refunds subtracted."""
    return (
        payments.where(F.col("booking_id").isNotNull())
        .select("payment_id", "booking_id", "amount")
        .dropDuplicates(["payment_id"])
        .groupBy("booking_id")
        .agg(F.sum("amount").alias("paid"))
    )


def spent_per_booking(service_usage: DataFrame) -> DataFrame:
    """``booking_id`` and ``spent``: the sum of its service usage, NULL if no row has a price."""
    return service_usage.groupBy("booking_id").agg(F.sum("total_price").alias("spent"))


def money(column: str):
    """A sum of money, 0 where nothing was summed."""
    return F.coalesce(F.col(column), F.lit(0)).cast("decimal(38,2)")


def one_row(df: DataFrame) -> DataFrame:
    """Mark a single-row aggregate for broadcasting: its size is one row by construction."""
    return F.broadcast(df)


def known_customer(ids: DataFrame, customers: DataFrame, column: str = "customer_id") -> DataFrame:
    """Replace ids that are not in customers by NULL.

    ``ids`` is expected to be aggregated per id already, so the join sees at
    most one row per customer on each side and a customer holding a large
    share of all bookings cannot skew it.
    """
    keys = customers.select(F.col("customer_id").alias("_known_id")).where(F.col("_known_id").isNotNull())
    return (
        ids.join(keys, ids[column] == keys["_known_id"], "left")
        .withColumn(column, F.col("_known_id"))
        .drop("_known_id")
    )


def status_flags(status_col: str = "status"):
    """Column expressions counting the three recognized statuses."""
    from staylens.functions import CANCELLED, PENDING

    return {
        "confirmed": is_status(status_col, CONFIRMED),
        "pending": is_status(status_col, PENDING),
        "cancelled": is_status(status_col, CANCELLED),
    }
