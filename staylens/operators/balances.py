"""What guests owe, settled from what they paid, oldest debt first.

A guest's debts laid end to end, and likewise the payments, divide the same line
of money. Each stretch between two ends, of either kind, is money of one payment
that settles one debt: those that end next. So payments find their debts by
sorting ends, without pairing them. Running totals and searches work on days
and on stretches of the line first, so that a guest who holds a large part of
all bookings is shared out between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.rates import nightly_rates

STRETCH = 1_000_000  # money that one task looks at together for one guest
_MONEY = "decimal(38,2)"


def _debts(bookings: DataFrame, rooms: DataFrame, refunds: DataFrame, room_rates: DataFrame) -> DataFrame:
    """What each booking of a known guest costs: its nights at the rates offered, and refunds paid out."""
    nights = nightly_rates(bookings, room_rates).groupBy("booking_id").agg(
        F.sum("nightly_rate").alias("rated"), F.count_if(F.col("nightly_rate").isNull()).alias("unrated")
    )
    refunds = refunds.groupBy("booking_id").agg((-F.sum("amount")).alias("refunded"))
    amount = (
        F.coalesce("rated", F.lit(0)) + F.coalesce(F.col("unrated") * F.col("price_per_night"), F.lit(0)) + F.coalesce("refunded", F.lit(0))
    )
    return (
        bookings.where("customer_id IS NOT NULL").select("customer_id", "booking_id", "room_id", F.col("check_in").alias("day"))
        .join(rooms.select("room_id", "price_per_night"), "room_id", "left")
        .join(nights, "booking_id", "left").join(refunds, "booking_id", "left")
        .select("customer_id", "day", "booking_id", amount.cast(_MONEY).alias("amount"))
    )


def _ends(amounts: DataFrame, key: str) -> DataFrame:
    """Where each amount ends when a guest's amounts are added up by day and ``key``; NULL without a day.

    Running totals within a day and the totals of days come from one shuffle of
    the amounts. The join is a left join, as an inner join would filter only one
    of these two uses and Spark would then shuffle the amounts for each.
    """
    day = Window.partitionBy("customer_id", "day").orderBy(key)
    so_far = amounts.select(
        "customer_id", "day", key, F.sum("amount").over(day).alias("so_far"), F.lead(F.lit(1)).over(day).isNull().alias("closes_day")
    )
    guest = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = so_far.where("closes_day").select("customer_id", "day", F.coalesce(F.sum("so_far").over(guest), F.lit(0)).alias("before"))
    return so_far.join(days, ["customer_id", "day"], "left").select(
        "customer_id", (F.col("before") + F.col("so_far")).cast(_MONEY).alias("end"), key
    )


def settled_balances(
    bookings: DataFrame, rooms: DataFrame, payments: DataFrame, room_rates: DataFrame, stretch: int = STRETCH
) -> DataFrame:
    """Which payment settles how much of which debt of the same guest.

    A booking's debt is its nights at the rate offered at the time, else at the
    room's price, plus refunds paid out for it. Debts are settled by check-in,
    payments used by date, ties by id, whatever booking a payment was made for.
    What stays unpaid has no ``payment_id``, what is left over no ``booking_id``.
    Re-delivered payments count once. Bookings without a guest are left out.
    """
    payments = payments.select("payment_id", "booking_id", "amount", F.col("payment_date").alias("day"))
    refunds, paid = (payments.where(kind).dropDuplicates(["payment_id"]) for kind in ("amount < 0", "amount > 0"))
    debts = _debts(bookings, rooms, refunds, room_rates).where("amount > 0")
    guests = bookings.where("customer_id IS NOT NULL").select("booking_id", "customer_id")
    credits = paid.join(guests, "booking_id").select("customer_id", "day", "payment_id", "amount")
    ends = _ends(debts, "booking_id").unionByName(_ends(credits, "payment_id"), allowMissingColumns=True)
    ids = ["booking_id", "payment_id"]

    # From the last end of a stretch back to its first: the end before each, and the nearest debt and payment that end there or later.
    inside = Window.partitionBy("customer_id", "stretch").orderBy(F.desc("end"))
    found = ends.withColumn("stretch", F.floor(F.col("end") / stretch)).select(
        "customer_id", "stretch", "end", F.lead("end").over(inside).alias("start"),
        *[F.last(c, ignorenulls=True).over(inside).alias(c) for c in ids],
    )
    # The same for whole stretches, for what lies beyond the borders of each.
    guest = Window.partitionBy("customer_id").orderBy(F.desc("stretch"))
    stretches = found.groupBy("customer_id", "stretch").agg(F.max("end").alias("last"), *[F.min_by(c, "end").alias(c) for c in ids])
    around = stretches.select(
        "customer_id", "stretch", F.lead("last").over(guest).alias("before"),
        *[F.last(c, ignorenulls=True).over(guest.rowsBetween(Window.unboundedPreceding, -1)).alias(f"later_{c}") for c in ids],
    )
    start = F.coalesce("start", "before", F.lit(0))
    settled = found.join(around, ["customer_id", "stretch"], "left").select(
        "customer_id", *[F.coalesce(c, f"later_{c}").alias(c) for c in ids], (F.col("end") - start).cast(_MONEY).alias("settled")
    )
    return settled.where("settled > 0")  # a debt and a payment that end together are one row
