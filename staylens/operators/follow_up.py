"""Work lists for the operations, reservation and fraud teams.

Each list explains or completes what a review rule found: what a payment
after a cancellation was for, why a payment came before its booking, which
stays never got a final status, which cards many guests share, and which
accounts belong to one guest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import CANCELLED, CONFIRMED, PENDING, is_status, status_code
from staylens.functions.text import trimmed
from staylens.operators.anomalies import DEFAULT_AS_OF, late_payments, paid_before_created, same_dates
from staylens.operators.common import money, paid_per_booking
from staylens.operators.status import latest_changes, valid_changes


def cancelled_payment_purpose(bookings: DataFrame, payments: DataFrame, service_usage: DataFrame) -> DataFrame:
    """What each payment after check-in of a Cancelled booking was for.

    purpose is refund for a negative amount and NULL for none. Other payments
    are compensation if the booking used no service, services if all such
    payments of the booking together (late_paid) are covered by what it spent
    on services, else error.
    """
    late = late_payments(payments, bookings, CANCELLED).dropDuplicates(["payment_id"])
    late_paid = late.where(F.col("amount") > 0).groupBy("booking_id").agg(F.sum("amount").alias("late_paid"))
    usage = service_usage.groupBy("booking_id").agg(F.sum("total_price").alias("spent"), F.lit(True).alias("used"))
    return (
        late.select("payment_id", "booking_id", "amount")
        .join(late_paid, "booking_id", "left")
        .join(usage, "booking_id", "left")
        .withColumns({"late_paid": money("late_paid"), "service_spend": money("spent")})
        .select(
            "payment_id",
            "booking_id",
            "amount",
            "late_paid",
            "service_spend",
            F.when(F.col("amount") < 0, "refund")
            .when(F.col("amount").isNull() | (F.col("amount") == 0), F.lit(None))
            .when(F.col("used").isNull(), "compensation")
            .when(F.col("late_paid") <= F.col("service_spend"), "services")
            .otherwise("error")
            .alias("purpose"),
        )
    )


def _unpaid_stays(stays: DataFrame, days: DataFrame) -> DataFrame:
    """For each ``customer_id`` and ``day`` of ``days`` how many of the guest's ``stays`` were over and unpaid then.

    A stay is unpaid from its check-out to the day of its first payment. It
    adds one on the former day and takes it off after the latter, so the sum
    so far is the number on any day. A guest has at most one row a day in
    that sum, however many bookings it has.
    """
    changes = stays.where(F.col("first_paid").isNull() | (F.col("first_paid") >= F.col("check_out"))).select(
        "customer_id",
        F.inline(
            F.array(
                F.struct(F.col("check_out").alias("day"), F.lit(1).alias("more")),
                F.struct(F.date_add("first_paid", 1).alias("day"), F.lit(-1).alias("more")),
            )
        ),
    )
    per_day = (
        changes.where(F.col("day").isNotNull())
        .unionByName(days.withColumn("more", F.lit(0)))
        .groupBy("customer_id", "day")
        .agg(F.sum("more").alias("more"))
    )
    so_far = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("customer_id", "day", F.sum("more").over(so_far).alias("unpaid"))


def early_payment_causes(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Why each payment is dated before its booking was created.

    It may belong to another stay of the guest that was over but unpaid on
    that day (unpaid_stays counts them), or fall on the day before, around
    the daily cut-off; otherwise it is unexplained.
    """
    first_paid = (
        payments.where((F.col("amount") > 0) & F.col("booking_id").isNotNull())
        .groupBy("booking_id")
        .agg(F.min("payment_date").alias("first_paid"))
    )
    stayed = is_status("status", CONFIRMED) & F.coalesce(F.col("check_out") > F.col("check_in"), F.lit(False))
    stays = bookings.where(stayed & F.col("customer_id").isNotNull()).join(first_paid, "booking_id", "left")
    early = paid_before_created(payments, bookings).dropDuplicates(["payment_id"]).withColumnRenamed("payment_date", "day")
    unpaid = _unpaid_stays(stays, early.where(F.col("customer_id").isNotNull()).select("customer_id", "day"))
    own = stayed & (F.col("check_out") <= F.col("day")) & F.coalesce(F.col("first_paid") >= F.col("day"), F.lit(True))
    days_early = F.datediff("created_day", "day")
    return (
        early.join(first_paid, "booking_id", "left")
        .join(unpaid, ["customer_id", "day"], "left")
        .withColumn("unpaid_stays", F.coalesce(F.col("unpaid") - own.cast("int"), F.lit(0)).cast("bigint"))
        .select(
            "payment_id",
            "booking_id",
            F.col("day").alias("payment_date"),
            days_early.alias("days_early"),
            "unpaid_stays",
            F.when(F.col("unpaid_stays") > 0, "unpaid stay")
            .when(days_early == 1, "cut-off")
            .otherwise("unexplained")
            .alias("cause"),
        )
    )


def unsettled_stays(
    bookings: DataFrame,
    booking_changes: DataFrame,
    payments: DataFrame,
    service_usage: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Stays that were over before ``as_of`` and are still Pending, with the evidence for their final status.

    The status is the current one after all changes. Bookings with the same
    dates are over as well, so everything starts from the stays that are over.
    """
    over = bookings.where(F.col("check_out") < F.lit(as_of))
    pending = (
        over.join(latest_changes(valid_changes(booking_changes)), "booking_id", "left")
        .where(F.coalesce("last.status", status_code("status")) == PENDING)
        .select("booking_id", "room_id", "check_in", "check_out", F.col("last.changed_at").alias("status_changed_at"))
    )
    used = service_usage.where(F.col("quantity") > 0).select("booking_id", F.lit(True).alias("used")).distinct()
    return (
        pending.join(paid_per_booking(payments), "booking_id", "left")
        .join(used, "booking_id", "left")
        .join(same_dates(over), ["room_id", "check_in", "check_out"], "left")
        .select(
            "booking_id",
            "room_id",
            "check_in",
            "check_out",
            "status_changed_at",
            F.datediff(F.lit(as_of), "check_out").alias("days_over"),
            money("paid").alias("paid"),
            F.coalesce("used", F.lit(False)).alias("used_services"),
            F.col("same_dates").isNotNull().alias("double_booked"),
        )
    )


def shared_cards(bookings: DataFrame, payments: DataFrame, more_than: int = 3) -> DataFrame:
    """Cards that paid for the bookings of more than ``more_than`` guests.

    A card is known by its digits. Masked numbers, which many cards share,
    and others with anything but digits, spaces and dashes are left out.
    Payments are summed per card and booking, then per card and guest, so no
    distinct count has to hold a busy card's bookings.
    """
    digits = F.translate("card_number", " -", "")
    per_booking = (
        payments.where(F.col("booking_id").isNotNull())
        .select("payment_id", "booking_id", "amount", "payment_date", digits.alias("card_number"))
        .where((F.col("card_number") != "") & (F.translate("card_number", "0123456789", "") == ""))
        .dropDuplicates(["payment_id"])
        .groupBy("card_number", "booking_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").alias("total_paid"),
            F.min("payment_date").alias("first_used"),
            F.max("payment_date").alias("last_used"),
        )
        .withColumn("bookings", F.lit(1))
    )
    summed = [
        F.sum("bookings").alias("bookings"),
        F.sum("payments").alias("payments"),
        F.sum("total_paid").cast("decimal(38,2)").alias("total_paid"),
        F.min("first_used").alias("first_used"),
        F.max("last_used").alias("last_used"),
    ]
    return (
        per_booking.join(bookings.select("booking_id", "customer_id"), "booking_id")
        .groupBy("card_number", "customer_id")
        .agg(*summed)
        .groupBy("card_number")
        .agg(F.count("customer_id").alias("guests"), *summed)
        .where(F.col("guests") > more_than)
    )


def guest_accounts(customers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Which accounts belong to one guest: those with the same email and full name, but for case and outer white space.

    guest_id is the smallest customer_id of the guest, accounts and
    guest_bookings count over all of its accounts. An account without an
    email is a guest of its own.
    """
    booked = bookings.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("own"))
    accounts = (
        customers.select(
            "customer_id",
            F.nullif(F.lower(trimmed("email")), F.lit("")).alias("email"),
            F.lower(trimmed("full_name")).alias("full_name"),
        )
        .join(booked, "customer_id", "left")
        .withColumn("own", F.coalesce("own", F.lit(0)))
    )
    guests = (
        accounts.where(F.col("email").isNotNull())
        .groupBy("email", "full_name")
        .agg(F.min("customer_id").alias("guest_id"), F.count(F.lit(1)).alias("accounts"), F.sum("own").alias("guest_bookings"))
        .where(F.col("accounts") > 1)
    )
    return accounts.join(guests, ["email", "full_name"], "left").select(
        "customer_id",
        F.coalesce("guest_id", "customer_id").alias("guest_id"),
        F.coalesce("accounts", F.lit(1)).cast("bigint").alias("accounts"),
        F.coalesce("guest_bookings", "own").alias("guest_bookings"),
    )
