"""What each customer segment is like, and which service to offer each customer next.

Both reports take the customers' RFM segments (``customer_id``,
``rfm_segment``). Bookings are summed per customer before they meet the
segments, so a customer with very many bookings is one row of that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import CANCELLED, is_status
from staylens.functions.text import trimmed
from staylens.operators.common import money, paid_per_booking, room_types, spent_per_booking


def _most(counts: DataFrame, amount: str, value: str, *more: str) -> DataFrame:
    """Of each segment the ``value`` with the largest ``amount``, the smallest one if several have it, and ``more`` of its row."""
    best = F.min(F.struct((-F.col(amount)).alias("_least"), value, *more)).alias("_best")
    return counts.groupBy("rfm_segment").agg(best).select("rfm_segment", *[f"_best.{c}" for c in (value, *more)])


def segment_profile(
    segments: DataFrame,
    bookings: DataFrame,
    payments: DataFrame,
    rooms: DataFrame,
    services: DataFrame,
    service_usage: DataFrame,
) -> DataFrame:
    """Size, spend, cancellations, usual room type and favourite service of each segment that has customers.

    Rooms and services that the extract does not know do not compete for
    usual and favourite. Customers without an id are left out.
    """
    members = segments.where(F.col("customer_id").isNotNull()).select("customer_id", "rfm_segment")
    booked = bookings.where(F.col("customer_id").isNotNull())
    totals = (
        booked.select("booking_id", "customer_id", "status")
        .join(paid_per_booking(payments), "booking_id", "left")
        .join(spent_per_booking(service_usage), "booking_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.count_if(is_status("status", CANCELLED)).alias("cancelled"),
            F.sum("paid").alias("paid"),
            F.sum("spent").alias("spent"),
        )
        .join(members, "customer_id")
        .groupBy("rfm_segment")
        .agg(F.count(F.lit(1)).alias("customers"), *[F.sum(c).alias(c) for c in ("bookings", "cancelled", "paid", "spent")])
    )
    types = (
        booked.join(room_types(rooms).where(F.col("room_type").isNotNull()).select("room_id", "room_type"), "room_id")
        .groupBy("customer_id", "room_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(members, "customer_id")
        .groupBy("rfm_segment", "room_type")
        .agg(F.sum("n").alias("n"))
    )
    used = (
        service_usage.where(F.col("quantity").isNotNull())
        .groupBy("booking_id", "service_id")
        .agg(F.sum("quantity").alias("n"))
        .join(booked.select("booking_id", "customer_id"), "booking_id")
        .groupBy("customer_id", "service_id")
        .agg(F.sum("n").alias("n"))
        .join(members, "customer_id")
        .groupBy("rfm_segment", "service_id")
        .agg(F.sum("n").alias("n"))
        .join(services.select("service_id", "service_name"), "service_id")
    )
    return (
        totals.join(_most(types, "n", "room_type"), "rfm_segment", "left")
        .join(_most(used, "n", "service_id", "service_name"), "rfm_segment", "left")
        .select(
            "rfm_segment",
            "customers",
            "bookings",
            (F.col("cancelled") * 100.0 / F.col("bookings")).alias("cancellation_rate"),
            money("paid").alias("room_spend"),
            money("spent").alias("service_spend"),
            F.col("room_type").alias("usual_room_type"),
            F.col("service_id").alias("top_service_id"),
            F.col("service_name").alias("top_service"),
        )
    )


def used_services(bookings: DataFrame, services: DataFrame, service_usage: DataFrame) -> DataFrame:
    """Each ``customer_id`` and ``service`` (its name, trimmed and in lower case) that the customer has used."""
    names = services.select("service_id", F.lower(trimmed("service_name")).alias("service"))
    return (
        service_usage.where(F.col("quantity") > 0)
        .select("booking_id", "service_id")
        .distinct()
        .join(names, "service_id")
        .join(bookings.where(F.col("customer_id").isNotNull()).select("booking_id", "customer_id"), "booking_id")
        .select("customer_id", "service")
        .distinct()
    )


def personal_offers(segments: DataFrame, bookings: DataFrame, services: DataFrame, service_usage: DataFrame) -> DataFrame:
    """For each customer the service that most customers of the same segment use and this customer has not tried.

    Both offer and segment_users, the number of those customers, are NULL if
    the segment uses nothing new to the customer. The hotel's services are a
    short list, so a customer's services and a segment's ranking are arrays.
    """
    members = segments.where(F.col("customer_id").isNotNull()).select("customer_id", "rfm_segment")
    used = used_services(bookings, services, service_usage)
    ranking = (
        used.join(members, "customer_id")
        .groupBy("rfm_segment", "service")
        .agg(F.count(F.lit(1)).alias("users"))
        .groupBy("rfm_segment")
        .agg(F.array_sort(F.collect_list(F.struct((-F.col("users")).alias("less"), "service"))).alias("ranking"))
    )
    own = used.groupBy("customer_id").agg(F.collect_set("service").alias("own"))
    new = F.filter("ranking", lambda x: ~F.array_contains(F.coalesce("own", F.array().cast("array<string>")), x["service"]))
    return (
        members.join(own, "customer_id", "left")
        .join(ranking, "rfm_segment", "left")
        .withColumn("best", F.get(new, F.lit(0)))
        .select("customer_id", "rfm_segment", F.col("best.service").alias("offer"), (-F.col("best.less")).alias("segment_users"))
    )
