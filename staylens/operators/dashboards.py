"""Tables for BI tools: one row per booking, and revenue by month and room type.

Payments and service usage are summed per booking before they meet the
bookings, so no join multiplies rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import CANCELLED, CONFIRMED, is_status, season, utc_date
from staylens.operators.anomalies import DEFAULT_AS_OF, anomaly_flags
from staylens.operators.common import money, paid_per_booking, room_types, spent_per_booking
from staylens.operators.status import booking_status_merge


def booking_facts(
    customers: DataFrame,
    rooms: DataFrame,
    bookings: DataFrame,
    payments: DataFrame,
    service_usage: DataFrame,
    booking_changes: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Every booking with its guest, room type, current status, money and review flag.

    customer_id and room_type are NULL if the extract does not know them;
    nights is NULL for a stay without a night; lead_days is negative if the
    booking was made after its check-in. ``flagged`` tells whether one of the
    review rules holds as of ``as_of``.
    """
    known = customers.select("customer_id", F.col("customer_id").alias("known_customer"))
    # The joins on guest and room come first: their busy keys can be split, as the next join deals the rows out anew.
    described = (
        bookings.select("booking_id", "customer_id", "room_id", "check_in", "check_out", "created_at")
        .join(known, "customer_id", "left")
        .join(room_types(rooms).select("room_id", "room_type"), "room_id", "left")
    )
    status = booking_status_merge(bookings, booking_changes).select("booking_id", "status")
    flagged = anomaly_flags(bookings, payments, as_of).select("booking_id", F.lit(True).alias("flagged"))
    return (
        described.join(status, "booking_id")
        .join(paid_per_booking(payments), "booking_id", "left")
        .join(spent_per_booking(service_usage), "booking_id", "left")
        .join(flagged, "booking_id", "left")
        .select(
            "booking_id",
            F.col("known_customer").alias("customer_id"),
            "room_type",
            "status",
            "check_in",
            season("check_in").alias("season"),
            F.when(F.col("check_out") > F.col("check_in"), F.datediff("check_out", "check_in")).alias("nights"),
            F.datediff("check_in", utc_date("created_at")).alias("lead_days"),
            money("paid").alias("room_paid"),
            money("spent").alias("service_spend"),
            F.coalesce("flagged", F.lit(False)).alias("flagged"),
        )
    )


def revenue_dashboard(
    rooms: DataFrame, bookings: DataFrame, payments: DataFrame, service_usage: DataFrame
) -> DataFrame:
    """Bookings, guests, nights and revenue per arrival month and room type, with all subtotals.

    room_type All stands for all types and month NULL for all months. Guests
    are distinct in every row, so the subtotals are not sums of the others.
    Bookings are first summed per guest, month and type, so the four groupings
    read those few rows instead of every booking.
    """
    nights = F.when(
        is_status("status", CONFIRMED) & (F.col("check_out") > F.col("check_in")), F.datediff("check_out", "check_in")
    )
    per_guest = (
        bookings.select("booking_id", "customer_id", "room_id", "check_in", "check_out", "status")
        .join(room_types(rooms).select("room_id", "room_type"), "room_id", "left")
        .join(paid_per_booking(payments), "booking_id", "left")
        .join(spent_per_booking(service_usage), "booking_id", "left")
        .groupBy(
            F.trunc("check_in", "month").alias("month"),
            F.coalesce("room_type", F.lit("Unknown")).alias("room_type"),
            "customer_id",
        )
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.count_if(is_status("status", CANCELLED)).alias("cancelled"),
            F.sum(nights).alias("nights"),
            F.sum("paid").alias("paid"),
            F.sum("spent").alias("spent"),
        )
    )
    totals = per_guest.cube("month", "room_type").agg(
        F.grouping("room_type").alias("all_types"),
        F.sum("bookings").alias("bookings"),
        F.sum("cancelled").alias("cancelled"),
        F.count_distinct("customer_id").alias("guests"),
        F.coalesce(F.sum("nights"), F.lit(0)).alias("room_nights"),
        F.sum("paid").alias("paid"),
        F.sum("spent").alias("spent"),
    )
    return totals.select(
        "month",
        F.when(F.col("all_types") == 1, "All").otherwise(F.col("room_type")).alias("room_type"),
        "bookings",
        "cancelled",
        "guests",
        "room_nights",
        money("paid").alias("room_revenue"),
        money("spent").alias("service_revenue"),
    )


# Reference SQL (DuckDB) for the tables above, over views named after the extracts.

_PAID = "(SELECT booking_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY booking_id)"
_SPENT = "(SELECT booking_id, sum(total_price) AS spent FROM service_usage GROUP BY booking_id)"

REVENUE_DASHBOARD_SQL = f"""
WITH b AS (
  SELECT date_trunc('month', b.check_in)::DATE AS m,
         coalesce(upper(left(trim(r.room_type), 1)) || lower(substr(trim(r.room_type), 2)), 'Unknown') AS t,
         lower(trim(b.status)) AS s, b.customer_id, b.check_out - b.check_in AS n, p.paid, u.spent
  FROM bookings b LEFT JOIN rooms r ON r.room_id = b.room_id
  LEFT JOIN {_PAID} p ON p.booking_id = b.booking_id
  LEFT JOIN {_SPENT} u ON u.booking_id = b.booking_id
)
SELECT m, CASE WHEN grouping(t) = 1 THEN 'All' ELSE t END, count(*), count(*) FILTER (s IN ('cancelled', 'canceled')),
       count(DISTINCT customer_id), coalesce(sum(n) FILTER (s = 'confirmed' AND n > 0), 0),
       coalesce(sum(paid), 0), coalesce(sum(spent), 0)
FROM b GROUP BY CUBE (m, t)
"""
