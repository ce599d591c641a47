"""Review rules for suspicious payments and bookings.

These reports feed the fraud and front-desk teams: payments after check-in
on bookings that never went ahead, payments dated before the booking
existed, guests and rooms booked twice, and stays that collide in one room.
Payments and service usage are always aggregated per booking before they
meet the bookings table, so a booking with many rows, or a guest with many
bookings, never multiplies the rows of a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import CANCELLED, PENDING, is_status, status_code, status_key, utc_date

DEFAULT_AS_OF = dt.date(2025, 2, 11)


def late_payments(payments: DataFrame, bookings: DataFrame, *statuses: str) -> DataFrame:
    """Payments dated strictly after check-in on bookings with one of ``statuses``, with amount, check_in and status."""
    chosen = bookings.where(is_status("status", *statuses)).select(
        "booking_id", "check_in", status_code("status").alias("status")
    )
    return (
        payments.where(F.col("booking_id").isNotNull())
        .select("booking_id", "payment_id", "payment_date", "amount")
        .join(chosen, "booking_id")
        .where(F.col("payment_date") > F.col("check_in"))
    )


def late_unconfirmed_payments(
    payments: DataFrame, bookings: DataFrame, statuses: tuple[str, ...] = (CANCELLED, PENDING)
) -> DataFrame:
    """Payments dated strictly after check-in on bookings with one of ``statuses``.

    One row per payments row (re-delivered copies repeat); status is shown
    in its display form.
    """
    return late_payments(payments, bookings, *statuses).select(
        "booking_id", "payment_id", "check_in", "payment_date", "status"
    )


def payments_after_cancellation(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Payments after a Cancelled booking's check-in, standing in for its unknown cancellation date."""
    return late_unconfirmed_payments(payments, bookings, statuses=(CANCELLED,))


def duplicate_guest_bookings(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Guests holding more than one booking with the same check-in and check-out.

    Bookings are grouped first and only the repeated groups are checked
    against customers, so the join never sees a frequent guest's bookings.
    """
    groups = (
        bookings.groupBy("customer_id", "check_in", "check_out")
        .agg(F.count(F.lit(1)).alias("booking_count"))
        .where(F.col("booking_count") > 1)
    )
    return groups.join(customers.select("customer_id"), "customer_id", "left_semi").select(
        "customer_id", "booking_count"
    )


def repeated_card_payments(payments: DataFrame, bookings: DataFrame, more_than: int = 3) -> DataFrame:
    """Cards used more than ``more_than`` times for one booking, as the card text is stored."""
    used = (
        payments.where(F.col("card_number").isNotNull() & F.col("booking_id").isNotNull())
        .groupBy("booking_id", "card_number")
        .agg(F.count(F.lit(1)).alias("card_used_count"))
        .where(F.col("card_used_count") > more_than)
    )
    return used.join(bookings.select("booking_id"), "booking_id", "left_semi").select(
        "booking_id", "card_number", "card_used_count"
    )


def _payments_per_booking(payments: DataFrame) -> DataFrame:
    """Payment rows, amount total and date range per booking (map-side combined)."""
    return (
        payments.where(F.col("booking_id").isNotNull())
        .groupBy("booking_id")
        .agg(
            F.count(F.lit(1)).alias("payment_rows"),
            F.sum("amount").alias("paid"),
            F.min("payment_date").alias("first_payment"),
            F.max("payment_date").alias("last_payment"),
        )
    )


def _no_show(bookings: DataFrame, customers: DataFrame, payments: DataFrame, count_rows: bool, more_than: int):
    cancelled = bookings.where(is_status("status", CANCELLED)).select(
        "booking_id", "customer_id", "check_in", "check_out"
    )
    paid = cancelled.join(_payments_per_booking(payments), "booking_id")
    counted = F.sum("payment_rows") if count_rows else F.count(F.lit(1))
    per_customer = (
        paid.groupBy("customer_id")
        .agg(
            F.sum("paid").cast("decimal(38,2)").alias("total_paid"),
            F.min("check_in").alias("first_check_in"),
            F.max("check_out").alias("last_check_out"),
            counted.cast("bigint").alias("cancelled_count"),
        )
        .where(F.col("cancelled_count") > more_than)
    )
    return per_customer.join(customers.select("customer_id"), "customer_id", "left_semi")


def no_show_customers(bookings: DataFrame, customers: DataFrame, payments: DataFrame, more_than: int = 3) -> DataFrame:
    """Customers with more than ``more_than`` payment rows on Cancelled bookings, as originally written.

    One booking paid in four parts counts four times here;
    ``no_show_customers_fixed`` counts bookings.
    """
    return _no_show(bookings, customers, payments, True, more_than)


def no_show_customers_fixed(
    bookings: DataFrame, customers: DataFrame, payments: DataFrame, more_than: int = 3
) -> DataFrame:
    """Customers with more than ``more_than`` paid Cancelled bookings, counting bookings."""
    return _no_show(bookings, customers, payments, False, more_than)


def cancelled_service_usage(bookings: DataFrame, service_usage: DataFrame) -> DataFrame:
    """Cancelled bookings that still used services, plus one Summary row.

    In the Summary row customer_id holds the number of distinct customers
    and booking_id the number of bookings listed; it exists even when no
    booking is listed.
    """
    usage = service_usage.groupBy("booking_id").agg(F.sum("quantity").alias("total_quantity"))
    detail = (
        bookings.where(is_status("status", CANCELLED))
        .select("booking_id", "customer_id")
        .join(usage, "booking_id")
        .where(F.col("total_quantity") > 0)
        .select(
            F.lit("Detailed").alias("type"),
            "customer_id",
            "booking_id",
            F.col("total_quantity").cast("bigint").alias("total_quantity"),
        )
    )
    summary = detail.agg(
        F.lit("Summary").alias("type"),
        F.count_distinct("customer_id").cast("bigint").alias("customer_id"),
        F.count(F.lit(1)).cast("bigint").alias("booking_id"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
    )
    return summary.unionByName(detail)


def paid_before_created(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Payments dated before the day (UTC) their booking was created, with the columns of the booking."""
    created = bookings.withColumn("created_day", utc_date("created_at"))
    return (
        payments.where(F.col("booking_id").isNotNull())
        .select("booking_id", "payment_id", "payment_date", "amount")
        .join(created, "booking_id")
        .where(F.col("payment_date") < F.col("created_day"))
    )


def payments_before_booking_rows(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Payments dated before the calendar day (UTC) their booking was created, for staff review."""
    return paid_before_created(payments, bookings).select(
        "booking_id", "payment_id", "created_at", "payment_date", "amount"
    )


def payments_before_booking(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """How many payments predate their booking, as rows and as distinct bookings."""
    return paid_before_created(payments, bookings).agg(
        F.count(F.lit(1)).cast("bigint").alias("flagged_rows"),
        F.count_distinct("booking_id").cast("bigint").alias("distinct_bookings"),
    )


def _cancelled_before(as_of: dt.date):
    return is_status("status", CANCELLED) & (F.col("check_in") <= F.lit(as_of))


def cancelled_check_ins(bookings: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cancelled bookings whose check-in day has passed by ``as_of``: guests who may have stayed anyway."""
    return bookings.where(_cancelled_before(as_of)).select("booking_id", "customer_id", "room_id", "check_in")


def clean_bookings(bookings: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Bookings without the Cancelled ones whose check-in has passed by ``as_of``.

    Values are unchanged and rows with a NULL status are kept. The filter is
    a plain row predicate, so it runs inside the scan stage.
    """
    return bookings.where(~_cancelled_before(as_of)).select(
        "booking_id",
        "customer_id",
        "room_id",
        "check_in",
        "check_out",
        "status",
        "created_at",
        "special_request",
    )


def double_bookings(bookings: DataFrame) -> DataFrame:
    """Rooms booked more than once for identical dates, with the number of distinct statuses."""
    return (
        bookings.where(F.col("check_out").isNotNull())
        .groupBy("room_id", "check_in", "check_out")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("booking_count"),
            F.count_distinct(status_key("status")).cast("bigint").alias("status_count"),
        )
        .where(F.col("booking_count") > 1)
    )


def _stays(bookings: DataFrame) -> DataFrame:
    """Bookings that occupy at least one night (any status)."""
    return bookings.where(F.col("check_out") > F.col("check_in")).select(
        "booking_id", "room_id", "check_in", "check_out"
    )


def overlapping_stays(bookings: DataFrame) -> DataFrame:
    """Pairs of bookings of one room whose stays share at least one night.

    The first night two overlapping stays share is the later check-in, and
    it is a night of the earlier stay. So every stay's nights are joined to
    the stays that *start* on that night in the same room, on the key
    (room_id, date). Each overlapping pair is produced exactly once and no
    non-overlapping pair is ever produced: the work grows with the answer,
    not with the square of a room's bookings, and the join key spreads even
    a very busy room over its dates.
    """
    stays = _stays(bookings)
    nights = stays.select(
        F.col("booking_id").alias("id_a"),
        "room_id",
        F.col("check_in").alias("in_a"),
        F.col("check_out").alias("out_a"),
        F.explode(F.sequence("check_in", F.date_sub("check_out", 1))).alias("night"),
    )
    starts = stays.select(
        F.col("booking_id").alias("id_b"),
        "room_id",
        F.col("check_in").alias("night"),
        F.col("check_out").alias("out_b"),
    )
    pairs = nights.join(starts, ["room_id", "night"]).where(
        (F.col("id_a") != F.col("id_b")) & ((F.col("in_a") < F.col("night")) | (F.col("id_a") < F.col("id_b")))
    )
    return pairs.select(
        "room_id",
        F.least("id_a", "id_b").alias("booking_id_a"),
        F.greatest("id_a", "id_b").alias("booking_id_b"),
        F.datediff(F.least("out_a", "out_b"), F.col("night")).cast("int").alias("overlap_nights"),
    )


def conflict_groups(bookings: DataFrame) -> DataFrame:
    """Bookings linked to others through a chain of overlapping stays in one room.

    Stays in one room that overlap directly or through a chain form one
    island on the calendar: sorted by check-in, a new island starts when a
    stay begins on or after the latest check-out seen so far. Stays with the
    same check-in always overlap, so the sweep runs over one row per room
    and check-in day, carrying that day's booking count and smallest id, at
    most the number of days in the data per room even for the busiest room.
    Group sizes and ids come from the same small table, and the bookings are
    joined to it once, on (room_id, check_in).

    One row per booking in a group of at least two: group_id is the smallest
    booking_id of the group.
    """
    from pyspark.sql import Window

    stays = _stays(bookings)
    starts = stays.groupBy("room_id", "check_in").agg(
        F.max("check_out").alias("last_out"),
        F.count(F.lit(1)).alias("n"),
        F.min("booking_id").alias("first_id"),
    )
    by_day = Window.partitionBy("room_id").orderBy("check_in")
    reach = F.max("last_out").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    island = Window.partitionBy("room_id", "island")
    days = (
        starts.withColumn("opens", F.when(reach.isNull() | (F.col("check_in") >= reach), 1).otherwise(0))
        .withColumn("island", F.sum("opens").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
        .select(
            "room_id",
            "check_in",
            F.min("first_id").over(island).alias("group_id"),
            F.sum("n").over(island).alias("group_size"),
        )
        .where(F.col("group_size") > 1)
    )
    return stays.join(days, ["room_id", "check_in"]).select(
        "booking_id", "room_id", "group_id", F.col("group_size").cast("bigint").alias("group_size")
    )


def same_dates(bookings: DataFrame) -> DataFrame:
    """Rooms and dates that more than one booking holds, whatever its status, with their number ``same_dates``."""
    return (
        bookings.where(F.col("check_out").isNotNull())
        .groupBy("room_id", "check_in", "check_out")
        .agg(F.count(F.lit(1)).alias("same_dates"))
        .where(F.col("same_dates") > 1)
    )


def anomaly_flags(bookings: DataFrame, payments: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The four review flags per booking, for bookings that raise at least one.

    paid_before_created: some payment is dated before the booking's creation
    day; paid_after_cancel: Cancelled and some payment dated after check-in;
    cancelled_check_in: Cancelled with check-in on or before ``as_of``;
    double_booked: another booking has the same room and dates.
    """
    pay = _payments_per_booking(payments).select("booking_id", "first_payment", "last_payment")
    cancelled = is_status("status", CANCELLED)
    flags = (
        bookings.select("booking_id", "room_id", "check_in", "check_out", "status", "created_at")
        .join(pay, "booking_id", "left")
        .join(same_dates(bookings), ["room_id", "check_in", "check_out"], "left")
        .select(
            "booking_id",
            F.coalesce(F.col("first_payment") < utc_date("created_at"), F.lit(False)).alias("paid_before_created"),
            (cancelled & F.coalesce(F.col("last_payment") > F.col("check_in"), F.lit(False))).alias(
                "paid_after_cancel"
            ),
            (cancelled & (F.col("check_in") <= F.lit(as_of))).alias("cancelled_check_in"),
            F.col("same_dates").isNotNull().alias("double_booked"),
        )
    )
    return flags.where(
        F.col("paid_before_created") | F.col("paid_after_cancel") | F.col("cancelled_check_in") | F.col("double_booked")
    )


# Reference SQL (DuckDB) for the reports above, over views named after the tables.

_STATUS = """CASE WHEN lower(trim({c})) IN ('cancelled', 'canceled') THEN 'Cancelled'
     WHEN lower(trim({c})) = 'confirmed' THEN 'Confirmed'
     WHEN lower(trim({c})) = 'pending' THEN 'Pending' END"""

LATE_UNCONFIRMED_PAYMENTS_SQL = f"""
SELECT p.booking_id, p.payment_id, b.check_in, p.payment_date, {_STATUS.format(c='b.status')} AS status
FROM payments p JOIN bookings b ON p.booking_id = b.booking_id
WHERE {_STATUS.format(c='b.status')} IN ('Cancelled', 'Pending') AND p.payment_date > b.check_in
"""

PAYMENTS_AFTER_CANCELLATION_SQL = f"""
SELECT p.booking_id, p.payment_id, b.check_in, p.payment_date, 'Cancelled' AS status
FROM payments p JOIN bookings b ON p.booking_id = b.booking_id
WHERE {_STATUS.format(c='b.status')} = 'Cancelled' AND p.payment_date > b.check_in
"""

DUPLICATE_GUEST_BOOKINGS_SQL = """
SELECT b.customer_id, count(*) AS booking_count
FROM bookings b
WHERE b.customer_id IN (SELECT customer_id FROM customers)
GROUP BY b.customer_id, b.check_in, b.check_out
HAVING count(*) > 1
"""

REPEATED_CARD_PAYMENTS_SQL = """
SELECT p.booking_id, p.card_number, count(*) AS card_used_count
FROM payments p JOIN bookings b ON p.booking_id = b.booking_id
WHERE p.card_number IS NOT NULL
GROUP BY p.booking_id, p.card_number
HAVING count(*) > 3
"""

NO_SHOW_CUSTOMERS_SQL = f"""
SELECT b.customer_id, CAST(sum(p.amount) AS DECIMAL(38,2)) AS total_paid,
       min(b.check_in) AS first_check_in, max(b.check_out) AS last_check_out,
       count(*) AS cancelled_count
FROM bookings b
JOIN customers c ON b.customer_id = c.customer_id
JOIN payments p ON p.booking_id = b.booking_id
WHERE {_STATUS.format(c='b.status')} = 'Cancelled'
GROUP BY b.customer_id
HAVING count(*) > 3
"""

NO_SHOW_CUSTOMERS_FIXED_SQL = f"""
SELECT b.customer_id, CAST(sum(p.amount) AS DECIMAL(38,2)) AS total_paid,
       min(b.check_in) AS first_check_in, max(b.check_out) AS last_check_out,
       count(DISTINCT b.booking_id) AS cancelled_count
FROM bookings b
JOIN customers c ON b.customer_id = c.customer_id
JOIN payments p ON p.booking_id = b.booking_id
WHERE {_STATUS.format(c='b.status')} = 'Cancelled'
GROUP BY b.customer_id
HAVING count(DISTINCT b.booking_id) > 3
"""

CANCELLED_SERVICE_USAGE_SQL = f"""
WITH d AS (
  SELECT 'Detailed' AS type, b.customer_id, b.booking_id, CAST(sum(u.quantity) AS BIGINT) AS total_quantity
  FROM bookings b JOIN service_usage u ON u.booking_id = b.booking_id
  WHERE {_STATUS.format(c='b.status')} = 'Cancelled'
  GROUP BY b.customer_id, b.booking_id
  HAVING sum(u.quantity) > 0
)
SELECT 'Summary' AS type, count(DISTINCT customer_id) AS customer_id, count(*) AS booking_id,
       CAST(sum(total_quantity) AS BIGINT) AS total_quantity
FROM d
UNION ALL
SELECT type, customer_id, booking_id, total_quantity FROM d
"""

_BEFORE_CREATED = """
FROM payments p JOIN bookings b ON p.booking_id = b.booking_id
WHERE p.payment_date < CAST(timezone('UTC', b.created_at) AS DATE)
"""

PAYMENTS_BEFORE_BOOKING_SQL = f"""
SELECT count(*) AS flagged_rows, count(DISTINCT p.booking_id) AS distinct_bookings
{_BEFORE_CREATED}
"""

PAYMENTS_BEFORE_BOOKING_ROWS_SQL = f"""
SELECT p.booking_id, p.payment_id, b.created_at, p.payment_date, p.amount
{_BEFORE_CREATED}
"""

CANCELLED_CHECK_INS_SQL = f"""
SELECT booking_id, customer_id, room_id, check_in
FROM bookings
WHERE {_STATUS.format(c='status')} = 'Cancelled' AND check_in <= DATE '2025-02-11'
"""

CLEAN_BOOKINGS_SQL = f"""
SELECT booking_id, customer_id, room_id, check_in, check_out, status, created_at, special_request
FROM bookings
WHERE NOT (coalesce({_STATUS.format(c='status')} = 'Cancelled', false) AND check_in <= DATE '2025-02-11')
"""

DOUBLE_BOOKINGS_SQL = """
SELECT room_id, check_in, check_out, count(*) AS booking_count,
       count(DISTINCT CASE WHEN lower(trim(status)) = 'canceled' THEN 'cancelled' ELSE lower(trim(status)) END)
         AS status_count
FROM bookings
WHERE check_out IS NOT NULL
GROUP BY room_id, check_in, check_out
HAVING count(*) > 1
"""

OVERLAPPING_STAYS_SQL = """
WITH s AS (SELECT booking_id, room_id, check_in, check_out FROM bookings WHERE check_out > check_in)
SELECT a.room_id, a.booking_id AS booking_id_a, b.booking_id AS booking_id_b,
       CAST(datediff('day', greatest(a.check_in, b.check_in), least(a.check_out, b.check_out)) AS INTEGER)
         AS overlap_nights
FROM s a JOIN s b
  ON a.room_id = b.room_id AND a.booking_id < b.booking_id
 AND greatest(a.check_in, b.check_in) < least(a.check_out, b.check_out)
"""

ANOMALY_FLAGS_SQL = f"""
WITH pay AS (
  SELECT booking_id, min(payment_date) AS first_payment, max(payment_date) AS last_payment
  FROM payments WHERE booking_id IS NOT NULL GROUP BY booking_id
), twins AS (
  SELECT room_id, check_in, check_out FROM bookings WHERE check_out IS NOT NULL
  GROUP BY 1, 2, 3 HAVING count(*) > 1
), f AS (
  SELECT b.booking_id,
         coalesce(pay.first_payment < CAST(timezone('UTC', b.created_at) AS DATE), false) AS paid_before_created,
         coalesce({_STATUS.format(c='b.status')} = 'Cancelled', false)
           AND coalesce(pay.last_payment > b.check_in, false) AS paid_after_cancel,
         coalesce({_STATUS.format(c='b.status')} = 'Cancelled', false)
           AND b.check_in <= DATE '2025-02-11' AS cancelled_check_in,
         t.room_id IS NOT NULL AS double_booked
  FROM bookings b
  LEFT JOIN pay ON pay.booking_id = b.booking_id
  LEFT JOIN twins t ON t.room_id = b.room_id AND t.check_in = b.check_in AND t.check_out = b.check_out
)
SELECT * FROM f WHERE paid_before_created OR paid_after_cancel OR cancelled_check_in OR double_booked
"""

CONFLICT_GROUPS_SQL = """
WITH s AS (SELECT booking_id, room_id, check_in, check_out FROM bookings WHERE check_out > check_in),
starts AS (SELECT room_id, check_in, max(check_out) AS last_out FROM s GROUP BY 1, 2),
marked AS (
  SELECT room_id, check_in,
         CASE WHEN max(last_out) OVER (PARTITION BY room_id ORDER BY check_in
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                OR check_in >= max(last_out) OVER (PARTITION BY room_id ORDER BY check_in
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              THEN 1 ELSE 0 END AS opens
  FROM starts
),
islands AS (
  SELECT room_id, check_in,
         sum(opens) OVER (PARTITION BY room_id ORDER BY check_in ROWS UNBOUNDED PRECEDING) AS island
  FROM marked
),
m AS (SELECT s.booking_id, s.room_id, i.island FROM s JOIN islands i USING (room_id, check_in)),
g AS (SELECT room_id, island, min(booking_id) AS group_id, count(*) AS group_size FROM m GROUP BY 1, 2)
SELECT m.booking_id, m.room_id, g.group_id, g.group_size
FROM m JOIN g USING (room_id, island)
WHERE g.group_size > 1
"""
