"""Current booking status from the booking change feed.

The feed (``booking_changes``) records status changes with the moment they
happened (``changed_at``) and the moment they reached the feed
(``arrived_at``); changes arrive late and re-delivered. The current status
of a booking is the valid change with the latest ``changed_at`` (ties to the
larger ``change_id``), whatever the arrival order, so the merge is a
commutative, idempotent aggregation over the set of distinct changes: the
same changes applied twice, or in any split of batches, give the same table.

A change is valid when its status is Confirmed, Pending or Cancelled after
trimming and ignoring case (Canceled meaning Cancelled) and its booking
exists. Changes for unknown bookings are set aside for review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import CANCELLED, status_code, utc_date


def valid_changes(booking_changes: DataFrame) -> DataFrame:
    """Changes with a recognized status, in the change-log layout."""
    return booking_changes.select(
        "change_id", "booking_id", status_code("new_status").alias("status"), "changed_at"
    ).where(F.col("status").isNotNull() & F.col("change_id").isNotNull())


def split_known(changes: DataFrame, bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(changes of known bookings, changes of unknown bookings)."""
    ids = bookings.select("booking_id")
    return changes.join(ids, "booking_id", "left_semi"), changes.join(ids, "booking_id", "left_anti")


def latest_changes(change_log: DataFrame) -> DataFrame:
    """Per booking its latest change ``last`` (status, changed_at) and ``change_count``, the number of distinct changes."""
    return (
        change_log.dropDuplicates(["change_id"])
        .groupBy("booking_id")
        .agg(
            F.max_by(F.struct("status", "changed_at"), F.struct("changed_at", "change_id")).alias("last"),
            F.count(F.lit(1)).alias("change_count"),
        )
    )


def merged_status(own: DataFrame, change_log: DataFrame) -> DataFrame:
    """``own_status`` of each booking beside its current status, when it was set and how many distinct changes it had.

    ``change_log`` holds valid changes (``valid_changes`` layout) and may
    contain the same change more than once. Duplicates are removed by
    change_id, then each booking's changes reduce to their latest by
    (changed_at, change_id); both steps are map-side combined, so even a
    booking with a huge number of changes is not gathered in one place.
    Changes of unknown bookings fall away in the final join from bookings,
    after the reduction, so the feed is never joined row by row.
    Bookings without a change keep their own status.
    """
    return own.join(latest_changes(change_log), "booking_id", "left").select(
        "booking_id",
        "own_status",
        F.coalesce(F.col("last.status"), F.col("own_status")).alias("status"),
        F.col("last.changed_at").alias("status_changed_at"),
        F.coalesce(F.col("change_count"), F.lit(0)).cast("bigint").alias("change_count"),
    )


def own_status(bookings: DataFrame) -> DataFrame:
    """``booking_id`` and ``own_status``, the normalized status that the booking itself carries."""
    return bookings.select("booking_id", status_code("status").alias("own_status"))


def booking_status_merge(bookings: DataFrame, booking_changes: DataFrame) -> DataFrame:
    """The bookings table with every valid change of the feed applied."""
    return merged_status(own_status(bookings), valid_changes(booking_changes)).drop("own_status")


def payments_after_cancellation_dated(
    bookings: DataFrame, booking_changes: DataFrame, payments: DataFrame
) -> DataFrame:
    """Payments dated after the recorded day a booking was cancelled.

    The cancellation moment is ``status_changed_at`` of bookings whose
    current status (from the change feed) is Cancelled; bookings whose
    status never changed have no recorded moment and are left out.
    """
    cancelled = (
        booking_status_merge(bookings, booking_changes)
        .where((F.col("status") == CANCELLED) & F.col("status_changed_at").isNotNull())
        .select("booking_id", F.col("status_changed_at").alias("cancelled_at"))
    )
    return (
        payments.where(F.col("booking_id").isNotNull())
        .select("booking_id", "payment_id", "payment_date", "amount")
        .join(cancelled, "booking_id")
        .where(F.col("payment_date") > utc_date("cancelled_at"))
        .select("booking_id", "payment_id", "cancelled_at", "payment_date", "amount")
    )


# Reference SQL (DuckDB) for the reports above, over views named after the tables.

_STATUS = """CASE WHEN lower(trim({c})) IN ('cancelled', 'canceled') THEN 'Cancelled'
     WHEN lower(trim({c})) = 'confirmed' THEN 'Confirmed'
     WHEN lower(trim({c})) = 'pending' THEN 'Pending' END"""

BOOKING_STATUS_MERGE_SQL = f"""
WITH ch AS (
  SELECT DISTINCT c.change_id, c.booking_id, {_STATUS.format(c='c.new_status')} AS status, c.changed_at
  FROM booking_changes c JOIN bookings b ON b.booking_id = c.booking_id
  WHERE {_STATUS.format(c='c.new_status')} IS NOT NULL
),
last AS (
  SELECT booking_id, arg_max(status, (changed_at, change_id)) AS status,
         max(changed_at) AS status_changed_at, count(*) AS change_count
  FROM ch GROUP BY booking_id
)
SELECT b.booking_id, coalesce(l.status, {_STATUS.format(c='b.status')}) AS status,
       l.status_changed_at, coalesce(l.change_count, 0) AS change_count
FROM bookings b LEFT JOIN last l ON l.booking_id = b.booking_id
"""

PAYMENTS_AFTER_CANCELLATION_DATED_SQL = f"""
WITH m AS ({BOOKING_STATUS_MERGE_SQL})
SELECT p.booking_id, p.payment_id, m.status_changed_at AS cancelled_at, p.payment_date, p.amount
FROM payments p JOIN m ON m.booking_id = p.booking_id
WHERE m.status = 'Cancelled' AND m.status_changed_at IS NOT NULL
  AND p.payment_date > CAST(timezone('UTC', m.status_changed_at) AS DATE)
"""
