"""Revenue and service reports: top services, top room types, concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import cents, rounded_ratio, rounded_share
from staylens.operators.common import one_row, room_types
from staylens.operators.ranking import top_percent_sum


def _top_services(service_usage: DataFrame, services: DataFrame, measure, name: str, k: int) -> DataFrame:
    totals = service_usage.groupBy("service_id").agg(measure.alias(name))
    named = totals.join(services.select("service_id", "service_name"), "service_id", "left")
    return named.orderBy(F.col(name).desc_nulls_last(), F.col("service_id").asc()).limit(k).select(
        "service_name", "service_id", name
    )


def top_service_by_quantity(service_usage: DataFrame, services: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most used services by total quantity, whatever the booking status.

    Usage is summed per service id before the name lookup; services sharing
    a name stay apart. Ties go to the smaller service_id.
    """
    return _top_services(service_usage, services, F.sum("quantity").cast("bigint"), "total_quantity", k)


def top_service_by_revenue(service_usage: DataFrame, services: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` services with the largest summed usage price."""
    return _top_services(
        service_usage, services, F.sum("total_price").cast("decimal(38,2)"), "total_revenue", k
    )


def top_room_type_by_revenue(bookings: DataFrame, rooms: DataFrame, payments: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` room types whose bookings brought the largest payment total.

    Payments are summed per booking, then per room, then per room type, so
    each join sees one row per key. Unknown rooms and rooms without a type
    form the NULL group.
    """
    paid = payments.where(F.col("booking_id").isNotNull()).groupBy("booking_id").agg(F.sum("amount").alias("paid"))
    per_room = (
        bookings.select("booking_id", "room_id")
        .join(paid, "booking_id", "left")
        .groupBy("room_id")
        .agg(F.sum("paid").alias("paid"))
    )
    per_type = (
        per_room.join(room_types(rooms).select("room_id", "room_type"), "room_id", "left")
        .groupBy("room_type")
        .agg(F.sum("paid").cast("decimal(38,2)").alias("revenue"))
    )
    return per_type.orderBy(F.col("revenue").desc_nulls_last(), F.col("room_type").asc_nulls_first()).limit(k)


def booking_concentration(bookings: DataFrame, percent: float = 10) -> DataFrame:
    """Share of all bookings made by the top ``percent`` of customers by booking count.

    NULL customer ids form one group. Customers with equally many bookings
    are interchangeable, so only the number of customers for each number of
    bookings is ranked: a table of a few thousand rows even for billions of
    bookings.
    """
    customers = (
        bookings.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("n")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    so_far = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = customers.select(
        "n",
        "customers",
        (F.sum("customers").over(so_far) - F.col("customers")).alias("before"),
        F.ceil(F.sum("customers").over(Window.partitionBy()) * F.lit(percent).cast("decimal(9,4)") / 100).alias("places"),
    )
    chosen = F.greatest(F.least("customers", F.col("places") - F.col("before")), F.lit(0))
    return ranked.agg(F.sum(chosen * F.col("n")).alias("top"), F.sum(F.col("customers") * F.col("n")).alias("total")).select(
        rounded_share("top", "total").alias("customer_contr")
    )


def customer_revenue(bookings: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment revenue per customer of customers with at least one payment row.

    Revenue sums every payments row of the customer's bookings (copies and
    refunds included); it is NULL when every amount is NULL.
    """
    paid = (
        payments.where(F.col("booking_id").isNotNull())
        .groupBy("booking_id")
        .agg(F.sum("amount").alias("paid"), F.count(F.lit(1)).alias("rows"))
    )
    per_customer = (
        bookings.select("booking_id", "customer_id")
        .where(F.col("customer_id").isNotNull())
        .join(paid, "booking_id")
        .groupBy("customer_id")
        .agg(F.sum("paid").alias("revenue"), F.sum("rows").alias("rows"))
    )
    return per_customer.join(customers.select("customer_id"), "customer_id", "left_semi").select(
        "customer_id", "revenue"
    )


def revenue_concentration(bookings: DataFrame, customers: DataFrame, payments: DataFrame, percent: float = 10) -> DataFrame:
    """Share of all payment revenue from the top ``percent`` of paying customers.

    The denominator is every payments row, including payments whose booking
    is unknown.
    """
    revenue = customer_revenue(bookings, customers, payments)
    top = top_percent_sum(revenue, "revenue", "customer_id", percent)
    total = one_row(payments.agg(F.sum("amount").alias("total")))
    return top.crossJoin(total).select(
        rounded_ratio(cents("top"), cents("total"), 2, factor=100).alias("customer_contr_revenue")
    )


def revenue_concentration_approx(
    bookings: DataFrame, customers: DataFrame, payments: DataFrame, percent: float = 10, accuracy: int = 100_000
) -> DataFrame:
    """Approximate ``revenue_concentration`` without a global order.

    ``percentile_approx`` finds the revenue at the cut-off rank with a
    bounded-memory sketch; the top sum is then the exact sum above that
    value, corrected by the top places left over (or exceeded) times the
    value itself. The sketch's rank error (about n / ``accuracy``) only
    moves customers whose revenue lies next to the cut-off, so the error in
    the share stays small while every row is read. Customers whose amounts
    are all NULL rank last and add nothing.
    """
    unknown = F.lit(str(-(10**30))).cast("decimal(38,0)")
    revenue = customer_revenue(bookings, customers, payments).select(F.coalesce(cents("revenue"), unknown).alias("c"))
    cut = revenue.agg(F.percentile_approx("c", F.lit(1 - percent / 100), accuracy).alias("cut"))
    places = F.ceil(F.count(F.lit(1)) * F.lit(percent).cast("decimal(9,4)") / 100)
    above = F.col("c") > F.col("cut")
    top = (
        revenue.crossJoin(one_row(cut))
        .agg(
            F.coalesce(F.sum(F.when(above, F.col("c"))), F.lit(0)).alias("above"),
            (places - F.count_if(above)).alias("left_over"),
            F.nullif(F.first("cut"), unknown).alias("cut"),
        )
        .select((F.col("above") + F.col("left_over") * F.coalesce("cut", F.lit(0))).alias("top_cents"))
    )
    total = one_row(payments.agg(cents(F.sum("amount")).alias("total_cents")))
    return top.crossJoin(total).select(
        rounded_ratio("top_cents", "total_cents", 2, factor=100).alias("customer_contr_revenue")
    )


# Reference SQL (DuckDB) for the reports above, over views named after the tables.

_TYPE = "upper(substr(trim({c}), 1, 1)) || lower(substr(trim({c}), 2))"

TOP_SERVICE_BY_QUANTITY_SQL = """
SELECT s.service_name, u.service_id, CAST(sum(u.quantity) AS BIGINT) AS total_quantity
FROM service_usage u LEFT JOIN services s ON s.service_id = u.service_id
GROUP BY u.service_id, s.service_name
ORDER BY total_quantity DESC NULLS LAST, u.service_id ASC
LIMIT 1
"""

TOP_SERVICE_BY_REVENUE_SQL = """
SELECT s.service_name, u.service_id, CAST(sum(u.total_price) AS DECIMAL(38,2)) AS total_revenue
FROM service_usage u LEFT JOIN services s ON s.service_id = u.service_id
GROUP BY u.service_id, s.service_name
ORDER BY total_revenue DESC NULLS LAST, u.service_id ASC
LIMIT 1
"""

TOP_ROOM_TYPE_BY_REVENUE_SQL = f"""
SELECT {_TYPE.format(c='r.room_type')} AS room_type, CAST(sum(p.amount) AS DECIMAL(38,2)) AS revenue
FROM bookings b
LEFT JOIN rooms r ON r.room_id = b.room_id
LEFT JOIN payments p ON p.booking_id = b.booking_id
GROUP BY 1
ORDER BY revenue DESC NULLS LAST, room_type ASC NULLS FIRST
LIMIT 1
"""

BOOKING_CONCENTRATION_SQL = """
WITH c AS (SELECT customer_id, count(*) AS n FROM bookings GROUP BY customer_id),
r AS (SELECT n, row_number() OVER (ORDER BY n DESC) AS rk, count(*) OVER () AS groups FROM c),
t AS (SELECT sum(n) FILTER (WHERE rk <= ceil(groups * 10 / 100.0)) AS top, sum(n) AS total FROM r)
SELECT CAST((20000 * top + total) // (2 * total) AS DOUBLE) / 100 AS customer_contr FROM t
"""

REVENUE_CONCENTRATION_SQL = """
WITH cr AS (
  SELECT b.customer_id, sum(p.amount) AS revenue
  FROM payments p
  JOIN bookings b ON p.booking_id = b.booking_id
  JOIN customers c ON c.customer_id = b.customer_id
  GROUP BY b.customer_id
),
r AS (SELECT revenue, row_number() OVER (ORDER BY revenue DESC NULLS LAST) AS rk, count(*) OVER () AS n FROM cr),
top AS (SELECT CAST(coalesce(sum(revenue), 0) * 100 AS HUGEINT) AS t FROM r WHERE rk <= ceil(n * 10 / 100.0)),
tot AS (SELECT CAST(sum(amount) * 100 AS HUGEINT) AS d FROM payments)
SELECT CAST(sign(t) * sign(d) * ((2 * abs(t) * 10000 + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100
         AS customer_contr_revenue
FROM top, tot
"""
