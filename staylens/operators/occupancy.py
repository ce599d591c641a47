"""Occupancy and booking share by room type, month and season.

Two different measures live here. The *booking share* reports (share of
Confirmed bookings per room type, month or season) count bookings. The
*occupancy* reports (daily, monthly, seasonal) count room-nights against the
nights the rooms could offer. Stays are half-open: a guest checking in on
the 1st and out on the 3rd occupies the nights of the 1st and the 2nd.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import cents, rounded_mean_cents, rounded_quotient, rounded_share, season
from staylens.functions.dates import SEASONS
from staylens.operators.common import confirmed, one_row, room_types


def _twice_rounded_share(part: str, whole: str):
    """Share rounded half away from zero to 2 places, then again to 1 place."""
    hundredths = rounded_quotient(part, whole, 10_000)
    return rounded_quotient(hundredths, F.lit(10)).cast("double") / F.lit(10.0)


def _confirmed_by_room_type(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Confirmed bookings per room type, with their priced-booking sums.

    Bookings are counted per room first: the partial aggregation collapses a
    heavily booked room before any join, and the room lookup joins one row
    per room. Unknown rooms and rooms without a type form the NULL group.
    """
    per_room = confirmed(bookings).groupBy("room_id").agg(F.count(F.lit(1)).alias("n"))
    typed = per_room.join(room_types(rooms), "room_id", "left")
    return typed.groupBy("room_type").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("price_per_night").isNotNull(), F.col("n"))).alias("priced"),
        F.sum(cents("price_per_night") * F.col("n")).alias("price_cents"),
    )


def room_type_share_price(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Every room type's share of Confirmed bookings and their mean nightly price.

    occupancy_rate is rounded to 2 places and then to 1; avg_price is
    booking-weighted and rounded to the cent.
    """
    groups = _confirmed_by_room_type(bookings, rooms)
    total = one_row(groups.agg(F.sum("n").alias("total")))
    return groups.crossJoin(total).select(
        "room_type",
        _twice_rounded_share("n", "total").alias("occupancy_rate"),
        rounded_mean_cents("price_cents", "priced").alias("avg_price"),
    )


def lowest_share_room_type(bookings: DataFrame, rooms: DataFrame, k: int = 1) -> DataFrame:
    """The room type(s) with the smallest share of Confirmed bookings.

    Ties go to the room type first in ascending order, NULL first.
    """
    shares = room_type_share_price(bookings, rooms).select("room_type", "occupancy_rate")
    return shares.orderBy(F.col("occupancy_rate").asc(), F.col("room_type").asc_nulls_first()).limit(k)


def bookings_by_season(bookings: DataFrame) -> DataFrame:
    """Confirmed bookings per check-in season, most first."""
    return (
        confirmed(bookings)
        .groupBy(season("check_in").alias("season"))
        .agg(F.count(F.lit(1)).alias("booking_count"))
        .orderBy(F.col("booking_count").desc(), "season")
    )


def _confirmed_by_month(bookings: DataFrame) -> DataFrame:
    return confirmed(bookings).groupBy(
        F.year("check_in").alias("year"), F.month("check_in").alias("month")
    ).agg(F.count(F.lit(1)).alias("c"))


def monthly_booking_share(bookings: DataFrame) -> DataFrame:
    """Confirmed bookings per check-in month over a yearly total, as the original report wrote it.

    The original pairs every month with every year's total, so each month
    appears once per year present in the data. Kept for comparison with
    published figures; ``monthly_booking_share_fixed`` is the intended
    measure. Both inputs of the pairing are bounded by the calendar (months
    and years), not by the number of bookings.
    """
    months = _confirmed_by_month(bookings)
    years = months.groupBy(F.col("year").alias("total_year")).agg(F.sum("c").alias("total"))
    return (
        months.crossJoin(F.broadcast(years))
        .select("month", "year", rounded_share("c", "total").alias("occupancy_rate"))
        .orderBy("year", "month")
    )


def monthly_booking_share_fixed(bookings: DataFrame) -> DataFrame:
    """Confirmed bookings per check-in month as a share of the same year's."""
    months = _confirmed_by_month(bookings)
    years = months.groupBy("year").agg(F.sum("c").alias("total"))
    return (
        months.join(F.broadcast(years), "year")
        .select("month", "year", rounded_share("c", "total").alias("occupancy_rate"))
        .orderBy("year", "month")
    )


def seasonal_booking_share(bookings: DataFrame) -> DataFrame:
    """Each check-in season's share of all Confirmed bookings, smallest first."""
    seasons = confirmed(bookings).groupBy(season("check_in").alias("season")).agg(F.count(F.lit(1)).alias("c"))
    total = one_row(seasons.agg(F.sum("c").alias("total")))
    return (
        seasons.crossJoin(total)
        .select("season", rounded_share("c", "total").alias("occupancy_rate"))
        .orderBy("occupancy_rate", "season")
    )


def room_nights(bookings: DataFrame, statuses: tuple[str, ...] | None = None) -> DataFrame:
    """One row per night of each Confirmed stay: booking_id, room_id, curr_check_in.

    The departure day is not a night. Stays without a check-out, or with a
    check-out on or before the check-in, have no nights; they are removed
    before ``sequence`` runs, since it would otherwise count backwards.
    Pass ``statuses`` to expand other bookings (None means Confirmed only).
    """
    from staylens.functions import is_status

    chosen = confirmed(bookings) if statuses is None else bookings.where(is_status("status", *statuses))
    return chosen.where(F.col("check_out") > F.col("check_in")).select(
        "booking_id",
        "room_id",
        F.explode(F.sequence("check_in", F.date_sub("check_out", 1))).alias("curr_check_in"),
    )


def _typed_nights(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Nights of Confirmed stays in rooms with a type: room_type, curr_check_in.

    Stays are matched to their room before they are expanded into nights,
    so the join moves one row per booking rather than one per night (and
    no row at all when the planner can broadcast rooms). The grouping that
    follows is keyed by day and room type, which the calendar bounds, so
    its map-side partial aggregation collapses the nights before any
    shuffle, however busy a single room is.
    """
    stays = confirmed(bookings).where(F.col("check_out") > F.col("check_in")).select(
        "room_id", "check_in", "check_out"
    )
    typed = room_types(rooms).where(F.col("room_type").isNotNull()).select("room_id", "room_type")
    return stays.join(typed, "room_id").select(
        "room_type", F.explode(F.sequence("check_in", F.date_sub("check_out", 1))).alias("curr_check_in")
    )


def _nights_by_type(bookings: DataFrame, rooms: DataFrame, day_columns) -> DataFrame:
    """Room-nights per room type and the given day-level grouping columns."""
    return _typed_nights(bookings, rooms).groupBy("room_type", *day_columns).agg(
        F.count(F.lit(1)).alias("nights")
    )


def capacity_by_type(rooms: DataFrame) -> DataFrame:
    """Number of rooms of each (display) room type."""
    return (
        room_types(rooms)
        .where(F.col("room_type").isNotNull())
        .groupBy("room_type")
        .agg(F.count(F.lit(1)).alias("capacity"))
    )


def daily_occupancy(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Booked room-nights per day and room type over the rooms of that type.

    Double bookings count twice, so the rate may exceed 100. Days without
    nights have no row.
    """
    daily = _nights_by_type(bookings, rooms, ["curr_check_in"]).withColumnRenamed("nights", "booked_rooms")
    return daily.join(capacity_by_type(rooms), "room_type").select(
        "curr_check_in",
        "room_type",
        F.col("booked_rooms").cast("bigint").alias("booked_rooms"),
        rounded_share("booked_rooms", "capacity").alias("occupancy_rate"),
    )


def monthly_occupancy(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Room-nights per calendar month and room type over the nights the rooms could offer."""
    monthly = (
        _typed_nights(bookings, rooms)
        .groupBy(
            F.year("curr_check_in").alias("year"),
            F.month("curr_check_in").alias("month"),
            F.dayofmonth(F.last_day("curr_check_in")).alias("days"),
            "room_type",
        )
        .agg(F.count(F.lit(1)).alias("room_nights"))
    )
    return monthly.join(capacity_by_type(rooms), "room_type").select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "room_type",
        F.col("room_nights").cast("bigint").alias("room_nights"),
        rounded_share("room_nights", F.col("capacity") * F.col("days")).alias("occupancy_rate"),
    )


def seasonal_occupancy(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Room-nights per season and room type over rooms x the season's days in the booked period.

    The period runs from the first to the last booked night. Every room type
    of rooms gets a row for every season with days in the period, with 0
    where it sold no night. One pass over bookings gives both the nights and the
    period: a row per season and room type, which are then put into a single row.
    """
    sold = _nights_by_type(bookings, rooms, ["curr_check_in"]).groupBy(season("curr_check_in").alias("season"), "room_type").agg(
        F.sum("nights").alias("nights"), F.min("curr_check_in").alias("first"), F.max("curr_check_in").alias("last")
    )
    summary = sold.agg(
        F.sequence(F.min("first"), F.max("last")).alias("period"), F.collect_list(F.struct("season", "room_type", "nights")).alias("sold")
    )
    grid = capacity_by_type(rooms).crossJoin(one_row(summary)).select("*", F.explode(F.array(*map(F.lit, SEASONS))).alias("season"))
    days = F.size(F.filter("period", lambda day: season(day) == F.col("season")))
    own = F.filter("sold", lambda s: (s["season"] == F.col("season")) & (s["room_type"] == F.col("room_type")))
    nights = F.coalesce(F.get(own, F.lit(0))["nights"], F.lit(0))
    return grid.select("season", "room_type", "capacity", days.alias("days"), nights.alias("room_nights")).where("days > 0").select(
        "season", "room_type", F.col("room_nights").cast("bigint").alias("room_nights"),
        rounded_share("room_nights", F.col("capacity") * F.col("days")).alias("occupancy_rate"),
    )


# Reference SQL (DuckDB) for the reports above, over views named after the tables.

_STATUS = """CASE WHEN lower(trim({c})) IN ('cancelled', 'canceled') THEN 'Cancelled'
     WHEN lower(trim({c})) = 'confirmed' THEN 'Confirmed'
     WHEN lower(trim({c})) = 'pending' THEN 'Pending' END"""
_TYPE = "upper(substr(trim({c}), 1, 1)) || lower(substr(trim({c}), 2))"
_SEASON = """CASE quarter({c}) WHEN 1 THEN 'Winter' WHEN 2 THEN 'Spring'
     WHEN 3 THEN 'Summer' WHEN 4 THEN 'Autumn' END"""

ROOM_TYPE_SHARE_PRICE_SQL = f"""
WITH g AS (
  SELECT {_TYPE.format(c='r.room_type')} AS room_type,
         count(*) AS n,
         count(r.price_per_night) AS priced,
         sum(CAST(r.price_per_night * 100 AS HUGEINT)) AS price_cents
  FROM bookings b LEFT JOIN rooms r ON b.room_id = r.room_id
  WHERE {_STATUS.format(c='b.status')} = 'Confirmed'
  GROUP BY 1
), t AS (SELECT sum(n) AS total FROM g)
SELECT room_type,
       CAST(((20000 * n + total) // (2 * total) * 2 + 10) // 20 AS DOUBLE) / 10 AS occupancy_rate,
       CASE WHEN priced > 0 THEN CAST((2 * price_cents + priced) // (2 * priced) AS DOUBLE) / 100 END AS avg_price
FROM g, t
"""

LOWEST_SHARE_ROOM_TYPE_SQL = f"""
SELECT room_type, occupancy_rate FROM ({ROOM_TYPE_SHARE_PRICE_SQL}) s
ORDER BY occupancy_rate ASC, room_type ASC NULLS FIRST
LIMIT 1
"""

BOOKINGS_BY_SEASON_SQL = f"""
SELECT {_SEASON.format(c='check_in')} AS season, count(*) AS booking_count
FROM bookings
WHERE {_STATUS.format(c='status')} = 'Confirmed'
GROUP BY 1
"""

_MONTHS = f"""
m AS (
  SELECT year(check_in) AS year, month(check_in) AS month, count(*) AS c
  FROM bookings WHERE {_STATUS.format(c='status')} = 'Confirmed'
  GROUP BY 1, 2
), y AS (SELECT year, sum(c) AS total FROM m GROUP BY 1)
"""

MONTHLY_BOOKING_SHARE_SQL = f"""
WITH {_MONTHS}
SELECT CAST(m.month AS INTEGER) AS month, CAST(m.year AS INTEGER) AS year,
       CAST((20000 * m.c + y.total) // (2 * y.total) AS DOUBLE) / 100 AS occupancy_rate
FROM m CROSS JOIN y
"""

MONTHLY_BOOKING_SHARE_FIXED_SQL = f"""
WITH {_MONTHS}
SELECT CAST(m.month AS INTEGER) AS month, CAST(m.year AS INTEGER) AS year,
       CAST((20000 * m.c + y.total) // (2 * y.total) AS DOUBLE) / 100 AS occupancy_rate
FROM m JOIN y ON m.year = y.year
"""

SEASONAL_BOOKING_SHARE_SQL = f"""
WITH s AS (
  SELECT {_SEASON.format(c='check_in')} AS season, count(*) AS c
  FROM bookings WHERE {_STATUS.format(c='status')} = 'Confirmed' GROUP BY 1
), t AS (SELECT sum(c) AS total FROM s)
SELECT season, CAST((20000 * c + total) // (2 * total) AS DOUBLE) / 100 AS occupancy_rate
FROM s, t
"""

ROOM_NIGHTS_SQL = f"""
SELECT b.booking_id, b.room_id, CAST(d.night AS DATE) AS curr_check_in
FROM bookings b,
     LATERAL (SELECT unnest(generate_series(b.check_in, b.check_out - 1, INTERVAL 1 DAY)) AS night) d
WHERE {_STATUS.format(c='b.status')} = 'Confirmed' AND b.check_out > b.check_in
"""

_TYPED_NIGHTS = f"""
n AS ({ROOM_NIGHTS_SQL}),
r AS (SELECT room_id, {_TYPE.format(c='room_type')} AS room_type FROM rooms WHERE room_type IS NOT NULL),
cap AS (SELECT room_type, count(*) AS capacity FROM r GROUP BY 1),
tn AS (SELECT n.curr_check_in, r.room_type FROM n JOIN r ON n.room_id = r.room_id)
"""

DAILY_OCCUPANCY_SQL = f"""
WITH {_TYPED_NIGHTS}
SELECT tn.curr_check_in, tn.room_type, count(*) AS booked_rooms,
       CAST((20000 * count(*) + any_value(cap.capacity)) // (2 * any_value(cap.capacity)) AS DOUBLE) / 100
         AS occupancy_rate
FROM tn JOIN cap ON tn.room_type = cap.room_type
GROUP BY 1, 2
"""

MONTHLY_OCCUPANCY_SQL = f"""
WITH {_TYPED_NIGHTS},
mo AS (
  SELECT year(curr_check_in) AS year, month(curr_check_in) AS month,
         day(last_day(curr_check_in)) AS days, room_type, count(*) AS room_nights
  FROM tn GROUP BY 1, 2, 3, 4
)
SELECT CAST(mo.year AS INTEGER) AS year, CAST(mo.month AS INTEGER) AS month, mo.room_type,
       mo.room_nights,
       CAST((20000 * mo.room_nights + cap.capacity * mo.days) // (2 * cap.capacity * mo.days) AS DOUBLE) / 100
         AS occupancy_rate
FROM mo JOIN cap ON mo.room_type = cap.room_type
"""

SEASONAL_OCCUPANCY_SQL = f"""
WITH {_TYPED_NIGHTS},
span AS (SELECT min(curr_check_in) AS first, max(curr_check_in) AS last FROM tn),
cal AS (
  SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day
  FROM span WHERE first IS NOT NULL
),
days AS (SELECT {_SEASON.format(c='day')} AS season, count(*) AS days FROM cal GROUP BY 1),
sold AS (SELECT {_SEASON.format(c='curr_check_in')} AS season, room_type, count(*) AS room_nights FROM tn GROUP BY 1, 2)
SELECT d.season, c.room_type, coalesce(s.room_nights, 0) AS room_nights,
       CAST((20000 * coalesce(s.room_nights, 0) + c.capacity * d.days) // (2 * c.capacity * d.days) AS DOUBLE) / 100
         AS occupancy_rate
FROM days d CROSS JOIN cap c
LEFT JOIN sold s ON s.season = d.season AND s.room_type = c.room_type
"""
