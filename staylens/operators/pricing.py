"""Price, demand and seasonality by room type, season and month.

Room prices live on the room (one current price, no history), so a
booking's price is its room's ``price_per_night``. Means of prices are
booking-weighted and rounded half away from zero to the cent. Bookings are
aggregated per room before the room lookup, which keeps a busy room from
skewing the join and shrinks the join to one row per room and group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import (
    cents,
    month_label,
    rounded_mean_cents,
    rounded_ratio,
    rounded_share,
    season,
    utc_date,
)
from staylens.operators.common import confirmed, one_row, room_types, status_flags


def _priced_sums(count_col: str = "n"):
    """Aggregates that carry a booking-weighted price mean through a second grouping."""
    return [
        F.sum(count_col).alias(count_col),
        F.sum(F.when(F.col("price_per_night").isNotNull(), F.col(count_col))).alias("priced"),
        F.sum(cents("price_per_night") * F.col(count_col)).alias("price_cents"),
    ]


def room_type_price_demand(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Bookings and booking-weighted mean nightly price per room type, any status.

    ``room_nite`` counts bookings, not nights, as the original report does.
    Unknown rooms and rooms without a type form the NULL group.
    """
    per_room = bookings.groupBy("room_id").agg(F.count(F.lit(1)).alias("n"))
    per_type = per_room.join(room_types(rooms), "room_id", "left").groupBy("room_type").agg(*_priced_sums())
    return per_type.select(
        "room_type",
        F.col("n").cast("bigint").alias("room_nite"),
        rounded_mean_cents("price_cents", "priced").alias("avg_price"),
    ).orderBy(F.col("avg_price").desc_nulls_last(), F.col("room_type").asc_nulls_first())


def _confirmed_by_season_type(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Confirmed bookings of known rooms per (season, room_type), with price sums."""
    per_room = confirmed(bookings).groupBy("room_id", season("check_in").alias("season")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_room.join(room_types(rooms), "room_id")
        .groupBy("season", "room_type")
        .agg(*_priced_sums())
    )


def season_room_type_bookings(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Confirmed bookings per check-in season and room type, most first."""
    return (
        _confirmed_by_season_type(bookings, rooms)
        .select("season", "room_type", F.col("n").cast("bigint").alias("booked_count"))
        .orderBy(F.col("booked_count").desc(), "season", F.col("room_type").asc_nulls_first())
    )


def season_room_type_share_fixed(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Each room type's share of its season's Confirmed bookings, with its mean price."""
    groups = _confirmed_by_season_type(bookings, rooms)
    in_season = Window.partitionBy("season")
    return groups.select(
        "season",
        "room_type",
        F.col("n").cast("bigint").alias("booking_count"),
        rounded_mean_cents("price_cents", "priced").alias("avg_price"),
        rounded_share("n", F.sum("n").over(in_season)).alias("occupancy_rate"),
    )


def season_room_type_share(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Season and room type shares as the original report computed them.

    The original joins per-type counts back on season alone, which pairs
    each room type with every distinct count ``v`` of its season. For each
    such pair it reports booking_count = n(s,t) x (types of s with count v)
    and occupancy_rate = 100 v / (types in s x sum of the distinct counts
    of s). The rows are produced from the (season, type) aggregate, whose
    size is bounded by seasons x room types, instead of by multiplying
    bookings. ``season_room_type_share_fixed`` is the intended measure.
    """
    groups = _confirmed_by_season_type(bookings, rooms)
    values = groups.groupBy("season", F.col("n").alias("v")).agg(F.count(F.lit(1)).alias("types_with_v"))
    per_season = values.groupBy("season").agg(
        F.sum("types_with_v").alias("types"), F.sum("v").alias("distinct_sum")
    )
    return groups.join(values, "season").join(per_season, "season").select(
        "season",
        "room_type",
        (F.col("n") * F.col("types_with_v")).cast("bigint").alias("booking_count"),
        rounded_mean_cents("price_cents", "priced").alias("avg_price"),
        rounded_share("v", F.col("types") * F.col("distinct_sum")).alias("occupancy_rate"),
    )


def season_price_listing(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """One line per Confirmed booking of a known room: season, room type, nightly price."""
    return (
        confirmed(bookings)
        .select("room_id", season("check_in").alias("season"))
        .join(room_types(rooms), "room_id")
        .select("season", "room_type", "price_per_night")
    )


def status_by_year_season(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Status counts and mean nightly price per creation year and check-in season.

    The year is the UTC calendar year of ``created_at``; the season is that
    of ``check_in``. Only bookings of rooms present in rooms count.
    """
    flags = status_flags()
    per_room = bookings.groupBy(
        "room_id",
        F.year(utc_date("created_at")).alias("year"),
        season("check_in").alias("season"),
    ).agg(
        F.count_if(flags["confirmed"]).alias("confirmed_count"),
        F.count_if(flags["pending"]).alias("pending_count"),
        F.count_if(flags["cancelled"]).alias("cancelled_count"),
        F.count(F.lit(1)).alias("n"),
    )
    per_group = (
        per_room.join(room_types(rooms), "room_id")
        .groupBy("year", "season")
        .agg(
            F.sum("confirmed_count").alias("confirmed_count"),
            F.sum("pending_count").alias("pending_count"),
            F.sum("cancelled_count").alias("cancelled_count"),
            *_priced_sums(),
        )
    )
    return per_group.select(
        F.col("year").cast("int").alias("year"),
        "season",
        F.col("confirmed_count").cast("bigint").alias("confirmed_count"),
        F.col("pending_count").cast("bigint").alias("pending_count"),
        F.col("cancelled_count").cast("bigint").alias("cancelled_count"),
        F.col("n").cast("bigint").alias("total_count"),
        rounded_mean_cents("price_cents", "priced").alias("avr_price"),
    ).orderBy("year", "season")


def _created_months(bookings: DataFrame) -> DataFrame:
    """Bookings per creation month (UTC): month start date and count."""
    return bookings.groupBy(F.trunc(utc_date("created_at"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("total_count")
    )


def monthly_booking_trend(bookings: DataFrame) -> DataFrame:
    """Bookings per creation month (``MM/yyyy``) beside the mean of all months, truncated.

    The month table has one row per calendar month, so the mean over it is a
    one-row aggregate joined back, not a window over bookings.
    """
    months = _created_months(bookings)
    mean = one_row(months.agg(F.sum("total_count").alias("s"), F.count(F.lit(1)).alias("m")))
    return (
        months.crossJoin(mean)
        .orderBy("month_start")
        .select(
            month_label("month_start").alias("created_at"),
            F.col("total_count").cast("bigint").alias("total_count"),
            F.floor(F.col("s") / F.col("m")).cast("bigint").alias("avr_count"),
        )
    )


def month_demand_tiers(bookings: DataFrame, low: int = 5, mid: int = 4) -> DataFrame:
    """Label calendar months Low, Mid or High season by their mean bookings created.

    The mean is over the years in which the month appears. Months are ranked
    by ascending exact mean (ties to the smaller month): the first ``low``
    are Low, the next ``mid`` Mid, the rest High. The ranking window runs
    over at most twelve rows.
    """
    months = _created_months(bookings)
    per_month = months.groupBy(F.month("month_start").alias("month")).agg(
        F.sum("total_count").alias("s"), F.count(F.lit(1)).alias("years")
    )
    exact_mean = F.col("s").cast("decimal(38,0)") / F.col("years").cast("decimal(38,0)")
    rank = F.row_number().over(Window.orderBy(exact_mean.asc(), F.col("month").asc()))
    return per_month.select(
        F.col("month").cast("int").alias("month"),
        rounded_ratio("s", "years", 2).alias("avg_bookings"),
        F.when(rank <= low, F.lit("Low")).when(rank <= low + mid, F.lit("Mid")).otherwise(F.lit("High")).alias("tier"),
    )


# Reference SQL (DuckDB) for the reports above, over views named after the tables.

_STATUS = """CASE WHEN lower(trim({c})) IN ('cancelled', 'canceled') THEN 'Cancelled'
     WHEN lower(trim({c})) = 'confirmed' THEN 'Confirmed'
     WHEN lower(trim({c})) = 'pending' THEN 'Pending' END"""
_TYPE = "upper(substr(trim({c}), 1, 1)) || lower(substr(trim({c}), 2))"
_SEASON = """CASE quarter({c}) WHEN 1 THEN 'Winter' WHEN 2 THEN 'Spring'
     WHEN 3 THEN 'Summer' WHEN 4 THEN 'Autumn' END"""
_MEAN_PRICE = """CASE WHEN count({p}) > 0 THEN
       CAST((2 * sum(CAST({p} * 100 AS HUGEINT)) + count({p})) // (2 * count({p})) AS DOUBLE) / 100 END"""

ROOM_TYPE_PRICE_DEMAND_SQL = f"""
SELECT {_TYPE.format(c='r.room_type')} AS room_type, count(*) AS room_nite,
       {_MEAN_PRICE.format(p='r.price_per_night')} AS avg_price
FROM bookings b LEFT JOIN rooms r ON r.room_id = b.room_id
GROUP BY 1
"""

_SEASON_TYPE = f"""
st AS (
  SELECT {_SEASON.format(c='b.check_in')} AS season, {_TYPE.format(c='r.room_type')} AS room_type,
         count(*) AS n, {_MEAN_PRICE.format(p='r.price_per_night')} AS avg_price
  FROM bookings b JOIN rooms r ON r.room_id = b.room_id
  WHERE {_STATUS.format(c='b.status')} = 'Confirmed'
  GROUP BY 1, 2
)
"""

SEASON_ROOM_TYPE_BOOKINGS_SQL = f"""
WITH {_SEASON_TYPE}
SELECT season, room_type, n AS booked_count FROM st
"""

SEASON_ROOM_TYPE_SHARE_FIXED_SQL = f"""
WITH {_SEASON_TYPE}
SELECT season, room_type, n AS booking_count, avg_price,
       CAST((20000 * n + sum(n) OVER w) // (2 * sum(n) OVER w) AS DOUBLE) / 100 AS occupancy_rate
FROM st
WINDOW w AS (PARTITION BY season)
"""

SEASON_ROOM_TYPE_SHARE_SQL = f"""
WITH {_SEASON_TYPE},
k AS (SELECT season, count(*) AS types FROM st GROUP BY season),
vm AS (SELECT season, n AS v, count(*) AS m FROM st GROUP BY 1, 2),
ds AS (SELECT season, sum(v) AS distinct_sum FROM vm GROUP BY season)
SELECT a.season, a.room_type, a.n * vm.m AS booking_count, a.avg_price,
       CAST((20000 * vm.v + k.types * ds.distinct_sum) // (2 * k.types * ds.distinct_sum) AS DOUBLE) / 100
         AS occupancy_rate
FROM st a
JOIN vm ON vm.season = a.season
JOIN k ON k.season = a.season
JOIN ds ON ds.season = a.season
"""

SEASON_PRICE_LISTING_SQL = f"""
SELECT {_SEASON.format(c='b.check_in')} AS season, {_TYPE.format(c='r.room_type')} AS room_type, r.price_per_night
FROM bookings b JOIN rooms r ON r.room_id = b.room_id
WHERE {_STATUS.format(c='b.status')} = 'Confirmed'
"""

STATUS_BY_YEAR_SEASON_SQL = f"""
SELECT CAST(year(CAST(timezone('UTC', b.created_at) AS DATE)) AS INTEGER) AS year,
       {_SEASON.format(c='b.check_in')} AS season,
       count(*) FILTER (WHERE {_STATUS.format(c='b.status')} = 'Confirmed') AS confirmed_count,
       count(*) FILTER (WHERE {_STATUS.format(c='b.status')} = 'Pending') AS pending_count,
       count(*) FILTER (WHERE {_STATUS.format(c='b.status')} = 'Cancelled') AS cancelled_count,
       count(*) AS total_count,
       {_MEAN_PRICE.format(p='r.price_per_night')} AS avr_price
FROM bookings b JOIN rooms r ON r.room_id = b.room_id
GROUP BY 1, 2
"""

_CREATED_MONTHS = """
mo AS (
  SELECT date_trunc('month', CAST(timezone('UTC', created_at) AS DATE)) AS month_start, count(*) AS total_count
  FROM bookings GROUP BY 1
)
"""

MONTHLY_BOOKING_TREND_SQL = f"""
WITH {_CREATED_MONTHS}
SELECT strftime(month_start, '%m/%Y') AS created_at, total_count,
       CAST(floor(avg(total_count) OVER ()) AS BIGINT) AS avr_count
FROM mo
"""

MONTH_DEMAND_TIERS_SQL = f"""
WITH {_CREATED_MONTHS},
pm AS (SELECT month(month_start) AS month, sum(total_count) AS s, count(*) AS years FROM mo GROUP BY 1),
rk AS (SELECT *, row_number() OVER (ORDER BY s / years, month) AS r FROM pm)
SELECT CAST(month AS INTEGER) AS month,
       CAST((200 * s + years) // (2 * years) AS DOUBLE) / 100 AS avg_bookings,
       CASE WHEN r <= 5 THEN 'Low' WHEN r <= 9 THEN 'Mid' ELSE 'High' END AS tier
FROM rk
"""
