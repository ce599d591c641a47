"""Cancellation rates, and the noted reasons and booking traits behind them."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions import (
    CANCELLED,
    is_status,
    rounded_quotient,
    rounded_ratio,
    rounded_share,
    season,
    utc_date,
)
from staylens.functions.text import trimmed
from staylens.operators.common import one_row, room_types


def cancellation_rate(bookings: DataFrame) -> DataFrame:
    """Cancelled bookings as a percentage of all bookings, to 6 places; NULL without bookings.

    One pass over bookings computes both counts.
    """
    return bookings.agg(
        rounded_share(F.count_if(is_status("status", CANCELLED)), F.count(F.lit(1)), 6).alias("cancellation_rate")
    )


def cancellation_rate_by_room_type(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Cancellation rate per room type (2 places) beside the unweighted mean of those rates.

    The mean (6 places) is over the rounded group rates, so it is not the
    overall rate. Unknown rooms and rooms without a type form the NULL group.
    """
    per_room = bookings.groupBy("room_id").agg(
        F.count_if(is_status("status", CANCELLED)).alias("cancelled"), F.count(F.lit(1)).alias("n")
    )
    per_type = (
        per_room.join(room_types(rooms).select("room_id", "room_type"), "room_id", "left")
        .groupBy("room_type")
        .agg(F.sum("cancelled").alias("cancelled"), F.sum("n").alias("n"))
        .withColumn("hundredths", rounded_quotient("cancelled", "n", 10_000))
    )
    mean = one_row(
        per_type.agg(F.sum("hundredths").alias("h"), F.count(F.lit(1)).alias("groups"))
    )
    return per_type.crossJoin(mean).select(
        "room_type",
        rounded_share("cancelled", "n").alias("cancellation_rate"),
        rounded_ratio("h", F.col("groups") * F.lit(100), 6).alias("avr_cancl_rate"),
    )


TRAITS = ("lead time", "stay length", "room type", "season", "special request", "first channel")


def _code(column: str) -> Column:
    """A free-text code trimmed and in lower case; NULL if nothing is left."""
    return F.nullif(F.lower(trimmed(column)), F.lit(""))


def booking_traits(bookings: DataFrame, rooms: DataFrame, booking_changes: DataFrame, notes: DataFrame) -> DataFrame:
    """Each booking's ``booking_id``, ``cancelled``, a column per trait of ``TRAITS``, and its different noted ``reasons``.

    Traits are text; one that a booking lacks is NULL. The first channel is the
    source of the booking's earliest change. Copies of changes and notes alter
    nothing.
    """
    channel = booking_changes.groupBy("booking_id").agg(
        _code(F.min_by("source", F.struct("changed_at", "change_id"))).alias("first channel")
    )
    noted = notes.groupBy("booking_id").agg(F.array_sort(F.collect_set(_code("reason"))).alias("reasons"))
    lead, nights = F.datediff("check_in", utc_date("created_at")), F.datediff("check_out", "check_in")
    # The join on the room comes first: a busy room can be split there, as the next join deals the rows out anew.
    return (
        bookings.join(room_types(rooms).select("room_id", F.col("room_type").alias("room type")), "room_id", "left")
        .join(channel, "booking_id", "left")
        .join(noted, "booking_id", "left")
        .select(
            "booking_id",
            is_status("status", CANCELLED).alias("cancelled"),
            F.when(lead < 0, "below 0").when(lead < 7, "0-6").when(lead < 30, "7-29").when(lead < 90, "30-89").otherwise("90+")
            .alias("lead time"),
            F.when(nights > 0, nights.cast("string")).alias("stay length"),
            "room type",
            season("check_in").alias("season"),
            F.when(F.length(trimmed("special_request")) > 0, "yes").otherwise("no").alias("special request"),
            "first channel",
            F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons"),
        )
    )


def cancellation_reasons(bookings: DataFrame, rooms: DataFrame, booking_changes: DataFrame, notes: DataFrame) -> DataFrame:
    """What guests and staff noted about cancellations, and which kinds of booking are cancelled more often.

    One row per factor and value: the bookings with the value, how many of them
    are Cancelled, their share in percent, and the lift over the share of all
    bookings. Factors are the ``TRAITS`` and the ``noted reason``, under which a
    booking with several reasons counts once each. Bookings without a value
    form the NULL group.
    """
    stated = [F.struct(F.lit(t).alias("factor"), F.col(t).alias("value")) for t in TRAITS]
    reasons = F.when(F.size("reasons") > 0, F.col("reasons")).otherwise(F.array(F.lit(None).cast("string")))
    noted = F.transform(reasons, lambda r: F.struct(F.lit("noted reason").alias("factor"), r.alias("value")))
    by_value = (
        booking_traits(bookings, rooms, booking_changes, notes)
        .select("cancelled", F.inline(F.concat(F.array(*stated), noted)))
        .groupBy("factor", "value")
        .agg(F.count(F.lit(1)).alias("bookings"), F.count_if("cancelled").alias("cancelled"))
    )
    # Every booking has one lead time, so these values add up to all bookings.
    overall = by_value.where(F.col("factor") == TRAITS[0]).agg((F.sum("cancelled") / F.sum("bookings")).alias("overall"))
    rate = F.col("cancelled") / F.col("bookings")
    return by_value.crossJoin(one_row(overall)).select(
        "factor", "value", "bookings", "cancelled",
        (100 * F.col("cancelled") / F.col("bookings")).alias("cancellation_rate"),
        F.when(F.col("overall") > 0, rate / F.nullif(F.col("overall"), F.lit(0.0))).alias("lift"),
    )


def noted_cancellation_reasons(
    bookings: DataFrame, rooms: DataFrame, booking_changes: DataFrame, notes: DataFrame, min_support: float = 1
) -> DataFrame:
    """Which noted reasons go with which kinds of cancelled booking.

    Only Cancelled bookings with a noted reason take part. For each reason and
    each set of traits, from none to all, that at least ``min_support`` percent
    of them have together: the bookings, their share of all (``support``), of
    those with these traits (``confidence``), and how many times that is the
    reason's share among all (``lift``).

    Bookings with the same reason and traits are counted together first, so the
    64 sets of traits are formed from a table that the values bound, not from
    the bookings. A NULL reason there stands for all bookings, each counted once.
    """
    named = [F.concat(F.lit(f"{t}="), F.col(t)).alias(t) for t in TRAITS]
    alike = (
        booking_traits(bookings, rooms, booking_changes, notes)
        .where(F.col("cancelled") & (F.size("reasons") > 0))
        .select(*named, F.explode(F.concat("reasons", F.array(F.lit(None).cast("string")))).alias("reason"))
        .groupBy("reason", *TRAITS).agg(F.count(F.lit(1)).alias("n"))
    )
    sets = [["reason", *chosen] for size in range(len(TRAITS) + 1) for chosen in combinations(TRAITS, size)]
    has_all = reduce(lambda a, b: a & b, [(F.grouping(t) == 1) | F.col(t).isNotNull() for t in TRAITS])
    counts = (
        alike.groupingSets(sets, "reason", *TRAITS)
        .agg(F.sum("n").alias("bookings"), F.concat_ws("; ", *TRAITS).alias("traits"), has_all.alias("has_all"))
        .where("has_all").select("reason", "traits", "bookings")
    )
    everyone = counts.where("reason IS NULL").select("traits", F.col("bookings").alias("with_traits"))
    total = everyone.where("traits = ''").select(F.col("with_traits").alias("total"))
    reasons = counts.where("reason IS NOT NULL")
    alone = reasons.where("traits = ''").select("reason", F.col("bookings").alias("with_reason"))
    n = F.col("bookings")
    return (
        reasons.crossJoin(one_row(total)).where(n * 100 >= F.lit(min_support) * F.col("total"))
        .join(everyone, "traits").join(alone, "reason")
        .select(
            "reason", "traits", "bookings", (100 * n / F.col("total")).alias("support"),
            (100 * n / F.col("with_traits")).alias("confidence"),
            ((n / F.col("with_traits")) / (F.col("with_reason") / F.col("total"))).alias("lift"),
        )
    )


# Reference SQL (DuckDB) for the reports above, over views named after the tables.

_STATUS = """CASE WHEN lower(trim({c})) IN ('cancelled', 'canceled') THEN 'Cancelled'
     WHEN lower(trim({c})) = 'confirmed' THEN 'Confirmed'
     WHEN lower(trim({c})) = 'pending' THEN 'Pending' END"""
_TYPE = "upper(substr(trim({c}), 1, 1)) || lower(substr(trim({c}), 2))"

CANCELLATION_RATE_SQL = f"""
SELECT CASE WHEN count(*) > 0 THEN
         CAST((2 * 100000000 * count(*) FILTER (WHERE {_STATUS.format(c='status')} = 'Cancelled') + count(*))
              // (2 * count(*)) AS DOUBLE) / 1000000 END AS cancellation_rate
FROM bookings
"""

CANCELLATION_RATE_BY_ROOM_TYPE_SQL = f"""
WITH g AS (
  SELECT {_TYPE.format(c='r.room_type')} AS room_type,
         (20000 * count(*) FILTER (WHERE {_STATUS.format(c='b.status')} = 'Cancelled') + count(*))
           // (2 * count(*)) AS h
  FROM bookings b LEFT JOIN rooms r ON r.room_id = b.room_id
  GROUP BY 1
)
SELECT room_type, CAST(h AS DOUBLE) / 100 AS cancellation_rate,
       CAST((2 * 1000000 * sum(h) OVER () + 100 * count(*) OVER ()) // (2 * 100 * count(*) OVER ()) AS DOUBLE)
         / 1000000 AS avr_cancl_rate
FROM g
"""

_LEAD = "date_diff('day', CAST(b.created_at AS DATE), b.check_in)"
_NIGHTS = "date_diff('day', b.check_in, b.check_out)"

_TRAITS_SQL = f"""
channel AS (
  SELECT booking_id, nullif(lower(trim(source, chr(9) || chr(10) || chr(13) || ' ')), '') AS first_channel
  FROM (SELECT booking_id, source, row_number() OVER (PARTITION BY booking_id ORDER BY changed_at, change_id) AS k
        FROM booking_changes)
  WHERE k = 1
),
reasons AS (
  SELECT DISTINCT booking_id, lower(trim(reason, chr(9) || chr(10) || chr(13) || ' ')) AS reason
  FROM cancellation_notes
  WHERE trim(reason, chr(9) || chr(10) || chr(13) || ' ') <> ''
),
traits AS (
  SELECT b.booking_id,
         coalesce({_STATUS.format(c='b.status')} = 'Cancelled', false) AS cancelled,
         CASE WHEN {_LEAD} < 0 THEN 'below 0' WHEN {_LEAD} <= 6 THEN '0-6'
              WHEN {_LEAD} <= 29 THEN '7-29' WHEN {_LEAD} <= 89 THEN '30-89' ELSE '90+' END AS lead_time,
         CASE WHEN {_NIGHTS} > 0 THEN CAST({_NIGHTS} AS VARCHAR) END AS stay_length,
         {_TYPE.format(c='r.room_type')} AS room_type,
         CASE quarter(b.check_in) WHEN 1 THEN 'Winter' WHEN 2 THEN 'Spring' WHEN 3 THEN 'Summer'
              WHEN 4 THEN 'Autumn' END AS season,
         CASE WHEN length(trim(b.special_request, chr(9) || chr(10) || chr(13) || ' ')) > 0 THEN 'yes' ELSE 'no' END AS request,
         c.first_channel
  FROM bookings b
  LEFT JOIN channel c ON c.booking_id = b.booking_id
  LEFT JOIN rooms r ON r.room_id = b.room_id
)"""

CANCELLATION_REASONS_SQL = f"""
WITH {_TRAITS_SQL},
stacked AS (
  SELECT 'lead time' AS factor, lead_time AS value, cancelled FROM traits
  UNION ALL SELECT 'stay length', stay_length, cancelled FROM traits
  UNION ALL SELECT 'room type', room_type, cancelled FROM traits
  UNION ALL SELECT 'season', season, cancelled FROM traits
  UNION ALL SELECT 'special request', request, cancelled FROM traits
  UNION ALL SELECT 'first channel', first_channel, cancelled FROM traits
  UNION ALL SELECT 'noted reason', reason, cancelled FROM traits LEFT JOIN reasons USING (booking_id)
),
by_value AS (
  SELECT factor, value, count(*) AS bookings, count(*) FILTER (WHERE cancelled) AS cancelled
  FROM stacked GROUP BY factor, value
),
overall AS (SELECT count(*) AS all_n, count(*) FILTER (WHERE cancelled) AS all_c FROM traits)
SELECT factor, value, bookings, cancelled, 100.0::DOUBLE * cancelled / bookings AS cancellation_rate,
       CASE WHEN all_c > 0 THEN (cancelled::DOUBLE / bookings) / (all_c::DOUBLE / all_n) END AS lift
FROM by_value, overall
"""

NOTED_CANCELLATION_REASONS_SQL = f"""
WITH {_TRAITS_SQL},
chosen AS (SELECT * FROM traits WHERE cancelled AND booking_id IN (SELECT booking_id FROM reasons)),
subsets AS (
  SELECT booking_id, m,
         concat_ws('; ', CASE WHEN m & 1 > 0 THEN 'lead time=' || lead_time END,
                   CASE WHEN m & 2 > 0 THEN 'stay length=' || stay_length END,
                   CASE WHEN m & 4 > 0 THEN 'room type=' || room_type END,
                   CASE WHEN m & 8 > 0 THEN 'season=' || season END,
                   CASE WHEN m & 16 > 0 THEN 'special request=' || request END,
                   CASE WHEN m & 32 > 0 THEN 'first channel=' || first_channel END) AS traits
  FROM chosen, (SELECT unnest(range(64)) AS m)
  WHERE (m & 2 = 0 OR stay_length IS NOT NULL) AND (m & 4 = 0 OR room_type IS NOT NULL)
    AND (m & 32 = 0 OR first_channel IS NOT NULL)
),
having_traits AS (SELECT traits, count(*) AS n FROM subsets GROUP BY traits),
found AS (SELECT reason, traits, count(*) AS bookings FROM subsets JOIN reasons USING (booking_id) GROUP BY reason, traits),
total AS (SELECT count(*)::DOUBLE AS n FROM chosen)
SELECT f.reason, f.traits, f.bookings, 100 * f.bookings / total.n AS support,
       100.0::DOUBLE * f.bookings / h.n AS confidence,
       (f.bookings::DOUBLE / h.n) / (a.bookings / total.n) AS lift
FROM found f JOIN having_traits h USING (traits) JOIN found a ON a.reason = f.reason AND a.traits = '', total
WHERE 100 * f.bookings >= total.n
"""
