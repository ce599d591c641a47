"""When bookings come: pick-up before the stay, time between a guest's bookings, and days unlike others.

Bookings are first counted per day (and room type or guest). What follows works
on these counts, whose number the calendar bounds, so neither a busy guest nor a
busy day holds up a task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import utc_date
from staylens.operators.common import confirmed, room_types

DEFAULT_AS_OF = dt.date(2025, 2, 11)
_YEAR_DAYS = 365
_LAST_NUMBER = 5  # later bookings of a guest count like the fifth


def _year_before(day: dt.date) -> dt.date:
    leap_day = (day.month, day.day) == (2, 29)
    return day.replace(year=day.year - 1, day=28 if leap_day else day.day)


def booking_pace(bookings: DataFrame, rooms: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Nights that each room type is expected to sell in ``as_of``'s month and the next eleven.

    ``on_books`` are the nights of Confirmed bookings made before ``as_of``. To
    these come, for each date ahead, as many nights as last year's dates still
    sold from that distance on: nights whose booking was made no more days
    before them. The same forecast, made a year earlier for the months of that
    year, is set against the nights then sold: ``past_error`` in percent.
    """
    before = _year_before(as_of)
    typed = room_types(rooms).where("room_type IS NOT NULL").select("room_id", "room_type")
    stays = confirmed(bookings).where(F.col("check_out") > F.col("check_in")).select(
        "room_id", "check_in", "check_out", utc_date("created_at").alias("made")
    )
    booked = (
        stays.where(F.col("made") < F.lit(as_of)).join(typed, "room_id")
        .select("room_type", "made", F.explode(F.sequence("check_in", F.date_sub("check_out", 1))).alias("night"))
        .groupBy("room_type", "made", "night").agg(F.count(F.lit(1)).alias("n"))
    )
    n, early = F.col("n"), F.col("made") < F.lit(before)
    by_month = booked.groupBy("room_type", F.trunc("night", "month").alias("month")).agg(
        F.sum("n").alias("sold"), F.sum(F.when(early, n)).alias("sold_early")
    )

    def last_year(day: dt.date) -> Column:
        return F.col("night").between(F.lit(day - dt.timedelta(days=_YEAR_DAYS)), F.lit(day - dt.timedelta(days=1)))

    by_lead = booked.groupBy("room_type", F.datediff("night", "made").alias("lead")).agg(
        F.sum(F.when(last_year(as_of), n)).alias("now"), F.sum(F.when(early & last_year(before), n)).alias("early")
    )
    first = as_of.replace(day=1)
    months = F.explode(F.sequence(F.lit(first), F.add_months(F.lit(first), 11), F.expr("INTERVAL 1 MONTH"))).alias("month")

    def days_left(month: Column, day: dt.date) -> Column:
        """Dates of the month that lie at least ``lead`` days after ``day``."""
        start = F.greatest(month, F.lit(day), F.date_add(F.lit(day), F.col("lead")))
        return F.greatest(F.datediff(F.last_day(month), start) + 1, F.lit(0))

    a_year_ago = F.add_months("month", -12)
    to_come = by_lead.select("*", months).groupBy("room_type", "month").agg(
        F.sum(F.col("now") * days_left(F.col("month"), as_of)).alias("coming"),
        F.sum(F.col("early") * days_left(a_year_ago, before)).alias("past_coming"),
    )
    past = by_month.select("room_type", F.add_months("month", 12).alias("month"), F.col("sold").alias("past_sold"),
                           F.col("sold_early").alias("past_on_books"))
    grid = typed.select("room_type").distinct().select("room_type", months)
    known = (
        grid.join(by_month.select("room_type", "month", "sold"), ["room_type", "month"], "left")
        .join(past, ["room_type", "month"], "left").join(to_come, ["room_type", "month"], "left")
        .na.fill(0, ["sold", "past_sold", "past_on_books", "coming", "past_coming"])
    )
    expected = known.select(
        "room_type", "month", F.col("sold").alias("on_books"),
        (F.col("sold") + F.col("coming") / _YEAR_DAYS).alias("expected_nights"),
        (F.col("past_on_books") + F.col("past_coming") / _YEAR_DAYS).alias("past_expected"),
        F.col("past_sold").alias("past_nights"),
    )
    error = 100 * (F.col("past_expected") - F.col("past_nights")) / F.nullif(F.col("past_nights"), F.lit(0))
    return expected.withColumn("past_error", error)


def time_to_next_booking(bookings: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How long guests take to book again, after their first, second, ... fifth or later booking.

    Each booking made before ``as_of``, of any status, starts a wait for the
    guest's next one; waits still open at ``as_of`` count as long as they last.
    For each length of an ended wait: the waits that lasted at least so long
    (``at_risk``), those that ended then (``returned``), and the estimated share
    of guests who have not booked again by then (``not_returned``, the
    Kaplan-Meier estimate).
    """
    made = utc_date("created_at")
    per_day = bookings.where(F.col("customer_id").isNotNull() & (made < F.lit(as_of))).groupBy("customer_id", made.alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    guest = Window.partitionBy("customer_id").orderBy("day")
    placed = per_day.select(
        "day", F.lead("day").over(guest).alias("next"), F.sum("n").over(guest).alias("last"), (F.sum("n").over(guest) - F.col("n")).alias("before")
    )
    # All bookings of a day but the last are followed on the same day.
    followed = [
        F.greatest(F.least(F.col("last") - 1, F.lit(k)) - F.greatest("before", F.lit(k - 1)), F.lit(0)) for k in range(1, _LAST_NUMBER)
    ]
    followed.append(F.greatest(F.col("last") - 1 - F.greatest("before", F.lit(_LAST_NUMBER - 1)), F.lit(0)))

    def wait(number, days, ended, waits) -> Column:
        return F.struct(
            number.cast("int").alias("booking_number"), days.cast("int").alias("days"), ended.alias("ended"), waits.cast("long").alias("waits")
        )

    last = wait(
        F.least("last", F.lit(_LAST_NUMBER)), F.datediff(F.coalesce("next", F.lit(as_of)), "day"), F.col("next").isNotNull(), F.lit(1)
    )
    same_day = [wait(F.lit(k), F.lit(0), F.lit(True), n) for k, n in enumerate(followed, 1)]
    lengths = placed.select(F.inline(F.array(last, *same_day))).where("waits > 0").groupBy("booking_number", "days").agg(
        F.sum("waits").alias("waits"), F.coalesce(F.sum(F.when(F.col("ended"), F.col("waits"))), F.lit(0)).alias("returned")
    )
    number = Window.partitionBy("booking_number")
    at_risk = F.sum("waits").over(number.orderBy(F.desc("days")))
    share = F.product(1 - F.col("returned") / F.col("at_risk")).over(number.orderBy("days"))
    return (
        lengths.withColumn("at_risk", at_risk).withColumn("not_returned", share).where("returned > 0")
        .select("booking_number", "days", "at_risk", "returned", "not_returned")
    )


def unusual_days(bookings: DataFrame, payments: DataFrame, weeks: int = 8, spreads: int = 5) -> DataFrame:
    """Days on which bookings made or money paid were far from usual for their weekday.

    A day is compared with the same weekday of the ``weeks`` weeks before and
    after it: ``usual`` is their median, ``spread`` the median distance from it.
    Medians hardly move with a few odd days, so one peak does not hide another.
    Given are the days further from usual than ``spreads`` times the spread.
    Refunds are subtracted, re-delivered payments count once, and days without
    rows between a measure's first and last date count as 0.
    """
    money = "decimal(38,2)"
    made = bookings.groupBy(utc_date("created_at").alias("day")).agg(F.count(F.lit(1)).cast(money).alias("value"))
    paid = (
        payments.select("payment_id", "payment_date", "amount").dropDuplicates(["payment_id"]).where("amount IS NOT NULL")
        .groupBy(F.col("payment_date").alias("day")).agg(F.sum("amount").cast(money).alias("value"))
    )
    found = made.select(F.lit("bookings").alias("measure"), "day", "value").unionByName(
        paid.select(F.lit("paid").alias("measure"), "day", "value")
    )
    calendar = found.groupBy("measure").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    # In quarters of a cent, the means of two middle values stay whole numbers.
    quarters = F.coalesce(F.col("value") * 400, F.lit(0)).cast("long")
    days = calendar.join(found, ["measure", "day"], "left").select("measure", "day", quarters.alias("x"))
    weekday = Window.partitionBy("measure", F.dayofweek("day")).orderBy("day")
    others = F.concat(F.collect_list("x").over(weekday.rowsBetween(-weeks, -1)), F.collect_list("x").over(weekday.rowsBetween(1, weeks)))

    def median(name: str) -> Column:
        return F.expr(f"(array_sort({name})[(size({name}) - 1) div 2] + array_sort({name})[size({name}) div 2]) div 2")

    compared = (
        days.withColumn("others", others).where(F.size("others") > 0).withColumn("usual", median("others"))
        .withColumn("distances", F.expr("transform(others, o -> abs(o - usual))")).withColumn("spread", median("distances"))
    )
    return compared.where(F.abs(F.col("x") - F.col("usual")) > spreads * F.col("spread")).select(
        "measure", "day", (F.col("x").cast("decimal(20,0)") / 400).cast(money).alias("value"),
        (F.col("usual") / 400).alias("usual"), (F.col("spread") / 400).alias("spread"),
    )


# Reference SQL (DuckDB) for the time between bookings, over views named after the tables.

TIME_TO_NEXT_BOOKING_SQL = """
WITH placed AS (
  SELECT least(row_number() OVER guest, 5) AS booking_number, CAST(created_at AS DATE) AS day,
         CAST(lead(created_at) OVER guest AS DATE) AS next
  FROM bookings
  WHERE customer_id IS NOT NULL AND created_at < TIMESTAMPTZ '2025-02-11 00:00:00+00'
  WINDOW guest AS (PARTITION BY customer_id ORDER BY created_at, booking_id)
),
waits AS (SELECT booking_number, coalesce(next, DATE '2025-02-11') - day AS days, next IS NOT NULL AS ended FROM placed),
risks AS (
  SELECT e.booking_number, e.days, count(*) AS at_risk, count(*) FILTER (WHERE w.days = e.days AND w.ended) AS returned
  FROM (SELECT DISTINCT booking_number, days FROM waits WHERE ended) e
  JOIN waits w ON w.booking_number = e.booking_number AND w.days >= e.days
  GROUP BY e.booking_number, e.days
)
SELECT a.booking_number, a.days, a.at_risk, a.returned, product(1 - b.returned / b.at_risk) AS not_returned
FROM risks a JOIN risks b ON b.booking_number = a.booking_number AND b.days <= a.days
GROUP BY ALL
"""
