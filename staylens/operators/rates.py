"""What rooms were offered for: the rate of every night sold, and the price that would have earned most.

Rates are offered per room and month; a month without one keeps the last known
rate. The rates of a room are few, as the calendar bounds them, so they travel
to its stays as one sorted list. Nights are formed after that join and never
shuffled, and a busy room's stays can be split between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.common import confirmed, room_types
from staylens.operators.occupancy import room_nights


def _rate_history(room_rates: DataFrame) -> DataFrame:
    """``room_id`` and ``rates``: its known rates by month, the one with the larger id where a month has several."""
    latest = room_rates.where("nightly_rate IS NOT NULL").groupBy("room_id", "rate_month").agg(
        F.max_by("nightly_rate", "rate_id").alias("nightly_rate")
    )
    return latest.groupBy("room_id").agg(F.array_sort(F.collect_list(F.struct("rate_month", "nightly_rate"))).alias("rates"))


def nightly_rates(bookings: DataFrame, room_rates: DataFrame) -> DataFrame:
    """Every night of a Confirmed stay with the rate its room was offered for at the time.

    One row per night of :func:`room_nights`: the rate of the latest month on or
    before the night, however old, rows without a rate left out. ``rate_month``
    and ``nightly_rate`` are NULL before a room's first rate.
    """
    stays = confirmed(bookings).where(F.col("check_out") > F.col("check_in"))
    nights = stays.join(_rate_history(room_rates), "room_id", "left").select(
        "booking_id", "room_id", "rates", F.explode(F.sequence("check_in", F.date_sub("check_out", 1))).alias("curr_check_in")
    )
    known = F.filter("rates", lambda r: r["rate_month"] <= F.col("curr_check_in"))
    in_force = F.try_element_at(known, F.lit(-1))
    return nights.select(
        "booking_id", "room_id", "curr_check_in",
        in_force["rate_month"].alias("rate_month"), in_force["nightly_rate"].alias("nightly_rate"),
    )


def _offers(rooms: DataFrame, bookings: DataFrame, room_rates: DataFrame) -> DataFrame:
    """Each rate that a room with a type was offered for, with the percentage of that month's nights it was taken.

    A night that two bookings share counts once: the days of a month are bits of
    one number per room and month, which tasks combine before the shuffle.
    """
    day = F.expr("shiftleft(1L, dayofmonth(curr_check_in))")
    taken = room_nights(bookings).groupBy("room_id", F.trunc("curr_check_in", "month").alias("month_start")).agg(
        F.bit_count(F.bit_or(day)).alias("nights")
    )
    typed = room_types(rooms).where("room_type IS NOT NULL").select("room_id", "room_type")
    return (
        room_rates.where("nightly_rate > 0")
        .withColumn("month_start", F.trunc("rate_month", "month"))
        .join(typed, "room_id")
        .join(taken, ["room_id", "month_start"], "left")
        .select(
            "room_type",
            F.year("month_start").alias("year"),
            F.month("month_start").alias("month"),
            F.col("nightly_rate").cast("double").alias("rate"),
            (100 * F.coalesce("nights", F.lit(0)) / F.dayofmonth(F.last_day("month_start"))).alias("occupancy"),
        )
    )


def optimal_price_model(rooms: DataFrame, bookings: DataFrame, room_rates: DataFrame) -> DataFrame:
    """The nightly price per room type and calendar month that should earn most, and what it is now.

    An observation is a room offered at a rate in a month, with its occupancy in
    percent. The demand line is the least-squares line of occupancy on rate over
    all years. ``recommended_price`` is where price times the line is largest
    between the lowest and the highest rate seen; the lower price wins a tie. It
    and what follows from the line are NULL where all rates or all occupancies
    are equal. The current figures are means over the latest year observed.
    """
    means = [
        F.count(F.lit(1)).alias("observations"),
        F.avg("rate").alias("current_avg_price"),
        F.avg("occupancy").alias("current_occupancy"),
        (F.avg(F.col("rate") * F.col("occupancy")) / 100).alias("current_revpar"),
    ]
    line = [
        F.min("rate").alias("low"), F.max("rate").alias("high"),
        (F.min("occupancy") < F.max("occupancy")).alias("varied"),
        F.regr_slope("occupancy", "rate").alias("slope"),
        F.regr_intercept("occupancy", "rate").alias("start"),
        F.regr_r2("occupancy", "rate").alias("fit"),
    ]
    # One pass sums each year and all years together; only a row per group is left to join.
    groups = [["room_type", "month"], ["room_type", "month", "year"]]
    summed = _offers(rooms, bookings, room_rates).groupingSets(groups, "room_type", "month", "year").agg(
        F.grouping("year").alias("all_years"), *means, *line
    )
    latest = summed.where("all_years = 0").groupBy("room_type", "month").agg(
        *[F.max_by(c, "year").alias(c) for c in ("current_avg_price", "current_occupancy", "current_revpar")]
    )
    fitted = summed.where("all_years = 1").select("room_type", "month", "observations", "low", "high", "varied", "slope", "start", "fit")

    def demand(price):
        return F.col("start") + F.col("slope") * price

    peak = F.greatest(F.least(-F.col("start") / (2 * F.nullif(F.col("slope"), F.lit(0.0))), "high"), "low")
    better_end = F.when(F.col("high") * demand(F.col("high")) > F.col("low") * demand(F.col("low")), F.col("high")).otherwise(F.col("low"))
    tells = F.col("varied") & (F.col("low") < F.col("high"))
    price = F.when(tells & (F.col("slope") < 0), peak).when(tells, better_end)
    expected = demand(F.col("recommended_price"))
    return fitted.join(latest, ["room_type", "month"]).withColumn("recommended_price", price).select(
        "room_type", "month", "current_avg_price", "current_occupancy", "current_revpar",
        F.when(tells, F.col("slope")).alias("price_slope"), F.when(tells, F.col("fit")).alias("price_fit"),
        "recommended_price", expected.alias("expected_occupancy"),
        (F.col("recommended_price") * expected / 100).alias("expected_revpar"), "observations",
    )


# Reference SQL (DuckDB) for the reports above, over views named after the tables.

ROOM_NIGHTS_CTE = """nights AS (
  SELECT booking_id, room_id, CAST(unnest(generate_series(check_in, check_out - 1, INTERVAL 1 DAY)) AS DATE) AS night
  FROM bookings
  WHERE lower(trim(status, chr(9) || chr(10) || chr(13) || ' ')) = 'confirmed' AND check_out > check_in
)"""

NIGHTLY_RATES_SQL = f"""
WITH {ROOM_NIGHTS_CTE},
rates AS (
  SELECT room_id, rate_month, arg_max(nightly_rate, rate_id) AS nightly_rate
  FROM room_rates WHERE nightly_rate IS NOT NULL GROUP BY room_id, rate_month
)
SELECT n.booking_id, n.room_id, n.night AS curr_check_in, r.rate_month, r.nightly_rate
FROM nights n ASOF LEFT JOIN rates r ON r.room_id = n.room_id AND r.rate_month <= n.night
"""
