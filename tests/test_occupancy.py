"""Occupancy and booking-share reports against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylens.operators import occupancy as occ
from staylens.sources import HotelTables
from tests.conftest import compare_with_sql, data_path

FOLDERS = ["odd", "sf0.01"]

CASES = {
    "room_type_share_price": (lambda t: occ.room_type_share_price(t.bookings, t.rooms), occ.ROOM_TYPE_SHARE_PRICE_SQL),
    "lowest_share_room_type": (lambda t: occ.lowest_share_room_type(t.bookings, t.rooms), occ.LOWEST_SHARE_ROOM_TYPE_SQL),
    "bookings_by_season": (lambda t: occ.bookings_by_season(t.bookings), occ.BOOKINGS_BY_SEASON_SQL),
    "monthly_booking_share": (lambda t: occ.monthly_booking_share(t.bookings), occ.MONTHLY_BOOKING_SHARE_SQL),
    "monthly_booking_share_fixed": (
        lambda t: occ.monthly_booking_share_fixed(t.bookings),
        occ.MONTHLY_BOOKING_SHARE_FIXED_SQL,
    ),
    "seasonal_booking_share": (lambda t: occ.seasonal_booking_share(t.bookings), occ.SEASONAL_BOOKING_SHARE_SQL),
    "room_nights": (lambda t: occ.room_nights(t.bookings), occ.ROOM_NIGHTS_SQL),
    "daily_occupancy": (lambda t: occ.daily_occupancy(t.bookings, t.rooms), occ.DAILY_OCCUPANCY_SQL),
    "monthly_occupancy": (lambda t: occ.monthly_occupancy(t.bookings, t.rooms), occ.MONTHLY_OCCUPANCY_SQL),
    "seasonal_occupancy": (lambda t: occ.seasonal_occupancy(t.bookings, t.rooms), occ.SEASONAL_OCCUPANCY_SQL),
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    build, sql = CASES[name]
    tables = HotelTables(spark, data_path(folder))
    compare_with_sql(build(tables), sql, data_path(folder))


def test_room_nights_law(spark):
    """Each Confirmed stay expands into exactly check_out - check_in nights."""
    tables = HotelTables(spark, data_path("odd"))
    nights = occ.room_nights(tables.bookings).groupBy("booking_id").count()
    stays = (
        tables.bookings.where(F.lower(F.trim("status")) == "confirmed")
        .where(F.col("check_out") > F.col("check_in"))
        .select("booking_id", F.datediff("check_out", "check_in").alias("expected"))
    )
    bad = stays.join(nights, "booking_id", "left").where(F.coalesce("count", F.lit(0)) != F.col("expected"))
    assert bad.count() == 0


def test_fixed_monthly_shares_sum_to_100(spark):
    tables = HotelTables(spark, data_path("odd"))
    sums = occ.monthly_booking_share_fixed(tables.bookings).groupBy("year").agg(F.sum("occupancy_rate").alias("s"))
    for row in sums.collect():
        assert abs(row["s"] - 100) < 0.01 * 12
