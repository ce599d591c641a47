"""Booking pace, time between bookings and unusual days against brute-force versions and hand-made rows (all made up)."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from statistics import median

import pytest

from staylens.operators import timing
from staylens.sources import HotelTables
from staylens.sources.schemas import SCHEMAS
from tests.conftest import compare_with_sql, data_path, same_rows

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def extract(spark, request):
    return HotelTables(spark, data_path(request.param))


def _utc(moment):
    return moment.astimezone(dt.timezone.utc).date()


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _forecast(nights, as_of, first):
    """Nights (type, night, made) of bookings made before ``as_of``: (on the books, expected) per type in the month of ``first``."""
    known = [(t, n, m) for t, n, m in nights if m < as_of]
    out = {}
    for room_type in {t for t, _, _ in nights}:
        own = [(n, m) for t, n, m in known if t == room_type]
        booked = sum((n.year, n.month) == (first.year, first.month) for n, _ in own)
        leads, coming, day = [(n - m).days for n, m in own if as_of - 365 * DAY <= n < as_of], 0, first
        while day.month == first.month:
            if day >= as_of:
                coming += sum(lead <= (day - as_of).days for lead in leads)
            day += DAY
        out[room_type] = (booked, booked + coming / 365)
    return out


@pytest.mark.parametrize("as_of", [dt.date(2025, 2, 11), dt.date(2024, 2, 29)])
def test_booking_pace_matches_brute_force(extract, as_of):
    types = {r.room_id: r.room_type.strip().capitalize() for r in extract.rooms.collect() if r.room_type is not None}
    nights = []
    for r in extract.bookings.collect():
        if (r.status or "").strip().lower() == "confirmed" and r.check_out and r.room_id in types:
            nights += [(types[r.room_id], r.check_in + i * DAY, _utc(r.created_at)) for i in range((r.check_out - r.check_in).days)]
    before = dt.date(as_of.year - 1, as_of.month, min(as_of.day, 28) if as_of.month == 2 else as_of.day)
    expected = []
    for i in range(12):
        month = dt.date(as_of.year + (as_of.month + i - 1) // 12, (as_of.month + i - 1) % 12 + 1, 1)
        earlier = month.replace(year=month.year - 1)
        now, then = _forecast(nights, as_of, month), _forecast(nights, before, earlier)
        for room_type in set(types.values()):
            sold = sum(t == room_type and m < as_of and n.replace(day=1) == earlier for t, n, m in nights)
            booked, coming = now.get(room_type, (0, 0))
            past = then.get(room_type, (0, 0))[1]
            expected.append((room_type, month, booked, coming, past, sold, 100 * (past - sold) / sold if sold else None))
    same_rows(_rows(timing.booking_pace(extract.bookings, extract.rooms, as_of)), expected)


def _bookings(spark, made):
    rows = [(i, guest, 1, dt.date(2024, 1, 1), None, None, dt.datetime.fromisoformat(f"{at}+00:00"), None) for i, (guest, at) in enumerate(made)]
    return spark.createDataFrame(rows, SCHEMAS["bookings"])


def test_time_to_next_booking_equals_a_table_worked_out_by_hand(spark):
    made = [
        (1, "2024-01-01 23:00"), (1, "2024-01-11 01:00"),  # first wait 10 days, second open for 10
        (2, "2024-01-01 10:00"), (2, "2024-01-01 12:00"),  # same day, second open for 20
        (3, "2024-01-11 10:00"),  # first open for 10
        (4, "2024-01-16 10:00"), (4, "2024-01-21 00:00"),  # first open for 5: the second comes too late
        (None, "2024-01-02 10:00"), (None, "2024-01-03 10:00"),
    ]
    found = timing.time_to_next_booking(_bookings(spark, made), dt.date(2024, 1, 21))
    same_rows(_rows(found), [(1, 0, 4, 1, 3 / 4), (1, 10, 2, 1, 3 / 8)])


def test_many_bookings_a_day_count_in_their_places(spark):
    made = [(1, "2024-01-01 10:00")] * 3 + [(1, "2024-01-04 10:00")] * 5
    found = timing.time_to_next_booking(_bookings(spark, made), dt.date(2024, 1, 10))
    same_rows(_rows(found), [(1, 0, 1, 1, 0), (2, 0, 1, 1, 0), (3, 3, 1, 1, 0), (4, 0, 1, 1, 0), (5, 0, 4, 3, 1 / 4)])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_time_to_next_booking_matches_reference_sql(spark, folder):
    t = HotelTables(spark, data_path(folder))
    compare_with_sql(timing.time_to_next_booking(t.bookings), timing.TIME_TO_NEXT_BOOKING_SQL, data_path(folder))


def test_unusual_days_match_brute_force(extract):
    made = Counter(_utc(r.created_at) for r in extract.bookings.collect())
    paid = Counter()
    for day, amount in {r.payment_id: (r.payment_date, r.amount) for r in extract.payments.collect()}.values():
        if amount is not None:
            paid[day] += amount
    expected = []
    for name, series in (("bookings", made), ("paid", paid)):
        day, last = min(series), max(series)
        first = day
        while day <= last:
            near = [day + 7 * i * DAY for i in range(-8, 9) if i]
            others = [Decimal(series[d]) for d in near if first <= d <= last]
            if others:
                usual = median(others)
                spread = median(abs(x - usual) for x in others)
                if abs(series[day] - usual) > 5 * spread:
                    expected.append((name, day, series[day], usual, spread))
            day += DAY
    assert expected
    same_rows(_rows(timing.unusual_days(extract.bookings, extract.payments)), expected)


def test_planted_peaks_are_found_and_a_steady_series_is_not(spark):
    made, start = [], dt.date(2024, 1, 1)
    for i in range(140):
        day = start + i * DAY
        weekend = day.weekday() >= 5
        count = (19 if weekend else 3) + i // 7 * 5 % 7 + (60 if i in (70, 77) else 0)
        made += [(1, f"{day} 10:00")] * count
    found = timing.unusual_days(_bookings(spark, made), spark.createDataFrame([], SCHEMAS["payments"])).collect()
    assert {r.day for r in found} == {start + 70 * DAY, start + 77 * DAY} and {r.measure for r in found} == {"bookings"}
