"""Nightly rates and the price model against brute-force versions and planted demand."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from staylens.operators import rates
from staylens.sources import HotelTables
from staylens.sources.schemas import SCHEMAS
from tests.conftest import compare_with_sql, data_path


def _frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def _day(s):
    return dt.date.fromisoformat(s)


def _stay(booking, room, first, last, status="Confirmed"):
    return (booking, 1, room, _day(first), _day(last), status, None, None)


def test_each_night_takes_the_last_known_rate(spark):
    offered = [
        (1, 10, _day("2024-01-01"), Decimal("50.00")),
        (2, 10, _day("2024-02-01"), None),
        (3, 10, _day("2024-04-01"), Decimal("70.00")),
        (4, 10, _day("2024-04-01"), Decimal("65.00")),  # same month: the larger id counts
        (5, 11, _day("2024-03-01"), Decimal("90.00")),
    ]
    stays = [
        _stay(1, 10, "2023-12-31", "2024-01-02"),
        _stay(2, 10, "2024-03-31", "2024-04-02", " confirmed"),
        _stay(3, 12, "2024-05-01", "2024-05-02"),
        _stay(4, 10, "2024-05-01", "2024-05-02", "Pending"),
        _stay(5, 10, "2024-05-02", "2024-05-02"),
    ]
    found = rates.nightly_rates(_frame(spark, "bookings", stays), _frame(spark, "room_rates", offered)).collect()
    got = {(r.booking_id, str(r.curr_check_in)): (r.rate_month and str(r.rate_month), r.nightly_rate and int(r.nightly_rate)) for r in found}
    assert len(found) == 5 and got == {
        (1, "2023-12-31"): (None, None), (1, "2024-01-01"): ("2024-01-01", 50),
        (2, "2024-03-31"): ("2024-01-01", 50), (2, "2024-04-01"): ("2024-04-01", 65),
        (3, "2024-05-01"): (None, None),
    }


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_nightly_rates_match_reference_sql(spark, folder):
    t = HotelTables(spark, data_path(folder))
    compare_with_sql(rates.nightly_rates(t.bookings, t.room_rates), rates.NIGHTLY_RATES_SQL, data_path(folder))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_price_model_matches_brute_force(spark, folder):
    t = HotelTables(spark, data_path(folder))
    taken = defaultdict(set)
    for r in t.bookings.collect():
        if (r.status or "").strip().lower() == "confirmed" and r.check_out and r.check_out > r.check_in:
            for n in range((r.check_out - r.check_in).days):
                night = r.check_in + dt.timedelta(days=n)
                taken[r.room_id, night.year, night.month].add(night)
    room_type = {r.room_id: r.room_type.strip().capitalize() for r in t.rooms.collect() if r.room_type is not None}
    seen = defaultdict(list)
    for r in t.room_rates.collect():
        if r.nightly_rate and r.nightly_rate > 0 and r.room_id in room_type:
            y, m = r.rate_month.year, r.rate_month.month
            share = 100 * len(taken[r.room_id, y, m]) / calendar.monthrange(y, m)[1]
            seen[room_type[r.room_id], m].append((float(r.nightly_rate), share, y))
    got = {(r.room_type, r.month): r for r in rates.optimal_price_model(t.rooms, t.bookings, t.room_rates).collect()}
    assert set(got) == set(seen)
    for key, points in seen.items():
        rate, share, year = np.array(points).T
        row, now = got[key], year == year.max()
        assert row.observations == len(points)
        means = rate[now].mean(), share[now].mean(), (rate * share)[now].mean() / 100
        assert (row.current_avg_price, row.current_occupancy, row.current_revpar) == pytest.approx(means)
        if len(set(rate)) == 1 or len(set(share)) == 1:
            assert {row.price_slope, row.price_fit, row.recommended_price, row.expected_occupancy, row.expected_revpar} == {None}
            continue
        slope, start = np.polyfit(rate, share, 1)
        tried = np.linspace(rate.min(), rate.max(), 20_001)
        earned = tried * (start + slope * tried) / 100
        assert row.price_slope == pytest.approx(slope, rel=1e-6, abs=1e-9)
        assert row.price_fit == pytest.approx(np.corrcoef(rate, share)[0, 1] ** 2, rel=1e-6, abs=1e-9)
        assert row.expected_revpar == pytest.approx(earned.max(), rel=1e-6, abs=1e-9)
        assert row.expected_occupancy == pytest.approx(start + slope * row.recommended_price, rel=1e-6, abs=1e-9)
        assert rate.min() <= row.recommended_price <= rate.max()


def test_planted_demand_gives_its_best_price(spark):
    # In April 20, 15 and 10 nights are sold at 100, 150 and 200: 100*20, 150*15 and 200*10 peak at 150.
    sold = {1: (100, 20), 2: (150, 15), 3: (200, 10)}
    rooms = _frame(spark, "rooms", [(i, " suite", None, None) for i in sold])
    bookings = _frame(spark, "bookings", [_stay(i, i, "2024-04-01", f"2024-04-{1 + n}") for i, (_, n) in sold.items()] * 2)
    offered = _frame(spark, "room_rates", [(i, i, _day("2024-04-01"), Decimal(p)) for i, (p, _) in sold.items()])
    row = rates.optimal_price_model(rooms, bookings, offered).first()
    assert (row.room_type, row.month, row.observations) == ("Suite", 4, 3)
    assert (row.recommended_price, row.price_fit, row.expected_occupancy) == pytest.approx((150, 1, 50))
    assert row.expected_revpar == pytest.approx(75)
