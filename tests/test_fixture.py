"""Reports on the hand-sized extract, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from staylens.operators import anomalies as an
from staylens.operators import cancellations as ca
from staylens.operators import integrity as ig
from staylens.operators import occupancy as oc
from staylens.operators import pricing as pr
from staylens.operators import revenue as rv
from staylens.operators import rfm
from tests.conftest import same_rows
from tests.fixture import fixture_tables


@pytest.fixture(scope="module")
def t(spark):
    return fixture_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def d(s):
    return dt.date.fromisoformat(s)


def test_booking_share(t):
    assert rows(oc.lowest_share_room_type(t["bookings"], t["rooms"])) == [("Suite", 25.0)]
    same_rows(rows(oc.bookings_by_season(t["bookings"])), [("Autumn", 2), ("Winter", 1), ("Summer", 1)])
    assert oc.monthly_booking_share(t["bookings"]).count() == 6
    same_rows(
        rows(oc.monthly_booking_share_fixed(t["bookings"])),
        [(12, 2023, 100.0), (3, 2024, 50.0), (7, 2024, 50.0)],
    )


def test_nights_and_occupancy(t):
    nights = oc.room_nights(t["bookings"])
    assert nights.count() == 8
    assert nights.where("booking_id = 8").count() == 0
    daily = rows(oc.daily_occupancy(t["bookings"], t["rooms"]))
    assert len(daily) == 5 and all(r[3] == 100.0 for r in daily)


def test_payment_rules(t):
    late = rows(an.late_unconfirmed_payments(t["payments"], t["bookings"]))
    assert sorted(r[1] for r in late) == [4, 5, 6]
    after = rows(an.payments_after_cancellation(t["payments"], t["bookings"]))
    assert sorted(r[1] for r in after) == [4, 5, 6]
    assert rows(an.payments_before_booking(t["payments"], t["bookings"])) == [(1, 1)]
    assert rows(an.repeated_card_payments(t["payments"], t["bookings"])) == [(4, "B", 4)]


def test_guest_and_room_rules(t):
    same_rows(rows(an.duplicate_guest_bookings(t["bookings"], t["customers"])), [(1, 2), (2, 2)])
    assert rows(an.double_bookings(t["bookings"])) == [(201, d("2024-03-31"), d("2024-04-02"), 2, 2)]
    same_rows(rows(an.overlapping_stays(t["bookings"])), [(201, 3, 4, 2), (201, 3, 5, 1), (201, 4, 5, 1)])
    same_rows(
        rows(an.conflict_groups(t["bookings"])),
        [(3, 201, 3, 3), (4, 201, 3, 3), (5, 201, 3, 3)],
    )


def test_no_shows_and_cancelled_usage(t):
    assert rows(an.no_show_customers(t["bookings"], t["customers"], t["payments"])) == [
        (2, Decimal("40.00"), d("2024-03-31"), d("2024-04-02"), 4)
    ]
    assert rows(an.no_show_customers_fixed(t["bookings"], t["customers"], t["payments"])) == []
    same_rows(
        rows(an.cancelled_service_usage(t["bookings"], t["service_usage"])),
        [("Summary", 1, 1, 3), ("Detailed", 2, 4, 3)],
    )


def test_revenue(t):
    assert rows(rv.top_service_by_quantity(t["service_usage"], t["services"])) == [("Gym", 2, 6)]
    assert rows(rv.top_service_by_revenue(t["service_usage"], t["services"])) == [("Spa", 1, Decimal("80.00"))]
    assert rows(rv.booking_concentration(t["bookings"])) == [(50.0,)]
    assert rows(rv.revenue_concentration(t["bookings"], t["customers"], t["payments"])) == [(75.0,)]
    assert rows(rv.top_room_type_by_revenue(t["bookings"], t["rooms"], t["payments"])) == [
        ("Standard", Decimal("300.00"))
    ]


def test_trend_and_cancellations(t):
    same_rows(
        rows(pr.monthly_booking_trend(t["bookings"])),
        [("12/2023", 3, 2), ("03/2024", 3, 2), ("06/2024", 2, 2)],
    )
    assert rows(ca.cancellation_rate(t["bookings"])) == [(37.5,)]
    same_rows(
        rows(ca.cancellation_rate_by_room_type(t["bookings"], t["rooms"])),
        [("Standard", 0.0, 25.0), ("Suite", 75.0, 25.0), (None, 0.0, 25.0)],
    )


def test_rfm(t):
    metrics = rfm.rfm_metrics(t["bookings"], t["payments"], dt.date(2025, 2, 11))
    same_rows(rows(metrics), [(1, 409, 2, 300), (2, 314, 4, 40), (3, None, 0, None)])
    segments = rows(rfm.rfm_segments(rfm.rfm_scores(metrics)))
    same_rows(segments, [(1, 3, 2, 3, "Promising"), (2, 2, 3, 2, "About To Sleep"), (3, 1, 1, 1, "Hibernating")])
    fixed = rfm.rfm_distribution_fixed(rfm.rfm_segments(rfm.rfm_scores_fixed(metrics)))
    same_rows(
        rows(fixed),
        [
            ("Potential Loyalists", 1, 33.3),
            ("About To Sleep", 1, 33.3),
            ("Hibernating", 1, 33.3),
            ("Total", 3, 100.0),
        ],
    )


def test_foreign_key_orphans(t):
    audit = {(r[0], r[1]): r[6] for r in rows(ig.foreign_key_audit(t))}
    assert audit[("bookings", "room_id")] == 1
    assert audit[("payments", "booking_id")] == 1
    assert sum(audit.values()) == 2


def test_season_share_as_written(spark, t):
    """One season with 3 Standard and 1 Suite Confirmed bookings."""
    from staylens.sources.schemas import SCHEMAS

    created = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    bookings = spark.createDataFrame(
        [(i, 1, room, d("2024-07-10"), d("2024-07-11"), "Confirmed", created, None) for i, room in
         [(1, 101), (2, 101), (3, 102), (4, 201)]],
        SCHEMAS["bookings"],
    )
    as_written = rows(pr.season_room_type_share(bookings, t["rooms"]))
    same_rows(
        [(r[1], r[4]) for r in as_written],
        [("Standard", 37.5), ("Standard", 12.5), ("Suite", 37.5), ("Suite", 12.5)],
    )
    fixed = rows(pr.season_room_type_share_fixed(bookings, t["rooms"]))
    same_rows([(r[1], r[4]) for r in fixed], [("Standard", 75.0), ("Suite", 25.0)])
