"""The cancellation forecast: what it may know, whom it judges, and how well."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from staylens.operators.cancellation_forecast import cancellation_forecast, upcoming_bookings
from staylens.sources import HotelTables
from staylens.sources.schemas import SCHEMAS

CUTOFF = dt.date(2024, 11, 11)
CHANGES = "change_id long, booking_id long, new_status string, changed_at timestamp"


def at(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day + "T10:00:00")


def booking(i, created, check_in, status="Confirmed"):
    return (i, 1, 1, dt.date.fromisoformat(check_in), None, status, at(created), None)


def payment(i, of, day):
    return (i, of, Decimal("9.00"), dt.date.fromisoformat(day), None, "cash", at(day))


def tables(spark, bookings, changes, payments):
    return spark.createDataFrame(bookings, SCHEMAS["bookings"]), spark.createDataFrame(changes, CHANGES), spark.createDataFrame(payments, SCHEMAS["payments"])


def test_only_what_was_known_on_the_day_counts(spark):
    earlier = dt.date(2024, 10, 1)
    given = tables(
        spark,
        [
            booking(1, "2024-09-01", "2024-12-01", "Cancelled"),  # to come on both days
            booking(2, "2024-09-01", "2024-10-20"),  # over by the cut-off
            booking(3, "2024-11-11", "2024-12-01"),  # made on the day of the cut-off: too late
            booking(4, "2024-09-01", "2024-12-01"),  # cancelled before the cut-off
        ],
        [(1, 1, "pending", at("2024-09-20")), (1, 1, "pending", at("2024-09-20")), (2, 1, "Confirmed", at("2024-10-20")), (3, 1, "canceled", at("2024-11-20")), (4, 4, "Cancelled", at("2024-10-05"))],
        [payment(1, 1, "2024-10-01"), payment(2, 1, "2024-10-09"), payment(3, 2, "2024-09-05")],
    )
    rows = {(r.booking_id, r.seen_on): r for r in upcoming_bookings(*given, [CUTOFF, earlier]).collect()}
    assert set(rows) == {(1, CUTOFF), (1, earlier), (2, earlier), (4, earlier)}
    facts = {k: (r.paid, r.confirmed, r.pending, r.changes, r.known_end, r.current) for k, r in rows.items()}
    assert facts == {
        (1, CUTOFF): (1, 1, 0, 2, "Confirmed", "Cancelled"),
        (1, earlier): (0, 0, 1, 1, "Confirmed", "Cancelled"),
        (2, earlier): (1, 0, 0, 0, "Confirmed", "Confirmed"),
        (4, earlier): (0, 0, 0, 0, "Cancelled", "Cancelled"),
    }


def test_without_a_past_or_without_bookings(spark):
    found = cancellation_forecast(*tables(spark, [booking(5, "2024-11-01", "2024-12-01")], [], [])).collect()
    assert [tuple(r) for r in found] == [(5, 0.5, None)]
    assert cancellation_forecast(*tables(spark, [], [], [])).count() == 0


def test_ranks_real_cancellations_better_than_payments_alone(spark):
    t = HotelTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    found = {r.booking_id: r for r in cancellation_forecast(t.bookings, t.booking_changes, t.payments).collect()}
    known = {r.booking_id: r for r in upcoming_bookings(t.bookings, t.booking_changes, t.payments, [CUTOFF]).collect()}
    assert set(found) == set(known) and all(0 <= r.cancel_probability <= 1 for r in found.values())

    def auc(score):
        tested = [(score(i), r.current == "Cancelled") for i, r in known.items() if i % 5 == 0]
        pairs = [(a > b) + (a == b) / 2 for a, ends in tested if ends for b, stays in tested if not stays]
        return sum(pairs) / len(pairs)

    own = auc(lambda i: found[i].cancel_probability)
    assert {round(r.holdout_auc, 9) for r in found.values()} == {round(own, 9)}
    assert own > auc(lambda i: -known[i].paid) + 0.05


def test_how_held_out_bookings_end_changes_no_prediction(spark):
    past = [booking(i, "2024-08-01", "2024-10-01", "Cancelled" if i % 3 else "Confirmed") for i in range(1, 40)]
    coming = [booking(i, "2024-10-01", "2024-12-01") for i in range(40, 60)]
    paid = [payment(i, i, "2024-08-05") for i in range(1, 40, 3)]
    turned = [(*b[:5], "Cancelled" if b[0] % 5 == 0 else b[5], *b[6:]) for b in past + coming]
    late = [(i, i, "Cancelled", at("2024-11-20")) for i in range(40, 60, 5)]
    first = {r.booking_id: r.cancel_probability for r in cancellation_forecast(*tables(spark, past + coming, [], paid)).collect()}
    second = {r.booking_id: r.cancel_probability for r in cancellation_forecast(*tables(spark, turned, late, paid)).collect()}
    assert len(first) == 20 and first == second
