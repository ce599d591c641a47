"""Reports judged on hand-made rows: planted causes, repeated alerts, run order and streams without data."""

from __future__ import annotations

import datetime as dt

from staylens.operators import cancellations
from staylens.plans import sinks
from staylens.sources.schemas import SCHEMAS
from staylens.streaming import aggregates, payments


def _ts(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)


def test_a_planted_cause_of_cancellations_ranks_first(spark):
    """Bookings first recorded by the call centre are cancelled, all others stay; a cancelling channel explains nothing."""
    bookings, changes = [], []
    for i in range(40):
        planted = i % 4 == 0
        check_in = dt.date(2024, 5, 1) + dt.timedelta(days=i % 3)
        bookings.append((i, i, 1, check_in, check_in + dt.timedelta(days=2), "\tCancelled" if planted else "Confirmed", _ts("2024-04-01"), None))
        changes.append((2 * i, i, "Pending", _ts("2024-04-02"), _ts("2024-04-02"), "call centre" if planted else "web"))
        if planted:
            changes.append((2 * i + 1, i, "Cancelled", _ts("2024-04-03"), _ts("2024-04-03"), "web"))
    found = cancellations.cancellation_reasons(
        spark.createDataFrame(bookings, SCHEMAS["bookings"]),
        spark.createDataFrame([(1, "Suite", None, None)], SCHEMAS["rooms"]),
        spark.createDataFrame(changes, SCHEMAS["booking_changes"]),
        spark.createDataFrame([(1, 4, " Weather", None), (2, 4, "weather", None), (3, 8, "", None)], SCHEMAS["cancellation_notes"]),
    ).collect()
    noted = {r["value"]: (r["bookings"], r["cancelled"], r["lift"]) for r in found if r["factor"] == "noted reason"}
    assert noted == {"weather": (1, 1, 4.0), None: (39, 9, 36 / 39)}
    best = max((r for r in found if r["factor"] != "noted reason"), key=lambda r: r["lift"])
    assert (best["factor"], best["value"], best["cancellation_rate"], best["lift"]) == ("first channel", "call centre", 100.0, 4.0)
    assert all(r["lift"] < 2 for r in found if r["factor"] not in ("first channel", "noted reason"))


def test_noted_reasons_worked_out_by_hand(spark):
    """Three cancelled bookings have a reason: all a price, one of the two without a request also the weather."""
    stay = (dt.date(2024, 5, 1), dt.date(2024, 5, 3))
    bookings = [(i, i, 1, *stay, "Confirmed" if i == 5 else "Canceled", _ts("2024-04-30"), "late, please" if i == 1 else " \n") for i in range(1, 6)]
    notes = [(1, 1, "Price"), (2, 2, " price"), (3, 2, "price"), (4, 3, "PRICE"), (5, 3, "weather"), (6, 4, ""), (7, 5, "weather"), (8, 99, "price")]
    found = cancellations.noted_cancellation_reasons(
        spark.createDataFrame(bookings, SCHEMAS["bookings"]),
        spark.createDataFrame([(1, None, None, None)], SCHEMAS["rooms"]),
        spark.createDataFrame([], SCHEMAS["booking_changes"]),
        spark.createDataFrame([(*n, None) for n in notes], SCHEMAS["cancellation_notes"]),
        min_support=30,
    ).collect()
    got = {(r.reason, r.traits): (r.bookings, round(r.support), round(r.confidence), round(r.lift, 6)) for r in found}
    everyone, without = "lead time=0-6; stay length=2; season=Spring", "special request=no"
    assert got["price", ""] == got["price", everyone] == (3, 100, 100, 1) and got["weather", ""] == (1, 33, 33, 1)
    assert got["price", without] == got["price", f"{everyone}; {without}"] == (2, 67, 100, 1)
    assert got["weather", without] == (1, 33, 50, 1.5) and got["price", "special request=yes"] == (1, 33, 100, 1)
    assert len(found) == len(got) == 8 * 5


def test_a_payment_is_alerted_once_though_its_booking_changes(spark, tmp_path):
    columns = "booking_id long, payment_id long, check_in date, payment_date date, status string"
    row = (1, 10, dt.date(2024, 1, 1), dt.date(2024, 1, 5))
    write = payments.append_new_alerts(f"{tmp_path}/alerts")
    write(spark.createDataFrame([(*row, "Pending"), (*row, "Pending")], columns), 0)
    write(spark.createDataFrame([(*row, "Cancelled"), (2, 11, *row[2:], "Cancelled")], columns), 1)
    found = sorted((r["payment_id"], r["status"]) for r in payments.read_alerts(spark, f"{tmp_path}/alerts").collect())
    assert found == [(10, "Pending"), (11, "Cancelled")]


def test_run_names_sort_by_time():
    names = [sinks.new_run_id() for _ in range(200)]
    assert [n.rsplit("-", 1)[0] for n in names] == sorted(n.rsplit("-", 1)[0] for n in names) and len(names[0].split("-")[1]) == 21


def test_streams_without_data_read_as_empty(spark, tmp_path):
    rooms = spark.createDataFrame([(1, "Suite", None, None)], SCHEMAS["rooms"])
    assert aggregates.read_daily_occupancy(spark, f"{tmp_path}/none", rooms).count() == 0
    assert aggregates.read_monthly_trend(spark, f"{tmp_path}/none").count() == 0
