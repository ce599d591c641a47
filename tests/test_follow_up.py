"""Work lists, segment reports and BI tables against brute-force versions and hand-made rows (all made up)."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from staylens.operators import anomalies as an
from staylens.operators import dashboards as da
from staylens.operators import follow_up as fo
from staylens.operators import offers as of
from staylens.operators import status as st
from staylens.sources import HotelTables
from staylens.sources.schemas import SCHEMAS
from tests.conftest import compare_with_sql, data_path, same_rows
from tests.fixture import fixture_tables


@pytest.fixture(scope="module")
def t(spark):
    return fixture_tables(spark)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def extract(spark, request):
    return HotelTables(spark, data_path(request.param))


def rows(df):
    return [tuple(r) for r in df.collect()]


def d(s):
    return dt.date.fromisoformat(s)


def frame(spark, name, values):
    return spark.createDataFrame(values, SCHEMAS[name])


def test_booking_facts_by_hand(t):
    got = {
        r["booking_id"]: r
        for r in da.booking_facts(
            t["customers"], t["rooms"], t["bookings"], t["payments"], t["service_usage"], t["booking_changes"]
        ).collect()
    }
    assert sorted(got) == list(range(1, 9))
    assert tuple(got[1]) == (1, 1, "Standard", "Confirmed", d("2023-12-30"), "Autumn", 3, 29, 300, 110, True)
    assert tuple(got[4]) == (4, 2, "Suite", "Cancelled", d("2024-03-31"), "Winter", 2, 30, 40, 30, True)
    assert (got[7]["room_type"], got[7]["status"], got[7]["flagged"]) == (None, "Pending", False)
    assert (got[8]["nights"], got[8]["room_paid"]) == (None, 0)


def test_booking_facts_agrees_with_its_parts(extract):
    e = extract
    facts = da.booking_facts(e.customers, e.rooms, e.bookings, e.payments, e.service_usage, e.booking_changes)
    got = {r["booking_id"]: r for r in facts.collect()}
    assert len(got) == facts.count() == e.bookings.count()
    flagged = {r[0] for r in an.anomaly_flags(e.bookings, e.payments).collect()}
    assert {k for k, r in got.items() if r["flagged"]} == flagged
    for r in st.booking_status_merge(e.bookings, e.booking_changes).collect():
        assert got[r["booking_id"]]["status"] == r["status"]
    amounts = {r["payment_id"]: (r["booking_id"], r["amount"]) for r in e.payments.collect()}
    paid = Counter()
    for booking, amount in amounts.values():
        paid[booking] += amount or 0
    assert all(r["room_paid"] == paid[k] for k, r in got.items())


def test_revenue_dashboard_by_hand(t):
    got = {
        (r["month"], r["room_type"]): tuple(r)[2:]
        for r in da.revenue_dashboard(t["rooms"], t["bookings"], t["payments"], t["service_usage"]).collect()
    }
    assert got[(None, "All")] == (8, 3, 3, 8, 340, 140)
    assert got[(d("2023-12-01"), "Standard")] == got[(d("2023-12-01"), "All")] == (2, 0, 1, 6, 300, 110)
    assert got[(None, "Suite")] == (4, 3, 1, 2, 40, 30)
    assert got[(d("2024-07-01"), "Unknown")] == (1, 0, 1, 0, 0, 0)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_revenue_dashboard_matches_reference_sql(spark, folder):
    e = HotelTables(spark, data_path(folder))
    compare_with_sql(
        da.revenue_dashboard(e.rooms, e.bookings, e.payments, e.service_usage), da.REVENUE_DASHBOARD_SQL, data_path(folder)
    )


def _segments(spark, extract):
    """Any split of the customers serves: here by the last digit of their id."""
    return extract.bookings.selectExpr("customer_id", "concat('s', customer_id % 4) AS rfm_segment").distinct()


def test_personal_offers_match_brute_force(spark, extract):
    e = extract
    segments = {r[0]: r[1] for r in _segments(spark, e).collect() if r[0] is not None}
    guest = {r["booking_id"]: r["customer_id"] for r in e.bookings.collect()}
    name = {r["service_id"]: r["service_name"].strip().lower() for r in e.services.collect()}
    used = defaultdict(set)
    for r in e.service_usage.collect():
        if (r["quantity"] or 0) > 0 and r["service_id"] in name and guest.get(r["booking_id"]) is not None:
            used[guest[r["booking_id"]]].add(name[r["service_id"]])
    users = defaultdict(Counter)
    for customer, services in used.items():
        users[segments[customer]].update(services)
    expected = []
    for customer, segment in segments.items():
        new = [(-n, s) for s, n in users[segment].items() if s not in used[customer]]
        n, offer = min(new, default=(None, None))
        expected.append((customer, segment, offer, None if n is None else -n))
    same_rows(rows(of.personal_offers(_segments(spark, e), e.bookings, e.services, e.service_usage)), expected)


def test_segment_profile_matches_brute_force(spark, extract):
    e = extract
    segment = {r[0]: r[1] for r in _segments(spark, e).collect() if r[0] is not None}
    bookings = {r["booking_id"]: r for r in e.bookings.collect() if r["customer_id"] is not None}
    of_booking = {k: segment[r["customer_id"]] for k, r in bookings.items()}
    size, booked, cancelled, paid, spent = Counter(segment.values()), Counter(of_booking.values()), Counter(), Counter(), Counter()
    types, quantity = defaultdict(Counter), defaultdict(Counter)
    room = {r["room_id"]: r["room_type"].strip().capitalize() for r in e.rooms.collect() if r["room_type"] is not None}
    name = {r["service_id"]: r["service_name"] for r in e.services.collect()}
    for k, r in bookings.items():
        cancelled[of_booking[k]] += (r["status"] or "").strip().lower() in ("cancelled", "canceled")
        if r["room_id"] in room:
            types[of_booking[k]][room[r["room_id"]]] += 1
    for booking, amount in {r["payment_id"]: (r["booking_id"], r["amount"]) for r in e.payments.collect()}.values():
        if booking in of_booking:
            paid[of_booking[booking]] += amount or 0
    for r in e.service_usage.collect():
        if r["booking_id"] in of_booking:
            spent[of_booking[r["booking_id"]]] += r["total_price"] or 0
            if r["quantity"] is not None and r["service_id"] in name:
                quantity[of_booking[r["booking_id"]]][r["service_id"]] += r["quantity"]
    expected = []
    for s, n in size.items():
        usual = min(((-c, x) for x, c in types[s].items()), default=(0, None))[1]
        top = min(((-c, x) for x, c in quantity[s].items()), default=(0, None))[1]
        expected.append((s, n, booked[s], 100 * cancelled[s] / booked[s], paid[s], spent[s], usual, top, name.get(top)))
    same_rows(rows(of.segment_profile(_segments(spark, e), e.bookings, e.payments, e.rooms, e.services, e.service_usage)), expected)


def test_purpose_of_payments_after_cancellation(spark, t):
    got = rows(fo.cancelled_payment_purpose(t["bookings"], t["payments"], t["service_usage"]))
    same_rows(got, [(i, 4, Decimal(10), 30, 30, "services") for i in (4, 5, 6)])
    at = dt.datetime(2024, 4, 9)
    more = [(7, 4, Decimal("0.01"), d("2024-04-09"), None, "cash", at)] * 2 + [
        (8, 4, Decimal(-5), d("2024-04-09"), None, "cash", at),
        (9, 4, None, d("2024-04-09"), None, "cash", at),
        (10, 5, Decimal(5), d("2024-04-09"), None, "cash", at),
    ]
    payments = t["payments"].where("payment_id < 7").unionByName(frame(spark, "payments", more))
    got = {r["payment_id"]: r["purpose"] for r in fo.cancelled_payment_purpose(t["bookings"], payments, t["service_usage"]).collect()}
    assert got == {4: "error", 5: "error", 6: "error", 7: "error", 8: "refund", 9: None, 10: "compensation"}


def test_early_payment_causes_match_brute_force(extract):
    e = extract
    bookings = {r["booking_id"]: r for r in e.bookings.collect()}
    payments = {r["payment_id"]: r for r in e.payments.collect()}
    first = {}
    for p in payments.values():
        if (p["amount"] or 0) > 0:
            first[p["booking_id"]] = min(p["payment_date"], first.get(p["booking_id"], dt.date.max))
    stays = defaultdict(list)
    for b in bookings.values():
        if (b["status"] or "").strip().lower() == "confirmed" and b["check_out"] and b["check_out"] > b["check_in"]:
            stays[b["customer_id"]].append(b)
    expected = []
    for r in an.payments_before_booking_rows(e.payments, e.bookings).dropDuplicates(["payment_id"]).selectExpr(
        "payment_id", "booking_id", "payment_date", "datediff(created_at, payment_date) AS days"
    ).collect():
        guest, day = bookings[r["booking_id"]]["customer_id"], r["payment_date"]
        unpaid = 0 if guest is None else sum(
            b["booking_id"] != r["booking_id"] and b["check_out"] <= day and first.get(b["booking_id"], dt.date.max) >= day
            for b in stays[guest]
        )
        cause = "unpaid stay" if unpaid else "cut-off" if r["days"] == 1 else "unexplained"
        expected.append((*r, unpaid, cause))
    assert expected
    same_rows(rows(fo.early_payment_causes(e.bookings, e.payments)), expected)


def test_unsettled_stays(spark, t):
    got = rows(fo.unsettled_stays(t["bookings"], t["booking_changes"], t["payments"], t["service_usage"]))
    assert got == [(7, 999, d("2024-07-01"), d("2024-07-02"), None, 224, 0, False, False)]
    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    changes = frame(spark, "booking_changes", [(2, 4, "pending ", at, at, "web"), (3, 7, "Confirmed", at, at, "web")])
    got = rows(fo.unsettled_stays(t["bookings"], changes, t["payments"], t["service_usage"]))
    assert [(r[0], *r[5:]) for r in got] == [(4, 315, 40, True, True)]
    assert rows(fo.unsettled_stays(t["bookings"], changes, t["payments"], t["service_usage"], d("2024-04-02"))) == []


def test_shared_cards_ignore_masks_and_writing(spark, t):
    at = dt.datetime(2024, 4, 9)
    # Made-up card numbers: one written in three ways, one masked.
    cards = [(1, 1, "1111 2222"), (2, 3, "1111-2222"), (2, 3, "1111-2222"), (3, 7, "11112222"), (4, 99, "11112222"), (5, 8, "11112222"),
             (6, 1, "**** 2222"), (7, 3, "**** 2222"), (8, 7, "**** 2222"), (9, 1, " "), (10, 1, None)]
    payments = frame(spark, "payments", [(i, b, Decimal(i), d(f"2024-01-{i:02}"), c, "card", at) for i, b, c in cards])
    assert rows(fo.shared_cards(t["bookings"], payments, more_than=2)) == [
        ("11112222", 3, 4, 4, Decimal(11), d("2024-01-01"), d("2024-01-05"))
    ]
    assert rows(fo.shared_cards(t["bookings"], payments)) == []


def test_guest_accounts(spark, t):
    at = dt.datetime(2024, 1, 1)
    people = [(1, "Ana Example ", "A@x.test"), (2, "ana example", " a@X.test"), (3, "Ana Éxample", "a@x.test"), (5, "Cy", None), (6, "Cy", " "), (7, "Cy", None)]
    customers = frame(spark, "customers", [(i, n, e, None, None, at) for i, n, e in people])
    same_rows(
        rows(fo.guest_accounts(customers, t["bookings"])),
        [(1, 1, 2, 7), (2, 1, 2, 7), (3, 3, 1, 1), (5, 5, 1, 0), (6, 6, 1, 0), (7, 7, 1, 0)],
    )
