"""Review-rule reports against their reference SQL and brute-force checks."""

from __future__ import annotations

import pytest

from staylens.operators import anomalies as an
from staylens.sources import HotelTables
from tests.conftest import compare_with_sql, duck, data_path, same_rows

FOLDERS = ["odd", "sf0.01"]

CASES = {
    "late_unconfirmed_payments": (
        lambda t: an.late_unconfirmed_payments(t.payments, t.bookings),
        an.LATE_UNCONFIRMED_PAYMENTS_SQL,
    ),
    "payments_after_cancellation": (
        lambda t: an.payments_after_cancellation(t.payments, t.bookings),
        an.PAYMENTS_AFTER_CANCELLATION_SQL,
    ),
    "duplicate_guest_bookings": (
        lambda t: an.duplicate_guest_bookings(t.bookings, t.customers),
        an.DUPLICATE_GUEST_BOOKINGS_SQL,
    ),
    "repeated_card_payments": (
        lambda t: an.repeated_card_payments(t.payments, t.bookings),
        an.REPEATED_CARD_PAYMENTS_SQL,
    ),
    "no_show_customers": (
        lambda t: an.no_show_customers(t.bookings, t.customers, t.payments),
        an.NO_SHOW_CUSTOMERS_SQL,
    ),
    "no_show_customers_fixed": (
        lambda t: an.no_show_customers_fixed(t.bookings, t.customers, t.payments),
        an.NO_SHOW_CUSTOMERS_FIXED_SQL,
    ),
    "cancelled_service_usage": (
        lambda t: an.cancelled_service_usage(t.bookings, t.service_usage),
        an.CANCELLED_SERVICE_USAGE_SQL,
    ),
    "payments_before_booking": (
        lambda t: an.payments_before_booking(t.payments, t.bookings),
        an.PAYMENTS_BEFORE_BOOKING_SQL,
    ),
    "payments_before_booking_rows": (
        lambda t: an.payments_before_booking_rows(t.payments, t.bookings),
        an.PAYMENTS_BEFORE_BOOKING_ROWS_SQL,
    ),
    "cancelled_check_ins": (lambda t: an.cancelled_check_ins(t.bookings), an.CANCELLED_CHECK_INS_SQL),
    "clean_bookings": (lambda t: an.clean_bookings(t.bookings), an.CLEAN_BOOKINGS_SQL),
    "double_bookings": (lambda t: an.double_bookings(t.bookings), an.DOUBLE_BOOKINGS_SQL),
    "overlapping_stays": (lambda t: an.overlapping_stays(t.bookings), an.OVERLAPPING_STAYS_SQL),
    "conflict_groups": (lambda t: an.conflict_groups(t.bookings), an.CONFLICT_GROUPS_SQL),
    "anomaly_flags": (lambda t: an.anomaly_flags(t.bookings, t.payments), an.ANOMALY_FLAGS_SQL),
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    build, sql = CASES[name]
    tables = HotelTables(spark, data_path(folder))
    compare_with_sql(build(tables), sql, data_path(folder))


def test_conflict_groups_match_connected_components(spark):
    """Groups equal the connected components of the overlap graph, found by union-find."""
    folder = data_path("odd")
    pairs = duck(folder).execute(an.OVERLAPPING_STAYS_SQL).fetchall()
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    rooms = {}
    for room, a, b, _ in pairs:
        rooms[a] = rooms[b] = room
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members: dict[int, list[int]] = {}
    for x in rooms:
        members.setdefault(find(x), []).append(x)
    expected = [(x, rooms[x], min(m), len(m)) for m in members.values() for x in m]
    tables = HotelTables(spark, folder)
    actual = [tuple(r) for r in an.conflict_groups(tables.bookings).collect()]
    same_rows(actual, expected)


def test_overlap_pairs_survive_partitioning(spark):
    """The pair list does not depend on how the input is partitioned."""
    tables = HotelTables(spark, data_path("odd"))
    one = an.overlapping_stays(tables.bookings.coalesce(1)).collect()
    many = an.overlapping_stays(tables.bookings.repartition(7)).collect()
    same_rows([tuple(r) for r in one], [tuple(r) for r in many])
