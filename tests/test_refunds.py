"""Refund audit and revenue by month of payment against a brute-force version."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from staylens.operators import refunds
from staylens.sources import HotelTables
from tests.conftest import data_path, same_rows


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def extract(spark, request):
    t = HotelTables(spark, data_path(request.param))
    payments = {r.payment_id: r for r in t.payments.collect()}
    filed = {}
    for r in sorted(t.refunds.collect(), key=lambda r: -r.refund_id):
        filed[r.payment_id] = r
    given = {}
    for p in payments.values():
        if p.amount is not None and p.amount < 0:
            named = payments.get(filed[p.payment_id].reverses_payment_id) if p.payment_id in filed else None
            given[p.payment_id] = named if named and named.amount and named.amount > 0 else None
    return t, payments, filed, given


def test_refund_audit(extract):
    t, payments, filed, given = extract
    back, expected = defaultdict(Decimal), []
    for i, original in given.items():
        if original:
            back[original.payment_id] -= payments[i].amount
    for i, original in given.items():
        p, total = payments[i], back[original.payment_id] if original else None
        if i not in filed:
            finding = "not filed"
        elif not original:
            finding = "no payment"
        elif p.booking_id is None or p.booking_id != original.booking_id:
            finding = "other booking"
        elif p.payment_date < original.payment_date:
            finding = "too early"
        else:
            finding = "too much" if total > original.amount else "fine"
        known = (original.payment_id, original.amount) if original else (None, None)
        expected.append((i, p.amount, filed[i].refund_id if i in filed else None, *known, total, finding))
    assert len({r[-1] for r in expected}) >= 4
    same_rows([tuple(r) for r in refunds.refund_audit(t.payments, t.refunds).collect()], expected)


def test_revenue_by_payment_month(extract):
    t, payments, _, given = extract
    sums = defaultdict(lambda: [Decimal(0)] * 3)

    def add(payment, *amounts):
        key = payment.payment_date.replace(day=1), payment.method.strip().lower()
        sums[key] = [a + b for a, b in zip(sums[key], amounts)]

    for i, p in payments.items():
        add(p, max(p.amount or 0, 0), 0, 0)
        if i in given:
            add(given[i] or p, 0, -p.amount, 0 if given[i] else -p.amount)
    expected = [(*key, a, b, c, a - b) for key, (a, b, c) in sums.items()]
    found = [tuple(r) for r in refunds.revenue_by_payment_month(t.payments, t.refunds).collect()]
    same_rows(found, expected)
    assert sum(r[-1] for r in found) == sum(p.amount or 0 for p in payments.values())
