"""Held-out accuracy of the churn model, and its features worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from staylens.operators import models
from staylens.sources.schemas import SCHEMAS

AS_OF = dt.date(2025, 2, 11)


def ts(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day + "T10:00:00")


def _frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


@pytest.fixture(scope="module")
def churn_tables(spark):
    """Made-up customers: even ids keep booking, odd ids cancel a lot, stop early and never return."""
    customers, bookings, payments = [], [], []
    booking_id = payment_id = 0
    for cid in range(1, 301):
        customers.append((cid, f"guest {cid}", None, None, None, ts("2023-01-01")))
        loyal = cid % 2 == 0
        created = ["2024-07-01", "2024-07-20", "2024-08-10", "2024-10-01"] if loyal else ["2023-03-01", "2023-04-01", "2023-05-01"]
        for i, day in enumerate(created):
            booking_id += 1
            status = "Confirmed" if loyal or i == 0 else ("  canceled " if i == 1 else "Cancelled")
            check_in = dt.date.fromisoformat(day) + dt.timedelta(days=10 + cid % 5)
            bookings.append((booking_id, cid, 1, check_in, check_in + dt.timedelta(days=2), status, ts(day), None))
            if status == "Confirmed":
                payment_id += 1
                payments.append((payment_id, booking_id, Decimal("200.00"), check_in, None, "card", ts(day)))
    # Odd rows: a customer without bookings, a booking without customer, one for an unknown
    # customer, one without check-out, and a payment without booking.
    customers.append((999, "no bookings", None, None, None, ts("2023-01-01")))
    bookings += [
        (900001, None, 1, dt.date(2024, 5, 1), dt.date(2024, 5, 2), "Confirmed", ts("2024-04-01"), None),
        (900002, 5000, 1, dt.date(2024, 5, 1), dt.date(2024, 5, 2), "Confirmed", ts("2024-04-01"), None),
        (900003, 2, 1, dt.date(2024, 6, 1), None, "Pending", ts("2024-05-01"), "late arrival"),
    ]
    payments.append((900001, None, Decimal("10.00"), dt.date(2024, 5, 1), None, "cash", ts("2024-05-01")))
    return (
        _frame(spark, "customers", customers),
        _frame(spark, "bookings", bookings),
        _frame(spark, "payments", payments),
    )


def test_churn_model_separates_learnable_churn_on_held_out_customers(churn_tables):
    customers, bookings, payments = churn_tables
    scored = models.churn_model(customers, bookings, payments, as_of=AS_OF).collect()
    ids = [r["customer_id"] for r in scored]
    # One row per known customer who booked before the cut-off: not 999, 5000 or NULL.
    assert sorted(ids) == list(range(1, 301))
    auc = {r["holdout_auc"] for r in scored}
    assert len(auc) == 1 and auc.pop() >= 0.95
    for r in scored:
        p = r["churn_probability"]
        assert 0.0 <= p <= 1.0
        assert r["churn_risk"] == ("High" if p > 0.6 else "Medium" if p > 0.3 else "Low")
    leaving = np.mean([r["churn_probability"] for r in scored if r["customer_id"] % 2])
    staying = np.mean([r["churn_probability"] for r in scored if r["customer_id"] % 2 == 0])
    assert leaving > staying + 0.5


def test_churn_features_follow_the_cut_off(churn_tables):
    customers, bookings, payments = churn_tables
    cutoff = AS_OF - dt.timedelta(days=180)
    f = {r["customer_id"]: r for r in models.customer_features(customers, bookings, payments, cutoff).collect()}
    # Customer 2: three bookings before the cut-off plus the one without check-out. The third stay was
    # paid after the cut-off.
    assert f[2]["frequency"] == 4 and f[2]["cancelled"] == 0 and f[2]["monetary"] == 400.0
    assert f[2]["recency_days"] == (cutoff - dt.date(2024, 8, 10)).days
    # Customer 1: two of three bookings cancelled, one paid.
    assert f[1]["frequency"] == 3 and f[1]["cancelled"] == 2 and f[1]["monetary"] == 200.0
    assert f[1]["cancel_share"] == pytest.approx(2 / 3)
    assert 5000 not in f and None not in f
