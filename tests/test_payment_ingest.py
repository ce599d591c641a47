"""Payment ingest without streaming state: copies, replayed micro-batches and re-deliveries."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from staylens.sources.schemas import SCHEMAS
from staylens.streaming import payments


def _row(pid, booking, day, amount="50.00"):
    at = dt.datetime.fromisoformat(day + "T08:30:00")
    return (pid, booking, Decimal(amount), at.date(), None, "card", at)


def test_micro_batches_store_each_payment_once(spark):
    table = tempfile.mkdtemp(prefix="payments-") + "/table"
    write = payments.append_new_payments(table)
    first = spark.createDataFrame(
        [
            _row(1, 10, "2024-01-05"),
            _row(1, 10, "2024-01-05"),  # a copy inside the batch
            _row(2, 11, "2024-01-31"),
            _row(3, None, "2024-02-01"),  # no booking: still a payment
            (None, 12, Decimal("9.00"), dt.date(2024, 2, 1), None, "cash", dt.datetime(2024, 2, 1)),  # no id
        ],
        SCHEMAS["payments"],
    )
    write(first, 0)
    # The same micro-batch replayed after a failure.
    write(first, 0)
    # A later batch: one new payment and a re-delivered copy of an old one.
    write(spark.createDataFrame([_row(4, 10, "2024-03-02"), _row(2, 11, "2024-01-31")], SCHEMAS["payments"]), 1)
    # An empty batch.
    write(spark.createDataFrame([], SCHEMAS["payments"]), 2)
    stored = payments.read_payments_table(spark, table)
    assert stored.columns == [f.name for f in SCHEMAS["payments"]]
    assert sorted(r["payment_id"] for r in stored.collect()) == [1, 2, 3, 4]
    assert stored.where("payment_id = 3").first()["booking_id"] is None


def test_missing_table_reads_as_empty(spark):
    missing = tempfile.mkdtemp(prefix="payments-") + "/never-written"
    assert payments.read_payments_table(spark, missing).count() == 0


def test_empty_first_batch_then_payments(spark):
    table = tempfile.mkdtemp(prefix="payments-") + "/table"
    write = payments.append_new_payments(table)
    write(spark.createDataFrame([], SCHEMAS["payments"]), 0)
    assert payments.read_payments_table(spark, table).count() == 0
    write(spark.createDataFrame([_row(7, 1, "2024-05-05")], SCHEMAS["payments"]), 1)
    assert [r["payment_id"] for r in payments.read_payments_table(spark, table).collect()] == [7]


def test_replayed_alert_batches_store_each_alert_once(spark):
    table = tempfile.mkdtemp(prefix="alerts-") + "/table"
    write = payments.append_new_alerts(table)
    schema = "booking_id long, payment_id long, check_in date, payment_date date, status string"
    first = spark.createDataFrame(
        [
            (10, 1, dt.date(2024, 1, 1), dt.date(2024, 1, 9), "Cancelled"),
            (10, 1, dt.date(2024, 1, 1), dt.date(2024, 1, 9), "Cancelled"),  # a copy
            (11, None, dt.date(2024, 2, 1), dt.date(2024, 3, 2), "Pending"),  # made-up row without payment id
        ],
        schema,
    )
    write(first, 0)
    write(first, 0)  # replayed after a failure
    write(spark.createDataFrame([(12, 5, dt.date(2024, 1, 1), dt.date(2024, 1, 20), "Pending")], schema), 1)
    stored = payments.read_alerts(spark, table)
    assert stored.columns == payments.ALERT_COLUMNS
    assert sorted((r["booking_id"], r["payment_id"]) for r in stored.collect()) == [(10, 1), (11, None), (12, 5)]
    assert payments.read_alerts(spark, table + "-missing").count() == 0
