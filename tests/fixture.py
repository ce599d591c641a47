"""A hand-sized reservation extract whose report results are worked out by hand.

All names and values are made up for the tests. Odd rows: a lower-case
status, a room id with no room, a zero-night stay, a payment for an unknown
booking with no card, a customer who books but never pays and one who
never books.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from staylens.sources.schemas import SCHEMAS


def _d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def _ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def _m(s: str) -> Decimal:
    return Decimal(s)


ROWS = {
    "customers": [
        (1, "Ana Example", None, None, "PT", _ts("2022-01-01 00:00:00")),
        (2, "Bo Example", None, None, "SE", _ts("2022-01-01 00:00:00")),
        (3, "Cy Example", None, None, "FR", _ts("2022-01-01 00:00:00")),
        (4, "Di Example", None, None, "DE", _ts("2022-01-01 00:00:00")),
    ],
    "rooms": [
        (101, "Standard", _m("100.00"), "Available"),
        (102, "Standard", _m("120.00"), "Booked"),
        (201, "Suite", _m("300.00"), "Available"),
    ],
    "services": [(1, "Spa", _m("80.00"), "Wellness"), (2, "Gym", _m("10.00"), "Wellness")],
    "bookings": [
        (1, 1, 101, _d("2023-12-30"), _d("2024-01-02"), "Confirmed", _ts("2023-12-01 10:00:00"), None),
        (2, 1, 102, _d("2023-12-30"), _d("2024-01-02"), "confirmed", _ts("2023-12-01 11:00:00"), None),
        (3, 2, 201, _d("2024-03-31"), _d("2024-04-02"), "Confirmed", _ts("2023-12-15 09:00:00"), None),
        (4, 2, 201, _d("2024-03-31"), _d("2024-04-02"), "Cancelled", _ts("2024-03-01 09:00:00"), None),
        (5, 2, 201, _d("2024-04-01"), _d("2024-04-03"), "Cancelled", _ts("2024-03-02 09:00:00"), None),
        (6, 2, 201, _d("2024-04-03"), _d("2024-04-04"), "Cancelled", _ts("2024-03-03 09:00:00"), None),
        (7, 3, 999, _d("2024-07-01"), _d("2024-07-02"), "Pending", _ts("2024-06-01 09:00:00"), None),
        (8, 1, 101, _d("2024-07-01"), _d("2024-07-01"), "Confirmed", _ts("2024-06-02 09:00:00"), None),
    ],
    "payments": [
        (1, 1, _m("100.00"), _d("2023-11-30"), "A", "card", _ts("2023-11-30 12:00:00")),
        (2, 1, _m("200.00"), _d("2023-12-30"), "A", "card", _ts("2023-12-30 12:00:00")),
        (3, 4, _m("10.00"), _d("2024-03-31"), "B", "card", _ts("2024-03-31 12:00:00")),
        (4, 4, _m("10.00"), _d("2024-04-01"), "B", "card", _ts("2024-04-01 12:00:00")),
        (5, 4, _m("10.00"), _d("2024-04-02"), "B", "card", _ts("2024-04-02 12:00:00")),
        (6, 4, _m("10.00"), _d("2024-04-03"), "B", "card", _ts("2024-04-03 12:00:00")),
        (7, 99, _m("60.00"), _d("2024-05-01"), None, "cash", _ts("2024-05-01 12:00:00")),
    ],
    "service_usage": [
        (1, 1, 1, _m("80.00"), None),
        (1, 2, 2, _m("20.00"), None),
        (1, 2, 1, _m("10.00"), None),
        (4, 2, 3, _m("30.00"), None),
    ],
    "booking_changes": [
        (1, 4, "Cancelled", _ts("2024-03-20 08:00:00"), _ts("2024-03-20 09:00:00"), "web"),
    ],
}


def fixture_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in ROWS.items()}
