"""Declared schemas and keys of the reservation extracts.

Files are always read with these schemas, never with inference: a column
whose type drifts in a new extract fails loudly instead of silently turning
every report into string comparisons. Every column is nullable so that the
audits can count the rows that break a rule instead of failing the read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "customers": _schema(
        ("customer_id", LongType()),
        ("full_name", StringType()),
        ("email", StringType()),
        ("phone", StringType()),
        ("country", StringType()),
        ("created_at", TimestampType()),
    ),
    "rooms": _schema(
        ("room_id", LongType()),
        ("room_type", StringType()),
        ("price_per_night", MONEY),
        ("status", StringType()),
    ),
    "services": _schema(
        ("service_id", LongType()),
        ("service_name", StringType()),
        ("unit_price", MONEY),
        ("category", StringType()),
    ),
    "bookings": _schema(
        ("booking_id", LongType()),
        ("customer_id", LongType()),
        ("room_id", LongType()),
        ("check_in", DateType()),
        ("check_out", DateType()),
        ("status", StringType()),
        ("created_at", TimestampType()),
        ("special_request", StringType()),
    ),
    "payments": _schema(
        ("payment_id", LongType()),
        ("booking_id", LongType()),
        ("amount", MONEY),
        ("payment_date", DateType()),
        ("card_number", StringType()),
        ("method", StringType()),
        ("recorded_at", TimestampType()),
    ),
    "service_usage": _schema(
        ("booking_id", LongType()),
        ("service_id", LongType()),
        ("quantity", IntegerType()),
        ("total_price", MONEY),
        ("used_at", TimestampType()),
    ),
    "booking_changes": _schema(
        ("change_id", LongType()),
        ("booking_id", LongType()),
        ("new_status", StringType()),
        ("changed_at", TimestampType()),
        ("arrived_at", TimestampType()),
        ("source", StringType()),
    ),
    "room_rates": _schema(
        ("rate_id", LongType()),
        ("room_id", LongType()),
        ("rate_month", DateType()),
        ("nightly_rate", MONEY),
    ),
    "cancellation_notes": _schema(
        ("note_id", LongType()),
        ("booking_id", LongType()),
        ("reason", StringType()),
        ("noted_at", TimestampType()),
    ),
    "refunds": _schema(
        ("refund_id", LongType()),
        ("payment_id", LongType()),
        ("reverses_payment_id", LongType()),
        ("requested_at", TimestampType()),
    ),
    "loyalty_signups": _schema(
        ("signup_id", LongType()),
        ("full_name", StringType()),
        ("email", StringType()),
        ("phone", StringType()),
        ("signed_up_at", TimestampType()),
    ),
}

# The tables of the reservation system itself, which are landed and audited; the others are kept beside it.
TABLE_NAMES: tuple[str, ...] = (
    "customers", "rooms", "services", "bookings", "payments", "service_usage", "booking_changes"
)

# Primary key of each keyed table; service_usage has none.
PRIMARY_KEYS: dict[str, str] = {
    "customers": "customer_id",
    "rooms": "room_id",
    "services": "service_id",
    "bookings": "booking_id",
    "payments": "payment_id",
    "booking_changes": "change_id",
}


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``table.column`` to the key ``parent.parent_column``."""

    table: str
    column: str
    parent: str
    parent_column: str


FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("bookings", "customer_id", "customers", "customer_id"),
    ForeignKey("bookings", "room_id", "rooms", "room_id"),
    ForeignKey("payments", "booking_id", "bookings", "booking_id"),
    ForeignKey("service_usage", "booking_id", "bookings", "booking_id"),
    ForeignKey("service_usage", "service_id", "services", "service_id"),
    ForeignKey("booking_changes", "booking_id", "bookings", "booking_id"),
)
