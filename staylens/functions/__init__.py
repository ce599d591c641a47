"""Column expressions shared by the reports."""

from staylens.functions.dates import month_label, season, utc_date
from staylens.functions.numeric import (
    cents,
    rounded_mean_cents,
    rounded_quotient,
    rounded_ratio,
    rounded_share,
)
from staylens.functions.text import (
    CANCELLED,
    CONFIRMED,
    PENDING,
    is_status,
    room_type_label,
    status_code,
    status_key,
)

__all__ = [
    "CANCELLED",
    "CONFIRMED",
    "PENDING",
    "cents",
    "is_status",
    "month_label",
    "room_type_label",
    "rounded_mean_cents",
    "rounded_quotient",
    "rounded_ratio",
    "rounded_share",
    "season",
    "status_code",
    "status_key",
    "utc_date",
]
