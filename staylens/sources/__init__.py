"""Declared schemas, table loading and landing of raw extracts."""

from staylens.sources.schemas import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    SCHEMAS,
    TABLE_NAMES,
    ForeignKey,
)
from staylens.sources.tables import HotelTables, load_jdbc_table, load_table, scan_bookings, scan_rooms

__all__ = [
    "FOREIGN_KEYS",
    "PRIMARY_KEYS",
    "SCHEMAS",
    "TABLE_NAMES",
    "ForeignKey",
    "HotelTables",
    "load_jdbc_table",
    "load_table",
    "scan_bookings",
    "scan_rooms",
]
