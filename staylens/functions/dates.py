"""Calendar helpers: seasons, month labels and time-zone-free dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season names by calendar quarter 1 to 4.
SEASONS = ("Winter", "Spring", "Summer", "Autumn")

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season(c: Column | str) -> Column:
    """Season of a date by calendar quarter; NULL stays NULL."""
    q = F.quarter(_col(c))
    expr = F.when(q == 1, F.lit(SEASONS[0]))
    for i, name in enumerate(SEASONS[1:], start=2):
        expr = expr.when(q == i, F.lit(name))
    return expr


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone.

    Timestamps in the extracts are instants in UTC; ``to_date`` would read
    them in the session's zone and move bookings made near midnight to
    another day.
    """
    micros = F.unix_micros(_col(c))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_label(c: Column | str) -> Column:
    """A date's month written ``MM/yyyy``, for example ``03/2024``."""
    d = _col(c)
    return F.concat(F.lpad(F.month(d).cast("string"), 2, "0"), F.lit("/"), F.year(d).cast("string"))
