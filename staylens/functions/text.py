"""Normalization of the free-text codes found in the extracts.

Statuses arrive in mixed case, padded with spaces and with the American
spelling "Canceled". Room types arrive in mixed case with trailing spaces.
The reports compare them trimmed and case-insensitively; these helpers keep
that rule in one place so every report agrees on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three booking statuses the reports recognize, in their display form.
CONFIRMED = "Confirmed"
PENDING = "Pending"
CANCELLED = "Cancelled"


WHITE_SPACE = " \t\n\r\f\v"


def trimmed(c: Column | str) -> Column:
    """Text without white space at its ends."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_key(c: Column | str) -> Column:
    """Lower-case, trimmed status with "canceled" folded into "cancelled".

    Unrecognized values (``no-show``, the empty string) are kept as they are,
    so that counting distinct statuses still sees them; NULL stays NULL.
    """
    s = F.lower(trimmed(c))
    return F.when(s == "canceled", F.lit("cancelled")).otherwise(s)


def status_code(c: Column | str) -> Column:
    """Display form of a recognized status: Confirmed, Pending or Cancelled.

    Anything else, including NULL, becomes NULL.
    """
    k = status_key(c)
    return (
        F.when(k == "confirmed", F.lit(CONFIRMED))
        .when(k == "pending", F.lit(PENDING))
        .when(k == "cancelled", F.lit(CANCELLED))
    )


def is_status(c: Column | str, *statuses: str) -> Column:
    """True when the status matches one of ``statuses`` (display form).

    Never NULL: a NULL or unrecognized status is simply not a match, which
    keeps the predicate safe inside ``count_if`` and ``where``.
    """
    keys = [s.lower() for s in statuses]
    return F.coalesce(status_key(c).isin(keys), F.lit(False))


def room_type_label(c: Column | str) -> Column:
    """Room type trimmed and written with an initial capital (``Deluxe``)."""
    return F.initcap(trimmed(c))
