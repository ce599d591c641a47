"""The stored status table: replayed batches, late changes, bookings that arrive after their changes."""

from __future__ import annotations

import datetime as dt

import pytest

from staylens.streaming.booking_status import StatusTable


def changes(spark, *rows):
    """Changes made up for the test: (change, booking, status, day it happened)."""
    columns = "change_id long, booking_id long, new_status string, changed_at timestamp"
    return spark.createDataFrame([(c, b, s, dt.datetime(2024, 1, day)) for c, b, s, day in rows], columns)


def bookings(spark, *rows):
    return spark.createDataFrame(rows, "booking_id long, status string")


def state(table):
    return {r.booking_id: (r.status, r.status_changed_at and r.status_changed_at.day, r.change_count) for r in table.current().collect()}


def test_batches_replace_only_the_buckets_they_touch(spark, tmp_path):
    table = StatusTable(spark, str(tmp_path))
    with pytest.raises(ValueError):
        table.upsert(changes(spark, (1, 1, "Pending", 1)))
    table.load(bookings(spark, *((i, " pending ") for i in range(40)), (40, "odd")), buckets=8)
    before = table.versions()
    assert len(before) == 8 and state(table) == {**{i: ("Pending", None, 0) for i in range(40)}, 40: (None, None, 0)}

    first = changes(spark, (1, 3, "Confirmed", 9), (1, 3, "Confirmed", 9), (2, 99, "Cancelled", 2), (3, 4, "no status", 3))
    table.upsert(first)
    after = table.versions()
    assert sum(before[b] != after[b] for b in before) <= 2
    assert state(table)[3] == ("Confirmed", 9, 1) and state(table)[4] == ("Pending", None, 0)
    assert [r.change_id for r in table.set_aside().collect()] == [2]

    table.upsert(first)  # replayed after a failure
    assert state(table)[3] == ("Confirmed", 9, 1)
    table.upsert(changes(spark, (4, 3, "canceled", 5)))  # happened before the change already applied
    assert state(table)[3] == ("Confirmed", 9, 2)
    table.upsert(changes(spark, (5, 3, "Cancelled", 9)))  # at the same moment: the larger id counts
    assert state(table)[3] == ("Cancelled", 9, 3)
    table.upsert(changes(spark))
    assert len(state(table)) == 41


def test_a_newer_extract_keeps_the_changes(spark, tmp_path):
    table = StatusTable(spark, str(tmp_path))
    table.load(bookings(spark), buckets=4)
    assert state(table) == {}
    table.upsert(changes(spark, (1, 7, "Cancelled", 3)))
    table.load(bookings(spark, (7, "Pending"), (8, "Confirmed")), buckets=64)
    assert len(table.versions()) == 4
    assert state(table) == {7: ("Cancelled", 3, 1), 8: ("Confirmed", None, 0)}
    assert table.set_aside().count() == 0


def test_a_run_that_stops_before_its_versions_are_written_is_not_seen(spark, tmp_path, monkeypatch):
    table = StatusTable(spark, str(tmp_path))
    table.load(bookings(spark, (1, "Pending")), buckets=2)
    batch = changes(spark, (1, 1, "Confirmed", 2))
    with monkeypatch.context() as broken:
        broken.setattr(type(spark), "createDataFrame", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.upsert(batch)
    assert state(table) == {1: ("Pending", None, 0)}
    table.upsert(batch)
    assert state(table) == {1: ("Confirmed", 2, 1)}
