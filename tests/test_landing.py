"""Landing raw extracts: counts, normalized codes, reruns and the newest committed run."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from staylens.plans.sinks import latest_run, publish, read_published
from staylens.sources import landing
from staylens.sources.schemas import SCHEMAS, TABLE_NAMES
from tests.conftest import compare_with_sql, data_path


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_landing_report_matches_sql(spark, folder):
    target = tempfile.mkdtemp(prefix="landed-") + "/run-a"
    report = landing.land_hotel_tables(spark, data_path(folder), target)
    compare_with_sql(report, landing.LAND_HOTEL_TABLES_SQL, data_path(folder))
    assert report.count() == len(TABLE_NAMES)


def test_landed_tables_hold_kept_rows_with_normalized_codes(spark):
    target = tempfile.mkdtemp(prefix="landed-") + "/run-a"
    report = {r["table_name"]: r for r in landing.land_hotel_tables(spark, data_path("odd"), target).collect()}
    for table in TABLE_NAMES:
        written = spark.read.parquet(f"{target}/{table}").schema
        assert [(f.name, f.dataType) for f in written] == [(f.name, f.dataType) for f in SCHEMAS[table]]
        landed = spark.table(f"landed_{table}")
        assert landed.count() == report[table]["rows_kept"]
        # Kept rows are distinct: exact copies collapse to one.
        assert landed.distinct().count() == landed.count()
    statuses = {r[0] for r in spark.table("landed_bookings").select("status").distinct().collect()}
    assert statuses <= {"Confirmed", "Pending", "Cancelled"}
    types = {r[0] for r in spark.table("landed_rooms").select("room_type").distinct().collect()}
    assert all(t is None or (t == t.strip() and t[:1].isupper()) for t in types)
    quarantined = spark.table("landed_quarantine")
    assert quarantined.count() == sum(r["rows_quarantined"] for r in report.values())
    assert quarantined.where(F.col("reason").isNull() | F.col("row").isNull()).count() == 0


def test_rerun_gives_the_same_tables_and_readers_take_the_newest_complete_run(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    landing.land_hotel_tables(spark, data_path("odd"), f"{root}/run-20240101T000000-a")
    landing.land_hotel_tables(spark, data_path("odd"), f"{root}/run-20240102T000000-b")
    first = spark.read.parquet(f"{root}/run-20240101T000000-a/bookings")
    second = landing.read_landed(spark, "bookings", root)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    assert latest_run(spark, root, "report/_SUCCESS").endswith("run-20240102T000000-b")
    # A later run that never finished (no committed report) is not chosen.
    spark.range(1).write.parquet(f"{root}/run-20240103T000000-c/bookings")
    assert latest_run(spark, root, "report/_SUCCESS").endswith("run-20240102T000000-b")


def test_read_published_returns_the_newest_snapshot(spark):
    publish(spark.createDataFrame([(1,)], "v int"), "published_check", run_id="run-20240101T000000-a")
    publish(spark.createDataFrame([(2,)], "v int"), "published_check", run_id="run-20240102T000000-b")
    assert [r["v"] for r in read_published(spark, "published_check").collect()] == [2]
