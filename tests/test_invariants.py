"""Invariants: distributed ranking, approximate reports and plan shape."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from staylens.operators import ranking
from staylens.operators import revenue as rv
from staylens.operators import rfm
from staylens.plans import jobs
from staylens.sources import HotelTables
from tests.conftest import data_path, duck


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_distributed_ntile_matches_window_ntile(spark, partitions):
    """NTILE from the distributed rank equals NTILE over one global window, for any partitioning."""
    rows = [(i, (i * 7919) % 13 if i % 11 else None) for i in range(1, 503)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(partitions)
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    ours = ranking.ntile(df, order, 5, "tile").select("id", "tile")
    reference = df.select("id", F.ntile(5).over(Window.orderBy(*order)).alias("expected"))
    diff = ours.join(reference, "id").where(F.col("tile") != F.col("expected"))
    assert ours.count() == len(rows)
    assert diff.count() == 0


@pytest.mark.parametrize("partitions", [1, 4])
def test_single_pass_ntiles_match_window_ntiles(spark, partitions):
    """Several tiles ranked in one pass equal one window NTILE per key, NULL keys and a NULL id included."""
    rows = [(i, (i * 31) % 7 if i % 5 else None, float(i % 4), f"x{i}") for i in range(1, 258)]
    rows.append((None, 3, None, "no id"))
    df = spark.createDataFrame(rows, "id long, a long, b double, note string").repartition(partitions)
    ours = ranking.ntiles(df, {"ta": F.col("a"), "tb": -F.col("b")}, "id", 4)
    by_id = F.col("id").asc_nulls_first()
    reference = df.select(
        "id",
        "note",
        F.ntile(4).over(Window.orderBy(F.col("a").asc_nulls_first(), by_id)).alias("ta"),
        F.ntile(4).over(Window.orderBy(F.col("b").desc_nulls_first(), by_id)).alias("tb"),
    )
    assert ours.columns == ["id", "a", "b", "note", "ta", "tb"]
    assert ours.count() == len(rows)
    ours = ours.select("id", "note", "ta", "tb")
    assert ours.exceptAll(reference).count() == 0 and reference.exceptAll(ours).count() == 0


def test_top_percent_sum_ignores_ties(spark):
    df = spark.createDataFrame([(i, 5 if i <= 6 else i) for i in range(1, 21)], "k long, v long")
    # 20 rows, top 10 % = 2 rows: the two largest values, 20 and 19.
    assert ranking.top_percent_sum(df, "v", "k", 10).first()["top"] == 39


def test_results_do_not_depend_on_partitioning(spark):
    tables = HotelTables(spark, data_path("odd"))
    one = rfm.rfm_scores_fixed(rfm.rfm_metrics(tables.bookings.coalesce(1), tables.payments.coalesce(1)))
    many = rfm.rfm_scores_fixed(rfm.rfm_metrics(tables.bookings.repartition(7), tables.payments.repartition(5)))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approximate_rfm_scores(spark, folder):
    tables = HotelTables(spark, data_path(folder))
    metrics = rfm.rfm_metrics(tables.bookings, tables.payments, dt.date(2025, 2, 11))
    exact = rfm.rfm_scores_fixed(metrics)
    approx = rfm.rfm_scores_approx(metrics)
    both = exact.alias("e").join(approx.alias("a"), F.col("e.customer_id").eqNullSafe(F.col("a.customer_id")))
    n = exact.count()
    assert approx.count() == n == both.count()
    for s in "rfm":
        assert both.where(F.abs(F.col(f"e.{s}") - F.col(f"a.{s}")) > 1).count() == 0
        assert both.where(F.col(f"e.{s}") != F.col(f"a.{s}")).count() <= 0.01 * n
        assert both.where((F.col(f"a.{s}") < 1) | (F.col(f"a.{s}") > 5)).count() == 0
    # Scores never fall as the metric improves.
    ordered = approx.select(
        F.coalesce(-F.col("recency"), F.lit(-(10**9))).alias("key"), "r"
    ).groupBy("key").agg(F.min("r").alias("lo"), F.max("r").alias("hi"))
    w = Window.orderBy("key")
    earlier_max = F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    assert ordered.withColumn("earlier", earlier_max).where(F.col("lo") < F.col("earlier")).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approximate_revenue_concentration(spark, folder):
    tables = HotelTables(spark, data_path(folder))
    exact_sql = duck(data_path(folder)).execute(
        rv.REVENUE_CONCENTRATION_SQL.replace(
            "CAST(sign(t) * sign(d) * ((2 * abs(t) * 10000 + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100",
            "CAST(t AS DOUBLE) * 100 / CAST(d AS DOUBLE)",
        )
    ).fetchone()[0]
    approx = rv.revenue_concentration_approx(tables.bookings, tables.customers, tables.payments).first()[0]
    assert abs(approx - exact_sql) <= max(1.0, 0.02 * abs(exact_sql))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "daily_occupancy",
        "overlapping_stays",
        "conflict_groups",
        "vip_customers",
        "revenue_concentration",
        "rfm_scores",
        "anomaly_flags",
        "customer_summary",
        "season_room_type_share",
    ],
)
def test_reports_stay_in_the_jvm(spark, name):
    """No report evaluates Python row by row or in Arrow batches."""
    df = getattr(jobs, name)(spark, data_path("sf0.001"))
    plan = _plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan
