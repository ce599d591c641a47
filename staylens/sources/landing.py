"""Landing raw extracts as typed, clean tables.

Each extract is read with its declared schema, exact duplicate rows are
collapsed, rows that break a hard rule are quarantined with a reason, and
the status and room-type codes are normalized. Kept rows are written as one
typed table per extract, quarantined rows as one table (with the table name,
the reason and the row as JSON text), and a count per table is returned.

Every run writes a fresh snapshot folder; nothing from an earlier run is
appended to or removed. The seven extracts are independent, so their jobs
are submitted concurrently and share the cluster's cores.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import room_type_label, status_code
from staylens.plans.session import output_dir
from staylens.plans.sinks import latest_run, new_run_id
from staylens.sources.schemas import SCHEMAS, TABLE_NAMES
from staylens.sources.tables import DEFAULT_LAYOUT, load_table


def _quarantine_reason(table: str, df: DataFrame) -> Column:
    """Why a row is quarantined, or NULL when it is kept. The first rule that applies wins."""
    key = df.columns[0]
    reason = F.when(F.col(key).isNull(), F.lit(f"{key} is null"))
    if table == "bookings":
        reason = (
            reason.when(F.col("check_out").isNull(), F.lit("check_out is null"))
            .when(F.col("check_out") < F.col("check_in"), F.lit("check_out before check_in"))
            .when(status_code("status").isNull(), F.lit("unrecognized status"))
        )
    if table == "booking_changes":
        reason = reason.when(status_code("new_status").isNull(), F.lit("unrecognized status"))
    return reason


def _normalized(table: str, columns: list[str]) -> list[Column]:
    """Output columns: codes normalized, everything else unchanged."""
    out = []
    for name in columns:
        if table == "bookings" and name == "status":
            out.append(status_code("status").alias("status"))
        elif table == "booking_changes" and name == "new_status":
            out.append(status_code("new_status").alias("new_status"))
        elif table == "rooms" and name == "room_type":
            out.append(room_type_label("room_type").alias("room_type"))
        else:
            out.append(F.col(name))
    return out


def land_table(raw: DataFrame, table: str, target: str) -> DataFrame:
    """Land one extract under ``target`` and return its one-row count report.

    Kept rows go to ``<target>/<table>``, quarantined rows (table name,
    reason, row as JSON text) to ``<target>/quarantine/<table>``. A rule
    looks at one row alone, so the rows are split while they are read and
    each side drops its own copies. The written files tell how many rows
    are left; the others were copies.
    """
    spark, columns = raw.sparkSession, raw.columns
    reason = _quarantine_reason(table, raw)
    kept = raw.where(reason.isNull()).distinct().select(*_normalized(table, columns))
    kept.write.parquet(f"{target}/{table}")
    raw.where(reason.isNotNull()).distinct().select(
        F.lit(table).alias("table_name"), reason.alias("reason"), F.to_json(F.struct(*columns)).alias("row")
    ).write.parquet(f"{target}/quarantine/{table}")
    rows_read = raw.count()
    rows_kept = spark.read.parquet(f"{target}/{table}").count()
    quarantined = spark.read.parquet(f"{target}/quarantine/{table}").count()
    counts = spark.createDataFrame(
        [(table, rows_read, rows_read - rows_kept - quarantined, quarantined, rows_kept)],
        "table_name string, rows_read long, rows_duplicate long, rows_quarantined long, rows_kept long",
    )
    counts.write.parquet(f"{target}/landing_report/{table}")
    return counts


def land_hotel_tables(
    spark: SparkSession, raw_root: str, target: str | None = None, layout: str = DEFAULT_LAYOUT
) -> DataFrame:
    """Land all seven extracts from ``raw_root``; return one count row per table.

    ``target`` defaults to a new run folder under the session's output
    folder. Landed tables are registered as session views ``landed_<table>``
    and the quarantine as ``landed_quarantine``. The combined count report
    is written last, to ``<target>/report``; its commit marks the run as
    complete for ``read_landed``.
    """
    target = target or f"{output_dir(spark)}/landed/{new_run_id()}"

    def land(table: str) -> None:
        land_table(load_table(spark, raw_root, table, layout), table, target)

    with ThreadPoolExecutor(max_workers=len(TABLE_NAMES)) as pool:
        list(pool.map(land, TABLE_NAMES))
    for table in TABLE_NAMES:
        spark.read.schema(SCHEMAS[table]).parquet(f"{target}/{table}").createOrReplaceTempView(f"landed_{table}")
    spark.read.parquet(f"{target}/quarantine/*").createOrReplaceTempView("landed_quarantine")
    columns = ["table_name", "rows_read", "rows_duplicate", "rows_quarantined", "rows_kept"]
    spark.read.parquet(*[f"{target}/landing_report/{t}" for t in TABLE_NAMES]).select(*columns).coalesce(1).write.format(
        "parquet"
    ).save(f"{target}/report")
    return spark.read.parquet(f"{target}/report").select(*columns)


def read_landed(spark: SparkSession, table: str, landed_root: str | None = None) -> DataFrame:
    """A landed table from the newest landing run in which every table was landed.

    ``landed_root`` defaults to the session's ``<output>/landed``. A run
    counts once its combined count report is committed, so readers
    in any session switch from one run's tables to the next run's all at
    once.
    """
    root = landed_root or f"{output_dir(spark)}/landed"
    marker = "report/_SUCCESS"
    run = latest_run(spark, root, marker)
    if run is None:
        raise FileNotFoundError(f"no complete landing run under {root}")
    return spark.read.schema(SCHEMAS[table]).parquet(f"{run}/{table}")


# Reference SQL (DuckDB) for the landing report, over views named after the tables.

_VALID = "lower(trim({c})) IN ('confirmed', 'pending', 'cancelled', 'canceled')"


def _landing_sql(table: str) -> str:
    key = SCHEMAS[table].names[0]
    rule = f"{key} IS NULL"
    if table == "bookings":
        rule += f" OR check_out IS NULL OR check_out < check_in OR NOT coalesce({_VALID.format(c='status')}, false)"
    if table == "booking_changes":
        rule += f" OR NOT coalesce({_VALID.format(c='new_status')}, false)"
    return f"""SELECT '{table}' AS table_name,
       (SELECT count(*) FROM {table}) AS rows_read,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d) AS rows_duplicate,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d WHERE {rule}) AS rows_quarantined,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d WHERE NOT ({rule})) AS rows_kept"""


LAND_HOTEL_TABLES_SQL = "\nUNION ALL\n".join(_landing_sql(t) for t in TABLE_NAMES)
