"""Payment streams: exactly-once ingest and late-payment alerts.

Neither keeps streaming state. Each writes a table partitioned by a month
that every copy of a row shares (the UTC month of recorded_at for payments,
the month of payment_date for alerts), so a re-delivered row always falls
in the partition of its first delivery. Each micro-batch drops its own
copies, then anti-joins against the stored rows of only the months it
touches (reading just the key columns), and appends what is new. The state
a de-duplicating stream would otherwise keep (every id ever seen) is
replaced by a lookup that scales with the batch, not the history, and a
micro-batch replayed after a failure finds its rows stored and writes
nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from staylens.functions import CANCELLED, PENDING, is_status, status_code, utc_date
from staylens.plans.sinks import path_exists
from staylens.sources.schemas import SCHEMAS
from staylens.streaming.sources import read_stream, run_until_caught_up

PAYMENT_COLUMNS = [f.name for f in SCHEMAS["payments"].fields]
PARTITION_COLUMN = "recorded_month"
_STORED_SCHEMA = StructType([*SCHEMAS["payments"].fields, StructField(PARTITION_COLUMN, DateType(), True)])
ALERT_COLUMNS = ["booking_id", "payment_id", "check_in", "payment_date", "status"]
ALERT_PARTITION = "payment_month"
_ALERT_SCHEMA = StructType(
    [
        StructField("booking_id", LongType(), True),
        StructField("payment_id", LongType(), True),
        StructField("check_in", DateType(), True),
        StructField("payment_date", DateType(), True),
        StructField("status", StringType(), True),
        StructField(ALERT_PARTITION, DateType(), True),
    ]
)


def _append_unseen(fresh: DataFrame, table: str, partition: str, keys: list[str], stored_schema: StructType) -> None:
    """Append the rows of ``fresh`` whose ``keys`` are not yet stored in ``table``.

    ``table`` is partitioned by ``partition``, a column every copy of a row
    shares, so only the partitions the batch touches are read, and only
    their key columns. Keys compare NULL-safe, so a replayed row with a NULL
    key is recognised too.
    """
    spark = fresh.sparkSession
    if path_exists(spark, table):
        # The months a batch touches are bounded by the calendar; listing
        # them lets the scan of the stored table read only those folders.
        months = [r[0] for r in fresh.select(partition).distinct().collect()]
        if not months:
            return
        touched = F.col(partition).isin([m for m in months if m is not None])
        if None in months:
            touched = touched | F.col(partition).isNull()
        stored = spark.read.schema(stored_schema).parquet(table).where(touched).select(partition, *keys)
        same = [fresh[c].eqNullSafe(stored[c]) for c in [partition, *keys]]
        fresh = fresh.join(stored, same, "left_anti")
    fresh.write.mode("append").partitionBy(partition).parquet(table)


def append_new_payments(table: str):
    """foreachBatch body: append the batch's payments not yet stored in ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = (
            batch.where(F.col("payment_id").isNotNull())
            .dropDuplicates(["payment_id"])
            .select(*PAYMENT_COLUMNS, F.trunc(utc_date("recorded_at"), "month").alias(PARTITION_COLUMN))
        )
        _append_unseen(fresh, table, PARTITION_COLUMN, ["payment_id"], _STORED_SCHEMA)

    return write


def start_payment_ingest(
    spark: SparkSession, payments_folder: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
):
    """Append each distinct payment landed so far to the payments table at ``table``."""
    payments = read_stream(spark, "payments", payments_folder, max_files_per_trigger)
    writer = payments.writeStream.foreachBatch(append_new_payments(table))
    return run_until_caught_up(writer, checkpoint)


def read_payments_table(spark: SparkSession, table: str) -> DataFrame:
    if not path_exists(spark, table):
        return spark.createDataFrame([], SCHEMAS["payments"])
    return spark.read.schema(_STORED_SCHEMA).parquet(table).select(*PAYMENT_COLUMNS)


def start_late_payment_alerts(
    spark: SparkSession,
    payments_folder: str,
    bookings: DataFrame,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Alert once per payment dated after check-in on a Cancelled or Pending booking.

    The alerts table is partitioned by the month of payment_date; each
    micro-batch keeps only alerts not yet stored in the months it touches,
    so no streaming state is kept and a replayed micro-batch adds nothing.
    """
    payments = read_stream(spark, "payments", payments_folder, max_files_per_trigger)
    watched = bookings.where(is_status("status", CANCELLED, PENDING)).select(
        "booking_id", "check_in", status_code("status").alias("status")
    )
    alerts = (
        payments.where(F.col("booking_id").isNotNull())
        .select("booking_id", "payment_id", "payment_date")
        .join(watched, "booking_id")
        .where(F.col("payment_date") > F.col("check_in"))
        .select(*ALERT_COLUMNS)
    )
    writer = alerts.writeStream.foreachBatch(append_new_alerts(table))
    return run_until_caught_up(writer, checkpoint)


def append_new_alerts(table: str):
    """foreachBatch body: append an alert for each payment of the batch that has none in ``table``, whatever its booking's status was then."""

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(*ALERT_COLUMNS).dropDuplicates(["payment_id"]).withColumn(ALERT_PARTITION, F.trunc("payment_date", "month"))
        _append_unseen(fresh, table, ALERT_PARTITION, ["payment_id"], _ALERT_SCHEMA)

    return write


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    if not path_exists(spark, table):
        return spark.createDataFrame([], StructType(_ALERT_SCHEMA.fields[:-1]))
    return spark.read.schema(_ALERT_SCHEMA).parquet(table).select(*ALERT_COLUMNS)


# Reference SQL (DuckDB): what the stored tables hold once every file is consumed.

PAYMENT_INGEST_SQL = """
SELECT DISTINCT payment_id, booking_id, amount, payment_date, card_number, method, recorded_at
FROM payments WHERE payment_id IS NOT NULL
"""

LATE_PAYMENT_ALERTS_SQL = """
SELECT DISTINCT p.booking_id, p.payment_id, b.check_in, p.payment_date,
       CASE WHEN lower(trim(b.status)) IN ('cancelled', 'canceled') THEN 'Cancelled' ELSE 'Pending' END AS status
FROM payments p JOIN bookings b ON p.booking_id = b.booking_id
WHERE lower(trim(b.status)) IN ('cancelled', 'canceled', 'pending') AND p.payment_date > b.check_in
"""
