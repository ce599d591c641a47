"""Running aggregates kept current from streams of bookings.

Bookings may arrive for stays far in the past or future, so no day or month
is ever final and no watermark can close one. The running counts are kept
in Spark's state store (one entry per day and room type, or per month,
which the calendar bounds). Every micro-batch writes the whole small table of
counts anew with its updated counts in place of the old ones, so reading costs
the same after any number of batches. Updates are totals, not increments: a
replayed batch writes the same table again and never double counts. Earlier
tables stay in storage until its operator deletes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions import CONFIRMED, is_status, month_label, rounded_share, utc_date
from staylens.operators.occupancy import capacity_by_type
from staylens.operators.common import room_types
from staylens.plans.sinks import latest_run, new_run_id
from staylens.streaming.sources import read_stream, run_until_caught_up

_NIGHTS = "curr_check_in date, room_type string, booked_rooms long"
_MONTHS = "month_start date, total_count long"


def _read_counts(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """The newest table of counts; no rows if no batch has been written yet."""
    newest = latest_run(spark, store)
    return spark.read.schema(schema).parquet(newest) if newest else spark.createDataFrame([], schema)


def _replace_counts(store: str, schema: str, keys: list[str]):
    """foreachBatch body: write the table of counts anew with the batch's keys replaced.

    The small result is moved to one task only after all tasks have updated
    their share of it, so that no task needs the memory of all others.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (count,) = set(batch.columns) - set(keys)
        kept = _read_counts(batch.sparkSession, store, schema)
        both = kept.withColumn("new", F.lit(0)).unionByName(batch.withColumn("new", F.lit(1)))
        counts = both.groupBy(*keys).agg(F.max_by(count, "new").alias(count))
        counts.repartition(1).write.parquet(f"{store}/{new_run_id()}")

    return write


def start_daily_occupancy_stream(
    spark: SparkSession,
    bookings_folder: str,
    rooms: DataFrame,
    store: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Consume the booking files landed so far into the daily room-night counts at ``store``."""
    bookings = read_stream(spark, "bookings", bookings_folder, max_files_per_trigger)
    typed = room_types(rooms).where(F.col("room_type").isNotNull()).select("room_id", "room_type")
    nights = (
        bookings.where(is_status("status", CONFIRMED) & (F.col("check_out") > F.col("check_in")))
        .join(typed, "room_id")
        .select("room_type", F.explode(F.sequence("check_in", F.date_sub("check_out", 1))).alias("curr_check_in"))
        .groupBy("curr_check_in", "room_type")
        .agg(F.count(F.lit(1)).alias("booked_rooms"))
    )
    writer = nights.writeStream.outputMode("update").foreachBatch(_replace_counts(store, _NIGHTS, ["curr_check_in", "room_type"]))
    return run_until_caught_up(writer, checkpoint)


def read_daily_occupancy(spark: SparkSession, store: str, rooms: DataFrame) -> DataFrame:
    """The daily occupancy table as of the last consumed batch."""
    counts = _read_counts(spark, store, _NIGHTS)
    return counts.join(capacity_by_type(rooms), "room_type").select(
        "curr_check_in",
        "room_type",
        F.col("booked_rooms").cast("bigint").alias("booked_rooms"),
        rounded_share("booked_rooms", "capacity").alias("occupancy_rate"),
    )


def start_monthly_trend_stream(
    spark: SparkSession, bookings_folder: str, store: str, checkpoint: str, max_files_per_trigger: int | None = None
):
    """Consume the booking files landed so far into bookings per creation month at ``store``."""
    bookings = read_stream(spark, "bookings", bookings_folder, max_files_per_trigger)
    months = bookings.groupBy(F.trunc(utc_date("created_at"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("total_count")
    )
    writer = months.writeStream.outputMode("update").foreachBatch(_replace_counts(store, _MONTHS, ["month_start"]))
    return run_until_caught_up(writer, checkpoint)


def read_monthly_trend(spark: SparkSession, store: str) -> DataFrame:
    """Bookings per creation month with the truncated mean over all months."""
    months = _read_counts(spark, store, _MONTHS)
    everything = Window.partitionBy()
    return months.orderBy("month_start").select(
        month_label("month_start").alias("created_at"),
        F.col("total_count").cast("bigint").alias("total_count"),
        F.floor(F.avg("total_count").over(everything)).cast("bigint").alias("avr_count"),
    )
