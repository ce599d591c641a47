"""Current booking status kept up to date from the change feed as a stream.

The table holds one row per booking, in buckets of booking_id. Each
micro-batch appends its valid changes to a change log kept in the same
buckets, then works out anew the bookings of only the buckets it touches and
writes those as new versions. A small table of versions, written last, says
which folder holds each bucket, so readers see a batch wholly or not at all
and never merge changes themselves.

A change delivered twice, a batch replayed after a failure, or a change
arriving weeks late all give the same table: the bookings of a bucket are
worked out from its distinct changes, ordered by when they happened. Replaced
versions stay in storage until its operator deletes them. One stream at a time
may write to a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.status import merged_status, own_status, split_known, valid_changes
from staylens.plans.sinks import latest_run, new_run_id, path_exists
from staylens.streaming.sources import read_stream, run_until_caught_up

BUCKETS = 32
_LOG_SCHEMA = "change_id long, booking_id long, status string, changed_at timestamp, bucket int"
_ROW_SCHEMA = "booking_id long, own_status string, status string, status_changed_at timestamp, change_count long"


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("booking_id"), F.lit(buckets)).cast("int")


class StatusTable:
    """Bookings with their current status, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> dict[int, str | None]:
        """The folder with the rows of each bucket, None for a bucket without bookings; empty before the first load."""
        newest = latest_run(self.spark, f"{self.path}/versions")
        if newest is None:
            return {}
        return {r.bucket: r.folder for r in self.spark.read.schema("bucket int, folder string").parquet(newest).collect()}

    def load(self, bookings: DataFrame, buckets: int = BUCKETS) -> None:
        """Take over the bookings extract: the starting state, or later a newer extract.

        Changes consumed before stay applied, those of bookings unknown until
        now included. ``buckets`` counts for the first load; choose it so that
        rewriting a bucket is cheap.
        """
        buckets = len(self.versions()) or buckets
        self._store(own_status(bookings), self.changes(), dict.fromkeys(range(buckets)))

    def upsert(self, booking_changes: DataFrame) -> None:
        """Apply a batch of changes (any mix of new, old and repeated ones)."""
        versions = self.versions()
        if not versions:
            raise ValueError(f"load the bookings into {self.path} before applying changes")
        changes = valid_changes(booking_changes).withColumn("bucket", _bucket(len(versions)))
        changes.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(f"{self.path}/change_log")
        touched = [r.bucket for r in changes.select("bucket").distinct().collect() if versions[r.bucket]]
        if touched:
            own = self._rows([versions[b] for b in touched]).select("booking_id", "own_status")
            self._store(own, self.changes().where(F.col("bucket").isin(touched)), versions)

    def _store(self, own: DataFrame, changes: DataFrame, versions: dict[int, str | None]) -> None:
        """Write the buckets that the bookings ``own`` fill, and the versions with these buckets replaced."""
        run = new_run_id()
        folder = f"{self.path}/bookings/{run}"
        rows = merged_status(own, changes).withColumn("bucket", _bucket(len(versions)))
        rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
        written = self.spark.read.schema(f"{_ROW_SCHEMA}, bucket int").parquet(folder).select("bucket").distinct().collect()
        versions = versions | {r.bucket: f"{folder}/bucket={r.bucket}" for r in written}
        self.spark.createDataFrame(list(versions.items()), "bucket int, folder string").coalesce(1).write.parquet(f"{self.path}/versions/{run}")

    def _rows(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(_ROW_SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], _ROW_SCHEMA)

    def changes(self) -> DataFrame:
        """Every valid change consumed so far, repeated deliveries included."""
        log = f"{self.path}/change_log"
        return self.spark.read.schema(_LOG_SCHEMA).parquet(log) if path_exists(self.spark, log) else self.spark.createDataFrame([], _LOG_SCHEMA)

    def current(self) -> DataFrame:
        """One row per booking with every change consumed so far applied."""
        return self._rows([f for f in self.versions().values() if f]).drop("own_status")

    def set_aside(self) -> DataFrame:
        """Consumed changes whose booking is unknown, for review."""
        return split_known(self.changes().drop("bucket").dropDuplicates(["change_id"]), self.current())[1]


def start_booking_status_stream(
    spark: SparkSession, changes_folder: str, table: StatusTable, checkpoint: str, max_files_per_trigger: int | None = None
):
    """Apply the change files landed so far to ``table``; resumable from ``checkpoint``."""
    changes = read_stream(spark, "booking_changes", changes_folder, max_files_per_trigger)
    return run_until_caught_up(changes.writeStream.foreachBatch(lambda batch, batch_id: table.upsert(batch)), checkpoint)
