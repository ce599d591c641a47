"""Publishing result tables.

Each run writes a new, immutable Parquet snapshot under
``<output_dir>/<table>/run-<time>-<id>`` and points a session view named
after the table at it, so a rerun replaces what readers see without
appending to, or deleting, an earlier run's files. Other sessions read the
newest committed snapshot with ``read_published``. Retention of old
snapshots is left to the operator of the storage.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from staylens.plans.session import output_dir


def new_run_id() -> str:
    """Names sort by start time, to the microsecond."""
    return f"run-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def snapshot_path(df: DataFrame, table: str, run_id: str | None = None) -> str:
    return f"{output_dir(df.sparkSession)}/{table}/{run_id or new_run_id()}"


def publish(df: DataFrame, table: str, partition_by: list[str] | None = None, run_id: str | None = None) -> DataFrame:
    """Write ``df`` as a fresh snapshot of ``table`` and return it read back.

    Reading back the written files both cuts the lineage (later actions do
    not recompute the report) and makes the caller see exactly what was
    published.
    """
    spark = df.sparkSession
    path = snapshot_path(df, table, run_id)
    writer = df.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    published = spark.read.format("parquet").schema(df.schema).load(path).select(*df.columns)
    published.createOrReplaceTempView(table)
    return published


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the cluster's file system client."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def latest_run(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> str | None:
    """Path of the newest ``run-*`` folder under ``folder`` that holds ``marker``.

    Run names start with their UTC start time, so the greatest name is the
    newest run. Only committed runs count: Spark writes ``_SUCCESS`` when a
    write job commits, so a run that failed half way is never chosen. Only
    the folder listing is read, through the cluster's file system client.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    runs = sorted(
        (status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory()),
        reverse=True,
    )
    for name in runs:
        if name.startswith("run-") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}/{marker}")):
            return f"{folder}/{name}"
    return None


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """The newest committed snapshot of a published ``table``, from any session."""
    path = latest_run(spark, f"{output_dir(spark)}/{table}")
    if path is None:
        raise FileNotFoundError(f"no committed snapshot of {table} under {output_dir(spark)}")
    return spark.read.format("parquet").load(path)
