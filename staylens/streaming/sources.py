"""Streaming readers for landed extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.sources.schemas import SCHEMAS


def read_stream(spark: SparkSession, table: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files that land in ``folder`` with ``table``'s declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def run_until_caught_up(writer, checkpoint: str):
    """Start ``writer`` with an available-now trigger and wait until it has consumed every file.

    The query stops by itself once the files present at start are
    processed; running it again later (same checkpoint) picks up only files
    that arrived since.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
