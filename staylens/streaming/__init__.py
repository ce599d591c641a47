"""Incremental versions of the reports, fed by Structured Streaming.

Every stream reads Parquet files as they land in a folder, with the
declared schema, and keeps its progress in a checkpoint folder, so a query
stopped at any point resumes where it left off. Sinks are either Spark's
exactly-once file sink or a table written from ``foreachBatch`` in a way
that gives the same rows when a micro-batch is replayed after a failure, so
nothing counts twice.
"""
