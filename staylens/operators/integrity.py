"""Key audits: primary keys and foreign keys checked against the rows.

Parquet files enforce no keys, so the reports assume them (a room's type,
a booking's customer) only after these audits confirm them. Each audit is a
grouped count followed by a one-row aggregate per table or relation; the
per-table rows are then unioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS, ForeignKey


def _key_audit(name: str, df: DataFrame, key: str) -> DataFrame:
    per_value = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(
        F.lit(name).alias("table_name"),
        F.lit(key).alias("key_columns"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).cast("bigint").alias("duplicate_keys"),
    )


def primary_key_audit(tables: dict[str, DataFrame], keys: dict[str, str] = PRIMARY_KEYS) -> DataFrame:
    """Rows, NULL keys and duplicated key values of each keyed table.

    duplicate_keys counts distinct non-NULL values seen in more than one row.
    """
    audits = [_key_audit(name, tables[name], key) for name, key in keys.items()]
    return reduce(DataFrame.unionByName, audits)


def _reference_audit(fk: ForeignKey, tables: dict[str, DataFrame]) -> DataFrame:
    child = tables[fk.table].groupBy(F.col(fk.column).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
    parent = (
        tables[fk.parent]
        .select(F.col(fk.parent_column).alias("ref"))
        .where(F.col("ref").isNotNull())
        .distinct()
        .withColumn("known", F.lit(True))
    )
    # One row per referenced value on each side, so the join cannot multiply
    # rows, and one aggregate gives every count.
    counted = child.join(parent, "ref", "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("ref").isNull(), F.col("n"))), F.lit(0)).alias("null_refs"),
        F.coalesce(F.sum(F.when(F.col("ref").isNotNull() & F.col("known").isNull(), F.col("n"))), F.lit(0)).alias(
            "orphan_rows"
        ),
    )
    return counted.select(
        F.lit(fk.table).alias("table_name"),
        F.lit(fk.column).alias("column_name"),
        F.lit(fk.parent).alias("references_table"),
        F.lit(fk.parent_column).alias("references_column"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("null_refs").cast("bigint").alias("null_refs"),
        F.col("orphan_rows").cast("bigint").alias("orphan_rows"),
    )


def foreign_key_audit(tables: dict[str, DataFrame], relations: tuple[ForeignKey, ...] = FOREIGN_KEYS) -> DataFrame:
    """Rows, NULL references and orphan rows of each foreign key.

    The child column is counted per value first and the parent keys are
    made distinct, so the join between them sees one row per referenced
    value on each side, however often a value repeats.
    """
    return reduce(DataFrame.unionByName, [_reference_audit(fk, tables) for fk in relations])


# Reference SQL (DuckDB) for the reports above, over views named after the tables.

PRIMARY_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_columns, count(*) AS row_count,
       count(*) FILTER (WHERE {k} IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1) d)
         AS duplicate_keys
FROM {t}"""
    for t, k in PRIMARY_KEYS.items()
)

FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{fk.table}' AS table_name, '{fk.column}' AS column_name,
       '{fk.parent}' AS references_table, '{fk.parent_column}' AS references_column,
       count(*) AS row_count,
       count(*) FILTER (WHERE c.{fk.column} IS NULL) AS null_refs,
       count(*) FILTER (WHERE c.{fk.column} IS NOT NULL
                        AND c.{fk.column} NOT IN (SELECT {fk.parent_column} FROM {fk.parent}
                                                  WHERE {fk.parent_column} IS NOT NULL)) AS orphan_rows
FROM {fk.table} c"""
    for fk in FOREIGN_KEYS
)
