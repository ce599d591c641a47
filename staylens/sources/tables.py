"""Loading the reservation tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.sources.schemas import SCHEMAS, TABLE_NAMES

# Where a table lives under a root folder; ``{root}`` and ``{name}`` are filled in.
DEFAULT_LAYOUT = "{root}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str, layout: str = DEFAULT_LAYOUT) -> DataFrame:
    """Read one extract as Parquet with its declared schema.

    Only the columns a report selects are read from disk, and its filters are
    pushed into the Parquet scan: the schema fixes types, not the projection.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; expected one of {', '.join(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(layout.format(root=root, name=name))


@dataclass
class HotelTables:
    """The tables of one extract, read lazily on first use."""

    spark: SparkSession
    root: str
    layout: str = DEFAULT_LAYOUT
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.root, name, self.layout)
        return self._cache[name]

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def rooms(self) -> DataFrame:
        return self.table("rooms")

    @property
    def services(self) -> DataFrame:
        return self.table("services")

    @property
    def bookings(self) -> DataFrame:
        return self.table("bookings")

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @property
    def service_usage(self) -> DataFrame:
        return self.table("service_usage")

    @property
    def booking_changes(self) -> DataFrame:
        return self.table("booking_changes")

    @property
    def room_rates(self) -> DataFrame:
        return self.table("room_rates")

    @property
    def cancellation_notes(self) -> DataFrame:
        return self.table("cancellation_notes")

    @property
    def refunds(self) -> DataFrame:
        return self.table("refunds")

    @property
    def loyalty_signups(self) -> DataFrame:
        return self.table("loyalty_signups")

    def all(self) -> dict[str, DataFrame]:
        """The tables of the reservation system."""
        return {name: self.table(name) for name in TABLE_NAMES}


def load_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    source_table: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read one table straight from the reservation database over JDBC.

    With ``partition_column`` and its bounds, Spark opens ``num_partitions``
    connections that each read one range of the column, so a large table is
    read in parallel instead of through one connection. The result is cast
    to the declared schema, so the reports see the same types as from
    Parquet. The JDBC driver of the database must be on the classpath.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source_table or name)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    schema = SCHEMAS[name]
    present = {c.lower(): c for c in raw.columns}
    return raw.select(
        *[
            (F.col(present[f.name.lower()]) if f.name.lower() in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def scan_rooms(rooms: DataFrame) -> DataFrame:
    """Every rooms row and column with the declared types, values unchanged."""
    return rooms.select("room_id", "room_type", "price_per_night", "status")


def scan_bookings(bookings: DataFrame) -> DataFrame:
    """Every bookings row and column with the declared types, values unchanged."""
    return bookings.select(
        "booking_id",
        "customer_id",
        "room_id",
        "check_in",
        "check_out",
        "status",
        "created_at",
        "special_request",
    )
