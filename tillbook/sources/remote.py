"""Sources the warehouse loads from.

Fact tables come from a remote database (``JdbcSource``) or, for tests and
replays, from Parquet copies of it (``ParquetSource``).  Both return rows in
the source's declared schema, so no type is ever inferred.  Connection
options come from the caller and are never logged.

Full-load tables come as delivered CSV files.  ``feed_lines_from_files``
turns files into the ``(file_name, line_no, line)`` form the CSV loads
parse, one row per physical line.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.schemas import SOURCE_SCHEMAS
from tillbook.sources.tables import read_table


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


@dataclass
class ParquetSource:
    """Tables kept as ``<folder>/<name>.parquet``."""

    folder: str

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return read_table(spark, self.folder, table)


@dataclass(frozen=True)
class Split:
    """How a remote table is read in parallel: ranges of a numeric ``column``
    between ``bounds``, or ``predicates``, one filter per task."""

    column: str | None = None
    bounds: tuple[int, int] = (0, 0)
    partitions: int = 8
    predicates: tuple[str, ...] = ()


@dataclass
class JdbcSource:
    """A remote database reached over JDBC.

    ``tables`` maps a table name to the remote table, ``splits`` to how it is
    read in parallel, and ``filters`` to a condition that the database
    evaluates, so rows it excludes never travel: counter readings hold their
    date as text, which Spark cannot filter there.
    """

    url: str
    properties: dict = field(default_factory=dict, repr=False)
    tables: dict[str, str] = field(default_factory=dict)
    splits: dict[str, Split] = field(default_factory=dict)
    filters: dict[str, str] = field(default_factory=dict)
    fetch_size: int = 10000

    def options(self, table: str) -> dict:
        """What Spark's JDBC reader is called with for ``table``."""
        remote = self.tables.get(table, table)
        if table in self.filters:
            remote = f"(SELECT * FROM {remote} WHERE {self.filters[table]}) AS {table}"
        properties = {"fetchsize": str(self.fetch_size), **self.properties,
                      "customSchema": _ddl(SOURCE_SCHEMAS[table])}
        options = {"url": self.url, "table": remote, "properties": properties}
        split = self.splits.get(table, Split())
        if split.predicates:
            options["predicates"] = list(split.predicates)
        elif split.column:
            options |= {"column": split.column, "lowerBound": split.bounds[0],
                        "upperBound": split.bounds[1], "numPartitions": split.partitions}
        return options

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        df = spark.read.jdbc(**self.options(table))
        return df.select(*[F.col(f.name).cast(f.dataType) for f in SOURCE_SCHEMAS[table].fields])


def feed_lines_from_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Delivered text files as ``(file_name, line_no, line)``.

    Line numbers increase with the position in the file (with gaps), so the
    lowest one per file is its header.
    """
    raw = spark.read.option("lineSep", "\n").text(paths)
    name = F.element_at(F.split(F.input_file_name(), "/"), -1)
    return raw.select(name.alias("file_name"),
                      F.monotonically_increasing_id().alias("line_no"),
                      F.regexp_replace("value", "\r$", "").alias("line"))
