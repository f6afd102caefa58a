"""Stored tables: zstd Parquet folders, optionally partitioned by month.

A table is a folder.  A month-partitioned table has one ``month=yyyy-MM``
sub-folder per month plus ``month=def`` for everything outside its bounds.
A failed check leaves a table as it was.  Fact loads check each row while
they write, and Spark puts new months in place only when every task has ended
well.  A table that is replaced as a whole has two versions in folders of its
own: the new one is written over the older, and readers turn to it when Spark has
marked it as complete, so a write that fails or stops leaves the rows readable.

Fact tables are also bucketed by their join key (``billnum`` for receipts
and coupons, ``frame_id`` for counter readings).  Bucketing lives in the
session catalog, so such a table is a catalog table over its folder: every
month holds one file per bucket, and a query that aggregates or joins on
the key reads the buckets in place instead of shuffling the table.  The
bucket count is fixed when the table is first made, from the session's
``spark.sql.shuffle.partitions``, and kept in a file beside the table, so a
later session with another setting reads the same buckets.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.session import session_conf

PARTITION_COLUMN = "month"
#: Where the two versions of a replaced table lie, and what marks a complete one.
VERSIONS = ("_versions/a", "_versions/b")
COMPLETE = "_SUCCESS"


def _writer(df: DataFrame, partition_by: list[str] | None):
    w = (df.write.option("compression", "zstd")
         .option("parquet.compression.codec.zstd.level", "1"))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table at ``path``."""
    _writer(df, partition_by).mode("overwrite").parquet(path)


def _completed_at(spark: SparkSession, folder: str) -> int | None:
    """When the table in ``folder`` was completed, or None if it is not."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{COMPLETE}")
    files = mark.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getFileStatus(mark).getModificationTime() if files.exists(mark) else None


def current(spark: SparkSession, path: str) -> str:
    """The folder that holds the rows of the table at ``path``: its latest complete
    version, or ``path`` itself where the table has never been published."""
    times = {f"{path}/{v}": _completed_at(spark, f"{path}/{v}") for v in VERSIONS}
    done = {folder: at for folder, at in times.items() if at is not None}
    return max(done, key=done.get) if done else path


def publish(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path``, which stays readable until the new rows
    are complete.  ``df`` may read the table itself.  A query that still reads the
    old rows has until the next but one publication to finish."""
    spark = df.sparkSession
    now = current(spark, path)
    write_table(df, next(f"{path}/{v}" for v in VERSIONS if f"{path}/{v}" != now))


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions that ``df`` has rows for."""
    (_writer(df, partition_by).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               partitioned: bool = False) -> DataFrame:
    """The stored rows of the latest complete version; a table never written reads
    as empty.  For a partitioned table the ``month`` column is included."""
    full = schema
    if partitioned:
        full = T.StructType(list(schema.fields) + [T.StructField(PARTITION_COLUMN, T.StringType())])
    try:
        return spark.read.schema(full).parquet(current(spark, path))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def stage(df: DataFrame, warehouse: str, label: str,
          partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a fresh staging folder and return its path; reading
    it back cuts the lineage to the sources."""
    path = f"{warehouse}/_staging/{label}-{uuid.uuid4().hex[:12]}"
    write_table(df, path, partition_by)
    return path


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a whole table is stored at ``path``, not one that a stopped job left
    half written."""
    return current(spark, path) != path or _completed_at(spark, path) is not None


def mark_complete(spark: SparkSession, path: str) -> None:
    """Say that the month-partitioned table at ``path`` is complete.  Spark does so
    itself for tables that it writes as a whole."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{COMPLETE}")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark, True).close()


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``stage`` made in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def _kept_buckets(spark: SparkSession, path: str, wanted: int) -> int:
    """The bucket count kept for the table at ``path``; ``wanted`` is kept when
    there is none yet."""
    folder, _, table = path.rstrip("/").rpartition("/")
    layout = f"{folder}/_layout/{table}"
    try:
        kept = spark.read.schema("buckets int").json(layout).first()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        kept = None
    if kept:
        return kept["buckets"]
    spark.createDataFrame([(wanted,)], "buckets int").coalesce(1).write.mode("overwrite").json(layout)
    return wanted


def catalog_name(path: str, label: str) -> str:
    """Catalog name of the table kept at ``path``: the label and a digest of
    the path, so tables of different warehouses never share a name."""
    return f"{label}_{hashlib.sha1(path.encode()).hexdigest()[:16]}"


def bucketed_table(spark: SparkSession, path: str, label: str, schema: T.StructType,
                   bucket_column: str, buckets: int | None = None) -> str:
    """Register (once per catalog) the month-partitioned table at ``path``,
    bucketed and sorted by ``bucket_column``, and return its name.  Months
    already stored in the folder are picked up.  ``buckets`` counts for a new
    table only and defaults to the session's shuffle partition count."""
    name = catalog_name(path, label)
    if spark.catalog.tableExists(name):
        return name
    buckets = _kept_buckets(spark, path, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {name} ({cols}, `{PARTITION_COLUMN}` STRING)
        USING parquet
        OPTIONS (compression 'zstd', 'parquet.compression.codec.zstd.level' '1')
        PARTITIONED BY ({PARTITION_COLUMN})
        CLUSTERED BY ({bucket_column}) SORTED BY ({bucket_column}) INTO {buckets} BUCKETS
        LOCATION '{path}'""")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    except Exception as err:
        if "FileNotFoundException" not in str(err) and "does not exist" not in str(err):
            raise
    return name


def bucket_count(spark: SparkSession, name: str) -> int:
    row = (spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
           .where("col_name = 'Num Buckets'").first())
    return int(row["data_type"])


def insert_bucketed(spark: SparkSession, df: DataFrame, name: str, bucket_column: str) -> int:
    """Publish ``df`` into a bucketed table: replace only the months ``df``
    has rows for.  Rows are first hash-partitioned into the table's buckets, so each
    task writes one file per month.  If a task fails, the old rows stay.

    Returns the number of rows written.  The writing tasks count them, and Spark takes
    the count of a task that ran twice only once."""
    columns = spark.table(name).columns
    written = Observation("written")
    rows = (df.select(*columns).repartition(bucket_count(spark, name), bucket_column)
            .observe(written, F.count(F.lit(1)).alias("rows")))
    with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        rows.write.insertInto(name, overwrite=True)
    return written.get["rows"]


def replace_bucketed(spark: SparkSession, df: DataFrame, name: str, path: str, bucket_column: str) -> None:
    """Replace every month of the bucketed table ``name`` at ``path``.

    New months are put in place when all their tasks have ended well, and the months
    that ``df`` does not hold are emptied after that.  If the job stops in
    between, repeating it completes the table."""
    months = Observation("months")
    held = df.observe(months, F.collect_set(PARTITION_COLUMN).alias("written"))
    insert_bucketed(spark, held, name, bucket_column)
    written = set(months.get["written"] or [])
    for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
        month = row["partition"].split("=", 1)[1]
        if month not in written:
            empty_bucketed_partition(spark, name, month)
    mark_complete(spark, path)


def empty_bucketed_partition(spark: SparkSession, name: str, value: str) -> None:
    """Make one month of a bucketed table empty."""
    table = spark.table(name)
    columns = [c for c in table.columns if c != PARTITION_COLUMN]
    view = f"empty_{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([], table.select(*columns).schema).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({PARTITION_COLUMN} = '{value}') "
                  f"SELECT {', '.join(columns)} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
