"""Loads: monthly replacement of fact tables and full reloads from CSV.

Monthly load.  The whole calendar months that a load window covers are
replaced from the source in one pass: the source is read once with its
declared schema, every row is tagged with its month and checked while it is
written (it lies in its month, text fits its declared length), and only when
all rows passed are those months of the stored table replaced.  A loaded month without source rows becomes empty;
months outside the window never change; NULL dates are never loaded.

Full load.  A delivered CSV file (one row per physical line) is parsed by
the executors, malformed lines are counted and quarantined, and the table
is replaced by the good rows only when fewer than ``reject_limit`` lines
were malformed (and, for coupons, every good row's date fits the table's
months).  Otherwise the table keeps its previous rows.

Each job returns the stored table's total row count, as the loads this
library replaces did, together with its own figures.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import csvline
from tillbook.functions.dates import (CATCH_ALL, as_date, month_key, month_range,
                                      months_between_bounds, parse_day_first, partition_key,
                                      window_months)
from tillbook.functions.sqltext import day_first, readings_sql
from tillbook.plans import storage
from tillbook.schemas import TABLES, TableSpec


class LoadError(RuntimeError):
    """A load refused its input; the stored table is unchanged."""


@dataclass
class LoadResult:
    table: str
    path: str
    total_rows: int
    rows_by_month: dict[str, int] = field(default_factory=dict)
    rejected: int = 0


def normalize_source(source: DataFrame, spec: TableSpec) -> DataFrame:
    """Bring a source to the stored schema.  Counter readings arrive as
    fixed-width text: padding is dropped and the day-first date parsed; a
    non-NULL date that does not parse fails the job."""
    if spec.name != "traffic" or dict(source.dtypes).get("date") == "date":
        return source.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
    parsed = parse_day_first(F.col("date"))
    checked = F.when(F.col("date").isNotNull() & parsed.isNull(),
                     F.raise_error(F.concat(F.lit("unparseable day-first date: "), F.col("date"))))
    return source.select(F.rtrim("plant").alias("plant"),
                         F.coalesce(checked.cast("date"), parsed).alias("date"),
                         F.col("time"),
                         F.rtrim("frame_id").alias("frame_id"),
                         F.col("quantity"))


def window_slice(source: DataFrame, date_column: str, months: list[str]) -> DataFrame:
    """Rows whose date lies in one of ``months``, tagged with ``month``.

    The date range from the first to the last month's last day is stated as
    a plain comparison too, so a source with a date column gets it pushed
    into its scan (Parquet row-group statistics, or the remote database's
    WHERE clause for JDBC) and never ships rows of other months."""
    d = F.col(date_column)
    if not months:
        return source.where(F.lit(False)).withColumn(storage.PARTITION_COLUMN, month_key(d))
    lo = month_range(min(months))[0]
    hi = month_range(max(months))[1]
    tagged = (source.where((d >= F.lit(lo)) & (d <= F.lit(hi)))
              .withColumn(storage.PARTITION_COLUMN, month_key(d)))
    return tagged.where(F.col(storage.PARTITION_COLUMN).isin(months))


def _check_months(spec: TableSpec, months: list[str]) -> None:
    allowed = set(months_between_bounds(spec.bounds))
    outside = [m for m in months if m not in allowed]
    if outside:
        raise LoadError(f"{spec.name}: months {outside} lie outside the table's partitions")


def violation_checks(spec: TableSpec) -> dict[str, Column]:
    """Conditions under which a row is refused: it lies outside its
    partition's month, or text is longer than its declared length."""
    d = F.col(spec.date_column)
    checks = {"outside_month": d.isNull() | (month_key(d) != F.col(storage.PARTITION_COLUMN))}
    for col, limit in spec.text_limits.items():
        checks[f"{col}_too_long"] = F.coalesce(F.length(col) > limit, F.lit(False))
    return checks


def violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Per check, how many rows fail it."""
    return rows.agg(*[F.count_if(c).alias(name) for name, c in violation_checks(spec).items()])


REFUSED = "row refused by check"


def checked(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """``rows`` whose write fails at the first row that a check refuses."""
    month = F.col(storage.PARTITION_COLUMN)
    guard = month
    for name, refused in violation_checks(spec).items():
        guard = F.when(refused, F.raise_error(F.lit(f"{REFUSED} {name}")).cast("string")).otherwise(guard)
    return rows.withColumn(storage.PARTITION_COLUMN, guard)


def load_months(spark: SparkSession, source: DataFrame, table: str, warehouse: str,
                start=None, end=None, bounds: tuple[str, str] | None = None) -> LoadResult:
    """Replace the months of ``table`` that the window ``[start, end)``
    covers with the source's rows, and return the table's size.

    ``bounds`` overrides the table's monthly partition range; a window month
    outside it fails the job before anything is written.
    """
    spec = TABLES[table] if bounds is None else replace(TABLES[table], bounds=bounds)
    start = as_date(start or spec.bounds[0])
    end = as_date(end or spec.bounds[1])
    target = f"{warehouse}/{table}"
    months = window_months(start, end)
    _check_months(spec, months)
    name = fact_table(spark, spec, target)
    if not months:
        return LoadResult(table, target, spark.table(name).count())

    rows = window_slice(normalize_source(source, spec), spec.date_column, months)
    # Rows per month are counted while they are written.
    obs = Observation(f"{table}_load")
    counted = rows.observe(obs, *[F.count_if(F.col(storage.PARTITION_COLUMN) == m).alias(m) for m in months])
    try:
        written = storage.insert_bucketed(spark, checked(counted, spec), name, spec.bucket_column)
    except PySparkException as err:
        if REFUSED in str(err):
            raise LoadError(f"{table}: {REFUSED}; the stored months are unchanged") from err
        raise
    loaded = {m: int(obs.get.get(m, 0) or 0) for m in months}
    for m, n in loaded.items():
        if n == 0:
            storage.empty_bucketed_partition(spark, name, m)
    storage.mark_complete(spark, target)
    # The loaded months hold what was just written, so only the others are counted.
    others = spark.table(name).where(~F.col(storage.PARTITION_COLUMN).isin(months)).count()
    return LoadResult(table, target, written + others, loaded)


def fact_table(spark: SparkSession, spec: TableSpec, target: str) -> str:
    """The catalog name of a month-partitioned fact table kept at ``target``."""
    return storage.bucketed_table(spark, target, spec.name, spec.schema, spec.bucket_column)


def rows_by_month(source: DataFrame, table: str, start, end) -> DataFrame:
    """Rows each monthly load of the window would stage, zero-filled:
    table_name, month, n_rows."""
    spec = TABLES[table]
    months = window_months(start, end)
    src = normalize_source_lenient(source, spec)
    tagged = window_slice(src, spec.date_column, months)
    counts = tagged.agg(*[F.count_if(F.col(storage.PARTITION_COLUMN) == m).alias(m) for m in months])
    stack = ", ".join(f"'{m}', `{m}`" for m in months)
    return counts.selectExpr(f"stack({len(months)}, {stack}) as (month, n_rows)").select(
        F.lit(table).alias("table_name"), "month", F.col("n_rows").cast("bigint"))


def normalize_source_lenient(source: DataFrame, spec: TableSpec) -> DataFrame:
    """As ``normalize_source`` but an unparseable date is NULL, for reports."""
    if spec.name != "traffic" or dict(source.dtypes).get("date") == "date":
        return source
    return source.withColumn("date", parse_day_first(F.col("date")))


def write_partitioned(source: DataFrame, table: str, target: str,
                      bounds: tuple[str, str] | None = None) -> None:
    """Write a fact source month-partitioned.  Rows outside ``bounds`` (by
    default the table's own) go to the catch-all partition; a table without
    one fails, and keeps its old rows."""
    spec = TABLES[table]
    src = normalize_source_lenient(source, spec)
    key = partition_key(F.col(spec.date_column), bounds or spec.bounds)
    if not spec.catch_all:
        key = F.when(key == CATCH_ALL, F.raise_error(F.lit(f"{table}: a date lies outside the table's months"))
                     .cast("string")).otherwise(key)
    tagged = src.withColumn(storage.PARTITION_COLUMN, key)
    spark = source.sparkSession
    storage.replace_bucketed(spark, tagged, fact_table(spark, spec, target), target, spec.bucket_column)


# ---------------------------------------------------------------- CSV loads


def feed_file(feed_lines: DataFrame, file_name: str) -> DataFrame:
    """Data lines of one delivered file, header dropped."""
    lines = feed_lines.where(F.col("file_name") == file_name)
    return csvline.without_header(lines)


def parse_feed(feed_lines: DataFrame, file_name: str) -> DataFrame:
    """Data lines of a file with their typed fields and refusal reason."""
    return csvline.parse_lines(feed_file(feed_lines, file_name), csvline.FEED_FIELDS[file_name])


def delivery_changes(loaded: DataFrame, delivered: DataFrame, table: str, key: str) -> DataFrame:
    """Keys whose rows a reload would add, remove or change, with the number of
    rows before and after.  Equal rows are counted first, so only different ones
    meet at their key."""
    columns = [f.name for f in TABLES[table].schema.fields]
    sides = (loaded.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new"))
             .unionByName(delivered.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new"))))
    rows = sides.groupBy(*columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    return (rows.groupBy(F.col(key).alias("row_key"))
            .agg(F.sum("_old").alias("loaded_rows"), F.sum("_new").alias("delivered_rows"),
                 F.bool_or(F.col("_old") != F.col("_new")).alias("_differs"))
            .where("_differs")
            .select(F.lit(table).alias("table_name"), "row_key", "loaded_rows", "delivered_rows",
                    F.when(F.col("loaded_rows") == 0, "added").when(F.col("delivered_rows") == 0, "removed")
                    .otherwise("changed").alias("change")))


def load_full(spark: SparkSession, feed_lines: DataFrame, file_name: str, warehouse: str,
              reject_limit: int = 10, bounds: tuple[str, str] | None = None) -> LoadResult:
    """Reload a table in full from its delivered file; fail, keeping the old
    rows, at ``reject_limit`` malformed lines or a coupon date outside
    ``bounds`` (by default the table's own months)."""
    table = csvline.FEED_TABLES[file_name]
    parsed = parse_feed(feed_lines, file_name)
    staged_path = storage.stage(parsed, warehouse, f"{table}_feed")
    try:
        return _publish_feed(spark, staged_path, file_name, warehouse, reject_limit, bounds)
    finally:
        storage.discard(spark, staged_path)


def _publish_feed(spark: SparkSession, staged_path: str, file_name: str, warehouse: str,
                  reject_limit: int, bounds: tuple[str, str] | None) -> LoadResult:
    table = csvline.FEED_TABLES[file_name]
    spec = TABLES[table] if bounds is None or not TABLES[table].bounds else replace(TABLES[table], bounds=bounds)
    target = f"{warehouse}/{table}"
    names = [f.name for f in spec.schema.fields]
    partitioned = spec.date_column is not None

    staged = spark.read.parquet(staged_path)

    checks = [F.count_if(F.col("reason").isNotNull()).alias("rejected")]
    if partitioned:
        lo, hi = (as_date(b) for b in spec.bounds)
        d = F.col(spec.date_column)
        outside = F.col("reason").isNull() & (d.isNull() | (d < F.lit(lo)) | (d >= F.lit(hi)))
        checks.append(F.count_if(outside).alias("outside_bounds"))
    figures = staged.agg(*checks).first().asDict()
    rejected = int(figures["rejected"])

    quarantine = staged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    storage.write_table(quarantine, f"{warehouse}/_quarantine/{table}")

    if rejected >= reject_limit:
        raise LoadError(f"{file_name}: {rejected} malformed lines reach the limit of {reject_limit}")
    if figures.get("outside_bounds"):
        raise LoadError(f"{file_name}: {figures['outside_bounds']} rows dated outside "
                        f"the table's months {spec.bounds}")

    good = staged.where(F.col("reason").isNull()).select(*names)
    if partitioned:
        good = good.withColumn(storage.PARTITION_COLUMN, month_key(F.col(spec.date_column)))
        name = fact_table(spark, spec, target)
        storage.replace_bucketed(spark, good, name, target, spec.bucket_column)
        total = spark.table(name).count()
    else:
        storage.publish(good, target)
        total = storage.read_table(spark, target, spec.schema).count()
    return LoadResult(table, target, total, rejected=rejected)


def stored(spark: SparkSession, warehouse: str, table: str, keep_partition: bool = False) -> DataFrame:
    """A stored table's rows in its declared columns; the partition column is
    dropped unless ``keep_partition``."""
    spec = TABLES[table]
    partitioned = spec.date_column is not None
    if partitioned:
        df = spark.table(fact_table(spark, spec, f"{warehouse}/{table}"))
    else:
        df = storage.read_table(spark, f"{warehouse}/{table}", spec.schema)
    names = [f.name for f in spec.schema.fields]
    if partitioned and keep_partition:
        names.append(storage.PARTITION_COLUMN)
    return df.select(*names)


# Reference SQL (DuckDB, source tables as views under their names) for the
# default windows: what each load stores or reports.

LOAD_BILLS_ITEM_MONTHS_SQL = """
SELECT * FROM bills_item WHERE calday >= DATE '2021-01-01' AND calday < DATE '2021-03-01'
"""

LOAD_BILLS_HEAD_MONTHS_SQL = """
SELECT * FROM bills_head WHERE calday >= DATE '2021-01-01' AND calday < DATE '2021-03-01'
"""

LOAD_TRAFFIC_MONTHS_SQL = f"""
WITH r AS ({readings_sql()})
SELECT plant, day AS date, time, frame_id, quantity FROM r
WHERE day >= DATE '2021-01-01' AND day < DATE '2021-03-01'
"""

LOAD_WINDOW_SLICE_SQL = """
SELECT *, strftime(calday, '%Y-%m') AS month FROM bills_item
WHERE calday >= DATE '2021-01-01' AND calday < DATE '2021-02-01'
"""

ROWS_LOADED_BY_MONTH_SQL = f"""
WITH m(month) AS (VALUES ('2021-01'), ('2021-02'), ('2021-03')),
d AS (SELECT 'bills_item' AS table_name, strftime(calday, '%Y-%m') AS month FROM bills_item
      UNION ALL SELECT 'bills_head', strftime(calday, '%Y-%m') FROM bills_head
      UNION ALL SELECT 'traffic', strftime({day_first('date')}, '%Y-%m') FROM traffic),
t(table_name) AS (VALUES ('bills_item'), ('bills_head'), ('traffic'))
SELECT t.table_name, m.month,
       (SELECT COUNT(*) FROM d WHERE d.table_name = t.table_name AND d.month = m.month) AS n_rows
FROM t, m
"""

MONTHLY_PARTITION_LAYOUT_SQL = f"""
WITH d AS (SELECT 'bills_item' AS table_name, calday AS day FROM bills_item
           UNION ALL SELECT 'bills_head', calday FROM bills_head
           UNION ALL SELECT 'traffic', {day_first('date')} FROM traffic)
SELECT table_name,
       CASE WHEN day >= DATE '2021-01-01' AND day < DATE '2021-03-01' THEN strftime(day, '%Y-%m')
            ELSE 'def' END AS month_key,
       COUNT(*) AS n_rows
FROM d GROUP BY 1, 2
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'bills_item' AS table_name, COUNT(*) AS n_rows FROM bills_item
UNION ALL SELECT 'bills_head', COUNT(*) FROM bills_head
UNION ALL SELECT 'traffic', COUNT(*) FROM traffic
UNION ALL SELECT 'coupons', COUNT(*) FROM coupons
UNION ALL SELECT 'promos', COUNT(*) FROM promos
UNION ALL SELECT 'promo_types', COUNT(*) FROM promo_types
UNION ALL SELECT 'stores', COUNT(*) FROM stores
UNION ALL SELECT 'feed_lines', COUNT(*) FROM feed_lines
"""
