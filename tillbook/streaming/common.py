"""Shared pieces of the streaming jobs.

Results of stateful streams are kept as an update log: every micro-batch
writes the groups it changed into its own ``batch_id=<n>`` folder, replacing
that folder if the batch is replayed after a failure, so each batch lands
exactly once.  Reading the result takes, per key, the row of the latest
batch.  From time to time a batch writes all groups, marked ``whole=1``, and
readers skip what lies before it, so a long history costs them nothing.  Progress and state live in the query's checkpoint folder, so a
stopped query restarts where it left off.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillbook.plans import storage
from tillbook.session import new_run_folder

BATCH_COLUMN, WHOLE_COLUMN = "batch_id", "whole"
#: Batches from one that writes all groups to the next.
WHOLE_EVERY = 50


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving at ``path``: a landing folder,
    or one delivered ``.parquet`` file replayed as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        parent = path.rsplit("/", 1)[0]
        return reader.option("basePath", parent).parquet(f"{path[:-1]}[{path[-1]}]")
    return reader.parquet(path)


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, f"{folder.rstrip('/')}/{name}.parquet", schema, max_files_per_trigger)


def update_log_sink(path: str, keys: list[str], whole_every: int = WHOLE_EVERY):
    """``foreachBatch`` function that writes a batch's changed groups to its
    own folder of the update log at ``path``, and all groups every
    ``whole_every`` batches."""
    def write(batch: DataFrame, batch_id: int) -> None:
        whole = batch_id > 0 and batch_id % whole_every == 0
        if whole:
            # Streams give a batch a session of its own, which reads the log, too.
            columns = [c for c in batch.columns if c not in keys]
            before = read_latest(batch.sparkSession, path, keys, columns, before=batch_id)
            changed = batch.select(*[F.col(k).alias(f"_{k}") for k in keys])
            same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
            batch = batch.unionByName(before.join(changed, same, "left_anti"))
        storage.write_table(batch, f"{path}/{WHOLE_COLUMN}={int(whole)}/{BATCH_COLUMN}={batch_id}")
    return write


def read_latest(spark: SparkSession, path: str, keys: list[str], columns: list[str],
                before: int | None = None) -> DataFrame:
    """Per key, the values written by the latest batch of an update log, or by
    the latest one ``before`` a batch."""
    log = spark.read.parquet(path)
    if before is not None:
        log = log.where(F.col(BATCH_COLUMN) < before)
    since = log.where(F.col(WHOLE_COLUMN) == 1).agg(F.max(BATCH_COLUMN)).first()[0] or 0
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(BATCH_COLUMN))
    return (log.where(F.col(BATCH_COLUMN) >= since).groupBy(*keys).agg(latest.alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in columns]))


def start_update_stream(df: DataFrame, keys: list[str], log_path: str, checkpoint: str,
                        name: str | None = None, available_now: bool = True,
                        whole_every: int = WHOLE_EVERY) -> StreamingQuery:
    """Start a stateful aggregation, grouped by ``keys``, that writes its changed
    groups to an update log."""
    writer = (df.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(update_log_sink(log_path, keys, whole_every)))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def drain(query: StreamingQuery) -> None:
    """Wait until a query started with an available-now trigger has consumed
    everything and stopped, re-raising its failure if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def work_folder(spark: SparkSession, label: str, work: str | None) -> str:
    return work or new_run_folder(spark, label)
