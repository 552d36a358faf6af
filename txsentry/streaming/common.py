"""Shared pieces of the streaming jobs: sources, runs and batch-versioned tables.

Tables arrive as Parquet files in a folder and are read in file order (for the stored
tables, in id order). A query runs until the available input is processed
(``availableNow``) and can be started again with the same checkpoint folder to pick up
new files: Spark's checkpoint records which files and batches are done.

All files that wait when a query starts are one micro-batch, unless ``files_per_batch`` sets
a limit. The results are the same either way, but each batch has a fixed cost and reads the
history around its rows, so many small batches over a long backlog read that history over
and over.

Jobs that must restate earlier results when a late row arrives write, for every
micro-batch, a new version of the rows it recomputed under ``<table>/batch=<id>``. A
replayed batch overwrites its own folder, so replays change nothing; readers take the
latest version of each key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txsentry.sources.schemas import SCHEMAS
from txsentry.sources.tables import scan_table


def read_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Stream one table from ``folder``: ``<table>.parquet``, or the files that match ``glob``.

    The table may be a single file or a directory of part files. A missing table is an error.
    """
    stream = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        return stream.option("pathGlobFilter", glob).parquet(folder)
    scan_table(spark, folder, table)  # fails where a stream would wait for a first file
    # as a pattern the path may be a file; a plain path has to be a directory
    return stream.parquet(f"{folder.rstrip('/')}/{table}.parque[t]")


def run_batches(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append") -> None:
    """Run ``fn(batch, batch_id)`` on every micro-batch until the input is consumed."""
    q = (df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
         .outputMode(output_mode).trigger(availableNow=True).start())
    q.awaitTermination()


def write_version(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one batch's rows as version ``batch_id`` (replays overwrite the same version).

    Rows stay in the files of the tasks that have them. Tables arrive nearly in time order, so
    a batch spans few days, and readers of a time range skip the files of all other batches by
    the smallest and largest time that Parquet keeps.
    """
    df.write.mode("overwrite").parquet(f"{base}/batch={batch_id}")


def read_versions(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """All versions of a batch-versioned table, with their ``batch`` number."""
    full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    try:
        return spark.read.schema(full).parquet(base)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], full)


def rows_around(history: DataFrame, new: DataFrame, time_col: str, reach_s: int) -> DataFrame:
    """Rows of ``history`` at most ``reach_s`` seconds before the first or after the last time ``t`` of ``new``."""
    first, last = new.agg(F.unix_seconds(F.min("t")), F.unix_seconds(F.max("t"))).first()
    if first is None:
        return history.limit(0)
    return history.where(F.col(time_col).between(F.timestamp_seconds(F.lit(first - reach_s)),
                                                 F.timestamp_seconds(F.lit(last + reach_s + 1))))


def latest_versions(df: DataFrame, key: list[str]) -> DataFrame:
    """The row of each key from its latest batch."""
    newest = F.max("batch").over(Window.partitionBy(*key))
    return df.withColumn("_newest", newest).where(F.col("batch") == F.col("_newest")).drop("_newest")
