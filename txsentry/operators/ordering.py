"""Ordered operators: global positions without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txsentry.session import checkpoint_dir

#: ``monotonically_increasing_id`` holds the partition above this bit and the row below it.
ROW_BITS = 33


def with_positions(df: DataFrame, order: list[Column], name: str = "position", start: int = 1) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (which must be a total order).

    A window with no partition would pull every row into one task. Instead the rows are
    sorted over all partitions and numbered within each; a partition's offset is the
    running total of the row counts before it (a table with one row per partition). The
    sorted rows are checkpointed, so that rows and counts come from the same partitions.
    """
    checkpoint_dir(df.sparkSession)
    ranked = df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", ROW_BITS)
    counts = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    row = F.col("_place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (ranked.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(name, F.col("_offset") + row + F.lit(start).cast("long"))
            .drop("_place", "_part", "_offset"))
