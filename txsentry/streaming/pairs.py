"""Continuous evidence pairs and dashboard counts.

* pass-through pairs: a large inflow and a large transfer sent by its receiver 0..120 s later;
* post-login pairs: a login and a large transfer of the same account 0..300 s later;
* dashboard counts: distinct ids per table, kept in Spark's state, counted in complete mode.

Pairs come from triggers and targets, kept in a history. Each micro-batch joins its own
rows with the history of the time around them, so it doesn't matter in which order files arrive
or how late a row is. Every batch writes its own version, and replays overwrite it, so a
restart neither loses nor repeats a pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txsentry.config import LOGIN_GAP_S, PASS_THROUGH_GAP_S
from txsentry.functions.columns import is_large_posted, whole_seconds
from txsentry.operators.temporal import interval_pairs
from txsentry.streaming.common import read_stream, read_versions, rows_around, run_batches, write_version

TRIGGER, TARGET = 0, 1
EVENT_SCHEMA = T.StructType([T.StructField("kind", T.IntegerType()), T.StructField("id", T.LongType()),
                             T.StructField("account_id", T.LongType()), T.StructField("t", T.TimestampType())])
PAIR_SCHEMA = T.StructType([
    T.StructField("trigger_id", T.LongType()), T.StructField("target_id", T.LongType()), T.StructField("account_id", T.LongType()),
    T.StructField("trigger_t", T.TimestampType()), T.StructField("target_t", T.TimestampType()), T.StructField("gap_seconds", T.LongType())])


def large_transfer_events(transfers: DataFrame, kind: int, account: str) -> DataFrame:
    """Large posted transfers with a time, as triggers or targets of one of their accounts."""
    return transfers.where(is_large_posted() & F.col("created_at").isNotNull()).select(
        F.lit(kind).alias("kind"), "id", F.col(account).alias("account_id"), whole_seconds("created_at").alias("t"))


def run_pairs(events: DataFrame, out: str, gap_s: int) -> DataFrame:
    """Pair each trigger with the targets of its account up to ``gap_s`` seconds later, as both arrive."""
    spark = events.sparkSession

    def history(until: int) -> DataFrame:
        return read_versions(spark, f"{out}/events", EVENT_SCHEMA).where(F.col("batch") <= until)

    def sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        return tuple(rows.where(F.col("kind") == kind).select(
            F.col("id").alias(f"{name}_id"), "account_id", F.col("t").alias(f"{name}_t")) for kind, name in ((TRIGGER, "trigger"), (TARGET, "target")))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, f"{out}/events", batch_id)
        known = history(batch_id)
        new = known.where(F.col("batch") == batch_id)
        near = rows_around(known, new, "t", gap_s)
        triggers, targets = sides(new)
        earlier_triggers, _ = sides(near.where(F.col("batch") < batch_id))
        _, all_targets = sides(near)
        pairs = interval_pairs(triggers, all_targets, gap_s).unionByName(interval_pairs(earlier_triggers, targets, gap_s))
        write_version(pairs.select(*PAIR_SCHEMA.names), f"{out}/pairs", batch_id)

    run_batches(events, process, f"{out}/_checkpoint")
    return read_versions(spark, f"{out}/pairs", PAIR_SCHEMA).drop("batch").distinct()


def streaming_pass_through_alerts(spark: SparkSession, folder: str, out: str, transfers_glob: str | None = None,
                                  files_per_batch: int | None = None) -> DataFrame:
    """Run the pass-through pairs into ``out`` and return every pair found so far."""
    transfers = read_stream(spark, folder, "transfers", transfers_glob, files_per_batch)
    events = large_transfer_events(transfers, TRIGGER, "receiver_account_id").unionByName(
        large_transfer_events(transfers, TARGET, "sender_account_id"))
    return run_pairs(events, out, PASS_THROUGH_GAP_S).toDF(
        "inbound_id", "outbound_id", "account_id", "inbound_time", "outbound_time", "gap_seconds")


def streaming_post_login_alerts(spark: SparkSession, folder: str, out: str, transfers_glob: str | None = None,
                                logins_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Run the post-login pairs into ``out`` and return every pair found so far."""
    logins = read_stream(spark, folder, "logins", logins_glob, files_per_batch).where("login_at is not null").select(
        F.lit(TRIGGER).alias("kind"), "id", "account_id", whole_seconds("login_at").alias("t"))
    transfers = read_stream(spark, folder, "transfers", transfers_glob, files_per_batch)
    return run_pairs(logins.unionByName(large_transfer_events(transfers, TARGET, "sender_account_id")), out, LOGIN_GAP_S).toDF(
        "login_id", "transaction_id", "account_id", "login_at", "transfer_time", "gap_seconds")


STAT_NAMES = ["total_accounts", "total_logins", "total_transactions", "large_transactions"]


def streaming_system_stats(spark: SparkSession, folder: str, out: str, globs: dict[str, str] | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Running distinct-id counts of accounts, logins, transfers and large posted transfers.

    Each table is a stream; ids seen are kept in the de-duplication state, so a repeated
    row never counts twice, and the counts are re-emitted in full after every batch.
    """
    globs = globs or {}
    acc = read_stream(spark, folder, "accounts", globs.get("accounts"), files_per_batch)
    lg = read_stream(spark, folder, "logins", globs.get("logins"), files_per_batch)
    tx = read_stream(spark, folder, "transfers", globs.get("transfers"), files_per_batch)
    ids = (acc.select(F.lit(0).alias("tbl"), "id")
           .unionByName(lg.select(F.lit(1).alias("tbl"), "id"))
           .unionByName(tx.select(F.lit(2).alias("tbl"), "id"))
           .unionByName(tx.where(is_large_posted()).select(F.lit(3).alias("tbl"), "id"))
           .where(F.col("id").isNotNull())
           .dropDuplicates(["tbl", "id"]))
    counts = ids.groupBy("tbl").agg(F.count(F.lit(1)).cast("long").alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/counts")

    run_batches(counts, publish, f"{out}/_checkpoint", output_mode="complete")
    try:
        stored = spark.read.schema("tbl INT, n BIGINT").parquet(f"{out}/counts")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        stored = spark.createDataFrame([], T.StructType([T.StructField("tbl", T.IntegerType()),
                                                         T.StructField("n", T.LongType())]))
    return stored.agg(*[F.coalesce(F.max(F.when(F.col("tbl") == i, F.col("n"))), F.lit(0)).cast("long").alias(name)
                        for i, name in enumerate(STAT_NAMES)])
