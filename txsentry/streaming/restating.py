"""Streaming jobs whose earlier results a late row can change.

Each micro-batch appends its rows to a history kept in the output folder, finds the
results the new rows can affect, recomputes exactly those with the batch operators
over the history, and writes them as a new version. The published table is the
latest version of each key, so after the whole input it equals the batch job, however
the input was cut into batches, and a replayed batch rewrites only its own version.

* transfer alerts: a new large inflow can make a later outflow of its receiver a
  pass-through; a new login can make a transfer post-login; any new posted inflow
  changes the 30-day prior inflow of the receiver's large transfers after it;
* dormancy alerts: a new inflow changes the previous-inflow time of itself and the
  receiver's later inflows;
* feed upsert: the latest valid delivery of each id replaces the stored row; ids given to
  new transfers are kept in a table and never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txsentry.config import LOGIN_GAP_S, PASS_THROUGH_GAP_S, PRIOR_INFLOW_S, Period
from txsentry.functions.columns import is_large_posted, is_posted, whole_seconds
from txsentry.operators import feed as FD
from txsentry.operators.metrics import gap_days, is_dormant_gap, prior_inflow
from txsentry.operators.rules import login_set, transfer_set
from txsentry.operators.temporal import flag_after_triggers, previous_distinct_time
from txsentry.sources.schemas import LOGINS, MONEY_SUM, TRANSFER_FEED, TRANSFERS
from txsentry.sources.sinks import read_table, replace_table
from txsentry.streaming.common import latest_versions, read_stream, read_versions, rows_around, run_batches, write_version

ALERT_COLUMNS = ["transaction_id", "sender_account_id", "receiver_account_id", "transaction_time",
                 "pass_through", "post_login", "prior_inflow_30d"]
ALERT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()), T.StructField("sender_account_id", T.LongType()),
    T.StructField("receiver_account_id", T.LongType()), T.StructField("transaction_time", T.TimestampType()),
    T.StructField("pass_through", T.BooleanType()), T.StructField("post_login", T.BooleanType()),
    T.StructField("prior_inflow_30d", MONEY_SUM)])
# What the alerts need of posted transfers and of logins; the history keeps no more.
POSTED_SCHEMA = T.StructType([TRANSFERS[name] for name in (
    "id", "sender_account_id", "receiver_account_id", "amount", "status", "created_at")])
LOGIN_SCHEMA = T.StructType([LOGINS[name] for name in ("id", "account_id", "login_at")])


def _alerts_for(targets: DataFrame, tx_history: DataFrame, lg_history: DataFrame) -> DataFrame:
    """Alert rows for ``targets`` (large posted transfers ``id, sender, receiver, t``) from history."""
    inflows = transfer_set(tx_history, None, large=True, columns=("receiver_account_id", "t"), dedupe=False)
    logins = login_set(lg_history, None, dedupe=False)
    flags = flag_after_triggers(
        targets.select("id", F.col("sender_account_id").alias("account_id"), "t"),
        [("pass_through", inflows.select(F.col("receiver_account_id").alias("account_id"), "t"), PASS_THROUGH_GAP_S),
         ("post_login", logins.select("account_id", "t"), LOGIN_GAP_S)],
    )
    prior = prior_inflow(tx_history, targets, Period(None, None))
    return (targets.join(flags.select("id", "pass_through", "post_login"), "id", "left")
            .join(prior, "id", "left")
            .select(F.col("id").alias("transaction_id"), "sender_account_id", "receiver_account_id",
                    F.col("t").alias("transaction_time"),
                    F.coalesce("pass_through", F.lit(False)).alias("pass_through"),
                    F.coalesce("post_login", F.lit(False)).alias("post_login"),
                    F.coalesce("prior_inflow", F.lit(0).cast("decimal(25,2)")).alias("prior_inflow_30d")))


def streaming_transfer_alerts(spark: SparkSession, folder: str, out: str, transfers_glob: str | None = None,
                              logins_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Alert flags for every large posted transfer, kept exact as transfers and logins arrive."""
    tx = read_stream(spark, folder, "transfers", transfers_glob, files_per_batch)
    lg = read_stream(spark, folder, "logins", logins_glob, files_per_batch)
    both = tx.where(is_posted() & F.col("created_at").isNotNull()).select(F.lit("tx").alias("kind"), *POSTED_SCHEMA.names).unionByName(
        lg.where("login_at is not null").select(F.lit("lg").alias("kind"), *LOGIN_SCHEMA.names), allowMissingColumns=True)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.where("kind = 'tx'").select(*POSTED_SCHEMA.names), f"{out}/transfers", batch_id)
        write_version(batch.where("kind = 'lg'").select(*LOGIN_SCHEMA.names), f"{out}/logins", batch_id)
        txh = read_versions(spark, f"{out}/transfers", POSTED_SCHEMA)
        lgh = read_versions(spark, f"{out}/logins", LOGIN_SCHEMA)
        new_tx, new_lg = (df.where(F.col("batch") == batch_id) for df in (txh, lgh))
        targets = transfer_set(new_tx, None, large=True)
        if batch_id == 0:
            txh, lgh = new_tx, new_lg
        else:
            times = new_tx.select(F.col("created_at").alias("t")).unionByName(new_lg.select(F.col("login_at").alias("t")))
            # a restated alert lies up to 30 days after a new row, and what it counts up to 30 days before itself
            txh = rows_around(txh, times, "created_at", PRIOR_INFLOW_S)
            lgh = rows_around(lgh, times, "login_at", PRIOR_INFLOW_S + LOGIN_GAP_S)
            earlier = transfer_set(txh.where(F.col("batch") < batch_id), None, large=True)
            targets = targets.unionByName(_restated(earlier, new_tx, new_lg)).distinct()
            parties = targets.select(F.explode(F.array("sender_account_id", "receiver_account_id")).alias("account_id")).distinct()
            txh = txh.join(parties.withColumnRenamed("account_id", "receiver_account_id"), "receiver_account_id", "left_semi")
            lgh = lgh.join(parties, "account_id", "left_semi")
        write_version(_alerts_for(targets, txh, lgh), f"{out}/alerts", batch_id)

    run_batches(both, process, f"{out}/_checkpoint")
    return latest_versions(read_versions(spark, f"{out}/alerts", ALERT_SCHEMA), ["transaction_id"]).select(*ALERT_COLUMNS)


def _restated(large: DataFrame, new_tx: DataFrame, new_lg: DataFrame) -> DataFrame:
    """Those of the ``large`` transfers whose alert new rows can change."""
    ranges = _affected_ranges(new_tx, new_lg)
    within = (F.col("t") >= F.col("lo")) & (F.col("t") <= F.col("hi"))
    hits = [large.join(ranges.where(F.col("role") == role).withColumnRenamed("account_id", f"{role}_account_id"),
                       f"{role}_account_id").where(within).select(*large.columns) for role in ("sender", "receiver")]
    return hits[0].unionByName(hits[1])


def transfer_alerts(transfers: DataFrame, logins: DataFrame) -> DataFrame:
    """The same alert rows computed in one batch over whole tables."""
    return _alerts_for(transfer_set(transfers, None, large=True), transfers, logins)


def _affected_ranges(new_tx: DataFrame, new_lg: DataFrame) -> DataFrame:
    """Per account and role, the time span of large transfers whose alert new rows can change."""
    t = whole_seconds("created_at")
    large_in = new_tx.where(is_large_posted() & F.col("created_at").isNotNull()).select(
        F.lit("sender").alias("role"), F.col("receiver_account_id").alias("account_id"), t.alias("lo"),
        (t + F.expr(f"INTERVAL {PASS_THROUGH_GAP_S} SECONDS")).alias("hi"))
    logins = new_lg.where(F.col("login_at").isNotNull()).select(
        F.lit("sender").alias("role"), F.col("account_id"), whole_seconds("login_at").alias("lo"),
        (whole_seconds("login_at") + F.expr(f"INTERVAL {LOGIN_GAP_S} SECONDS")).alias("hi"))
    inflow = new_tx.where(is_posted() & F.col("created_at").isNotNull()).select(
        F.lit("receiver").alias("role"), F.col("receiver_account_id").alias("account_id"), t.alias("lo"),
        (t + F.expr(f"INTERVAL {PRIOR_INFLOW_S} SECONDS")).alias("hi"))
    return (large_in.unionByName(logins).unionByName(inflow)
            .groupBy("role", "account_id").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")))


DORMANCY_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()), T.StructField("receiver_account_id", T.LongType()),
    T.StructField("inflow_time", T.TimestampType()), T.StructField("previous_inflow_time", T.TimestampType()),
    T.StructField("gap_days", T.LongType()), T.StructField("is_alert", T.BooleanType())])
QUARANTINE_SCHEMA = T.StructType([T.StructField("feed_seq", T.LongType()), T.StructField("id", T.LongType()),
                                  T.StructField("reason", T.StringType())])


def streaming_dormancy_alerts(spark: SparkSession, folder: str, out: str, transfers_glob: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Posted inflows reaching a receiver after 31 days without inflow, exact under late rows."""
    tx = read_stream(spark, folder, "transfers", transfers_glob, files_per_batch)
    hist_schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("receiver_account_id", T.LongType()),
                                T.StructField("t", T.TimestampType())])

    def process(batch: DataFrame, batch_id: int) -> None:
        write_version(transfer_set(batch, None, posted=True, columns=tuple(hist_schema.names), dedupe=False),
                      f"{out}/inflows", batch_id)
        known = read_versions(spark, f"{out}/inflows", hist_schema)
        rows = new = known.where(F.col("batch") == batch_id).select(*hist_schema.names)
        if batch_id > 0:
            # A receiver's times from its first new one on can change. What lies before only
            # matters through the latest earlier time, which joins them as a row without an id.
            touched = new.groupBy("receiver_account_id").agg(F.min("t").alias("_from"))
            of_touched = known.join(touched, "receiver_account_id")
            rows = of_touched.where(F.col("t") >= F.col("_from")).select(*hist_schema.names).unionByName(
                of_touched.where(F.col("t") < F.col("_from")).groupBy("receiver_account_id").agg(F.max("t").alias("t")),
                allowMissingColumns=True)
        prev = previous_distinct_time(rows, "receiver_account_id").where("id is not null")
        versions = prev.select(
            F.col("id").alias("transaction_id"), "receiver_account_id", F.col("t").alias("inflow_time"),
            F.col("previous_t").alias("previous_inflow_time"), gap_days(F.col("t"), F.col("previous_t")).alias("gap_days"),
            is_dormant_gap(F.col("t"), F.col("previous_t")).alias("is_alert"))
        # the first batch has no earlier alerts that a row without one would have to withdraw
        write_version(versions if batch_id > 0 else versions.where("is_alert"), f"{out}/alerts", batch_id)

    run_batches(tx, process, f"{out}/_checkpoint")
    latest = latest_versions(read_versions(spark, f"{out}/alerts", DORMANCY_SCHEMA), ["transaction_id"])
    return latest.where("is_alert").select("transaction_id", "receiver_account_id", "inflow_time",
                                           "previous_inflow_time", "gap_days").distinct()


def streaming_feed_upsert(spark: SparkSession, folder: str, base: DataFrame, out: str, feed_glob: str | None = None,
                          files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply the feed to the transfers table as deliveries arrive; returns (merged table, quarantine).

    Each batch writes its quarantined records and its valid deliveries as a version. Once
    the available input is consumed, deliveries without an id are numbered in ``feed_seq``
    order, above every id stored or delivered so far, and the merged table is written.
    Ids given by earlier runs stay. One run over the whole feed equals the batch import.
    """
    feed = read_stream(spark, folder, "transfer_feed", feed_glob, files_per_batch)

    def process(batch: DataFrame, batch_id: int) -> None:
        deliveries = FD.distinct_deliveries(batch)
        write_version(FD.feed_quarantine(deliveries), f"{out}/quarantine", batch_id)
        write_version(FD.valid_deliveries(deliveries), f"{out}/valid", batch_id)
        write_version(deliveries.agg(F.max("id").alias("top")), f"{out}/top", batch_id)

    run_batches(feed, process, f"{out}/_checkpoint")
    valid_schema = FD.valid_deliveries(spark.createDataFrame([], TRANSFER_FEED)).schema
    valid = read_versions(spark, f"{out}/valid", valid_schema).drop("batch").dropDuplicates(["feed_seq"])
    tops = read_versions(spark, f"{out}/top", T.StructType([T.StructField("top", T.LongType())]))
    taken = base.select("id").unionByName(tops.select(F.col("top").alias("id")))
    ids = FD.kept_transfer_ids(valid, taken, f"{out}/new_ids")
    replace_table(FD.merge_deliveries(base, valid, ids), f"{out}/transfers")
    merged = read_table(spark, f"{out}/transfers", "transfers")
    quarantine = read_versions(spark, f"{out}/quarantine", QUARANTINE_SCHEMA) \
        .drop("batch").dropDuplicates(["feed_seq"])
    return merged, quarantine

