"""The screening metrics.

* A (pass-through), per sender: its large transfers sent 0..120 s after it received
  a large transfer (a self-transfer matches itself);
* B (post-login), per sender: its large transfers sent 0..300 s after one of its logins;
* C (receiver history): the receiver's posted inflow in the period, a dormancy flag,
  or its posted inflow in the 30 days before each transfer.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txsentry.config import DORMANCY_GAP_S, LOGIN_GAP_S, PASS_THROUGH_GAP_S, PRIOR_INFLOW_S, Period
from txsentry.functions.columns import ts_lit
from txsentry.operators.rules import transfer_set
from txsentry.operators.temporal import flag_after_triggers, previous_distinct_time, sum_before
from txsentry.sources.schemas import MONEY_SUM


def transfer_flags(
    large: DataFrame,
    inflows: DataFrame | None,
    logins: DataFrame | None,
    pass_through_gap_s: int = PASS_THROUGH_GAP_S,
    login_gap_s: int = LOGIN_GAP_S,
) -> DataFrame:
    """Per large transfer: did its sender receive a large transfer, or log in, just before?

    ``large``: the transfers to flag (``id, sender_account_id, t``); ``inflows``: the large
    transfers whose receipt counts as a trigger (``receiver_account_id, t``); ``logins``:
    ``account_id, t``. Returns ``id, account_id, t, pass_through, post_login``.
    """
    targets = large.select("id", F.col("sender_account_id").alias("account_id"), "t")
    triggers = []
    if inflows is not None:
        triggers.append(("pass_through", inflows.select(F.col("receiver_account_id").alias("account_id"), "t"),
                         pass_through_gap_s))
    if logins is not None:
        triggers.append(("post_login", logins.select("account_id", "t"), login_gap_s))
    flags = flag_after_triggers(targets, triggers)
    for name in ("pass_through", "post_login"):
        if name not in flags.columns:
            flags = flags.withColumn(name, F.lit(False))
    return flags


def sender_metrics(flags: DataFrame) -> DataFrame:
    """``account_id, metric_a, metric_b`` for every sender with a flagged transfer."""
    return (
        flags.groupBy("account_id")
        .agg(
            F.count(F.when(F.col("pass_through"), 1)).cast("long").alias("metric_a"),
            F.count(F.when(F.col("post_login"), 1)).cast("long").alias("metric_b"),
        )
        .where((F.col("metric_a") > 0) | (F.col("metric_b") > 0))
    )


def receiver_inflow(posted: DataFrame) -> DataFrame:
    """Metric C per receiver: sum and count of its posted inflows (any size)."""
    return posted.groupBy("receiver_account_id").agg(
        F.sum("amount").cast(MONEY_SUM).alias("inflow"),
        F.count("id").cast("long").alias("transfers"),
    )


def inflow_previous_times(transfers: DataFrame, end=None) -> DataFrame:
    """Every posted inflow (any size, repeats kept) before ``end`` with the receiver's
    latest strictly earlier inflow time: ``id, receiver_account_id, t, previous_t``."""
    inflows = transfer_set(transfers, Period(None, end), posted=True, dedupe=False,
                           columns=("id", "receiver_account_id", "t"))
    return previous_distinct_time(inflows, "receiver_account_id")


def previous_inflow(transfers: DataFrame, period: Period) -> DataFrame:
    """Per receiver with a posted inflow in the period: its latest inflow time there and
    the latest one strictly before that over all history (null if none).

    Only aggregates, no sort of the history: per (receiver, day) maxima over all history
    (map-side pre-aggregated, one row per active day); for each active receiver the
    largest of those on days before its latest inflow's day, and the latest earlier time
    on that same day, which may lie before the period.
    """

    def day(c):
        return F.floor(F.unix_seconds(c) / F.lit(86400)).cast("long")

    history = transfer_set(transfers, Period(None, period.end), posted=True, dedupe=False,
                           columns=("receiver_account_id", "t"))
    in_period = history.where(F.col("t") >= ts_lit(period.start))
    latest = in_period.groupBy("receiver_account_id").agg(F.max("t").alias("latest_inflow_time")) \
        .withColumn("_lday", day(F.col("latest_inflow_time")))
    day_max = history.groupBy("receiver_account_id", day(F.col("t")).alias("_day")).agg(F.max("t").alias("_dmax"))
    earlier_days = (day_max.join(latest, "receiver_account_id").where(F.col("_day") < F.col("_lday"))
                    .groupBy("receiver_account_id").agg(F.max("_dmax").alias("_p1")))
    midnight = period.start.replace(hour=0, minute=0, second=0, microsecond=0)
    same_day = (history.where(F.col("t") >= ts_lit(midnight)).withColumn("_day", day(F.col("t"))).join(latest, "receiver_account_id")
                .where((F.col("_day") == F.col("_lday")) & (F.col("t") < F.col("latest_inflow_time")))
                .groupBy("receiver_account_id").agg(F.max("t").alias("_p2")))
    return (latest.join(earlier_days, "receiver_account_id", "left").join(same_day, "receiver_account_id", "left")
            .select("receiver_account_id", "latest_inflow_time",
                    F.greatest("_p1", "_p2").alias("previous_inflow_time")))


def gap_days(later, earlier):
    return F.floor((F.unix_seconds(later) - F.unix_seconds(earlier)) / F.lit(86400)).cast("long")


def is_dormant_gap(later, earlier, gap_s: int = DORMANCY_GAP_S):
    return earlier.isNotNull() & ((F.unix_seconds(later) - F.unix_seconds(earlier)) >= gap_s)


def dormant_receivers(transfers: DataFrame, period: Period) -> DataFrame:
    prev = previous_inflow(transfers, period)
    return (
        prev.where(is_dormant_gap(F.col("latest_inflow_time"), F.col("previous_inflow_time")))
        .withColumn("gap_days", gap_days(F.col("latest_inflow_time"), F.col("previous_inflow_time")))
    )


def dormancy_flag(transfers: DataFrame, period: Period) -> DataFrame:
    """``receiver_account_id, metric_c`` (INT 1) for receivers reactivated in the period."""
    return dormant_receivers(transfers, period).select(
        "receiver_account_id", F.lit(1).cast("int").alias("metric_c")
    )


def dormant_reactivations(transfers: DataFrame) -> DataFrame:
    """Every posted inflow that reached its receiver at least 31 days after its previous one."""
    prev = inflow_previous_times(transfers)
    return (
        prev.where(is_dormant_gap(F.col("t"), F.col("previous_t")))
        .dropDuplicates(["id"])
        .select(
            F.col("id").alias("transaction_id"), "receiver_account_id",
            F.col("t").alias("inflow_time"), F.col("previous_t").alias("previous_inflow_time"),
            gap_days(F.col("t"), F.col("previous_t")).alias("gap_days"),
        )
    )


def prior_inflow(transfers: DataFrame, large: DataFrame, period: Period,
                 lookback_s: int = PRIOR_INFLOW_S) -> DataFrame:
    """Per listed transfer, the receiver's posted inflow in ``[t - lookback, t)``.

    ``large``: ``id, receiver_account_id, t``. Returns ``id, prior_inflow``. Inflows
    are read from ``period.start - lookback`` on, which is all the rule can reach.
    """
    start = None if period.start is None else period.start - timedelta(seconds=lookback_s)
    contributions = transfer_set(transfers, Period(start, period.end), posted=True,
                                 columns=("id", "receiver_account_id", "t", "amount"))
    probes = large.select("id", "receiver_account_id", "t", F.explode(F.array(F.lit(0), F.lit(1))).alias("side")).select(
        F.struct("id", "side").alias("probe_id"), "receiver_account_id",
        F.when(F.col("side") == 1, F.col("t")).otherwise(F.col("t") - F.expr(f"INTERVAL {lookback_s} SECONDS")).alias("t"))
    totals = sum_before(contributions, probes, "receiver_account_id")
    signed = F.when(F.col("probe_id.side") == 1, F.col("total")).otherwise(-F.col("total"))
    return totals.groupBy(F.col("probe_id.id").alias("id")).agg(F.sum(signed).cast(MONEY_SUM).alias("prior_inflow"))
