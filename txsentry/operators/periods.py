"""Transfer views of a period: listings, legs, staging sets and the evidence pairs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txsentry.config import LARGE_AMOUNT, LOGIN_GAP_S, PASS_THROUGH_GAP_S, Period
from txsentry.functions.columns import is_large_posted
from txsentry.operators.rules import in_period, login_set, transfer_set
from txsentry.operators.temporal import interval_pairs


def period_transfers(transfers: DataFrame, period: Period) -> DataFrame:
    """Every transfer of the period, any size or status, once per id, values as stored."""
    return in_period(transfers, "created_at", period).distinct()


def large_posted_transfers(transfers: DataFrame, threshold=LARGE_AMOUNT) -> DataFrame:
    """Every large posted transfer of all time (null times included), once per id."""
    return transfers.where(is_large_posted("amount", "status", threshold)).distinct()


def transfer_legs(transfers: DataFrame, period: Period) -> DataFrame:
    """Each large transfer of the period as its receiver's inbound leg and its sender's outbound leg."""
    large = transfer_set(transfers, period, large=True)

    def leg(acct: str, name: str):
        return F.struct(
            F.col("id").alias("transaction_id"), F.col(acct).alias("account_id"), F.lit(name).alias("leg"),
            F.col("t").alias("event_time"), F.col("amount").alias("amount"),
        )

    return large.select(F.inline(F.array(leg("receiver_account_id", "in"), leg("sender_account_id", "out"))))


def stage_large(transfers: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Working set of the large posted transfers of the last ``days`` days; no row cap."""
    period = Period(as_of - timedelta(days=days), as_of)
    return transfer_set(transfers, period, large=True, extra=("description",)).select(
        "id", "sender_account_id", "receiver_account_id", "amount", F.col("t").alias("created_at"), "description"
    )


def pass_through_pairs(large: DataFrame, gap_s: int = PASS_THROUGH_GAP_S) -> DataFrame:
    """Every (large inflow, large outflow) of one account with the outflow 0..gap s later.

    ``large``: ``id, sender_account_id, receiver_account_id, t``. The two legs may be the
    same transfer (a self-transfer).
    """
    inbound = large.select(F.col("id").alias("trigger_id"), F.col("receiver_account_id").alias("account_id"),
                           F.col("t").alias("trigger_t"))
    outbound = large.select(F.col("id").alias("target_id"), F.col("sender_account_id").alias("account_id"),
                            F.col("t").alias("target_t"))
    return interval_pairs(inbound, outbound, gap_s).select(
        F.col("trigger_id").alias("inbound_id"), F.col("target_id").alias("outbound_id"), "account_id",
        F.col("trigger_t").alias("inbound_time"), F.col("target_t").alias("outbound_time"), "gap_seconds",
    )


def post_login_pairs(large: DataFrame, logins: DataFrame, gap_s: int = LOGIN_GAP_S) -> DataFrame:
    """Every (login, large transfer by the same account 0..gap s after it)."""
    trig = logins.select(F.col("id").alias("trigger_id"), "account_id", F.col("t").alias("trigger_t"))
    targ = large.select(F.col("id").alias("target_id"), F.col("sender_account_id").alias("account_id"),
                        F.col("t").alias("target_t"))
    return interval_pairs(trig, targ, gap_s).select(
        F.col("trigger_id").alias("login_id"), F.col("target_id").alias("transaction_id"), "account_id",
        F.col("trigger_t").alias("login_at"), F.col("target_t").alias("transfer_time"), "gap_seconds",
    )


def period_pass_through_pairs(transfers: DataFrame, period: Period | None) -> DataFrame:
    return pass_through_pairs(transfer_set(transfers, period, large=True))


def period_post_login_pairs(transfers: DataFrame, logins: DataFrame, period: Period | None) -> DataFrame:
    return post_login_pairs(transfer_set(transfers, period, large=True), login_set(logins, period))
