"""Joins of transfers to the account dimension and to the metric tables.

No broadcast hint is fixed: the account table can reach tens of millions of rows,
so the planner (with adaptive execution) chooses broadcast or sort-merge from the
sizes it sees, and splits a skewed receiver's partition when one account is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTY_FIELDS = [("name", "name"), ("phone", "phone"), ("email", "email"), ("type", "account_type")]


def _party(accounts: DataFrame, key: str, prefix: str, fields=PARTY_FIELDS) -> DataFrame:
    return accounts.select(
        F.col("id").alias(key),
        *[F.col(src).alias(f"{prefix}_{dst}") for dst, src in fields],
    )


def enrich_parties(df: DataFrame, accounts: DataFrame, how: str = "inner") -> DataFrame:
    """Attach sender (victim) and receiver (suspicious) name, phone, email and type.

    ``inner`` drops transfers with an unknown party; ``left`` keeps them with nulls.
    """
    return (
        df.join(_party(accounts, "sender_account_id", "victim"), "sender_account_id", how)
        .join(_party(accounts, "receiver_account_id", "suspicious"), "receiver_account_id", how)
    )


def enrich_party_names(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left-outer form with names only; transfers whose account is unknown are kept."""
    names = [("name", "name")]
    return (
        df.join(_party(accounts, "sender_account_id", "victim", names), "sender_account_id", "left")
        .join(_party(accounts, "receiver_account_id", "suspicious", names), "receiver_account_id", "left")
    )


def attach_sender_metrics(df: DataFrame, per_sender: DataFrame) -> DataFrame:
    """Join A and B on the sender; a sender without metrics gets zeros."""
    m = per_sender.select(F.col("account_id").alias("sender_account_id"), "metric_a", "metric_b")
    return (
        df.join(m, "sender_account_id", "left")
        .withColumn("metric_a", F.coalesce(F.col("metric_a"), F.lit(0).cast("long")))
        .withColumn("metric_b", F.coalesce(F.col("metric_b"), F.lit(0).cast("long")))
    )
