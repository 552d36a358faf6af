"""Every state of a transfer and when it was known, so that past results can be reproduced.

A transfer's first state is its stored row, known from its arrival on; each valid feed record is
a further state, known from its delivery on. The intervals ``[valid_from, valid_to)`` of one
transfer follow each other without overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txsentry.functions.columns import whole_seconds
from txsentry.operators.feed import valid_deliveries

STATE_COLUMNS = ("sender_account_id", "receiver_account_id", "amount", "status", "created_at")


def delivered_states(feed: DataFrame) -> DataFrame:
    """The states that the feed brought, each valid until the next delivery for the same transfer.

    Of deliveries for one transfer at the same time only the last one counts. A record without
    an id is a transfer of its own.
    """
    valid = valid_deliveries(feed).select("id", "feed_seq", *STATE_COLUMNS, F.col("received_at").alias("valid_from"))
    named, new = valid.where("id is not null"), valid.where("id is null")
    rest = [c for c in valid.columns if c not in ("id", "valid_from")]
    last = named.groupBy("id", "valid_from").agg(F.max_by(F.struct(*rest), "feed_seq").alias("state")).select("id", "valid_from", "state.*")
    until = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return last.withColumn("valid_to", until).unionByName(new.withColumn("valid_to", F.lit(None).cast("timestamp")))


def transfer_history(transfers: DataFrame, arrivals: DataFrame, feed: DataFrame) -> DataFrame:
    """``transaction_id, feed_seq``, the state's values and ``valid_from, valid_to``.

    A null ``valid_from`` means known from the start, a null ``valid_to`` still valid. A stored row
    that arrived at or after the first delivery for its transfer was never valid and is left out.
    Only the few transfers that the feed names need more than a look at their first delivery, so
    the stored table is joined but not sorted.
    """
    later = delivered_states(feed)
    first = later.where("id is not null").groupBy("id").agg(F.min("valid_from").alias("valid_to"))
    arrived = arrivals.groupBy(F.col("transaction_id").alias("id")).agg(F.min("recorded_at").alias("valid_from"))
    stored = (transfers.select("id", *STATE_COLUMNS).distinct().join(arrived, "id", "left").join(first, "id", "left")
              .where("valid_from is null or valid_to is null or valid_from < valid_to")
              .withColumn("feed_seq", F.lit(None).cast("long")).withColumn("created_at", whole_seconds("created_at")))
    return stored.unionByName(later).select(
        F.col("id").alias("transaction_id"), "feed_seq", *STATE_COLUMNS, "valid_from", "valid_to")


def known_at(moment: Column, valid_from: str = "valid_from", valid_to: str = "valid_to") -> Column:
    """Whether a state was the known one at a moment."""
    return ((F.col(valid_from).isNull() | (F.col(valid_from) <= moment))
            & (F.col(valid_to).isNull() | (F.col(valid_to) > moment)))
