"""How stored requests' screens change once late rows and corrections are known.

Each request is screened on two states of knowledge: the one at its own time and a later one.
Every state of a transfer carries the interval in which it was the known one, so both screens
come from the same joins:

* A trigger counts for a transfer while both are known. Triggers with the same such interval
  are merged into the latest one before they meet the requests.
* The inflow C is summed once, over the states known last. What a request didn't know yet, or
  knew otherwise, is added as a correction; only states that were late or replaced have any.

The states and the listed rows are read several times, so both are written once, as checkpoints.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsentry.config import LARGE_AMOUNT, LOGIN_GAP_S, PASS_THROUGH_GAP_S, SLICE_S
from txsentry.functions.columns import epoch_seconds, is_posted, ts_lit, whole_seconds
from txsentry.operators.temporal import interval_pairs
from txsentry.plans.batch import inflow_of_periods, request_parameters
from txsentry.plans.screens import risk_level
from txsentry.sources.schemas import MONEY_SUM

# Ends of an open interval of knowledge, in microseconds since 1970.
ALWAYS, STILL = -(1 << 62), 1 << 62
SIDES = ("then", "now")


def _known_states(history: DataFrame, as_of: datetime) -> DataFrame:
    """Posted states known by ``as_of``, each known from ``since`` until before ``until``."""
    return history.where(is_posted("status") & F.col("created_at").isNotNull()).where(
        F.col("valid_from").isNull() | (F.col("valid_from") <= ts_lit(as_of))).select(
        F.struct("transaction_id", "feed_seq").alias("state"), "sender_account_id", "receiver_account_id", "amount",
        F.col("created_at").alias("t"), F.coalesce(F.unix_micros("valid_from"), F.lit(ALWAYS)).alias("since"),
        F.when(F.col("valid_to") <= ts_lit(as_of), F.unix_micros("valid_to")).otherwise(F.lit(STILL)).alias("until"))


def _sides() -> list[Column]:
    """Whether a row is known at a request's own time, and whether it is known last."""
    return [((F.col("since") <= F.col("asked")) & (F.col("until") > F.col("asked"))).alias("then"),
            (F.col("until") == STILL).alias("now")]


def _evidence(large: DataFrame, triggers: DataFrame, gap_s: int, name: str) -> DataFrame:
    """Latest trigger of each large transfer per interval in which both were known."""
    before = triggers.select("account_id", F.col("t").alias("trigger_t"), F.col("since").alias("trigger_since"),
                             F.col("until").alias("trigger_until"), F.lit(0).alias("trigger_id")).distinct()
    targets = large.select(F.col("state").alias("target_id"), F.col("sender_account_id").alias("account_id"),
                           F.col("t").alias("target_t"), "since", "until")
    pairs = interval_pairs(before, targets, gap_s, keep=("trigger_since", "trigger_until", "since", "until"))
    both = pairs.select(F.col("target_id").alias("state"), F.col("account_id").alias("sender_account_id"), F.col("target_t").alias("t"),
                        "trigger_t", F.greatest("since", "trigger_since").alias("since"), F.least("until", "trigger_until").alias("until"))
    return (both.where("since < until").groupBy("state", "sender_account_id", "t", "since", "until")
            .agg(F.max("trigger_t").alias("trigger_t")).withColumn("metric", F.lit(name)))


def _corrections(states: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request and receiver, what the inflow known at the request's time had more than the one known last.

    A state counts for the requests made while it was yet unknown, or before it was replaced. These
    are found by the day of the request, so a state on time meets hardly any.
    """
    day = SLICE_S * 1_000_000
    made, last = F.unix_micros("t"), F.col("until") == STILL
    differs = states.select(
        "receiver_account_id", "t", F.when(last, -F.col("amount")).otherwise(F.col("amount")).alias("amount"),
        F.when(last, made).otherwise(F.greatest("since", made)).alias("low"), F.when(last, F.col("since")).otherwise(F.col("until")).alias("high"),
    ).where("low < high").withColumn("day", F.explode(F.sequence(F.floor(F.col("low") / day), F.floor((F.col("high") - 1) / day))))
    asked = requests.select("request_id", "asked", "w_start", "w_end", F.floor(F.col("asked") / day).alias("day"))
    return (differs.join(asked, "day").where("asked >= low and asked < high and t >= w_start and t < w_end")
            .groupBy("request_id", "receiver_account_id").agg(F.sum("amount").alias("correction")))


def screen_request_diff(accounts: DataFrame, logins: DataFrame, history: DataFrame, requests: DataFrame, as_of: datetime) -> DataFrame:
    """Transfers that a request's screen gains or loses between its own time and ``as_of``.

    ``history`` holds the states of all transfers (``transfer_history``). A login is known from the
    time its row was recorded, or always if that is missing; accounts are taken as stored. A
    transfer that both screens list gives no row, even if its values or grade changed.
    """
    asked = request_parameters(requests.where(F.col("requested_at") < ts_lit(as_of))).select(
        "request_id", F.unix_micros("requested_at").alias("asked"), "min_a", "min_b", "max_c", F.col("as_of").alias("w_end"),
        F.timestamp_seconds(epoch_seconds("as_of") - F.col("hours").cast("long") * 3600).alias("w_start"))
    days = F.sequence(F.floor(epoch_seconds("w_start") / SLICE_S), F.floor((epoch_seconds("w_end") - 1) / SLICE_S))
    asked_days = asked.withColumn("day", F.explode(days))

    def in_periods(rows: DataFrame) -> DataFrame:
        return (asked_days.join(rows.withColumn("day", F.floor(epoch_seconds("t") / SLICE_S)), "day")
                .where("t >= w_start and t < w_end").select("*", *_sides()).where("then or now"))

    states = _known_states(history, as_of).checkpoint()
    large = states.where(F.col("amount") >= F.lit(LARGE_AMOUNT))
    seen = logins.where(F.col("login_at").isNotNull() & (F.col("created_at").isNull() | (F.col("created_at") <= ts_lit(as_of)))).select(
        "account_id", whole_seconds("login_at").alias("t"), F.coalesce(F.unix_micros("created_at"), F.lit(ALWAYS)).alias("since"),
        F.lit(STILL).alias("until"))
    evidence = _evidence(large, large.withColumn("account_id", F.col("receiver_account_id")), PASS_THROUGH_GAP_S, "a").unionByName(
        _evidence(large, seen, LOGIN_GAP_S, "b"))
    names = [f"{metric}_{side}" for metric in "ab" for side in SIDES]
    hits = in_periods(evidence).where("trigger_t >= w_start").groupBy("request_id", "sender_account_id", "state").agg(
        *(F.max((F.col("metric") == n[0]) & F.col(n[2:])).alias(n) for n in names))
    senders = hits.groupBy("request_id", "sender_account_id").agg(*(F.count_if(n).alias(n) for n in names))

    known = accounts.select("id").distinct()
    listed = in_periods(large).join(senders, ["request_id", "sender_account_id"], "left").fillna(0, names)
    for side in SIDES:
        listed = listed.withColumn(side, F.col(side) & (F.col(f"a_{side}") >= F.col("min_a")) & (F.col(f"b_{side}") >= F.col("min_b")))
    listed = listed.where("then or now")
    for party in ("sender_account_id", "receiver_account_id"):
        listed = listed.join(known.select(F.col("id").alias(party)), party, "left_semi")
    listed = listed.checkpoint()

    inflow = inflow_of_periods(states.where(F.col("until") == STILL).select("receiver_account_id", "t", "amount"), listed, ["request_id"])
    listed = (listed.join(inflow, ["request_id", "receiver_account_id"], "left")
              .join(_corrections(states, asked), ["request_id", "receiver_account_id"], "left")
              .withColumn("c_now", F.coalesce("metric_c", F.lit(0).cast(MONEY_SUM)))
              .withColumn("c_then", F.col("c_now") + F.coalesce("correction", F.lit(0))))
    for side in SIDES:
        listed = listed.withColumn(side, F.col(side) & (F.col(f"c_{side}") <= F.col("max_c")))
    level = {side: risk_level(F.col(f"a_{side}"), F.col(f"b_{side}"), F.col(f"c_{side}") == 0) for side in SIDES}
    row = F.struct(F.col("t").alias("transaction_time"), "amount", F.when(F.col("then"), level["then"]).otherwise(level["now"]).alias("risk_level"))
    # An id's states are one transfer; a delivery without id is a transfer of its own.
    unnamed = F.when(F.col("state.transaction_id").isNull(), F.col("state.feed_seq"))
    found = listed.where("then or now").groupBy("request_id", F.col("state.transaction_id").alias("transaction_id"), unnamed.alias("feed_seq")).agg(
        F.max("then").alias("then"), F.max("now").alias("now"), F.max(row).alias("row"))
    return found.where("then != now").select(
        "request_id", "transaction_id", "feed_seq", F.when(F.col("now"), "gained").otherwise("lost").alias("change"), "row.*")
