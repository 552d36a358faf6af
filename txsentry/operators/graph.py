"""Money-flow graph: quick forwards of large transfers, chains, rings and traces.

A forward of large posted transfer x is another large posted transfer y sent by x's
receiver 0..120 s after x. Forwards are found with the bucketed interval join, so
the work follows the pairs that exist, not (inflows x outflows) per account.

Iterative jobs (chain depth, rings, traces) update only what changed in the last
round and cut the lineage each round with a reliable checkpoint in the cluster's
checkpoint folder, so a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txsentry.config import PASS_THROUGH_GAP_S, Period
from txsentry.operators.rules import transfer_set
from txsentry.operators.temporal import interval_pairs

# Upper bound on rounds of the iterative jobs; reaching it means the data hold a cycle
# of equal-time forwards, for which "longest chain" is not defined by rounds alone.
MAX_ROUNDS = 10_000


def large_with_time(transfers: DataFrame, period: Period | None = None) -> DataFrame:
    """Large posted transfers with a time, once per id."""
    return transfer_set(transfers, period, large=True)


def forwards(large: DataFrame, gap_s: int = PASS_THROUGH_GAP_S) -> DataFrame:
    """Forward pairs ``x_id -> y_id`` with both transfers' parties and times.

    The parties ride along through the bucketed interval join, so no second join with
    the transfers is needed. ``x_receiver`` and ``y_sender`` are the same account.
    """
    x = large.select(F.col("id").alias("trigger_id"), F.col("receiver_account_id").alias("account_id"),
                     F.col("t").alias("trigger_t"), F.col("sender_account_id").alias("x_sender"))
    y = large.select(F.col("id").alias("target_id"), F.col("sender_account_id").alias("account_id"),
                     F.col("t").alias("target_t"), F.col("receiver_account_id").alias("y_receiver"))
    pairs = interval_pairs(x, y, gap_s, keep=("x_sender", "y_receiver")).where(F.col("trigger_id") != F.col("target_id"))
    return pairs.select(
        F.col("target_id").alias("y_id"), F.col("trigger_id").alias("x_id"), "x_sender",
        F.col("account_id").alias("x_receiver"), F.col("trigger_t").alias("x_t"),
        F.col("account_id").alias("y_sender"), "y_receiver", F.col("target_t").alias("y_t"))


def two_hop_chains(large_in_period: DataFrame) -> DataFrame:
    """Triples t1 -> t2 -> t3 of distinct transfers, each a forward of the one before."""
    f = forwards(large_in_period)
    f1 = f.select(F.col("x_id").alias("first_id"), F.col("y_id").alias("second_id"),
                  F.col("x_sender").alias("victim_account_id"), F.col("y_sender").alias("mule1_account_id"),
                  F.col("x_t").alias("_t1"))
    f2 = f.select(F.col("x_id").alias("second_id"), F.col("y_id").alias("third_id"),
                  F.col("y_sender").alias("mule2_account_id"), F.col("y_receiver").alias("beneficiary_account_id"),
                  F.col("y_t").alias("_t3"))
    return (
        f1.join(f2, "second_id").where(F.col("first_id") != F.col("third_id"))
        .select("first_id", "second_id", "third_id", "victim_account_id", "mule1_account_id", "mule2_account_id",
                "beneficiary_account_id",
                (F.unix_seconds("_t3") - F.unix_seconds("_t1")).cast("long").alias("total_seconds"))
    )


def forwarding_chain_depth(large: DataFrame) -> DataFrame:
    """Per large transfer, the number of transfers in the longest forward chain it starts.

    ``depth(x) = 1 + max(depth(y))`` over forwards y of x. Depths only grow, so each
    round pushes the depths that changed to the transfers they forward, until no
    depth changes. Transfers without a forward, nearly all of them, have depth 1 and
    stay out of the rounds.
    """
    edges = forwards(large).select("x_id", "y_id").checkpoint()
    depth = edges.select(F.col("x_id").alias("id"), F.lit(2).alias("depth")).distinct().checkpoint()
    changed = depth
    for _ in range(MAX_ROUNDS):
        cand = (edges.join(changed.select(F.col("id").alias("y_id"), "depth"), "y_id")
                .groupBy(F.col("x_id").alias("id")).agg((F.max("depth") + 1).alias("cand")))
        joined = depth.join(cand, "id", "left")
        grew = F.col("cand").isNotNull() & (F.col("cand") > F.col("depth"))
        new_depth = joined.select("id", F.when(grew, F.col("cand")).otherwise(F.col("depth")).alias("depth"),
                                  grew.alias("_grew")).checkpoint()
        changed = new_depth.where("_grew").select("id", "depth")
        depth = new_depth.select("id", "depth")
        if changed.isEmpty():
            return (large.select("id").join(depth, "id", "left")
                    .select(F.col("id").alias("transaction_id"), F.coalesce("depth", F.lit(1)).cast("int").alias("depth")))
    raise RuntimeError("forward chains did not settle: the forwards contain a cycle of equal-time transfers")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of an undirected graph with the smallest vertex id of its component.

    ``edges``: ``src, dst``. Each round rewires the edges in two steps until only stars
    around the smallest ids remain: first every edge's lower end is replaced by that
    end's own smallest neighbour (halving paths), then all lower neighbours of a vertex
    are hung on the smallest of them. The number of rounds grows with the logarithm of
    the longest path, not with its length, and the edges never outgrow the input.
    """
    links = _downward(edges.select("src", "dst")).checkpoint()
    seen = _signature(links)
    while True:
        nearest = links.groupBy("hi").agg(F.min("lo").alias("least"))
        jumped = (links.join(nearest.select(F.col("hi").alias("lo"), "least"), "lo", "left")
                  .select("hi", F.coalesce("least", "lo").alias("lo")).distinct())
        nearest = jumped.groupBy("hi").agg(F.min("lo").alias("least"))
        hung = (jumped.join(nearest, "hi").where(F.col("lo") != F.col("least"))
                .select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
        links = hung.unionByName(nearest.select("hi", F.col("least").alias("lo"))).distinct().checkpoint()
        now = _signature(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("lo").alias("v")).unionByName(
        edges.where(F.col("src") == F.col("dst")).select(F.col("src").alias("v"))).distinct()
    members = links.select(F.col("hi").alias("v"), F.col("lo").alias("label"))
    lone = roots.join(members.select("v"), "v", "left_anti").select("v", F.col("v").alias("label"))
    return members.unionByName(lone)


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from its higher vertex ``hi`` to its lower one ``lo``."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct())


def _signature(links: DataFrame) -> tuple:
    """Count and order-free hash of a set of edges: equal when a round changed nothing."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def fraud_rings(large: DataFrame) -> DataFrame:
    """Accounts linked by quick pass-through of large money, grouped into rings."""
    f = forwards(large)
    edges = (f.select(F.col("x_sender").alias("src"), F.col("x_receiver").alias("dst"))
             .unionByName(f.select(F.col("y_sender").alias("src"), F.col("y_receiver").alias("dst"))))
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("ring_size"))
    member = labels.select(F.col("v").alias("x_sender"), F.col("label"))
    tx = (f.join(member, "x_sender")
          .select("label", F.explode(F.array("x_id", "y_id")).alias("tid"))
          .groupBy("label").agg(F.count_distinct("tid").cast("long").alias("ring_transfers")))
    return (labels.join(sizes, "label").join(tx, "label")
            .select(F.col("v").alias("account_id"), F.col("label").alias("ring_id"), "ring_size", "ring_transfers"))


def confirmed_fraud_origins(disputes: DataFrame, large: DataFrame) -> DataFrame:
    """Large posted transfers with a dispute confirmed as fraud, as ``origin_id``."""
    confirmed = disputes.where(F.col("is_fraud") == F.lit(True)).select(F.col("transaction_id").alias("id")).distinct()
    return large.join(confirmed, "id", "left_semi").select(F.col("id").alias("origin_id"))


def fund_trace(large: DataFrame, origins: DataFrame) -> DataFrame:
    """Breadth-first trace along forwards from each origin transfer.

    ``origins``: ``origin_id`` (large posted transfers). Returns ``origin_id,
    transaction_id, hop, account_id`` with the smallest hop at which each transfer is
    reached and its receiver.
    """
    edges = forwards(large).select("x_id", "y_id").checkpoint()
    start = origins.select("origin_id", F.col("origin_id").alias("tid"), F.lit(0).alias("hop")).distinct()
    visited = start.checkpoint()
    frontier = visited
    hop = 0
    while True:  # each round reaches new transfers or is the last
        hop += 1
        step = (frontier.join(edges, frontier["tid"] == edges["x_id"])
                .select("origin_id", F.col("y_id").alias("tid")).distinct()
                .join(visited.select("origin_id", "tid"), ["origin_id", "tid"], "left_anti")
                .withColumn("hop", F.lit(hop))).checkpoint()
        if step.isEmpty():
            break
        visited = visited.unionByName(step).checkpoint()
        frontier = step
    receivers = large.select(F.col("id").alias("tid"), F.col("receiver_account_id").alias("account_id"))
    return visited.join(receivers, "tid").select(
        "origin_id", F.col("tid").alias("transaction_id"), F.col("hop").cast("int").alias("hop"), "account_id")


def mule_accounts(large: DataFrame, min_forwarded: int = 2) -> DataFrame:
    """Accounts that pass large inflows on: the receiver-side view of pass-through.

    Per account: its large inflows, how many of them it passed on with a large outflow
    of its own 0..120 s later (a forward, so not the same transfer), their share, the
    amount received and the distinct amount sent on. Accounts with at least
    ``min_forwarded`` forwarded inflows, most forwarded first.
    """
    f = forwards(large)
    got = large.groupBy(F.col("receiver_account_id").alias("account_id")).agg(
        F.count(F.lit(1)).cast("long").alias("large_inflows"),
        F.sum("amount").cast("decimal(25,2)").alias("inflow_amount"))
    fwd_in = f.select(F.col("x_receiver").alias("account_id"), "x_id").distinct() \
        .groupBy("account_id").agg(F.count(F.lit(1)).cast("long").alias("forwarded_inflows"))
    amounts = large.select(F.col("id").alias("y_id"), "amount")
    onward = f.select(F.col("y_sender").alias("account_id"), "y_id").distinct().join(amounts, "y_id") \
        .groupBy("account_id").agg(F.sum("amount").cast("decimal(25,2)").alias("onward_amount"))
    out = got.join(fwd_in, "account_id").join(onward, "account_id", "left")
    return (out.where(F.col("forwarded_inflows") >= min_forwarded)
            .select("account_id", "large_inflows", "forwarded_inflows",
                    (F.col("forwarded_inflows") / F.col("large_inflows")).alias("forwarded_share"),
                    "inflow_amount", F.coalesce("onward_amount", F.lit(0).cast("decimal(25,2)")).alias("onward_amount"))
            .orderBy(F.col("forwarded_inflows").desc(), F.col("account_id").asc()))
