"""Analyses over a year of screened transfers: trends, top receivers, label agreement,
threshold evaluation and review samples.

All of them read the prior-inflow screen with every filter off (min_a = min_b = 0, no
C ceiling), so each large posted transfer of the year appears once with its grade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txsentry.config import RANGE_HOURS, ScreenParams
from txsentry.plans.screens import screen_prior_inflow
from txsentry.sources.schemas import MONEY_SUM
from txsentry.sources.tables import Tables

RISK_LEVELS = ["HIGH", "MEDIUM", "LOW"]


def year_screen(tables: Tables, p: ScreenParams = ScreenParams()) -> DataFrame:
    """Every large posted transfer of the year before ``as_of``, graded, no filter."""
    return screen_prior_inflow(tables, p.with_(hours=RANGE_HOURS["1y"], min_a=0, min_b=0, max_c=None))


def daily_risk_counts(screen: DataFrame) -> DataFrame:
    """Rows and amount per (UTC day, risk level)."""
    return screen.groupBy(F.to_date("transaction_time").alias("day"), "risk_level").agg(
        F.count(F.lit(1)).cast("long").alias("transfers"), F.sum("amount").cast(MONEY_SUM).alias("amount"))


def top_suspicious_receivers(screen: DataFrame, k: int = 100) -> DataFrame:
    """Receivers with the most HIGH or MEDIUM transfers; ties by amount, then id."""
    flagged = screen.where(F.col("risk_level").isin("HIGH", "MEDIUM"))
    per = flagged.groupBy("suspicious_account_id").agg(
        F.count(F.lit(1)).cast("long").alias("flagged_transfers"),
        F.sum("amount").cast(MONEY_SUM).alias("flagged_amount"),
        F.count(F.when(F.col("risk_level") == "HIGH", 1)).cast("long").alias("high_transfers"),
    )
    order = [F.col("flagged_transfers").desc(), F.col("flagged_amount").desc(), F.col("suspicious_account_id").asc()]
    top = per.orderBy(*order).limit(k)
    # At most k rows remain, so a single ordered window is bounded.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "suspicious_account_id", "flagged_transfers", "flagged_amount", "high_transfers")


def transfer_labels(disputes: DataFrame) -> DataFrame:
    """Per disputed transfer: true if any dispute is confirmed fraud, false if all settled ones
    are rejected, absent when only open disputes exist."""
    settled = disputes.where(F.col("is_fraud").isNotNull())
    return settled.groupBy("transaction_id").agg(F.max(F.col("is_fraud").cast("int")).cast("boolean").alias("label"))


def _labelled(screen: DataFrame, disputes: DataFrame) -> DataFrame:
    return screen.join(transfer_labels(disputes), "transaction_id", "left")


def screen_hit_rate(screen: DataFrame, disputes: DataFrame) -> DataFrame:
    """Per risk level: screened, labelled and confirmed transfers and the precision."""
    rows = _labelled(screen, disputes).groupBy("risk_level").agg(
        F.count(F.lit(1)).cast("long").alias("screened"),
        F.count("label").cast("long").alias("labelled"),
        F.count(F.when(F.col("label"), 1)).cast("long").alias("confirmed"),
    )
    levels = screen.sparkSession.createDataFrame([(lvl,) for lvl in RISK_LEVELS], "risk_level STRING")
    out = levels.join(rows, "risk_level", "left").select(
        "risk_level",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("screened", "labelled", "confirmed")],
    )
    return out.withColumn("precision", F.when(F.col("labelled") > 0, F.col("confirmed") / F.col("labelled")))


def threshold_grid_evaluation(screen: DataFrame, disputes: DataFrame, top: int = 3) -> DataFrame:
    """Precision and recall of (A >= min_a, B >= min_b) for min_a, min_b in 0..top.

    Rows are first counted per (min(A, top), min(B, top)) cell, a table of at most
    (top+1)^2 rows; each cell then counts towards every grid point it admits
    (min_a <= its A, min_b <= its B), and the grid points sum their cells.
    """
    cells = _labelled(screen, disputes).groupBy(
        F.least(F.col("metric_a"), F.lit(top)).alias("ca"), F.least(F.col("metric_b"), F.lit(top)).alias("cb"),
    ).agg(
        F.count(F.lit(1)).alias("n"), F.count("label").alias("nl"), F.count(F.when(F.col("label"), 1)).alias("tp"),
    )
    spread = (cells.withColumn("min_a", F.explode(F.sequence(F.lit(0), F.col("ca").cast("int"))))
              .withColumn("min_b", F.explode(F.sequence(F.lit(0), F.col("cb").cast("int")))))
    spark = screen.sparkSession
    grid = spark.createDataFrame([(a, b, 0, 0, 0) for a in range(top + 1) for b in range(top + 1)],
                                 "min_a INT, min_b INT, n BIGINT, nl BIGINT, tp BIGINT")
    all_tp = F.max("true_positives").over(Window.partitionBy())  # thresholds of 0 admit every transfer
    agg = grid.unionByName(spread.select("min_a", "min_b", "n", "nl", "tp")).groupBy("min_a", "min_b").agg(
        F.sum("n").cast("long").alias("flagged"),
        F.sum("nl").cast("long").alias("labelled_flagged"),
        F.sum("tp").cast("long").alias("true_positives"),
    )
    return agg.select(
        "min_a", "min_b", "flagged", "labelled_flagged", "true_positives",
        F.when(F.col("labelled_flagged") > 0, F.col("true_positives") / F.col("labelled_flagged")).alias("precision"),
        F.when(F.coalesce(all_tp, F.lit(0)) > 0, F.col("true_positives") / all_tp).alias("recall"),
    )


def sample_for_review(screen: DataFrame, per_level: int = 100, seed: int = 7) -> DataFrame:
    """A uniform sample without replacement of ``per_level`` rows per risk level, repeatable.

    Each row's rank is a seeded hash of its id, which is independent of partitioning;
    the per-level limit is applied per partition before the shuffle (a window group
    limit), so only ``per_level`` rows per level and partition move.
    """
    key = F.xxhash64(F.col("transaction_id"), F.lit(seed))
    w = Window.partitionBy("risk_level").orderBy(key, F.col("transaction_id"))
    return screen.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= per_level).drop("_rn")
