"""Repeatable random test tables for the screening jobs.

Every drawn value is a seeded hash of the row id (``xxhash64``), so the same
parameters give the same rows however Spark splits the work, and rows are generated
in parallel from ``spark.range`` with no driver-side loop.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txsentry.functions.columns import ts_lit

# Share of generated transfers that are large, and the amount ranges (whole yuan).
LARGE_SHARE_PERCENT = 10
LARGE_AMOUNTS = (50000, 200000)
SMALL_AMOUNTS = (100, 49999)
# Logins and transfers are spread over the 30 days before ``as_of``: d in 0..30 days,
# h in 0..23 hours, m in 0..59 minutes back.
MAX_DAYS_BACK = 30


def _draw(seed: int, salt: int, n: int | Column) -> Column:
    """A uniform draw in 0..n-1 from the row id, the seed and a per-column salt."""
    modulus = n if isinstance(n, Column) else F.lit(n)
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(salt)), modulus.cast("long"))


def generate_accounts(spark: SparkSession, n: int = 1000) -> DataFrame:
    """Accounts 1..n named ``User_0001`` (ids above 9999 keep all their digits)."""
    return spark.range(1, n + 1).select(F.col("id"), F.format_string("User_%04d", F.col("id")).alias("name"))


def _time_back(as_of: datetime, seed: int, salt: int) -> Column:
    minutes = (_draw(seed, salt, MAX_DAYS_BACK + 1) * 1440 + _draw(seed, salt + 1, 24) * 60
               + _draw(seed, salt + 2, 60))
    return F.timestamp_seconds(F.unix_seconds(ts_lit(as_of)) - minutes * 60)


def generate_logins(spark: SparkSession, accounts: DataFrame, as_of: datetime, seed: int = 1,
                    n: int = 10000) -> DataFrame:
    """n logins: a uniform account of ``accounts`` (ids 1..N) and a whole-minute time in
    the 30 days, 23 hours and 59 minutes before ``as_of``."""
    count = accounts.agg(F.count(F.lit(1)).alias("_n")).scalar()
    rows = spark.range(1, n + 1).withColumn("_n", count)
    return rows.select(
        "id",
        (_draw(seed, 1, F.col("_n")) + 1).alias("account_id"),
        _time_back(as_of, seed, 10).alias("login_at"),
    )


def generate_transactions(spark: SparkSession, accounts: DataFrame, as_of: datetime, seed: int = 1,
                          n: int = 20000) -> DataFrame:
    """n posted transfers between two different uniform accounts; about 10% are large."""
    count = accounts.agg(F.count(F.lit(1)).alias("_n")).scalar()
    rows = spark.range(1, n + 1).withColumn("_n", count)
    sender = _draw(seed, 2, F.col("_n")) + 1
    offset = _draw(seed, 3, F.col("_n") - 1) + 1
    receiver = F.pmod(sender - 1 + offset, F.col("_n")) + 1
    large = _draw(seed, 4, 100) < LARGE_SHARE_PERCENT
    big = _draw(seed, 5, LARGE_AMOUNTS[1] - LARGE_AMOUNTS[0] + 1) + LARGE_AMOUNTS[0]
    small = _draw(seed, 6, SMALL_AMOUNTS[1] - SMALL_AMOUNTS[0] + 1) + SMALL_AMOUNTS[0]
    return rows.select(
        "id",
        sender.alias("sender_account_id"),
        receiver.alias("receiver_account_id"),
        F.when(large, big).otherwise(small).cast("decimal(15,2)").alias("amount"),
        _time_back(as_of, seed, 20).alias("created_at"),
        F.lit("posted").alias("status"),
    )
