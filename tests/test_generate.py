"""Generated test tables: their invariants and repeatability."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from txsentry.sources.generate import generate_accounts, generate_logins, generate_transactions

AS_OF = datetime(2025, 1, 1)


def test_accounts(spark):
    rows = generate_accounts(spark, 12000).collect()
    assert [r.id for r in rows] == list(range(1, 12001))
    assert rows[0].name == "User_0001" and rows[9998].name == "User_9999" and rows[11999].name == "User_12000"


def test_logins_invariants_and_repeatable(spark):
    acc = generate_accounts(spark, 50)
    a = generate_logins(spark, acc, AS_OF, seed=3, n=5000)
    b = generate_logins(spark, acc.repartition(7), AS_OF, seed=3, n=5000).repartition(5)
    assert sorted(a.collect()) == sorted(b.collect())
    stats = a.agg(F.min("account_id"), F.max("account_id"), F.min("login_at"), F.max("login_at"),
                  F.max(F.second("login_at")), F.count_distinct("id")).first()
    assert stats[0] == 1 and stats[1] == 50
    assert stats[2] >= AS_OF - timedelta(minutes=44639) and stats[3] <= AS_OF
    assert stats[4] == 0 and stats[5] == 5000
    assert sorted(a.collect()) != sorted(generate_logins(spark, acc, AS_OF, seed=4, n=5000).collect())


def test_transactions_invariants(spark):
    acc = generate_accounts(spark, 2)
    tx = generate_transactions(spark, acc, AS_OF, seed=1, n=20000)
    assert tx.where(F.col("sender_account_id") == F.col("receiver_account_id")).count() == 0
    large = tx.where(F.col("amount") >= 50000)
    share = large.count() / 20000
    assert 0.08 < share < 0.12
    bounds = tx.agg(F.min("amount"), F.max("amount")).first()
    assert bounds[0] >= 100 and bounds[1] <= 200000
    assert large.agg(F.min("amount")).first()[0] >= 50000
    assert tx.where(F.col("amount") != F.round("amount")).count() == 0
    assert {r.status for r in tx.select("status").distinct().collect()} == {"posted"}
