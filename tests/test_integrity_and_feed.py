"""Planted violations, feed validation and the merge's laws."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal
from txsentry.operators.integrity import cascade_delete, closed_accounts, conform_table, constraint_violations
from txsentry.sources.schemas import ACCOUNTS, LOGINS, TRANSFER_FEED, TRANSFERS
from txsentry.sources.tables import Tables

UTC = timezone.utc


def _tables(spark):
    # Made-up accounts, logins and transfers with planted violations, for the test only.
    acc = spark.createDataFrame([
        (1, "Holder One", "personal", "1" * 21, None, None, "active"),   # phone too long
        (2, None, "business", None, None, None, "Closed "),              # name missing; closed
        (2, None, "business", None, None, None, "Closed "),              # the same id again
        (3, "Holder Three", None, None, None, None, "active"),
    ], ACCOUNTS)
    lg = spark.createDataFrame([
        (10, 1, datetime(2024, 5, 1, tzinfo=UTC), "1.2.3.4", None, "web", None),
        (11, 9, datetime(2024, 5, 1, tzinfo=UTC), None, None, "Web ", None),  # unknown account
        (12, 2, None, None, None, None, None),                                 # login time missing
    ], LOGINS)
    tx = spark.createDataFrame([
        (100, 1, 3, Decimal("10.00"), "transfer", "posted", datetime(2024, 5, 1, tzinfo=UTC), None, "r" * 101),
        (101, 2, 1, Decimal("20.00"), "transfer", "POSTED ", None, None, None),
        (102, 1, 8, Decimal("30.00"), "transfer", "posted", None, None, None),  # unknown receiver
    ], TRANSFERS)
    return Tables(accounts=acc, logins=lg, transfers=tx)


def test_planted_violations(spark):
    got = {tuple(r) for r in constraint_violations(_tables(spark)).collect()}
    assert got == {
        ("accounts", "too_long", 1), ("accounts", "null_required", 2), ("accounts", "duplicate_key", 2),
        ("logins", "orphan", 11), ("logins", "null_required", 12),
        ("transfers", "too_long", 100), ("transfers", "orphan", 102),
    }


def test_cascade_delete_of_closed(spark):
    t = _tables(spark)
    out = cascade_delete(t, closed_accounts(t.accounts))
    assert sorted(r.id for r in out.accounts.collect()) == [1, 3]
    assert sorted(r.id for r in out.logins.collect()) == [10, 11]
    assert sorted(r.id for r in out.transfers.collect()) == [100, 102]


def test_conform_keeps_explicit_nulls_and_fills_absent_columns(spark):
    t = _tables(spark)
    acc = conform_table(t.accounts.drop("status"), "accounts").collect()
    assert {r.status for r in acc} == {"active"}
    assert {r.account_type for r in acc} == {"personal", "business", None}
    tx = conform_table(t.transfers, "transfers").collect()
    assert {r.status for r in tx} == {"posted"}


def _feed(spark):
    # Made-up feed deliveries, some deliberately malformed, for the test only.
    t0 = datetime(2024, 6, 1, tzinfo=UTC)
    rows = [
        (1, 100, 1, 3, "10.00", "transfer", "reversed", "2024-05-01 00:00:00", None, None, t0),
        (1, 100, 1, 3, "10.00", "transfer", "reversed", "2024-05-01 00:00:00", None, None, t0),  # redelivered
        (2, None, 1, 3, " 1,000.00", "transfer", "posted", "2024-05-02 00:00:00", None, None, t0),
        (3, None, 1, None, "5.00", "transfer", "posted", "2024-05-02 00:00:00", None, None, t0),
        (4, None, 1, 3, "7.5", "transfer", "posted", "2024-02-30 10:00:00", None, None, t0),
        (5, None, 3, 1, "N/A", "transfer", "posted", None, None, None, t0),
        (6, None, 3, 1, " 42.1 ", "payment", "posted", "2024-05-03T10:00:00.123Z", None, None, t0),
        (7, None, 3, 1, "1e3", "payment", "posted", "2024-05-03 10:00:00", None, None, t0),
        (8, None, 1, 3, "99", "payment", "pending", "03/05/2024 10:00", None, None, t0),
        (9, 101, 2, 1, "20.00", "transfer", "failed", "2024-05-01 00:00:00", None, None, t0),
        (10, 101, 2, 1, "20.00", "transfer", "posted", "2024-05-01 00:00:00", None, None, t0),  # same time, later seq
        (11, None, 1, 3, "-3", "refund", "posted", "2024-05-04 00:00:00", None, None, t0),
    ]
    return spark.createDataFrame(rows, TRANSFER_FEED)


def test_feed_import_over_its_own_output_changes_nothing(spark, sf0001, tmp_path):
    from txsentry import jobs as J

    tables, out = tmp_path / "tables", str(tmp_path / "out")
    first = sorted(J.import_transfer_feed(spark, sf0001, out).collect(), key=lambda r: r.id)
    merged = spark.createDataFrame(first, spark.read.parquet(f"{out}/transfers").schema)
    merged.write.parquet(str(tables / "transfers.parquet"))
    spark.read.parquet(f"{sf0001}/transfer_feed.parquet").write.parquet(str(tables / "transfer_feed.parquet"))
    again = sorted(J.import_transfer_feed(spark, str(tables), out).collect(), key=lambda r: r.id)
    assert again == first
    assert spark.read.parquet(f"{out}/new_ids").count() > 0


def test_missing_ids_are_numbered_repeatably(spark):
    from txsentry.operators.integrity import number_missing_ids

    df = spark.createDataFrame([(5, "a"), (None, "b"), (None, "c"), (2, "d"), (None, "b")], "id BIGINT, v STRING")
    first = sorted(tuple(r) for r in number_missing_ids(df).collect())
    again = sorted(tuple(r) for r in number_missing_ids(df.repartition(3)).collect())
    assert first == again
    ids = [i for i, _ in first]
    assert len(set(ids)) == 5 and sorted(i for i, v in first if v in ("b", "c")) == [6, 7, 8]


def test_large_count_with_and_without_status(spark):
    from txsentry.operators.reports import system_stats

    t = _tables(spark)
    rows = spark.createDataFrame([
        (1, 1, 3, Decimal("60000.00"), "transfer", "failed", None, None, None),
        (2, 1, 3, Decimal("70000.00"), "transfer", "posted", None, None, None),
    ], TRANSFERS)
    t2 = Tables(accounts=t.accounts, logins=t.logins, transfers=rows)
    assert system_stats(t2).first().large_transactions == 1
    assert system_stats(t2, posted_only=False).first().large_transactions == 2
