"""Positions, stream sources and table layouts on inputs of many partitions."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from txsentry import jobs as J
from txsentry.config import Period
from txsentry.operators.metrics import previous_inflow
from txsentry.operators.ordering import with_positions
from txsentry.operators.reports import recent_transactions
from txsentry.sources.schemas import SCHEMAS
from txsentry.sources.tables import load_tables, scan_table
from txsentry.streaming.common import read_stream, run_batches


def test_positions_are_complete_on_many_wide_rows(spark):
    rows = spark.range(300_000, numPartitions=9).select(
        F.xxhash64("id").alias("key"), F.repeat(F.col("id").cast("string"), 20).alias("wide"))
    numbered = with_positions(rows, [F.col("key").asc()])
    got = numbered.agg(F.count(F.lit(1)), F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(got) == (300_000, 300_000, 1, 300_000)
    later = numbered.select((F.col("position") + 1).alias("position"), F.col("key").alias("before"))
    assert numbered.join(later, "position").where("key <= before").count() == 0


def test_streams_read_tables_stored_as_directories(spark, sf0001, tmp_path):
    stored = scan_table(spark, sf0001, "transfers")
    stored.repartition(3).write.parquet(str(tmp_path / "in" / "transfers.parquet"))
    for name, folder in (("file", sf0001), ("directory", str(tmp_path / "in"))):
        out = str(tmp_path / name)
        run_batches(read_stream(spark, folder, "transfers"), lambda batch, _: batch.write.mode("append").parquet(out), f"{out}-checkpoint")
        assert spark.read.schema(SCHEMAS["transfers"]).parquet(out).count() == stored.count() > 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_stream(spark, str(tmp_path / "in"), "logins")


def test_previous_inflow_may_lie_on_the_first_day_before_the_period(spark):
    # made-up transfers for the test
    def inflow(i, *when):
        return {"id": i, "receiver_account_id": 1, "status": "POSTED", "created_at": datetime(*when, tzinfo=timezone.utc)}

    rows = [inflow(1, 2024, 1, 1, 8), inflow(2, 2024, 3, 1, 9), inflow(3, 2024, 3, 1, 12)]
    transfers = spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS["transfers"].fields) for r in rows], SCHEMAS["transfers"])
    found = previous_inflow(transfers, Period(datetime(2024, 3, 1, 10), datetime(2024, 3, 2, 10))).first()
    assert found.previous_inflow_time.hour == 9 and found.previous_inflow_time.month == 3


def test_listing_takes_and_ignores_thresholds(spark, sf0001):
    plain = J.list_large_transfers(spark, sf0001, time_range="1y").collect()
    assert plain and J.list_large_transfers(spark, sf0001, time_range="1y", min_a=9, min_b=9, max_c=0).collect() == plain


@pytest.mark.parametrize("known", [1, 50])
def test_newest_transfers_where_most_parties_are_unknown(spark, sf0001, known):
    """The newest rows don't hold enough transfers between known accounts, so all are searched."""
    t = load_tables(spark, sf0001)
    few = t.accounts.orderBy("id").limit(known)
    ids = {r.id for r in few.select("id").collect()}
    rows = {(r.created_at, r.id) for r in t.transfers.select("created_at", "id", "sender_account_id", "receiver_account_id").collect()
            if r.sender_account_id in ids and r.receiver_account_id in ids}
    epoch = datetime(1970, 1, 1)
    newest = sorted(rows, key=lambda r: (r[0] is None, -((r[0] or epoch) - epoch).total_seconds(), r[1]))[:5]
    got = recent_transactions(replace(t, accounts=few), limit=5).collect()
    assert [(r.created_at, r.id) for r in got] == newest
