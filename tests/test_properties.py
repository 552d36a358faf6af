"""Laws the screens obey, independent of any one answer."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from txsentry import jobs as J
from txsentry.config import ScreenParams
from txsentry.operators import metrics as M
from txsentry.operators.periods import period_pass_through_pairs
from txsentry.operators.rules import transfer_set
from txsentry.plans import screens as S
from txsentry.sources.tables import Tables, load_tables

AS_OF = datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001)


def _ids(df, col="transaction_id"):
    return {r[col] for r in df.select(col).collect()}


def test_as_of_window_equals_pair_join(tables):
    """Metric A from the one-pass as-of window equals distinct outflows of the explicit pairs."""
    period = ScreenParams().period
    large = transfer_set(tables.transfers, period, large=True)
    flags = M.sender_metrics(M.transfer_flags(large, large, None)).where("metric_a > 0")
    pairs = period_pass_through_pairs(tables.transfers, period)
    from_pairs = pairs.groupBy("account_id").agg(F.count_distinct("outbound_id").alias("metric_a"))
    assert sorted(flags.select("account_id", "metric_a").collect()) == sorted(from_pairs.collect())


@pytest.mark.parametrize("screen", [S.screen_windowed, S.screen_prior_inflow, S.screen_dormant])
def test_tighter_thresholds_never_add_rows(tables, screen):
    loose = _ids(screen(tables, ScreenParams(min_a=0, min_b=0, max_c=999999999)))
    tight = _ids(screen(tables, ScreenParams(min_a=1, min_b=1, max_c=999999999)))
    tighter = _ids(screen(tables, ScreenParams(min_a=1, min_b=1, max_c=0)))
    assert tighter <= tight <= loose


def test_pages_concatenate_to_listing(tables):
    full = [r.transaction_id for r in S.page_large_transfers(tables, AS_OF, 720, 0, 100000).collect()]
    pages, offset = [], 0
    while True:
        page = [r.transaction_id for r in S.page_large_transfers(tables, AS_OF, 720, offset, 40).collect()]
        if not page:
            break
        pages += page
        offset += 40
    assert pages == full and len(set(full)) == len(full)


def test_merged_pages_equal_listing(tables):
    merged = [r.transaction_id for r in S.merge_result_pages(tables, AS_OF, 720, size=30).collect()]
    full = [r.transaction_id for r in S.page_large_transfers(tables, AS_OF, 720, 0, 100000).collect()]
    assert merged == full


def test_repartitioning_changes_nothing(spark, tables):
    p = ScreenParams(min_a=0, min_b=0, max_c=None)
    base = S.screen_prior_inflow(tables, p).collect()
    shuffled = Tables(
        accounts=tables.accounts.repartition(3), logins=tables.logins.repartition(7),
        transfers=tables.transfers.repartition(11, "receiver_account_id"),
    )
    assert S.screen_prior_inflow(shuffled, p).collect() == base


def test_daily_slices_do_not_change_metrics(tables):
    """The (account, day) slicing is exact: hour-wide slices give the same flags."""
    from txsentry.operators.temporal import flag_after_triggers

    period = ScreenParams().period
    large = transfer_set(tables.transfers, period, large=True)
    targets = large.select("id", F.col("sender_account_id").alias("account_id"), "t")
    trig = [("pass_through", large.select(F.col("receiver_account_id").alias("account_id"), "t"), 120)]
    day = flag_after_triggers(targets, trig).collect()
    hour = flag_after_triggers(targets, trig, slice_s=3600).collect()
    assert sorted(day) == sorted(hour)


def test_requests_equal_individual_screens(spark, sf001, tables):
    """The many-requests plan equals the canonical screen run request by request."""
    from txsentry.plans.batch import request_parameters, screen_many
    from txsentry.sources.tables import scan_table

    req = request_parameters(scan_table(spark, sf001, "screen_requests")).orderBy("request_id").limit(6)
    many = screen_many(tables, req, ["request_id"])
    for r in req.collect():
        one = S.screen_windowed(tables, ScreenParams(as_of=r.as_of, hours=r.hours, min_a=r.min_a,
                                                     min_b=r.min_b, max_c=r.max_c))
        assert _ids(many.where(F.col("request_id") == r.request_id)) == _ids(one)


def test_incremental_daily_screen_resumes(spark, sf001, tables, tmp_path):
    """Running in pieces, rerunning, or resuming gives the same table as one run."""
    from txsentry.plans.batch import incremental_daily_screen

    one = tmp_path / "one"
    pieces = tmp_path / "pieces"
    whole = incremental_daily_screen(spark, tables, str(one), chunk_days=400)
    first = incremental_daily_screen(spark, tables, str(pieces), chunk_days=120)
    again = incremental_daily_screen(spark, tables, str(pieces), chunk_days=50)
    key = ["screen_date", "transaction_id"]
    rows = sorted(whole.select(*key).collect())
    assert rows == sorted(first.select(*key).collect()) == sorted(again.select(*key).collect())
    assert len(rows) == len(set(rows))


def test_daily_screen_follows_late_and_removed_rows(spark, tables, tmp_path):
    """Days whose rows changed are screened again and give what a fresh run gives; emptied days lose their rows."""
    from txsentry.plans.batch import incremental_daily_screen

    def screen(transfers, name):
        found = incremental_daily_screen(spark, replace(tables, transfers=transfers), str(tmp_path / name), chunk_days=400)
        return sorted(found.select("screen_date", "transaction_id", "metric_a", "metric_b", "metric_c").collect())

    whole = screen(tables.transfers, "fresh")
    assert whole
    day = whole[0].screen_date
    without_day = tables.transfers.where(~F.to_date("created_at").eqNullSafe(F.lit(day)))
    late = tables.transfers.where(f"id <> {whole[-1].transaction_id}")
    assert screen(late, "kept") != whole
    assert screen(tables.transfers, "kept") == whole
    assert screen(without_day, "kept") == [r for r in whole if r.screen_date != day]
    assert screen(tables.transfers.limit(0), "kept") == [] == screen(tables.transfers.limit(0), "nothing")


def test_sql_table_function_pages(spark, sf001):
    from txsentry.functions.sql_functions import register_risk_transactions, register_tables

    J.risk_transactions_function(spark, sf001)
    register_tables(spark, sf001)
    register_risk_transactions(spark)
    call = ("SELECT transaction_id FROM risk_transactions(TIMESTAMP'2025-01-01 00:00:00', 720, 0, 0, 999999999) "
            "ORDER BY transaction_time DESC, amount DESC, transaction_id")
    full = [r[0] for r in spark.sql(call).collect()]
    page = [r[0] for r in spark.sql(call + " LIMIT 20 OFFSET 40").collect()]
    assert page == full[40:60]
    screen = S.screen_windowed(load_tables(spark, sf001), ScreenParams(min_a=0, min_b=0, max_c=999999999))
    assert full == [r.transaction_id for r in screen.collect()]


def test_range_hours_sql_function(spark):
    from txsentry.functions.sql_functions import register_range_hours

    register_range_hours(spark)
    got = spark.sql("SELECT range_hours('30D '), range_hours(' 7d'), range_hours('2w'), range_hours(NULL), "
                    "range_hours('1y')").first()
    assert tuple(got) == (720, 24, 24, 24, 8760)
