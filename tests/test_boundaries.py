"""Boundary cases of the screening rules on twelve hand-made transfers.

Accounts 1-9, as_of 2024-01-31 00:00:00 UTC, period 24h, all filters off unless said.
"""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest

from txsentry.config import ScreenParams
from txsentry.plans import screens as S
from txsentry.sources.schemas import ACCOUNTS, LOGINS, TRANSFERS
from txsentry.sources.tables import Tables

AS_OF = datetime(2024, 1, 31)
D = Decimal

# Made-up transfers for the test: (id, sender, receiver, amount, status, created_at)
TRANSFERS_ROWS = [
    (1, 1, 2, D("50000.00"), "posted", "2024-01-30 10:00:00"),   # threshold inclusive; first-ever inflow
    (2, 2, 3, D("60000.00"), "posted", "2024-01-30 10:02:00"),   # exactly 120 s after inflow, 300 s after login
    (3, 2, 4, D("70000.00"), "posted", "2024-01-30 10:02:01"),   # misses both gaps by 1 s
    (4, 1, 3, D("100.00"), "posted", "2023-12-30 10:02:00"),     # exactly 31 days before transfer 2
    (5, 1, 4, D("100.00"), "posted", "2023-12-30 10:02:02"),     # 1 s short of 31 days before transfer 3
    (6, 5, 5, D("80000.00"), "posted", "2024-01-30 11:00:00"),   # a self-transfer matches itself
    (7, 1, 6, D("49999.99"), "posted", "2024-01-30 12:00:00"),   # too small to trigger A
    (8, 1, 6, D("90000.00"), "failed", "2024-01-30 12:00:10"),   # not posted
    (9, 6, 7, D("55000.00"), "posted", "2024-01-30 12:01:00"),   # two matching logins count once
    (10, 8, 7, D("65000.00"), "posted", "2024-01-30 00:00:00"),  # start inclusive; login before the period
    (11, 8, 7, D("75000.00"), "posted", "2024-01-31 00:00:00"),  # end exclusive; trailing C counts it
    (12, 2, 9, D("95000.00"), "posted", "2023-11-01 09:00:00"),  # old enough for the strict screen
]
LOGIN_ROWS = [
    (1, 2, "2024-01-30 09:57:00"),
    (2, 6, "2024-01-30 11:58:00"),
    (3, 6, "2024-01-30 12:01:00"),
    (4, 8, "2024-01-29 23:58:00"),
]


@pytest.fixture(scope="module")
def tables(spark):

    def ts(text: str) -> datetime:
        return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)

    acc = spark.createDataFrame(
        [(i, f"Holder {i}", "personal", None, None, None, "active") for i in range(1, 10)], ACCOUNTS)
    lg = spark.createDataFrame([(i, a, ts(t), None, None, "web", None) for i, a, t in LOGIN_ROWS], LOGINS)
    tx = spark.createDataFrame(
        [(i, s, r, a, "transfer", st, ts(t), None, None) for i, s, r, a, st, t in TRANSFERS_ROWS], TRANSFERS)
    return Tables(accounts=acc, logins=lg, transfers=tx)


def _params(**kw):
    base = dict(as_of=AS_OF, hours=24, min_a=None, min_b=None, max_c=None)
    base.update(kw)
    return ScreenParams(**base)


def _rows(df, c_name="metric_c"):
    return [(r.transaction_id, r.metric_a, r.metric_b, r[c_name], r.risk_level) for r in df.collect()]


def test_windowed_screen(tables):
    got = _rows(S.screen_windowed(tables, _params()))
    assert got == [
        (9, 0, 1, D("120000.00"), "MEDIUM"),
        (6, 1, 0, D("80000.00"), "MEDIUM"),
        (3, 1, 1, D("70000.00"), "MEDIUM"),
        (2, 1, 1, D("60000.00"), "MEDIUM"),
        (1, 0, 0, D("50000.00"), "LOW"),
        (10, 0, 0, D("120000.00"), "LOW"),
    ]


def test_trailing_screen(tables):
    got = [(t, b, c, lvl) for t, _, b, c, lvl in _rows(S.screen_trailing(tables, _params()))]
    assert got == [
        (9, 1, D("195000.00"), "MEDIUM"),
        (6, 0, D("80000.00"), "MEDIUM"),
        (3, 1, D("70000.00"), "MEDIUM"),
        (2, 1, D("60000.00"), "MEDIUM"),
        (1, 0, D("50000.00"), "LOW"),
        (10, 1, D("195000.00"), "MEDIUM"),
    ]


def test_dormant_screen(tables):
    got = [(t, c, lvl) for t, _, _, c, lvl in _rows(S.screen_dormant(tables, _params(max_c=999999999)))]
    assert got == [(9, 0, "MEDIUM"), (6, 0, "MEDIUM"), (3, 0, "MEDIUM"), (2, 1, "HIGH"), (1, 0, "LOW"),
                   (10, 0, "LOW")]


def test_dormant_screen_keeps_only_flagged_by_default(tables):
    got = [r.transaction_id for r in S.screen_dormant(tables, _params(max_c=0)).collect()]
    assert got == [2]


def test_prior_inflow_screen(tables):
    got = [(t, c, lvl) for t, _, _, c, lvl in _rows(S.screen_prior_inflow(tables, _params()))]
    assert got == [
        (9, D("65000.00"), "MEDIUM"), (6, D("0.00"), "MEDIUM"), (3, D("0.00"), "HIGH"),
        (2, D("0.00"), "HIGH"), (1, D("0.00"), "LOW"), (10, D("0.00"), "LOW"),
    ]


@pytest.mark.parametrize("hours, expected", [(24, []), (720, []), (4320, [12])])
def test_strict_screen(tables, hours, expected):
    got = [r.tx_id for r in S.screen_strict(tables, _params(hours=hours)).collect()]
    assert got == expected


def test_thresholds_filter(tables):
    got = [r.transaction_id for r in S.screen_windowed(tables, _params(min_a=1, min_b=1)).collect()]
    assert got == [3, 2]
    assert S.screen_windowed(tables, _params(min_a=1, min_b=1, max_c=0)).count() == 0


def test_listing_placeholders(tables):
    rows = S.list_large_transfers(tables, _params()).collect()
    assert [r.transaction_id for r in rows] == [9, 6, 3, 2, 1, 10]
    assert {(r.metric_a, r.metric_b, r.metric_c, r.risk_level) for r in rows} == {(1, 1, D("0.00"), "HIGH")}
