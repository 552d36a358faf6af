"""Approximate statistics within their stated error bounds, against exact answers."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest

from txsentry import jobs as J

from .conftest import duck_rows

POSTED = """SELECT DISTINCT id, sender_account_id, receiver_account_id, amount,
                  strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month
           FROM transfers WHERE lower(rtrim(status)) = 'posted'"""


@pytest.fixture(scope="module")
def posted(sf001):
    return duck_rows(sf001, POSTED)[1]


def test_counterparty_counts(spark, sf001, posted):
    paid, payers = defaultdict(set), defaultdict(set)
    for _, s, r, _, _ in posted:
        paid[s].add(r)
        payers[r].add(s)
    got = {r.account_id: (r.distinct_receivers, r.distinct_senders) for r in J.approx_counterparty_counts(spark, sf001).collect()}
    assert set(got) == set(paid) | set(payers)
    for acct, (nr, ns) in got.items():
        for est, exact in ((nr, len(paid[acct])), (ns, len(payers[acct]))):
            assert est == exact if exact <= 100 else abs(est - exact) <= 0.05 * exact


def test_amount_quantiles_rank_error(spark, sf001, posted):
    by_month = defaultdict(list)
    for _, _, _, amount, month in posted:
        if month is not None:
            by_month[month].append(amount)
    rows = J.approx_amount_quantiles(spark, sf001).collect()
    assert {r.month for r in rows} == set(by_month)
    for r in rows:
        values = sorted(by_month[r.month])
        n = len(values)
        assert r.transfers == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_receivers(spark, sf001, posted):
    counts = defaultdict(int)
    for _, _, r, _, _ in posted:
        counts[r] += 1
    rows = J.heavy_receivers_approx(spark, sf001).collect()
    assert [r.rank for r in rows] == list(range(1, 21))
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert [(r.receiver_account_id, r.inflows) for r in rows] == want


def test_fraud_score_beats_chance_on_held_out_ids(spark, data_dir):
    from pyspark.sql import functions as F

    from txsentry.plans.analytics import transfer_labels
    from txsentry.sources.tables import scan_table

    location = str(data_dir / "sf0.1")
    scores = J.fraud_score_model(spark, location)
    labels = transfer_labels(scan_table(spark, location, "disputes"))
    held = (scores.join(labels, "transaction_id").where(F.col("transaction_id") % 2 == 1)
            .select("score", F.col("label").cast("int").alias("y")).collect())
    pos = [r.score for r in held if r.y == 1]
    neg = [r.score for r in held if r.y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) >= 0.6
    assert all(0.0 <= r.score <= 1.0 for r in scores.select("score").collect())


def test_account_clusters_read_the_tables_once(spark, sf0001):
    """The result comes from the stored features, as the clustering did, and not from the tables again."""
    clusters = J.account_risk_clusters(spark, sf0001)
    assert clusters.inputFiles() == []
    assert clusters.count() == spark.read.parquet(f"{sf0001}/accounts.parquet").count()
