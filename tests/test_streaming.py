"""Streaming jobs against their batch definitions, with the tables arriving in pieces.

The test cuts each table into id-ordered files (delivery order); half of them are
streamed, the query stops, the rest arrive and the query restarts from its checkpoint.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from txsentry.operators.metrics import dormant_reactivations
from txsentry.operators.periods import period_pass_through_pairs, period_post_login_pairs
from txsentry.operators.reports import system_stats
from txsentry.sources.tables import load_tables
from txsentry.streaming import pairs as SP
from txsentry.streaming import restating as SR

PIECES = 4


def _split(location: str, folder: str, name: str, key: str, pieces: range) -> None:
    tab = pq.read_table(os.path.join(location, f"{name}.parquet")).sort_by(key)
    for k in pieces:
        lo, hi = k * tab.num_rows // PIECES, (k + 1) * tab.num_rows // PIECES
        path = os.path.join(folder, f"{name}-{k:03d}.parquet")
        pq.write_table(tab.slice(lo, hi - lo), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))


@pytest.fixture
def arrive(sf001, tmp_path):
    src = tmp_path / "incoming"
    src.mkdir()

    def deliver(pieces: range) -> str:
        for name, key in [("accounts", "id"), ("transfers", "id"), ("logins", "id"), ("transfer_feed", "feed_seq")]:
            _split(sf001, str(src), name, key, pieces)
        return str(src)

    return deliver


GLOB = {"transfers": "transfers-*.parquet", "logins": "logins-*.parquet", "accounts": "accounts-*.parquet",
        "transfer_feed": "transfer_feed-*.parquet"}


def test_pairs_and_stats_restart(spark, sf001, arrive, tmp_path):
    t = load_tables(spark, sf001)
    out = str(tmp_path / "out")
    src = arrive(range(0, 2))
    SP.streaming_pass_through_alerts(spark, src, f"{out}/pt", GLOB["transfers"], files_per_batch=1)
    SP.streaming_post_login_alerts(spark, src, f"{out}/pl", GLOB["transfers"], GLOB["logins"], files_per_batch=1)
    SP.streaming_system_stats(spark, src, f"{out}/st", GLOB, files_per_batch=1)
    arrive(range(2, PIECES))
    pt = SP.streaming_pass_through_alerts(spark, src, f"{out}/pt", GLOB["transfers"], files_per_batch=1)
    pl = SP.streaming_post_login_alerts(spark, src, f"{out}/pl", GLOB["transfers"], GLOB["logins"], files_per_batch=1)
    st = SP.streaming_system_stats(spark, src, f"{out}/st", GLOB, files_per_batch=1)
    assert sorted(pt.collect()) == sorted(period_pass_through_pairs(t.transfers, None).collect())
    assert sorted(pl.collect()) == sorted(period_post_login_pairs(t.transfers, t.logins, None).collect())
    assert st.collect() == system_stats(t).collect()


def test_pairs_are_complete_whatever_the_order_of_files(spark, sf001, tmp_path):
    """Tables stored as part files that rows were dealt to by a hash of their id."""
    t = load_tables(spark, sf001)
    for name, table in (("transfers", t.transfers), ("logins", t.logins)):
        table.repartition(4, "id").write.parquet(str(tmp_path / f"{name}.parquet"))
    pt = SP.streaming_pass_through_alerts(spark, str(tmp_path), str(tmp_path / "pt"), files_per_batch=1)
    pl = SP.streaming_post_login_alerts(spark, str(tmp_path), str(tmp_path / "pl"), files_per_batch=1)
    assert sorted(pt.collect()) == sorted(period_pass_through_pairs(t.transfers, None).collect())
    assert sorted(pl.collect()) == sorted(period_post_login_pairs(t.transfers, t.logins, None).collect())


def test_restating_jobs_restart(spark, sf001, arrive, tmp_path):
    t = load_tables(spark, sf001)
    out = str(tmp_path / "out")
    src = arrive(range(0, 1))
    SR.streaming_dormancy_alerts(spark, src, f"{out}/d", GLOB["transfers"], files_per_batch=1)
    SR.streaming_transfer_alerts(spark, src, f"{out}/a", GLOB["transfers"], GLOB["logins"], files_per_batch=1)
    arrive(range(1, PIECES))
    d = SR.streaming_dormancy_alerts(spark, src, f"{out}/d", GLOB["transfers"], files_per_batch=1)
    a = SR.streaming_transfer_alerts(spark, src, f"{out}/a", GLOB["transfers"], GLOB["logins"], files_per_batch=1)
    assert sorted(d.collect()) == sorted(dormant_reactivations(t.transfers).collect())
    assert sorted(a.collect()) == sorted(SR.transfer_alerts(t.transfers, t.logins).collect())


def test_replaying_a_batch_changes_nothing(spark, sf001, arrive, tmp_path):
    """Losing the record of the last finished batch makes Spark run it again; the result stays."""
    t = load_tables(spark, sf001)
    out = str(tmp_path / "out")
    src = arrive(range(0, PIECES))
    first = sorted(SR.streaming_dormancy_alerts(spark, src, f"{out}/d", GLOB["transfers"], files_per_batch=1).collect())
    commits = os.path.join(out, "d", "_checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    again = sorted(SR.streaming_dormancy_alerts(spark, src, f"{out}/d", GLOB["transfers"], files_per_batch=1).collect())
    assert first == again == sorted(dormant_reactivations(t.transfers).collect())


@pytest.mark.parametrize("job, globs, batch_job", [
    (SP.streaming_pass_through_alerts, ["transfers"], lambda t: period_pass_through_pairs(t.transfers, None)),
    (SP.streaming_post_login_alerts, ["transfers", "logins"], lambda t: period_post_login_pairs(t.transfers, t.logins, None)),
    (SP.streaming_system_stats, None, system_stats),
    (SR.streaming_dormancy_alerts, ["transfers"], lambda t: dormant_reactivations(t.transfers)),
    (SR.streaming_transfer_alerts, ["transfers", "logins"], lambda t: SR.transfer_alerts(t.transfers, t.logins)),
])
def test_a_backlog_of_files_is_one_batch(spark, sf001, arrive, tmp_path, job, globs, batch_job):
    """The fixed cost of a batch, and the history it reads, don't come once per waiting file."""
    out = str(tmp_path / "out")
    args = [GLOB[g] for g in globs] if globs else [GLOB]
    got = job(spark, arrive(range(0, PIECES)), out, *args)
    assert sorted(got.collect()) == sorted(batch_job(load_tables(spark, sf001)).collect())
    assert [n for n in os.listdir(os.path.join(out, "_checkpoint", "commits")) if n.isdigit()] == ["0"]
