"""Investigation jobs against plain computations, on small random tables full of ties and nulls."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pytest

from txsentry import jobs as J
from txsentry.sources.schemas import SCHEMAS

PACKAGE = Path(J.__file__).resolve().parent
END = dt.datetime(2025, 1, 1)
JOBS = [J.transfer_history, J.unfamiliar_login_transfers, J.new_payee_transfers, J.split_payments,
        J.shared_contact_groups, J.missed_frauds, J.fraud_case_files, J.screen_request_diff]


def made_up_tables(seed: int) -> dict[str, list[tuple]]:
    """Few accounts and few distinct times, so that most rows meet others. All rows are made up for the test."""
    r = random.Random(seed)

    def near() -> dt.datetime:
        days = r.choice([1, 1, 1, 2, 29, 30, 31, 366, 400])
        return END - dt.timedelta(days=days) + dt.timedelta(seconds=r.choice([0, 0, 1, 60, 119, 120, 121, 300, 86399]), milliseconds=r.choice([0, 0, 500]))

    def amount() -> Decimal:
        return Decimal(r.choice(["50000.00", "49999.99", "60000.00", "25000.00", "100.10", "-5.00", "0.00"]))

    def status() -> str | None:
        return r.choice(["posted", "posted", "POSTED ", " posted", "failed", None])

    accounts = [(i, f"Name {i}", r.choice(["personal", None]), r.choice([None, "", "+86 1-2", "12", " +8612", f"{i % 4}-5", "x"]),
                 r.choice([None, " ", "É@x", " é@X ", f"{i % 5}@y"]), None, "active") for i in range(1, 13)]
    transfers = [(i, r.randint(1, 14), r.randint(1, 14), amount(), None, status(), r.choice([None, *[near() for _ in range(9)]]), None, None)
                 for i in range(1, 160)]
    logins = [(i, r.randint(1, 13), near(), r.choice([None, "", " 1.1.1.1", "1.1.1.1", "::A", "::a", "2.2.2.2"]), r.choice([None, " ", "a", "A", "b"]), "web", r.choice([None, near()]))
              for i in range(1, 120)]
    arrivals = [(i, r.choice([near(), END - dt.timedelta(days=20)]), "online") for i in range(1, 170) if i % 5]
    feed = [(n, r.choice([None, r.randint(1, 20), r.randint(150, 175)]), r.choice([1, 2, None]), 3, r.choice([" 5.5", "7", "1,0", None]), None,
             status(), r.choice(["2024-12-30 10:00:00", "2024-12-31T10:00:00.5Z", "2024-02-30 00:00:00", None]), None, None,
             END - dt.timedelta(days=r.choice([1, 2, 20]))) for n in range(1, 120)]
    disputes = [(n, r.randint(1, 170), 1, near(), None, None, "confirmed", r.choice([True, True, False, None])) for n in range(1, 90)]
    requests = [(n, near() + dt.timedelta(days=r.randint(0, 2)), "web", r.choice(["24h", "7D ", "30d", "1y", None]), r.choice([0, 0, 1, None]), r.choice([0, 0, 1]),
                 r.choice([None, 60000, 999999999])) for n in range(1, 60)]
    tables = {"accounts": accounts, "transfers": transfers, "logins": logins, "transfer_arrivals": arrivals, "transfer_feed": feed, "disputes": disputes,
              "screen_requests": requests}
    return {name: rows + (rows[::7] if name not in ("accounts", "disputes", "screen_requests") else []) for name, rows in tables.items()}


@pytest.fixture(scope="module", params=[1, 2, None], ids=["first", "second", "empty"])
def made_up(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("made-up")
    tables = made_up_tables(request.param or 0)
    for name, rows in tables.items():
        spark.createDataFrame(rows if request.param else [], SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}")
        next(Path(folder, name).glob("part-*.parquet")).rename(folder / f"{name}.parquet")
    return str(folder), tables if request.param else {name: [] for name in tables}


def plain_held(transfers, disputes):
    """Balances gone through one transfer after the other."""
    stolen = {d[1] for d in disputes if d[7]}
    moves = [(t[6].replace(microsecond=0), way, t) for t in {t[0]: t for t in transfers}.values() for way in (0, 1)
             if t[6] and t[6] < END and t[3] > 0 and t[1] != t[2] and (t[5] or "").rstrip().lower() == "posted"]
    held = {}
    for _, way, t in sorted(moves, key=lambda m: m[:2]):
        if way == 0 and t[0] in stolen:
            n, total, left = held.get(t[2], (0, 0, 0))
            held[t[2]] = (n + 1, total + t[3], left + t[3])
        elif way == 1 and t[1] in held:
            n, total, left = held[t[1]]
            held[t[1]] = (n, total, max(0, left - t[3]))
    return sorted((account, n, total, left, total - left) for account, (n, total, left) in held.items())


def test_stolen_money_leaves_first(spark, made_up):
    location, tables = made_up
    assert sorted(map(tuple, J.stolen_funds_held(spark, location).collect())) == plain_held(tables["transfers"], tables["disputes"])


def test_stolen_money_on_the_stored_tables(spark, sf001):
    transfers, disputes = ([tuple(r) for r in spark.read.parquet(f"{sf001}/{name}.parquet").collect()] for name in ("transfers", "disputes"))
    assert sorted(map(tuple, J.stolen_funds_held(spark, sf001).collect())) == plain_held(transfers, disputes)


def test_states_of_a_transfer_never_overlap(spark, made_up):
    states = {}
    for s in J.transfer_history(spark, made_up[0]).where("transaction_id is not null").collect():
        states.setdefault(s.transaction_id, []).append((s.valid_from or dt.datetime.min, s.valid_to or dt.datetime.max))
    for known in states.values():
        known.sort()
        assert all(a < b for a, b in known) and all(a[1] == b[0] for a, b in zip(known, known[1:], strict=False))
        assert known[-1][1] == dt.datetime.max
