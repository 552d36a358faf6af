"""Money-flow graph jobs against brute-force Python over the same forwards."""

from __future__ import annotations

from collections import defaultdict

import pytest

from txsentry import jobs as J

from .conftest import duck_rows

LARGE = """SELECT DISTINCT id, sender_account_id, receiver_account_id,
                  CAST(epoch(date_trunc('second', created_at)) AS BIGINT) AS s
           FROM transfers WHERE amount >= 50000 AND lower(rtrim(status)) = 'posted' AND created_at IS NOT NULL"""


@pytest.fixture(scope="module")
def graph(sf001):
    _, rows = duck_rows(sf001, LARGE)
    info = {i: (snd, rcv, s) for i, snd, rcv, s in rows}
    by_sender = defaultdict(list)
    for i, snd, _, s in rows:
        by_sender[snd].append((i, s))
    fwd = defaultdict(list)
    for i, (_, rcv, s) in info.items():
        fwd[i] = [j for j, s2 in by_sender[rcv] if j != i and s <= s2 <= s + 120]
    return info, fwd


def test_chain_depth(spark, sf001, graph):
    info, fwd = graph
    memo: dict[int, int] = {}

    def depth(x):
        if x not in memo:
            memo[x] = 1 + max((depth(y) for y in fwd[x]), default=0)
        return memo[x]

    got = {r.transaction_id: r.depth for r in J.forwarding_chain_depth(spark, sf001).collect()}
    assert got == {i: depth(i) for i in info}


def test_rings(spark, sf001, graph):
    info, fwd = graph
    parent: dict[int, int] = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    pairs = [(x, y) for x in fwd for y in fwd[x]]
    for x, y in pairs:
        for t in (x, y):
            parent[find(info[t][0])] = find(info[t][1])
    members = defaultdict(set)
    for v in list(parent):
        members[find(v)].add(v)
    transfers = defaultdict(set)
    for x, y in pairs:
        transfers[find(info[x][0])] |= {x, y}
    want = {v: (min(vs), len(vs), len(transfers[root])) for root, vs in members.items() for v in vs}
    got = {r.account_id: (r.ring_id, r.ring_size, r.ring_transfers) for r in J.fraud_rings(spark, sf001).collect()}
    assert got == want


def test_fund_trace(spark, sf001, graph):
    info, fwd = graph
    _, origins = duck_rows(sf001, "SELECT DISTINCT transaction_id FROM disputes WHERE is_fraud")
    want = {}
    for (o,) in origins:
        if o not in info:
            continue
        seen, frontier, hop = {o: 0}, [o], 0
        while frontier:
            hop += 1
            nxt = []
            for x in frontier:
                for y in fwd[x]:
                    if y not in seen:
                        seen[y] = hop
                        nxt.append(y)
            frontier = nxt
        want.update({(o, t): (h, info[t][1]) for t, h in seen.items()})
    got = {(r.origin_id, r.transaction_id): (r.hop, r.account_id)
           for r in J.fund_trace_from_victims(spark, sf001).collect()}
    assert got == want
