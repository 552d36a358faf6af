"""Packing: whole contents, no overlaps, and few sequences."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from txsentry.llm.encoding import vocabulary_path
from txsentry.llm.packing import END_ID, VOCABULARY, packed_sequences, place_pieces, plan_sequences, token_pieces
from txsentry.llm.storage import stored


def contents(plan):
    """The lengths in each sequence, by offset; fails where one doesn't follow the other without a gap."""
    found = {}
    for r in plan.sort_values("offset").itertuples():
        for i in range(r.n):
            assert sum(found.setdefault(r.sequence + i, [])) == r.offset
            found[r.sequence + i].append(r.length)
    return found


def fewest(lengths, room):
    """The least number of sequences, by trying all ways."""
    best = len(lengths)

    def go(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for b in range(len(bins)):
            if bins[b] + lengths[i] <= room and bins[b] not in bins[:b]:
                go(i + 1, [*bins[:b], bins[b] + lengths[i], *bins[b + 1:]])
        go(i + 1, [*bins, lengths[i]])

    lengths = sorted(lengths, reverse=True)
    go(0, [])
    return best


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(1, 12), max_size=9))
def test_plans_hold_every_piece_and_are_near_the_least(lengths):
    plan = plan_sequences(Counter(lengths), room=12)
    found = contents(plan)
    assert Counter(l for s in found.values() for l in s) == Counter(lengths)
    assert all(sum(s) <= 12 for s in found.values())
    assert len(found) <= fewest(lengths, 12) + 1
    for _, of in plan.groupby("length"):  # each piece has one place
        of = of.sort_values("first")
        assert of["first"].tolist() == [0, *(of["first"] + of["n"]).tolist()[:-1]]


def test_many_pieces_reach_the_bound():
    rng = np.random.default_rng(7)
    lengths = np.minimum(4096, np.exp(rng.normal(6.5, 1.2, 20_000)).astype(int) + 1)
    found = contents(plan_sequences(Counter(lengths.tolist())))
    assert len(found) <= 1.002 * lengths.sum() / 4096 + 1


def test_large_pieces_alone_fit_together():
    """Two thirds and a third of a sequence: only the right mix wastes nothing."""
    plan = plan_sequences({2730: 500, 1366: 500, 2048: 300}, groups=3)
    assert len(contents(plan)) == 650


def test_sequences_hold_the_documents_tokens(spark, documents, odd_rows):
    rows = [*odd_rows, *((100 + i, "some words here " * i) for i in range(40))]
    pieces = stored(token_pieces(documents(rows).repartition(3), vocabulary_path(name=VOCABULARY), most=64), "test-pieces")
    placed = stored(place_pieces(pieces, room=64), "test-placed")
    sequences = {r.sequence_id: np.frombuffer(r.tokens, "<u4") for r in packed_sequences(placed).collect()}
    tokenizer = Tokenizer.from_file(vocabulary_path(name=VOCABULARY))
    texts = {}
    for r in placed.select("doc_id", "piece", "start", "length", "sequence_id", "offset").collect():
        assert r.start == 64 * r.piece
        texts.setdefault(r.doc_id, Counter())[(r.start, *sequences[r.sequence_id][r.offset:r.offset + r.length].tolist())] += 1
    for doc_id, text, *_ in odd_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        assert set(texts[doc_id]) == {(i, *ids[i:i + 64]) for i in range(0, len(ids), 64)}
        assert set(texts[doc_id].values()) == {sum(r[0] == doc_id for r in odd_rows)}
    assert sum(map(len, sequences.values())) == pieces.agg({"length": "sum"}).first()[0]
    assert max(map(len, sequences.values())) <= 64


def test_no_documents(spark, documents):
    pieces = stored(token_pieces(documents([]), vocabulary_path(name=VOCABULARY)), "test-pieces")
    assert place_pieces(pieces).collect() == []
