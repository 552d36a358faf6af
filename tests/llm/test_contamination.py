"""Benchmark leaks: planted copies, and the alignment against a plain Smith-Waterman table."""

import random

import numpy as np

from txsentry.llm.contamination import GAP, REPLACED, align, find_leaks, keep_clean


def plain_score(passage, item, weights):
    table = [[0.0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    added = GAP * sum(weights) / max(1, len(weights))
    for i, (a, w) in enumerate(zip(item, weights, strict=True), 1):
        for j, b in enumerate(passage, 1):
            table[i][j] = max(0.0, table[i - 1][j - 1] + w * (1 if a == b else REPLACED), table[i - 1][j] + GAP * w, table[i][j - 1] + added)
    return max(map(max, table))


def test_alignment_equals_the_plain_table():
    rng = random.Random(5)
    for _ in range(200):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(12))] for _ in range(2))
        weights = [rng.choice([0.25, 1.0, 3.0]) for _ in b]
        assert abs(align(np.array(a, "u4"), np.array(b, "u4"), np.array(weights)) - plain_score(a, b, weights)) < 1e-9


def test_copies_are_found_and_clean_documents_stay(spark, documents, odd_rows):
    rng = random.Random(6)

    def text(n):
        return [f"t{rng.randrange(5000)}" for _ in range(n)]

    items = [text(40) for _ in range(20)]
    edited = [w for i, w in enumerate(items[1]) if i % 9]
    edited[4] = "replaced"
    benchmark = spark.createDataFrame(
        [(i, " ".join(x)) for i, x in enumerate(items)] + [(20, " ".join(items[0])), (21, None), (22, "")], "item_id long, text string")
    rows = odd_rows + [(100, " ".join(text(300) + items[0] + text(300))), (101, " ".join(text(50) + edited + text(9))),
                       (102, ", ".join(items[2]).upper()), (103, " ".join(text(500))), (104, " ".join(items[3][:10] + text(200)))]
    docs = documents(rows)
    found = {(r.doc_id, r.item_id): r.share for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {(100, 0), (100, 20), (101, 1), (102, 2)}
    assert found[100, 0] == found[102, 2] == 1 and found[101, 1] < 1
    clean = keep_clean(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == len(rows) - 3
    assert keep_clean(docs, benchmark.limit(0)).count() == len(rows)
    assert find_leaks(documents([]), benchmark).count() == 0


def test_copies_of_a_passage_that_many_items_share_are_found(spark, documents):
    rng = random.Random(7)

    def text(n):
        return [f"t{rng.randrange(5000)}" for _ in range(n)]

    passage = text(150)
    benchmark = spark.createDataFrame([(i, " ".join(passage + text(15))) for i in range(6)], "item_id long, text string")
    edited = [w for i, w in enumerate(passage) if i % 12]
    docs = documents([(1, " ".join(text(200) + passage + text(200))), (2, " ".join(text(90) + edited)), (3, " ".join(text(50) + passage[:60]))])
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert found == {(doc, item) for doc in (1, 2) for item in range(6)}


QUESTIONS = ["What is the capital of France", "Who wrote Hamlet", "photosynthesis", "Which river flows through the old town of Prague today", "Yes"]


def test_edited_copies_of_short_items_are_found(spark, documents):
    benchmark = spark.createDataFrame(list(enumerate(QUESTIONS)), "item_id long, text string")
    docs = documents([(1, "Here we ask: what is the main capital of France? Nobody knew."), (2, "They asked who really wrote Hamlet in the end."),
                      (3, "Photosynthesis!"), (4, "Say which river flows through the very old town of Prague today."),
                      (5, "The capital gains of the old firm were small."), (6, "France")])
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert found == {(1, 0), (2, 1), (3, 2), (4, 3)}


def test_sentences_that_share_common_words_with_short_items_are_clean(spark, documents):
    benchmark = spark.createDataFrame(list(enumerate(QUESTIONS)), "item_id long, text string")
    clean = ["Berlin is the capital of Germany and a large city", "she is the one who wrote the letter", "yes we went home",
             "Plants live by photosynthesis, as we know."]
    for texts in (clean, *([text] for text in clean), clean * 50):
        assert find_leaks(documents(list(enumerate(texts))), benchmark).collect() == []


def test_most_edited_copies_are_found(spark, documents):
    """One word in ten replaced, left out or added, also in a passage that many items share."""
    rng = random.Random(8)

    def text(n):
        return [f"t{int(rng.paretovariate(0.3))}" for _ in range(n)]  # some words are very common

    def edit(words):
        out = []
        for word in words:
            kind = rng.choice(["replace", "drop", "add"]) if rng.random() < 0.1 else "keep"
            out += {"replace": ["other"], "drop": [], "add": [word, "more"], "keep": [word]}[kind]
        return out

    passage = text(80)
    items = [text(n) for n in [6, 8, 12, 16, 25, 60] * 15] + [passage + text(10) for _ in range(10)]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    copies = [(i, " ".join(text(60) + edit(x) + text(60))) for i, x in enumerate(items)]
    clean = [(1000 + i, " ".join(text(150))) for i in range(300)]
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents(copies + clean), benchmark).collect()}
    long = [i for i, x in enumerate(items) if len(x) >= 12]
    assert sum((i, i) in found for i in long) >= 0.95 * len(long)
    assert sum((i, i) in found for i in range(len(items))) >= 0.9 * len(items)
    assert not [doc for doc, _ in found if doc >= 1000]
