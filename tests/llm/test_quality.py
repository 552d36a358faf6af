"""Quality rules: counts against a plain count, outliers against planted ones."""

import random
import re
from collections import Counter

import numpy as np

from txsentry.llm.quality import CONSISTENCY, CORE, LEAST_VARIANCE, UNIT, judge_quality, keep_good

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside))


def test_counts_equal_a_plain_count(documents, odd_rows):
    rng = random.Random(1)
    rows = odd_rows + [(100 + i, "".join(rng.choices(["a ", "b ", "c\n", "#", "é ", "\n", " "], k=90))) for i in range(60)]
    got = judge_quality(documents(rows)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    want = [(r[0], *plain_counts(r[1])) for r in rows]
    assert Counter((r.doc_id, *(r[n] for n in names)) for r in got) == Counter(want)
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_far_documents_are_rejected_and_usual_ones_stay(documents):
    rng = random.Random(2)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) + rng.choice(["", "", "", ",", "."]) for _ in range(n))

    rows = [(i, prose(rng.randint(80, 200)), "en", "web") for i in range(400)]
    far = {400 + i: " ".join("<%$#" + "".join(rng.choices("XYZ", k=20)) for _ in range(80)) for i in range(20)}
    docs = documents(rows + [(i, text, "en", "web") for i, text in far.items()])
    kept = {r.doc_id for r in keep_good(docs).collect()}
    assert not kept & set(far)
    assert len(kept) >= 0.97 * len(rows)
    assert keep_good(docs).columns == docs.columns


def plain_distances(rows):
    """Distances from the best of many MCD estimates, each found by steps from a random start."""
    words = np.array([r.n_words for r in rows], float)
    marks, capitals = (np.array([sum(t.count(c) for c in kind) for t in (r.text for r in rows)]) for kind in (",.", "XYZ"))
    x = np.round(UNIT * np.log(np.stack([np.array([r.word_chars for r in rows]) / words, marks / words + 0.1, capitals / words + 0.1,
                                         np.array([r.n_symbols for r in rows]) / words + 0.1], axis=1)))
    best, h, rng = (np.inf, None), int(np.ceil(CORE * len(x))), np.random.default_rng(4)
    for _ in range(50):
        near = rng.choice(len(x), 30, replace=False)
        for _ in range(15):
            mean, cov = x[near].mean(axis=0), CONSISTENCY * np.cov(x[near].T, bias=True) + LEAST_VARIANCE * np.eye(4)
            distance = np.sqrt(np.einsum("ij,jk,ik->i", x - mean, np.linalg.inv(cov), x - mean))
            near = np.argsort(distance)[:h]
        best = min(best, (np.linalg.det(cov), distance), key=lambda b: b[0])
    return best[1]


def test_outliers_equal_those_of_a_plain_robust_estimate(documents):
    rng = random.Random(3)

    def prose(strange):
        word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 9 + 9 * strange))) + rng.choice(["", "", ",", "."] + ["XYX."] * 3 * strange)
        return " ".join(word() for _ in range(rng.randint(80, 200)))

    texts = {i: prose(i % 6 == 0) for i in range(360)}
    docs = documents([(i, text, "en", "web") for i, text in texts.items()])
    rows = [r for r in judge_quality(docs).join(docs.select("doc_id", "text"), "doc_id").collect() if not r.base_failed]
    plain = plain_distances(rows)
    assert np.allclose([r.distance for r in rows], plain, rtol=0.02, atol=0.2)  # the estimate takes rows by steps of distance
    clear = np.abs(plain - 5) > 0.75
    assert [r.outlier for r, sure in zip(rows, clear, strict=True) if sure] == (plain[clear] > 5).tolist()
    assert (plain > 5.75).sum() >= 50


def test_small_sources_are_judged_too_and_nothing_changes_at_a_size(documents):
    """A strange document is found in a source of any size, down to one of its own."""
    rng = random.Random(5)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) + rng.choice(["", "", "", ",", "."]) for _ in range(n))

    strange = " ".join("<%$#" + "".join(rng.choices("XYZ", k=20)) for _ in range(80))
    rows = [(i, prose(120), "en", f"s{size}") for i, size in enumerate(size for size in (3, 20, 49, 50, 51, 200) for _ in range(size))]
    odd = [(1000 + k, strange, "en", source) for k, source in enumerate(["alone", "s3", "s20", "s49", "s50", "s51", "s200"])]
    kept = {r.doc_id for r in keep_good(documents(rows + odd)).collect()}
    assert not kept & {r[0] for r in odd}
    assert len(kept) >= 0.97 * len(rows)


def test_no_documents(documents):
    assert judge_quality(documents([])).count() == 0
