"""The mix of sources: targets against repeated sharing, whole documents near the targets."""

import random

import pytest

from txsentry.llm.mixing import mixed, sample_mix, source_targets


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, free, target = share * sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= over
    return target


def test_targets_equal_repeated_sharing(spark):
    rng = random.Random(7)
    for n in (1, 2, 7, 20):
        sizes = {f"s{i}": rng.choice([0, 5, 100, 10_000]) + rng.randrange(9) for i in range(n)} | {None: 50}
        got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        want = plain_targets(sizes)
        assert {r.source for r in got} == set(sizes)
        for r in got:
            assert r.target == pytest.approx(want[r.source])


def test_documents_fill_the_targets(documents, odd_rows):
    rng = random.Random(8)
    rows = [r for r in odd_rows if r[0] != 4] + [
        (i, "word " * rng.randint(0, 60), "en", rng.choice(["a", "a", "a", "b", "c", None])) for i in range(100, 1500)]
    docs = documents(rows)
    mix = sample_mix(docs).collect()
    assert len(mix) == len(rows)
    taken, target = {}, {}
    for r in mix:
        assert r.taken == r.copies * r.size and r.copies <= 2
        taken[r.source_size] = taken.get(r.source_size, 0) + r.taken
        target[r.source_size] = r.target
    for source, words in taken.items():
        assert abs(words - target[source]) <= 60
    again = sample_mix(docs.repartition(7)).collect()
    assert sorted(map(str, mix)) == sorted(map(str, again))
    assert mixed(docs).columns == docs.columns


def test_no_documents(documents):
    assert sample_mix(documents([])).count() == 0
    assert mixed(documents([(1, None), (2, "")])).count() <= 4
