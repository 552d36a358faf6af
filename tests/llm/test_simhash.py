"""SimHash near-duplicates against all pairs."""

import random
import re

import xxhash

from txsentry.llm.simhash import keep_one_of_each, near_duplicates, near_links

M = (1 << 64) - 1


def plain_fingerprint(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, links):
    top = {p: p for p in prints}

    def find(p):
        while top[p] != p:
            p = top[p]
        return p

    for a, b in links:
        top[find(a)] = find(b)
    groups = {}
    for p in prints:
        groups.setdefault(find(p), set()).add(p)
    return {frozenset(g) for g in groups.values()}


def all_pairs(prints, bits):
    ordered = sorted(prints)
    return [(a, b) for i, a in enumerate(ordered) for b in ordered[:i] if (a ^ b).bit_count() <= bits]


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(3)
    prints = {0, M}
    for _ in range(60):
        p = rng.getrandbits(64)
        for _ in range(6):  # a walk whose steps are within reach, or just out of it
            prints.add(p)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                p ^= 1 << bit
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    table = spark.createDataFrame(signed, "fingerprint long")
    for bits in (1, 2, 3):
        found = [(r.src & M, r.dst & M) for r in near_links(table, bits).collect()]
        assert components(prints, found) == components(prints, all_pairs(prints, bits))


def test_groups_equal_all_pairs(documents, odd_rows):
    rng = random.Random(4)
    rows = [r for r in odd_rows if r[0] != 4]
    for i in range(30):
        words = [f"w{rng.randrange(500)}" for _ in range(400)]
        for copy in range(3):
            rows.append((100 + 10 * i + copy, " ".join(words)))
            words[rng.randrange(400)] = "Changed"
    found = near_duplicates(documents(rows)).collect()
    prints = {(r[0], plain_fingerprint(r[1])) for r in rows}
    assert {(r.doc_id, r.fingerprint & M) for r in found} == prints
    assert len(found) == len(rows)
    values = {p for _, p in prints}
    for group in components(values, all_pairs(values, 2)):
        ids = {i for i, p in prints if p in group}
        smallest = min((i for i in ids if i is not None), default=None)
        assert {r.component_id for r in found if r.doc_id in ids} == {smallest}


def test_one_of_each_group_stays(documents):
    docs = documents([(5, "the same words here"), (3, "THE SAME words here"), (3, "THE SAME words here"), (9, "something else entirely now"), (None, "the same words here")])
    kept = keep_one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 9]
    assert kept.columns == docs.columns
    assert keep_one_of_each(documents([])).count() == 0
