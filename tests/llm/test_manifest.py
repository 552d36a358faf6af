"""The Merkle manifest against a tree built row by row."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from txsentry.llm import manifest as M


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """Root of a list of digests, and each one's neighbours on the way."""
    beside, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, group in enumerate(groups):
            for leaf in group:
                beside[leaf] += nodes[i ^ 1:(i ^ 1) + 1]
        nodes = [H(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        groups = [sum(groups[i:i + 2], []) for i in range(0, len(groups), 2)]
    return nodes[0], beside


def expected(rows):
    """``(doc_id, leaf, subroot, root, neighbours)`` of rows of ``doc_id, source, lang, n_chars, text``."""
    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0] is not None, row[0], H(*map(field, row))))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    for leaves in trees.values():
        leaves.sort(key=lambda x: (x[0], x[1] or 0, x[2]))
    below = {n: climb([leaf for *_, leaf in trees[n]]) for n in names}
    root, above = climb([below[n][0] for n in names])
    return [(doc_id, leaf, below[n][0], root, H(*beside, *up))
            for n, up in zip(names, above, strict=True) for (_, doc_id, leaf), beside in zip(trees[n], below[n][1], strict=True)]


@pytest.mark.parametrize("bits", [1, 2, 12])
def test_manifest_equals_a_tree_built_by_hand(spark, bits):
    rows = [(i, f"s{i % 3}", lang, i * 7, "é中" * i) for lang, n in (("en", 21), ("de", 8), ("fr", 1)) for i in range(n)]
    rows += [(2**60 + 1, "x", None, 5, None), (None, None, None, None, ""), (4, "twice", "en", 1, "t"), (4, "twice", "en", 1, "t")]
    docs = spark.createDataFrame([(*r, 0, 1) for r in rows], "doc_id long, source string, lang string, n_chars long, text string, _at int, tree int")
    found = M.manifest(docs.repartition(4), {"n_chars": F.col("n_chars") + (F.col("doc_id") % 3 == 0).cast("int")}, bits)
    got = found.withColumn("beside", M.proof_digest(F.col("proof"))).collect()
    key = str
    assert sorted([(r.doc_id, r.leaf, r.subroot, r.root, r.beside) for r in got], key=key) == sorted(expected(rows), key=key)
    for r in got:
        changed = r.doc_id is not None and r.doc_id % 3 == 0
        assert M.fold(r.leaf, r.proof) == r.root and (r.folded_root == r.root) == (not changed)


def test_one_row_and_none(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    (row,) = M.manifest(spark.createDataFrame([(1, "s", "en", 1, "t")], schema)).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof == []
    assert M.manifest(spark.createDataFrame([], schema)).collect() == []
