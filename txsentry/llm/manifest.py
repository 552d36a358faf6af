"""Merkle manifest of a dataset: a digest for every row, one for the whole, and proofs between them.

The rows of each language form a binary tree of SHA-256 digests, and the languages' roots form
another one on top. A row's proof is the list of digests beside its way to the root: with it and
the row alone anyone can recompute the root and see whether the row was changed.

The trees are cut into superblocks of 2^12 neighbouring nodes. On the way up each
superblock is reduced to one digest, and those digests are cut and reduced in the same way. On
the way down each superblock's nodes are cogrouped with the digests beside the superblock's own
way to the root. So a task holds one superblock and a proof's length of outer digests, however
many rows a language has.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsentry.llm.storage import stored
from txsentry.operators.ordering import with_positions

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: A superblock has up to 2^BLOCK_BITS nodes.
BLOCK_BITS = 12
#: A step of a proof: on which side the neighbour's digest goes, then the digest. A node without a neighbour is hashed alone.
LEFT, RIGHT, ALONE = "<", ">", "-"
_NODES = "tree long, node long, of long, digest string"


def leaf_digest(columns: dict[str, Column]) -> Column:
    """SHA-256 of a row: each value in COLUMNS after its length in bytes, or a dash for null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*(field(columns[c]) for c in COLUMNS)), 256)


def hash_nodes(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def block_levels(digests: list[str], of: int, bits: int) -> list[list[str]]:
    """A superblock's digests and the levels above them; its tree has ``of`` nodes in all."""
    levels, whole = [digests], of <= 1 << bits
    while len(levels[-1]) > 1 if whole else len(levels) <= bits:
        below = levels[-1]
        levels.append([hash_nodes(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def steps(levels: list[list[str]], at: int) -> list[str]:
    """The steps from node ``at`` to the top of its superblock."""
    found = []
    for level in levels[:-1]:
        beside = at ^ 1
        found.append(ALONE if beside >= len(level) else (LEFT if beside < at else RIGHT) + level[beside])
        at >>= 1
    return found


def fold(digest: str, proof: list[str]) -> str:
    """The root that follows from a digest and its proof."""
    for step in proof:
        digest = hash_nodes(step[1:], digest) if step[0] == LEFT else hash_nodes(digest, step[1:]) if step[0] == RIGHT else hash_nodes(digest)
    return digest


def _block(bits: int) -> Column:
    return F.shiftright("node", bits).alias("block")


def _reduce(nodes: DataFrame, bits: int) -> list[DataFrame]:
    """``nodes`` and, above them, the digests of their superblocks, up to one node a tree."""
    def top(group: pd.DataFrame) -> pd.DataFrame:
        group, of = group.sort_values("node"), group["of"].iat[0]
        levels = block_levels(group["digest"].tolist(), of, bits)
        return pd.DataFrame({"tree": group["tree"].iloc[:1], "node": group["node"].iat[0] >> bits,
                             "of": (of - 1 >> bits) + 1, "digest": levels[-1][0]})

    floors = [nodes]
    while not floors[-1].where("of > 1").isEmpty():
        floors.append(stored(floors[-1].groupBy("tree", _block(bits)).applyInPandas(top, _NODES), "manifest-nodes"))
    return floors


def _descend(nodes: DataFrame, outer: DataFrame, bits: int,
             finish: Callable[[pd.DataFrame, list[list[str]]], pd.DataFrame], schema: str) -> DataFrame:
    """Each superblock of ``nodes`` with the steps above it (``tree, block, above``), handed to ``finish`` with full proofs."""
    def join(group: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node").reset_index(drop=True)
        levels = block_levels(group["digest"].tolist(), group["of"].iat[0], bits)
        rest = list(above["above"].iat[0])
        return finish(group, [steps(levels, i) + rest for i in range(len(group))])

    return nodes.groupBy("tree", _block(bits)).cogroup(outer.groupBy("tree", "block")).applyInPandas(join, schema)


def _proofs_of_blocks(floors: list[DataFrame], top: DataFrame, bits: int) -> DataFrame:
    """``tree, block, above`` for the superblocks of the lowest floor, from those of the tops."""
    def named(group: pd.DataFrame, proofs: list[list[str]]) -> pd.DataFrame:
        return pd.DataFrame({"tree": group["tree"], "block": group["node"], "above": proofs})

    outer = top
    for floor in reversed(floors[1:-1]):
        outer = stored(_descend(floor, outer, bits, named, "tree long, block long, above array<string>"), "manifest-steps")
    return outer


def manifest(docs: DataFrame, changed: dict[str, Column] | None = None, bits: int = BLOCK_BITS) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof, folded_root`` of every row.

    ``leaf`` is the row's digest, ``subroot`` its language's root, ``proof`` the steps from the
    leaf to ``root``. ``folded_root`` is the root that follows from the proof and the row as it is
    now: ``changed`` names columns whose values differ from those that the manifest was built on.
    It equals ``root`` just if the row is unchanged.

    Rows of a language are ordered by ``doc_id`` (nulls first), languages by name (null first).
    Rows with the same id are ordered by their digest. An empty table has no rows.
    """
    rows = {c: F.col(c) for c in COLUMNS}
    leaves = stored(docs.select("doc_id", "lang", leaf_digest(rows).alias("digest"), leaf_digest(rows | (changed or {})).alias("now")), "manifest-leaves")
    numbered = stored(with_positions(leaves, [F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("digest")], "_at", 0), "manifest-order")
    trees = stored(numbered.groupBy("lang").agg(F.min("_at").alias("tree"), F.count(F.lit(1)).alias("of")), "manifest-trees")
    same = numbered["lang"].eqNullSafe(trees["lang"])
    nodes = stored(numbered.join(trees, same).select(
        "tree", (F.col("_at") - F.col("tree")).alias("node"), "of", "digest",
        F.col("doc_id").cast("string").alias("doc_id"), "now"), "manifest-rows")  # as text, ids beside nulls stay exact in pandas

    floors = _reduce(nodes, bits)
    subroots = floors[-1].select("tree", "digest")
    order = with_positions(subroots, [F.col("tree")], "node", 0)
    upper = stored(order.select(F.lit(0).cast("long").alias("tree"), "node", F.lit(trees.count()).cast("long").alias("of"), "digest",
                                F.col("tree").alias("subtree")), "manifest-subroots")
    upper_floors = _reduce(upper, bits)
    none = F.array().cast("array<string>").alias("above")
    tops = upper_floors[-1].select("tree", F.lit(0).cast("long").alias("block"), none)

    def with_roots(group: pd.DataFrame, proofs: list[list[str]]) -> pd.DataFrame:
        return pd.DataFrame({"tree": group["subtree"], "block": 0, "subroot": group["digest"], "above": proofs})

    above = stored(_descend(upper, _proofs_of_blocks(upper_floors, tops, bits), bits, with_roots,
                            "tree long, block long, subroot string, above array<string>"), "manifest-steps")

    def finish(group: pd.DataFrame, proofs: list[list[str]]) -> pd.DataFrame:
        return pd.DataFrame({"doc_id": group["doc_id"], "leaf": group["digest"], "tree": group["tree"], "proof": proofs,
                             "folded_root": [fold(*x) for x in zip(group["now"], proofs, strict=True)]})

    proved = _descend(nodes, _proofs_of_blocks(floors, above.select("tree", "block", "above"), bits), bits, finish,
                      "doc_id string, leaf string, tree long, proof array<string>, folded_root string")
    root = upper_floors[-1].select(F.col("digest").alias("root"))
    return proved.join(above.select("tree", "subroot"), "tree").select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "leaf", "subroot", root.scalar().alias("root"), "proof", "folded_root")


def proof_digest(proof: Column) -> Column:
    """SHA-256 of the digests in a proof, put together."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda step: F.substring(step, 2, 64))), 256)
