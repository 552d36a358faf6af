"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Fingerprints are searched with a vantage-point tree. Each level measures the Hamming
distance to a vantage point over one block of bits and branches on it, so a leaf (shard)
is the path of distances. By the triangle inequality two fingerprints that differ in
``d`` bits have distances that differ by at most ``d`` over all levels together. So when
every fingerprint also goes to the shards up to half the maximum distance away, each
linked pair meets in some shard, and all other branches are pruned unread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txsentry.llm.storage import stored
from txsentry.llm.text import map_text
from txsentry.operators.graph import connected_components

SEED = 42
#: The vantage point of all levels; any 64 bits without a pattern do.
VANTAGE = 0x5BD1E995A3C59AC3
BLOCK_BITS = 4
LEVELS = 64 // BLOCK_BITS
#: Bits that hold one level's distance (0 to 4) in a shard's path.
PATH_BITS = 3


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 for a text without words.

    A-Z count as a-z. A bit is set if it is set in over half of the shingles' XXH64
    hashes, repeated shingles counted each time. Fewer words than a shingle has make one.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), SEED) for s in shingles], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (signed 64 bits) of every document."""
    return map_text(docs, lambda text: (fingerprint(text, shingle_words),), "fingerprint long")


def _shards(prints: DataFrame, steps: int) -> DataFrame:
    """``shard, fingerprint``: the own shard of each fingerprint and those up to ``steps`` away."""
    turned = F.col("fingerprint").bitwiseXOR(F.lit(VANTAGE))
    path = F.lit(0).cast("long")
    for level in range(LEVELS):
        block = F.shiftrightunsigned(turned, level * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1).cast("long"))
        path = path + F.shiftleft(F.bit_count(block).cast("long"), level * PATH_BITS)
    out = prints.select("fingerprint", path.alias("shard"))
    for step in range(steps):
        near = [F.col("shard")]
        for level in range(LEVELS):
            ring = F.shiftright("shard", level * PATH_BITS).bitwiseAND(F.lit((1 << PATH_BITS) - 1).cast("long"))
            one = F.lit(1 << (level * PATH_BITS)).cast("long")
            near += [F.when(ring > 0, F.col("shard") - one), F.when(ring < BLOCK_BITS, F.col("shard") + one)]
        out = out.select("fingerprint", F.explode(F.array_compact(F.array(*near))).alias("shard"))
        out = out.distinct() if step else out
    return out


def _join_near(shard: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of the same shard, as few as keep what is connected so.

    Compares all pairs of a shard: each row with the row ``k`` places on, for growing
    ``k``, while any shard is that long. Found pairs are merged at once, so a dense shard
    gives at most one link a row.
    """
    top = np.arange(len(prints))
    here, k = top, 1
    while True:
        here = here[here + k < len(prints)]
        here = here[shard[here] == shard[here + k]]
        if not len(here):
            break
        near = here[np.bitwise_count((prints[here] ^ prints[here + k]).view("u8")) <= max_bits]
        a, b = top[near], top[near + k]
        while (apart := a != b).any():
            a, b = a[apart], b[apart]
            np.minimum.at(top, np.maximum(a, b), np.minimum(a, b))
            while (top[top] != top).any():
                top = top[top]
            a, b = top[a], top[b]
        k += 1
    linked = np.flatnonzero(top != np.arange(len(prints)))
    return prints[linked], prints[top[linked]]


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``src, dst`` links that connect all distinct fingerprints within ``max_bits`` bits.

    Every pair within ``max_bits`` is connected by the links, directly or through others
    that are within ``max_bits`` of each other; not every such pair is a row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, prints = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            shard = np.concatenate([shard, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            last = np.searchsorted(shard, shard[-1]) if len(shard) else 0  # the last shard may go on
            yield pa.RecordBatch.from_arrays([*map(pa.array, _join_near(shard[:last], prints[:last], max_bits))], ["src", "dst"])
            shard, prints = shard[last:], prints[last:]
        yield pa.RecordBatch.from_arrays([*map(pa.array, _join_near(shard, prints, max_bits))], ["src", "dst"])

    sharded = _shards(prints.select("fingerprint").distinct(), (max_bits + 1) // 2)
    return (sharded.select("shard", "fingerprint").repartition("shard").sortWithinPartitions("shard", "fingerprint")
            .mapInArrow(run, "src long, dst long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reached over links between fingerprints
    that differ in at most ``max_bits`` bits, the document's own included. Documents
    without words have fingerprint 0 and link like any other. Repeated rows stay repeated
    in the result; rows without a ``doc_id`` take part and get their group's id, which is
    null where no row of the group has one.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = stored(near_links(first, max_bits), "near-links")
    group = connected_components(links).select(F.col("v").alias("fingerprint"), "label")
    named = first.join(group, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label"))
    component = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    of_print = named.join(component, "label").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest ``doc_id``.

    Columns stay as they are. A repeated row counts as a copy, so one row stays. Rows
    without a ``doc_id`` are copies if their group has a row with one; else all stay.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    out = docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")
    return out.where("doc_id is null").unionByName(out.where("doc_id is not null").dropDuplicates(["doc_id"]))
