"""Documents packed into as few training sequences of a fixed length as possible.

All pieces of one length are alike, so the packing is worked out on the counts of pieces per
length: at most as many numbers as a sequence has tokens, whatever the size of the corpus.

1. The long pieces are sorted by length and put into groups of equal size, and each is rounded
   up to the longest of its group (linear grouping).
2. With so few sizes left, the best mixes of sizes for a sequence, and how often to use each,
   follow from a linear program, whose columns are found by solving knapsack problems.
3. The real pieces take the places of their group in order of length.
4. What is left over, and the short pieces, go one length after the other, longest first,
   where they leave the least room (best fit).

Sequences with the same contents stay together as one entry with a count, so the result is a
short table too: "pieces number r to r + n of length l go to sequences s to s + n at offset o".
Every piece finds its place there by its number.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txsentry.llm.encoding import encoder, slices
from txsentry.llm.storage import stored

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces over this share of a sequence are grouped, into so many groups. Shorter ones fill what is left.
LARGE_SHARE = 1 / 3
GROUPS = 24


def token_pieces(docs: DataFrame, vocabulary: str, most: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """``doc_id, piece, start, length, tokens`` and ``task, nth``: every document's ids in pieces of up to ``most``.

    Only longer documents are cut. ``tokens`` holds the ids as little-endian unsigned 32-bit
    integers. ``nth`` counts the pieces of equal length within ``task``. A null text is empty
    and has just the end id; repeated rows stay repeated.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen, task = encoder(vocabulary).encode, np.zeros(most + 1, "i8"), TaskContext.get().partitionId()
        for part in chain.from_iterable(slices(b, 1) for b in batches):
            ends, ids = encode(part.column(1), end_id)
            sizes = np.diff(ends)
            count = -(-sizes // most)
            doc = np.repeat(np.arange(len(part)), count)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            length = np.minimum(sizes[doc] - piece * most, most)
            order = np.argsort(length, kind="stable")
            sorted_lengths = length[order]
            nth = np.empty(len(doc), "i8")
            nth[order] = seen[sorted_lengths] + np.arange(len(doc)) - np.searchsorted(sorted_lengths, sorted_lengths)
            seen += np.bincount(length, minlength=most + 1)
            buffers = [None, pa.py_buffer((4 * np.append(ends[doc] + piece * most, ends[-1])).astype("i4")), pa.py_buffer(ids)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(doc)), pa.array(piece.astype("i4")), pa.array(piece * most), pa.array(length),
                 pa.Array.from_buffers(pa.binary(), len(doc), buffers), pa.array(np.full(len(doc), task, "i4")), pa.array(nth)],
                ["doc_id", "piece", "start", "length", "tokens", "task", "nth"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, tokens binary, task int, nth long")


def _best_mix(sizes: list[int], worth: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable mix of sizes that fits into ``room``, each size any number of times."""
    value, last = np.zeros(room + 1), np.full(room + 1, -1)
    for i, size in enumerate(sizes):
        for low in range(size, room + 1, size):  # within a stretch of one size no place depends on another
            high = min(low + size, room + 1)
            more = value[low - size:high - size] + worth[i]
            better = more > value[low:high] + 1e-12
            value[low:high][better] = more[better]
            last[low:high][better] = i
    mix, left = np.zeros(len(sizes), int), room
    while left > 0 and last[left] >= 0:
        mix[last[left]] += 1
        left -= sizes[last[left]]
    return value[room], mix


def best_mixes(sizes: list[int], counts: list[int], room: int) -> list[tuple[np.ndarray, int]]:
    """Mixes of few sizes and how often to use each, so that few sequences hold all pieces.

    Solves the linear program by adding one mix at a time while one improves it, and rounds
    the uses down; under one sequence per size is left over.
    """
    mixes = np.diag([room // s for s in sizes]).astype(float)
    for _ in range(50 * len(sizes)):
        inverse = np.linalg.inv(mixes)
        value, mix = _best_mix(sizes, np.maximum(inverse.sum(axis=0), 0), room)
        if value <= 1 + 1e-7:
            break
        uses, change = inverse @ counts, inverse @ mix
        leaves = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf).argmin()
        mixes[:, leaves] = mix
    uses = np.floor(np.maximum(np.linalg.inv(mixes) @ counts, 0) + 1e-7).astype(int)
    return [(mixes[:, i].astype(int), int(n)) for i, n in enumerate(uses) if n]


def plan_sequences(counts: dict[int, int], room: int = SEQUENCE_TOKENS, groups: int = GROUPS) -> pd.DataFrame:
    """``length, first, n, sequence, offset``: where the pieces of each length go.

    Piece number ``first + i`` of a length lies in sequence ``sequence + i`` at ``offset``, for
    each i below ``n``. ``counts`` has the number of pieces of each length.
    """
    rows: list[tuple[int, int, int, int, int]] = []
    used = dict.fromkeys(counts, 0)
    sequences = 0
    open_bins: dict[int, list[tuple[int, int]]] = {}  # free room: (first sequence, how many)
    free: list[int] = []

    def leave(gap: int, first: int, n: int) -> None:
        if gap:
            if gap not in open_bins:
                open_bins[gap] = []
                insort(free, gap)
            open_bins[gap].append((first, n))

    def put(length: int, n: int, sequence: int, offset: int) -> None:
        rows.append((length, used[length], n, sequence, offset))
        used[length] += n

    large = sorted((l for l in counts if l > LARGE_SHARE * room and counts[l]), reverse=True)
    total = sum(counts[l] for l in large)
    if total:
        # groups as runs of (length, number), longest first; the first length is what all are rounded to
        size = 0 if len(large) <= groups else -(-total // groups)  # few lengths need no rounding: a group each
        grouped, room_left = [], 0
        for length in large:
            n = counts[length]
            while n:
                if not room_left:
                    grouped.append([])
                    room_left = size or n
                take = min(n, room_left)
                grouped[-1].append([length, take])
                n, room_left = n - take, room_left - take
        by_size: dict[int, list[list[int]]] = {}
        for runs in grouped:
            by_size.setdefault(runs[0][0], []).extend(runs)
        sizes = list(by_size)
        for mix, uses in best_mixes(sizes, [sum(n for _, n in by_size[s]) for s in sizes], room):
            places = [by_size[size] for size, many in zip(sizes, mix, strict=True) for _ in range(many)]
            while uses:  # sequences whose places get pieces of the same lengths
                heads: list[list[int]] = []
                asked: dict[int, int] = {}
                for runs in places:
                    heads.append(runs[0])
                    asked[id(runs[0])] = asked.get(id(runs[0]), 0) + 1
                n = min(uses, *(head[1] // asked[id(head)] for head in heads))
                if n:
                    taken = [head[0] for head in heads]
                    for head in heads:
                        head[1] -= n
                else:  # a run ends within a sequence: fill this one piece by piece
                    n, taken = 1, []
                    for runs in places:
                        while runs and not runs[0][1]:
                            runs.pop(0)
                        if runs:
                            taken.append(runs[0][0])
                            runs[0][1] -= 1
                for runs in by_size.values():
                    while runs and not runs[0][1]:
                        runs.pop(0)
                offset = 0
                for length in taken:
                    put(length, n, sequences, offset)
                    offset += length
                leave(room - offset, sequences, n)
                sequences, uses = sequences + n, uses - n
                if any(not runs for runs in places):
                    break
    for length in sorted(counts, reverse=True):
        left = counts[length] - used[length]
        while left:
            at = bisect_left(free, length)
            if at == len(free):  # as many of this length in each new sequence as fit
                each = min(room // length, left)
                n = left // each
                for i in range(each):
                    put(length, n, sequences, i * length)
                leave(room - each * length, sequences, n)
                sequences, left = sequences + n, left - n * each
                continue
            gap = free[at]
            first, many = open_bins[gap].pop()
            each = min(gap // length, left)
            n = min(many, left // each)
            for i in range(each):
                put(length, n, first, room - gap + i * length)
            if many > n:
                open_bins[gap].append((first + n, many - n))
            if not open_bins[gap]:
                del open_bins[gap]
                free.pop(at)
            leave(gap - each * length, first, n)
            left -= n * each
    return pd.DataFrame(rows, columns=["length", "first", "n", "sequence", "offset"], dtype="int64")


def place_pieces(pieces: DataFrame, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """The rows of ``pieces`` with ``sequence_id`` and ``offset`` in place of ``task`` and ``nth``.

    ``pieces`` must be a stored table with ``length, task, nth`` as ``token_pieces`` has them;
    further columns are kept.
    """
    spark = pieces.sparkSession
    counts = stored(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    # one number for each length that occurs, so at most ``room`` of them
    plan = plan_sequences({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, room)
    plan = plan.sort_values(["length", "first"])
    shared = spark.sparkContext.broadcast({c: plan[c].to_numpy() for c in plan})
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    before = counts.select("length", "task", F.coalesce(earlier, F.lit(0)).alias("_before"))
    numbered = pieces.join(before, ["length", "task"]).withColumn("_number", F.col("_before") + F.col("nth"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        plan = shared.value
        span = int(plan["first"].max()) + 1 + int(plan["n"].max())
        at = np.searchsorted(plan["length"] * span + plan["first"], length.to_numpy() * span + number.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": plan["sequence"][at] + number.to_numpy() - plan["first"][at], "offset": plan["offset"][at]})

    kept = [c for c in pieces.columns if c not in ("task", "nth")]
    return numbered.withColumn("_place", place("length", "_number")).select(*kept, "_place.sequence_id", "_place.offset")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """``sequence_id, tokens``: the ids of each sequence, from placed pieces with their ``tokens``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts.tokens", F.lit(b""), lambda a, x: F.concat(a, x)).alias("tokens"))
