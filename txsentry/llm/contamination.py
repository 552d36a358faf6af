"""Benchmark decontamination: rare n-gram seeds, then Smith-Waterman alignment.

A bitmap of fixed size marks the n-grams of all test items. One pass over the texts keeps
the passages around marked n-grams, and counts how often the items' words occur; these
passages meet the items they share a seed with by an equi-join, and each pair is aligned word
by word. Copies with changed, added or left-out words keep most of their score.

A word counts by its information, the binary logarithm of its rarity in the texts. So "is the
capital of" alone is no copy of a question about a capital, whose name is what tells it. A match
of no more information than some stretch of so large a corpus has by chance is no copy either.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txsentry.llm.storage import stored

#: Words of a seed, by the least words of an item. An edit leaves only short runs of a short item.
SEED_WORDS = {12: 4, 9: 3, 2: 2, 1: 1}
BITMAP_BITS = 24
#: Items that may share an n-gram for it to count as rare.
RARE_ITEMS = 3
#: Alignment: what a replaced, left-out or added word costs, as a share of a matched one.
REPLACED, GAP = -0.5, -0.5
LEAST_SHARE = 0.6
#: Items of up to 10 words ask for a share of at least 0.8, falling evenly to the usual one at 15 words.
SHORT_SHARE, SHORT_WORDS, FULL_WORDS = 0.8, 10, 15
#: Information that a match must have: chance gives about one match at the logarithm of the corpus's words,
#: and more tries with edits, so a quarter more and these bits are asked for.
CHANCE_FACTOR, SPARE_BITS = 1.25, 3
#: Words are counted by the last WORD_BITS bits of their hash.
WORD_BITS = 20

_MARKS = bytes(c for c in range(128) if not chr(c).isalnum())
_PLAIN = bytes.maketrans(_MARKS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(_MARKS) + b"abcdefghijklmnopqrstuvwxyz")


def plain_words(text: str | None) -> list[bytes]:
    """Words in lower case without ASCII punctuation."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


def seed_length(words: int, least_share: float) -> int:
    """Words of an item's seeds; no more than a copy at ``least_share`` has."""
    length = next((n for least, n in SEED_WORDS.items() if words >= least), 1)
    return max(1, min(length, math.ceil(least_share * words)))


def seed_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each run of ``n`` words, given by their codes."""
    if len(codes) < n:
        return np.empty(0, "<i8")
    codes = codes.astype("<u8")
    out = np.zeros(len(codes) - n + 1, "<u8")
    for i in range(n):
        out = (out ^ codes[i:len(codes) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out.view("<i8")


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view("<u8") >> np.uint64(64 - BITMAP_BITS)).astype("i8")


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), "u4", len(words))


def asked_share(words: int, least_share: float) -> float:
    """The share of its information that a copy of an item must have."""
    short = min(1.0, max(0.0, (FULL_WORDS - words) / (FULL_WORDS - SHORT_WORDS)))
    return max(least_share, least_share + short * (SHORT_SHARE - least_share))


def align(passage: np.ndarray, item: np.ndarray, weights: np.ndarray) -> float:
    """Best local alignment score of two sequences of word codes, each item word counting by its weight."""
    best, above = 0.0, np.zeros(len(passage) + 1)
    slope = -GAP * weights.mean() * np.arange(len(passage) + 1) if len(item) else above
    for word, weight in zip(item, weights, strict=True):
        row = np.maximum(above + GAP * weight, 0.0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, weight, REPLACED * weight))
        above = np.maximum.accumulate(row + slope) - slope  # left-out words of the passage, any number at once
        best = max(best, float(above.max()))
    return best


def _seeds(items: DataFrame, least_share: float) -> DataFrame:
    """``text_key, seed, length`` of the distinct item texts: their n-grams, without the most common ones.

    An item only loses n-grams that more than RARE_ITEMS items share, and fewer of them than an
    unbroken copy at ``least_share`` holds. So a long passage that many items share keeps seeds
    too, while common phrases bring no documents.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for key, text in zip(f["text_key"], f["text"], strict=True):
                words = plain_words(text)
                n = seed_length(len(words), least_share)
                seeds, places = np.unique(seed_hashes(word_codes(words), n), return_counts=True)
                yield pd.DataFrame({"text_key": key, "seed": seeds, "places": places, "length": n,
                                    "spare": math.ceil(least_share * len(words)) - n})

    seeds = items.mapInPandas(cut, "text_key long, seed long, places long, length int, spare long")
    shared = seeds.groupBy("seed").agg(F.count(F.lit(1)).alias("items"))
    # equally common ones in the order of their hashes, which spreads the kept ones over the item
    commonest = Window.partitionBy("text_key").orderBy(F.desc("items"), "seed").rowsBetween(Window.unboundedPreceding, 0)
    ranked = seeds.join(shared, "seed").withColumn("lost", F.sum("places").over(commonest))
    return ranked.where((F.col("items") <= RARE_ITEMS) | (F.col("lost") > F.col("spare"))).select("text_key", "seed", "length")


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``doc_id, item_id, share`` for each document and test item that it holds a copy of.

    ``share`` is the best alignment score over the item's own: 1 for a full copy, less for each
    word changed, by how rare the word is in ``docs``. Pairs under ``least_share`` are left
    out; short items ask for more (``asked_share``). An item with too little information to tell a
    copy from chance, such as a single word, is only found in a document that is nothing else.

    Case and ASCII punctuation don't count. Null or empty texts match nothing; equal items are
    each reported.
    """
    spark = docs.sparkSession
    named = benchmark.select("item_id", "text", F.xxhash64("text").alias("text_key")).where("text is not null")
    items = stored(named, "test-items")
    texts = items.groupBy("text_key").agg(F.first("text").alias("text"))
    seeds = stored(_seeds(texts, least_share), "test-seeds")
    slot = F.shiftrightunsigned("seed", 64 - BITMAP_BITS)
    marked = seeds.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast((shiftrightunsigned(seed, {64 - BITMAP_BITS}) & 63) as int))")).alias("bits"))
    longest = texts.agg(F.max(F.size(F.split("text", r"[^\p{L}\p{N}]+")))).first()[0] or 0
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), "<i8")  # 2 MB, however many items there are
    for at, bits in marked.collect():
        bitmap[at] = bits
    lengths = sorted(r.length for r in seeds.select("length").distinct().collect())
    shared = spark.sparkContext.broadcast(np.unpackbits(bitmap.view("u1"), bitorder="little").view(bool))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def slots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            codes = [word_codes(plain_words(text)) % (1 << WORD_BITS) for text in f["text"]]
            yield pd.DataFrame({"slot": np.unique(np.concatenate([np.zeros(0, "u4"), *codes])).astype("i4")})

    # the slots of the items' words, 2^20 at most
    asked = np.array([r.slot for r in texts.select("text").mapInPandas(slots, "slot int").distinct().collect()], "i8")
    names = ["doc_id", "passage", "seeds", "whole", "slots", "counts"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, doc_type = shared.value, np.zeros(1 << WORD_BITS, "i8"), None
        total = 0
        for batch in batches:
            rows, codes, doc_type = [], [np.zeros(0, "u4")], batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = plain_words(text.as_py())
                code = word_codes(words)
                codes.append(code)
                runs = [seed_hashes(code, n) if n > 1 or len(words) == 1 else np.empty(0, "<i8") for n in lengths]
                marks = [np.flatnonzero(known[_slots(seeds)]) for seeds in runs]
                if not any(map(len, marks)):
                    continue
                hits = np.concatenate(marks)
                order = np.argsort(hits, kind="stable")
                hits, seeds = hits[order], np.concatenate([r[m] for r, m in zip(runs, marks, strict=True)])[order]
                cuts = np.flatnonzero(np.diff(hits) > longest) + 1
                for near, found in zip(np.split(hits, cuts), np.split(seeds, cuts), strict=True):
                    part = words[max(0, near[0] - longest):near[-1] + lengths[-1] + longest]
                    rows.append((doc_id, b" ".join(part), np.unique(found), len(part) == len(words)))
            every = np.concatenate(codes) % (1 << WORD_BITS)
            counts += np.bincount(every, minlength=len(counts))
            total += len(every)
            ids, parts, met, whole = zip(*rows, strict=True) if rows else ((), (), (), ())
            none = pa.nulls(len(rows), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(ids, doc_type), pa.array(parts, pa.binary()), pa.array(met, pa.list_(pa.int64())),
                                              pa.array(whole, pa.bool_()), none, none], names)
        if doc_type is not None:  # how often the items' words occurred, and all words as number -1
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, doc_type), pa.nulls(1, pa.binary()), pa.nulls(1, pa.list_(pa.int64())), pa.nulls(1, pa.bool_()),
                 pa.array([[-1, *asked]], pa.list_(pa.int64())), pa.array([[total, *counts[asked]]], pa.list_(pa.int64()))], names)

    scanned = stored(docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, passage binary, seeds array<long>, whole boolean, slots array<long>, counts array<long>"), "passages")
    occurred = scanned.where("slots is not null").select(F.explode(F.arrays_zip("slots", "counts")).alias("w")).groupBy("w.slots").agg(F.sum("w.counts").alias("n"))
    often = {r.slots: r.n for r in occurred.collect()}
    total = max(1, often.pop(-1, 0))
    bits = np.zeros(1 << WORD_BITS, "f4")
    bits[asked] = np.log2((total + 1) / np.maximum([often.get(s, 0) for s in asked.tolist()], 0.5))
    information, least_bits = spark.sparkContext.broadcast(bits), CHANCE_FACTOR * math.log2(total) + SPARE_BITS
    passages = scanned.where("slots is null").select("doc_id", "passage", "seeds", "whole", F.xxhash64("passage", "whole").alias("passage_key"))
    pairs = (passages.select("passage_key", F.explode("seeds").alias("seed")).join(seeds, "seed")
             .select("passage_key", "text_key").distinct())
    once = passages.groupBy("passage_key").agg(F.first("passage").alias("passage"), F.first("whole").alias("whole"))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            shares = []
            for passage, text, whole in zip(f["passage"], f["text"], f["whole"], strict=True):
                words = plain_words(text)
                item = word_codes(words)
                weights = np.maximum(information.value[item % (1 << WORD_BITS)].astype(float), 0.01)
                found = align(word_codes(passage.split()), item, weights)
                share = round(found / weights.sum(), 6)
                copied = share >= asked_share(len(words), least_share) and found >= least_bits
                shares.append(share if copied else 1.0 if whole and passage.split() == words else 0.0)
            f["share"] = shares
            yield f.loc[f["share"] > 0, ["passage_key", "text_key", "share"]]

    scored = pairs.join(once, "passage_key").join(texts, "text_key").select("passage_key", "text_key", "passage", "whole", "text") \
        .mapInPandas(score, "passage_key long, text_key long, share double")
    return (passages.select("doc_id", "passage_key").join(scored, "passage_key").join(items.select("item_id", "text_key"), "text_key")
            .groupBy("doc_id", "item_id").agg(F.max("share").alias("share")))


def keep_clean(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no copy of a test item, columns unchanged."""
    leaks = find_leaks(docs, benchmark, **options).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["_leaked"]), "left_anti")
