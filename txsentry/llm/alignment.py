"""Two tokenizers compared: which of their tokens cover the same bytes of a text.

Both tokenizers say where their tokens lie: the first one in characters, the second one in bytes.
Those spans are coarse. Tokens that share a character have the same span or none, so their places
follow from the bytes that they stand for. The byte offsets where tokens of both end cut a text
into groups; tokens are linked where their bytes overlap.

A link's count is the number of documents that hold it. Documents are worked on in blocks. Each
block adds up its own links first and later gets back the counts of just those.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from txsentry.llm.encoding import slices
from txsentry.llm.storage import stored
from txsentry.llm.units import UnitCache, joined

SECOND = "piece_bpe_32k.model"
SPACE = "▁"
#: Text aligned at a time, which takes about 50 times its size, and units kept for each tokenizer.
SLICE_BYTES, CACHED_UNITS = 4 << 20, 250_000
#: Units that can be encoded together, one a line.
LINE = re.compile(r" ?\S+")


def refined(begins: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends: as its span says if that is as long as its bytes, else that many bytes after the last one."""
    total = np.cumsum(sizes)
    sure = np.maximum.accumulate(np.where(ends - begins == sizes, np.arange(1, len(sizes) + 1), 0))
    return total + np.append(0, ends - total)[sure]


class Spans(UnitCache):
    """Tokens of units as ``size << 32 | id``, with the size in bytes.

    A unit whose tokens don't spell it gets tokens of size 0, so a text that has one is told by
    its length.
    """

    def __init__(self, spelled: list[bytes], line_feed: int):
        super().__init__(CACHED_UNITS)
        self.spelled, self.sizes, self.line_feed = pa.array(spelled, pa.large_binary()), np.array([*map(len, spelled)]), line_feed

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, begins and ends in bytes of a text's tokens, without a space put before it."""
        raise NotImplementedError

    def read(self, units: list[str]) -> list[bytes]:
        text = "\n".join(units)
        ids, begins, ends = self.tokens(text)
        ends = refined(begins, ends, self.sizes[ids])
        right = joined(self.spelled, ids)[0].tobytes() == text.encode()
        if not right and len(units) > 1:
            return [self.read([unit])[0] for unit in units]
        codes = (np.diff(ends, prepend=0) if right else 0 * ends) << 32 | ids
        cuts = np.flatnonzero(ids == self.line_feed) if len(units) > 1 else []
        return [codes[a:b].tobytes() for a, b in zip([0, *(c + 1 for c in cuts)], [*cuts, len(ids)], strict=True)]

    def learn(self, units: list[bytes]) -> list[bytes]:
        texts = [u.decode() for u in units]
        lines = [i for i, text in enumerate(texts) if LINE.fullmatch(text)]
        found: list = [None] * len(texts)
        for at in range(0, len(lines), 1000):
            for i, codes in zip(lines[at:at + 1000], self.read([texts[i] for i in lines[at:at + 1000]]), strict=True):
                found[i] = codes
        return [self.read([text])[0] if codes is None else codes for text, codes in zip(texts, found, strict=True)]


class ByteLevelSpans(Spans):
    """Tokens of a byte-level ``tokenizers`` vocabulary, special tokens read as text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # such vocabularies write printable bytes as themselves and the others as the characters from 256 on
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
        spelled = [bytes(letters.get(c, 0) for c in self.tokenizer.id_to_token(i)) for i in range(self.tokenizer.get_vocab_size())]
        super().__init__(spelled, self.tokenizer.encode("\n").ids[0])

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = self.tokenizer.encode(text, add_special_tokens=False)
        spans = np.array(found.offsets)
        if not text.isascii():
            data = np.frombuffer(text.encode(), "u1")
            spans = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))[spans]
        return np.array(found.ids), spans[:, 0], spans[:, 1]


class PieceSpans(Spans):
    """Tokens of a ``sentencepiece`` model with byte fallback."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.model = SentencePieceProcessor(model_proto=file.read())
        pieces = [(self.model.id_to_piece(i), self.model.is_byte(i)) for i in range(self.model.get_piece_size())]
        super().__init__([bytes([int(p[1:-1], 16)]) if byte else p.replace(SPACE, " ").encode() for p, byte in pieces],
                         self.model.piece_to_id("<0x0A>"))

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # the model puts a space before the text; a line feed after that never joins what follows
        pieces = self.model.encode("\n" + text, return_type="proto").pieces[2:]
        ids, begins, ends = np.array([(p.id, p.begin, p.end) for p in pieces]).T
        return ids, begins - 1, ends - 1


@lru_cache(maxsize=1)
def tokenizers(first: str, second: str) -> tuple[Spans, Spans, pa.Array]:
    """Both tokenizers, once per Python worker, and how each token is written in a list of groups."""
    a, b = ByteLevelSpans(first), PieceSpans(second)
    written = [b"%d%s" % (i, mark) for spans, last in ((a, b"|"), (b, b";")) for i in range(len(spans.sizes)) for mark in (b",", last)]
    return a, b, pa.array(written, pa.large_binary())


def align_texts(texts: pa.Array, a: Spans, b: Spans, written: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Counts and digest of each text's groups, its links as ``first id * ids of b + second id``, and where each text's links end.

    A null or empty text, or one that a tokenizer's tokens don't spell, has no tokens.
    """
    used = pc.fill_null(pc.greater(pc.binary_length(texts), 0), False).to_numpy(zero_copy_only=False)
    spaced = pc.if_else(pa.array(used), pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), ""), pa.scalar("", texts.type))
    size = pc.binary_length(spaced).to_numpy().astype("i8")
    sides = []
    for spans in (a, b):
        ends, values = spans.look_up(spaced)
        codes, ends = values.view("i8"), ends // 8
        length = np.append(0, np.cumsum(codes >> 32))
        used = used & (length[ends[1:]] - length[ends[:-1]] == size)
        sides.append((codes, np.diff(ends)))
    size = np.where(used, size, 0)
    (a_ids, a_ends), (b_ids, b_ends) = (
        (codes & 0xFFFFFFFF, np.cumsum(codes >> 32)) for codes in (c[np.repeat(used, n)] for c, n in sides))

    text_ends = np.cumsum(size)
    at_a, at_b = np.zeros(text_ends[-1] + 1 if len(size) else 1, bool), np.zeros(text_ends[-1] + 1 if len(size) else 1, bool)
    at_a[a_ends], at_b[b_ends] = True, True
    link_ends = np.flatnonzero(at_a | at_b)  # between two neighbouring cuts lies one pair of tokens
    at_a, at_b = at_a[link_ends], at_b[link_ends]
    a_of, b_of = np.cumsum(at_a) - at_a, np.cumsum(at_b) - at_b
    links = a_ids[a_of] * len(b.sizes) + b_ids[b_of]

    both = np.flatnonzero(at_a & at_b)
    last_a, last_b, group_ends = a_of[both], b_of[both], link_ends[both]  # last tokens of each group
    # groups written one after the other: their tokens of a, then those of b
    group_a, group_b = (np.repeat(np.arange(len(both)), np.diff(last, prepend=-1)) for last in (last_a, last_b))
    ends_group_a, ends_group_b = np.zeros(len(a_ids), bool), np.zeros(len(b_ids), bool)
    ends_group_a[last_a], ends_group_b[last_b] = True, True
    order = np.empty(len(a_ids) + len(b_ids), "i8")
    order[np.arange(len(a_ids)) + np.append(-1, last_b)[group_a] + 1] = 2 * a_ids + ends_group_a
    order[np.arange(len(b_ids)) + last_a[group_b] + 1] = 2 * (len(a.sizes) + b_ids) + ends_group_b
    text, starts = joined(written, order)

    def until(ends: np.ndarray) -> np.ndarray:
        return np.searchsorted(ends, text_ends, side="right")

    n_a, n_b, n_groups, n_links = (np.diff(until(ends), prepend=0) for ends in (a_ends, b_ends, group_ends, link_ends))
    cuts, view = starts[np.append(0, np.cumsum(n_a + n_b))].tolist(), memoryview(text)
    digests = [hashlib.sha256(view[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(cuts, cuts[1:], strict=False)]
    return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups_sha256": np.array(digests, object)}, links, until(link_ends)


def _aligned(docs: DataFrame, first: str, second: str) -> DataFrame:
    """One row per document, with its distinct links as places in its block's list, and one row per block with that list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, written = tokenizers(first, second)
        block = TaskContext.get().partitionId() << 32
        for part in chain.from_iterable(slices(x, 1, SLICE_BYTES) for x in batches):
            facts, links, ends = align_texts(part.column(1), a, b, written)
            listed = pa.array(links).dictionary_encode()
            pairs, n = listed.dictionary, max(1, len(listed.dictionary))
            held = np.repeat(np.arange(len(part)), np.diff(ends, prepend=0)) * n + listed.indices.to_numpy()
            held, times = np.unique(held, return_counts=True)
            cuts, none = np.append(0, np.searchsorted(held, n * np.arange(1, len(part) + 1))).astype("i4"), pa.nulls(len(part))
            yield pa.RecordBatch.from_pydict(
                {"block": np.full(len(part), block), "doc_id": part.column(0), **facts,
                 "places": pa.ListArray.from_arrays(cuts, (held % n).astype("i4")), "times": pa.ListArray.from_arrays(cuts, times.astype("i4")),
                 "pairs": none, "documents": none}, schema=arrow)
            yield pa.RecordBatch.from_pylist(
                [{"block": block, "pairs": pairs.to_numpy(), "documents": np.bincount(held % n, minlength=len(pairs))}], schema=arrow)
            block += 1

    schema = docs.select(F.lit(0).cast("long").alias("block"), "doc_id").schema
    for field in T.StructType.fromDDL("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                                      "places array<int>, times array<int>, pairs array<long>, documents array<long>"):
        schema = schema.add(field)
    arrow = to_arrow_schema(schema)
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def align_tokens(docs: DataFrame, first: str, second: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` of every document.

    ``n_a`` and ``n_b`` count the tokens of the vocabulary files ``first`` (``tokenizers``, byte-level)
    and ``second`` (``sentencepiece``) in the text with a space before it, ``n_links`` the pairs of
    tokens whose bytes overlap. A link's count is the number of documents that hold a link between
    the same two ids; ``count_sum`` adds them up, and ``n_best`` counts the links that are the most
    common ones of their first id. ``groups_sha256`` is the digest of the groups, written as
    ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that the tokens don't spell (the second model writes a space as
    a character of its own, which a text may hold), have no tokens: zeros and an empty digest.
    Repeated rows stay repeated and count as documents of their own.
    """
    rows = stored(_aligned(docs, first, second), "aligned")
    listed = rows.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "link")) \
        .select("block", "place", F.col("link.pairs").alias("pair"), F.col("link.documents").alias("documents"))
    ids = SentencePieceProcessor(model_file=second).get_piece_size()
    counts = listed.groupBy("pair").agg(F.sum("documents").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.floor(F.col("pair") / ids)))
    counts = counts.withColumn("best", (F.col("n") == most).cast("long"))
    answers = listed.select("block", "place", "pair").join(counts, "pair").select(F.col("block").alias("of"), "place", "n", "best")

    def add_up(group: pa.Table, answer: pa.Table) -> pa.Table:
        n, best = np.zeros((2, answer.num_rows), "i8")
        place = answer["place"].to_numpy()
        n[place], best[place] = answer["n"].to_numpy(), answer["best"].to_numpy()
        places, times = (group[c].combine_chunks() for c in ("places", "times"))
        at, many, cuts = places.flatten().to_numpy(), times.flatten().to_numpy(), np.append(0, np.cumsum(pc.list_value_length(places).to_numpy()))
        sums = [np.append(0, np.cumsum(value[at] * many))[cuts] for value in (best, n)]
        out = group.drop_columns(["block", "places", "times"])
        return out.append_column("n_best", pa.array(np.diff(sums[0]))).append_column("count_sum", pa.array(np.diff(sums[1])))

    found = rows.where("pairs is null").drop("pairs", "documents")
    schema = found.drop("block", "places", "times").schema.add("n_best", "long").add("count_sum", "long")
    summed = found.groupBy("block").cogroup(answers.groupBy("of")).applyInArrow(add_up, schema)
    return summed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
