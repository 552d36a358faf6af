"""Token files: ORC tables of ids per document, and flat files without an index.

The ORC files hold the documents in ascending ``doc_id`` order. Their id lists are
run-length encoded; row indexes and Bloom filters on ``doc_id`` let a reader skip stripes
and row groups, and stripes are read in parallel.

Flat files are nothing but ids, two bytes each, with an end id after every document. Token
counts are read from them by a scan for the end id, block by block; a document that
runs over a block's edge is put together from the blocks' summaries.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txsentry.llm.encoding import END_ID, FLAT_END_ID, encoder, slices
from txsentry.llm.storage import stored

STRIPE_BYTES = 64 << 20
BLOCK_BYTES = 8 << 20


def _encoded(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """``doc_id, row, tokens``: ids of each whole text and the end id; ``row`` counts the rows of a partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, row = encoder(vocabulary).encode, 0
        for part in chain.from_iterable(slices(b, 1) for b in batches):
            ends, ids = encode(part.column(1), end_id)
            rows = pa.array(np.arange(row, row := row + len(part)))
            yield pa.RecordBatch.from_arrays([part.column(0), rows, pa.ListArray.from_arrays(ends.astype("i4"), ids.view("<i4"))],
                                             ["doc_id", "row", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, row long, tokens array<int>")


def write_orc(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Write the ids of all documents to ORC files at ``path``, in ascending ``doc_id`` order.

    A null text is empty and has just the end id. Rows without ``doc_id`` come first;
    repeated rows follow each other.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (_encoded(ordered, vocabulary, end_id).write.option("compression", "zstd")
     .option("orc.stripe.size", STRIPE_BYTES).option("orc.create.index", "true")
     .option("orc.row.index.stride", 1000).option("orc.bloom.filter.columns", "doc_id").orc(path))


def read_tokens(spark: SparkSession, path: str, doc_ids: list) -> DataFrame:
    """``doc_id, tokens`` of the named documents in ORC token files.

    The ids reach the reader, which passes over all stripes and row groups whose ranges or
    Bloom filters exclude them.
    """
    return spark.read.orc(path).where(F.col("doc_id").isin(doc_ids)).select("doc_id", "tokens")


def read_orc_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in ORC token files.

    ``start`` counts the ids of all documents before it, over all files; ``ids_crc32`` is
    the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ids, ends = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4"), lists.offsets.to_numpy()
            view = memoryview(ids).cast("B")
            sums = [zlib.crc32(view[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.diff(ends).astype("i8")), pa.array(sums, pa.int64())],
                ["doc_id", "row", "file", "n_tokens", "ids_crc32"])

    table = spark.read.orc(path)
    kind = table.schema["doc_id"].dataType.simpleString()
    rows = stored(table.select("doc_id", "row", F.col("_metadata.file_name").alias("file"), "tokens")
                  .mapInArrow(run, f"doc_id {kind}, row long, file string, n_tokens long, ids_crc32 long"), "token-index")
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("of_file"))
    earlier = F.sum("of_file").over(Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(earlier, F.lit(0)).alias("before"))  # names follow the order of ids
    within = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("within", F.coalesce(within, F.lit(0))).join(files, "file")
            .select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))


def write_flat(docs: DataFrame, path: str, vocabulary: str, end_id: int = FLAT_END_ID) -> None:
    """Write the ids of all documents to flat files at ``path``: two bytes an id, nothing else.

    Each task writes its documents in the order it reads them. Spark's text writer puts
    out the bytes as they are, with the end id as the separator after each row, so files
    of lost tasks are replaced as in any other table. Nothing but the end id tells the
    documents apart, so special tokens spelled out in a text are encoded as text, and a
    text that still has the end id among its ids is an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary, special_as_text=True).encode
        for part in chain.from_iterable(slices(b, 0) for b in batches):
            ends, ids = encode(part.column(0))
            if ids.size and ids.max() > 0xFFFF:
                raise ValueError("flat files hold ids up to 65535")
            if (ids == end_id).any():
                raise ValueError(f"id {end_id} occurs in a text and can't mark the end of documents")
            buffers = [None, pa.py_buffer((2 * ends).astype("i4")), pa.py_buffer(ids.astype("<u2"))]
            yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), len(part), buffers)], ["ids"])

    end = end_id.to_bytes(2, "little").decode("latin-1")
    (docs.select("text").mapInArrow(run, "ids binary").select(F.col("ids").cast("string"))
     .write.option("lineSep", end).option("encoding", "ISO-8859-1").text(path))


def count_flat(spark: SparkSession, path: str, end_id: int = FLAT_END_ID, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file, document, start, n_tokens, ended`` of every document in the flat files at ``path``.

    ``document`` counts from 0 in each file, ``start`` is the place of its first id and
    ``n_tokens`` includes the end id. Ids after a file's last end id are a document with
    ``ended`` false. A file without ids has no rows.
    """
    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pa.RecordBatch]:
        for batch in frames:
            for file, size, at in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, name = fs.FileSystem.from_uri(file.replace("file:/", "file:///", 1) if not file.startswith("file://") else file)
                with store.open_input_file(name) as f:
                    ids = np.frombuffer(f.read_at(min(block_bytes, size - at), at), "<u2")
                ends = np.flatnonzero(ids == end_id) + at // 2 + 1
                yield pa.RecordBatch.from_pylist(
                    [{"file": file, "block": at, "found": len(ends), "last_end": int(ends[-1]) if len(ends) else None,
                      "open_end": size // 2 if at + block_bytes >= size and ids[-1] != end_id else None, "ends": ends}],
                    schema=pa.schema([("file", pa.string()), ("block", pa.int64()), ("found", pa.int64()),
                                      ("last_end", pa.int64()), ("open_end", pa.int64()), ("ends", pa.list_(pa.int64()))]))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0").select("path", "length")
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_bytes))).alias("block"))
    scanned = stored(blocks.repartition("path", "block").mapInArrow(
        scan, "file string, block long, found long, last_end long, open_end long, ends array<long>"), "token-blocks")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = scanned.select("file", "block", F.coalesce(F.sum("found").over(before), F.lit(0)).alias("earlier"),
                             F.coalesce(F.last("last_end", ignorenulls=True).over(before), F.lit(0)).alias("since"))
    whole = F.concat("ends", F.array_compact(F.array("open_end")))
    rows = scanned.join(carried, ["file", "block"]).select(
        "file", "since", "earlier", "found", "ends", F.posexplode(whole).alias("nth", "end"))
    start = F.when(F.col("nth") == 0, F.col("since")).otherwise(F.col("ends")[F.col("nth") - 1])
    return rows.select("file", (F.col("earlier") + F.col("nth")).alias("document"), start.alias("start"),
                       (F.col("end") - start).alias("n_tokens"), (F.col("nth") < F.col("found")).alias("ended"))
