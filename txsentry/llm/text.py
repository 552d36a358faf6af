"""Text rules that the corpus operators share.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. ``bytes.split()`` cuts at exactly these six, while ``str.split()``
also cuts at other Unicode spaces, so word work in Python runs on UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

SPACES = " \t\n\x0b\x0c\r"


def map_text(docs: DataFrame, row: Callable[[bytes], tuple], schema: str, *, keep: str = "doc_id") -> DataFrame:
    """One output row per document: ``keep`` and what ``row`` makes of the text's UTF-8 bytes.

    A null text counts as empty. ``schema`` names and types the columns that ``row``
    returns. Runs over Arrow batches, holding one batch of texts at a time.
    """
    kept = docs.schema[keep]
    out = docs.select(keep).limit(0).schema
    for field in schema.split(","):
        out = out.add(*field.split())
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary() if batch.column(1).type == pa.string() else pa.large_binary())
            rows = [row(text.as_py() or b"") for text in texts]
            columns = list(zip(*rows, strict=True)) or [[]] * (len(arrow) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(arrow.field(0).type), *(pa.array(c, f.type) for c, f in zip(columns, list(arrow)[1:], strict=True))],
                schema=arrow)

    return docs.select(kept.name, "text").mapInArrow(run, out)
