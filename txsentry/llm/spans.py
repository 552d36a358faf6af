"""Places of pattern matches in texts, as column expressions.

Spark returns the matches of a pattern and the text between them, but not where they lie.
Their lengths, added up in order, give the places. Everything stays inside the row: no
Python and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths are added up in blocks, so that the work grows with the matches, not their square.
BLOCK = 256
#: Characters before and after a match that count as its context.
CONTEXT_CHARS = 40


def running_sums(values: Column) -> Column:
    """Array of the sums of an array's first 1, 2, ... values. ``values`` should be a plain column."""
    def add(state: Column, value: Column) -> Column:
        total = state["total"] + value
        return F.struct(F.concat(state["sums"], F.array(total)).alias("sums"), total.alias("total"))

    def add_block(state: Column, at: Column) -> Column:
        start = F.struct(F.array().cast("array<bigint>").alias("sums"), state["total"].alias("total"))
        block = F.aggregate(F.slice(values, at + 1, BLOCK), start, add)
        return F.struct(F.concat(state["blocks"], F.array(block["sums"])).alias("blocks"), block["total"].alias("total"))

    nothing = F.struct(F.array().cast("array<array<bigint>>").alias("blocks"), F.lit(0).cast("bigint").alias("total"))
    return F.flatten(F.aggregate(F.sequence(F.lit(0), F.size(values) - 1, F.lit(BLOCK)), nothing, add_block)["blocks"])


def with_matches(df: DataFrame, patterns: dict[str, tuple[str, str | None]], text: str = "text") -> DataFrame:
    """Add a column per pattern: array of ``start, end, value, before, after`` in the order of the text.

    ``patterns``: column name to the pattern and a literal that every match holds, or None;
    texts without the literal are not searched. Places count code points, the end is
    exclusive. ``before`` and ``after`` are the nearest characters up to the next match. A
    null text has no matches.
    """
    whole = F.col(text)
    nothing = F.array().cast("array<string>")
    hits, gaps = {}, {}
    for name, (pattern, literal) in patterns.items():
        there = whole.isNotNull() if literal is None else F.coalesce(F.contains(whole, F.lit(literal)), F.lit(False))
        hits[f"_{name}"] = F.when(there, F.regexp_extract_all(whole, F.lit(pattern), F.lit(0))).otherwise(nothing)
        gaps[f"_{name}_gaps"] = F.when(F.size(f"_{name}") > 0, F.split(whole, pattern, -1)).otherwise(nothing)
    df = df.withColumns(hits).withColumns(gaps)
    # lengths and ends are columns of their own: inside a lambda they'd be computed for each element
    sizes = {f"_{name}_sizes": F.zip_with(f"_{name}", F.slice(f"_{name}_gaps", 1, F.size(f"_{name}")),
                                          lambda m, g: (F.length(m) + F.length(g)).cast("bigint")) for name in patterns}
    ends = {f"_{name}_ends": F.when(F.size(f"_{name}_sizes") > 0, running_sums(F.col(f"_{name}_sizes")))
            .otherwise(F.array().cast("array<bigint>")) for name in patterns}
    df = df.withColumns(sizes).withColumns(ends)
    out = {name: _places(f"_{name}") for name in patterns}
    return df.withColumns(out).drop(*hits, *gaps, *sizes, *ends)


def _places(name: str) -> Column:
    gaps, matches = F.col(f"{name}_gaps"), F.arrays_zip(F.col(name).alias("value"), F.col(f"{name}_ends").alias("end"))
    return F.transform(matches, lambda m, i: F.struct(
        (m["end"] - F.length(m["value"])).alias("start"), m["end"].alias("end"), m["value"].alias("value"),
        F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(CONTEXT_CHARS)).alias("after")))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
