"""Language of web pages by Bayesian fusion of four kinds of evidence.

* the text: a naive Bayes model over character trigrams, trained on labelled documents;
* the language that the markup declares, trusted as far as it agrees with the texts;
* the address suffix and the host: the languages of their other pages, smoothed from the
  host to its suffix and from there to all pages.

The last three come from grouped sums of the texts' probabilities, so a host with very many
pages is added up in parts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txsentry.llm.storage import stored

BUCKETS = 1 << 14
#: Labelled documents per language that the text model is trained on.
TRAINING_DOCUMENTS = 500
#: Trigrams depend on each other; a text counts as at most so many independent ones.
TEXT_EVIDENCE = 30
#: Pages that a level's prior counts for in the level below it.
SMOOTHING = 5.0
#: What a page doesn't show. Scripts, styles and comments that never close go on to the end, so each byte is read once.
_HIDDEN = re.compile(rb"<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*>|&#?\w{1,32};", re.S | re.I)
_DECLARED = r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]{2,3})"


def trigrams(text: bytes) -> np.ndarray:
    """Bucket of each run of three bytes, in lower case and without digits and marks."""
    codes = np.frombuffer(b" " + b" ".join(re.findall(rb"[a-z\x80-\xff]+", text.lower())) + b" ", "u1").astype("u4")
    return (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B) + codes[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(18)


def train(labelled: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Languages and, for each, the log probability of every bucket.

    Uses up to ``per_language`` documents of each language, picked by a hash of their id.
    """
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.where("lang is not null and text is not null").select("doc_id", "lang").withColumn(
        "nth", F.row_number().over(pick)).where(F.col("nth") <= per_language).select("doc_id")
    # at most per_language ids a language, far less than the model itself; so the texts needn't be shuffled
    sample = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")

    def count(group: pd.DataFrame) -> pd.DataFrame:
        total = sum((np.bincount(trigrams(t.encode("utf-8", "replace")), minlength=BUCKETS) for t in group["text"] if t), np.zeros(BUCKETS, int))
        return pd.DataFrame({"lang": group["lang"].iloc[:1], "counts": [total]})

    rows = sorted(sample.groupBy("lang").applyInPandas(count, "lang string, counts array<long>").collect())
    counts = np.array([r.counts for r in rows], float).reshape(len(rows), BUCKETS) + 0.5
    return [r.lang for r in rows], np.log(counts / counts.sum(axis=1, keepdims=True))


def _smoothed(sums: list[Column], n: Column, above: list[Column]) -> list[Column]:
    return [(s + SMOOTHING * p) / (n + SMOOTHING) for s, p in zip(sums, above, strict=True)]


def identify(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """``page_id, lang, confidence, text_lang, declared`` of every page.

    Null or empty pages get the language that their markup, host and suffix suggest. A null
    url counts as one host; repeated rows stay repeated. Without labelled documents
    ``lang`` is null.
    """
    languages, weights = train(labelled)
    kind = pages.schema["page_id"].dataType.simpleString()
    found = pages.select(
        "page_id", "html", F.coalesce(F.lower(F.regexp_extract("html", _DECLARED, 1)), F.lit("")).alias("declared"),
        F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit("")).alias("host"))
    if not languages:
        return found.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("confidence"),
                            F.lit(None).cast("string").alias("text_lang"), "declared")
    names = [f"p{i}" for i in range(len(languages))]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likely = np.empty((len(batch), len(languages)))
            for i, html in enumerate(batch.column(1)):
                grams = trigrams(_HIDDEN.sub(b" ", (html.as_py() or "").encode("utf-8", "replace")))
                score = weights @ np.bincount(grams, minlength=BUCKETS) / max(len(grams), 1) * min(len(grams), TEXT_EVIDENCE)
                likely[i] = np.exp(score - score.max())
            likely /= likely.sum(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), batch.column(3), *map(pa.array, likely.T.copy())],
                                             ["page_id", "declared", "host", *names])

    rows = found.mapInArrow(read, f"page_id {kind}, declared string, host string, " + ", ".join(f"{p} double" for p in names))
    rows = stored(rows.withColumn("suffix", F.substring_index("host", ".", -1)), "page-evidence")
    total = rows.agg(F.count(F.lit(1)).alias("n"), *(F.sum(p).alias(p) for p in names)).first()
    overall = [((total[p] or 0.0) + 1) / (total["n"] + len(names)) for p in names]

    def sums(by: list[str], name: str) -> DataFrame:
        return rows.groupBy(*by).agg(F.count(F.lit(1)).alias(f"{name}_n"), *(F.sum(p).alias(f"{name}_{p}") for p in names))

    suffixes = sums(["suffix"], "suffix")
    suffixes = suffixes.select("suffix", *(c.alias(f"above_{p}") for p, c in zip(names, _smoothed(
        [F.col(f"suffix_{p}") for p in names], F.col("suffix_n"), [*map(F.lit, overall)]), strict=True)))
    hosts = sums(["suffix", "host"], "host").join(suffixes, "suffix")
    hosts = hosts.select("host", *(c.alias(f"prior_{p}") for p, c in zip(names, _smoothed(
        [F.col(f"host_{p}") for p in names], F.col("host_n"), [F.col(f"above_{p}") for p in names]), strict=True)))
    declared = sums(["declared"], "declared")
    declared = declared.select("declared", *((c / o).alias(f"said_{p}") for p, c, o in zip(names, _smoothed(
        [F.col(f"declared_{p}") for p in names], F.col("declared_n"), [*map(F.lit, overall)]), overall, strict=True)))
    def weighed(weight: Callable[[str], Column]) -> Column:
        return F.array(*(F.struct(weight(p).alias("weight"), F.lit(n).alias("lang")) for p, n in zip(names, languages, strict=True)))

    joint = rows.join(hosts, "host").join(declared, "declared").select(
        "page_id", "declared", F.array_max(weighed(F.col))["lang"].alias("text_lang"),
        weighed(lambda p: F.col(p) * F.col(f"prior_{p}") * F.col(f"said_{p}")).alias("fused"))
    best = F.array_max("fused")
    return joint.select("page_id", best["lang"].alias("lang"),
                        (best["weight"] / F.aggregate("fused", F.lit(0.0), lambda a, x: a + x["weight"])).alias("confidence"), "text_lang", "declared")
