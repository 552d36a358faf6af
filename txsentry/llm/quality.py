"""Quality rules: fixed limits, then robust multivariate outliers.

The second rule fits a minimum-covariance-determinant (MCD) estimate of location and
scatter for each language and source, and rejects documents whose transformed statistics
lie far from it by Mahalanobis distance. A source's estimate is drawn towards its language's,
and that one towards all documents', the more the fewer documents it rests on. The estimate is found by concentration steps:
from several starts, take the three quarters of the documents nearest to the estimate,
estimate again from those, and keep the start whose covariance has the least determinant.
Each step is one grouped aggregation over all documents; its sums are exact integers, so
results don't depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txsentry.llm.storage import stored
from txsentry.llm.text import map_text

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Vector entries, in units of 1/UNIT of a natural logarithm.
VECTOR = ("v_length", "v_marks", "v_capitals", "v_symbols")
UNIT = 256
#: Share of a group's documents that the estimate rests on.
CORE = 0.75
#: What makes the covariance of the nearest 75% consistent for normal data of 4 dimensions:
#: 0.75 / P(chi2 with 6 degrees of freedom <= 75% quantile of chi2 with 4).
CONSISTENCY = 1.49
#: Least variance of each entry, so that statistics which hardly vary don't reject on a trifle.
LEAST_VARIANCE = (0.25 * UNIT) ** 2
#: Tables of up to so many groups are broadcast: about 500 bytes each.
BROADCAST_GROUPS = 50_000


def statistics(text: bytes) -> tuple[int, ...]:
    """Counts of one text: words, their characters, symbols, repeated lines and windows, marks, capitals."""
    words = text.split()
    n = len(words)
    chars = len(text.decode("utf-8", "replace")) - sum(text.count(c) for c in (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r"))
    lines = [line for line in text.split(b"\n") if line.strip()] if text.count(b"\n") else []
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, end = Counter(windows), 0
        for at, window in enumerate(windows):
            if counts[window] > 1:
                repeated += at + 3 - max(at, end)
                end = at + 3
    return (n, chars, len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated,
            len(text) - len(text.translate(None, MARKS)), len(text) - len(text.translate(None, CAPITALS)))


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts behind the rules, one row per document; a null text has no words.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, ``n_repeat_words``
    words inside three-word windows that occur twice or more in the text.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals")
    keyed = docs.select(F.struct("doc_id", "lang", "source").alias("doc"), "text")
    counted = map_text(keyed, statistics, ",".join(f"{n} long" for n in names), keep="doc")
    return counted.select("doc.*", *names, (
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    ).alias("base_failed"))


def _vector() -> list[Column]:
    """The statistics as logarithms of rates, in whole units: near normal, and independent of length."""
    words = F.greatest("n_words", F.lit(1))
    rates = (F.col("word_chars") / words, F.col("n_marks") / words + 0.1,
             F.col("n_capitals") / words + 0.1, F.col("n_symbols") / words + 0.1)
    return [F.round(F.log(r) * UNIT).cast("long").alias(name) for r, name in zip(rates, VECTOR, strict=True)]


def _group(level: int, *columns: str) -> Column:
    """Name of the group that a row is in at one level; a null is a value of its own."""
    return F.to_json(F.struct(F.lit(level).alias("level"), *columns))


def _estimate(rows: DataFrame, distance: Column) -> DataFrame:
    """Mean and inverse covariance of each group's nearest rows, for each start.

    Rows are counted by steps of their distance, with the sums that mean and covariance
    need; the nearest steps are then added up until they hold the core share.
    """
    pairs = [(i, j) for i in range(len(VECTOR)) for j in range(i, len(VECTOR))]
    step = F.floor(32 * F.log2(1 + distance)).cast("long").alias("step")
    sums = [F.sum(F.col(a)).alias(f"s_{a}") for a in VECTOR]
    sums += [F.sum(F.col(VECTOR[i]) * F.col(VECTOR[j])).alias(f"p_{i}{j}") for i, j in pairs]
    steps = rows.groupBy("fit_group", "start", step).agg(F.count(F.lit(1)).alias("n"), *sums)
    group = Window.partitionBy("fit_group", "start")
    before = F.coalesce(F.sum("n").over(group.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    core = steps.withColumn("before", before).withColumn("of", F.sum("n").over(group)).where(F.col("before") < CORE * F.col("of"))
    added = core.groupBy("fit_group", "start").agg(
        F.max("of").alias("rows"), F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in steps.columns[4:]))

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            n = f["n"].to_numpy(float)
            mean = f[[f"s_{a}" for a in VECTOR]].to_numpy(float) / n[:, None]
            cov = np.empty((len(f), len(VECTOR), len(VECTOR)))
            for i, j in pairs:
                cov[:, i, j] = cov[:, j, i] = f[f"p_{i}{j}"].to_numpy(float) / n - mean[:, i] * mean[:, j]
            cov = CONSISTENCY * cov + LEAST_VARIANCE * np.eye(len(VECTOR))
            yield pd.DataFrame({"fit_group": f["fit_group"], "start": f["start"], "rows": f["rows"],
                                "determinant": np.linalg.det(cov), "mean": list(mean), "cov": list(cov.reshape(len(f), -1)),
                                "inverse": list(np.linalg.inv(cov).reshape(len(f), -1))})

    return added.mapInPandas(invert, "fit_group string, start int, rows long, determinant double, "
                                     "mean array<double>, cov array<double>, inverse array<double>")


def _drawn_together(groups: DataFrame, best: DataFrame, prior_rows: float) -> DataFrame:
    """``source_group, mean, inverse``: each source's estimate mixed with its language's and that of all documents.

    An estimate from n documents counts n / (n + ``prior_rows``), and the one above it the rest.
    """
    levels = ("all_group", "language_group", "source_group")
    for level in levels:
        groups = groups.join(best.select(F.col("fit_group").alias(level), *(F.col(f"fit.{c}").alias(f"{level}_{c}") for c in ("mean", "cov", "rows"))), level, "left")

    def mix(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = len(VECTOR)
        for f in frames:
            rows = []
            for fit in f.to_dict("records"):
                mean = cov = None
                for level in levels:
                    if fit[f"{level}_mean"] is None:
                        continue
                    own_mean, own_cov, n = fit[f"{level}_mean"], fit[f"{level}_cov"].reshape(size, size), fit[f"{level}_rows"]
                    if mean is None:
                        mean, cov = own_mean, own_cov
                        continue
                    own, off = n / (n + prior_rows), own_mean - mean
                    mean, cov = mean + own * off, own * own_cov + (1 - own) * cov + own * (1 - own) * np.outer(off, off)
                if mean is not None:
                    rows.append((fit["source_group"], mean, np.linalg.inv(cov).ravel()))
            yield pd.DataFrame(rows, columns=["source_group", "mean", "inverse"])

    return groups.mapInPandas(mix, "source_group string, mean array<double>, inverse array<double>")


def _sent_round(table: DataFrame) -> DataFrame:
    """A stored table of groups, sent to all tasks if it is small, so that rows of a large group stay where they are."""
    return F.broadcast(table) if table.count() <= BROADCAST_GROUPS else table


def _mahalanobis() -> Column:
    """Squared distance of a row's vector from ``mean`` under ``inverse``."""
    off = [F.col(a) - F.col("mean")[i] for i, a in enumerate(VECTOR)]
    return sum((F.col("inverse")[i * len(VECTOR) + j] * off[i] * off[j]
                for i in range(len(VECTOR)) for j in range(len(VECTOR))), F.lit(0.0))


def robust_outliers(stats: DataFrame, prior_rows: float = 50, steps: int = 5, cutoff: float = 5.0) -> DataFrame:
    """``stats`` with ``distance`` and ``outlier``: Mahalanobis distances from the robust estimates.

    Only rows that pass the fixed limits enter the estimates. Estimates of languages and sources
    weigh as much as those above them at ``prior_rows`` rows. If no row at all passes, ``distance`` is
    null and no row is an outlier.
    """
    groups = [_group(0).alias("all_group"), _group(1, "lang").alias("language_group"), _group(2, "lang", "source").alias("source_group")]
    names = ["all_group", "language_group", "source_group"]
    rows = stored(stats.select("*", *_vector(), *groups), "quality-vectors")
    fitted = rows.where("not base_failed").select(F.explode(F.array(*names)).alias("fit_group"), *VECTOR)
    # starts: the rows nearest to the medians, by three norms of the entries' robust scores
    middle = stored(fitted.groupBy("fit_group").agg(
        *(F.percentile(a, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q_{a}") for a in VECTOR)), "quality-medians")
    score = [F.abs(F.col(a) - F.col(f"q_{a}")[1]) / (F.col(f"q_{a}")[2] - F.col(f"q_{a}")[0] + UNIT / 8) for a in VECTOR]
    norms = F.array(sum(score, F.lit(0.0)), sum((s * s for s in score), F.lit(0.0)), F.greatest(*score))
    started = fitted.join(_sent_round(middle), "fit_group").select("fit_group", *VECTOR, F.posexplode(norms).alias("start", "norm"))
    estimate = stored(_estimate(started, 64 * F.col("norm")), "quality-estimate")
    for _ in range(steps):
        estimate = stored(_estimate(fitted.join(_sent_round(estimate), "fit_group"), _mahalanobis()), "quality-estimate")
    best = estimate.groupBy("fit_group").agg(F.min_by(F.struct("mean", "cov", "rows"), F.struct("determinant", "start")).alias("fit"))
    mixed = stored(_drawn_together(rows.select(*names).distinct(), best, prior_rows), "quality-estimate")
    judged = rows.join(_sent_round(mixed), "source_group", "left").withColumn("distance", F.sqrt(_mahalanobis()))
    return judged.select(*stats.columns, "distance", F.coalesce(F.col("distance") > cutoff, F.lit(False)).alias("outlier"))


def judge_quality(docs: DataFrame, **options) -> DataFrame:
    """Counts and verdict of every document: ``kept`` if it passes the limits and is no outlier.

    A text is rejected below 50 words or if over half of its words lie in repeated
    windows. Null texts have no words; a null language or source is a group of its own;
    repeated rows stay repeated.
    """
    judged = robust_outliers(stored(document_statistics(docs), "quality-counts"), **options)
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.col("outlier"))


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """The documents that pass the quality rules, columns unchanged."""
    good = judge_quality(docs, **options).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(good, docs["doc_id"].eqNullSafe(good["_kept"]), "left_semi")
