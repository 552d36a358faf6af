"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a budget of words. Documents are taken whole: every full pass over a
source that fits its budget takes all of them, and the rest goes to a weighted sample
without replacement. For the sample each document draws an exponential key divided by its
quality weight, and the smallest keys are taken until their sizes fill the budget.

A source is never sorted as a whole. Sizes are added up by steps of the key, which finds
the one step where the budget ends; only that step's documents are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txsentry.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Source weights, dealt to the sources in the order of their names.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words, and most times that a source is repeated.
SHARE, MOST_EPOCHS = 1.5, 2
#: Steps of the key in each source.
STEPS = 4096
USUAL_WORD_CHARS = 6.5


def quality_weight() -> Column:
    """Weight in (0, 1]: how near a text's mean word length, with its space, is to usual prose."""
    return F.exp(-F.abs(F.log(F.greatest(F.length("text"), F.lit(1)) / F.greatest("size", F.lit(1)) / USUAL_WORD_CHARS)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``, one row a source.

    The targets share ``share`` times all sizes by weight. None exceeds ``most_epochs``
    times its source's size; what is cut off is shared out again among the others. With
    the sources in order of the point at which they fill up, each gives the level that
    would hold if all before it were full; the highest is the level of the mix.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    limited = sizes.withColumn("weight", cycle[(F.row_number().over(names) - 1) % len(weights)].cast("double")) \
        .withColumn("limit", F.lit(float(most_epochs)) * F.col("source_size"))
    fills = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(share)
    # rises while sources fill up before it, and falls once they count as full though they aren't
    level = F.max("level").over(Window.partitionBy())
    return limited.withColumn("level", (total - full) / left).select(
        "source", "source_size", F.least("limit", level * F.col("weight")).alias("target"))


def sample_mix(docs: DataFrame, weight: Column | None = None, seed: int = 42, **targets) -> DataFrame:
    """``doc_id, size, source_size, target, copies, taken`` of every document.

    ``size`` is the number of words of the text (null: 0), ``copies`` how often the mix has
    the document, ``taken`` its words with repeats. The draw depends on ``doc_id`` and
    ``seed`` alone, so reruns agree; equal keys are taken in the order of size. Texts
    without words are part of every full pass and fit any budget. A null source is a source.
    """
    rows = docs.select("doc_id", "source", "text", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    key = -F.log(chance) / F.coalesce(quality_weight() if weight is None else weight, F.lit(1.0))
    rows = stored(rows.select("doc_id", "source", "size", key.alias("key")), "mix-keys")
    rows = rows.withColumn("step", F.floor(STEPS * (1 - F.exp(-F.col("key")))).cast("int"))
    steps = rows.groupBy("source", "step").agg(F.sum("size").alias("of_step"))
    sources = source_targets(steps.groupBy("source").agg(F.sum("of_step").alias("source_size")), **targets)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    sources = sources.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    until = Window.partitionBy("source").orderBy("step")
    last = (steps.withColumn("before", F.sum("of_step").over(until) - F.col("of_step"))
            .join(sources.select(F.col("source").alias("_source"), "rest"), F.col("source").eqNullSafe(F.col("_source")))
            .where(F.col("before") <= F.col("rest")).groupBy("source")
            .agg(F.max("step").alias("last_step"), F.max_by("before", "step").alias("before")))
    plan = stored(sources.join(last.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "mix-plan")
    rows = rows.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    sure = rows.where("step != last_step").withColumn("more", (F.col("step") < F.col("last_step")).cast("int"))
    order = Window.partitionBy("source").orderBy("key", "size", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = F.col("before") + F.sum("size").over(order) - F.col("size") / 2
    edge = rows.where("step = last_step").withColumn("more", (ends <= F.col("rest")).cast("int"))
    copies = F.col("epochs") + F.when(F.col("rest") > 0, F.col("more")).otherwise(0)
    return sure.unionByName(edge).select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                                         (copies * F.col("size")).cast("long").alias("taken"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as it was taken, columns unchanged.

    Rows that share a ``doc_id`` are taken as often as the one taken most.
    """
    plan = sample_mix(docs, **options).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    copies = plan.select(F.col("doc_id").alias("_id"), F.explode(F.sequence(F.lit(1), "copies")))
    return docs.join(copies, docs["doc_id"].eqNullSafe(copies["_id"])).select(*(docs[c] for c in docs.columns))
