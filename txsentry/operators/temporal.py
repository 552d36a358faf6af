"""Per-account time-ordered operators: interval joins, as-of look-ups and prefix sums.

Spark has no interval or as-of join, and a plain equi-join on the account followed
by a time test costs (inflows x outflows) per account. These operators instead key
their shuffles by (account, time slice), so a busy account is spread over many
tasks, and copy only the rows near a slice boundary into the neighbouring slice.
All of them are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txsentry.config import SLICE_S
from txsentry.functions.columns import epoch_seconds


def _slice(seconds, width: int):
    return F.floor(seconds / F.lit(width)).cast("long")


def flag_after_triggers(
    targets: DataFrame,
    triggers: list[tuple[str, DataFrame, int]],
    slice_s: int = SLICE_S,
    keep_times: bool = False,
) -> DataFrame:
    """Flag each target that has a trigger of the same account 0..gap seconds before it.

    ``targets``: ``id, account_id, t``; each trigger: ``(name, DataFrame(account_id, t), gap)``.
    Returns ``id, account_id, t`` plus one boolean column per trigger name and, with
    ``keep_times``, ``last_<name>_t``: the latest such trigger time (null if none).
    Both ends of the gap are inclusive, so a trigger at the same second counts.

    One pass: the triggers and targets of an account are unioned, partitioned by
    (account, day) and ordered by time; a running ``max`` gives the latest trigger at
    or before each target. A trigger in the last ``gap`` seconds of a day is copied
    into the next day, so a target just after midnight still sees it.
    """
    target_kind = len(triggers)
    parts = []
    for kind, (_, df, gap) in enumerate(triggers):
        if gap >= slice_s:
            raise ValueError("trigger gap must be shorter than the time slice")
        s = epoch_seconds("t")
        sl = _slice(s, slice_s)
        slices = F.when(F.pmod(s, F.lit(slice_s)) >= slice_s - gap, F.array(sl, sl + 1)).otherwise(F.array(sl))
        parts.append(df.select(
            "account_id", s.alias("ts"), F.lit(kind).alias("kind"),
            F.lit(None).cast("long").alias("id"), F.explode(slices).alias("slice"),
        ))
    s = epoch_seconds("t")
    parts.append(targets.select(
        "account_id", s.alias("ts"), F.lit(target_kind).alias("kind"), "id", _slice(s, slice_s).alias("slice"),
    ))
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)

    w = (Window.partitionBy("account_id", "slice").orderBy("ts", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cols = []
    for kind, (name, _, gap) in enumerate(triggers):
        last = F.max(F.when(F.col("kind") == kind, F.col("ts"))).over(w)
        cols.append(F.when((F.col("ts") - last) <= gap, last).alias(f"_last_{name}"))
    flagged = events.select("account_id", "ts", "kind", "id", *cols).where(F.col("kind") == target_kind)
    out = [F.timestamp_seconds("ts").alias("t")]
    for name, _, _ in triggers:
        out.append(F.col(f"_last_{name}").isNotNull().alias(name))
        if keep_times:
            out.append(F.timestamp_seconds(f"_last_{name}").alias(f"last_{name}_t"))
    return flagged.select("id", "account_id", *out)


def interval_pairs(
    triggers: DataFrame,
    targets: DataFrame,
    gap_s: int,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Every (trigger, target) of one account with ``trigger.t <= target.t <= trigger.t + gap``.

    ``triggers``: ``trigger_id, account_id, trigger_t``; ``targets``: ``target_id,
    account_id, target_t``; further columns named in ``keep`` are carried from either
    side. The join key is (account, gap-wide time bucket): a target in bucket b can only
    pair with triggers of buckets b-1 and b, so each trigger is copied into its own
    bucket and the next one, and each pair is found once.
    """
    if gap_s < 1:
        raise ValueError("gap must be at least one second")
    ts = epoch_seconds("trigger_t")
    b = _slice(ts, gap_s)
    trig_keep = [c for c in keep if c in triggers.columns]
    targ_keep = [c for c in keep if c in targets.columns and c not in trig_keep]
    trig = triggers.select("trigger_id", "account_id", "trigger_t", *trig_keep, ts.alias("trigger_s"),
                           F.explode(F.array(b, b + 1)).alias("bucket"))
    ts2 = epoch_seconds("target_t")
    targ = targets.select("target_id", "account_id", "target_t", *targ_keep, ts2.alias("target_s"),
                          _slice(ts2, gap_s).alias("bucket"))
    gap = F.col("target_s") - F.col("trigger_s")
    return (
        trig.join(targ, ["account_id", "bucket"], "inner")
        .where((gap >= 0) & (gap <= gap_s))
        .select("trigger_id", "target_id", "account_id", "trigger_t", "target_t", gap.cast("long").alias("gap_seconds"),
                *trig_keep, *targ_keep)
    )


def previous_distinct_time(
    events: DataFrame,
    key: str,
    time_col: str = "t",
    slice_s: int = SLICE_S,
) -> DataFrame:
    """Add ``previous_t``: the latest time of the same key strictly before the row's time.

    Rows sharing a second share their previous time; the earliest rows of a key get
    null. Within a (key, day) slice a range frame ending one second before the row
    gives the answer; for the first rows of a slice it comes from the latest time of
    the nearest earlier slice, taken from a per-(key, day) maximum table that has at
    most one row per active day of a key.
    """
    s = epoch_seconds(time_col)
    ev = events.withColumn("_s", s).withColumn("_slice", _slice(F.col("_s"), slice_s))
    slice_max = ev.groupBy(key, "_slice").agg(F.max("_s").alias("_slice_max"))
    earlier = slice_max.select(
        key, "_slice",
        F.lag("_slice_max").over(Window.partitionBy(key).orderBy("_slice")).alias("_prev_slice_max"),
    )
    joined = ev.join(earlier, [key, "_slice"], "left")
    w = Window.partitionBy(key, "_slice").orderBy("_s").rangeBetween(Window.unboundedPreceding, -1)
    prev = F.coalesce(F.max("_s").over(w), F.col("_prev_slice_max"))
    return joined.withColumn("previous_t", F.timestamp_seconds(prev)).drop("_s", "_slice", "_prev_slice_max")


def sum_before(
    contributions: DataFrame,
    probes: DataFrame,
    key: str,
    slice_s: int = SLICE_S,
) -> DataFrame:
    """For each probe, the sum of contributions of the same key strictly before its time.

    ``contributions``: ``key, t, amount``; ``probes``: ``probe_id, key, t``.
    Returns ``probe_id, total`` (0 when nothing precedes). The sum is exact: whole
    earlier days come from a running total over per-(key, day) sums, the probe's own
    day from a running sum within (key, day). A window over [t - d, t) is then the
    difference of two probes.
    """
    cs = epoch_seconds("t")
    contrib = contributions.select(key, cs.alias("_s"), _slice(cs, slice_s).alias("_slice"), "amount")
    ps = epoch_seconds("t")
    probe = probes.select("probe_id", key, ps.alias("_s"), _slice(ps, slice_s).alias("_slice"))

    day_sums = contrib.groupBy(key, "_slice").agg(F.sum("amount").alias("_day"))
    probe_days = probe.select(key, "_slice").distinct().withColumn("_day", F.lit(None).cast(day_sums.schema["_day"].dataType))
    days = day_sums.withColumn("_is_probe", F.lit(False)).unionByName(probe_days.withColumn("_is_probe", F.lit(True)))
    wd = Window.partitionBy(key).orderBy("_slice").rangeBetween(Window.unboundedPreceding, -1)
    before_day = (days.withColumn("_before", F.sum("_day").over(wd))
                  .where("_is_probe").select(key, "_slice", "_before"))

    probe_type = probes.schema["probe_id"].dataType
    within = (contrib.select(key, "_s", "_slice", "amount", F.lit(1).alias("_kind"), F.lit(None).cast(probe_type).alias("probe_id"))
              .unionByName(probe.select(key, "_s", "_slice", F.lit(None).cast(contrib.schema["amount"].dataType).alias("amount"),
                                        F.lit(0).alias("_kind"), "probe_id")))
    wi = (Window.partitionBy(key, "_slice").orderBy("_s", "_kind")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_day = (within.withColumn("_in", F.sum("amount").over(wi))
              .where(F.col("_kind") == 0).select("probe_id", key, "_slice", "_in"))
    res = in_day.join(before_day, [key, "_slice"], "left")
    total = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_in"), F.lit(0))
    return res.select("probe_id", total.alias("total"))
