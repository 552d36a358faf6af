"""Many screens in one plan: stored analyst requests and the daily incremental screen.

Each request is the canonical screen with its own period ``[as_of - hours, as_of)`` and
thresholds. Instead of one plan per request, everything is computed once:

* per large transfer (all history), the latest large inflow of its sender at most
  120 s before it and the latest login at most 300 s before it. A request counts a
  trigger only if it lies in the request's period, and because the trigger found is
  the latest one, "trigger >= period start" decides that;
* transfers are matched to requests by an equi-join on the UTC day (each request is
  expanded into the days it covers), then by the exact period test;
* C per (request, receiver) is the difference of two prefix sums of posted inflow,
  at the period's end and start.
"""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsentry.config import LOGIN_GAP_S, PASS_THROUGH_GAP_S, SLICE_S, Period
from txsentry.functions.columns import epoch_seconds, range_hours_col, whole_seconds
from txsentry.operators.enrich import enrich_parties
from txsentry.operators.rules import login_set, transfer_set
from txsentry.operators.temporal import flag_after_triggers, sum_before
from txsentry.plans.screens import SCREEN_COLUMNS, risk_level
from txsentry.sources.schemas import MONEY_SUM
from txsentry.sources.sinks import read_or_empty
from txsentry.sources.tables import Tables


def flagged_large_transfers(tables: Tables, bounds: Period | None = None) -> DataFrame:
    """Large posted transfers (within ``bounds``) with the times of their latest qualifying triggers.

    A trigger before ``bounds.start`` can never count for a period that starts at or
    after it, so the triggers are read within the same bounds.
    """
    large = transfer_set(tables.transfers, bounds, large=True, extra=("description",))
    logins = login_set(tables.logins, bounds, dedupe=False)
    targets = large.select("id", F.col("sender_account_id").alias("account_id"), "t")
    flags = flag_after_triggers(
        targets,
        [("pass_through", large.select(F.col("receiver_account_id").alias("account_id"), "t"), PASS_THROUGH_GAP_S),
         ("post_login", logins.select("account_id", "t"), LOGIN_GAP_S)],
        keep_times=True,
    )
    return large.join(flags.select("id", "last_pass_through_t", "last_post_login_t"), "id")


def inflow_of_periods(contributions: DataFrame, listed: DataFrame, keys: list[str]) -> DataFrame:
    """``metric_c`` per ``keys`` and receiver: its inflow in the period ``[w_start, w_end)`` of the rows listed."""
    pairs = listed.select(*keys, "receiver_account_id", "w_start", "w_end").distinct()
    probes = pairs.withColumn("side", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        F.struct(*keys, "receiver_account_id", "side").alias("probe_id"), "receiver_account_id",
        F.when(F.col("side") == 1, F.col("w_end")).otherwise(F.col("w_start")).alias("t"))
    totals = sum_before(contributions, probes, "receiver_account_id")
    signed = F.when(F.col("probe_id.side") == 1, F.col("total")).otherwise(-F.col("total"))
    return totals.groupBy(*[F.col(f"probe_id.{k}").alias(k) for k in keys + ["receiver_account_id"]]).agg(
        F.sum(signed).cast(MONEY_SUM).alias("metric_c")
    )


def screen_many(tables: Tables, requests: DataFrame, keys: list[str], bounds: Period | None = None) -> DataFrame:
    """Canonical screens for many requests at once.

    ``requests``: ``keys`` plus ``as_of`` (timestamp), ``hours`` (int), ``min_a``,
    ``min_b`` and ``max_c`` (int; a null ``max_c`` means no ceiling). Returns ``keys``
    plus the screen columns, one row per (request, listed transfer). ``bounds``, when
    given, must contain every request's period; the scans are then cut to it.
    """
    req = requests.select(
        *keys, "min_a", "min_b", "max_c",
        F.timestamp_seconds(epoch_seconds("as_of") - F.col("hours").cast("long") * 3600).alias("w_start"),
        F.col("as_of").alias("w_end"),
    )
    first_day = F.floor(epoch_seconds("w_start") / SLICE_S).cast("long")
    last_day = F.floor((epoch_seconds("w_end") - 1) / SLICE_S).cast("long")
    req_days = req.withColumn("_day", F.explode(F.sequence(first_day, last_day)))

    large = flagged_large_transfers(tables, bounds).withColumn(
        "_day", F.floor(epoch_seconds("t") / SLICE_S).cast("long"))
    listed = (
        req_days.join(large, "_day")
        .where((F.col("t") >= F.col("w_start")) & (F.col("t") < F.col("w_end")))
        .drop("_day")
    )
    hit_a = F.col("last_pass_through_t").isNotNull() & (F.col("last_pass_through_t") >= F.col("w_start"))
    hit_b = F.col("last_post_login_t").isNotNull() & (F.col("last_post_login_t") >= F.col("w_start"))
    per_sender = listed.groupBy(*keys, "sender_account_id").agg(
        F.count(F.when(hit_a, 1)).cast("long").alias("metric_a"),
        F.count(F.when(hit_b, 1)).cast("long").alias("metric_b"),
    )

    # C per (request, receiver) is computed from the listing directly, alongside A and B:
    # its cost is the pass over the posted inflows, not the number of probes.
    contributions = transfer_set(tables.transfers, bounds, posted=True,
                                 columns=("id", "receiver_account_id", "t", "amount"))
    c = inflow_of_periods(contributions, listed, keys)
    df = (
        listed.join(per_sender, [*keys, "sender_account_id"], "left")
        .join(c, [*keys, "receiver_account_id"], "left")
        .withColumn("metric_a", F.coalesce("metric_a", F.lit(0).cast("long")))
        .withColumn("metric_b", F.coalesce("metric_b", F.lit(0).cast("long")))
        .withColumn("metric_c", F.coalesce("metric_c", F.lit(0).cast(MONEY_SUM)))
        .where((F.col("metric_a") >= F.col("min_a")) & (F.col("metric_b") >= F.col("min_b")))
        .where(F.col("max_c").isNull() | (F.col("metric_c") <= F.col("max_c").cast(MONEY_SUM)))
    )
    out = enrich_parties(df, tables.accounts, "inner").withColumn(
        "risk_level", risk_level(F.col("metric_a"), F.col("metric_b"), F.col("metric_c") == 0)
    )
    renamed = out.select(
        *keys, F.col("id").alias("transaction_id"), F.col("t").alias("transaction_time"), "amount", "description",
        F.col("sender_account_id").alias("victim_account_id"), "victim_name", "victim_phone", "victim_email",
        "victim_type", F.col("receiver_account_id").alias("suspicious_account_id"), "suspicious_name",
        "suspicious_phone", "suspicious_email", "suspicious_type", "metric_a", "metric_b", "metric_c", "risk_level",
    )
    return renamed.select(*keys, *SCREEN_COLUMNS)


def request_parameters(requests: DataFrame) -> DataFrame:
    """Stored requests as screen parameters; nulls mean 1, 1 and 0, unknown periods 24 h."""
    return requests.select(
        "request_id", "requested_at",
        whole_seconds("requested_at").alias("as_of"),
        range_hours_col("time_range").alias("hours"),
        F.coalesce("min_metric_a", F.lit(1)).alias("min_a"),
        F.coalesce("min_metric_b", F.lit(1)).alias("min_b"),
        F.coalesce("max_metric_c", F.lit(0)).alias("max_c"),
    ).where(F.col("as_of").isNotNull())


def run_screen_requests(tables: Tables, requests: DataFrame) -> DataFrame:
    """Every stored analyst request screened at its own time; all rows together."""
    return screen_many(tables, request_parameters(requests), ["request_id"])


def daily_requests(spark: SparkSession, days: list[date]) -> DataFrame:
    """One screen per UTC day D: as_of D + 1 day, 24 hours, min_a = min_b = 1, no ceiling."""
    rows = [(d, datetime(d.year, d.month, d.day) + timedelta(days=1)) for d in days]
    df = spark.createDataFrame(rows, "screen_date DATE, as_of_text TIMESTAMP_NTZ")
    return df.select(
        "screen_date",
        F.col("as_of_text").cast("string").cast("timestamp").alias("as_of"),
        F.lit(24).alias("hours"), F.lit(1).alias("min_a"), F.lit(1).alias("min_b"),
        F.lit(None).cast("int").alias("max_c"),
    )


def day_versions(tables: Tables) -> dict[date, int]:
    """For each UTC day with transfers, a hash of the transfers and logins that its screen reads.

    One grouped pass over narrow columns; the driver gets one number a day.
    """
    def hashed(df: DataFrame, time: str, *columns: str) -> DataFrame:
        return df.select(F.to_date(time).alias("day"), F.lit(time).alias("of"), F.xxhash64(time, *columns).alias("row"))

    rows = hashed(tables.transfers, "created_at", "id", "sender_account_id", "receiver_account_id", "amount", "status") \
        .unionByName(hashed(tables.logins, "login_at", "account_id"))
    days = rows.where("day is not null").groupBy("day").agg(
        F.count_if(F.col("of") == "created_at").alias("transfers"),
        F.xxhash64(F.count(F.lit(1)), F.bit_xor("row")).alias("version"))
    return {r["day"]: r["version"] for r in days.where("transfers > 0").collect()}


def incremental_daily_screen(spark: SparkSession, tables: Tables, results_path: str,
                             chunk_days: int = 92, rerun: list[date] | None = None) -> DataFrame:
    """Screen each closed UTC day and add it to a results table partitioned by ``screen_date``.

    Days are run in chunks; each chunk overwrites only its own ``screen_date``
    partitions (dynamic partition overwrite), then its days are recorded in a
    manifest with the version of their rows. A run screens the days that are not
    recorded or whose transfers or logins have changed since, such as days that late
    rows fell into; so a restart goes on with the first day not completely written.
    ``rerun`` forces days again. Changed account details alone don't bring a day back.

    Each stored day also has one row without a transfer, so that a day which has
    become empty replaces its old rows; readers of the table leave these rows out.
    """
    manifest = f"{results_path.rstrip('/')}_manifest"
    runs = read_or_empty(spark, manifest, "screen_date DATE, version BIGINT, run BIGINT")
    last = runs.groupBy("screen_date").agg(F.max_by("version", "run").alias("version"), F.max("run").alias("run")).collect()
    done = {r["screen_date"]: r["version"] for r in last}
    run = 1 + max((r["run"] or 0 for r in last), default=0)
    versions, forced = day_versions(tables), set(rerun or [])
    todo = [d for d in sorted({*versions, *done}) if done.get(d) != versions.get(d) or d in forced]
    for i in range(0, len(todo), chunk_days):
        chunk = todo[i:i + chunk_days]
        first, end = chunk[0], chunk[-1] + timedelta(days=1)
        bounds = Period(datetime(first.year, first.month, first.day), datetime(end.year, end.month, end.day))
        days = daily_requests(spark, chunk)
        rows = screen_many(tables, days, ["screen_date"], bounds)
        (rows.unionByName(days.select("screen_date"), allowMissingColumns=True)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("screen_date").parquet(results_path))
        spark.createDataFrame([(d, versions.get(d), run) for d in chunk], runs.schema).write.mode("append").parquet(manifest)
    stored = read_or_empty(spark, results_path, _daily_schema(tables))
    return stored.where("transaction_id is not null").select("screen_date", *SCREEN_COLUMNS)


def _daily_schema(tables: Tables):
    from pyspark.sql import types as T

    from txsentry.sources.schemas import MONEY

    s = T.StringType()
    fields = [("screen_date", T.DateType()), ("transaction_id", T.LongType()), ("transaction_time", T.TimestampType()),
              ("amount", MONEY), ("description", s), ("victim_account_id", T.LongType()), ("victim_name", s),
              ("victim_phone", s), ("victim_email", s), ("victim_type", s), ("suspicious_account_id", T.LongType()),
              ("suspicious_name", s), ("suspicious_phone", s), ("suspicious_email", s), ("suspicious_type", s),
              ("metric_a", T.LongType()), ("metric_b", T.LongType()), ("metric_c", MONEY_SUM), ("risk_level", s)]
    return T.StructType([T.StructField(n, t) for n, t in fields])


def location_tag(location: str) -> str:
    """Short stable tag of a table location, to keep results of different inputs apart."""
    return hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]
