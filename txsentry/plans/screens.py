"""End-to-end screens: list large posted transfers and grade each one.

Every screen is one lazy DataFrame plan. The variants differ in which transfers
and logins feed the metrics, in how C is measured and in the account join:

==================  ==========================  =================  ==================
screen              metric input                C                  account join
==================  ==========================  =================  ==================
windowed            the period W                inflow sum in W    inner
trailing            last 30 days, no end;       inflow sum there   inner, top 1000
                    logins of any time
strict              as trailing                 as trailing        left, names only
dormant             the period W                reactivation flag  inner
prior_inflow        the period W                inflow in the 30   inner
                                                days before each
==================  ==========================  =================  ==================
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsentry.config import (
    C_OFF_SWITCH,
    PAGE_MAX_BACK_S,
    RESULT_LIMIT,
    TRAILING_METRIC_S,
    Period,
    ScreenParams,
)
from txsentry.operators.enrich import attach_sender_metrics, enrich_parties, enrich_party_names
from txsentry.operators.metrics import (
    dormancy_flag,
    prior_inflow,
    receiver_inflow,
    sender_metrics,
    transfer_flags,
)
from txsentry.operators.rules import INFLOW_COLUMNS, login_set, transfer_set
from txsentry.sources.schemas import MONEY_SUM
from txsentry.sources.tables import Tables

SCREEN_COLUMNS = [
    "transaction_id", "transaction_time", "amount", "description",
    "victim_account_id", "victim_name", "victim_phone", "victim_email", "victim_type",
    "suspicious_account_id", "suspicious_name", "suspicious_phone", "suspicious_email", "suspicious_type",
    "metric_a", "metric_b", "metric_c", "risk_level",
]

STRICT_COLUMNS = [
    "tx_id", "tx_time", "amount", "victim_account_id", "victim_name",
    "suspicious_account_id", "suspicious_name", "metric_a", "metric_b", "metric_c",
]

def newest_first_order() -> list[Column]:
    return [F.col("transaction_time").desc(), F.col("amount").desc(), F.col("transaction_id").asc()]


def risk_level(a: Column, b: Column, c_qualifies: Column) -> Column:
    """HIGH if A > 0, B > 0 and C qualifies; else MEDIUM if A > 0 or B > 0; else LOW."""
    return (
        F.when((a > 0) & (b > 0) & c_qualifies, F.lit("HIGH"))
        .when((a > 0) | (b > 0), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def filter_thresholds(df: DataFrame, min_a: int | None, min_b: int | None, max_c: int | None) -> DataFrame:
    """``A >= min_a AND B >= min_b AND C <= max_c``; ``None`` drops a condition."""
    if min_a is not None:
        df = df.where(F.col("metric_a") >= F.lit(min_a))
    if min_b is not None:
        df = df.where(F.col("metric_b") >= F.lit(min_b))
    if max_c is not None:
        df = df.where(F.col("metric_c") <= F.lit(max_c).cast(MONEY_SUM))
    return df


def newest_first(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Time descending, then amount descending, then id ascending; optional top-k."""
    out = df.orderBy(*newest_first_order())
    return out.limit(limit) if limit is not None else out


def listed_transfers(tables: Tables, period: Period, p: ScreenParams) -> DataFrame:
    """Large posted transfers of the listing period, with their memo."""
    return transfer_set(tables.transfers, period, large=True, threshold=p.large_amount, extra=("description",))


def windowed_metrics(tables: Tables, p: ScreenParams, listed: DataFrame) -> DataFrame:
    """A and B per sender from the large transfers and logins of the period itself."""
    logins = login_set(tables.logins, p.period, dedupe=False)
    flags = transfer_flags(listed, listed, logins, p.pass_through_gap_s, p.login_gap_s)
    return sender_metrics(flags)


def trailing_period(as_of: datetime) -> Period:
    return Period(as_of - timedelta(seconds=TRAILING_METRIC_S), None)


def trailing_metrics(tables: Tables, p: ScreenParams) -> tuple[DataFrame, DataFrame]:
    """A, B per sender and C per receiver over the last 30 days with no upper bound.

    B counts logins of any time; only logins that can precede a metric transfer by at
    most the login gap are read.
    """
    m = trailing_period(p.as_of)
    large_m = transfer_set(tables.transfers, m, large=True, threshold=p.large_amount)
    logins = login_set(tables.logins, Period(m.start - timedelta(seconds=p.login_gap_s), None), dedupe=False)
    per_sender = sender_metrics(transfer_flags(large_m, large_m, logins, p.pass_through_gap_s, p.login_gap_s))
    c = receiver_inflow(transfer_set(tables.transfers, m, posted=True, columns=INFLOW_COLUMNS))
    return per_sender, c


def _attach_inflow(df: DataFrame, c: DataFrame) -> DataFrame:
    return (
        df.join(c.select("receiver_account_id", F.col("inflow").alias("metric_c")), "receiver_account_id", "left")
        .withColumn("metric_c", F.coalesce(F.col("metric_c"), F.lit(0).cast(MONEY_SUM)))
    )


def _finish(df: DataFrame, accounts: DataFrame, c_qualifies: Column) -> DataFrame:
    out = enrich_parties(df, accounts, "inner").withColumn(
        "risk_level", risk_level(F.col("metric_a"), F.col("metric_b"), c_qualifies)
    )
    return out.select(
        F.col("id").alias("transaction_id"), F.col("t").alias("transaction_time"), "amount", "description",
        F.col("sender_account_id").alias("victim_account_id"), "victim_name", "victim_phone", "victim_email",
        "victim_type", F.col("receiver_account_id").alias("suspicious_account_id"), "suspicious_name",
        "suspicious_phone", "suspicious_email", "suspicious_type", "metric_a", "metric_b", "metric_c", "risk_level",
    )


def screen_windowed(tables: Tables, p: ScreenParams = ScreenParams(), ordered: bool = True) -> DataFrame:
    """Canonical screen: metrics A, B and C all measured within the period."""
    listed = listed_transfers(tables, p.period, p)
    per_sender = windowed_metrics(tables, p, listed)
    c = receiver_inflow(transfer_set(tables.transfers, p.period, posted=True, columns=INFLOW_COLUMNS))
    df = _attach_inflow(attach_sender_metrics(listed, per_sender), c)
    df = filter_thresholds(df, p.min_a, p.min_b, p.max_c)
    out = _finish(df, tables.accounts, F.col("metric_c") == 0)
    return newest_first(out) if ordered else out


def screen_trailing(tables: Tables, p: ScreenParams = ScreenParams(), limit: int | None = RESULT_LIMIT) -> DataFrame:
    """Metrics over the last 30 days (no upper bound) and all logins; newest ``limit`` rows."""
    listed = listed_transfers(tables, p.period, p)
    per_sender, c = trailing_metrics(tables, p)
    df = _attach_inflow(attach_sender_metrics(listed, per_sender), c)
    df = filter_thresholds(df, p.min_a, p.min_b, p.max_c)
    return newest_first(_finish(df, tables.accounts, F.col("metric_c") == 0), limit)


def screen_strict(tables: Tables, p: ScreenParams = ScreenParams()) -> DataFrame:
    """Command-line screen: fixed rule A > 0, B > 0, C = 0 on trailing metrics.

    Transfers whose sender or receiver is unknown are kept with a null name.
    """
    listed = transfer_set(tables.transfers, p.period, large=True, threshold=p.large_amount)
    per_sender, c = trailing_metrics(tables, p)
    df = _attach_inflow(attach_sender_metrics(listed, per_sender), c)
    df = df.where((F.col("metric_a") > 0) & (F.col("metric_b") > 0) & (F.col("metric_c") == 0))
    out = enrich_party_names(df, tables.accounts).select(
        F.col("id").alias("tx_id"), F.col("t").alias("tx_time"), "amount",
        F.col("sender_account_id").alias("victim_account_id"), "victim_name",
        F.col("receiver_account_id").alias("suspicious_account_id"), "suspicious_name",
        "metric_a", "metric_b", "metric_c",
    )
    return out.orderBy(F.col("tx_time").desc(), F.col("tx_id").asc())


def screen_dormant(tables: Tables, p: ScreenParams = ScreenParams()) -> DataFrame:
    """C flags a receiver reactivated in the period (latest inflow >= 31 days after the previous)."""
    listed = listed_transfers(tables, p.period, p)
    per_sender = windowed_metrics(tables, p, listed)
    flag = dormancy_flag(tables.transfers, p.period)
    df = (
        attach_sender_metrics(listed, per_sender)
        .join(flag, "receiver_account_id", "left")
        .withColumn("metric_c", F.coalesce(F.col("metric_c"), F.lit(0).cast("int")))
    )
    df = filter_thresholds(df, p.min_a, p.min_b, None)
    max_c = 0 if p.max_c is None else p.max_c
    if max_c < C_OFF_SWITCH:
        df = df.where(F.col("metric_c") == 1)
    return newest_first(_finish(df, tables.accounts, F.col("metric_c") == 1))


def screen_prior_inflow(tables: Tables, p: ScreenParams = ScreenParams()) -> DataFrame:
    """The interface's rules: C is the receiver's posted inflow in the 30 days before each transfer."""
    listed = listed_transfers(tables, p.period, p)
    per_sender = windowed_metrics(tables, p, listed)
    c = prior_inflow(tables.transfers, listed, p.period)
    df = (
        attach_sender_metrics(listed, per_sender)
        .join(c.withColumnRenamed("prior_inflow", "metric_c"), "id", "left")
        .withColumn("metric_c", F.coalesce(F.col("metric_c"), F.lit(0).cast(MONEY_SUM)))
    )
    df = filter_thresholds(df, p.min_a, p.min_b, p.max_c)
    return newest_first(_finish(df, tables.accounts, F.col("metric_c") == 0))


def _placeholder_listing(tables: Tables, period: Period, p: ScreenParams) -> DataFrame:
    listed = listed_transfers(tables, period, p).select(
        "*",
        F.lit(1).cast("long").alias("metric_a"), F.lit(1).cast("long").alias("metric_b"),
        F.lit(0).cast(MONEY_SUM).alias("metric_c"),
    )
    return _finish(listed, tables.accounts, F.lit(True)).withColumn("risk_level", F.lit("HIGH"))


def list_large_transfers(tables: Tables, p: ScreenParams = ScreenParams(hours=24),
                         limit: int = RESULT_LIMIT) -> DataFrame:
    """Newest large posted transfers of the period with both parties and constant metrics."""
    return newest_first(_placeholder_listing(tables, p.period, p), limit)


def page_period(as_of: datetime, hours: int) -> Period:
    start = max(as_of - timedelta(hours=hours), as_of - timedelta(seconds=PAGE_MAX_BACK_S))
    return Period(start, as_of)


def page_large_transfers(tables: Tables, as_of: datetime, hours: int = 24, offset: int = 0,
                         size: int = RESULT_LIMIT, p: ScreenParams = ScreenParams()) -> DataFrame:
    """Rows ``offset+1 .. offset+size`` of the newest-first listing, at most 30 days back."""
    listing = _placeholder_listing(tables, page_period(as_of, hours), p)
    return listing.orderBy(*newest_first_order()).offset(offset).limit(size)


def merge_result_pages(tables: Tables, as_of: datetime, hours: int = 720, size: int = RESULT_LIMIT,
                       step: int | None = None, p: ScreenParams = ScreenParams()) -> DataFrame:
    """Union of the overlapping pages at offsets 0, step, 2*step, ... with each transfer once.

    All pages are cut from one numbered listing in a single pass: the row at position
    ``n`` belongs to every page whose offset ``o`` has ``o < n <= o + size``. The
    union, de-duplicated on the transfer id, is the whole listing.
    """
    from txsentry.operators.ordering import with_positions

    step = step or size // 2
    listing = with_positions(_placeholder_listing(tables, page_period(as_of, hours), p), newest_first_order(), "_pos")
    first = F.greatest(F.lit(0), F.ceil((F.col("_pos") - F.lit(size)) / F.lit(step)))
    last = F.floor((F.col("_pos") - F.lit(1)) / F.lit(step))
    pages = listing.withColumn("_page", F.explode(F.sequence(first.cast("long"), last.cast("long"))))
    merged = pages.dropDuplicates(["transaction_id"]).drop("_page", "_pos")
    return merged.orderBy(*newest_first_order())
