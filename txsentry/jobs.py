"""Jobs: each reads the stored tables under ``location`` and returns a lazy DataFrame.

Every job takes ``(spark, location)`` plus keyword parameters with the defaults the
screening interface uses (``as_of`` 2025-01-01 00:00:00 UTC, period ``30d``).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsentry.config import DEFAULT_AS_OF, Period, ScreenParams, range_hours
from txsentry.operators import metrics as M
from txsentry.operators import periods as P
from txsentry.operators import reports as R
from txsentry.operators.enrich import enrich_parties, enrich_party_names
from txsentry.operators.rules import login_set, transfer_set
from txsentry.plans import screens as S
from txsentry.session import configure
from txsentry.sources.tables import Tables, load_tables, scan_table


def _tables(spark: SparkSession, location: str) -> Tables:
    configure(spark)
    return load_tables(spark, location)


def _period(as_of: datetime, time_range: str) -> Period:
    return Period.last_hours(as_of, range_hours(time_range))


def _params(as_of: datetime, time_range: str, min_a, min_b, max_c) -> ScreenParams:
    return ScreenParams(as_of=as_of, hours=range_hours(time_range), min_a=min_a, min_b=min_b, max_c=max_c)


# ---------------------------------------------------------------- screens

def screen_windowed(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                    time_range: str = "30d", min_a: int | None = 1, min_b: int | None = 1,
                    max_c: int | None = 0) -> DataFrame:
    """Canonical screen: A, B and C all measured within the period."""
    return S.screen_windowed(_tables(spark, location), _params(as_of, time_range, min_a, min_b, max_c))


def screen_trailing(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                    time_range: str = "30d", min_a: int | None = 1, min_b: int | None = 1,
                    max_c: int | None = 0, limit: int | None = 1000) -> DataFrame:
    """Screen with metrics over the last 30 days (no end) and all logins; newest 1000 rows."""
    return S.screen_trailing(_tables(spark, location), _params(as_of, time_range, min_a, min_b, max_c), limit)


def screen_strict(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                  time_range: str = "6m") -> DataFrame:
    """Command-line screen: A > 0, B > 0, C = 0 on trailing metrics; names only."""
    return S.screen_strict(_tables(spark, location), _params(as_of, time_range, 1, 1, 0))


def screen_dormant(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                   time_range: str = "30d", min_a: int | None = 1, min_b: int | None = 1,
                   max_c: int | None = 0) -> DataFrame:
    """Screen whose C flags a receiver reactivated after 31 quiet days."""
    return S.screen_dormant(_tables(spark, location), _params(as_of, time_range, min_a, min_b, max_c))


def screen_prior_inflow(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                        time_range: str = "30d", min_a: int | None = 1, min_b: int | None = 1,
                        max_c: int | None = 0) -> DataFrame:
    """Screen whose C is the receiver's posted inflow in the 30 days before each transfer."""
    return S.screen_prior_inflow(_tables(spark, location), _params(as_of, time_range, min_a, min_b, max_c))


def list_large_transfers(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                         time_range: str = "24h", limit: int = 1000, min_a: int | None = None,
                         min_b: int | None = None, max_c: int | None = None) -> DataFrame:
    """Newest large posted transfers of the period with both parties, constant metrics.

    The thresholds are there so that callers can pass the same parameters as to a screen;
    the listing shows every large transfer whatever they are.
    """
    return S.list_large_transfers(_tables(spark, location), _params(as_of, time_range, 1, 1, 0), limit)


def page_large_transfers(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                         hours: int = 24, offset: int = 0, size: int = 1000) -> DataFrame:
    """One page of the newest-first listing, at most 30 days back."""
    return S.page_large_transfers(_tables(spark, location), as_of, hours, offset, size)


# ---------------------------------------------------------------- period views

def period_transfers(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                     time_range: str = "30d") -> DataFrame:
    """All transfers of the period, any size and status."""
    return P.period_transfers(_tables(spark, location).transfers, _period(as_of, time_range))


def large_posted_transfers(spark: SparkSession, location: str) -> DataFrame:
    """All large posted transfers of all time."""
    return P.large_posted_transfers(_tables(spark, location).transfers)


def transfer_legs(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                  time_range: str = "30d") -> DataFrame:
    """Inbound and outbound legs of the large transfers of the period."""
    return P.transfer_legs(_tables(spark, location).transfers, _period(as_of, time_range))


def stage_large(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Six-column working set of the large posted transfers of the last 30 days."""
    return P.stage_large(_tables(spark, location).transfers, as_of, days)


def _period_large_with_memo(tables: Tables, period: Period) -> DataFrame:
    return transfer_set(tables.transfers, period, large=True, extra=("description",))


def enrich_parties_job(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                       time_range: str = "30d") -> DataFrame:
    """Large transfers of the period with both parties' details; unknown parties dropped."""
    t = _tables(spark, location)
    df = enrich_parties(_period_large_with_memo(t, _period(as_of, time_range)), t.accounts, "inner")
    return df.select(
        F.col("id").alias("transaction_id"), F.col("t").alias("transaction_time"), "amount", "description",
        F.col("sender_account_id").alias("victim_account_id"), "victim_name", "victim_phone", "victim_email",
        "victim_type", F.col("receiver_account_id").alias("suspicious_account_id"), "suspicious_name",
        "suspicious_phone", "suspicious_email", "suspicious_type",
    )


def enrich_party_names_job(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                           time_range: str = "30d") -> DataFrame:
    """Large transfers of the period with party names; unknown parties kept with null names."""
    t = _tables(spark, location)
    df = enrich_party_names(transfer_set(t.transfers, _period(as_of, time_range), large=True), t.accounts)
    return df.select(
        F.col("id").alias("tx_id"), F.col("t").alias("tx_time"), "amount",
        F.col("sender_account_id").alias("victim_account_id"), "victim_name",
        F.col("receiver_account_id").alias("suspicious_account_id"), "suspicious_name",
    )


# ---------------------------------------------------------------- evidence and metrics

def pass_through_pairs(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                       time_range: str = "30d") -> DataFrame:
    """Every (large inflow, large outflow within 120 s) of one account: the evidence behind A."""
    return P.period_pass_through_pairs(_tables(spark, location).transfers, _period(as_of, time_range))


def post_login_pairs(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                     time_range: str = "30d") -> DataFrame:
    """Every (login, large transfer within 300 s) of one account: the evidence behind B."""
    t = _tables(spark, location)
    return P.period_post_login_pairs(t.transfers, t.logins, _period(as_of, time_range))


def _sender_metrics(t: Tables, period: Period) -> DataFrame:
    large = transfer_set(t.transfers, period, large=True)
    return M.sender_metrics(M.transfer_flags(large, large, login_set(t.logins, period, dedupe=False)))


def metric_a_by_sender(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                       time_range: str = "30d") -> DataFrame:
    """Metric A per sender with A > 0."""
    t = _tables(spark, location)
    period = _period(as_of, time_range)
    large = transfer_set(t.transfers, period, large=True)
    per = M.sender_metrics(M.transfer_flags(large, large, None))
    return per.where(F.col("metric_a") > 0).select(F.col("account_id").alias("sender_account_id"), "metric_a")


def metric_b_by_sender(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                       time_range: str = "30d") -> DataFrame:
    """Metric B per sender with B > 0."""
    t = _tables(spark, location)
    period = _period(as_of, time_range)
    large = transfer_set(t.transfers, period, large=True)
    per = M.sender_metrics(M.transfer_flags(large, None, login_set(t.logins, period, dedupe=False)))
    return per.where(F.col("metric_b") > 0).select(F.col("account_id").alias("sender_account_id"), "metric_b")


def receiver_inflow(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                    time_range: str = "30d") -> DataFrame:
    """Metric C per receiver: posted inflow of any size in the period."""
    t = _tables(spark, location)
    return M.receiver_inflow(transfer_set(t.transfers, _period(as_of, time_range), posted=True,
                                           columns=("id", "receiver_account_id", "amount")))


def previous_inflow(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                    time_range: str = "30d") -> DataFrame:
    """Per receiver active in the period: latest inflow there and the one before it."""
    return M.previous_inflow(_tables(spark, location).transfers, _period(as_of, time_range))


def dormant_receivers(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                      time_range: str = "30d") -> DataFrame:
    """Receivers reactivated in the period after at least 31 days without inflow."""
    return M.dormant_receivers(_tables(spark, location).transfers, _period(as_of, time_range))


def prior_inflow_per_transfer(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                              time_range: str = "30d") -> DataFrame:
    """Per large transfer of the period, the receiver's posted inflow in the 30 days before it."""
    t = _tables(spark, location)
    period = _period(as_of, time_range)
    large = transfer_set(t.transfers, period, large=True)
    c = M.prior_inflow(t.transfers, large, period)
    return large.join(c, "id", "left").select(
        F.col("id").alias("transaction_id"), "receiver_account_id", F.col("t").alias("transaction_time"),
        F.coalesce("prior_inflow", F.lit(0).cast("decimal(25,2)")).alias("prior_inflow"),
    )


def dormant_reactivations(spark: SparkSession, location: str) -> DataFrame:
    """Every posted inflow that reached its receiver at least 31 days after the previous one."""
    return M.dormant_reactivations(_tables(spark, location).transfers)


# ---------------------------------------------------------------- reports

def risk_indicators(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                    time_range: str = "30d") -> DataFrame:
    """One row of A, B and inflow C per account."""
    return R.risk_indicators(_tables(spark, location), _period(as_of, time_range))


def indicators_summary(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                       time_range: str = "30d") -> DataFrame:
    """One-row summary of the per-account indicators."""
    return R.indicators_summary(risk_indicators(spark, location, as_of, time_range))


def system_stats(spark: SparkSession, location: str, posted_only: bool = True) -> DataFrame:
    """Dashboard counts of accounts, logins, transfers and large transfers (posted, or of any status)."""
    return R.system_stats(_tables(spark, location), posted_only)


def recent_transactions(spark: SparkSession, location: str, limit: int = 100) -> DataFrame:
    """The newest transfers with sender and receiver names."""
    return R.recent_transactions(_tables(spark, location), limit)


def _prior_inflow_default(spark: SparkSession, location: str) -> DataFrame:
    return screen_prior_inflow(spark, location)


def formatted_screen(spark: SparkSession, location: str) -> DataFrame:
    """Screen rows formatted for display."""
    return R.format_records(_prior_inflow_default(spark, location))


def labelled_report(spark: SparkSession, location: str, time_range: str = "30d") -> DataFrame:
    """Screen rows with the interface's Chinese labels and yuan amounts."""
    return R.label_report(screen_prior_inflow(spark, location, time_range=time_range), time_range)


def nested_screen(spark: SparkSession, location: str) -> DataFrame:
    """Screen rows as nested records."""
    return R.nest_records(_prior_inflow_default(spark, location))


def screen_envelope(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                    time_range: str = "30d", min_a: int | None = 1, min_b: int | None = 1,
                    max_c: int | None = None) -> DataFrame:
    """Response envelope of the trailing screen, one row per listed transfer."""
    screen = screen_trailing(spark, location, as_of, time_range, min_a, min_b, max_c)
    return R.result_envelope(screen, time_range, min_a, min_b, max_c)


def range_hours_of_requests(spark: SparkSession, location: str) -> DataFrame:
    """Each stored request's period token translated to hours by the SQL function ``range_hours``."""
    from txsentry.functions.sql_functions import register_range_hours, register_tables
    configure(spark)
    register_tables(spark, location, ("screen_requests",))
    register_range_hours(spark)
    return spark.sql("SELECT request_id, time_range, range_hours(time_range) AS hours FROM screen_requests")


def merge_result_pages(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                       hours: int = 720, size: int = 1000) -> DataFrame:
    """Merged overlapping pages of the listing, each transfer once."""
    return S.merge_result_pages(_tables(spark, location), as_of, hours, size)


# ---------------------------------------------------------------- many screens and SQL

def run_screen_requests(spark: SparkSession, location: str) -> DataFrame:
    """Every stored analyst request screened at its own request time, all rows together."""
    from txsentry.plans.batch import run_screen_requests as run

    t = _tables(spark, location)
    return run(t, scan_table(spark, location, "screen_requests"))


def incremental_daily_screen(spark: SparkSession, location: str, results_path: str | None = None,
                             chunk_days: int = 184) -> DataFrame:
    """Screen every closed UTC day into a results table partitioned by day; resumable."""
    from txsentry.plans.batch import incremental_daily_screen as run
    from txsentry.plans.batch import location_tag
    from txsentry.session import work_path

    t = _tables(spark, location)
    path = results_path or work_path(spark, "daily_screen", location_tag(location))
    return run(spark, t, path, chunk_days)


def risk_transactions_function(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                               hours: int = 720, min_a: int = 1, min_b: int = 1,
                               max_c: int = 999999999) -> DataFrame:
    """The canonical screen called through the SQL table function ``risk_transactions``."""
    from txsentry.functions.sql_functions import register_risk_transactions, register_tables

    configure(spark)
    register_tables(spark, location)
    register_risk_transactions(spark)
    stamp = as_of.strftime("%Y-%m-%d %H:%M:%S")
    return spark.sql(
        f"SELECT * FROM risk_transactions(TIMESTAMP'{stamp}', {int(hours)}, {int(min_a)}, {int(min_b)}, {int(max_c)}) "
        "ORDER BY transaction_time DESC, amount DESC, transaction_id"
    )


# ---------------------------------------------------------------- integrity, layout and feed

def _raw(spark: SparkSession, location: str, table: str) -> DataFrame:
    configure(spark)
    return scan_table(spark, location, table)


def _output(spark: SparkSession, location: str, name: str, path: str | None) -> str:
    from txsentry.plans.batch import location_tag
    from txsentry.session import work_path

    return path or work_path(spark, name, location_tag(location))


def conform_transfers(spark: SparkSession, location: str) -> DataFrame:
    """Raw transfers with exact types, normalised status and whole-second times."""
    from txsentry.operators.integrity import conform_transfers as conform
    return conform(_raw(spark, location, "transfers"))


def conform_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Raw accounts with exact types, normalised codes and whole-second times."""
    from txsentry.operators.integrity import conform_accounts as conform
    return conform(_raw(spark, location, "accounts"))


def conform_logins(spark: SparkSession, location: str) -> DataFrame:
    """Raw logins with exact types, normalised login type and whole-second times."""
    from txsentry.operators.integrity import conform_logins as conform
    return conform(_raw(spark, location, "logins"))


def dedupe_transfers(spark: SparkSession, location: str) -> DataFrame:
    """Transfers with repeated rows removed, one row per id."""
    from txsentry.operators.integrity import dedupe
    return dedupe(_raw(spark, location, "transfers"))


def constraint_violations(spark: SparkSession, location: str) -> DataFrame:
    """Rows breaking the relational schema's keys, NOT NULLs, widths and references."""
    from txsentry.operators.integrity import constraint_violations as check
    return check(_tables(spark, location))


def cardinality_profile(spark: SparkSession, location: str) -> DataFrame:
    """Exact distinct count of each indexed key set with its selectivity class."""
    from txsentry.operators.integrity import cardinality_profile as profile
    return profile(_tables(spark, location))


def cardinality_profile_approx(spark: SparkSession, location: str, rsd: float = 0.01) -> DataFrame:
    """Approximate (HyperLogLog++) distinct counts of the indexed key sets."""
    from txsentry.operators.integrity import cardinality_profile as profile
    return profile(_tables(spark, location), approximate=True, rsd=rsd)


def cascade_delete_closed(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Delete closed accounts with their logins and transfers; write the reduced tables and
    report stored rows before and after."""
    from txsentry.operators.integrity import cascade_delete, closed_accounts
    from txsentry.sources.sinks import read_table, replace_table

    t = _tables(spark, location)
    out = _output(spark, location, "cascade_delete", target)
    reduced = cascade_delete(t, closed_accounts(t.accounts))
    for name in ("accounts", "logins", "transfers"):
        replace_table(getattr(reduced, name), f"{out}/{name}")
    counts = []
    for name in ("accounts", "logins", "transfers"):
        before = getattr(t, name).agg(F.count(F.lit(1)).alias("rows_before"))
        after = read_table(spark, f"{out}/{name}", name).agg(F.count(F.lit(1)).alias("rows_after"))
        counts.append(before.select(F.lit(name).alias("table_name"), "rows_before", after.scalar().alias("rows_after")))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def load_tables_job(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Bulk load: read the three raw tables with fixed schemas, conform, drop repeated rows
    and replace each stored table; report rows read and written."""
    from txsentry.operators.integrity import conform_table, dedupe
    from txsentry.sources.sinks import read_table, replace_table

    t = _tables(spark, location)
    out = _output(spark, location, "loaded_tables", target)
    reports = []
    for name in ("accounts", "logins", "transfers"):
        raw = getattr(t, name)
        replace_table(dedupe(conform_table(raw, name)), f"{out}/{name}")
        read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
        written = read_table(spark, f"{out}/{name}", name).agg(F.count(F.lit(1)).alias("rows_written"))
        reports.append(read.select(F.lit(name).alias("table_name"), "rows_read", written.scalar().alias("rows_written")))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def partition_by_month(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Rewrite transfers into monthly folders and report rows written per month."""
    from txsentry.sources.sinks import partition_by_month as write, read_by_month

    out = _output(spark, location, "transfers_by_month", target)
    write(_raw(spark, location, "transfers"), out)
    return read_by_month(spark, out).groupBy("month").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def cluster_by_account(spark: SparkSession, location: str, target: str | None = None,
                       buckets: int = 64) -> DataFrame:
    """Rewrite logins bucketed by account and sorted by time; returns the table read back."""
    from txsentry.plans.batch import location_tag
    from txsentry.sources.sinks import cluster_by_account as write

    out = _output(spark, location, "logins_by_account", target)
    name = f"logins_by_account_{location_tag(location)}"
    write(_raw(spark, location, "logins"), name, out, buckets=buckets)
    return spark.table(name)


def feed_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Feed deliveries rejected by validation, with the first rule each breaks."""
    from txsentry.operators.feed import feed_quarantine as quarantine
    return quarantine(_raw(spark, location, "transfer_feed"))


def feed_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Per delivered transfer id: known or not, deliveries and how its status changes."""
    from txsentry.operators.feed import feed_reconciliation as reconcile
    return reconcile(_raw(spark, location, "transfers"), _raw(spark, location, "transfer_feed"))


def import_transfer_feed(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Upsert the feed into transfers: quarantine bad records, number new transfers, keep each
    transfer's latest state. Writes the quarantine, the merged table and the ids given to new
    transfers, so importing the feed again, also over the merged table, gives the same."""
    from txsentry.operators.feed import feed_quarantine as quarantine
    from txsentry.operators.feed import import_transfer_feed as merge
    from txsentry.sources.sinks import read_table, replace_table

    out = _output(spark, location, "feed_import", target)
    transfers = _raw(spark, location, "transfers")
    feed = _raw(spark, location, "transfer_feed")
    quarantine(feed).write.mode("overwrite").parquet(f"{out}/quarantine")
    replace_table(merge(transfers, feed, f"{out}/new_ids"), f"{out}/transfers")
    return read_table(spark, f"{out}/transfers", "transfers")


# ---------------------------------------------------------------- exports

def export_screen_tsv(spark: SparkSession, location: str, target: str | None = None,
                      as_of: datetime = DEFAULT_AS_OF, time_range: str = "6m") -> DataFrame:
    """Write the strict screen as tab-separated text with a header; returns the lines."""
    from txsentry.sources.sinks import export_tsv

    out = _output(spark, location, "strict_screen_tsv", target)
    screen = screen_strict(spark, location, as_of, time_range)
    return export_tsv(screen, [F.col("tx_time").desc(), F.col("tx_id").asc()], out)


def export_screen_json(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Write the prior-inflow screen as JSON lines (nulls kept); returns the written documents."""
    from txsentry.sources.sinks import export_json, read_json_documents

    out = _output(spark, location, "screen_json", target)
    export_json(R.nest_records(_prior_inflow_default(spark, location)), out)
    return read_json_documents(spark, out)


# ---------------------------------------------------------------- money-flow graph

def _graph_tables(spark: SparkSession, location: str) -> Tables:
    from txsentry.session import checkpoint_dir

    checkpoint_dir(spark)
    return _tables(spark, location)


def two_hop_chains(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                   time_range: str = "30d") -> DataFrame:
    """Money passed on twice within 120 s per hop: victim -> mule -> mule -> beneficiary."""
    from txsentry.operators.graph import large_with_time, two_hop_chains as chains

    t = _tables(spark, location)
    return chains(large_with_time(t.transfers, _period(as_of, time_range)))


def forwarding_chain_depth(spark: SparkSession, location: str) -> DataFrame:
    """Per large posted transfer, the length of the longest chain of quick forwards it starts."""
    from txsentry.operators.graph import forwarding_chain_depth as depth, large_with_time

    t = _graph_tables(spark, location)
    return depth(large_with_time(t.transfers))


def fraud_rings(spark: SparkSession, location: str) -> DataFrame:
    """Accounts linked by quick pass-through of large money, grouped into connected rings."""
    from txsentry.operators.graph import fraud_rings as rings, large_with_time

    t = _graph_tables(spark, location)
    return rings(large_with_time(t.transfers))


def fund_trace_from_victims(spark: SparkSession, location: str) -> DataFrame:
    """From each confirmed fraud report, every transfer reached by successive quick forwards."""
    from txsentry.operators.graph import confirmed_fraud_origins, fund_trace, large_with_time

    t = _graph_tables(spark, location)
    large = large_with_time(t.transfers)
    return fund_trace(large, confirmed_fraud_origins(scan_table(spark, location, "disputes"), large))


# ---------------------------------------------------------------- approximate statistics

def approx_counterparty_counts(spark: SparkSession, location: str) -> DataFrame:
    """Per account, approximate distinct receivers it paid and senders that paid it."""
    from txsentry.operators.approx import counterparty_counts
    return counterparty_counts(_raw(spark, location, "transfers"))


def approx_amount_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Monthly approximate quantiles of posted transfer amounts."""
    from txsentry.operators.approx import monthly_amount_quantiles
    return monthly_amount_quantiles(_raw(spark, location, "transfers"))


def heavy_receivers_approx(spark: SparkSession, location: str, k: int = 20) -> DataFrame:
    """The receivers with the most posted inflows."""
    from txsentry.operators.approx import heavy_receivers
    return heavy_receivers(_raw(spark, location, "transfers"), k)


# ---------------------------------------------------------------- analyses of a year of screens

def _year(spark: SparkSession, location: str, as_of: datetime) -> DataFrame:
    from txsentry.plans.analytics import year_screen
    return year_screen(_tables(spark, location), ScreenParams(as_of=as_of))


def daily_risk_counts(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily counts and amounts of screened large transfers per risk level."""
    from txsentry.plans.analytics import daily_risk_counts as daily
    return daily(_year(spark, location, as_of))


def top_suspicious_receivers(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                             k: int = 100) -> DataFrame:
    """The receivers with the most HIGH or MEDIUM large transfers over a year."""
    from txsentry.plans.analytics import top_suspicious_receivers as top
    return top(_year(spark, location, as_of), k)


def screen_hit_rate(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per risk level: screened, labelled and confirmed-fraud transfers and precision."""
    from txsentry.plans.analytics import screen_hit_rate as hit_rate
    return hit_rate(_year(spark, location, as_of), scan_table(spark, location, "disputes"))


def threshold_grid_evaluation(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Precision and recall of each (min_a, min_b) in 0..3 against fraud labels."""
    from txsentry.plans.analytics import threshold_grid_evaluation as grid
    return grid(_year(spark, location, as_of), scan_table(spark, location, "disputes"))


def sample_for_review(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                      per_level: int = 100, seed: int = 7) -> DataFrame:
    """A repeatable random sample of up to 100 screened transfers per risk level."""
    from txsentry.plans.analytics import sample_for_review as sample
    return sample(_year(spark, location, as_of), per_level, seed)


# ---------------------------------------------------------------- models

def fraud_score_model(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                      model_path: str | None = None) -> DataFrame:
    """Learn a fraud score from settled disputes and score the year's large posted transfers.

    The fitted pipeline is saved under ``model_path``; the held-out ROC AUC (odd ids) is
    saved beside it as ``<model_path>_metrics`` and logged.
    """
    import logging

    from txsentry.plans.models import fraud_score_model as fit
    from txsentry.session import checkpoint_dir

    checkpoint_dir(spark)
    t = _tables(spark, location)
    path = _output(spark, location, "fraud_score_model", model_path)
    scores, auc = fit(t, scan_table(spark, location, "disputes"), as_of, path)
    spark.createDataFrame([(float(auc),)], "held_out_auc DOUBLE").write.mode("overwrite").parquet(f"{path}_metrics")
    logging.getLogger("txsentry").info("fraud score model: held-out ROC AUC %.4f", auc)
    return scores


def account_risk_clusters(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                          time_range: str = "1y", k: int = 6) -> DataFrame:
    """Behaviour groups of accounts from their risk indicators and activity (k-means)."""
    from txsentry.plans.models import account_risk_clusters as clusters
    return clusters(_tables(spark, location), _params(as_of, time_range, None, None, None), k)


# ---------------------------------------------------------------- streaming

def _stream_out(spark: SparkSession, location: str, name: str, out: str | None) -> str:
    from txsentry.session import checkpoint_dir

    checkpoint_dir(spark)
    return _output(spark, location, name, out)


def streaming_pass_through_alerts(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Stream transfers and emit every pass-through pair once; restartable from its checkpoint."""
    from txsentry.streaming.pairs import streaming_pass_through_alerts as run
    configure(spark)
    return run(spark, location, _stream_out(spark, location, "stream_pass_through", out))


def streaming_post_login_alerts(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Stream logins and transfers and emit every post-login pair once; restartable."""
    from txsentry.streaming.pairs import streaming_post_login_alerts as run
    configure(spark)
    return run(spark, location, _stream_out(spark, location, "stream_post_login", out))


def streaming_system_stats(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Running dashboard counts over streamed accounts, logins and transfers."""
    from txsentry.streaming.pairs import streaming_system_stats as run
    configure(spark)
    return run(spark, location, _stream_out(spark, location, "stream_stats", out))


def streaming_transfer_alerts(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Alert flags of every large posted transfer, kept exact as transfers and logins stream in."""
    from txsentry.streaming.restating import streaming_transfer_alerts as run
    configure(spark)
    return run(spark, location, _stream_out(spark, location, "stream_transfer_alerts", out))


def streaming_dormancy_alerts(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Dormancy reactivations of streamed transfers, restated when late rows arrive."""
    from txsentry.streaming.restating import streaming_dormancy_alerts as run
    configure(spark)
    return run(spark, location, _stream_out(spark, location, "stream_dormancy", out))


def streaming_feed_upsert(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Apply the streamed transfer feed to the stored transfers; returns the merged table."""
    from txsentry.streaming.restating import streaming_feed_upsert as run
    configure(spark)
    merged, _ = run(spark, location, scan_table(spark, location, "transfers"),
                    _stream_out(spark, location, "stream_feed", out))
    return merged


# ---------------------------------------------------------------- test data

def _rows_of(spark: SparkSession, location: str, table: str) -> int:
    return _raw(spark, location, table).count()


def generate_test_accounts(spark: SparkSession, location: str, n: int | None = None,
                           target: str | None = None) -> DataFrame:
    """Replace the accounts table with n generated accounts ``User_0001`` ...

    Without ``n``, as many accounts as the stored table holds are generated.
    """
    from txsentry.sources.generate import generate_accounts
    from txsentry.sources.sinks import replace_table

    out = _output(spark, location, "generated", target)
    replace_table(generate_accounts(spark, n or _rows_of(spark, location, "accounts")), f"{out}/accounts")
    return spark.read.parquet(f"{out}/accounts")


def generate_test_logins(spark: SparkSession, location: str, n: int | None = None, as_of: datetime = DEFAULT_AS_OF,
                         seed: int = 1, target: str | None = None) -> DataFrame:
    """Replace the logins table with n repeatable random logins of the generated accounts."""
    from txsentry.sources.generate import generate_logins
    from txsentry.sources.sinks import replace_table

    out = _output(spark, location, "generated", target)
    accounts = generate_test_accounts(spark, location, target=out)
    rows = generate_logins(spark, accounts, as_of, seed, n or _rows_of(spark, location, "logins"))
    replace_table(rows, f"{out}/logins")
    return spark.read.parquet(f"{out}/logins")


def generate_test_transactions(spark: SparkSession, location: str, n: int | None = None,
                               as_of: datetime = DEFAULT_AS_OF, seed: int = 1,
                               target: str | None = None) -> DataFrame:
    """Replace the transfers table with n repeatable random posted transfers, ~10% large."""
    from txsentry.sources.generate import generate_transactions
    from txsentry.sources.sinks import replace_table

    out = _output(spark, location, "generated", target)
    accounts = generate_test_accounts(spark, location, target=out)
    rows = generate_transactions(spark, accounts, as_of, seed, n or _rows_of(spark, location, "transfers"))
    replace_table(rows, f"{out}/transfers")
    return spark.read.parquet(f"{out}/transfers")


def mule_accounts(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF, time_range: str = "30d",
                  min_forwarded: int = 2) -> DataFrame:
    """Accounts that passed on at least two large inflows within 120 s during the period."""
    from txsentry.operators.graph import large_with_time, mule_accounts as mules

    t = _tables(spark, location)
    return mules(large_with_time(t.transfers, _period(as_of, time_range)), min_forwarded)


# ---------------------------------------------------------------- investigations

def transfer_history(spark: SparkSession, location: str) -> DataFrame:
    """Every state each transfer has had and when it was known."""
    from txsentry.operators.history import transfer_history as history
    return history(*(_raw(spark, location, name) for name in ("transfers", "transfer_arrivals", "transfer_feed")))


def screen_request_diff(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Transfers that stored requests' screens gain or lose once late rows and corrections are known."""
    from txsentry.plans.restated import screen_request_diff as diff
    t = _graph_tables(spark, location)
    return diff(t.accounts, t.logins, transfer_history(spark, location), _raw(spark, location, "screen_requests"), as_of)


def stolen_funds_held(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """How much confirmed stolen money each receiving account still holds, to freeze the right ones first."""
    from txsentry.operators.investigations import stolen_funds_held as held
    return held(_raw(spark, location, "transfers"), _raw(spark, location, "disputes"), as_of)


def unfamiliar_login_transfers(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                               time_range: str = "30d") -> DataFrame:
    """Likely takeovers: large transfers right after a login from an address or device new to the account."""
    from txsentry.operators.investigations import unfamiliar_login_transfers as unfamiliar
    t = _tables(spark, location)
    return unfamiliar(t.transfers, t.logins, _period(as_of, time_range))


def new_payee_transfers(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                        time_range: str = "30d") -> DataFrame:
    """Likely scam payments: large transfers to receivers the sender never paid before."""
    from txsentry.operators.investigations import new_payee_transfers as new_payees
    return new_payees(_raw(spark, location, "transfers"), _period(as_of, time_range))


def split_payments(spark: SparkSession, location: str) -> DataFrame:
    """Smaller transfers of one sender that together reach the large-transfer threshold within 24 hours."""
    from txsentry.operators.investigations import split_payments as split
    return split(_raw(spark, location, "transfers"))


def shared_contact_groups(spark: SparkSession, location: str) -> DataFrame:
    """Accounts linked by shared phone numbers or e-mail addresses, to find one person behind several."""
    from txsentry.operators.investigations import shared_contact_groups as groups
    return groups(_raw(spark, location, "accounts"))


def missed_frauds(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF, time_range: str = "1y") -> DataFrame:
    """Confirmed frauds that the screen doesn't flag, each with the reason it was missed."""
    from txsentry.operators.investigations import missed_frauds as missed
    return missed(_tables(spark, location), _raw(spark, location, "disputes"), _period(as_of, time_range))


def fraud_case_files(spark: SparkSession, location: str) -> DataFrame:
    """One case file per account that received stolen money."""
    from txsentry.operators.investigations import fraud_case_files as cases
    return cases(_tables(spark, location), _raw(spark, location, "disputes"))
