"""Jobs for fraud investigators: stolen money, takeovers, scam and split payments, shared contacts.

Histories are read as aggregates per account and day wherever an answer depends on all earlier
rows, so a collection account with a tenth of all transfers is spread over one task per day.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txsentry.config import LARGE_AMOUNT, PASS_THROUGH_GAP_S, SLICE_S, Period
from txsentry.functions.columns import epoch_seconds, is_large_posted, is_posted, whole_seconds
from txsentry.operators.graph import connected_components
from txsentry.operators.metrics import sender_metrics, transfer_flags
from txsentry.operators.periods import period_post_login_pairs
from txsentry.operators.rules import in_period, login_set, transfer_set
from txsentry.operators.temporal import interval_pairs
from txsentry.sources.schemas import MONEY_SUM
from txsentry.sources.tables import Tables

SPLIT_WINDOW_S = 86400


def _day(seconds: Column) -> Column:
    return F.floor(seconds / SLICE_S).cast("long")


def confirmed_frauds(disputes: DataFrame) -> DataFrame:
    """Disputes that were confirmed as fraud: ``id`` (of the transfer), ``dispute_id, reported_at``."""
    return disputes.where("is_fraud").select(F.col("transaction_id").alias("id"), "dispute_id", "reported_at")


def stolen_funds_held(transfers: DataFrame, disputes: DataFrame, as_of: datetime) -> DataFrame:
    """Per account that received stolen money, how much of it is still there; stolen money leaves first.

    The balance ``held = max(0, held + change)`` after all changes equals their sum less the lowest
    running sum (or less 0, if that never fell below 0). Sums and lowest running sums are
    taken per account and day and then put together, so no task sorts a busy account's history.
    """
    moves = transfer_set(transfers, Period(None, as_of)).where("amount > 0 and sender_account_id != receiver_account_id")
    stolen = moves.join(confirmed_frauds(disputes).select("id").distinct(), "id", "left_semi") \
        .select(F.col("receiver_account_id").alias("account_id"), "t", "amount", F.lit(True).alias("stolen"))
    spent = moves.select(F.col("sender_account_id").alias("account_id"), "t", "amount", F.lit(False).alias("stolen")) \
        .join(stolen.select("account_id").distinct(), "account_id", "left_semi")
    second = epoch_seconds("t")
    amount = F.when(F.col("stolen"), F.col("amount"))
    # inflows of a second come before its outflows, so the lowest point of a second is its end or its start
    steps = stolen.unionByName(spent).groupBy("account_id", _day(second).alias("day"), second.alias("s")).agg(
        F.sum(F.when(F.col("stolen"), F.col("amount")).otherwise(-F.col("amount"))).cast(MONEY_SUM).alias("change"),
        F.count(amount).alias("n"), F.sum(amount).cast(MONEY_SUM).alias("in"))
    running = F.sum("change").over(Window.partitionBy("account_id", "day").orderBy("s"))
    days = steps.withColumn("running", running).groupBy("account_id", "day").agg(
        F.sum("change").alias("change"), F.min("running").alias("lowest"), F.sum("n").alias("n"), F.sum("in").alias("in"))
    before = F.coalesce(F.sum("change").over(Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    out = days.withColumn("lowest", before + F.col("lowest")).groupBy("account_id").agg(
        F.sum("n").cast("long").alias("stolen_transfers"), F.sum("in").cast(MONEY_SUM).alias("stolen_amount"),
        (F.sum("change") - F.least(F.min("lowest"), F.lit(0))).cast(MONEY_SUM).alias("held_amount"))
    return out.withColumn("moved_on_amount", (F.col("stolen_amount") - F.col("held_amount")).cast(MONEY_SUM))


def unfamiliar_login_transfers(transfers: DataFrame, logins: DataFrame, period: Period) -> DataFrame:
    """Large transfers of the period sent right after a login from a new address or device.

    A value is new if the account's first login with it, over all history, isn't earlier than
    the login itself. So logins are never compared in pairs: three grouped minima are enough.
    """
    pairs = period_post_login_pairs(transfers, logins, period)
    judged = pairs.groupBy("transaction_id").agg(
        F.max_by(F.struct("account_id", "login_id", "login_at", "gap_seconds"), F.struct("login_at", "login_id")).alias("_l")) \
        .select("transaction_id", "_l.*")

    def address(value: str) -> Column:
        return F.lower(F.trim(value))

    times = logins.select("account_id", whole_seconds("login_at").alias("t"), address("ip_address").alias("address"), F.col("user_agent").alias("device"))
    used = logins.select(F.col("id").alias("login_id"), address("ip_address").alias("address"), F.col("user_agent").alias("device")).distinct()
    out = judged.join(used, "login_id")
    for name in ("address", "device"):
        first = times.where(F.col(name).isNotNull()).groupBy("account_id", name).agg(F.min("t").alias(f"first_{name}"))
        out = out.join(first, ["account_id", name], "left")
        out = out.withColumn(f"new_{name}", F.coalesce((F.trim(name) != "") & (F.col(f"first_{name}") >= F.col("login_at")), F.lit(False)))
    started = times.groupBy("account_id").agg(F.min("t").alias("first_login"))
    return (out.join(started, "account_id").where("first_login < login_at and (new_address or new_device)")
            .select("transaction_id", "account_id", "login_id", "gap_seconds", "new_address", "new_device"))


def new_payee_transfers(transfers: DataFrame, period: Period) -> DataFrame:
    """Large transfers of the period to receivers whom the sender never paid before, with the
    number and the largest amount of the sender's earlier payments.

    Payments in the same second aren't earlier. First payments come from a grouped minimum. Count
    and maximum come from the days before, as one row per sender and day, and from the rows
    of the day itself, both only for senders that have such a transfer.
    """
    posted = transfer_set(transfers, Period(None, period.end))
    firsts = posted.groupBy("sender_account_id", "receiver_account_id").agg(F.min("t").alias("first_t"))
    large = transfer_set(transfers, period, large=True)
    found = large.join(firsts, ["sender_account_id", "receiver_account_id"]).where("t = first_t").drop("first_t")
    day, second = _day(epoch_seconds("t")).alias("day"), epoch_seconds("t").alias("s")
    payments = posted.join(found.select("sender_account_id").distinct(), "sender_account_id", "left_semi") \
        .groupBy("sender_account_id", day, second).agg(F.count(F.lit(1)).alias("n"), F.max("amount").alias("most"))
    by_day = payments.groupBy("sender_account_id", "day").agg(F.sum("n").alias("n"), F.max("most").alias("most"))

    def running(rows: DataFrame, keys: list[str], order: str, prefix: str) -> DataFrame:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return rows.select(*keys, order, F.sum("n").over(earlier).alias(f"{prefix}_n"), F.max("most").over(earlier).alias(f"{prefix}_most"))

    within = running(payments, ["sender_account_id", "day"], "s", "same")
    before = running(by_day, ["sender_account_id"], "day", "past")
    return (found.withColumns({"day": day, "s": second}).join(within, ["sender_account_id", "day", "s"]).join(before, ["sender_account_id", "day"])
            .select(F.col("id").alias("transaction_id"), "sender_account_id", "receiver_account_id", F.col("t").alias("transaction_time"), "amount",
                    (F.coalesce("same_n", F.lit(0)) + F.coalesce("past_n", F.lit(0))).cast("long").alias("earlier_payments"),
                    F.greatest("same_most", "past_most").alias("earlier_max")))


def split_payments(transfers: DataFrame, threshold: Decimal = LARGE_AMOUNT, window_s: int = SPLIT_WINDOW_S) -> DataFrame:
    """Transfers below the threshold that reach it together with the sender's others of the 24 hours up to them.

    Rows are keyed by sender and window-wide slice of time, and each is copied into the next
    slice, where later windows still reach it.
    """
    small = transfer_set(transfers).where((F.col("amount") > 0) & (F.col("amount") < F.lit(threshold))).withColumn("s", epoch_seconds("t"))
    own = F.floor(F.col("s") / window_s).cast("long")
    copies = small.select("id", "sender_account_id", "t", "s", "amount", F.posexplode(F.array(own, own + 1)).alias("copy", "slice"))
    window = Window.partitionBy("sender_account_id", "slice").orderBy("s").rangeBetween(1 - window_s, 0)
    summed = copies.withColumns({"window_transfers": F.count(F.lit(1)).over(window), "window_amount": F.sum("amount").over(window).cast(MONEY_SUM)})
    return summed.where((F.col("copy") == 0) & (F.col("window_amount") >= F.lit(threshold))).select(
        F.col("id").alias("transaction_id"), "sender_account_id", F.col("t").alias("transaction_time"), "window_transfers", "window_amount")


def shared_contact_groups(accounts: DataFrame) -> DataFrame:
    """Accounts that share a phone number or an e-mail address, directly or through others.

    Each value links its accounts to the smallest of them, so a value that very many accounts
    share gives one link an account and not one a pair.
    """
    phone = F.regexp_replace(F.regexp_replace("phone", r"^\s*\+86", ""), "[^0-9]", "")
    contacts = accounts.select("id", F.explode(F.array(
        F.struct(F.lit("phone").alias("kind"), phone.alias("value")),
        F.struct(F.lit("email").alias("kind"), F.lower(F.trim("email")).alias("value")))).alias("contact")).where("contact.value != ''")
    least = contacts.groupBy("contact").agg(F.min("id").alias("dst"))
    links = contacts.join(least, "contact").where("id != dst").select(F.col("id").alias("src"), "dst")
    groups = connected_components(links).select(F.col("v").alias("account_id"), F.col("label").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("account_id", "group_id", "group_size")


def missed_frauds(tables: Tables, disputes: DataFrame, period: Period) -> DataFrame:
    """Confirmed frauds that the screen of the period doesn't flag, with the first reason that applies.

    A transfer is flagged (HIGH or MEDIUM) if its sender has a pass-through or post-login
    transfer in the period; what its receiver got before only tells the two levels apart.
    """
    reports = confirmed_frauds(disputes).groupBy("id").agg(F.count(F.lit(1)).alias("reports"), F.min("reported_at").alias("first_reported_at"))
    large = transfer_set(tables.transfers, period, large=True)
    flagged = sender_metrics(transfer_flags(large, large, login_set(tables.logins, period, dedupe=False))).select(
        F.col("account_id").alias("sender_account_id"), F.lit(True).alias("signal"))
    named = tables.transfers.select("id", "sender_account_id", "receiver_account_id", "amount", "status", "created_at").distinct()
    found = reports.join(named.join(reports.select("id"), "id", "left_semi").withColumn("known", F.lit(True)), "id", "left")
    for party in ("sender", "receiver"):
        ids = tables.accounts.select(F.col("id").alias(f"{party}_account_id")).distinct().withColumn(f"{party}_known", F.lit(True))
        found = found.join(ids, f"{party}_account_id", "left")
    inside = in_period(named.select("id", "created_at"), "created_at", period).select("id", F.lit(True).alias("inside")).join(reports.select("id"), "id", "left_semi")
    found = found.join(inside, "id", "left").join(flagged, "sender_account_id", "left")
    reason = (F.when(F.col("known").isNull(), "unknown_transfer").when(F.col("inside").isNull(), "outside_period")
              .when(~is_posted("status"), "not_posted").when(~is_large_posted("amount", "status"), "below_threshold")
              .when(F.col("sender_known").isNull() | F.col("receiver_known").isNull(), "unknown_party")
              .when(F.col("signal").isNull(), "no_signal"))
    return found.withColumn("reason", reason).where("reason is not null").select(
        F.col("id").alias("transaction_id"), "reason", "amount", "reports", "first_reported_at")


def fraud_case_files(tables: Tables, disputes: DataFrame, gap_s: int = PASS_THROUGH_GAP_S) -> DataFrame:
    """One case per account that received stolen money: holder, thefts, reports and where the money went.

    Lists are ordered by time (nulls last), then by id; without entries they are empty.
    """
    def ordered(*fields: str | Column) -> Column:
        late = F.col("t").isNull().alias("_late")
        entries = F.array_sort(F.collect_list(F.struct(late, "t", "id", F.struct(*fields).alias("entry"))))
        return F.transform(entries, lambda e: e["entry"])

    transaction = (F.col("id").alias("transaction_id"), F.col("t").alias("transaction_time"), "amount")
    posted = tables.transfers.where(is_posted("status")).select(
        "id", "sender_account_id", "receiver_account_id", "amount", whole_seconds("created_at").alias("t")).distinct()
    reports = confirmed_frauds(disputes)
    thefts = posted.join(reports.select("id").distinct(), "id", "left_semi").withColumnRenamed("receiver_account_id", "account_id")
    senders = tables.accounts.select(F.col("id").alias("sender_account_id"), F.col("name").alias("sender_name"))
    cases = thefts.join(senders, "sender_account_id", "left").groupBy("account_id").agg(
        ordered(*transaction, "sender_account_id", "sender_name").alias("thefts"))
    named = reports.join(thefts.select("id", "account_id"), "id").groupBy("account_id").agg(F.array_sort(F.collect_set("dispute_id")).alias("dispute_ids"))
    outflows = posted.where("t is not null").select(F.col("id").alias("target_id"), F.col("sender_account_id").alias("account_id"),
                                                    F.col("t").alias("target_t"), "amount", "receiver_account_id")
    triggers = thefts.where("t is not null").select(F.col("id").alias("trigger_id"), "account_id", F.col("t").alias("trigger_t"))
    onward = interval_pairs(triggers, outflows, gap_s, keep=("amount", "receiver_account_id")).where("trigger_id != target_id").select(
        "account_id", F.col("target_id").alias("id"), F.col("target_t").alias("t"), "amount", "receiver_account_id").distinct()
    moved = onward.groupBy("account_id").agg(ordered(*transaction, "receiver_account_id").alias("moved_on"))
    holders = tables.accounts.select(F.col("id").alias("account_id"), "name", "phone", "email", "status")
    return (cases.join(named, "account_id").join(moved, "account_id", "left").join(holders, "account_id", "left")
            .select("account_id", "name", "phone", "email", "status", "thefts", "dispute_ids",
                    F.coalesce("moved_on", F.array()).alias("moved_on")))
