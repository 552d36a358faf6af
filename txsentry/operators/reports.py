"""Per-account indicators, dashboard counts and the display shapes of screen rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txsentry.config import Period, ScreenParams
from txsentry.functions.columns import is_large_posted
from txsentry.operators.metrics import receiver_inflow, sender_metrics, transfer_flags
from txsentry.operators.rules import INFLOW_COLUMNS, login_set, transfer_set
from txsentry.session import checkpoint_dir
from txsentry.sources.schemas import MONEY_SUM
from txsentry.sources.tables import Tables

# Interface labels: risk level, account type and period token, in Chinese as shown to analysts.
RISK_LABELS = {"HIGH": "高风险", "MEDIUM": "中风险", "LOW": "低风险"}
TYPE_LABELS = {"personal": "个人账户", "business": "企业账户"}
RANGE_LABELS = {"24h": "24小时", "3d": "3天", "7d": "7天", "30d": "30天", "6m": "6个月", "1y": "1年"}
# Shown when a transfer has no memo.
NO_DESCRIPTION = "无描述"
CURRENCY_SIGN = "¥"


def risk_indicators(tables: Tables, period: Period, p: ScreenParams = ScreenParams()) -> DataFrame:
    """One row per account: A and B as sender, inflow C as receiver; zeros when inactive."""
    large = transfer_set(tables.transfers, period, large=True, threshold=p.large_amount)
    logins = login_set(tables.logins, period, dedupe=False)
    per_sender = sender_metrics(transfer_flags(large, large, logins, p.pass_through_gap_s, p.login_gap_s))
    c = receiver_inflow(transfer_set(tables.transfers, period, posted=True, columns=INFLOW_COLUMNS))
    return (
        tables.accounts.select(F.col("id").alias("account_id"))
        .join(per_sender, "account_id", "left")
        .join(c.select(F.col("receiver_account_id").alias("account_id"), F.col("inflow").alias("metric_c")),
              "account_id", "left")
        .select(
            "account_id",
            F.coalesce("metric_a", F.lit(0).cast("long")).alias("metric_a"),
            F.coalesce("metric_b", F.lit(0).cast("long")).alias("metric_b"),
            F.coalesce("metric_c", F.lit(0).cast(MONEY_SUM)).alias("metric_c"),
        )
    )


def indicators_summary(indicators: DataFrame) -> DataFrame:
    """One row of counts and averages over the per-account indicators."""
    return indicators.agg(
        F.count(F.lit(1)).cast("long").alias("total_accounts"),
        F.count(F.when(F.col("metric_a") > 0, 1)).cast("long").alias("accounts_with_metric_a"),
        F.count(F.when(F.col("metric_b") > 0, 1)).cast("long").alias("accounts_with_metric_b"),
        F.count(F.when(F.col("metric_c") == 0, 1)).cast("long").alias("accounts_with_metric_c_zero"),
        F.avg(F.col("metric_a").cast("double")).alias("avg_metric_a"),
        F.avg(F.col("metric_b").cast("double")).alias("avg_metric_b"),
        F.avg(F.col("metric_c").cast("double")).alias("avg_metric_c"),
    ).select(
        "total_accounts",
        *[F.when(F.col("total_accounts") > 0, F.col(c)).alias(c) for c in (
            "accounts_with_metric_a", "accounts_with_metric_b", "accounts_with_metric_c_zero",
            "avg_metric_a", "avg_metric_b", "avg_metric_c")],
    )


def system_stats(tables: Tables, posted_only: bool = True) -> DataFrame:
    """Dashboard counts: distinct ids per table and of large transfers (any time).

    ``posted_only`` counts only posted large transfers; without it every large amount
    counts, whatever its status.
    """
    large = is_large_posted() if posted_only else (F.col("amount") >= F.lit(50000).cast("decimal(15,2)"))
    ids = (
        tables.accounts.select(F.lit(0).alias("tbl"), "id")
        .unionByName(tables.logins.select(F.lit(1).alias("tbl"), "id"))
        .unionByName(tables.transfers.select(F.lit(2).alias("tbl"), "id"))
        .unionByName(tables.transfers.where(F.coalesce(large, F.lit(False))).select(F.lit(3).alias("tbl"), "id"))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    return ids.agg(*[
        F.count(F.when(F.col("tbl") == i, 1)).cast("long").alias(name)
        for i, name in enumerate(["total_accounts", "total_logins", "total_transactions", "large_transactions"])
    ])


def recent_transactions(tables: Tables, limit: int = 100) -> DataFrame:
    """The newest transfers of any size or status whose two parties exist, with names.

    The newest rows are taken first, per partition before any shuffle, and only their
    parties are looked up. Where so many of them name an unknown party that fewer than
    ``limit`` are left, the parties of the whole table are checked.
    """
    from pyspark.sql import Window

    ids = tables.accounts.select("id")
    order = [F.col("created_at").desc_nulls_last(), F.col("id").asc()]
    tx = tables.transfers.select("id", "created_at", "amount", "description", "status", "sender_account_id", "receiver_account_id")

    def newest(rows: DataFrame, n: int) -> DataFrame:
        ranked = rows.withColumn("_rank", F.dense_rank().over(Window.orderBy(*order)))  # repeated rows share a rank
        return ranked.where(F.col("_rank") <= n).drop("_rank").distinct()

    def with_parties(rows: DataFrame) -> DataFrame:
        return (rows.join(ids.withColumnRenamed("id", "sender_account_id"), "sender_account_id", "left_semi")
                .join(ids.withColumnRenamed("id", "receiver_account_id"), "receiver_account_id", "left_semi"))

    checkpoint_dir(tx.sparkSession)
    candidates = newest(tx, 2 * limit).checkpoint()
    known = with_parties(candidates)
    enough = known.count() >= limit or candidates.count() < 2 * limit
    top = newest(known if enough else with_parties(tx), limit)
    names = tables.accounts.select("id", "name")
    out = (
        top.join(names.select(F.col("id").alias("sender_account_id"), F.col("name").alias("sender_name")),
                 "sender_account_id")
        .join(names.select(F.col("id").alias("receiver_account_id"), F.col("name").alias("receiver_name")),
              "receiver_account_id")
    )
    return out.select("id", "created_at", "amount", "description", "status", "sender_name", "receiver_name") \
        .orderBy(*order)


DISPLAY_TIME = "yyyy-MM-dd HH:mm:ss"


def format_records(screen: DataFrame) -> DataFrame:
    """Times as text, money as double, missing phone and email as ''; memo stays null."""
    blank = ["victim_phone", "victim_email", "suspicious_phone", "suspicious_email"]
    cols = []
    for c in screen.columns:
        if c == "transaction_time":
            cols.append(F.date_format(c, DISPLAY_TIME).alias(c))
        elif c in ("amount", "metric_c"):
            cols.append(F.col(c).cast("double").alias(c))
        elif c in blank:
            cols.append(F.coalesce(F.col(c), F.lit("")).alias(c))
        else:
            cols.append(F.col(c))
    return screen.select(*cols)


def _label(col, labels: dict[str, str], passthrough: bool):
    expr = None
    for key, text in labels.items():
        expr = F.when(col == key, F.lit(text)) if expr is None else expr.when(col == key, F.lit(text))
    return expr.otherwise(col if passthrough else F.lit(None).cast("string"))


def money_text(col):
    """'¥' and the amount with comma grouping and two decimals, e.g. '¥50,000.00'."""
    return F.concat(F.lit(CURRENCY_SIGN), F.format_number(col, 2))


def label_report(screen: DataFrame, range_token: str) -> DataFrame:
    """Interface labels for level, account types and period; amounts as yuan text."""
    return screen.select(
        "transaction_id",
        _label(F.col("risk_level"), RISK_LABELS, True).alias("risk_label"),
        _label(F.col("victim_type"), TYPE_LABELS, True).alias("victim_type_label"),
        _label(F.col("suspicious_type"), TYPE_LABELS, True).alias("suspicious_type_label"),
        _label(F.lit(range_token), RANGE_LABELS, True).alias("range_label"),
        money_text(F.col("amount")).alias("amount_text"),
        F.coalesce(F.nullif(F.col("description"), F.lit("")), F.lit(NO_DESCRIPTION)).alias("description_text"),
    )


def _party_struct(prefix: str):
    return F.struct(
        F.col(f"{prefix}_account_id").alias("account_id"), F.col(f"{prefix}_name").alias("name"),
        F.col(f"{prefix}_phone").alias("phone"), F.col(f"{prefix}_email").alias("email"),
        F.col(f"{prefix}_type").alias("type"),
    )


NESTED_COLUMNS = ["transaction_id", "transaction_time", "amount", "description",
                  "victim_account", "suspicious_account", "risk_metrics", "risk_level"]


def nest_records(screen: DataFrame) -> DataFrame:
    """Wide screen rows to nested records: one struct per party and one for the metrics."""
    return screen.select(
        "transaction_id", "transaction_time", "amount", "description",
        _party_struct("victim").alias("victim_account"),
        _party_struct("suspicious").alias("suspicious_account"),
        F.struct("metric_a", "metric_b", "metric_c").alias("risk_metrics"),
        "risk_level",
    )


def result_envelope(screen: DataFrame, range_token: str, min_a: int | None, min_b: int | None,
                    max_c: int | None) -> DataFrame:
    """Response envelope, one row per listed transfer, over an already limited screen.

    ``total_count`` is the row count after the limit; ``position`` is the 1-based place
    in the screen's order.
    """
    from txsentry.operators.ordering import with_positions
    from txsentry.plans.screens import newest_first_order

    nested = with_positions(nest_records(screen), newest_first_order())
    total = nested.agg(F.count(F.lit(1)).cast("long").alias("total_count"))
    criteria = F.struct(
        F.lit(min_a).cast("int").alias("min_metric_a"),
        F.lit(min_b).cast("int").alias("min_metric_b"),
        F.lit(max_c).cast("int").alias("max_metric_c"),
    )
    return nested.select(
        F.lit("success").alias("status"), F.lit(range_token).alias("time_range"), criteria.alias("criteria"),
        total.scalar().alias("total_count"), "position", *NESTED_COLUMNS,
    )


def json_documents(nested: DataFrame) -> DataFrame:
    """One JSON text per nested row; nulls written as null, times as 'YYYY-MM-DD HH:MM:SS'."""
    doc = F.to_json(
        F.struct(*[F.col(c) for c in nested.columns]),
        {"ignoreNullFields": "false", "timestampFormat": DISPLAY_TIME},
    )
    return nested.select("transaction_id", doc.alias("doc"))
