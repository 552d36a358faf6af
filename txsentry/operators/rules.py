"""Row rules every screen applies before it measures anything.

* a transfer or login stored more than once counts once (copies share the id);
* times are compared in whole seconds;
* "posted" is the status right-trimmed, compared ignoring case;
* "large" is posted and at or above the threshold;
* a null time lies in no period.

Period filters are written on the raw columns so that they reach the Parquet scan
as pushed filters; the truncation to seconds happens after the scan.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txsentry.config import LARGE_AMOUNT, Period
from txsentry.functions.columns import in_period_col, is_large_posted, is_posted, whole_seconds

# Working-set columns of a transfer, with ``t`` the time cut to the second.
LEG_COLUMNS = ("id", "sender_account_id", "receiver_account_id", "amount", "t")
# What an inflow sum needs.
INFLOW_COLUMNS = ("id", "receiver_account_id", "amount")


def in_period(df: DataFrame, time_col: str, period: Period | None) -> DataFrame:
    """Keep rows with ``start <= time < end``; ``None`` keeps every row with a time."""
    if period is None:
        return df.where(F.col(time_col).isNotNull())
    return df.where(in_period_col(F.col(time_col), period.start, period.end))


def period_between(start: datetime | None, end: datetime | None) -> Period:
    return Period(start, end)


def transfer_set(
    transfers: DataFrame,
    period: Period | None = None,
    *,
    posted: bool = True,
    large: bool = False,
    threshold: Decimal = LARGE_AMOUNT,
    extra: tuple[str, ...] = (),
    dedupe: bool = True,
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """Transfers of a period as a working set: ``LEG_COLUMNS`` plus ``extra``.

    ``large`` implies posted. Rows sharing an id are identical copies, so repeats are
    dropped with a ``distinct`` after the projection: a hash aggregate with map-side
    pre-aggregation whose shuffle carries only the needed columns. ``columns`` narrows
    the projection (it must keep ``id`` when de-duplicating).
    """
    df = in_period(transfers, "created_at", period)
    if large:
        df = df.where(is_large_posted("amount", "status", threshold))
    elif posted:
        df = df.where(is_posted("status"))
    wanted = columns or (*LEG_COLUMNS, *extra)
    df = df.select(*[whole_seconds("created_at").alias("t") if c == "t" else F.col(c) for c in wanted])
    return df.distinct() if dedupe else df


def login_set(logins: DataFrame, period: Period | None = None, *, dedupe: bool = True) -> DataFrame:
    """Logins of a period: ``id, account_id, t`` with ``t`` cut to the second."""
    df = in_period(logins, "login_at", period).select(
        "id", "account_id", whole_seconds("login_at").alias("t")
    )
    return df.distinct() if dedupe else df


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per stored row; the stored copies of an id are identical rows."""
    return df.distinct()
