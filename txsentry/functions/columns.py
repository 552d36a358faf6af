"""Column expressions shared by the jobs. All are built-in Spark functions."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from txsentry.config import FALLBACK_HOURS, RANGE_HOURS


def ts_lit(value: datetime) -> Column:
    """A timestamp literal read in the session time zone (UTC), whatever the host's zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def whole_seconds(col: Column | str) -> Column:
    """Truncate a timestamp to the second; null stays null."""
    return F.date_trunc("second", F.col(col) if isinstance(col, str) else col)


def epoch_seconds(col: Column | str) -> Column:
    return F.unix_seconds(F.col(col) if isinstance(col, str) else col)


def norm_code(col: Column | str) -> Column:
    """Status-like code: trailing spaces removed and lower-cased; leading spaces kept."""
    return F.lower(F.rtrim(F.col(col) if isinstance(col, str) else col))


def is_posted(status: Column | str = "status") -> Column:
    """True when the status, right-trimmed, equals 'posted' ignoring case."""
    return F.coalesce(norm_code(status) == F.lit("posted"), F.lit(False))


def is_large_posted(amount: Column | str = "amount", status: Column | str = "status",
                    threshold: Decimal = Decimal("50000")) -> Column:
    amt = F.col(amount) if isinstance(amount, str) else amount
    return is_posted(status) & (amt >= F.lit(threshold).cast("decimal(15,2)"))


def range_hours_col(token: Column | str) -> Column:
    """Hours of a period token, compared ignoring case and trailing spaces.

    Leading spaces are significant, and anything unknown, empty or null gives the
    fallback of 24 hours.
    """
    tok = norm_code(token)
    expr = None
    for key, hours in RANGE_HOURS.items():
        expr = (F.when(tok == key, F.lit(hours)) if expr is None else expr.when(tok == key, F.lit(hours)))
    return expr.otherwise(F.lit(FALLBACK_HOURS)).cast("int")


def in_period_col(t: Column, start: datetime | None, end: datetime | None) -> Column:
    """``start <= t < end`` on a raw timestamp column. Null times fall in no period.

    Start and end are whole seconds, so the test on the raw value equals the test on
    the value cut to the second, and it can be pushed down to the Parquet scan.
    """
    cond = t.isNotNull()
    if start is not None:
        cond = cond & (t >= ts_lit(start))
    if end is not None:
        cond = cond & (t < ts_lit(end))
    return cond
