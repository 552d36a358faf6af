"""Screening constants and the parameters every job shares.

Money is exact ``DECIMAL``; times are UTC and compared in whole seconds.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from decimal import Decimal

# Period tokens of the screening interface and the hours each one stands for.
# Months and years are fixed lengths (180 and 365 days), never calendar units.
RANGE_HOURS = {"24h": 24, "3d": 72, "7d": 168, "30d": 720, "6m": 4320, "1y": 8760}

# Hours used by the SQL token function when a token is unknown, empty or null.
FALLBACK_HOURS = 24

# A transfer is "large" at or above this amount (and only when posted).
LARGE_AMOUNT = Decimal("50000")

# Metric A: an outbound large transfer within this many seconds after a large inflow.
PASS_THROUGH_GAP_S = 120
# Metric B: an outbound large transfer within this many seconds after a login.
LOGIN_GAP_S = 300
# Dormancy: an inflow at least this long after the receiver's previous inflow (31 days).
DORMANCY_GAP_S = 31 * 86400
# Look-back of the per-transfer prior-inflow rule (30 days).
PRIOR_INFLOW_S = 30 * 86400
# Metric look-back of the trailing screen (30 days).
TRAILING_METRIC_S = 30 * 86400
# Furthest look-back of the paged listing (30 days).
PAGE_MAX_BACK_S = 30 * 86400

# The interface's "rule off" value for the C ceiling; the dormancy screen treats
# any ceiling at or above this as "keep every row".
C_OFF_SWITCH = 999999000

# Result cap of the listing and the trailing screen.
RESULT_LIMIT = 1000

# Time slice that the per-account time-ordered operators partition by, so that one
# busy account is spread over many tasks.
SLICE_S = 86400

DEFAULT_AS_OF = datetime(2025, 1, 1, 0, 0, 0)


def range_hours(token: str) -> int:
    """Hours of a period token; raises on an unknown token."""
    if token not in RANGE_HOURS:
        raise ValueError(f"unknown time range {token!r}; expected one of {sorted(RANGE_HOURS)}")
    return RANGE_HOURS[token]


@dataclass(frozen=True)
class Period:
    """Half-open period ``[start, end)``; ``None`` leaves a side unbounded."""

    start: datetime | None
    end: datetime | None

    @staticmethod
    def last_hours(as_of: datetime, hours: int) -> "Period":
        return Period(as_of - timedelta(hours=hours), as_of)


@dataclass(frozen=True)
class ScreenParams:
    """Parameters of a screen. ``None`` thresholds drop that condition."""

    as_of: datetime = DEFAULT_AS_OF
    hours: int = RANGE_HOURS["30d"]
    min_a: int | None = 1
    min_b: int | None = 1
    max_c: int | None = 0
    large_amount: Decimal = LARGE_AMOUNT
    pass_through_gap_s: int = PASS_THROUGH_GAP_S
    login_gap_s: int = LOGIN_GAP_S

    @staticmethod
    def for_range(token: str = "30d", **kw) -> "ScreenParams":
        return ScreenParams(hours=range_hours(token), **kw)

    @property
    def period(self) -> Period:
        return Period.last_hours(self.as_of, self.hours)

    def with_(self, **kw) -> "ScreenParams":
        return replace(self, **kw)
