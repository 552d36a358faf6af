"""SQL surface: the period-token function and the screen as a SQL table function.

Analysts call them by name from Spark SQL once the tables are registered as views:

    SELECT * FROM risk_transactions(TIMESTAMP'2025-01-01 00:00:00', 720, 1, 1, 0)
    ORDER BY transaction_time DESC, amount DESC, transaction_id LIMIT 50 OFFSET 100
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

from txsentry.config import FALLBACK_HOURS, RANGE_HOURS
from txsentry.sources.tables import scan_table

_HERE = Path(__file__).resolve().parent


def register_tables(spark: SparkSession, location: str, tables=("accounts", "logins", "transfers")) -> None:
    """Register the stored tables as temporary views under their own names."""
    for name in tables:
        scan_table(spark, location, name).createOrReplaceTempView(name)


def register_range_hours(spark: SparkSession) -> None:
    """``range_hours(token)``: hours of a period token; unknown, empty or null gives 24."""
    cases = " ".join(f"WHEN '{tok}' THEN {hours}" for tok, hours in RANGE_HOURS.items())
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION range_hours(token STRING) RETURNS INT "
        f"RETURN CAST(CASE lower(rtrim(token)) {cases} ELSE {FALLBACK_HOURS} END AS INT)"
    )


def register_risk_transactions(spark: SparkSession) -> None:
    """``risk_transactions(as_of, hours, min_a, min_b, max_c)``: the canonical screen as a table.

    The body uses the same plan as the DataFrame screen: one windowed pass per
    (account, day) finds the latest trigger before each large transfer.
    """
    spark.sql((_HERE / "risk_transactions.sql").read_text())
