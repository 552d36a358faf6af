"""Reading the stored tables with their fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txsentry.sources.schemas import SCHEMAS


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def scan_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read one stored table from ``location`` with its fixed schema (no inference)."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(location, table))


@dataclass(frozen=True)
class Tables:
    """The three tables a screen reads."""

    accounts: DataFrame
    logins: DataFrame
    transfers: DataFrame


def load_tables(spark: SparkSession, location: str) -> Tables:
    return Tables(
        accounts=scan_table(spark, location, "accounts"),
        logins=scan_table(spark, location, "logins"),
        transfers=scan_table(spark, location, "transfers"),
    )
