"""Reading the three tables from a relational database in parallel ranges of id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsentry.sources.schemas import SCHEMAS
from txsentry.sources.tables import Tables


def id_bounds(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest id of a table, asked of the database itself (one row)."""
    q = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_jdbc(spark: SparkSession, url: str, table: str, partitions: int = 64,
              properties: dict[str, str] | None = None, bounds: tuple[int, int] | None = None,
              source_table: str | None = None) -> DataFrame:
    """Read one table with ``partitions`` parallel range queries on ``id``.

    Each task issues ``WHERE id >= lo AND id < hi`` for its slice, so the database
    serves the ranges from its primary key; the result is cast to the fixed schema.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", "10000")
    name = source_table or ("transactions" if table == "transfers" else table)
    lo, hi = bounds or id_bounds(spark, url, name, props)
    df = spark.read.jdbc(url, name, column="id", lowerBound=lo, upperBound=hi + 1,
                         numPartitions=max(1, partitions), properties=props)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def read_database(spark: SparkSession, url: str, partitions: int = 64,
                  properties: dict[str, str] | None = None) -> Tables:
    """The three tables of the screening database as DataFrames."""
    return Tables(
        accounts=read_jdbc(spark, url, "accounts", partitions, properties),
        logins=read_jdbc(spark, url, "logins", partitions, properties),
        transfers=read_jdbc(spark, url, "transfers", partitions, properties),
    )


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               partitions: int | None = None, mode: str = "overwrite") -> None:
    """Replace (or append to) a database table from ``df``, written by parallel tasks in batches.

    ``partitions`` bounds the number of concurrent connections to the database.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", "10000")
    out = df if partitions is None else df.coalesce(partitions)
    name = "transactions" if table == "transfers" else table
    out.write.jdbc(url, name, mode=mode, properties=props)
