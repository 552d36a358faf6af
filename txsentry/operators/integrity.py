"""Table integrity: conforming raw rows, checking the relational schema's promises,
cascading deletes and key cardinalities. Parquet enforces none of these, so each is
a Spark job over whole tables."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txsentry.functions.columns import norm_code, whole_seconds
from txsentry.sources.schemas import DEFAULTS, MAX_LENGTHS, REQUIRED, SCHEMAS
from txsentry.sources.tables import Tables

# Columns normalised per table: codes are right-trimmed and lower-cased, times cut to seconds.
CODE_COLUMNS = {
    "accounts": ["account_type", "status"],
    "logins": ["login_type"],
    "transfers": ["status"],
}
TIME_COLUMNS = {
    "accounts": ["created_at"],
    "logins": ["login_at", "created_at"],
    "transfers": ["created_at"],
}


def conform_table(df: DataFrame, table: str) -> DataFrame:
    """Exact types, normalised codes, times in whole seconds; absent columns take defaults.

    Explicit nulls stay null; only a column missing from the input is filled.
    """
    schema = SCHEMAS[table]
    defaults = DEFAULTS.get(table, {})
    cols: list[Column] = []
    for field in schema.fields:
        name = field.name
        if name in df.columns:
            col = F.col(name).cast(field.dataType)
        else:
            col = F.lit(defaults.get(name)).cast(field.dataType)
        if name in CODE_COLUMNS.get(table, []):
            col = norm_code(col)
        if name in TIME_COLUMNS.get(table, []):
            col = whole_seconds(col)
        cols.append(col.alias(name))
    return df.select(*cols)


def number_missing_ids(df: DataFrame, key: str = "id") -> DataFrame:
    """Give rows without an id new ids above the largest one, distinct and repeatable.

    Rows are ordered by a hash of their content (then the content itself), so the same
    table numbers the same way however it is partitioned. Rows that have an id keep it.
    """
    from txsentry.operators.ordering import with_positions

    top = df.agg(F.coalesce(F.max(key), F.lit(0)).alias("_top"))
    missing = df.where(F.col(key).isNull())
    others = [c for c in df.columns if c != key]
    content = F.xxhash64(*[F.col(c) for c in others])
    numbered = with_positions(missing.withColumn("_h", content),
                              [F.col("_h"), *[F.col(c).asc_nulls_first() for c in others]], "_n")
    numbered = numbered.withColumn(key, (top.scalar() + F.col("_n")).cast("long")).drop("_h", "_n")
    return df.where(F.col(key).isNotNull()).unionByName(numbered.select(*df.columns))


def conform_transfers(df: DataFrame) -> DataFrame:
    return conform_table(df, "transfers")


def conform_accounts(df: DataFrame) -> DataFrame:
    return conform_table(df, "accounts")


def conform_logins(df: DataFrame) -> DataFrame:
    return conform_table(df, "logins")


def dedupe(df: DataFrame) -> DataFrame:
    """One row per distinct row; rows sharing an id are identical, so one per id."""
    return df.distinct()


def _violation(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("id").cast("long").alias("id"))


def constraint_violations(tables: Tables) -> DataFrame:
    """One row per distinct (table_name, rule, id) breaking the relational schema.

    Rules: ``duplicate_key`` (an id stored more than once), ``null_required`` (a NOT
    NULL column, or the id itself, is null), ``too_long`` (text longer than its
    column, in characters) and ``orphan`` (an account reference with no account).
    """
    frames = {"accounts": tables.accounts, "logins": tables.logins, "transfers": tables.transfers}
    parts: list[DataFrame] = []
    for table, df in frames.items():
        dup = df.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        parts.append(_violation(dup, table, "duplicate_key"))
        missing = [F.col(c).isNull() for c in ("id", *REQUIRED[table])]
        long = [F.coalesce(F.char_length(c) > width, F.lit(False)) for c, width in MAX_LENGTHS[table].items()]
        broken = F.array_compact(F.array(F.when(reduce(or_, missing), F.lit("null_required")),
                                         F.when(reduce(or_, long), F.lit("too_long"))))
        parts.append(df.select(F.lit(table).alias("table_name"), F.explode(broken).alias("rule"), F.col("id").cast("long").alias("id")))
    ids = tables.accounts.select(F.col("id").alias("_acct")).where(F.col("_acct").isNotNull()).distinct()
    refs = {"logins": ("account_id",), "transfers": ("sender_account_id", "receiver_account_id")}
    for table, columns in refs.items():
        named = frames[table].select("id", F.explode(F.array(*columns)).alias("_acct")).where(F.col("_acct").isNotNull())
        parts.append(_violation(named.join(ids, "_acct", "left_anti"), table, "orphan"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def closed_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.where(F.coalesce(norm_code("status") == "closed", F.lit(False))).select("id").distinct()


def cascade_delete(tables: Tables, account_ids: DataFrame) -> Tables:
    """Remove the accounts, their logins and every transfer they sent or received.

    ``account_ids``: one column ``id``. Other rows, repeats and orphans included, stay.
    """
    gone = account_ids.select(F.col("id").alias("_gone"))
    accounts = tables.accounts.join(gone, F.col("id") == F.col("_gone"), "left_anti")
    logins = tables.logins.join(gone, F.col("account_id") == F.col("_gone"), "left_anti")
    transfers = (
        tables.transfers.join(gone, F.col("sender_account_id") == F.col("_gone"), "left_anti")
        .join(gone, F.col("receiver_account_id") == F.col("_gone"), "left_anti")
    )
    return Tables(accounts=accounts, logins=logins, transfers=transfers)


# Indexed key sets of the relational schema, per table, as (index name, columns).
INDEX_KEY_SETS = {
    "accounts": [("idx_account_type", ["account_type"]), ("idx_status", ["status"]),
                 ("idx_created_at", ["created_at"])],
    "logins": [("idx_account_login", ["account_id", "login_at"]), ("idx_login_time", ["login_at"]),
               ("idx_account_id", ["account_id"])],
    "transactions": [("idx_sender", ["sender_account_id"]), ("idx_receiver", ["receiver_account_id"]),
                     ("idx_amount", ["amount"]), ("idx_created_at", ["created_at"]), ("idx_status", ["status"]),
                     ("idx_sender_time", ["sender_account_id", "created_at"]),
                     ("idx_receiver_time", ["receiver_account_id", "created_at"]),
                     ("idx_amount_time", ["amount", "created_at"])],
}


def selectivity(cardinality: Column) -> Column:
    return (F.when(cardinality > 1_000_000, F.lit("High"))
            .when(cardinality > 100_000, F.lit("Medium")).otherwise(F.lit("Low")))


def _keyed(cols: list[str]) -> Column:
    # A struct is never null, so a null member counts as a value of its own; the null
    # flags keep (null, x) and (x, null) apart when values are hashed.
    parts: list[Column] = []
    for c in cols:
        parts += [F.col(c), F.col(c).isNull()]
    return F.struct(*parts)


def cardinality_profile(tables: Tables, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct-value count of each indexed key set, with a selectivity class.

    Exact counts use one aggregation per table (Spark expands the distinct key sets and
    counts them in two phases); ``approximate`` uses HyperLogLog++ with relative
    standard deviation ``rsd``, which needs no shuffle of the values at all.
    """
    frames = {"accounts": tables.accounts, "logins": tables.logins, "transactions": tables.transfers}
    rows: list[DataFrame] = []
    for table, key_sets in INDEX_KEY_SETS.items():
        df = frames[table]
        aggs = []
        for name, cols in key_sets:
            key = _keyed(cols)
            agg = F.approx_count_distinct(key, rsd) if approximate else F.count_distinct(key)
            aggs.append(agg.cast("long").alias(name))
        wide = df.agg(*aggs)
        stack = F.inline(F.array(*[
            F.struct(F.lit(name).alias("index_name"), F.col(name).alias("cardinality")) for name, _ in key_sets
        ]))
        rows.append(wide.select(F.lit(table).alias("table_name"), stack))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("table_name", "index_name", "cardinality", selectivity(F.col("cardinality")).alias("selectivity")) \
        .orderBy("table_name", F.col("cardinality").desc(), "index_name")
