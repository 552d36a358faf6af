"""Fixed schemas of the stored tables. Tables are always read with these, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
MONEY_SUM = T.DecimalType(25, 2)

ACCOUNTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

LOGINS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("login_at", T.TimestampType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("login_type", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

TRANSFERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sender_account_id", T.LongType()),
    T.StructField("receiver_account_id", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("description", T.StringType()),
    T.StructField("reference_id", T.StringType()),
])

TRANSFER_FEED = T.StructType([
    T.StructField("feed_seq", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("sender_account_id", T.LongType()),
    T.StructField("receiver_account_id", T.LongType()),
    T.StructField("amount", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("reference_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

TRANSFER_ARRIVALS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

DISPUTES = T.StructType([
    T.StructField("dispute_id", T.LongType()),
    T.StructField("transaction_id", T.LongType()),
    T.StructField("reporter_account_id", T.LongType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("is_fraud", T.BooleanType()),
])

SCREEN_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("time_range", T.StringType()),
    T.StructField("min_metric_a", T.IntegerType()),
    T.StructField("min_metric_b", T.IntegerType()),
    T.StructField("max_metric_c", T.IntegerType()),
])

SCHEMAS = {
    "accounts": ACCOUNTS,
    "logins": LOGINS,
    "transfers": TRANSFERS,
    "transfer_feed": TRANSFER_FEED,
    "transfer_arrivals": TRANSFER_ARRIVALS,
    "disputes": DISPUTES,
    "screen_requests": SCREEN_REQUESTS,
}

# Column widths of the relational schema (characters), checked by the integrity job.
MAX_LENGTHS = {
    "accounts": {"name": 255, "account_type": 50, "phone": 20, "email": 255, "status": 20},
    "logins": {"ip_address": 45, "login_type": 20},
    "transfers": {"transaction_type": 50, "status": 20, "reference_id": 100},
}

# Columns the relational schema declares NOT NULL (besides the id).
REQUIRED = {
    "accounts": ["name"],
    "logins": ["account_id", "login_at"],
    "transfers": ["sender_account_id", "receiver_account_id", "amount"],
}

# Defaults the relational schema fills in when a column is absent.
DEFAULTS = {
    "accounts": {"account_type": "personal", "status": "active"},
    "logins": {"login_type": "web"},
    "transfers": {"transaction_type": "transfer", "status": "posted"},
}
