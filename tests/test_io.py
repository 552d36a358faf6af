"""Sinks checked by reading back what was written."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from txsentry import jobs as J
from txsentry.operators.reports import nest_records


def test_load_tables_round_trip(spark, sf001, tmp_path):
    from txsentry.operators.integrity import conform_table
    from txsentry.sources.tables import scan_table

    report = {r.table_name: (r.rows_read, r.rows_written) for r in J.load_tables_job(spark, sf001, str(tmp_path)).collect()}
    for name in ("accounts", "logins", "transfers"):
        raw = scan_table(spark, sf001, name)
        expect = conform_table(raw, name).distinct()
        back = spark.read.parquet(str(tmp_path / name))
        assert report[name] == (raw.count(), expect.count())
        assert back.exceptAll(expect).count() == 0 and expect.exceptAll(back).count() == 0
        assert expect.count() == raw.select("id").distinct().count()


def test_cluster_by_account(spark, sf001, tmp_path):
    from txsentry.sources.tables import scan_table

    back = J.cluster_by_account(spark, sf001, str(tmp_path / "b"), buckets=8)
    raw = scan_table(spark, sf001, "logins")
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    per_file = back.select("account_id", F.input_file_name().alias("f")).distinct()
    assert per_file.groupBy("account_id").count().where("count > 1").count() == 0
    plan = spark._jvm.PythonSQLUtils.explainString(back.groupBy("account_id").count()._jdf.queryExecution(), "formatted")
    assert "Exchange" not in plan
