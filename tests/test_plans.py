"""Physical plans: filters reach the scan, no Python in the hot path, no cartesian products."""

from __future__ import annotations

import pytest

from txsentry import jobs as J


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", [J.screen_windowed, J.screen_prior_inflow, J.screen_dormant, J.screen_trailing,
                                 J.pass_through_pairs, J.run_screen_requests, J.dormant_reactivations])
def test_no_python_or_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_period_filter_is_pushed_to_scan(spark, sf001):
    text = _formatted(spark, J.screen_windowed(spark, sf001))
    assert "PushedFilters: [IsNotNull(amount), IsNotNull(created_at), GreaterThanOrEqual(created_at," in text
    assert "GreaterThanOrEqual(amount,50000.00)" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = _formatted(spark, J.receiver_inflow(spark, sf001))
    assert "ReadSchema: struct<id:bigint,receiver_account_id:bigint,amount:decimal(15,2),status:string,created_at:timestamp>" in text


def test_review_sample_limits_before_shuffle(spark, sf001):
    plan = _plan(J.sample_for_review(spark, sf001))
    assert "WindowGroupLimit" in plan


def _all_jobs():
    import inspect

    return sorted(n for n, f in vars(J).items()
                  if inspect.isfunction(f) and f.__module__ == J.__name__ and not n.startswith("_"))


@pytest.mark.parametrize("name", _all_jobs())
def test_every_job_plan_stays_in_the_jvm(spark, sf0001, name):
    plan = spark._jvm.PythonSQLUtils.explainString(getattr(J, name)(spark, sf0001)._jdf.queryExecution(), "formatted")
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
