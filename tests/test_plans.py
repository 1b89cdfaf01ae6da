"""Physical plans: filters and column pruning reach the scan; no Cartesian products or row-wise Python."""

from __future__ import annotations

from ledgerflow.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_plan_is_joins_without_python(spark, small):
    plan = _plan(jobs.validate_requests(spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_time_filter_is_pushed_to_the_scan(spark, small):
    plan = _plan(jobs.holdings_as_of(spark, small))
    assert "PushedFilters: [IsNotNull(written_at), LessThanOrEqual(written_at" in plan


def test_projection_prunes_columns(spark, small):
    plan = _plan(jobs.transfer_pairs(spark, small))
    assert "ReadSchema: struct<command_id:bigint,sender:string,receiver:string,pct:int>" in plan
    plan = _plan(jobs.security_totals(spark, small))
    assert "ReadSchema: struct<security:string,holder:string,quantity:bigint,written_at:timestamp>" in plan


def test_top_k_limits_before_the_shuffle(spark, small):
    plan = _plan(jobs.top_holders_per_security(spark, small))
    assert "WindowGroupLimit" in plan
