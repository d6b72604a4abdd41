"""Physical plan shape: pruned scans, no needless shuffles, no Python in the hot path."""

from __future__ import annotations

from ledgerline.operators import aggregates as agg
from ledgerline.operators import report
from ledgerline.plans import contracts
from ledgerline.plans.tables import records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _own_exchanges(plan: str) -> list[str]:
    """Exchange lines other than round-robin ones."""
    return [line for line in plan.splitlines() if "Exchange" in line and "RoundRobinPartitioning" not in line]


def test_report_is_one_stage_without_python(spark, sf001):
    plan = _plan(report.contract_report(records(spark, sf001)))
    assert not _own_exchanges(plan)
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(agg.status_counts(records(spark, sf001)))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all("HTT_TVA" not in line and "sent_at" not in line for line in read_schema)
    assert all("MetaData" in line for line in read_schema)


def test_grouped_reports_combine_map_side(spark, sf001):
    plan = _plan(agg.client_contract_summary(records(spark, sf001)))
    assert "partial_" in plan
    assert len(_own_exchanges(plan)) == 1
    assert "SortAggregate" not in plan


def test_monthly_snapshots_do_not_multiply_records(spark, sf001):
    plan = _plan(contracts.monthly_status_snapshots(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan or "BroadcastExchange" in plan


def test_top_clients_uses_bounded_top_k(spark, sf001):
    plan = _plan(agg.top_clients_by_ttc(records(spark, sf001), 10))
    assert "TakeOrderedAndProject" in plan
