"""Plan shape: no Python UDFs, pruned scans, no single-task exchange over account data."""

from __future__ import annotations

import pytest

from arrearspark.plans.relations import RelationGraph

CORE = ["fact_installment", "fact_account_monthly_snapshot", "mart_installment_behavior",
        "mart_monthly_behavior", "mart_model_features", "mart_contact_priority",
        "vw_data_quality_summary"]


@pytest.fixture(scope="module")
def graph(spark, sample_small):
    return RelationGraph.from_folder(spark, sample_small)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_core_plans_stay_in_the_jvm_and_parallel(graph, name):
    plan = plan_text(graph.relation(name))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert python_node not in plan, name
    if name != "vw_data_quality_summary":
        # Ungrouped quality counts merge one partial row per partition in one
        # task; every account-level relation must stay partitioned.
        assert "SinglePartition" not in plan, name


def test_scans_read_only_needed_columns(graph):
    plan = plan_text(graph.mart_installment_behavior)
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("recorded_at" not in line for line in scans)
    monthly = plan_text(graph.fact_account_monthly_snapshot)
    assert "name_contract_status" not in monthly


def test_filters_reach_the_scan(graph):
    plan = plan_text(graph.fact_account_monthly_snapshot)
    assert "PushedFilters: [IsNotNull(sk_id_bureau)]" in plan
