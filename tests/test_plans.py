"""Physical-plan checks: no Python in the hot path, no Cartesian products, pruned and filtered scans."""

from __future__ import annotations

import os

import pytest

from casework import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

READ_ONLY = [
    "open_cases_by_crime", "open_case_handlers", "active_analysts", "multi_case_handlers", "same_type_evidence_pairs",
    "evidence_handlers", "warrants_matching", "custody_log", "case_timeline", "long_cases_with_transfers",
    "former_staff_without_events", "warrant_actor_counts", "closure_time_by_crime", "frequent_open_crimes",
    "long_running_cases", "fully_cleared_cases", "evidence_after_warrant", "tested_bio_evidence_strict",
    "cases_without_evidence", "case_overview", "staff_workload", "department_yearly_closures", "evidence_lab_turnaround",
    "date_order_anomalies", "case_summary", "case_summary_distinct_evidence", "personnel_activity",
    "evidence_custody_history", "evidence_custody_outer", "custody_chain_status", "custody_chain_status_with_missing",
    "high_achievers_by_department", "closed_case_resources", "monthly_report_all_months", "check_not_null",
    "check_unique", "check_types", "check_rules", "check_foreign_keys", "case_link_mismatches", "role_conflicts",
    "approx_cases_per_crime", "approx_warrant_actor_counts",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_or_cartesian_products(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_month_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(jobs.monthly_report(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(issue_date), GreaterThanOrEqual(issue_date,2024-08-01)" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.same_type_evidence_pairs(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<evidence_id:bigint,case_id:bigint,evidence_type:string>" in plan
    plan = _plan(jobs.warrant_actor_counts(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<personnel_id:bigint,judge_id:bigint>" in plan


def test_staff_lists_are_read_only_where_needed(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    assert "assigned_staff" in _plan(jobs.open_case_handlers(spark, root))
    for job in (jobs.closure_time_by_crime, jobs.long_running_cases, jobs.monthly_report, jobs.case_overview):
        assert "assigned_staff" not in _plan(job(spark, root))


def test_reference_check_scans_a_table_once_more_after_finding_missing_ids(spark, data_dir):
    plan = _plan(jobs.check_foreign_keys(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("custody_id:bigint") == 1
