"""Runnable jobs: each takes a Spark session and the folder holding the tables.

These are the entry points a scheduler calls. Each loads the tables it needs
lazily (column pruning and filters reach the Parquet scans) and returns the
result DataFrame. Jobs that depend on a reporting date are pinned to
``REPORT_DATE`` so reruns reproduce; pass another date to the library function
for a different day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from casework.plans import admission as A
from casework.plans import audits as U
from casework.plans import cases as C
from casework.plans import codes as O
from casework.plans import constrained_load as L
from casework.plans import crimes as K
from casework.plans import department_load as D
from casework.plans import evidence as E
from casework.plans import histories as H
from casework.plans import maintenance as M
from casework.plans import numbered_inserts as N
from casework.plans import reports as R
from casework.plans import staff as S
from casework.plans import warrants as W
from casework.plans import word_index as I
from casework.sources import CaseTables
from casework.sources.snapshots import new_run_dir

REPORT_DATE = dt.date(2026, 7, 1)
REPORT_MONTH, REPORT_YEAR = 8, 2024


def _db(spark: SparkSession, root: str) -> CaseTables:
    return CaseTables(spark, root)


def current_cases(spark: SparkSession, root: str) -> DataFrame:
    return _db(spark, root).current_cases


def open_cases_by_crime(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return C.open_cases_by_crime(db.case_dates, db.crime_type)


def open_case_handlers(spark: SparkSession, root: str) -> DataFrame:
    return C.open_case_handlers(_db(spark, root).current_cases)


def multi_case_handlers(spark: SparkSession, root: str) -> DataFrame:
    return C.multi_case_handlers(_db(spark, root).current_cases)


def long_running_cases(spark: SparkSession, root: str) -> DataFrame:
    return C.long_running_cases(_db(spark, root).case_dates, as_of=REPORT_DATE)


def long_cases_with_transfers(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return C.long_cases_with_transfers(db.case_dates, db.chain_of_custody)


def cases_without_evidence(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return C.cases_without_evidence(db.current_cases, db.evidence_items)


def case_timeline(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return C.case_timeline(db.warrant, db.case_event, db.evidence_items)


def case_overview(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return C.case_overview(
        db.case_dates, db.crime_type, db.evidence_items, db.lab_analysis, db.warrant, db.case_event,
        db.chain_of_custody, as_of=REPORT_DATE,
    )


def closure_time_by_crime(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return K.closure_time_by_crime(db.case_dates, db.crime_type)


def frequent_open_crimes(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return K.frequent_open_crimes(db.case_dates, db.crime_type)


def approx_cases_per_crime(spark: SparkSession, root: str) -> DataFrame:
    return K.approx_cases_per_crime(_db(spark, root).crime_type)


def evidence_after_warrant(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return K.evidence_after_warrant(db.case_dates, db.crime_type, db.warrant, db.evidence_items)


def same_type_evidence_pairs(spark: SparkSession, root: str) -> DataFrame:
    return E.same_type_evidence_pairs(_db(spark, root).evidence_items)


def evidence_handlers(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return E.evidence_handlers(db.chain_of_custody, db.personnel)


def custody_log(spark: SparkSession, root: str) -> DataFrame:
    return E.custody_log(_db(spark, root).chain_of_custody)


def custody_chain_status(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return E.custody_chain_status(db.evidence_items, db.chain_of_custody)


def custody_chain_status_with_missing(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return E.custody_chain_status(db.evidence_items, db.chain_of_custody, include_missing=True)


def evidence_custody_outer(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return E.evidence_custody_outer(db.evidence_items, db.chain_of_custody)


def evidence_custody_history(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return E.evidence_custody_history(db.evidence_items, db.chain_of_custody, db.personnel, db.department)


def tested_bio_evidence(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return E.tested_bio_evidence(db.evidence_items, db.lab_analysis)


def tested_bio_evidence_strict(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return E.tested_bio_evidence(db.evidence_items, db.lab_analysis, strict=True)


def fully_cleared_cases(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return E.fully_cleared_cases(db.case_dates, db.evidence_items, db.lab_analysis, db.personnel)


def evidence_lab_turnaround(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return E.evidence_lab_turnaround(db.evidence_items, db.lab_analysis)


def case_summary(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return E.case_summary(db.case_dates, db.crime_type, db.evidence_items, db.lab_analysis)


def case_summary_distinct_evidence(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return E.case_summary(db.case_dates, db.crime_type, db.evidence_items, db.lab_analysis, distinct_evidence=True)


def active_analysts(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return S.active_analysts(db.staff_role, db.personnel)


def former_staff_without_events(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return S.former_staff_without_events(db.personnel, db.department, db.case_event)


def high_achievers_by_department(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return S.high_achievers_by_department(db.current_cases, db.personnel, db.department)


def department_yearly_closures(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return S.department_yearly_closures(db.current_cases, db.personnel, db.department)


def handled_every_evidence_type(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return S.handled_every_evidence_type(db.personnel, db.chain_of_custody, db.evidence_items)


def personnel_activity(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return S.personnel_activity(db.personnel, db.department, db.case_event, db.chain_of_custody)


def staff_workload(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return S.staff_workload(
        db.personnel, db.current_cases, db.case_event, db.chain_of_custody, db.lab_analysis, db.handled_by
    )


def closed_case_resources(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return S.closed_case_resources(db.current_cases, db.evidence_items, db.personnel)


def department_monthly_load(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return D.department_monthly_load(db.department, db.personnel, db.current_cases)


def case_assignment_history(spark: SparkSession, root: str) -> DataFrame:
    return H.case_assignment_history(_db(spark, root).case_record)


def custody_gap_audit(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return H.custody_gap_audit(db.chain_of_custody, db.custody_date)


def evidence_whereabouts(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return H.evidence_whereabouts(db.evidence_items, db.case_dates, db.chain_of_custody, db.custody_date)


def warrants_matching(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return W.warrants_matching(db.warrant, db.case_dates)


def warrant_actor_counts(spark: SparkSession, root: str) -> DataFrame:
    return W.warrant_actor_counts(_db(spark, root).handled_by)


def approx_warrant_actor_counts(spark: SparkSession, root: str) -> DataFrame:
    return W.approx_warrant_actor_counts(_db(spark, root).handled_by)


def judge_workload(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return W.judge_workload(db.judge, db.handled_by, db.warrant, db.case_dates)


def warrants_valid_on(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return W.warrants_valid_on(db.warrant, db.case_dates, on=REPORT_DATE)


def above_average_warrant_cases(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return W.above_average_warrant_cases(db.warrant, db.case_dates)


def monthly_report(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return R.monthly_report(
        db.case_dates, db.evidence_items, db.lab_analysis, db.personnel, db.warrant, REPORT_MONTH, REPORT_YEAR
    )


def monthly_report_all_months(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return R.monthly_report_all_months(
        spark, db.case_dates, db.evidence_items, db.lab_analysis, db.personnel, db.warrant
    )



def _tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    db = _db(spark, root)
    return {n: db[n] for n in names}


def _all(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    db = _db(spark, root)
    return {n: db[n] for n in db.names()}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return U.check_not_null(_all(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return U.check_unique(_all(spark, root))


def check_types(spark: SparkSession, root: str) -> DataFrame:
    return U.check_types(_all(spark, root))


def check_rules(spark: SparkSession, root: str) -> DataFrame:
    return U.check_rules(_all(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return U.check_foreign_keys(_all(spark, root))


def case_link_mismatches(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return U.case_link_mismatches(db.evidence_items, db.lab_analysis, db.chain_of_custody)


def role_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return U.role_conflicts(_db(spark, root).staff_role)


def date_order_anomalies(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return U.date_order_anomalies(db.case_dates, db.warrant, db.personnel)


def nightly_integrity_run(spark: SparkSession, root: str) -> DataFrame:
    return U.nightly_integrity_run(spark, _all(spark, root), new_run_dir(spark, "nightly_integrity_run"))


def admit_warrant_batch(spark: SparkSession, root: str) -> DataFrame:
    """The stored warrant table, judged as one incoming batch against the current cases."""
    db = _db(spark, root)
    return A.admit_warrant_batch(spark, db.warrant, db.case_dates, new_run_dir(spark, "admit_warrant_batch"))


def admit_evidence_batch(spark: SparkSession, root: str) -> DataFrame:
    """The stored evidence table, judged as one incoming batch against the current cases."""
    db = _db(spark, root)
    return A.admit_evidence_batch(
        spark, db.evidence_items, db.case_dates, new_run_dir(spark, "admit_evidence_batch")
    )


def admit_role_batch(spark: SparkSession, root: str) -> DataFrame:
    """The stored role assignments, admitted as one batch into empty role tables."""
    return A.admit_role_batch(spark, _db(spark, root).staff_role, new_run_dir(spark, "admit_role_batch"))


def admit_roles_to_store(spark: SparkSession, root: str) -> DataFrame:
    return A.admit_roles_to_store(spark, _db(spark, root).staff_role, new_run_dir(spark, "admit_roles_to_store"))


def admit_lab_analysis_batch(spark: SparkSession, root: str) -> DataFrame:
    """The stored analyses, inserted as one constrained batch against the other tables."""
    return A.admit_lab_analysis_batch(spark, _all(spark, root), new_run_dir(spark, "admit_lab_analysis_batch"))


def insert_warrant_requests(spark: SparkSession, root: str) -> DataFrame:
    """The warrants from 2025 on as requests without ids, added month by month to the earlier ones."""
    db = _db(spark, root)
    return N.insert_warrant_requests(spark, db.warrant, db.case_dates, new_run_dir(spark, "insert_warrant_requests"))


def onboard_staff_batch(spark: SparkSession, root: str) -> DataFrame:
    """The staff who started in 2020 or later as one batch of hires without ids, added to the earlier staff."""
    db = _db(spark, root)
    return N.onboard_staff_batch(spark, db.personnel, db.staff_role, db.department, new_run_dir(spark, "onboard_staff_batch"))


def closure_survival_by_crime(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return K.closure_survival_by_crime(db.case_dates, db.crime_type, as_of=REPORT_DATE)


def evidence_warrant_cover(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return W.evidence_warrant_cover(db.evidence_items, db.warrant)


def case_word_index(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return I.case_word_index(db.case_event, db.lab_analysis)


def standardise_codes(spark: SparkSession, root: str) -> DataFrame:
    return O.standardise_codes(spark, _tables(spark, root, tuple(O.CODED_COLUMNS)), new_run_dir(spark, "standardise_codes"))


def assign_event_ids(spark: SparkSession, root: str) -> DataFrame:
    return A.assign_event_ids(_db(spark, root).case_event)


def apply_clearance_default(spark: SparkSession, root: str) -> DataFrame:
    return A.apply_clearance_default(_db(spark, root).personnel)


def load_case_database(spark: SparkSession, root: str) -> DataFrame:
    return M.load_case_database(spark, root, new_run_dir(spark, "load_case_database"))


def load_constrained_database(spark: SparkSession, root: str) -> DataFrame:
    """All raw tables, inserted into an empty database; each case in its current version."""
    db = _db(spark, root)
    tables = _all(spark, root) | {"case_record": db.current_cases.drop("case_status")}
    return L.load_constrained_database(spark, tables, new_run_dir(spark, "load_constrained_database"))


def delete_closed_cases(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return M.delete_closed_cases(
        spark, _tables(spark, root, M.DELETE_CASCADE_TABLES), db.case_dates, new_run_dir(spark, "delete_closed_cases")
    )


def delete_departed_staff(spark: SparkSession, root: str) -> DataFrame:
    return M.delete_departed_staff(spark, _all(spark, root), new_run_dir(spark, "delete_departed_staff"))


def retention_purge(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    tables = _all(spark, root) | {"custody_date": db.custody_date}
    return M.retention_purge(spark, tables, db.case_dates, new_run_dir(spark, "retention_purge"))


def renumber_staff(spark: SparkSession, root: str) -> DataFrame:
    return M.renumber_staff(spark, _tables(spark, root, M.RENUMBER_TABLES), new_run_dir(spark, "renumber_staff"))


def rekey_old_cases(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return M.rekey_old_cases(
        spark, _tables(spark, root, M.REKEY_TABLES), db.case_dates, new_run_dir(spark, "rekey_old_cases")
    )


def purge_orphans(spark: SparkSession, root: str) -> DataFrame:
    return M.purge_orphans(spark, _tables(spark, root, M.PURGE_TABLES), new_run_dir(spark, "purge_orphans"))


def adjust_budgets(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return M.adjust_budgets(
        spark, _all(spark, root), db.case_dates, new_run_dir(spark, "adjust_budgets"), as_of=REPORT_DATE
    )
