"""Monthly report, budgets and staff statistics on made-up rows.

All rows are made up for the tests, including the deliberately malformed ones.
"""

from __future__ import annotations

from casework.plans import maintenance as M
from casework.plans import reports as R
from casework.schema import SCHEMAS
from tables import D, T, tables


def _report_db(spark):
    return tables(
        spark,
        case_record=[
            (1, D(2024, 8, 1), D(2024, 8, 2), 1, None, T(2024, 8, 3)),   # 1 day
            (2, D(2024, 7, 1), D(2024, 8, 3), 1, None, T(2024, 8, 3)),   # 33 days
            (3, D(2024, 8, 5), None, 1, None, T(2024, 8, 5)),
            (4, None, D(2024, 8, 9), 1, None, T(2024, 8, 9)),            # status null: no branch
            (5, None, None, 1, None, T(2024, 8, 9)),
        ],
        evidence_items=[(1, 1, None, "weapon", D(2024, 8, 10)), (1, 1, None, "weapon", D(2024, 8, 10)),
                        (2, 1, None, "weapon", D(2024, 9, 1))],
        lab_analysis=[(10, 1, 1, 1, None, D(2024, 8, 31), None)],
        personnel=[(1, "A", None, D(2010, 1, 1), None, 1, 1, []), (2, "B", None, D(2010, 1, 1), D(2011, 1, 1), 1, 1, [])],
        warrant=[(7, "Search", D(2024, 8, 1), D(2024, 9, 1), 1), (7, "Search", D(2024, 8, 1), D(2024, 9, 1), 1)],
    )


def test_monthly_report_metrics(spark):
    db = _report_db(spark)
    got = dict((r.metric, r.v) for r in R.monthly_report(
        db.current_cases, db.evidence_items, db.lab_analysis, db.personnel, db.warrant, 8, 2024).collect())
    assert got == {
        "Cases Opened": 2, "Cases Closed": 2, "Evidence Collected": 1, "Evidence Analyzed": 1,
        "Active Personnel": 1, "Warrants Issued": 1, "Average Case Duration": 17,
    }


def test_empty_month_gives_zeros_and_null_mean(spark):
    db = _report_db(spark)
    got = dict((r.metric, r.v) for r in R.monthly_report(
        db.current_cases, db.evidence_items, db.lab_analysis, db.personnel, db.warrant, 2, 2019).collect())
    assert got["Cases Opened"] == 0 and got["Average Case Duration"] is None and got["Active Personnel"] == 1


def test_all_months_agrees_with_single_months(spark):
    db = _report_db(spark)
    grid = R.monthly_report_all_months(
        spark, db.current_cases, db.evidence_items, db.lab_analysis, db.personnel, db.warrant,
        first=D(2024, 7, 1), last=D(2024, 9, 1))
    rows = grid.collect()
    assert len(rows) == 3 * 7
    for month in (7, 8, 9):
        single = dict((r.metric, r.v) for r in R.monthly_report(
            db.current_cases, db.evidence_items, db.lab_analysis, db.personnel, db.warrant, month, 2024).collect())
        assert {r.metric: r.v for r in rows if r.month == month} == single


def test_half_day_means_round_away_from_zero(spark):
    db = tables(spark, case_record=[
        (1, D(2024, 8, 1), D(2024, 8, 2), 1, None, T(2024, 8, 3)),
        (2, D(2024, 8, 1), D(2024, 8, 3), 1, None, T(2024, 8, 3)),
    ])
    got = dict((r.metric, r.v) for r in R.monthly_report(
        db.current_cases, db.evidence_items, db.lab_analysis, db.personnel, db.warrant, 8, 2024).collect())
    assert got["Average Case Duration"] == 2


def test_budget_tiers_and_boundaries(spark, scratch):
    depts = [(1, "a", 299999), (2, "b", 300000), (3, "c", 300001), (4, "d", 400000), (5, "e", None), (6, "f", 100)]
    people = [(i, f"p{i}", None, D(2010, 1, 1), None, 1, i, []) for i in range(1, 7)]
    db = tables(
        spark,
        department=depts,
        personnel=people,
        case_record=[(1, D(2026, 6, 1), None, 1, None, T(2026, 6, 1)), (2, D(2020, 1, 1), None, 1, None, T(2020, 1, 1))],
        case_event=[(1, 1, "search", D(2026, 6, 2), None, [1, 2, 3, 4, 5], T(2026, 6, 2)),
                    (2, 1, "search", D(2026, 6, 3), None, [1, 1], T(2026, 6, 3)),
                    (3, 2, "search", D(2020, 6, 3), None, [6], T(2020, 6, 3))],
    )
    frames = {t: db[t] for t in ("department", "personnel", "case_event")}
    got = {r.did: (r.budget, r.adjusted) for r in M.adjust_budgets(
        spark, frames, db.current_cases, f"{scratch}/budgets", as_of=D(2026, 7, 1)).collect()}
    assert got == {1: (449999, True), 2: (350000, True), 3: (400001, True), 4: (450000, True), 5: (None, True), 6: (100, False)}
    written = spark.read.parquet(f"{scratch}/budgets/department.parquet")
    assert written.schema.simpleString() == SCHEMAS["department"].simpleString()


def test_judge_workload_and_valid_warrants(spark):
    from casework.plans import warrants as W

    db = tables(
        spark,
        judge=[(1, "Ann", "Justice", []), (2, "Bob", "Magistrate", [])],
        case_record=[(1, D(2020, 1, 1), None, 1, None, T(2020, 1, 1)), (2, D(2020, 1, 1), D(2020, 6, 1), 1, None, T(2020, 6, 1))],
        warrant=[(10, "Search", D(2020, 2, 1), D(2020, 3, 1), 1), (10, "Search", D(2020, 2, 1), D(2020, 3, 1), 1),
                 (11, " search", D(2020, 2, 20), D(2020, 5, 1), 2), (12, "Arrest", D(2021, 2, 1), D(2021, 3, 1), 9)],
        handled_by=[(10, 5, 1), (10, 6, 1), (11, 5, 1), (12, 5, 1), (12, 5, 3)],
    )
    got = {(r.judge_id, r.issue_year, r.warrant_type): (r.warrants_signed, r.non_open_warrants)
           for r in W.judge_workload(db.judge, db.handled_by, db.warrant, db.current_cases).collect()}
    assert got == {(1, 2020, "search"): (2, 1), (1, 2021, "arrest"): (1, 1)}
    valid = [(r.case_id, r.n_valid, r.warrant_types) for r in W.warrants_valid_on(db.warrant, db.current_cases, on=D(2020, 2, 25)).collect()]
    assert sorted(valid) == [(1, 1, ["search"]), (2, 1, ["search"])]
