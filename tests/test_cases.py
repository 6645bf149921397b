"""Current case versions, status derivation and case-level jobs on made-up rows.

All rows are made up for the tests, including the deliberately malformed ones.
"""

from __future__ import annotations

from casework.plans import cases as C
from casework.plans import crimes as K
from tables import D, T, tables


def test_latest_version_wins_and_status_is_derived(spark):
    db = tables(
        spark,
        case_record=[
            (1, D(2020, 1, 1), None, 7, [1], T(2020, 1, 2)),
            (1, D(2020, 1, 1), D(2020, 3, 1), 7, [1, 2], T(2020, 3, 2)),
            (1, D(2020, 1, 1), None, 7, [1], T(2020, 1, 2)),  # re-sent copy of the old version
            (2, None, None, 3, None, T(2021, 1, 1)),
            (3, None, D(2021, 5, 1), 3, [], T(2021, 5, 1)),
            (4, D(2022, 2, 1), D(2022, 1, 1), 9, [4], T(2022, 2, 2)),
            # a tie on recorded_at: the version with a close date wins
            (5, D(2023, 1, 1), None, 1, [5], T(2023, 6, 1)),
            (5, D(2023, 1, 1), D(2023, 5, 1), 1, [5], T(2023, 6, 1)),
        ],
    )
    got = {r.case_id: r for r in db.current_cases.collect()}
    assert got[1].case_status == "Closed" and got[1].assigned_staff == [1, 2]
    assert got[2].case_status == "Pending"
    assert got[3].case_status is None
    assert got[4].case_status == "Closed"
    assert got[5].close_date == D(2023, 5, 1)


def test_merge_is_idempotent_over_its_own_output(spark):
    db = tables(
        spark,
        case_record=[
            (1, D(2020, 1, 1), None, 7, [1], T(2020, 1, 2)),
            (1, D(2020, 1, 1), D(2020, 3, 1), 7, [1], T(2020, 3, 2)),
            (2, D(2021, 1, 1), None, 3, [2], T(2021, 1, 1)),
        ],
    )
    once = db.current_cases
    again = C.current_cases(once.drop("case_status").unionByName(db.case_record))
    assert sorted(once.collect()) == sorted(again.collect())


def test_labels_fold_case_and_space(spark):
    db = tables(
        spark,
        case_record=[(1, D(2020, 1, 1), None, 1, None, T(2020, 1, 1))],
        crime_type=[(1, " Robbery"), (1, "robbery"), (1, "ARSON"), (9, "robbery"), (1, None)],
    )
    got = C.open_cases_by_crime(db.current_cases, db.crime_type).collect()
    assert [(r.case_id, r.crime_type) for r in got] == [(1, "robbery")]


def test_long_running_cases_use_the_given_date(spark):
    db = tables(
        spark,
        case_record=[
            (1, D(2026, 5, 1), None, 1, None, T(2026, 5, 1)),
            (2, D(2026, 6, 20), None, 1, None, T(2026, 6, 20)),
            (3, D(2026, 1, 1), D(2026, 1, 31), 1, None, T(2026, 2, 1)),
            (4, None, None, 1, None, T(2026, 1, 1)),
        ],
    )
    got = {r.case_id: r.working_time for r in C.long_running_cases(db.current_cases, as_of=D(2026, 7, 1), days=30).collect()}
    assert got == {1: 61, 3: 30}


def test_closure_time_counts_a_case_once_per_label(spark):
    db = tables(
        spark,
        case_record=[
            (1, D(2020, 1, 1), D(2020, 1, 11), 1, None, T(2020, 2, 1)),
            (2, D(2020, 1, 1), D(2020, 1, 2), 1, None, T(2020, 2, 1)),
        ],
        crime_type=[(1, "theft"), (1, "Theft "), (2, "theft"), (2, "fraud")],
    )
    got = {r.crime_type: (r.total_cases, r.avg_days_to_close) for r in K.closure_time_by_crime(db.current_cases, db.crime_type).collect()}
    assert got == {"theft": (2, 5.5), "fraud": (1, 1.0)}
