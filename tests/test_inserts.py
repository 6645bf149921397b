"""Loading under all constraints at once, and inserts that number their rows. All rows are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from casework.plans import constrained_load, numbered_inserts
from casework.plans.admission import BatchRejected
from casework.schema import TABLES
from casework.sources import CaseTables
from casework.sources.snapshots import read_batches

from tables import D, T, tables


def _outcomes(df):
    return {(r.table_name, r.outcome): r.n_rows for r in df.collect()}


def test_a_row_needs_an_admitted_parent_and_the_first_valid_row_wins(spark, scratch):
    db = tables(
        spark,
        department=[(1, "Crime", 5), (2, "CRIME ", 5), (3, "Lab", -1)],
        personnel=[
            (1, "a", None, D(2020, 1, 1), None, 1, 1, ["x" * 101, "ok"]),
            (2, "b", None, D(2020, 1, 1), None, 1, 2, []),  # its department has a name that is taken
            (3, "c", None, D(2020, 1, 1), None, 9, 1, []),
            (4, "d" * 21, None, D(2020, 1, 1), None, 1, 1, []),
        ],
        case_record=[(1, D(2020, 1, 1), None, 5, [2, 1, 3, 1], T(2020, 1, 1)), (2, None, None, None, [], T(2020, 1, 1))],
        warrant=[
            (10, "Search", D(2020, 1, 1), None, 1),  # sorts first, but is not valid
            (10, "Search", D(2020, 1, 1), D(2020, 2, 1), 1),
            (10, "search", D(2020, 1, 1), D(2020, 2, 1), 1),
            (11, "Search", D(2020, 1, 1), D(2020, 2, 1), 2),
        ],
    )
    frames = {t: db[t] for t in TABLES} | {"case_record": db.current_cases.drop("case_status")}
    got = _outcomes(constrained_load.load_constrained_database(spark, frames, f"{scratch}/db"))
    assert got == {
        ("department", "admitted"): 1, ("department", "duplicate key"): 1, ("department", "rule broken"): 1,
        ("personnel", "admitted"): 1, ("personnel", "missing reference"): 1, ("personnel", "rule broken"): 1, ("personnel", "wrong type"): 1,
        ("case_record", "admitted"): 1, ("case_record", "missing value"): 1,
        ("warrant", "admitted"): 1, ("warrant", "missing value"): 1, ("warrant", "duplicate key"): 1, ("warrant", "missing reference"): 1,
    }
    loaded = CaseTables(spark, f"{scratch}/db")
    assert loaded.case_record.first().assigned_staff == [1, 1]
    assert loaded.personnel.first().contacts == ["ok"]
    assert loaded.warrant.first().warrant_type == "Search"
    with pytest.raises(BatchRejected):
        constrained_load.load_constrained_database(spark, frames, f"{scratch}/strict", strict=True)
    assert not os.path.exists(f"{scratch}/strict")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_loading_the_admitted_rows_again_admits_all(spark, data_dir, scratch, scale):
    db = CaseTables(spark, os.path.join(data_dir, scale))
    frames = {t: db[t] for t in TABLES} | {"case_record": db.current_cases.drop("case_status")}
    first = _outcomes(constrained_load.load_constrained_database(spark, frames, f"{scratch}/first"))
    loaded = CaseTables(spark, f"{scratch}/first")
    again = constrained_load.load_constrained_database(spark, {t: loaded[t] for t in TABLES}, f"{scratch}/again", strict=True)
    assert _outcomes(again) == {k: n for k, n in first.items() if k[1] == "admitted"}


def _requests(spark, rows):
    schema = "request_no long, warrant_type string, issue_date date, exp_date date, case_id long, batch string"
    return spark.createDataFrame([(n, kind, D(2025, 1, 5), D(2025, 2, 5), case, batch) for n, kind, case, batch in rows], schema)


def test_numbers_go_on_over_batches_and_repeated_batches_add_nothing(spark, scratch):
    db = tables(spark, case_record=[(1, D(2020, 1, 1), None, 5, [], T(2020, 1, 1)), (2, None, None, 5, [], T(2020, 1, 1))],
                warrant=[(40, "Search", D(2020, 1, 1), D(2020, 2, 1), 1)])
    numbered_inserts.start_store(spark, scratch, warrant=db.warrant)
    first = _requests(spark, [(9, "Arrest", 1, "b1"), (3, "Arrest", 1, "b1"), (4, "Arrest", 2, "b1"), (1, "Arrest", 1, "b2")])
    more = first.unionByName(_requests(spark, [(2, "Arrest", 1, "b3"), (5, "Bribe", 1, "b4"), (6, "Arrest", 1, "b4")]))

    def insert(requests, **options):
        return {r.request_no: r.warrant_id for r in numbered_inserts.insert_warrants(spark, requests, db.case_dates, scratch, **options).collect()}

    assert insert(first) == {3: 41, 9: 42, 4: None, 1: 43}
    assert insert(first) == {3: 41, 9: 42, 4: None, 1: 43}
    with pytest.raises(BatchRejected, match="b4"):
        insert(more, strict=True)
    assert insert(first) == {3: 41, 9: 42, 4: None, 1: 43, 2: 44}
    assert insert(more)[6] == 45
    assert sorted(r.warrant_id for r in read_batches(spark, scratch, "warrant").collect()) == [40, 41, 42, 43, 44, 45]


def test_roles_follow_their_hires_under_the_new_ids(spark, scratch):
    start, later = D(2019, 1, 1), D(2021, 1, 1)
    db = tables(
        spark, department=[(1, "a", 1)],
        personnel=[(7, "old", None, start, None, 2, 1, []), (8, "two roles", None, later, None, 1, 1, []), (9, "new", None, later, None, None, 1, []),
                   (10, "no role", None, later, None, 1, 1, []), (11, "lost", None, later, None, 1, 5, [])],
        staff_role=[(7, "Detective", 1, None), (8, "detective", 2, None), (8, "forensic_analyst", 2, None), (9, " DETECTIVE", 3, None), (9, " DETECTIVE", 3, None)],
    )
    for _ in range(2):
        got = numbered_inserts.onboard_staff_batch(spark, db.personnel, db.staff_role, db.department, scratch).collect()
        assert sorted(map(tuple, got)) == [
            (8, None, None, None, False, "Personnel already has another specialized role"),
            (9, 8, 4, "detective", True, None), (10, 9, 4, None, True, None), (11, None, None, None, False, "department not found"),
        ]
        assert sorted(map(tuple, read_batches(spark, scratch, "detectives").collect())) == [(7, 1), (8, 3)]
        people = read_batches(spark, scratch, "personnel").select("personnel_id", "p_name", F.col("clearance_lvl"))
        assert sorted(map(tuple, people.collect())) == [(7, "old", 2), (8, "new", 4), (9, "no role", 4)]


def test_judged_rows_are_not_shuffled_again(spark, data_dir, capsys):
    db, judged = CaseTables(spark, f"{data_dir}/sf0.001"), {}
    for table in ("case_record", "warrant"):
        judged[table] = constrained_load._judge(db[table], table, judged)
    judged["warrant"].explain()
    plan = capsys.readouterr().out
    assert "outcome" in plan and "hashpartitioning" not in plan
