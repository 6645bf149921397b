"""Evidence, custody and lab jobs on made-up rows, including the literal rules they keep.

All rows are made up for the tests, including the deliberately malformed ones.
"""

from __future__ import annotations

from casework.plans import evidence as E
from tables import D, T, tables


def test_same_type_pairs_are_ordered_pairs(spark):
    db = tables(
        spark,
        evidence_items=[
            (1, 10, None, "weapon", D(2020, 1, 1)),
            (2, 10, None, " Weapon", D(2020, 1, 1)),
            (3, 10, None, "WEAPON", D(2020, 1, 1)),
            (3, 10, None, "WEAPON", D(2020, 1, 1)),
            (4, 10, None, "chemical", D(2020, 1, 1)),
        ],
    )
    got = [(r.case_id, r.evidence_type, r.same_type_count) for r in E.same_type_evidence_pairs(db.evidence_items).collect()]
    assert got == [(10, "weapon", 6)]


def test_any_fingerprint_admits_every_sample_unless_strict(spark):
    db = tables(
        spark,
        evidence_items=[(1, 10, None, "biological sample", D(2020, 1, 1)), (2, 11, None, "biological sample", D(2020, 1, 1)),
                        (3, 12, None, "weapon", D(2020, 1, 1))],
        lab_analysis=[(100, 3, 12, 5, "Fingerprint comparison", D(2020, 2, 1), None),
                      (101, 1, 10, 5, " blood typing", D(2020, 2, 1), None)],
    )
    literal = sorted(r.evidence_id for r in E.tested_bio_evidence(db.evidence_items, db.lab_analysis).collect())
    strict = sorted(r.evidence_id for r in E.tested_bio_evidence(db.evidence_items, db.lab_analysis, strict=True).collect())
    assert literal == [1, 2]
    assert strict == [1]


def test_chain_status_grades_and_missing(spark):
    db = tables(
        spark,
        evidence_items=[(1, 10, None, "weapon", D(2020, 1, 1)), (2, 10, None, "weapon", D(2020, 1, 1)),
                        (3, 10, None, "weapon", D(2020, 1, 1))],
        chain_of_custody=[
            (100, 1, 10, "10:00:00", "Sent to lab ", [1], T(2020, 1, 1)),
            (100, 1, 10, "10:00:00", "Sent to lab ", [1], T(2020, 1, 1)),
            (101, 1, 10, "11:00:00", "stored", [1], T(2020, 1, 1)),
            (102, 1, 10, "12:00:00", "stored", [1], T(2020, 1, 1)),
            (103, 2, 10, "12:00:00", "stored", [1], T(2020, 1, 1)),
        ],
    )
    inner = {r.evidence_id: (r.chain_status, r.custody_count, r.lab_transfer)
             for r in E.custody_chain_status(db.evidence_items, db.chain_of_custody).collect()}
    assert inner == {1: ("GOOD", 3, "Lab Transfer Found"), 2: ("INCOMPLETE", 1, "No Lab Transfer")}
    full = {r.evidence_id: r.chain_status
            for r in E.custody_chain_status(db.evidence_items, db.chain_of_custody, include_missing=True).collect()}
    assert full[3] == "MISSING"


def test_case_summary_counts_item_analysis_pairs(spark):
    db = tables(
        spark,
        case_record=[(10, D(2020, 1, 1), None, 1, None, T(2020, 1, 1)), (11, D(2020, 1, 1), None, 1, None, T(2020, 1, 1))],
        crime_type=[(10, "theft"), (10, "fraud")],
        evidence_items=[(1, 10, None, "weapon", D(2020, 1, 1)), (2, 10, None, "weapon", D(2020, 1, 1))],
        lab_analysis=[(100, 1, 10, 5, "Drug testing", D(2020, 2, 1), None), (101, 1, 10, 6, "Drug testing", D(2020, 2, 1), None),
                      (102, 2, 99, 6, "Drug testing", D(2020, 2, 1), None)],
    )
    rows = E.case_summary(db.current_cases, db.crime_type, db.evidence_items, db.lab_analysis).collect()
    got = {(r.case_id, r.crime_type): (r.evidence_count, r.analysis_count) for r in rows}
    assert got == {(10, "theft"): (3, 2), (10, "fraud"): (3, 2), (11, None): (0, 0)}
    rows = E.case_summary(db.current_cases, db.crime_type, db.evidence_items, db.lab_analysis, distinct_evidence=True).collect()
    assert {(r.case_id, r.crime_type): (r.evidence_count, r.analysis_count) for r in rows}[(10, "theft")] == (2, 2)


def test_fully_cleared_needs_every_item_analysed_by_top_clearance(spark):
    db = tables(
        spark,
        case_record=[(c, D(2020, 1, 1), None, 1, None, T(2020, 1, 1)) for c in (10, 11, 12, 13)],
        personnel=[(1, "A", None, D(2010, 1, 1), None, 1, 1, []), (2, "B", None, D(2010, 1, 1), None, 3, 1, []),
                   (3, "C", None, D(2010, 1, 1), None, None, 1, [])],
        evidence_items=[(1, 10, None, "weapon", D(2020, 1, 1)), (2, 11, None, "weapon", D(2020, 1, 1)),
                        (3, 12, None, "weapon", D(2020, 1, 1))],
        lab_analysis=[(100, 1, 10, 1, "Drug testing", D(2020, 2, 1), None), (101, 1, 10, 3, "Drug testing", D(2020, 2, 1), None),
                      (102, 2, 11, 2, "Drug testing", D(2020, 2, 1), None), (103, 3, 99, 1, "Drug testing", D(2020, 2, 1), None)],
    )
    got = sorted(r.case_id for r in E.fully_cleared_cases(db.current_cases, db.evidence_items, db.lab_analysis, db.personnel).collect())
    assert got == [10, 13]
