"""Integrity checks find planted violations and nothing else; sketches stay within their error."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from casework.plans import audits as U
from casework.plans import crimes as K
from casework.plans import warrants as W
from casework.sources import CaseTables
from tables import D, T, tables


def _planted(spark):
    # Made-up rows: each table has clean rows plus exactly the violations asserted below.
    return tables(
        spark,
        department=[(1, "Homicide", 100), (2, "homicide ", 0), (3, None, None)],
        judge=[(1, "Ann", "Justice", ["a@x"]), (2, "Bob", " chief judge", ["b" * 101]), (3, "Cy", "Janitor", [])],
        personnel=[(1, "Ana", None, D(2010, 1, 1), None, 4, 1, []), (2, "Ben", None, D(2010, 1, 1), None, 5, 9, []),
                   (3, "C" * 21, None, D(2010, 1, 1), None, None, None, [])],
        staff_role=[(1, "detective", 1, None), (1, "Detective", 1, None), (2, "detective", 1, 7)],
        case_record=[(1, D(2020, 1, 1), None, 1, [1, 8], T(2020, 1, 1))],
        crime_type=[(1, "theft"), (1, "Theft "), (2, "arson")],
        warrant=[(10, "Search", D(2020, 1, 1), D(2020, 2, 1), 1)],
        handled_by=[(10, 1, 1), (11, 1, 5)],
        case_event=[(100, 1, "search", D(2020, 1, 1), None, [1], T(2020, 1, 1))],
        evidence_items=[(50, 1, None, "weapon", D(2020, 1, 1))],
        lab_analysis=[(200, 50, 1, 1, "DNA profiling", D(2020, 2, 1), None), (201, 50, 2, 1, "dna profiling", D(2020, 2, 1), None)],
        chain_of_custody=[(300, 50, 1, "24:00:00", "stored", [1], T(2020, 1, 1)),
                          (301, 50, 1, "9:00:00", "Stored", [1], T(2020, 1, 1)),
                          (302, 50, 1, None, "lost", [1], T(2020, 1, 1))],
    )


def test_not_null(spark):
    db = _planted(spark)
    got = {(r.table_name, r.row_id, r.column_name) for r in U.check_not_null(db).collect()}
    assert got == {("department", 3, "dname"), ("personnel", 3, "did"), ("chain_of_custody", 302, "custody_timestamp")}


def test_unique_folds_text_keys(spark):
    db = _planted(spark)
    got = {(r.table_name, r.key_columns, r.key_value, r.n_rows) for r in U.check_unique(db).collect()}
    assert got == {
        ("department", "dname", "homicide", 2),
        ("staff_role", "personnel_id,role", "1|detective", 2),
        ("staff_role", "role,role_no", "detective|1", 3),
        ("crime_type", "case_id,crime_type", "1|theft", 2),
    }


def test_types_and_times(spark):
    db = _planted(spark)
    got = {(r.table_name, r.row_id, r.column_name) for r in U.check_types(db).collect()}
    assert got == {("judge", 2, "contacts"), ("personnel", 3, "p_name"),
                   ("chain_of_custody", 300, "custody_timestamp"), ("chain_of_custody", 301, "custody_timestamp")}


def test_rules(spark):
    db = _planted(spark)
    got = {(r.table_name, r.row_id, r.column_name, r.value) for r in U.check_rules(db).collect()}
    assert got == {("department", 2, "budget", "0"), ("judge", 3, "jrole", "Janitor"),
                   ("personnel", 2, "clearance_lvl", "5"), ("chain_of_custody", 302, "transfer_reason", "lost")}


def test_foreign_keys_and_lists(spark):
    db = _planted(spark)
    got = {(r.table_name, r.column_name, r.row_id, r.missing_id) for r in U.check_foreign_keys(db).collect()}
    assert got == {
        ("crime_type", "case_id", 2, 2), ("lab_analysis", "case_id", 201, 2), ("handled_by", "warrant_id", 11, 11),
        ("handled_by", "judge_id", 11, 5), ("personnel", "did", 2, 9), ("staff_role", "oversee_did", 2, 7),
        ("case_record", "assigned_staff", 1, 8),
    }


def test_case_links_and_role_conflicts(spark):
    db = _planted(spark)
    links = [(r.table_name, r.row_id, r.item_case_id) for r in
             U.case_link_mismatches(db.evidence_items, db.lab_analysis, db.chain_of_custody).collect()]
    assert links == [("lab_analysis", 201, 1)]
    mixed = tables(spark, staff_role=[(1, "detective", 1, None), (1, " Forensic_Analyst", 2, None), (2, "detective", 3, None)])
    got = [(r.personnel_id, r.roles, r.n_roles) for r in U.role_conflicts(mixed.staff_role).collect()]
    assert got == [(1, ["detective", "forensic_analyst"], 2)]


def test_nightly_run_summarises_every_check(spark, scratch):
    db = _planted(spark)
    frames = {t: db[t] for t in db.names()}
    got = {(r.check_name, r.table_name): r.violations for r in U.nightly_integrity_run(spark, frames, f"{scratch}/n").collect()}
    assert got[("check_unique", "staff_role")] == 2
    assert got[("check_foreign_keys", "handled_by")] == 2
    assert os.path.isdir(f"{scratch}/n/check_rules.parquet")


def test_sketches_stay_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    db = CaseTables(spark, root)
    approx = W.approx_warrant_actor_counts(db.handled_by).first()
    exact = W.warrant_actor_counts(db.handled_by).first()
    assert abs(approx.number_of_personnel - exact.number_of_personnel) <= 0.05 * exact.number_of_personnel
    assert abs(approx.number_of_judges - exact.number_of_judges) <= 0.05 * exact.number_of_judges
    est = {r.crime_type: r.n_cases for r in K.approx_cases_per_crime(db.crime_type).collect()}
    truth = {r.crime_type: r.n for r in db.crime_type.where(F.col("crime_type").isNotNull())
             .groupBy(F.lower(F.trim("crime_type")).alias("crime_type")).agg(F.count_distinct("case_id").alias("n")).collect()}
    assert est.keys() == truth.keys()
    for label, n in truth.items():
        assert abs(est[label] - n) <= 0.05 * n
    shuffled = {r.crime_type: r.n_cases for r in K.approx_cases_per_crime(db.crime_type.repartition(7)).collect()}
    for label, n in truth.items():
        assert abs(shuffled[label] - n) <= 0.05 * n


def test_date_order_anomalies(spark):
    db = tables(
        spark,
        case_record=[(1, D(2020, 2, 1), D(2020, 1, 1), 1, None, T(2020, 2, 1)), (2, D(2020, 1, 1), D(2020, 2, 1), 1, None, T(2020, 2, 1))],
        warrant=[(10, "Search", D(2020, 3, 1), D(2020, 2, 1), 1), (10, "Search", D(2020, 3, 1), D(2020, 2, 1), 1)],
        personnel=[(1, "A", None, D(2012, 1, 1), D(2011, 1, 1), 1, 1, [])],
    )
    got = sorted((r.table_name, r.row_id, r.days) for r in U.date_order_anomalies(db.current_cases, db.warrant, db.personnel).collect())
    assert got == [("case_record", 1, -31), ("personnel", 1, -365), ("warrant", 10, -29)]


def test_a_time_with_a_line_feed_is_no_time_of_day(spark):
    from casework.functions.times import is_time_of_day

    times = spark.createDataFrame([("10:00:00",), ("10:00:00\n",)], "t string")
    assert [r.ok for r in times.select(is_time_of_day("t").alias("ok")).collect()] == [True, False]
