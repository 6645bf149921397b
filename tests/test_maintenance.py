"""Snapshot-writing jobs: cascades, re-keying, orphan purge and the load, checked against brute force.

All rows are made up for the tests, including the deliberately malformed ones.
"""

from __future__ import annotations

import os

import pytest

from casework.plans import maintenance as M
from casework.schema import REFERENCES, SCHEMAS
from casework.sources import CaseTables, SchemaMismatch
from comparison import normalise
from tables import D, T, tables


def _db(spark):
    return tables(
        spark,
        department=[(1, "one", 10), (2, "two", 20)],
        judge=[(1, "J", "Justice", [])],
        personnel=[(1, "A", None, D(2010, 1, 1), D(2015, 1, 1), 1, 1, []),
                   (2, "B", None, D(2010, 1, 1), D(2016, 1, 1), 1, 1, []),
                   (3, "C", None, D(2010, 1, 1), None, 1, 3, []),         # department 3 does not exist
                   (4, "D", None, D(2010, 1, 1), None, 1, 2, [])],
        staff_role=[(1, "detective", 1, None), (2, "forensic_analyst", 1, None)],
        case_record=[(1, D(2015, 1, 1), D(2016, 1, 1), 1, [1, 4, 2], T(2016, 1, 1)),
                     (2, D(2018, 1, 1), None, 1, [4, 1], T(2018, 1, 1)),
                     (2, D(2018, 1, 1), None, 1, [4, 1], T(2018, 1, 1))],
        crime_type=[(1, "theft"), (2, "theft"), (7, "arson")],
        warrant=[(10, "Search", D(2015, 2, 1), D(2015, 3, 1), 1), (11, "Search", D(2018, 2, 1), D(2018, 3, 1), 2),
                 (12, "Search", D(2018, 2, 1), D(2018, 3, 1), 7)],
        handled_by=[(10, 1, 1), (11, 4, 1), (12, 4, 1), (11, 3, 1)],
        case_event=[(100, 1, "search", D(2015, 2, 1), None, [1, 2], T(2015, 2, 1)),
                    (101, 2, "search", D(2018, 2, 1), None, [2, 4, 1], T(2018, 2, 1))],
        evidence_items=[(50, 1, None, "weapon", D(2015, 2, 1)), (51, 2, None, "weapon", D(2018, 2, 1)),
                        (52, 7, None, "weapon", D(2018, 2, 1))],
        lab_analysis=[(200, 50, 1, 2, None, D(2015, 3, 1), None), (201, 51, 1, 4, None, D(2018, 3, 1), None),
                      (202, 52, 2, 4, None, D(2018, 3, 1), None), (203, 51, 2, 3, None, D(2018, 3, 1), None)],
        chain_of_custody=[(300, 50, 1, "10:00:00", "stored", [1], T(2015, 2, 1)),
                          (301, 51, 2, "10:00:00", "stored", [1, 2, 4], T(2018, 2, 1)),
                          (302, None, None, "10:00:00", "stored", [2], T(2018, 2, 1)),
                          (303, 52, 7, "10:00:00", "stored", [], T(2018, 2, 1))],
    )


def _rows(spark, path, table):
    return spark.read.parquet(f"{path}/{table}.parquet").collect()


def test_delete_closed_cases_cascades_and_counts(spark, scratch):
    db = _db(spark)
    frames = {t: db[t] for t in M.DELETE_CASCADE_TABLES}
    out = {r.table_name: (r.rows_removed, r.rows_left) for r in
           M.delete_closed_cases(spark, frames, db.current_cases, f"{scratch}/del", cutoff=D(2017, 1, 1)).collect()}
    assert out["case_record"] == (1, 2)
    assert out["warrant"] == (1, 2)
    assert out["handled_by"] == (1, 3)
    assert out["evidence_items"] == (1, 2)
    assert out["lab_analysis"] == (2, 2)          # case 1, and item 50 whose rows are all gone
    assert out["chain_of_custody"] == (1, 3)
    for t, (removed, left) in out.items():
        assert removed + left == db[t].count()


def test_departed_staff_blocked_by_analyses_and_lists_keep_order(spark, scratch):
    db = _db(spark)
    frames = {t: db[t] for t in SCHEMAS}
    got = {r.personnel_id: (r.deleted, r.blocked_by) for r in
           M.delete_departed_staff(spark, frames, f"{scratch}/staff", cutoff=D(2018, 1, 1)).collect()}
    assert got == {1: (True, None), 2: (False, "lab_analysis")}
    people = {r.personnel_id for r in _rows(spark, f"{scratch}/staff", "personnel")}
    assert people == {2, 3, 4}
    cases = sorted((r.case_id, r.assigned_staff) for r in _rows(spark, f"{scratch}/staff", "case_record"))
    assert cases == [(1, [4, 2]), (2, [4]), (2, [4])]
    events = {r.case_event_id: r.participants for r in _rows(spark, f"{scratch}/staff", "case_event")}
    assert events == {100: [2], 101: [2, 4]}
    assert {r.custody_id: r.handlers for r in _rows(spark, f"{scratch}/staff", "chain_of_custody")}[300] == []


def test_rekey_keeps_counts_and_validity(spark, scratch):
    db = _db(spark)
    frames = {t: db[t] for t in M.REKEY_TABLES}
    got = {r.table_name: r.rows_changed for r in
           M.rekey_old_cases(spark, frames, db.current_cases, f"{scratch}/rekey", opened_before=D(2016, 1, 1)).collect()}
    assert got["case_record"] == 1 and got["warrant"] == 1 and got["lab_analysis"] == 2
    new_cases = {r.case_id for r in _rows(spark, f"{scratch}/rekey", "case_record")}
    assert new_cases == {1 + M.REKEY_OFFSET, 2}
    for t in M.REKEY_TABLES:
        assert spark.read.parquet(f"{scratch}/rekey/{t}.parquet").count() == db[t].count()
    old_orphans = {r.case_id for r in db.crime_type.collect()} - {1, 2}
    new_orphans = {r.case_id for r in _rows(spark, f"{scratch}/rekey", "crime_type")} - new_cases
    assert old_orphans == new_orphans == {7}


def _brute_force_purge(db):
    rows = {t: [r.asDict() for r in db[t].collect()] for t in M.PURGE_TABLES}
    refs = [r for r in REFERENCES if not r.is_list and r.table in M.PURGE_TABLES and r.target in M.PURGE_TABLES]
    removed = {t: 0 for t in rows}
    rounds = 0
    while True:
        ids = {(x.target, x.target_column): {r[x.target_column] for r in rows[x.target]} for x in refs}
        changed = False
        new_rows = {}
        for t, rs in rows.items():
            keep = [r for r in rs if all(r[x.column] is None or r[x.column] in ids[(x.target, x.target_column)]
                                         for x in refs if x.table == t)]
            removed[t] += len(rs) - len(keep)
            changed |= len(keep) != len(rs)
            new_rows[t] = keep
        rows = new_rows
        if not changed:
            return removed, rounds
        rounds += 1


def test_purge_orphans_matches_brute_force(spark, scratch):
    db = _db(spark)
    frames = {t: db[t] for t in M.PURGE_TABLES}
    got = M.purge_orphans(spark, frames, f"{scratch}/purge").collect()
    expected, rounds = _brute_force_purge(db)
    assert {r.table_name: r.rows_removed for r in got} == expected
    assert {r.rounds for r in got} == {rounds}
    assert rounds >= 2
    published = {name.removesuffix(".parquet") for name in os.listdir(f"{scratch}/purge") if name[0] not in "._"}
    assert published == {*M.PURGE_TABLES, "quarantine"}
    assert spark.read.parquet(f"{scratch}/purge/quarantine.parquet").count() == sum(expected.values())


def test_purge_orphans_on_odd_tables(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables")
    db = CaseTables(spark, root)
    got = M.purge_orphans(spark, {t: db[t] for t in M.PURGE_TABLES}, f"{scratch}/purge_odd").collect()
    expected, rounds = _brute_force_purge(db)
    assert {r.table_name: r.rows_removed for r in got} == expected
    assert {r.rounds for r in got} == {rounds}


def test_load_rejects_a_mismatched_schema_before_writing(spark, scratch):
    root = f"{scratch}/raw"
    db = _db(spark)
    for t in SCHEMAS:
        df = db[t]
        if t == "judge":
            df = df.withColumnRenamed("jrole", "role")
        df.write.parquet(f"{root}/{t}.parquet")
    with pytest.raises(SchemaMismatch):
        M.load_case_database(spark, root, f"{scratch}/snap")
    assert not os.path.exists(f"{scratch}/snap")


def test_load_counts_and_is_repeatable(spark, scratch):
    root = f"{scratch}/raw"
    db = _db(spark)
    for t in SCHEMAS:
        db[t].write.parquet(f"{root}/{t}.parquet")
    first = {r.table_name: (r.rows_read, r.rows_distinct) for r in M.load_case_database(spark, root, f"{scratch}/snap").collect()}
    again = {r.table_name: (r.rows_read, r.rows_distinct) for r in M.load_case_database(spark, root, f"{scratch}/snap").collect()}
    assert first == again
    assert first["case_record"] == (3, 2)


def _rows_of(df):
    return normalise(df.collect())


def test_generic_cascade_matches_the_closed_case_delete(spark, scratch):
    from casework.operators.deletes import plan_delete
    from casework.schema import ROW_KEYS

    db = _db(spark)
    frames = {t: db[t] for t in SCHEMAS}
    doomed = db.current_cases.where("case_status = 'Closed' AND close_date < DATE'2017-01-01'").select("case_id")
    cascade, decisions = plan_delete(frames, REFERENCES, "case_record", "case_id", doomed)
    assert decisions.where("not deleted").count() == 0
    out = cascade.remaining(ROW_KEYS)
    M.delete_closed_cases(spark, {t: db[t] for t in M.DELETE_CASCADE_TABLES}, db.current_cases, f"{scratch}/d",
                          cutoff=D(2017, 1, 1))
    for t in M.DELETE_CASCADE_TABLES:
        assert _rows_of(out.get(t, db[t])) == _rows_of(spark.read.parquet(f"{scratch}/d/{t}.parquet")), t


def test_generic_cascade_matches_the_staff_delete_and_reports_restrictions(spark, scratch):
    from casework.operators.deletes import plan_delete
    from casework.schema import ROW_KEYS

    db = _db(spark)
    frames = {t: db[t] for t in SCHEMAS}
    departed = db.personnel.where("end_date < DATE'2018-01-01'").select("personnel_id")
    cascade, decisions = plan_delete(frames, REFERENCES, "personnel", "personnel_id", departed)
    assert [(r.blocked_by, r.personnel_id) for r in decisions.where("not deleted").collect()] == [("lab_analysis", 2)]
    allowed = departed.join(db.lab_analysis.select("personnel_id"), "personnel_id", "left_anti")
    cascade, decisions = plan_delete(frames, REFERENCES, "personnel", "personnel_id", allowed)
    assert decisions.where("not deleted").count() == 0
    out = cascade.remaining(ROW_KEYS)
    M.delete_departed_staff(spark, frames, f"{scratch}/s", cutoff=D(2018, 1, 1))
    for t in ("personnel", "staff_role", "handled_by", "case_record", "case_event", "chain_of_custody"):
        assert _rows_of(out[t]) == _rows_of(spark.read.parquet(f"{scratch}/s/{t}.parquet")), t
    _, blocked = plan_delete(frames, REFERENCES, "department", "did", db.department.where("did = 1").select("did"))
    assert {(r.did, r.deleted, r.blocked_by) for r in blocked.collect()} == {(1, False, "personnel")}


def test_generic_key_update_matches_rekey_and_rewrites_lists(spark, scratch):
    from casework.operators.cascade import update_keys_cascade
    from casework.schema import ROW_KEYS

    db = _db(spark)
    frames = {t: db[t] for t in SCHEMAS}
    mapping = db.current_cases.where("open_date < DATE'2016-01-01'").selectExpr(
        "case_id AS old", f"case_id + {M.REKEY_OFFSET} AS new")
    out, _ = update_keys_cascade(frames, REFERENCES, ROW_KEYS, "case_record", "case_id", mapping)
    M.rekey_old_cases(spark, {t: db[t] for t in M.REKEY_TABLES}, db.current_cases, f"{scratch}/k", opened_before=D(2016, 1, 1))
    for t in M.REKEY_TABLES:
        assert _rows_of(out[t]) == _rows_of(spark.read.parquet(f"{scratch}/k/{t}.parquet")), t
    staff_map = spark.createDataFrame([(1, 100), (4, 400)], "old bigint, new bigint")
    out, _ = update_keys_cascade(frames, REFERENCES, ROW_KEYS, "personnel", "personnel_id", staff_map)
    assert sorted(r.personnel_id for r in out["personnel"].collect()) == [2, 3, 100, 400]
    assert {r.case_event_id: r.participants for r in out["case_event"].collect()} == {100: [100, 2], 101: [2, 400, 100]}
    assert sorted(r.personnel_id for r in out["lab_analysis"].collect()) == [2, 3, 400, 400]


def test_snapshots_keep_the_declared_column_order(spark, scratch):
    db = _db(spark)
    frames = {t: db[t] for t in SCHEMAS}
    M.delete_departed_staff(spark, frames, f"{scratch}/s", cutoff=D(2018, 1, 1))
    M.delete_closed_cases(spark, {t: db[t] for t in M.DELETE_CASCADE_TABLES}, db.current_cases, f"{scratch}/d")
    M.rekey_old_cases(spark, {t: db[t] for t in M.REKEY_TABLES}, db.current_cases, f"{scratch}/k")
    M.purge_orphans(spark, {t: db[t] for t in M.PURGE_TABLES}, f"{scratch}/p")
    written = {
        "s": ("personnel", "staff_role", "handled_by", "case_record", "case_event", "chain_of_custody"),
        "d": M.DELETE_CASCADE_TABLES,
        "k": M.REKEY_TABLES,
        "p": M.PURGE_TABLES,
    }
    for folder, names in written.items():
        for t in names:
            assert spark.read.parquet(f"{scratch}/{folder}/{t}.parquet").schema == SCHEMAS[t], (folder, t)
