"""Restricted deletes, checked key changes and conditional updates. All rows are made up."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from casework.operators.deletes import plan_delete
from casework.operators.rekeying import KeyCollision, refuse_collisions, settle_key_changes
from casework.operators.updates import update_partitions, update_where
from casework.plans import maintenance
from casework.schema import ROW_KEYS, Reference

from tables import D, T, tables


def test_a_restriction_further_down_keeps_the_key_and_all_that_only_it_would_take(spark):
    references = [
        Reference("floor", "house", "house", "id"), Reference("room", "floor", "floor", "id"),
        Reference("lease", "room", "room", "id", on_delete="restrict"), Reference("lease", "owner", "house", "id"),
        Reference("guest", "lease", "lease", "id", on_delete="restrict"),
    ]
    made = {
        "house": ([(1,), (2,), (3,), (4,)], "id long"), "floor": ([(10, 1), (20, 2), (30, 3), (40, 4)], "id long, house long"),
        "room": ([(100, 10), (200, 20), (300, 30), (400, 40)], "id long, floor long"),
        # House 1 has a lease. The lease in house 2 goes with house 3, but a guest keeps that, and so house 2 stays too.
        "lease": ([(7, 100, 9), (8, 200, 3)], "id long, room long, owner long"), "guest": ([(8,)], "lease long"),
    }
    frames = {t: spark.createDataFrame(*x) for t, x in made.items()}
    cascade, decided = plan_delete(frames, references, "house", "id", frames["house"])
    assert sorted(map(tuple, decided.collect())) == [(1, False, "lease"), (2, False, "lease"), (3, False, "guest"), (4, True, None)]
    left = cascade.remaining({})
    assert {r.id for r in left["room"].collect()} == {100, 200, 300}
    assert left["lease"].count() == 2


def _plain_settlement(present, asked):
    wants = {}
    for old, new in asked:
        wants.setdefault(old, set()).add(new)
    reasons = {}
    for old, new in wants.items():
        if len(new) > 1:
            reasons[old] = "several new ids"
        elif any(new & other for o, other in wants.items() if o != old):
            reasons[old] = "asked for twice"
    while True:
        keeps = {p for p in present if p not in wants or p in reasons}
        more = {old for old, new in wants.items() if old not in reasons and new & (keeps - {old})}
        if not more:
            return {old: (None if old in reasons else min(new), reasons.get(old)) for old, new in wants.items()}
        reasons |= dict.fromkeys(more, "already taken")


@pytest.mark.parametrize("seed", range(4))
def test_key_changes_are_settled_as_by_a_plain_loop(spark, seed):
    choose = random.Random(seed)
    present = list(range(60))
    asked = [(n, n + 1) for n in range(seed, 25)] + [(30, 31), (31, 32), (32, 30), (40, 40)]  # a long chain, a circle, no change
    asked += [(choose.randrange(60), choose.randrange(90)) for _ in range(6 * seed)]
    got = settle_key_changes(spark.createDataFrame([(p,) for p in present], "id long"), spark.createDataFrame(asked, "a long, b long"))
    assert {r.old: (r.new, r.reason) for r in got.collect()} == _plain_settlement(present, asked)


def test_a_collision_stops_the_job_before_anything_is_written(spark, scratch):
    db = tables(spark, case_record=[(1, D(2015, 1, 1), None, 5, [], T(2020, 1, 1)), (6, D(2020, 1, 1), None, 5, [], T(2020, 1, 1))])
    frames = {t: db[t] for t in maintenance.REKEY_TABLES}
    with pytest.raises(KeyCollision, match=r"1 \(already taken\)"):
        maintenance.rekey_old_cases(spark, frames, db.case_dates, f"{scratch}/k", offset=5)
    assert not os.path.exists(f"{scratch}/k")
    refuse_collisions(settle_key_changes(spark.createDataFrame([], "id long"), spark.createDataFrame([], "a long, b long")))


def test_staff_swap_ids_everywhere(spark, scratch):
    day = D(2020, 1, 1)
    db = tables(
        spark,
        personnel=[(101, "a", None, day, None, 1, 1, []), (102, "b", None, day, None, 1, 1, []), (5, "c", None, day, None, 1, 1, [])],
        staff_role=[(101, "detective", 2, None), (102, "detective", 1, None)],
        case_event=[(1, 1, "search", day, None, [102, 5, 101, 102], T(2020, 1, 1))] * 2,
        handled_by=[(1, 101, 1)],
    )
    frames = {t: db[t] for t in maintenance.RENUMBER_TABLES}
    got = maintenance.renumber_staff(spark, frames, f"{scratch}/n").collect()
    assert sorted(map(tuple, got)) == [(101, 102, None, 4), (102, 101, None, 3)]
    read = lambda t: spark.read.parquet(f"{scratch}/n/{t}.parquet").collect()
    assert {(r.personnel_id, r.p_name) for r in read("personnel")} == {(102, "a"), (101, "b"), (5, "c")}
    assert [r.participants for r in read("case_event")] == [[101, 5, 102, 101]] * 2
    assert [r.personnel_id for r in read("handled_by")] == [102]


def test_a_second_retention_run_deletes_nothing(spark, scratch):
    old, closed = D(2018, 1, 1), T(2020, 1, 1)
    db = tables(
        spark, department=[(1, "empty", 1), (2, "used", 1), (3, "overseen", 1), (4, "never used", 1)],
        personnel=[(1, "a", None, old, old, 1, 1, []), (2, "b", None, old, old, 1, 2, []), (3, "c", None, old, None, 1, 9, [])],
        staff_role=[(3, "administrative_staff", 1, 3)],
        case_record=[(1, old, old, 1, [1], closed), (2, old, None, 1, [1, 3], closed)],
        lab_analysis=[(1, 1, 1, 1, None, old, None), (2, 2, 2, 2, None, old, None)],
        evidence_items=[(1, 1, None, "weapon", old), (2, 2, None, "weapon", old)],
        chain_of_custody=[(1, 1, 1, None, "stored", [], closed), (2, 2, 2, None, "stored", [1, 2], closed)],
        custody_date=[(1, old), (2, old)],
    )
    tables_now = {t: db[t] for t in (*db.names(), "custody_date")}
    got = maintenance.retention_purge(spark, tables_now, db.case_dates, f"{scratch}/a").collect()
    assert sorted(map(tuple, got)) == [
        ("case_record", 1, True, None), ("department", 1, True, None), ("department", 2, False, "personnel"),
        ("department", 3, False, "staff_role"), ("department", 4, True, None), ("personnel", 1, True, None), ("personnel", 2, False, "lab_analysis"),
    ]
    after = {t: spark.read.parquet(f"{scratch}/a/{t}.parquet") if os.path.exists(f"{scratch}/a/{t}.parquet") else df for t, df in tables_now.items()}
    assert [r.custody_id for r in after["custody_date"].collect()] == [2]
    assert [r.assigned_staff for r in after["case_record"].collect()] == [[3]]
    from casework.plans.cases import case_dates

    again = maintenance.retention_purge(spark, after, case_dates(after["case_record"]), f"{scratch}/b").collect()
    assert not any(r.deleted for r in again)


def test_updates_change_each_matching_row_once(spark):
    rows = spark.createDataFrame([(1, 5, "a"), (1, 6, "b"), (2, None, "c"), (None, 7, "d")], "k long, v int, t string")
    matches = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    got = update_where(rows, matches, {"v": F.col("v") + 10, "t": F.concat("t", F.col("v").cast("string"))}).collect()
    assert sorted(map(tuple, got), key=repr) == [(1, 15, "a5", True), (1, 16, "b6", True), (2, None, None, True), (None, 7, "d", False)]


def test_only_partitions_with_matching_rows_are_rewritten(spark, scratch):
    path = f"{scratch}/t"
    spark.range(40).selectExpr("id", "id * 2 AS v", "CASE WHEN id < 30 THEN id % 3 END AS part").write.partitionBy("part").parquet(path)
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    before = files()
    matches = spark.createDataFrame([(1,), (4,), (35,)], "id long")
    assert update_partitions(spark, path, "part", matches, {"v": F.lit(0)}) == 2
    kept = before & files()
    assert kept == {f for f in before if "/part=0/" in f or "/part=2/" in f}
    assert {r.id: r.v for r in spark.read.parquet(path).collect()} == {n: 0 if n in (1, 4, 35) else 2 * n for n in range(40)}
    assert update_partitions(spark, path, "part", matches.where("id = 99"), {"v": F.lit(0)}) == 0
