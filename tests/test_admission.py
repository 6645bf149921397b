"""Batch admission, ids and defaults on made-up rows.

All rows are made up for the tests, including the deliberately malformed ones.
"""

from __future__ import annotations

import pytest

from casework.operators.ids import dense_ids
from casework.plans import admission as A
from casework.sources.snapshots import SnapshotWriter, read_batches
from tables import D, T, tables


def _cases(spark):
    return tables(spark, case_record=[
        (1, D(2020, 1, 1), None, 1, None, T(2020, 1, 1)),
        (2, D(2020, 1, 1), D(2020, 2, 1), 1, None, T(2020, 2, 1)),
        (3, None, None, 1, None, T(2020, 1, 1)),
    ])


def test_warrant_rules_apply_in_order(spark, scratch):
    db = _cases(spark)
    batch = tables(spark, warrant=[
        (10, "Search", D(2020, 3, 1), D(2020, 4, 1), 1),
        (10, "Search", D(2020, 3, 1), D(2020, 4, 1), 1),      # exact copy: still one key
        (11, "Search", D(2020, 3, 1), D(2020, 4, 1), 1),
        (11, "Arrest", D(2020, 3, 1), D(2020, 4, 1), 1),      # conflicting rows
        (12, None, D(2020, 3, 1), D(2020, 4, 1), 1),
        (13, "Teleport", D(2020, 3, 1), D(2020, 4, 1), 1),
        (14, " device search", D(2020, 3, 1), D(2020, 2, 1), 99),
        (15, "Arrest", D(2020, 3, 1), D(2020, 2, 1), 2),
        (16, "Arrest", D(2020, 3, 1), D(2020, 2, 1), 3),
        (17, "wiretap", D(2020, 3, 1), D(2020, 2, 1), 1),     # expiry before issue is allowed
    ]).warrant
    got = {r.warrant_id: (r.case_id, r.accepted, r.reason) for r in
           A.admit_warrant_batch(spark, batch, db.current_cases, f"{scratch}/w").collect()}
    assert got == {
        10: (1, True, None),
        11: (None, False, "duplicate key"),
        12: (1, False, "missing required value"),
        13: (1, False, "invalid warrant_type"),
        14: (99, False, "case not found"),
        15: (2, False, "Cannot issue warrant for non-Open case."),
        16: (3, False, "Cannot issue warrant for non-Open case."),
        17: (1, True, None),
    }
    store = read_batches(spark, f"{scratch}/w", "warrant")
    assert sorted(r.warrant_id for r in store.collect()) == [10, 17]
    assert read_batches(spark, f"{scratch}/w", "quarantine").count() == 6


def test_strict_mode_writes_nothing(spark, scratch):
    db = _cases(spark)
    batch = tables(spark, warrant=[(10, "Search", D(2020, 3, 1), D(2020, 4, 1), 2)]).warrant
    with pytest.raises(A.BatchRejected):
        A.admit_warrant_batch(spark, batch, db.current_cases, f"{scratch}/strict", strict=True)
    import os
    assert not os.path.exists(f"{scratch}/strict")


def test_evidence_rules(spark, scratch):
    db = _cases(spark)
    batch = tables(spark, evidence_items=[
        (1, 1, "shelf", "Weapon ", D(2020, 1, 1)),
        (2, 9, "shelf", "weapon", D(2020, 1, 1)),
        (3, 1, "x" * 51, "weapon", D(2020, 1, 1)),
        (4, 1, None, "weapon", None),
        (5, 2, None, "rock", D(2020, 1, 1)),
    ]).evidence_items
    got = {r.evidence_id: r.reason for r in A.admit_evidence_batch(spark, batch, db.current_cases, f"{scratch}/e").collect()}
    assert got == {1: None, 2: "case not found", 3: "too long", 4: "missing required value", 5: "invalid evidence_type"}


def test_role_batch_rejects_second_roles(spark, scratch):
    batch = tables(spark, staff_role=[
        (1, "detective", 1, None), (1, "detective", 1, None), (2, "Detective ", 2, None), (2, "forensic_analyst", 1, None),
        (3, "administrative_staff", 1, 5),
    ]).staff_role
    got = {(r.personnel_id, r.role): r.accepted for r in A.admit_role_batch(spark, batch, f"{scratch}/r").collect()}
    assert got == {(1, "detective"): True, (2, "detective"): False, (2, "forensic_analyst"): False,
                   (3, "administrative_staff"): True}
    assert read_batches(spark, f"{scratch}/r", "detectives").count() == 1
    admins = read_batches(spark, f"{scratch}/r", "administrative_staff").collect()
    assert [(r.personnel_id, r.staff_id, r.oversee_did) for r in admins] == [(3, 1, 5)]


def test_dense_ids_are_consecutive_and_independent_of_partitioning(spark):
    rows = [(i, (i * 7919) % 101, T(2020, 1, 1 + i % 28)) for i in range(1, 500)]
    df = spark.createDataFrame(rows, "case_event_id bigint, case_id bigint, recorded_at timestamp_ntz")
    one = {r.case_event_id: r.new_id for r in dense_ids(df.repartition(1), ["recorded_at", "case_id", "case_event_id"], "new_id", 100).collect()}
    many = {r.case_event_id: r.new_id for r in dense_ids(df.repartition(13), ["recorded_at", "case_id", "case_event_id"], "new_id", 100).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(100, 100 + len(rows)))
    expected = sorted(rows, key=lambda r: (r[2], r[1], r[0]))
    assert [one[r[0]] for r in expected] == list(range(100, 100 + len(rows)))


def test_clearance_default_only_for_omitted_column(spark):
    db = tables(spark, personnel=[(1, "A", None, D(2010, 1, 1), None, None, 1, []), (2, "B", None, D(2010, 1, 1), None, 2, 1, [])])
    got = {(r.batch, r.personnel_id): r.clearance_lvl for r in A.apply_clearance_default(db.personnel).collect()}
    assert got == {("omitted", 1): 4, ("omitted", 2): 4, ("given", 1): None, ("given", 2): 2}


def test_insert_batch_checks_every_constraint(spark, scratch):
    stored = tables(
        spark,
        case_record=[(1, D(2020, 1, 1), None, 1, None, T(2020, 1, 1))],
        crime_type=[(1, "theft")],
    )
    frames = {t: stored[t] for t in stored.names()}
    batch = tables(spark, crime_type=[
        (1, " Theft"),            # collides with the stored label after folding
        (1, "arson"),
        (1, "Arson "),            # same key as the row above; the first by column order is kept
        (2, "fraud"),             # unknown case
        (1, "x" * 21),
        (None, "fraud"),
    ]).crime_type
    got = {(r.case_id, r.crime_type): r.reasons for r in A.insert_batch(spark, frames, "crime_type", batch, f"{scratch}/ins").collect()}
    assert got == {
        (1, " Theft"): ["duplicate case_id,crime_type"],
        (1, "Arson "): [],
        (1, "arson"): ["duplicate case_id,crime_type"],
        (2, "fraud"): ["unknown case_id"],
        (1, "x" * 21): ["too long crime_type"],
        (None, "fraud"): ["missing case_id"],
    }
    written = sorted((r.case_id, r.crime_type) for r in read_batches(spark, f"{scratch}/ins", "crime_type").collect())
    assert written == [(1, "Arson ")]
    with pytest.raises(A.BatchRejected):
        A.insert_batch(spark, frames, "crime_type", batch, f"{scratch}/strict", strict=True)


def test_insert_batch_checks_list_references_on_rows_with_nulls(spark, scratch):
    stored = tables(
        spark,
        case_record=[(1, D(2020, 1, 1), None, 1, None, T(2020, 1, 1))],
        personnel=[(5, "A", None, D(2010, 1, 1), None, 1, 1, [])],
    )
    frames = {t: stored[t] for t in stored.names()}
    batch = tables(spark, case_event=[
        (10, 1, "search", D(2020, 2, 1), None, [5, 6], T(2020, 2, 1)),
        (11, 1, "search", D(2020, 2, 1), None, [5], T(2020, 2, 1)),
        (12, 1, "séance", D(2020, 2, 1), "n" * 101, None, T(2020, 2, 1)),
    ]).case_event
    got = {r.case_event_id: r.reasons for r in A.insert_batch(spark, frames, "case_event", batch, f"{scratch}/ev").collect()}
    assert got == {10: ["unknown participants"], 11: [], 12: ["invalid event_type", "too long notes"]}


def test_strict_role_and_evidence_batches_write_nothing(spark, scratch):
    import os

    roles = tables(spark, staff_role=[(1, "detective", 1, None), (1, "forensic_analyst", 2, None)]).staff_role
    with pytest.raises(A.BatchRejected):
        A.admit_role_batch(spark, roles, f"{scratch}/roles", strict=True)
    assert not os.path.exists(f"{scratch}/roles")
    db = _cases(spark)
    items = tables(spark, evidence_items=[(1, 9, None, "weapon", D(2020, 1, 1))]).evidence_items
    with pytest.raises(A.BatchRejected):
        A.admit_evidence_batch(spark, items, db.current_cases, f"{scratch}/items", strict=True)
    assert not os.path.exists(f"{scratch}/items")


def test_batches_add_up_in_one_store_and_a_repeated_one_adds_nothing(spark, scratch):
    db, store = _cases(spark), f"{scratch}/store"
    dates = (D(2020, 3, 1), D(2020, 4, 1))

    def admit(batch_id, *rows):
        batch = tables(spark, warrant=[(i, kind, *dates, 1) for i, kind in rows]).warrant
        return {r.warrant_id: r.reason for r in A.admit_warrant_batch(spark, batch, db.current_cases, store, batch_id=batch_id).collect()}

    assert admit("a", (10, "Search")) == {10: None}
    assert admit("b", (20, "Arrest"), (10, "Search")) == {10: None, 20: None}
    assert admit("a", (10, "Search")) == {10: None}
    assert admit(None, (20, "Seizure"), (30, "Search")) == {20: "duplicate key", 30: None}
    assert sorted(r.warrant_id for r in read_batches(spark, store, "warrant").collect()) == [10, 20, 30]


def test_a_snapshot_is_never_replaced_or_dropped(spark, scratch):
    for run in range(2):
        writer = SnapshotWriter(spark, f"{scratch}/snapshot")
        writer.write("numbers", spark.range(run + 1))
        if run:
            with pytest.raises(FileExistsError):
                writer.publish()
        else:
            writer.publish()
    assert spark.read.parquet(f"{scratch}/snapshot/numbers.parquet").count() == 1


def test_a_stored_role_bars_every_other_role(spark, scratch):
    roles = list(A.ROLE_TABLES)
    pairs = [(a, b) for a in roles for b in roles if a != b]
    first = tables(spark, staff_role=[(i, a, i, None) for i, (a, _) in enumerate(pairs)]).staff_role
    second = tables(spark, staff_role=[(i, b, i, None) for i, (_, b) in enumerate(pairs)] + [(99, "clerk", 1, None)]).staff_role
    assert all(r.accepted for r in A.admit_role_batch(spark, first, f"{scratch}/roles2").collect())
    got = {r.personnel_id: r.accepted for r in A.admit_role_batch(spark, second, f"{scratch}/roles2").collect()}
    assert got == {**dict.fromkeys(range(6), False), 99: True}
    left_out = {r.personnel_id: r.reason for r in read_batches(spark, f"{scratch}/roles2", "quarantine").collect()}
    assert left_out == {**dict.fromkeys(range(6), A.SECOND_ROLE), 99: A.NO_ROLE_TABLE}


def test_an_insert_numbers_rows_and_applies_the_write_rules(spark, scratch):
    db = _cases(spark)
    frames = {t: db[t] for t in db.names()}
    dates = (D(2020, 3, 1), D(2020, 4, 1))
    requests = tables(spark, warrant=[(0, "Search", *dates, 3), (0, "Arrest", *dates, 3), (0, "Arrest", *dates, 1)]).warrant
    got = A.insert_batch(spark, frames, "warrant", requests.drop("warrant_id"), f"{scratch}/requests").collect()
    assert sorted(r.warrant_id for r in got) == [1, 2, 3]
    assert sorted((r.case_id, r.reasons) for r in got) == [(1, []), (3, [A.NOT_OPEN]), (3, [A.NOT_OPEN])]


def test_a_valid_row_wins_over_an_invalid_one_of_the_same_key(spark, scratch):
    stored = tables(spark, case_record=[(1, D(2020, 1, 1), None, 1, None, T(2020, 1, 1))])
    frames = {t: stored[t] for t in stored.names()}
    batch = tables(spark, evidence_items=[(7, 1, "a" * 51, "weapon", D(2020, 1, 1)), (7, 1, "shelf", "weapon", D(2020, 1, 1))]).evidence_items
    got = {r.storage_loct: r.accepted for r in A.insert_batch(spark, frames, "evidence_items", batch, f"{scratch}/wins").collect()}
    assert got == {"a" * 51: False, "shelf": True}
