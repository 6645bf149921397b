"""Streaming jobs: feeds arrive in several files, the job is stopped and restarted between them,
and the final result equals the batch job over all rows. All rows are made up for the tests."""

from __future__ import annotations

from casework.plans import admission as A
from casework.plans import cases as C
from casework.plans import evidence as E
from casework.plans import reports as R
from casework.streaming import cases as SC
from casework.streaming import custody as SK
from casework.streaming import warrants as SW
from comparison import normalise
from tables import D, T, frame, tables


def _feed(spark, root, table, parts):
    """Write each part as its own file in the table's feed folder."""
    for i, rows in enumerate(parts):
        frame(spark, table, rows).coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")


VERSIONS = [
    [(1, D(2020, 1, 1), D(2020, 3, 1), 7, [1, 2], T(2020, 3, 2)), (2, D(2021, 1, 1), None, 3, [2], T(2021, 1, 1))],
    # an older version of case 1 arrives late and must not win; case 2 closes; a copy is re-sent
    [(1, D(2020, 1, 1), None, 7, [1], T(2020, 1, 2)), (2, D(2021, 1, 1), D(2021, 2, 1), 3, [2], T(2021, 2, 2)),
     (2, D(2021, 1, 1), None, 3, [2], T(2021, 1, 1))],
    [(3, None, None, 1, None, T(2022, 1, 1))],
]


def test_current_cases_survive_restarts(spark, scratch):
    root, work = f"{scratch}/feeds", f"{scratch}/work"
    _feed(spark, root, "case_record", VERSIONS[:1])
    SC.stream_current_cases(spark, root, work)
    _feed(spark, root, "case_record", VERSIONS[1:2])
    SC.stream_current_cases(spark, root, work)
    SC.stream_current_cases(spark, root, work)
    _feed(spark, root, "case_record", VERSIONS[2:])
    got = SC.stream_current_cases(spark, root, work, max_files_per_trigger=1)
    every = frame(spark, "case_record", [r for part in VERSIONS for r in part])
    assert normalise(got.collect()) == normalise(C.current_cases(every).collect())


def test_compacted_log_reads_the_same(spark, scratch):
    import os

    root, work = f"{scratch}/feeds", f"{scratch}/work"
    for part in VERSIONS:
        _feed(spark, root, "case_record", [part])
    _feed(spark, root, "case_record", VERSIONS[:1])
    got = SC.stream_current_cases(spark, root, work, max_files_per_trigger=1, compact_every=2)
    assert os.path.isdir(f"{work}/current_cases/_base/v=1")
    assert os.path.isdir(f"{work}/current_cases/_base/v=3")
    every = frame(spark, "case_record", [r for part in VERSIONS for r in part])
    assert normalise(got.collect()) == normalise(C.current_cases(every).collect())
    assert {r.case_id: r.case_status for r in got.collect()} == {1: "Closed", 2: "Closed", 3: "Pending"}


def test_warrant_duplicates_across_batches_revise_the_decision(spark, scratch):
    root, work = f"{scratch}/feeds", f"{scratch}/work"
    cases = tables(spark, case_record=[(1, D(2020, 1, 1), None, 1, None, T(2020, 1, 1))]).current_cases
    first = [(10, "Search", D(2020, 2, 1), D(2020, 3, 1), 1), (11, "Arrest", D(2020, 2, 1), D(2020, 3, 1), 1)]
    second = [(10, "Search", D(2020, 2, 1), D(2020, 3, 1), 1), (11, "Seizure", D(2020, 2, 1), D(2020, 3, 1), 1),
              (12, "Arrest", D(2020, 2, 1), D(2020, 3, 1), 5)]
    _feed(spark, root, "warrant", [first])
    SW.stream_admit_warrants(spark, root, cases, work)
    _feed(spark, root, "warrant", [second])
    got = SW.stream_admit_warrants(spark, root, cases, work)
    batch = A.judge_warrants(frame(spark, "warrant", first + second), cases).select("warrant_id", "case_id", "accepted", "reason")
    assert normalise(got.collect()) == normalise(batch.collect())
    assert [r.warrant_id for r in SW.admitted_warrants(spark, work).collect()] == [10]    # 11 is retracted
    _feed(spark, root, "warrant", [second])          # the same rows again: nothing changes
    SW.stream_admit_warrants(spark, root, cases, work)
    assert [r.warrant_id for r in SW.admitted_warrants(spark, work).collect()] == [10]
    assert sorted(r.warrant_id for r in spark.read.parquet(f"{work}/quarantine").collect()) == [11, 12]
    assert sorted(r.warrant_id for r in SW.quarantined_warrants(spark, work).collect()) == [11, 12]
    assert {r.warrant_id: r.reason for r in got.collect()}[11] == "duplicate key"


def test_custody_grading_counts_resent_transfers_once(spark, scratch):
    root, work = f"{scratch}/feeds", f"{scratch}/work"
    items = frame(spark, "evidence_items", [(1, 10, None, "weapon", D(2020, 1, 1)), (2, 10, None, "weapon", D(2020, 1, 1))])
    parts = [
        [(100, 1, 10, "10:00:00", "stored", [1], T(2020, 1, 1))],
        [(100, 1, 10, "10:00:00", "stored", [1], T(2020, 1, 1)), (101, 1, 10, "11:00:00", " Sent To Lab", [1], T(2020, 9, 1))],
    ]
    _feed(spark, root, "chain_of_custody", parts[:1])
    SK.stream_custody_chain_status(spark, root, items, work)
    _feed(spark, root, "chain_of_custody", parts[1:])
    got = SK.stream_custody_chain_status(spark, root, items, work)
    every = frame(spark, "chain_of_custody", [r for p in parts for r in p])
    assert normalise(got.collect()) == normalise(E.custody_chain_status(items, every, include_missing=True).collect())


def test_quarantine_judges_each_transfer_once(spark, scratch):
    root, work = f"{scratch}/feeds", f"{scratch}/work"
    items = frame(spark, "evidence_items", [(1, 10, None, "weapon", D(2020, 1, 1))])
    staff = frame(spark, "personnel", [(1, "A", None, D(2010, 1, 1), None, 1, 1, [])])
    parts = [
        [(100, 1, 10, "10:00:00", "stored", [1], T(2020, 1, 1)), (101, 9, 10, "25:00:00", "lost", [1, 7], T(2020, 1, 1))],
        [(100, 1, 10, "10:00:00", "stored", [1], T(2020, 1, 1)), (102, None, None, None, "archived", [], T(2020, 1, 2))],
    ]
    _feed(spark, root, "chain_of_custody", parts[:1])
    SK.stream_quarantine_custody(spark, root, items, staff, work)
    _feed(spark, root, "chain_of_custody", parts[1:])
    got = {r.custody_id: (r.accepted, r.reasons) for r in SK.stream_quarantine_custody(spark, root, items, staff, work).collect()}
    assert got == {100: (True, []), 101: (False, ["bad reason", "bad time", "unknown handler", "unknown item"]),
                   102: (False, ["bad time"])}
    assert spark.read.parquet(f"{work}/clean").count() == 1
    assert spark.read.parquet(f"{work}/quarantine").count() == 2


def test_daily_activity_counts_late_rows(spark, scratch):
    root, work = f"{scratch}/feeds", f"{scratch}/work"
    events = [
        [(1, 10, "search", D(2020, 1, 1), None, [1], T(2020, 1, 2, 9)), (2, 10, "search", D(2019, 12, 1), None, [1], T(2020, 1, 2, 23, 59))],
        [(1, 10, "search", D(2020, 1, 1), None, [1], T(2020, 1, 2, 9)), (3, 10, "search", D(2019, 1, 1), None, [1], T(2020, 1, 3))],
    ]
    transfers = [[(100, 1, 10, "10:00:00", "stored", [1], T(2020, 1, 2, 8))], [(101, 1, 10, "10:00:00", "stored", [1], T(2020, 1, 4))]]
    _feed(spark, root, "case_event", events[:1])
    _feed(spark, root, "chain_of_custody", transfers[:1])
    SK.stream_daily_activity(spark, root, work)
    _feed(spark, root, "case_event", events[1:])
    _feed(spark, root, "chain_of_custody", transfers[1:])
    got = {r.day: (r.events_recorded, r.transfers_recorded, r.late_events) for r in SK.stream_daily_activity(spark, root, work).collect()}
    assert got == {D(2020, 1, 2): (2, 1, 1), D(2020, 1, 3): (1, 0, 1), D(2020, 1, 4): (0, 1, 0)}


def test_monthly_report_follows_case_versions(spark, scratch):
    root, work = f"{scratch}/feeds", f"{scratch}/work"
    static = {
        "evidence_items": [(1, 1, None, "weapon", D(2020, 1, 5))],
        "lab_analysis": [(5, 1, 1, 1, None, D(2020, 3, 1), None)],
        "personnel": [(1, "A", None, D(2010, 1, 1), None, 1, 1, [])],
        "warrant": [(9, "Search", D(2021, 1, 9), D(2021, 2, 9), 2)],
    }
    for t, rows in static.items():
        _feed(spark, root, t, [rows])
    _feed(spark, root, "case_record", VERSIONS[:1])
    SC.stream_monthly_report(spark, root, work)
    _feed(spark, root, "case_record", VERSIONS[1:])
    got = SC.stream_monthly_report(spark, root, work)
    every = frame(spark, "case_record", [r for part in VERSIONS for r in part])
    db = tables(spark, **static)
    expected = R.monthly_report_all_months(
        spark, C.current_cases(every), db.evidence_items, db.lab_analysis, db.personnel, db.warrant)
    assert normalise(got.collect()) == normalise(expected.collect())
    feb21 = {r.metric: r.v for r in got.collect() if (r.year, r.month) == (2021, 2)}
    assert feb21["Cases Closed"] == 1 and feb21["Average Case Duration"] == 31


def test_a_replayed_micro_batch_is_written_once(spark, scratch):
    from casework.streaming.feeds import write_batch

    first = frame(spark, "case_record", VERSIONS[0])
    write_batch(first, f"{scratch}/log", 0)
    write_batch(frame(spark, "case_record", VERSIONS[1]), f"{scratch}/log", 0)
    assert normalise(spark.read.parquet(f"{scratch}/log/batch=0").collect()) == normalise(first.collect())


def test_service_mode_runs_until_stopped(spark, scratch):
    import os
    import threading
    import time

    root, work = f"{scratch}/feeds", f"{scratch}/work"
    _feed(spark, root, "case_record", VERSIONS)
    result = {}

    def serve():
        result["table"] = SC.stream_current_cases(spark, root, work, trigger_every="1 second")

    worker = threading.Thread(target=serve)
    worker.start()
    deadline = time.time() + 120
    while not os.path.isdir(f"{work}/current_cases/batch=0") and time.time() < deadline:
        time.sleep(0.5)
    for query in spark.streams.active:
        query.stop()
    worker.join(timeout=120)
    assert not worker.is_alive()
    every = frame(spark, "case_record", [r for part in VERSIONS for r in part])
    assert normalise(result["table"].collect()) == normalise(C.current_cases(every).collect())
