"""Histories of cases and items, and the monthly load, against plain loops. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from casework.plans import department_load, histories

from tables import D, T, frame, tables


@pytest.fixture
def one_task_per_part(spark):
    """Keep small partitions apart, so that neighbours lie in different tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _versions(choose, cases, each):
    return [
        (case, D(2020, 1, 1), None, 1, choose.choice([None, [], [choose.choice([1, 2, 3, 4, None]) for _ in range(4)]]), T(2020, 1, 1) + dt.timedelta(hours=n))
        for case in cases for n in range(each)
    ]


def test_assignment_changes_alternate_and_end_in_the_current_staff(spark, one_task_per_part):
    choose = random.Random(1)
    rows = _versions(choose, [1], 200) + _versions(choose, [2, 3], 5)
    want = []
    for case in (1, 2, 3):
        before = set()
        for row in sorted((r for r in rows if r[0] == case), key=lambda r: r[5]):
            now = {x for x in row[4] or [] if x is not None}
            want += [(case, x, row[5], "added") for x in now - before] + [(case, x, row[5], "dropped") for x in before - now]
            before = now
    sent = rows + rows[:50]
    choose.shuffle(sent)
    got = histories.case_assignment_history(frame(spark, "case_record", sent)).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_custody_gaps_follow_the_true_order(spark, one_task_per_part):
    choose = random.Random(2)
    transfers, days = [], []
    for n in range(400):
        handlers = [choose.choice([1, 2, 3, None]) for _ in range(choose.randint(0, 3))]
        item = choose.choice([7, 7, 7, 8, None])
        transfers.append((n, item, 1, choose.choice([None, "08:00:00", "25:xx"]), "stored", handlers, T(2024, 1, 1)))
        if n % 9:
            days.append((n, None if n % 10 == 0 else D(2023, 1, choose.randint(1, 28))))
    day = dict(days)
    want = []
    for item in (7, 8):
        own = sorted((t for t in transfers if t[1] == item and day.get(t[0])), key=lambda t: (day[t[0]], t[3] or "", t[0]))
        for a, b in zip(own, own[1:]):
            if not {x for x in a[5] if x} & {x for x in b[5] if x}:
                want.append((item, b[0], day[b[0]], a[0], day[a[0]]))
    sent = transfers + transfers[:60]
    choose.shuffle(sent)
    got = histories.custody_gap_audit(frame(spark, "chain_of_custody", sent), frame(spark, "custody_date", days + days[:9])).collect()
    assert want and sorted(map(tuple, got)) == sorted(want)


def test_histories_of_nothing(spark):
    db = tables(spark)
    assert histories.case_assignment_history(db.case_record).count() == 0
    assert histories.custody_gap_audit(db.chain_of_custody, db.custody_date).count() == 0
    assert histories.evidence_whereabouts(db.evidence_items, db.case_dates, db.chain_of_custody, db.custody_date).count() == 0


def test_department_load_equals_a_count_for_each_month(spark):
    choose = random.Random(3)

    def day():
        return choose.choice([None, D(2014, 5, 9), D(2020, 1, 1), D(2020, 1, 31), D(2020, 2, 29), D(2020, 3, 15), D(2021, 8, 1)])

    people = [(n, "p", None, day(), day(), 1, choose.choice([1, 2, 9]), []) for n in range(40)]
    cases = [(n, day(), day(), 1, choose.sample(range(45), 3), T(2020, 1, 1)) for n in range(60)]
    db = tables(spark, department=[(1, "a", 1), (2, "b", 1), (3, "c", 1)], personnel=people, case_record=cases)
    got = department_load.department_monthly_load(db.department, db.personnel, db.current_cases, D(2019, 12, 1), D(2020, 5, 1)).collect()
    assert len(got) == 18
    home = {p[0]: p[6] for p in people}
    for row in got:
        first = D(row.year, row.month, 1)
        last = (first + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)

        def lasts(start, end):
            return start is not None and start <= last and (end is None or end >= first)

        staff = sum(p[6] == row.did and lasts(p[3], p[4]) for p in people)
        working = sum(lasts(c[1], c[2]) and row.did in {home.get(x) for x in c[4]} for c in cases)
        assert (row.active_staff, row.open_cases, row.cases_per_staff) == (staff, working, working / staff if staff else None)
