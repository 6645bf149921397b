"""Survival of open cases, warrant cover of evidence, the word index and official codes, against plain loops. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from casework.plans import codes, crimes, warrants, word_index

from tables import D, T, empty_tables, frame


def test_open_cases_count_for_as_long_as_they_are_watched(spark):
    # Days until closed: 10, 20, 20; two are open, watched for 15 and 30 days. One runs backwards.
    start, today = D(2020, 1, 1), D(2020, 3, 1)
    after = lambda n: today - dt.timedelta(days=n)
    dates = [(1, start, D(2020, 1, 11)), (2, start, D(2020, 1, 21)), (3, start, D(2020, 1, 21)), (4, after(15), None),
             (5, after(30), D(2020, 5, 1)), (6, start, D(2019, 1, 1)), (7, None, None)]
    cases = spark.createDataFrame(dates, "case_id long, open_date date, close_date date")
    labels = frame(spark, "crime_type", [(i, t) for i in range(1, 8) for t in ("theft", " Theft")] + [(4, "arson"), (9, "theft"), (1, None)])
    got = crimes.closure_survival_by_crime(cases, labels, today).orderBy("days").collect()
    assert [tuple(r)[:4] for r in got] == [("theft", 10, 5, 1), ("theft", 20, 3, 2)]
    assert [r.share_open for r in got] == pytest.approx([4 / 5, 4 / 5 * 1 / 3])


def test_warrant_cover_as_comparing_each_item_with_each_warrant(spark):
    choose = random.Random(4)
    day = lambda: choose.choice([None, *(D(2021, 1, n) for n in range(1, 29))])
    issued = [(n, "Search", day() or D(2021, 1, 9), day(), choose.choice([1, 2, 3, None])) for n in range(12)]
    items = [(n, choose.choice([1, 2, 3, 4]), None, "weapon", day()) for n in range(200)]

    def cover(case, on):
        own = [(a, b) for _, _, a, b, c in issued if c == case and b]
        if on is None:
            return None
        if any(a <= on <= b for a, b in own):
            return "in force"
        return "expired" if any(a <= on for a, _ in own) else "not yet issued" if own else "no warrant"

    want = {(i, c, on, cover(c, on)) for i, c, _, _, on in items}
    got = warrants.evidence_warrant_cover(frame(spark, "evidence_items", items + items[:20]), frame(spark, "warrant", issued * 2)).collect()
    assert len(got) == len(items) and set(map(tuple, got)) == want


def test_word_index_counts_texts_and_mentions(spark):
    at = T(2021, 1, 1)
    events = [(1, 7, "search", D(2021, 1, 1), "Red car, RED door; caf\u00e9 n\u00b0 42", [], at), (2, 7, "search", D(2021, 1, 1), "a red-car", None, at),
              (3, 8, "search", D(2021, 1, 1), None, [], at), (4, 8, "search", D(2021, 1, 1), " -- ", [], at)]
    labs = [(1, 5, 8, 3, None, D(2021, 1, 2), "red")]
    got = word_index.case_word_index(frame(spark, "case_event", events + events[:1]), frame(spark, "lab_analysis", labs)).collect()
    assert set(map(tuple, got)) == {
        ("red", 7, 2, 3), ("car", 7, 2, 2), ("door", 7, 1, 1), ("caf\u00e9", 7, 1, 1), ("n", 7, 1, 1), ("42", 7, 1, 1), ("a", 7, 1, 1), ("red", 8, 1, 1),
    }


def test_codes_get_their_official_spelling_once(spark, tmp_path):
    stored = [" SEARCH", "Search", "device search ", "Raid", None]
    issued = [(n, kind, D(2021, 1, 1), None, 1) for n, kind in enumerate(stored)]
    before = empty_tables(spark) | {
        "warrant": frame(spark, "warrant", issued), "crime_type": frame(spark, "crime_type", [(1, " Theft"), (1, "theft"), (2, None)]),
    }
    report = {r.table_name: tuple(r)[2:] for r in codes.standardise_codes(spark, before, str(tmp_path / "first")).collect()}
    assert len(report) == 8 and report["warrant"] == (2, 1) and report["crime_type"] == (1, 0) and report["judge"] == (0, 0)
    after = {t: spark.read.parquet(str(tmp_path / "first" / f"{t}.parquet")) for t in codes.CODED_COLUMNS}
    assert [r.warrant_type for r in after["warrant"].orderBy("warrant_id").collect()] == ["Search", "Search", "Device Search", "Raid", None]
    again = codes.standardise_codes(spark, after, str(tmp_path / "second")).collect()
    assert {r.rows_changed for r in again} == {0}
