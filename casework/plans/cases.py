"""Case-level jobs: the current version of each case, open-case views, durations, timelines.

``case_record`` is a feed of versions: a case appears again when it changes (opened,
later closed). Every job here works on ``current_cases``, one row per case with the
status derived from its latest version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions import case_status, days_between, fold, folded_in
from casework.functions.cases import CLOSED, OPEN
from casework.functions.times import as_date
from casework.operators.relational import count_distinct_by, explode_pairs, with_counts


def latest_version(*more: str) -> Column:
    """The latest of a case's versions as a struct ``v``: its dates and the columns in ``more``, which settle ties."""
    has_close = F.col("close_date").isNotNull().alias("has_close")
    return F.max(F.struct("recorded_at", has_close, "open_date", "close_date", *more)).alias("v")


def case_dates(case_record: DataFrame) -> DataFrame:
    """The dates and status of ``current_cases`` alone, without reading and shuffling the staff lists."""
    return (
        case_record.groupBy("case_id")
        .agg(latest_version())
        .select("case_id", "v.open_date", "v.close_date")
        .withColumn("case_status", case_status())
    )


def current_cases(case_record: DataFrame) -> DataFrame:
    """One row per case: its latest version by recorded_at, with case_status derived.

    Ties on recorded_at prefer a set close date, then the later open date, the
    later close date and the greater team id (nulls lose). The choice is a single
    ``max`` over an ordered struct, so it is partially aggregated before the
    shuffle and does not depend on arrival order; merging the output again with
    any older versions gives the same rows.
    """
    return (
        case_record.groupBy("case_id")
        .agg(latest_version("investigation_tid", "assigned_staff"))
        .select(
            "case_id",
            "v.open_date",
            "v.close_date",
            "v.investigation_tid",
            "v.assigned_staff",
            "v.recorded_at",
        )
        .withColumn("case_status", case_status())
    )


CURRENT_CASES_SQL = """
SELECT case_id, open_date, close_date, investigation_tid, assigned_staff, recorded_at,
       CASE WHEN open_date IS NULL AND close_date IS NULL THEN 'Pending'
            WHEN open_date IS NOT NULL AND close_date IS NULL THEN 'Open'
            WHEN open_date IS NOT NULL AND close_date IS NOT NULL THEN 'Closed' END AS case_status
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY case_id
           ORDER BY recorded_at DESC, (close_date IS NOT NULL) DESC, open_date DESC NULLS LAST,
                    close_date DESC NULLS LAST, investigation_tid DESC NULLS LAST,
                    assigned_staff DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM case_record) AS versions
) AS ranked
WHERE rn = 1
"""


def with_current_cases_sql(sql: str) -> str:
    return f"WITH current_cases AS ({CURRENT_CASES_SQL})\n{sql}"


def case_labels(crime_type: DataFrame) -> DataFrame:
    """Distinct (case_id, label) pairs, labels trimmed and lower-cased, nulls left out."""
    return (
        crime_type.select("case_id", fold("crime_type").alias("crime_type"))
        .where(F.col("crime_type").isNotNull())
        .distinct()
    )


def with_status(cases: DataFrame, status: str) -> DataFrame:
    return cases.where(F.col("case_status") == status)


DEFAULT_CRIME_TYPES = ("robbery", "assault", "burglary")


def open_cases_by_crime(
    cases: DataFrame, crime_type: DataFrame, types: Sequence[str] = DEFAULT_CRIME_TYPES
) -> DataFrame:
    """Open cases carrying any of ``types``, one row per case and matching label."""
    labels = case_labels(crime_type.where(folded_in("crime_type", types)))
    return (
        with_status(cases, OPEN)
        .select("case_id", "case_status")
        .join(labels, "case_id")
        .select("case_id", "case_status", "crime_type")
        .orderBy("case_id", "crime_type")
    )


OPEN_CASES_BY_CRIME_SQL = with_current_cases_sql("""
SELECT DISTINCT c.case_id, c.case_status, lower(trim(t.crime_type)) AS crime_type
FROM current_cases c JOIN crime_type t ON c.case_id = t.case_id
WHERE c.case_status = 'Open' AND lower(trim(t.crime_type)) IN ('robbery', 'assault', 'burglary')
ORDER BY case_id, crime_type
""")


def open_case_handlers(cases: DataFrame) -> DataFrame:
    """Distinct (case, assigned person) pairs of Open cases."""
    return explode_pairs(with_status(cases, OPEN), ["case_id"], "assigned_staff", "personnel_id")


OPEN_CASE_HANDLERS_SQL = with_current_cases_sql("""
SELECT DISTINCT case_id, personnel_id
FROM (SELECT case_id, unnest(assigned_staff) AS personnel_id FROM current_cases WHERE case_status = 'Open') AS s
WHERE personnel_id IS NOT NULL
""")


def multi_case_handlers(cases: DataFrame, more_than: int = 1) -> DataFrame:
    """Staff assigned to more than ``more_than`` Open cases, with the count."""
    return (
        open_case_handlers(cases)
        .groupBy("personnel_id")
        .agg(F.count(F.lit(1)).alias("count_of_cases"))
        .where(F.col("count_of_cases") > more_than)
    )


MULTI_CASE_HANDLERS_SQL = with_current_cases_sql("""
SELECT personnel_id, count(DISTINCT case_id) AS count_of_cases
FROM (SELECT case_id, unnest(assigned_staff) AS personnel_id FROM current_cases WHERE case_status = 'Open') AS s
WHERE personnel_id IS NOT NULL
GROUP BY personnel_id
HAVING count(DISTINCT case_id) > 1
""")


def long_running_cases(cases: DataFrame, as_of: dt.date | str | None = None, days: int = 30) -> DataFrame:
    """Closed cases that took, or Open cases that have run, at least ``days`` days.

    Closed cases measure open to close; Open cases open to ``as_of`` (today when
    not given). The two branches are disjoint, so one scan with a conditional
    column replaces the union of two queries.
    """
    working = (
        F.when(F.col("case_status") == CLOSED, days_between("close_date", "open_date"))
        .when(F.col("case_status") == OPEN, days_between(as_date(as_of), "open_date"))
    )
    return (
        cases.where(F.col("case_status").isin(CLOSED, OPEN))
        .select("case_id", "case_status", working.alias("working_time"))
        .where(F.col("working_time") >= days)
    )


LONG_RUNNING_CASES_SQL = with_current_cases_sql("""
SELECT case_id, case_status, CAST(date_diff('day', open_date, close_date) AS INTEGER) AS working_time
FROM current_cases WHERE case_status = 'Closed' AND date_diff('day', open_date, close_date) >= 30
UNION ALL
SELECT case_id, case_status, CAST(date_diff('day', open_date, DATE '2026-07-01') AS INTEGER) AS working_time
FROM current_cases WHERE case_status = 'Open' AND date_diff('day', open_date, DATE '2026-07-01') >= 30
""")


def long_cases_with_transfers(cases: DataFrame, chain_of_custody: DataFrame, days: int = 30) -> DataFrame:
    """Closed cases of at least ``days`` days with more than one custody transfer on record.

    Transfers count by their own case_id. The per-case transfer count is computed
    first and semi-joined, which is the INTERSECT of the two conditions.
    """
    busy = (
        count_distinct_by(chain_of_custody.where(F.col("case_id").isNotNull()), "case_id", "custody_id", "n")
        .where(F.col("n") > 1)
        .select("case_id")
    )
    return (
        with_status(cases, CLOSED)
        .where(days_between("close_date", "open_date") >= days)
        .select("case_id")
        .join(busy, "case_id", "left_semi")
    )


LONG_CASES_WITH_TRANSFERS_SQL = with_current_cases_sql("""
SELECT case_id FROM current_cases
WHERE case_status = 'Closed' AND date_diff('day', open_date, close_date) >= 30
INTERSECT
SELECT case_id FROM chain_of_custody WHERE case_id IS NOT NULL
GROUP BY case_id HAVING count(DISTINCT custody_id) > 1
""")


def cases_without_evidence(cases: DataFrame, evidence_items: DataFrame) -> DataFrame:
    """Current cases that no evidence item names."""
    return cases.join(evidence_items.select("case_id").distinct(), "case_id", "left_anti")


CASES_WITHOUT_EVIDENCE_SQL = with_current_cases_sql("""
SELECT c.* FROM current_cases c
WHERE NOT EXISTS (SELECT 1 FROM evidence_items e WHERE e.case_id = c.case_id)
""")


def case_timeline(warrant: DataFrame, case_event: DataFrame, evidence_items: DataFrame) -> DataFrame:
    """Dated activities of every case: warrants issued, case events, evidence collected.

    A set union: identical activities collapse into one row. Descriptions keep
    their stored text. Ordered by case only, as the report was.
    """
    parts = [
        warrant.select("case_id", F.lit("Warrant Issued").alias("activity_type"),
                       F.col("warrant_type").alias("description"), F.col("issue_date").alias("activity_date")),
        case_event.select("case_id", F.lit("Case Event").alias("activity_type"),
                          F.col("event_type").alias("description"), F.col("event_date").alias("activity_date")),
        evidence_items.select("case_id", F.lit("Evidence Collected").alias("activity_type"),
                              F.col("evidence_type").alias("description"),
                              F.col("collection_date").alias("activity_date")),
    ]
    timeline = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return timeline.where(F.col("case_id").isNotNull()).distinct().orderBy("case_id")


CASE_TIMELINE_SQL = """
SELECT case_id, 'Warrant Issued' AS activity_type, warrant_type AS description, issue_date AS activity_date
FROM warrant WHERE case_id IS NOT NULL
UNION
SELECT case_id, 'Case Event', event_type, event_date FROM case_event WHERE case_id IS NOT NULL
UNION
SELECT case_id, 'Evidence Collected', evidence_type, collection_date FROM evidence_items WHERE case_id IS NOT NULL
ORDER BY case_id
"""


def case_overview(
    cases: DataFrame,
    crime_type: DataFrame,
    evidence_items: DataFrame,
    lab_analysis: DataFrame,
    warrant: DataFrame,
    case_event: DataFrame,
    chain_of_custody: DataFrame,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """One wide row per case: status, sorted labels, activity counts and age.

    Each count is aggregated per case before it is joined, so the join never fans
    out; the mega-case's millions of transfers become one row before any shuffle
    of the wide result.
    """
    labels = (
        case_labels(crime_type)
        .groupBy("case_id")
        .agg(F.array_sort(F.collect_list("crime_type")).alias("crime_types"))
    )
    age = (
        F.when(F.col("case_status") == CLOSED, days_between("close_date", "open_date"))
        .when(F.col("case_status") == OPEN, days_between(as_date(as_of), "open_date"))
    )
    out = with_counts(
        cases.select("case_id", "case_status", "open_date", "close_date"),
        "case_id",
        (count_distinct_by(evidence_items, "case_id", "evidence_id", "n_evidence"), "n_evidence"),
        (count_distinct_by(lab_analysis, "case_id", "analysis_id", "n_analyses"), "n_analyses"),
        (count_distinct_by(warrant, "case_id", "warrant_id", "n_warrants"), "n_warrants"),
        (count_distinct_by(case_event, "case_id", "case_event_id", "n_events"), "n_events"),
        (count_distinct_by(chain_of_custody, "case_id", "custody_id", "n_transfers"), "n_transfers"),
    )
    return out.join(labels, "case_id", "left").select(
        "case_id",
        "case_status",
        F.coalesce(F.col("crime_types"), F.array().cast("array<string>")).alias("crime_types"),
        "n_evidence",
        "n_analyses",
        "n_warrants",
        "n_events",
        "n_transfers",
        age.alias("age_days"),
    )


CASE_OVERVIEW_SQL = with_current_cases_sql("""
, labels AS (
  SELECT case_id, list_sort(list(DISTINCT lower(trim(crime_type)))) AS crime_types
  FROM crime_type WHERE crime_type IS NOT NULL GROUP BY case_id
), ev AS (SELECT case_id, count(DISTINCT evidence_id) AS n FROM evidence_items GROUP BY case_id),
an AS (SELECT case_id, count(DISTINCT analysis_id) AS n FROM lab_analysis GROUP BY case_id),
wa AS (SELECT case_id, count(DISTINCT warrant_id) AS n FROM warrant GROUP BY case_id),
ce AS (SELECT case_id, count(DISTINCT case_event_id) AS n FROM case_event GROUP BY case_id),
cu AS (SELECT case_id, count(DISTINCT custody_id) AS n FROM chain_of_custody GROUP BY case_id)
SELECT c.case_id, c.case_status, coalesce(l.crime_types, CAST([] AS VARCHAR[])) AS crime_types,
       coalesce(ev.n, 0) AS n_evidence, coalesce(an.n, 0) AS n_analyses, coalesce(wa.n, 0) AS n_warrants,
       coalesce(ce.n, 0) AS n_events, coalesce(cu.n, 0) AS n_transfers,
       CAST(CASE WHEN c.case_status = 'Closed' THEN date_diff('day', c.open_date, c.close_date)
                 WHEN c.case_status = 'Open' THEN date_diff('day', c.open_date, DATE '2026-07-01') END AS INTEGER)
         AS age_days
FROM current_cases c
LEFT JOIN labels l ON l.case_id = c.case_id
LEFT JOIN ev ON ev.case_id = c.case_id
LEFT JOIN an ON an.case_id = c.case_id
LEFT JOIN wa ON wa.case_id = c.case_id
LEFT JOIN ce ON ce.case_id = c.case_id
LEFT JOIN cu ON cu.case_id = c.case_id
""")
