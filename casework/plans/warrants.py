"""Warrant jobs: type search, officer and judge counts, cases with many warrants."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.functions import fold
from casework.functions.cases import OPEN
from casework.functions.times import as_date
from casework.operators.relational import above_global_mean
from casework.plans.cases import with_current_cases_sql

DEFAULT_PATTERNS = ("Search", "Arrest")


def warrants_matching(warrant: DataFrame, cases: DataFrame, patterns: Sequence[str] = DEFAULT_PATTERNS) -> DataFrame:
    """Warrants whose type contains any pattern, case-insensitively, with their case's open date and status."""
    lowered = F.lower(F.col("warrant_type"))
    match = None
    for p in patterns:
        cond = lowered.contains(p.lower())
        match = cond if match is None else (match | cond)
    found = warrant.where(match).select("warrant_id", "warrant_type", "issue_date", "exp_date", "case_id").distinct()
    return (
        found.join(cases.select("case_id", "open_date", "case_status"), "case_id")
        .select("issue_date", "exp_date", "case_id", "open_date", "warrant_id", "warrant_type", "case_status")
        .orderBy("issue_date", "warrant_id")
    )


WARRANTS_MATCHING_SQL = with_current_cases_sql("""
SELECT DISTINCT w.issue_date, w.exp_date, w.case_id, c.open_date, w.warrant_id, w.warrant_type, c.case_status
FROM warrant w JOIN current_cases c ON c.case_id = w.case_id
WHERE w.warrant_type ILIKE '%search%' OR w.warrant_type ILIKE '%arrest%'
ORDER BY w.issue_date
""")


def warrant_actor_counts(handled_by: DataFrame) -> DataFrame:
    """Distinct officers and judges on warrants; exactly one row, even for empty input."""
    return handled_by.agg(
        F.count_distinct("personnel_id").alias("number_of_personnel"),
        F.count_distinct("judge_id").alias("number_of_judges"),
    )


WARRANT_ACTOR_COUNTS_SQL = """
SELECT count(DISTINCT personnel_id) AS number_of_personnel, count(DISTINCT judge_id) AS number_of_judges
FROM handled_by
"""


def approx_warrant_actor_counts(handled_by: DataFrame, relative_error: float = 0.015) -> DataFrame:
    """HyperLogLog++ estimates of distinct officers and judges, mergeable across partitions."""
    return handled_by.agg(
        F.approx_count_distinct("personnel_id", relative_error).cast("double").alias("number_of_personnel"),
        F.approx_count_distinct("judge_id", relative_error).cast("double").alias("number_of_judges"),
    )


def above_average_warrant_cases(warrant: DataFrame, cases: DataFrame) -> DataFrame:
    """Current cases with more warrants than the mean over all cases that have any.

    The mean includes case ids no case row names. It is a one-row aggregate used
    as a scalar subquery, evaluated once.
    """
    per_case = (
        warrant.where(F.col("case_id").isNotNull())
        .groupBy("case_id")
        .agg(F.count_distinct("warrant_id").alias("total_warrants"))
    )
    return (
        above_global_mean(per_case, "total_warrants")
        .join(cases.select("case_id", "case_status"), "case_id")
        .select("case_id", "case_status", "total_warrants")
    )


ABOVE_AVERAGE_WARRANT_CASES_SQL = with_current_cases_sql("""
, per_case AS (SELECT case_id, count(DISTINCT warrant_id) AS total_warrants FROM warrant
               WHERE case_id IS NOT NULL GROUP BY case_id)
SELECT p.case_id, c.case_status, p.total_warrants
FROM per_case p JOIN current_cases c ON c.case_id = p.case_id
WHERE p.total_warrants > (SELECT avg(total_warrants) FROM per_case)
""")


def judge_workload(judge: DataFrame, handled_by: DataFrame, warrant: DataFrame, cases: DataFrame) -> DataFrame:
    """Per judge, issue year and warrant type: warrants signed, and how many were for cases not currently Open.

    Types compare trimmed and case-folded (null types form their own group).
    Signing links are reduced to distinct (judge, warrant) pairs before they meet
    the warrants, so a judge who signs a third of all warrants is aggregated
    map-side. A warrant whose case is unknown counts as not Open.
    """
    signed = handled_by.select("judge_id", "warrant_id").distinct()
    warrants = warrant.select(
        "warrant_id", F.year("issue_date").alias("issue_year"), fold("warrant_type").alias("warrant_type"), "case_id"
    ).distinct()
    open_cases = cases.where(F.col("case_status") == OPEN).select("case_id", F.lit(True).alias("_open"))
    per_warrant = warrants.join(open_cases, "case_id", "left")
    return (
        signed.join(per_warrant, "warrant_id")
        .groupBy("judge_id", "issue_year", "warrant_type")
        .agg(
            F.count_distinct("warrant_id").alias("warrants_signed"),
            F.count_distinct(F.when(F.col("_open").isNull(), F.col("warrant_id"))).alias("non_open_warrants"),
        )
        .join(judge.select("judge_id", "jname"), "judge_id")
        .select("judge_id", "jname", F.col("issue_year").cast("int").alias("issue_year"), "warrant_type",
                "warrants_signed", "non_open_warrants")
    )


JUDGE_WORKLOAD_SQL = with_current_cases_sql("""
, w AS (SELECT DISTINCT warrant_id, year(issue_date) AS issue_year, lower(trim(warrant_type)) AS warrant_type, case_id
        FROM warrant)
SELECT j.judge_id, j.jname, CAST(w.issue_year AS INTEGER) AS issue_year, w.warrant_type,
       count(DISTINCT w.warrant_id) AS warrants_signed,
       count(DISTINCT CASE WHEN c.case_id IS NULL THEN w.warrant_id END) AS non_open_warrants
FROM (SELECT DISTINCT judge_id, warrant_id FROM handled_by) h
JOIN w ON w.warrant_id = h.warrant_id
JOIN judge j ON j.judge_id = h.judge_id
LEFT JOIN current_cases c ON c.case_id = w.case_id AND c.case_status = 'Open'
GROUP BY j.judge_id, j.jname, w.issue_year, w.warrant_type
""")


def warrants_valid_on(warrant: DataFrame, cases: DataFrame, on: dt.date | str | None = None) -> DataFrame:
    """Per current case, the warrants in force on a day (issued on or before it, expiring on or after it).

    One row per case with at least one: case_id, case_status, n_valid (distinct
    warrants) and warrant_types (their distinct folded types, sorted).
    """
    day = as_date(on)
    valid = warrant.where((F.col("issue_date") <= day) & (F.col("exp_date") >= day)).select(
        "case_id", "warrant_id", fold("warrant_type").alias("warrant_type")
    )
    per_case = valid.groupBy("case_id").agg(
        F.count_distinct("warrant_id").alias("n_valid"),
        F.array_sort(F.collect_set("warrant_type")).alias("warrant_types"),
    )
    return per_case.join(cases.select("case_id", "case_status"), "case_id").select(
        "case_id", "case_status", "n_valid", "warrant_types"
    )


WARRANTS_VALID_ON_SQL = with_current_cases_sql("""
, v AS (SELECT DISTINCT case_id, warrant_id, lower(trim(warrant_type)) AS warrant_type FROM warrant
        WHERE issue_date <= DATE '2026-07-01' AND exp_date >= DATE '2026-07-01')
SELECT c.case_id, c.case_status, count(DISTINCT v.warrant_id) AS n_valid,
       coalesce(list_sort(list(DISTINCT v.warrant_type) FILTER (WHERE v.warrant_type IS NOT NULL)),
                CAST([] AS VARCHAR[])) AS warrant_types
FROM v JOIN current_cases c ON c.case_id = v.case_id
GROUP BY c.case_id, c.case_status
""")


def evidence_warrant_cover(evidence_items: DataFrame, warrant: DataFrame) -> DataFrame:
    """Whether a warrant of the case was in force when an item was collected: (evidence_id, case_id, collection_date, warrant_cover).

    The cover is 'in force', else 'expired' if a warrant had been issued by that day, 'not yet
    issued' if all came later, or 'no warrant'; it is null without a collection day. Warrants without an expiry don't count.

    Items never meet the single warrants of their case. Of the warrants issued up to a day, the one that
    expires last decides, so a running maximum over the days of a case is enough, however many items and warrants it has.
    """
    items = evidence_items.groupBy("evidence_id").agg(F.max(F.struct("case_id", "collection_date")).alias("i")).select("evidence_id", "i.*")
    collected = evidence_items.where("collection_date is not null").select("case_id", F.col("collection_date").alias("day"), F.lit(None).cast("date").alias("expiry"))
    issued = warrant.where("case_id is not null and exp_date is not null").select("case_id", F.col("issue_date").alias("day"), F.col("exp_date").alias("expiry"))
    case = Window.partitionBy("case_id")
    latest = F.max("expiry").over(case.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    cover = (
        F.when(latest >= F.col("day"), "in force")
        .when(latest.isNotNull(), "expired")
        .when(F.max("expiry").over(case).isNotNull(), "not yet issued")
        .otherwise("no warrant")
    )
    days = collected.unionByName(issued).groupBy("case_id", "day").agg(F.max("expiry").alias("expiry"))
    covers = days.select("case_id", F.col("day").alias("collection_date"), cover.alias("warrant_cover"))
    return items.join(covers, ["case_id", "collection_date"], "left").select("evidence_id", "case_id", "collection_date", "warrant_cover")


EVIDENCE_WARRANT_COVER_SQL = """
WITH w AS (SELECT * FROM warrant WHERE exp_date IS NOT NULL)
SELECT evidence_id, case_id, collection_date,
       CASE WHEN collection_date IS NULL THEN NULL
            WHEN EXISTS (SELECT 1 FROM w WHERE w.case_id = e.case_id AND e.collection_date BETWEEN w.issue_date AND w.exp_date) THEN 'in force'
            WHEN EXISTS (SELECT 1 FROM w WHERE w.case_id = e.case_id AND w.issue_date <= e.collection_date) THEN 'expired'
            WHEN EXISTS (SELECT 1 FROM w WHERE w.case_id = e.case_id) THEN 'not yet issued'
            ELSE 'no warrant' END AS warrant_cover
FROM (SELECT DISTINCT evidence_id, case_id, collection_date FROM evidence_items) e
"""
