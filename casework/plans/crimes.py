"""Jobs per crime label: closure times, frequent open labels, warrant-to-evidence timing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.functions import days_between, fold
from casework.functions.cases import CLOSED, OPEN
from casework.functions.times import as_date
from casework.plans.cases import with_current_cases_sql, case_labels, with_status


def closure_time_by_crime(cases: DataFrame, crime_type: DataFrame) -> DataFrame:
    """Per label: distinct Closed cases carrying it and their mean days to close, slowest first.

    A case counts under each of its labels once. The mean is rounded to four
    decimal places.
    """
    closed = with_status(cases, CLOSED).select(
        "case_id", days_between("close_date", "open_date").alias("days")
    )
    return (
        closed.join(case_labels(crime_type), "case_id")
        .groupBy("crime_type")
        .agg(
            F.count(F.lit(1)).alias("total_cases"),
            F.round(F.avg("days"), 4).alias("avg_days_to_close"),
        )
        .orderBy(F.desc("avg_days_to_close"))
    )


CLOSURE_TIME_BY_CRIME_SQL = with_current_cases_sql("""
, labels AS (SELECT DISTINCT case_id, lower(trim(crime_type)) AS crime_type FROM crime_type WHERE crime_type IS NOT NULL)
SELECT l.crime_type, count(DISTINCT c.case_id) AS total_cases,
       round(avg(date_diff('day', c.open_date, c.close_date)), 4) AS avg_days_to_close
FROM current_cases c JOIN labels l ON l.case_id = c.case_id
WHERE c.case_status = 'Closed'
GROUP BY l.crime_type
ORDER BY avg_days_to_close DESC
""")


def frequent_open_crimes(cases: DataFrame, crime_type: DataFrame, more_than: int = 3) -> DataFrame:
    """Labels carried by more than ``more_than`` distinct Open cases."""
    return (
        with_status(cases, OPEN)
        .select("case_id")
        .join(case_labels(crime_type), "case_id")
        .groupBy("crime_type")
        .agg(F.count(F.lit(1)).alias("number_of_cases"))
        .where(F.col("number_of_cases") > more_than)
    )


FREQUENT_OPEN_CRIMES_SQL = with_current_cases_sql("""
SELECT lower(trim(t.crime_type)) AS crime_type, count(DISTINCT c.case_id) AS number_of_cases
FROM current_cases c JOIN crime_type t ON t.case_id = c.case_id
WHERE c.case_status = 'Open' AND t.crime_type IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT c.case_id) > 3
""")


def approx_cases_per_crime(crime_type: DataFrame, relative_error: float = 0.015) -> DataFrame:
    """Estimated distinct cases per label, by HyperLogLog++ sketches merged across partitions.

    Each task keeps one fixed-size sketch per label, so memory does not grow with
    the number of cases, and a hot label is merged map-side.
    """
    return (
        crime_type.where(F.col("crime_type").isNotNull())
        .groupBy(fold("crime_type").alias("crime_type"))
        .agg(F.approx_count_distinct("case_id", relative_error).cast("double").alias("n_cases"))
    )


def evidence_after_warrant(
    cases: DataFrame, crime_type: DataFrame, warrant: DataFrame, evidence_items: DataFrame
) -> DataFrame:
    """Per case and label: the first warrant date and the first item collected strictly after it.

    Evidence is reduced to distinct (case, collection day) pairs before it meets
    the per-case first warrant dates, so a case with millions of items costs no
    more than its number of distinct days.
    """
    first_warrant = (
        warrant.where(F.col("case_id").isNotNull())
        .groupBy("case_id")
        .agg(F.min("issue_date").alias("first_warrant_date"))
        .where(F.col("first_warrant_date").isNotNull())
    )
    days = (
        evidence_items.where(F.col("collection_date").isNotNull())
        .select("case_id", "collection_date")
        .distinct()
    )
    first_evidence = (
        days.join(first_warrant, "case_id")
        .where(F.col("collection_date") > F.col("first_warrant_date"))
        .groupBy("case_id", "first_warrant_date")
        .agg(F.min("collection_date").alias("first_evidence_date"))
    )
    return (
        first_evidence.join(cases.select("case_id"), "case_id", "left_semi")
        .join(case_labels(crime_type), "case_id")
        .select("case_id", "crime_type", "first_warrant_date", "first_evidence_date")
        .orderBy("case_id")
    )


EVIDENCE_AFTER_WARRANT_SQL = with_current_cases_sql("""
, fw AS (SELECT case_id, min(issue_date) AS first_warrant_date FROM warrant WHERE case_id IS NOT NULL GROUP BY case_id)
, fe AS (
  SELECT fw.case_id, fw.first_warrant_date, min(e.collection_date) AS first_evidence_date
  FROM fw JOIN evidence_items e ON e.case_id = fw.case_id AND e.collection_date > fw.first_warrant_date
  GROUP BY fw.case_id, fw.first_warrant_date)
SELECT DISTINCT fe.case_id, lower(trim(t.crime_type)) AS crime_type, fe.first_warrant_date, fe.first_evidence_date
FROM fe JOIN current_cases c ON c.case_id = fe.case_id
JOIN crime_type t ON t.case_id = fe.case_id AND t.crime_type IS NOT NULL
ORDER BY fe.case_id
""")


def closure_survival_by_crime(cases: DataFrame, crime_type: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per label, the estimated share of cases still open after so many days: (crime_type, days, at_risk, closed, share_open).

    A mean over closed cases alone looks too short, since the slow ones are still open. Here a case that
    is not closed by ``as_of`` counts as open for as long as it has been watched (Kaplan-Meier estimate). Cases
    that close before they open are left out. There is a row for each number of days after which a case of the label was closed.

    Cases are counted per label and day before the running sums, so a frequent label costs no
    more than the number of its distinct days.
    """
    today = as_date(as_of)
    ended = F.coalesce(F.col("close_date") <= today, F.lit(False))
    watched = cases.where((F.col("open_date") <= today) & (F.col("close_date").isNull() | (F.col("close_date") >= F.col("open_date")))).select(
        "case_id", days_between(F.when(ended, F.col("close_date")).otherwise(today), "open_date").alias("days"), ended.cast("long").alias("ended")
    )
    by_days = watched.join(case_labels(crime_type), "case_id").groupBy("crime_type", "days").agg(
        F.count(F.lit(1)).alias("cases"), F.sum("ended").alias("closed")
    )
    label = Window.partitionBy("crime_type")
    still_open = F.product(1 - F.col("closed") / F.col("at_risk"))
    return (
        by_days.withColumn("at_risk", F.sum("cases").over(label.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)))
        .where("closed > 0")
        .select(
            "crime_type", "days", "at_risk", "closed",
            still_open.over(label.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)).alias("share_open"),
        )
    )


CLOSURE_SURVIVAL_BY_CRIME_SQL = with_current_cases_sql("""
, watched AS (
  SELECT DISTINCT c.case_id, lower(trim(t.crime_type)) AS crime_type,
         coalesce(c.close_date <= DATE '2026-07-01', false) AS ended,
         date_diff('day', c.open_date, least(coalesce(c.close_date, DATE '2026-07-01'), DATE '2026-07-01')) AS days
  FROM current_cases c JOIN crime_type t ON t.case_id = c.case_id AND t.crime_type IS NOT NULL
  WHERE c.open_date <= DATE '2026-07-01' AND (c.close_date IS NULL OR c.close_date >= c.open_date)),
steps AS (
  SELECT e.crime_type, e.days,
         (SELECT count(*) FROM watched w WHERE w.crime_type = e.crime_type AND w.days >= e.days) AS at_risk, count(*) AS closed
  FROM watched e WHERE e.ended GROUP BY e.crime_type, e.days)
SELECT crime_type, days, at_risk, closed, product(1 - closed / at_risk) OVER (PARTITION BY crime_type ORDER BY days) AS share_open
FROM steps
""")
