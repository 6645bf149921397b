"""The monthly activity report, for one month or for every month of a span.

The report has seven metrics over five tables. Each table is scanned once: one
aggregate per table yields its metrics for the month (or, for the span, one
grouped aggregate per table keyed by month), and the metrics are unpivoted into
(metric, v) rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions import days_between
from casework.functions.cases import CLOSED, OPEN
from casework.functions.times import next_month
from casework.plans.cases import with_current_cases_sql

METRICS = (
    "Cases Opened",
    "Cases Closed",
    "Evidence Collected",
    "Evidence Analyzed",
    "Active Personnel",
    "Warrants Issued",
    "Average Case Duration",
)


def _in_range(col: str, start: dt.date, end: dt.date):
    return (F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end))


def _rounded_mean(col):
    """Mean rounded half away from zero to a whole number, as an integer variable stored it."""
    return F.round(F.avg(col), 0).cast("bigint")


def _unpivot(df: DataFrame, ids: list[str], columns: dict[str, str]) -> DataFrame:
    pairs = [F.struct(F.lit(name).alias("metric"), F.col(col).cast("bigint").alias("v")) for name, col in columns.items()]
    return df.select(*ids, F.explode(F.array(*pairs)).alias("m")).select(*ids, "m.metric", "m.v")


def monthly_report(
    cases: DataFrame,
    evidence_items: DataFrame,
    lab_analysis: DataFrame,
    personnel: DataFrame,
    warrant: DataFrame,
    month: int,
    year: int,
) -> DataFrame:
    """Seven (metric, v) rows for one calendar month; empty months give zeros and a null mean."""
    start = dt.date(year, month, 1)
    end = next_month(start)
    closed_in = (F.col("case_status") == CLOSED) & _in_range("close_date", start, end)
    case_stats = cases.agg(
        F.count(F.when(F.col("case_status").isin(OPEN, CLOSED) & _in_range("open_date", start, end), 1)).alias("opened"),
        F.count(F.when(closed_in, 1)).alias("closed"),
        _rounded_mean(
            F.when(_in_range("close_date", start, end) & F.col("open_date").isNotNull(),
                   days_between("close_date", "open_date"))
        ).alias("duration"),
    )
    collected = evidence_items.where(_in_range("collection_date", start, end)).agg(
        F.count_distinct("evidence_id").alias("collected")
    )
    analyzed = lab_analysis.where(_in_range("analysis_date", start, end)).agg(
        F.count_distinct("analysis_id").alias("analyzed")
    )
    active = personnel.where(F.col("end_date").isNull()).agg(F.count_distinct("personnel_id").alias("active"))
    issued = warrant.where(_in_range("issue_date", start, end)).agg(F.count_distinct("warrant_id").alias("issued"))
    parts = [
        _unpivot(case_stats, [], {"Cases Opened": "opened", "Cases Closed": "closed"}),
        _unpivot(collected, [], {"Evidence Collected": "collected"}),
        _unpivot(analyzed, [], {"Evidence Analyzed": "analyzed"}),
        _unpivot(active, [], {"Active Personnel": "active"}),
        _unpivot(issued, [], {"Warrants Issued": "issued"}),
        _unpivot(case_stats, [], {"Average Case Duration": "duration"}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _monthly_report_sql(month: int, year: int) -> str:
    start = dt.date(year, month, 1)
    end = next_month(start)
    r = f"BETWEEN DATE '{start}' AND DATE '{end}' - INTERVAL 1 DAY"
    return with_current_cases_sql(f"""
SELECT 'Cases Opened' AS metric, count(*) AS v FROM current_cases
  WHERE case_status IN ('Open', 'Closed') AND open_date {r}
UNION ALL SELECT 'Cases Closed', count(*) FROM current_cases WHERE case_status = 'Closed' AND close_date {r}
UNION ALL SELECT 'Evidence Collected', count(DISTINCT evidence_id) FROM evidence_items WHERE collection_date {r}
UNION ALL SELECT 'Evidence Analyzed', count(DISTINCT analysis_id) FROM lab_analysis WHERE analysis_date {r}
UNION ALL SELECT 'Active Personnel', count(DISTINCT personnel_id) FROM personnel WHERE end_date IS NULL
UNION ALL SELECT 'Warrants Issued', count(DISTINCT warrant_id) FROM warrant WHERE issue_date {r}
UNION ALL SELECT 'Average Case Duration', CAST(round(avg(date_diff('day', open_date, close_date))) AS BIGINT)
  FROM current_cases WHERE close_date {r} AND open_date IS NOT NULL
""")


MONTHLY_REPORT_SQL = _monthly_report_sql(8, 2024)


def month_grid(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per calendar month from ``first`` to ``last`` (inclusive), as year and month."""
    n = (last.year - first.year) * 12 + (last.month - first.month) + 1
    idx = F.col("id") + F.lit(first.year * 12 + first.month - 1)
    return spark.range(n).select(
        (F.floor(idx / 12)).cast("int").alias("year"), (idx % 12 + 1).cast("int").alias("month")
    )


def _by_month(df: DataFrame, date_col: str):
    return [F.year(date_col).alias("year"), F.month(date_col).alias("month")]


def monthly_report_all_months(
    spark: SparkSession,
    cases: DataFrame,
    evidence_items: DataFrame,
    lab_analysis: DataFrame,
    personnel: DataFrame,
    warrant: DataFrame,
    first: dt.date = dt.date(2015, 1, 1),
    last: dt.date = dt.date(2026, 12, 1),
) -> DataFrame:
    """The seven metrics for every month of a span in one job: (year, month, metric, v).

    Each table is grouped by month once; the month grid, bounded by the span and
    not by the data, is left-joined to every per-month aggregate so months
    without activity still show zeros. Active Personnel ignores the month, so it
    is one scalar aggregate shared by all months.
    """
    grid = month_grid(spark, first, last)
    opened = (
        cases.where(F.col("case_status").isin(OPEN, CLOSED) & F.col("open_date").isNotNull())
        .groupBy(*_by_month(cases, "open_date"))
        .agg(F.count(F.lit(1)).alias("opened"))
    )
    closed = (
        cases.where(F.col("close_date").isNotNull())
        .groupBy(*_by_month(cases, "close_date"))
        .agg(
            F.count(F.when(F.col("case_status") == CLOSED, 1)).alias("closed"),
            _rounded_mean(F.when(F.col("open_date").isNotNull(), days_between("close_date", "open_date"))).alias(
                "duration"
            ),
        )
    )
    collected = (
        evidence_items.where(F.col("collection_date").isNotNull())
        .groupBy(*_by_month(evidence_items, "collection_date"))
        .agg(F.count_distinct("evidence_id").alias("collected"))
    )
    analyzed = (
        lab_analysis.where(F.col("analysis_date").isNotNull())
        .groupBy(*_by_month(lab_analysis, "analysis_date"))
        .agg(F.count_distinct("analysis_id").alias("analyzed"))
    )
    issued = (
        warrant.where(F.col("issue_date").isNotNull())
        .groupBy(*_by_month(warrant, "issue_date"))
        .agg(F.count_distinct("warrant_id").alias("issued"))
    )
    active = personnel.where(F.col("end_date").isNull()).agg(F.count_distinct("personnel_id")).scalar()
    wide = grid
    for part in (opened, closed, collected, analyzed, issued):
        wide = wide.join(part, ["year", "month"], "left")
    zero = F.lit(0).cast("bigint")
    wide = wide.select(
        "year",
        "month",
        F.coalesce("opened", zero).alias("opened"),
        F.coalesce("closed", zero).alias("closed"),
        F.coalesce("collected", zero).alias("collected"),
        F.coalesce("analyzed", zero).alias("analyzed"),
        active.alias("active"),
        F.coalesce("issued", zero).alias("issued"),
        "duration",
    )
    columns = dict(zip(METRICS, ["opened", "closed", "collected", "analyzed", "active", "issued", "duration"]))
    return _unpivot(wide, ["year", "month"], columns)


MONTHLY_REPORT_ALL_MONTHS_SQL = with_current_cases_sql("""
, grid AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, d AS s, d + INTERVAL 1 MONTH AS e
  FROM (SELECT unnest(generate_series(DATE '2015-01-01', DATE '2026-12-01', INTERVAL 1 MONTH))::DATE AS d) g)
, m AS (
  SELECT g.year, g.month,
    (SELECT count(*) FROM current_cases c WHERE c.case_status IN ('Open', 'Closed')
       AND c.open_date >= g.s AND c.open_date < g.e) AS opened,
    (SELECT count(*) FROM current_cases c WHERE c.case_status = 'Closed'
       AND c.close_date >= g.s AND c.close_date < g.e) AS closed,
    (SELECT count(DISTINCT evidence_id) FROM evidence_items x
       WHERE x.collection_date >= g.s AND x.collection_date < g.e) AS collected,
    (SELECT count(DISTINCT analysis_id) FROM lab_analysis x
       WHERE x.analysis_date >= g.s AND x.analysis_date < g.e) AS analyzed,
    (SELECT count(DISTINCT personnel_id) FROM personnel WHERE end_date IS NULL) AS active,
    (SELECT count(DISTINCT warrant_id) FROM warrant x WHERE x.issue_date >= g.s AND x.issue_date < g.e) AS issued,
    (SELECT CAST(round(avg(date_diff('day', c.open_date, c.close_date))) AS BIGINT) FROM current_cases c
       WHERE c.close_date >= g.s AND c.close_date < g.e AND c.open_date IS NOT NULL) AS duration
  FROM grid g)
SELECT year, month, 'Cases Opened' AS metric, opened AS v FROM m
UNION ALL SELECT year, month, 'Cases Closed', closed FROM m
UNION ALL SELECT year, month, 'Evidence Collected', collected FROM m
UNION ALL SELECT year, month, 'Evidence Analyzed', analyzed FROM m
UNION ALL SELECT year, month, 'Active Personnel', active FROM m
UNION ALL SELECT year, month, 'Warrants Issued', issued FROM m
UNION ALL SELECT year, month, 'Average Case Duration', duration FROM m
""")
