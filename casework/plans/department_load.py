"""How many people each department employs and how many cases it works on, month by month.

A person's employment and a case's open time are intervals of months. Each adds one
in its first month and takes one away after its last; the running sum is the number
in force. So an interval costs two rows, however many months it spans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.operators.relational import explode_pairs
from casework.plans.cases import with_current_cases_sql

FIRST_MONTH, LAST_MONTH = dt.date(2015, 1, 1), dt.date(2026, 12, 1)


def _number(month: dt.date) -> int:
    return month.year * 12 + month.month - 1


def _month_number(date: str | Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _events(intervals: DataFrame, key: str, first: str, last: str, name: str, begin: dt.date) -> DataFrame:
    """(key, at, name): the change in the number of intervals in force in the month ``at``.

    What began before ``begin`` counts from then on; an interval without ``last`` stays
    in force, and one that ends in a month before its first never is.
    """
    start, end = _month_number(first), _month_number(last)
    up = F.struct(F.greatest(start, F.lit(_number(begin))).alias("at"), F.lit(1).alias("by"))
    down = F.when(end.isNotNull(), F.struct((end + 1).alias("at"), F.lit(-1).alias("by")))
    lasting = intervals.where(start.isNotNull() & F.coalesce((end >= start) & (F.col(last) >= F.lit(begin)), F.lit(True)))
    changes = lasting.select(key, F.explode(F.array_compact(F.array(up, down))).alias("e"))
    return changes.groupBy(key, F.col("e.at").alias("at")).agg(F.sum("e.by").alias(name))


def department_monthly_load(
    department: DataFrame, personnel: DataFrame, cases: DataFrame,
    first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH,
) -> DataFrame:
    """(did, dname, year, month, active_staff, open_cases, cases_per_staff) for every department and month.

    A case belongs to each department that one of its assigned staff is in, and counts
    there once. Months in which nothing happened are there too; ``cases_per_staff`` is
    null where nobody is employed.
    """
    people = personnel.select("personnel_id", "did")
    involved = (
        explode_pairs(cases.where(F.col("open_date").isNotNull()), ["case_id", "open_date", "close_date"], "assigned_staff", "personnel_id")
        .join(people, "personnel_id")
        .select("case_id", "open_date", "close_date", "did")
        .distinct()
    )
    staff = _events(personnel, "did", "start_date", "end_date", "staff", first)
    open_cases = _events(involved, "did", "open_date", "close_date", "cases", first)
    months = department.select("did", "dname", F.explode(F.sequence(F.lit(_number(first)), F.lit(_number(last)))).alias("at"))
    so_far = Window.partitionBy("did").orderBy("at")

    def running(name: str) -> Column:
        return F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint")

    return (
        months.join(staff, ["did", "at"], "left").join(open_cases, ["did", "at"], "left")
        .select(
            "did", "dname", F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).alias("month"),
            running("staff").alias("active_staff"), running("cases").alias("open_cases"),
        )
        .withColumn("cases_per_staff", F.when(F.col("active_staff") > 0, F.col("open_cases") / F.col("active_staff")))
    )


DEPARTMENT_MONTHLY_LOAD_SQL = with_current_cases_sql("""
, months AS (
  SELECT d AS s, last_day(d) AS e
  FROM (SELECT unnest(generate_series(DATE '2015-01-01', DATE '2026-12-01', INTERVAL 1 MONTH))::DATE AS d) g)
, staff AS (
  SELECT p.did, m.s, count(*) AS n FROM personnel p
  JOIN months m ON p.start_date <= m.e AND (p.end_date IS NULL OR p.end_date >= m.s) GROUP BY p.did, m.s)
, involved AS (
  SELECT DISTINCT x.case_id, x.open_date, x.close_date, p.did
  FROM (SELECT case_id, open_date, close_date, unnest(assigned_staff) AS personnel_id FROM current_cases) x
  JOIN personnel p ON p.personnel_id = x.personnel_id)
, worked AS (
  SELECT i.did, m.s, count(*) AS n FROM involved i
  JOIN months m ON i.open_date <= m.e AND (i.close_date IS NULL OR i.close_date >= m.s) GROUP BY i.did, m.s)
SELECT d.did, d.dname, CAST(year(m.s) AS INTEGER) AS year, CAST(month(m.s) AS INTEGER) AS month,
       coalesce(staff.n, 0) AS active_staff, coalesce(worked.n, 0) AS open_cases,
       CASE WHEN staff.n > 0 THEN coalesce(worked.n, 0) / staff.n END AS cases_per_staff
FROM department d CROSS JOIN months m
LEFT JOIN staff ON staff.did = d.did AND staff.s = m.s
LEFT JOIN worked ON worked.did = d.did AND worked.s = m.s
""")
