"""Inserts of rows that arrive without an id, as into tables with automatic numbering.

New ids go on from the greatest one stored, without gaps, in a stated order. A batch
is judged, numbered and published under its name in one step, with the rows of all
dependent tables under the new ids; sending it again finds it there and adds nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework import schema as S
from casework.functions import fold
from casework.operators.ids import apply_defaults, dense_ids
from casework.operators.integrity import first_failure
from casework.plans.admission import SECOND_ROLE, TOO_LONG, BatchRejected, by_role_table, judge_warrant_rows, refuse
from casework.plans.cases import with_current_cases_sql
from casework.sources.snapshots import batch_writer, in_parallel, path_exists, read_batches, stored

NO_DEPARTMENT = "department not found"


def start_store(spark: SparkSession, target: str, **tables: DataFrame) -> None:
    """Put the rows that are there already into the store ``target``; once, however often it is called."""
    writer = batch_writer(spark, target, "stored")
    if not path_exists(spark, writer.target):
        in_parallel([lambda t=t, df=df: writer.write(t, df) for t, df in tables.items()])
        writer.publish()


def number_accepted(judged: DataFrame, order_by: Sequence[str], id_col: str, held: DataFrame | None) -> DataFrame:
    """Add ``id_col``: the accepted rows are numbered in order after the greatest id in ``held``, the others get null."""
    greatest = held.agg(F.max(id_col)).first()[0] if held is not None else None
    accepted = dense_ids(judged.where("accepted"), order_by, id_col, (greatest or 0) + 1)
    return accepted.unionByName(judged.where(~F.col("accepted")).withColumn(id_col, F.lit(None).cast("bigint")))


def insert_warrants(spark: SparkSession, requests: DataFrame, cases: DataFrame, target: str, strict: bool = False) -> DataFrame:
    """Add batches of warrant requests to the store, in the order of their names.

    ``requests`` has the name of its ``batch``, ``request_no`` and the columns of a warrant but its id. Valid
    requests for Open cases are accepted and numbered, the others go to the quarantine table. All new
    batches are judged and published together, which costs no more jobs than one; batches that are
    stored already add nothing. In strict mode nothing is written of a batch with a rejected
    request, and an error names these batches once the others are stored. Returns all
    stored requests with ``warrant_id``, ``accepted`` and ``reason``.
    """
    known = read_batches(spark, target, "decisions")
    if known is not None:
        requests = requests.join(known.select("batch").distinct(), "batch", "left_anti")
    judged = judge_warrant_rows(requests.distinct().withColumn("_copies", F.lit(1)), cases)
    judged = stored(judged.select(*requests.columns, "accepted", "reason"), "judged_requests")
    refused = []
    if strict:
        faulty = judged.where(~F.col("accepted")).select("batch").distinct()
        refused = sorted(row.batch for row in faulty.collect())
        judged = judged.join(faulty, "batch", "left_anti")
    if not judged.isEmpty():
        writer = batch_writer(spark, target)
        numbered = number_accepted(judged, ["batch", "request_no"], "warrant_id", read_batches(spark, target, "warrant"))
        decided = spark.read.parquet(writer.write("decisions", numbered))
        in_parallel([
            lambda: writer.write("warrant", decided.where("accepted").select(*S.SCHEMAS["warrant"].fieldNames())),
            lambda: writer.write("quarantine", decided.where(~F.col("accepted")).drop("warrant_id", "accepted")),
        ])
        writer.publish()
    if refused:
        raise BatchRejected(f"nothing was written of the batches {', '.join(refused)}: they have requests that are not valid")
    decided = read_batches(spark, target, "decisions")
    return judged.withColumn("warrant_id", F.lit(None).cast("bigint")) if decided is None else decided


def insert_warrant_requests(
    spark: SparkSession, warrant: DataFrame, cases: DataFrame, target: str, since: dt.date = dt.date(2025, 1, 1), strict: bool = False
) -> DataFrame:
    """Take the warrants issued from ``since`` on as requests and add them to the earlier ones, in monthly batches.

    One row per request: (request_no, case_id, warrant_id, accepted, reason). ``request_no`` is the id that was withheld.
    """
    rows = warrant.distinct()
    start_store(spark, target, warrant=rows.where(F.col("issue_date") < F.lit(since)))
    requests = rows.where(F.col("issue_date") >= F.lit(since)).withColumnRenamed("warrant_id", "request_no")
    requests = requests.withColumn("batch", F.date_format("issue_date", "yyyy-MM"))
    decided = insert_warrants(spark, requests, cases, target, strict)
    return decided.select("request_no", "case_id", "warrant_id", "accepted", "reason")


INSERT_WARRANT_REQUESTS_SQL = with_current_cases_sql("""
, judged AS (
  SELECT w.warrant_id AS request_no, w.case_id, w.issue_date, CASE
      WHEN w.warrant_type IS NULL OR w.issue_date IS NULL OR w.exp_date IS NULL OR w.case_id IS NULL THEN 'missing required value'
      WHEN lower(trim(w.warrant_type)) NOT IN ('search', 'arrest', 'seizure', 'detention', 'surveillance',
        'tracking', 'wiretap', 'subpoena', 'device search', 'data access') THEN 'invalid warrant_type'
      WHEN c.case_id IS NULL THEN 'case not found'
      WHEN c.case_status IS DISTINCT FROM 'Open' THEN 'Cannot issue warrant for non-Open case.' END AS reason
  FROM (SELECT DISTINCT * FROM warrant) w LEFT JOIN current_cases c ON c.case_id = w.case_id
  WHERE w.issue_date >= DATE '2025-01-01')
SELECT request_no, case_id,
       CASE WHEN reason IS NULL THEN coalesce((SELECT max(warrant_id) FROM warrant WHERE issue_date < DATE '2025-01-01'), 0)
         + row_number() OVER (PARTITION BY reason IS NULL ORDER BY date_trunc('month', issue_date), request_no) END AS warrant_id,
       reason IS NULL AS accepted, reason
FROM judged
""")


def onboard_staff(
    spark: SparkSession, hires: DataFrame, roles: DataFrame, department: DataFrame, target: str, batch_id: str, strict: bool = False
) -> DataFrame:
    """Add one batch of hires and their roles to the store: the hires with ``personnel_id``, ``role``, ``accepted`` and ``reason``.

    ``hires`` has ``hire_no`` and the columns of personnel but the id, and without the clearance level
    if the default is to apply. ``roles`` names the hires by ``hire_no``. The
    new ids are carried over to the role tables, which are published together with the staff.
    """
    writer = batch_writer(spark, target, batch_id)
    if not path_exists(spark, writer.target):
        roles = roles.withColumn("role", fold("role"))
        held = roles.groupBy("hire_no").agg(F.min("role").alias("role"), F.count_distinct("role").alias("_roles"))
        known = department.select("did").distinct().withColumn("_known", F.lit(True))
        limits = S.MAX_LENGTHS["personnel"]
        reason = first_failure([
            ((F.char_length("p_name") > limits["p_name"]) | (F.char_length("p_role") > limits["p_role"]), TOO_LONG),
            (F.col("_known").isNull(), NO_DEPARTMENT),
            (F.col("_roles") > 1, SECOND_ROLE),
        ])
        complete = apply_defaults(hires.distinct(), S.DEFAULTS["personnel"])
        judged = complete.join(held, "hire_no", "left").join(known, "did", "left").withColumn("reason", reason)
        judged = judged.select(*complete.columns, "role", F.col("reason").isNull().alias("accepted"), "reason")
        judged = stored(judged, "judged_hires")
        refuse(judged, strict, f"some hires of {batch_id} are not valid")
        numbered = number_accepted(judged, ["hire_no"], "personnel_id", read_batches(spark, target, "personnel"))
        decided = spark.read.parquet(writer.write("decisions", numbered))
        accepted = decided.where("accepted")
        under_new_ids = roles.join(accepted.select("hire_no", "personnel_id"), "hire_no")
        tables = by_role_table(under_new_ids) | {
            "personnel": accepted.select(*S.SCHEMAS["personnel"].fieldNames()),
            "quarantine": decided.where(~F.col("accepted")).select(*hires.columns, "reason"),
        }
        in_parallel([lambda t=t, df=df: writer.write(t, df) for t, df in tables.items()])
        writer.publish()
    return spark.read.parquet(writer.path("decisions"))


def onboard_staff_batch(
    spark: SparkSession, personnel: DataFrame, staff_role: DataFrame, department: DataFrame, target: str,
    since: dt.date = dt.date(2020, 1, 1), strict: bool = False,
) -> DataFrame:
    """Take the staff who started from ``since`` on as hires and add them to the earlier staff.

    One row per hire: (hire_no, personnel_id, clearance_lvl, role, accepted, reason). ``hire_no`` is the id that
    was withheld; everything but it and the reason is null or false for a rejected hire.
    """
    is_new = F.coalesce(F.col("start_date") >= F.lit(since), F.lit(False))
    there = personnel.where(~is_new)
    old_roles = staff_role.withColumn("role", fold("role")).join(there.select("personnel_id"), "personnel_id", "left_semi")
    start_store(spark, target, personnel=there, **by_role_table(old_roles))
    hires = personnel.where(is_new).withColumnRenamed("personnel_id", "hire_no").drop("clearance_lvl")
    roles = staff_role.withColumnRenamed("personnel_id", "hire_no")
    decided = onboard_staff(spark, hires, roles, department, target, f"hires-since-{since}", strict)
    return decided.select(
        "hire_no", "personnel_id", *[F.when(F.col("accepted"), F.col(c)).alias(c) for c in ("clearance_lvl", "role")], "accepted", "reason"
    )


ONBOARD_STAFF_BATCH_SQL = """
WITH roles AS (SELECT personnel_id, min(lower(trim(role))) AS role, count(DISTINCT lower(trim(role))) AS n FROM staff_role GROUP BY personnel_id),
judged AS (
  SELECT p.personnel_id AS hire_no, r.role, CASE
      WHEN length(p.p_name) > 20 OR length(p.p_role) > 20 THEN 'too long'
      WHEN p.did IS NULL OR p.did NOT IN (SELECT did FROM department) THEN 'department not found'
      WHEN r.n > 1 THEN 'Personnel already has another specialized role' END AS reason
  FROM (SELECT DISTINCT * FROM personnel WHERE start_date >= DATE '2020-01-01') p LEFT JOIN roles r USING (personnel_id))
SELECT hire_no,
       CASE WHEN reason IS NULL THEN coalesce((SELECT max(personnel_id) FROM personnel WHERE start_date < DATE '2020-01-01'), 0)
         + row_number() OVER (PARTITION BY reason IS NULL ORDER BY hire_no) END AS personnel_id,
       CASE WHEN reason IS NULL THEN 4 END AS clearance_lvl, CASE WHEN reason IS NULL THEN role END AS role,
       reason IS NULL AS accepted, reason
FROM judged
"""
