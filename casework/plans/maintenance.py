"""Maintenance jobs that write new snapshots: load, cascading deletes, re-keying, orphan purge, budgets.

Every job writes complete new tables under a staging folder and publishes them
together (``SnapshotWriter``), so a reader sees the old snapshot or the new one,
never a mixture, and a stopped job leaves nothing visible.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework import schema as S
from casework.functions.cases import CLOSED, OPEN
from casework.functions.times import as_date
from casework.operators.cascade import update_keys_cascade
from casework.operators.deletes import plan_delete
from casework.operators.integrity import missing_ids, union_all
from casework.operators.rekeying import refuse_collisions, settle_key_changes
from casework.operators.updates import update_where
from casework.plans.cases import with_current_cases_sql, with_status
from casework.sources.snapshots import SnapshotWriter, in_parallel, path_exists, stored
from casework.sources.tables import check_schema, read_table, table_path


def load_case_database(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Read the twelve raw tables with their declared schemas, drop exact copies, publish a snapshot.

    Every stored schema is verified before anything is written, so a mismatched
    file fails the job with no output. Rows equal in every column (lists
    included, nulls equal) collapse into one; nothing else is dropped. A rerun
    into an already published ``target`` leaves it as it is. Returns
    (table_name, rows_read, rows_distinct); the distinct count is taken while the
    snapshot is written.
    """
    for name in S.TABLES:
        check_schema(spark.read.parquet(table_path(root, name)).schema, name)
    writer = SnapshotWriter(spark, target)
    if path_exists(spark, writer.target):
        counts = [
            (name, read_table(spark, root, name, verify=False).count(),
             spark.read.parquet(writer.path(name)).count())
            for name in S.TABLES
        ]
    else:
        def load(name: str):
            raw = read_table(spark, root, name, verify=False)
            kept = writer.write_counted(name, raw.distinct(), {"n": F.count(F.lit(1))})
            return name, raw.count(), kept["n"]

        counts = in_parallel([lambda n=name: load(n) for name in S.TABLES])
        writer.publish()
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_distinct bigint")


DELETE_CASCADE_TABLES = (
    "case_record", "crime_type", "warrant", "handled_by", "case_event", "evidence_items", "lab_analysis",
    "chain_of_custody",
)


def delete_closed_cases(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    cases: DataFrame,
    target: str,
    cutoff: dt.date = dt.date(2017, 1, 1),
) -> DataFrame:
    """Delete Closed cases closed before ``cutoff`` and every row that depends on them.

    Dependants: labels, warrants, events and items of a doomed case; warrant
    links of removed warrants; analyses and transfers of a doomed case or of an
    item whose every row was removed. Nothing restricts a case delete. Returns
    (table_name, rows_removed, rows_left) in raw rows, copies included.
    """
    doomed = with_status(cases, CLOSED).where(F.col("close_date") < F.lit(cutoff)).select("case_id")
    cascade, _ = plan_delete(tables, S.REFERENCES, "case_record", "case_id", doomed)
    writer = SnapshotWriter(spark, target)

    def delete(t: str):
        m = writer.write_counted(
            t,
            cascade.marked[t],
            {"rows_removed": F.count(F.when(F.col("_removed"), 1)), "rows_left": F.count(F.when(~F.col("_removed"), 1))},
            keep=~F.col("_removed"),
            drop=["_removed"],
        )
        return t, m["rows_removed"], m["rows_left"]

    counts = in_parallel([lambda t=t: delete(t) for t in DELETE_CASCADE_TABLES])
    writer.publish()
    return spark.createDataFrame(counts, "table_name string, rows_removed bigint, rows_left bigint")


def delete_departed_staff(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    target: str,
    cutoff: dt.date = dt.date(2018, 1, 1),
) -> DataFrame:
    """Delete staff who left before ``cutoff`` unless a lab analysis restricts it.

    Restricting references are settled first;
    only then are the deletes cascaded: personnel, role and warrant-link rows go,
    and the ids are removed from assigned_staff, participants and handlers lists.
    Returns (personnel_id, deleted, blocked_by) per candidate.
    """
    departed = tables["personnel"].where(F.col("end_date") < F.lit(cutoff)).select("personnel_id")
    cascade, decisions = plan_delete(tables, S.REFERENCES, "personnel", "personnel_id", departed)
    writer = SnapshotWriter(spark, target)
    left = cascade.remaining(S.ROW_KEYS) | {"decisions": decisions}
    in_parallel([lambda t=t, df=df: writer.write(t, df) for t, df in left.items()])
    writer.publish()
    return spark.read.parquet(writer.path("decisions"))


DELETE_CLOSED_CASES_SQL = with_current_cases_sql("""
, doomed AS (SELECT case_id FROM current_cases WHERE case_status = 'Closed' AND close_date < DATE '2017-01-01')
, w_gone AS (SELECT warrant_id FROM warrant w WHERE EXISTS (SELECT 1 FROM doomed d WHERE d.case_id = w.case_id)
             EXCEPT SELECT warrant_id FROM warrant w WHERE NOT EXISTS (SELECT 1 FROM doomed d WHERE d.case_id = w.case_id))
, e_gone AS (SELECT evidence_id FROM evidence_items e WHERE EXISTS (SELECT 1 FROM doomed d WHERE d.case_id = e.case_id)
             EXCEPT SELECT evidence_id FROM evidence_items e
             WHERE NOT EXISTS (SELECT 1 FROM doomed d WHERE d.case_id = e.case_id))
, counts AS (
  SELECT 'case_record' AS table_name, count(*) AS n,
         count(*) FILTER (WHERE case_id IN (SELECT case_id FROM doomed)) AS gone FROM case_record
  UNION ALL SELECT 'crime_type', count(*), count(*) FILTER (WHERE case_id IN (SELECT case_id FROM doomed)) FROM crime_type
  UNION ALL SELECT 'warrant', count(*), count(*) FILTER (WHERE case_id IN (SELECT case_id FROM doomed)) FROM warrant
  UNION ALL SELECT 'handled_by', count(*), count(*) FILTER (WHERE warrant_id IN (SELECT warrant_id FROM w_gone))
    FROM handled_by
  UNION ALL SELECT 'case_event', count(*), count(*) FILTER (WHERE case_id IN (SELECT case_id FROM doomed)) FROM case_event
  UNION ALL SELECT 'evidence_items', count(*), count(*) FILTER (WHERE case_id IN (SELECT case_id FROM doomed))
    FROM evidence_items
  UNION ALL SELECT 'lab_analysis', count(*), count(*) FILTER (WHERE case_id IN (SELECT case_id FROM doomed)
    OR evidence_id IN (SELECT evidence_id FROM e_gone)) FROM lab_analysis
  UNION ALL SELECT 'chain_of_custody', count(*), count(*) FILTER (WHERE case_id IN (SELECT case_id FROM doomed)
    OR evidence_id IN (SELECT evidence_id FROM e_gone)) FROM chain_of_custody)
SELECT table_name, gone AS rows_removed, n - gone AS rows_left FROM counts
""")

DELETE_DEPARTED_STAFF_SQL = """
SELECT p.personnel_id, NOT EXISTS (SELECT 1 FROM lab_analysis l WHERE l.personnel_id = p.personnel_id) AS deleted,
       CASE WHEN EXISTS (SELECT 1 FROM lab_analysis l WHERE l.personnel_id = p.personnel_id)
            THEN 'lab_analysis' END AS blocked_by
FROM (SELECT DISTINCT personnel_id FROM personnel WHERE end_date < DATE '2018-01-01') p
"""

REKEY_TABLES = (
    "case_record", "crime_type", "warrant", "case_event", "evidence_items", "lab_analysis", "chain_of_custody",
)
REKEY_OFFSET = 1_000_000_000_000_000


def rekey_old_cases(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    cases: DataFrame,
    target: str,
    opened_before: dt.date = dt.date(2016, 1, 1),
    offset: int = REKEY_OFFSET,
) -> DataFrame:
    """Move cases opened before ``opened_before`` to ``case_id + offset`` in every table that names them.

    The mapping is one row per moved case; each table is rewritten through a left
    join against it and all seven tables are published as one snapshot. If a new id
    belongs to another case, nothing is written. Returns (table_name, rows_changed) in raw rows.
    """
    mapping = cases.where(F.col("open_date") < F.lit(opened_before)).select(
        F.col("case_id").alias("old"), (F.col("case_id") + F.lit(offset)).alias("new")
    )
    mapping = stored(mapping, "moved_cases")
    refuse_collisions(settle_key_changes(tables["case_record"].select("case_id"), mapping))
    _, flagged = update_keys_cascade(tables, S.REFERENCES, S.ROW_KEYS, "case_record", "case_id", mapping)
    writer = SnapshotWriter(spark, target)

    def rekey(t: str):
        m = writer.write_counted(t, flagged[t], {"n": F.count(F.when(F.col("_changed"), 1))}, drop=["_changed"])
        return t, m["n"]

    counts = in_parallel([lambda t=t: rekey(t) for t in REKEY_TABLES])
    writer.publish()
    return spark.createDataFrame(counts, "table_name string, rows_changed bigint")


REKEY_OLD_CASES_SQL = with_current_cases_sql("""
, moved AS (SELECT case_id FROM current_cases WHERE open_date < DATE '2016-01-01')
SELECT 'case_record' AS table_name, count(*) AS rows_changed FROM case_record WHERE case_id IN (SELECT case_id FROM moved)
UNION ALL SELECT 'crime_type', count(*) FROM crime_type WHERE case_id IN (SELECT case_id FROM moved)
UNION ALL SELECT 'warrant', count(*) FROM warrant WHERE case_id IN (SELECT case_id FROM moved)
UNION ALL SELECT 'case_event', count(*) FROM case_event WHERE case_id IN (SELECT case_id FROM moved)
UNION ALL SELECT 'evidence_items', count(*) FROM evidence_items WHERE case_id IN (SELECT case_id FROM moved)
UNION ALL SELECT 'lab_analysis', count(*) FROM lab_analysis WHERE case_id IN (SELECT case_id FROM moved)
UNION ALL SELECT 'chain_of_custody', count(*) FROM chain_of_custody WHERE case_id IN (SELECT case_id FROM moved)
""")

def retention_purge(
    spark: SparkSession, tables: Mapping[str, DataFrame], cases: DataFrame, target: str, cutoff: dt.date = dt.date(2022, 1, 1)
) -> DataFrame:
    """The yearly retention run: closed cases, then departed staff, then empty departments, as far as references allow.

    Cases closed before ``cutoff`` go with all that belongs to them. Staff who left before then go unless a
    remaining analysis names them. Departments in which nobody works or has left since go unless a remaining person or
    role names them. All of this is settled before the changed tables are written as one snapshot. One row for each
    key asked for: (table_name, row_id, deleted, blocked_by).
    """
    references = (*S.REFERENCES, S.Reference("custody_date", "custody_id", "chain_of_custody", "custody_id"))
    left = F.coalesce(F.col("end_date") < F.lit(cutoff), F.lit(False))
    used = tables["personnel"].where(~left).select("did")
    wanted = {
        "case_record": with_status(cases, CLOSED).where(F.col("close_date") < F.lit(cutoff)).select("case_id"),
        "personnel": tables["personnel"].where(left).select("personnel_id"),
        "department": tables["department"].select("did").join(used, "did", "left_anti"),
    }
    current, decisions = dict(tables), []
    for table, keys in wanted.items():
        cascade, decided = plan_delete(current, references, table, keys.columns[0], keys)
        current |= cascade.remaining(S.ROW_KEYS)
        decisions.append(decided.select(F.lit(table).alias("table_name"), F.col(keys.columns[0]).alias("row_id"), "deleted", "blocked_by"))
    writer = SnapshotWriter(spark, target)
    changed = {t: df for t, df in current.items() if df is not tables[t]} | {"decisions": union_all(decisions)}
    in_parallel([lambda t=t, df=df: writer.write(t, df) for t, df in changed.items()])
    writer.publish()
    return spark.read.parquet(writer.path("decisions"))


RETENTION_PURGE_SQL = with_current_cases_sql("""
, doomed AS (SELECT case_id FROM current_cases WHERE case_status = 'Closed' AND close_date < DATE '2022-01-01')
, e_gone AS (SELECT evidence_id FROM evidence_items WHERE case_id IN (FROM doomed)
             EXCEPT SELECT evidence_id FROM evidence_items WHERE case_id IS NULL OR case_id NOT IN (FROM doomed))
, analysts AS (SELECT DISTINCT personnel_id FROM lab_analysis
               WHERE NOT coalesce(case_id IN (FROM doomed), false) AND NOT coalesce(evidence_id IN (FROM e_gone), false))
, staff AS (SELECT DISTINCT personnel_id, personnel_id IN (FROM analysts) AS held FROM personnel WHERE end_date < DATE '2022-01-01')
, people AS (SELECT * FROM personnel WHERE personnel_id NOT IN (SELECT personnel_id FROM staff WHERE NOT held))
, roles AS (SELECT * FROM staff_role WHERE personnel_id NOT IN (SELECT personnel_id FROM staff WHERE NOT held))
, departments AS (
  SELECT did, CASE WHEN did IN (SELECT did FROM people) THEN 'personnel'
                   WHEN did IN (SELECT oversee_did FROM roles WHERE oversee_did IS NOT NULL) THEN 'staff_role' END AS blocked_by
  FROM department WHERE did NOT IN (SELECT did FROM personnel WHERE did IS NOT NULL AND (end_date IS NULL OR end_date >= DATE '2022-01-01')))
SELECT 'case_record' AS table_name, case_id AS row_id, true AS deleted, CAST(NULL AS VARCHAR) AS blocked_by FROM doomed
UNION ALL SELECT 'personnel', personnel_id, NOT held, CASE WHEN held THEN 'lab_analysis' END FROM staff
UNION ALL SELECT 'department', did, blocked_by IS NULL, blocked_by FROM departments
""")


RENUMBER_TABLES = ("personnel", "staff_role", "handled_by", "lab_analysis", "case_record", "case_event", "chain_of_custody")


def renumber_staff(
    spark: SparkSession, tables: Mapping[str, DataFrame], target: str, factor: int = 100, strict: bool = False
) -> DataFrame:
    """Give specialised staff ids that show their department and role number, did * ``factor`` + role_no.

    Ids that two people ask for, or that somebody keeps, are refused; ids may be passed on and swapped. The granted ones
    replace the old ids in every table and list that names them, in one snapshot. In strict mode a refusal
    raises and nothing is written. One row for each person asking: (personnel_id, new_id, reason, rows_changed),
    the last being the rows of other tables that named the old id.
    """
    new_id = (F.col("did") * factor + F.col("role_no")).alias("new")
    asked = tables["personnel"].select("personnel_id", "did").distinct().join(tables["staff_role"], "personnel_id").select("personnel_id", new_id)
    settled = stored(settle_key_changes(tables["personnel"].select("personnel_id"), asked), "new_staff_ids")
    if strict:
        refuse_collisions(settled)
    mapping = settled.where("new != old").select("old", "new")
    references = [r for r in S.REFERENCES if r.target == "personnel"]
    named = union_all(
        tables[r.table].select(F.explode(F.array_distinct(r.column) if r.is_list else F.array(r.column)).alias("old")) for r in references
    )
    counts = named.groupBy("old").agg(F.count("*").alias("rows_changed")).join(mapping.select("old"), "old", "left_semi")
    result = settled.join(counts, "old", "left").select(
        F.col("old").alias("personnel_id"), F.col("new").alias("new_id"), "reason",
        F.coalesce("rows_changed", F.lit(0)).cast("bigint").alias("rows_changed"),
    )
    new, _ = update_keys_cascade(tables, references, S.ROW_KEYS, "personnel", "personnel_id", mapping)
    new["decisions"] = result
    writer = SnapshotWriter(spark, target)
    in_parallel([lambda t=t, df=df: writer.write(t, df) for t, df in new.items()])
    writer.publish()
    return spark.read.parquet(writer.path("decisions"))


RENUMBER_STAFF_SQL = """
WITH RECURSIVE asked AS (
  SELECT DISTINCT p.personnel_id AS old, p.did * 100 + r.role_no AS new FROM personnel p JOIN staff_role r USING (personnel_id)),
first AS (
  SELECT old, min(new) AS new, CASE WHEN count(*) > 1 THEN 'several new ids'
         WHEN bool_or(new IN (SELECT new FROM asked GROUP BY new HAVING count(*) > 1)) THEN 'asked for twice' END AS reason
  FROM asked GROUP BY old),
taken AS (
  SELECT f.old FROM first f JOIN personnel p ON p.personnel_id = f.new
  WHERE f.reason IS NULL AND p.personnel_id NOT IN (SELECT old FROM first WHERE reason IS NULL)
  UNION SELECT f.old FROM first f JOIN taken t ON f.new = t.old WHERE f.reason IS NULL),
settled AS (SELECT old, new, coalesce(reason, CASE WHEN old IN (FROM taken) THEN 'already taken' END) AS reason FROM first),
named AS (
  SELECT personnel_id AS old FROM staff_role UNION ALL SELECT personnel_id FROM handled_by UNION ALL SELECT personnel_id FROM lab_analysis
  UNION ALL SELECT unnest(list_distinct(assigned_staff)) FROM case_record
  UNION ALL SELECT unnest(list_distinct(participants)) FROM case_event
  UNION ALL SELECT unnest(list_distinct(handlers)) FROM chain_of_custody),
counts AS (SELECT old, count(*) AS n FROM named GROUP BY old)
SELECT old AS personnel_id, CASE WHEN reason IS NULL THEN new END AS new_id, reason,
       CASE WHEN reason IS NULL AND new <> old THEN coalesce(n, 0) ELSE 0 END AS rows_changed
FROM settled LEFT JOIN counts USING (old)
"""

PURGE_TABLES = (
    "case_record", "crime_type", "warrant", "handled_by", "case_event", "evidence_items", "lab_analysis",
    "chain_of_custody", "personnel", "judge", "department",
)


def _with_removal(df: DataFrame, references: Sequence[S.Reference], gone: DataFrame) -> DataFrame:
    """Add the round that removes each row (null for rows that stay) and the references broken in it."""
    out = df
    for i, r in enumerate(references):
        lost = gone.where(F.col("owner") == r.target).select(F.col("id").alias(r.column), F.col("round").alias(f"_lost{i}"))
        out = out.join(lost, r.column, "left")
    lost = [F.col(f"_lost{i}") for i in range(len(references))]
    first = F.array_min(F.array(*lost))
    broken = F.array_compact(F.array(*[F.when(x == first, F.lit(r.column)) for x, r in zip(lost, references)]))
    return out.select(*df.columns, first.alias("_round"), broken.alias("_broken"))


def purge_orphans(spark: SparkSession, tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Remove rows with a broken scalar reference, round after round, until a round removes nothing.

    Removing a warrant orphans its links in the next round. The rounds only gather
    the ids that are gone: first those that no row has, then those whose last row
    was removed, read from the key columns of tables that others refer to. Each
    table is filtered by them once, at the end. Removed rows go to a quarantine
    table with their broken columns and round.
    """
    scalar = [r for r in S.REFERENCES if not r.is_list and r.table in PURGE_TABLES and r.target in PURGE_TABLES]
    refs = {t: [r for r in scalar if r.table == t] for t in PURGE_TABLES}
    target_ids = {r.target: r.target_column for r in scalar if refs[r.target]}
    gone = stored(missing_ids(tables, scalar).withColumn("round", F.lit(1)), "gone_ids")

    def emptied(t: str) -> DataFrame:
        """Ids of ``t`` whose rows are all removed, with the round in which references to them break."""
        keys = tables[t].select(target_ids[t], *[r.column for r in refs[t]])
        return (
            _with_removal(keys, refs[t], gone)
            .groupBy(F.col(target_ids[t]).alias("id"))
            .agg((F.max("_round") + 1).alias("round"), F.bool_or(F.col("_round").isNull()).alias("stays"))
            .where(~F.col("stays") & F.col("id").isNotNull())
            .select(F.lit(t).alias("owner"), "id", "round")
        )

    reached = 1
    while True:
        reached += 1
        new = stored(union_all(map(emptied, sorted(target_ids))).where(F.col("round") == reached), "gone_ids")
        if new.isEmpty():
            break
        gone = gone.unionByName(new)

    writer = SnapshotWriter(spark, target)

    def purge(t: str) -> tuple[str, int, int]:
        if not refs[t]:
            writer.write(t, tables[t])
            return t, 0, 0
        metrics = {"removed": F.count("_round"), "rounds": F.max("_round")}
        m = writer.write_counted(
            t, _with_removal(tables[t], refs[t], gone), metrics, keep=F.col("_round").isNull(), drop=["_round", "_broken"]
        )
        return t, m["removed"], m["rounds"] or 0

    purged = in_parallel([lambda t=t: purge(t) for t in PURGE_TABLES])
    removed = [
        _with_removal(tables[t], refs[t], gone).where(F.col("_round").isNotNull()).select(
            F.lit(t).alias("table_name"), F.to_json(F.struct(*tables[t].columns)).alias("row"),
            F.col("_broken").alias("broken_columns"), F.col("_round").alias("round"),
        )
        for t, n, _ in purged if n
    ]
    if removed:
        writer.write("quarantine", union_all(removed))
    writer.publish()
    rounds = max(r for _, _, r in purged)
    return spark.createDataFrame([(t, n, rounds) for t, n, _ in purged], "table_name string, rows_removed bigint, rounds int")


def adjust_budgets(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    cases: DataFrame,
    target: str,
    as_of: dt.date | str | None = None,
    days: int = 180,
) -> DataFrame:
    """Raise budgets of departments whose staff take part in Open cases opened in the last ``days`` days.

    +150000 below 300000, +100000 strictly between 300000 and 400000, +50000
    otherwise (exactly 300000 included); null stays null. Each matching
    department changes once per run, however many staff or events match: the
    matching departments are a distinct set joined to the department table.
    """
    recent = (
        with_status(cases, OPEN)
        .where(F.col("open_date") >= F.date_sub(as_date(as_of), days))
        .select("case_id")
    )
    people = (
        tables["case_event"].join(recent, "case_id", "left_semi")
        .select(F.explode("participants").alias("personnel_id"))
        .distinct()
    )
    matched = (
        people.join(tables["personnel"].select("personnel_id", "did"), "personnel_id")
        .select("did")
    )
    b = F.col("budget")
    raised = (
        F.when(b < 300000, b + 150000).when((b > 300000) & (b < 400000), b + 100000).otherwise(b + 50000)
    )
    dept = update_where(tables["department"], matched, {"budget": raised}, flag="adjusted")
    writer = SnapshotWriter(spark, target)
    writer.write("department", dept.drop("adjusted"))
    writer.publish()
    changed = dept.select("did", "adjusted")
    return spark.read.parquet(writer.path("department")).join(changed, "did").select("did", "dname", "budget", "adjusted")


ADJUST_BUDGETS_SQL = with_current_cases_sql("""
, matched AS (
  SELECT DISTINCT p.did FROM (SELECT case_id, unnest(participants) AS pid FROM case_event) x
  JOIN current_cases c ON c.case_id = x.case_id AND c.case_status = 'Open'
       AND c.open_date >= DATE '2026-07-01' - INTERVAL 180 DAY
  JOIN personnel p ON p.personnel_id = x.pid)
SELECT d.did, d.dname,
       CAST(CASE WHEN m.did IS NULL THEN d.budget
            WHEN d.budget < 300000 THEN d.budget + 150000
            WHEN d.budget > 300000 AND d.budget < 400000 THEN d.budget + 100000
            ELSE d.budget + 50000 END AS INTEGER) AS budget,
       m.did IS NOT NULL AS adjusted
FROM department d LEFT JOIN matched m ON m.did = d.did
""")

LOAD_CASE_DATABASE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS rows_distinct"
    for t in S.TABLES
)
