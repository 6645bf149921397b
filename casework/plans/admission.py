"""Admission of incoming batches: the write-time rules of the database as batch jobs.

Triggers and constraints checked one row at a time on INSERT. Here a batch is
judged as a whole: every distinct key gets one decision with the first failing
rule's reason, accepted rows are appended to the store and rejected rows go to a
quarantine table. In strict mode any rejection stops the batch before anything
is written. Decisions are joined against the stored tables, never looked up row
by row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework import schema as S
from casework.functions import fold
from casework.functions.cases import OPEN
from casework.operators.ids import apply_defaults, dense_ids
from casework.operators import integrity as I
from casework.operators.integrity import first_failure, union_all
from casework.plans.cases import case_dates, with_current_cases_sql
from casework.sources.snapshots import batch_writer, path_exists, read_batches

DUPLICATE_KEY = "duplicate key"
MISSING_VALUE = "missing required value"
CASE_NOT_FOUND = "case not found"
NOT_OPEN = "Cannot issue warrant for non-Open case."
TOO_LONG = "too long"
NO_ROLE_TABLE = "no role table"
SECOND_ROLE = "Personnel already has another specialized role"


class BatchRejected(RuntimeError):
    """Raised in strict mode when any row of a batch is rejected; nothing was written."""


def one_row_per_key(batch: DataFrame, key: str) -> DataFrame:
    """One row per key with ``_copies``, the number of distinct rows sent under it.

    Exact re-sent copies collapse; a key sent with two different rows keeps one
    of them (the greatest, so the choice is repeatable) and is flagged by
    ``_copies`` > 1.
    """
    others = [c for c in batch.columns if c != key]
    return (
        batch.distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_copies"), F.max(F.struct(*others)).alias("_row"))
        .select(key, "_copies", *[F.col(f"_row.{c}").alias(c) for c in others])
    )


def _known_cases(cases: DataFrame) -> DataFrame:
    return cases.select("case_id", "case_status", F.lit(True).alias("_case_found"))


def _decide(judged: DataFrame, key: str, rules: Sequence[tuple[Column, str]], case_col: str = "case_id") -> DataFrame:
    reason = first_failure(rules)
    return judged.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).withColumn(
        case_col, F.when(F.col("_copies") > 1, F.lit(None).cast("bigint")).otherwise(F.col(case_col))
    )


def judge_warrants(batch: DataFrame, cases: DataFrame) -> DataFrame:
    """Decide every distinct warrant_id of a batch against the current cases.

    Rules in order: duplicate key, missing required value, invalid type, unknown
    case, and the trigger's rule that warrants are issued for Open cases only.
    Expiry before issue is allowed.
    """
    return judge_warrant_rows(one_row_per_key(batch, "warrant_id"), cases)


def judge_warrant_rows(collapsed: DataFrame, cases: DataFrame) -> DataFrame:
    """The warrant rules over one row per warrant_id carrying ``_copies`` (see ``one_row_per_key``)."""
    rows = collapsed.join(_known_cases(cases), "case_id", "left")
    allowed = [t.lower() for t in S.WARRANT_TYPES]
    rules = [
        (F.col("_copies") > 1, DUPLICATE_KEY),
        (
            F.col("warrant_type").isNull() | F.col("issue_date").isNull() | F.col("exp_date").isNull()
            | F.col("case_id").isNull(),
            MISSING_VALUE,
        ),
        (~fold("warrant_type").isin(allowed), "invalid warrant_type"),
        (F.col("_case_found").isNull(), CASE_NOT_FOUND),
        (F.coalesce(F.col("case_status") != OPEN, F.lit(True)), NOT_OPEN),
    ]
    return _decide(rows, "warrant_id", rules)


def judge_evidence(batch: DataFrame, cases: DataFrame) -> DataFrame:
    """Decide every distinct evidence_id of a batch: well-formed and naming a known case (any status)."""
    rows = one_row_per_key(batch, "evidence_id").join(_known_cases(cases), "case_id", "left")
    allowed = [t.lower() for t in S.EVIDENCE_TYPES]
    rules = [
        (F.col("_copies") > 1, DUPLICATE_KEY),
        (F.col("evidence_type").isNull() | F.col("collection_date").isNull(), MISSING_VALUE),
        (~fold("evidence_type").isin(allowed), "invalid evidence_type"),
        (F.char_length("storage_loct") > S.MAX_LENGTHS["evidence_items"]["storage_loct"], TOO_LONG),
        (F.col("_case_found").isNull(), CASE_NOT_FOUND),
    ]
    return _decide(rows, "evidence_id", rules)


def write_admission(
    spark: SparkSession,
    judged: DataFrame,
    key: str,
    columns: Sequence[str],
    target: str,
    store: str,
    strict: bool = False,
    batch_id: str | None = None,
) -> DataFrame:
    """Append accepted rows to the table ``store`` of ``target``, rejected rows with reasons to its quarantine.

    Each call adds a batch beside the earlier ones; rows whose key is stored already
    are not stored again. A batch that is repeated under its ``batch_id`` adds nothing
    and returns its first decisions. In strict mode a single rejection raises before
    anything is written.
    """
    writer = batch_writer(spark, target, batch_id)
    if not path_exists(spark, writer.target):
        judged = judged.select(*columns, "_copies", "accepted", "reason")
        refuse(judged, strict, f"some {key} values failed admission")
        decided = spark.read.parquet(writer.write("decisions", judged))
        accepted, stored = decided.where("accepted").select(*columns), read_batches(spark, target, store)
        if stored is not None:
            accepted = accepted.join(stored.select(key), key, "left_anti")
        writer.write(store, accepted)
        writer.write("quarantine", decided.where(~F.col("accepted")).select(*columns, "reason"))
        writer.publish()
    return spark.read.parquet(writer.path("decisions"))


def refuse(judged: DataFrame, strict: bool, why: str) -> None:
    """In strict mode, raise if any row is rejected."""
    if strict and judged.where(~F.col("accepted")).limit(1).count() > 0:
        raise BatchRejected(f"batch rejected: {why}; nothing was written")


def _with_stored(spark: SparkSession, batch: DataFrame, target: str, store: str, key: str) -> DataFrame:
    """The batch and the stored rows of its keys, so that a key sent anew with other values shows as a duplicate."""
    stored = read_batches(spark, target, store)
    if stored is None:
        return batch
    return batch.unionByName(stored.join(batch.select(key).distinct(), key, "left_semi"))


def admit_warrant_batch(
    spark: SparkSession, batch: DataFrame, cases: DataFrame, target: str, strict: bool = False, batch_id: str | None = None
) -> DataFrame:
    """Admit a warrant batch: (warrant_id, case_id, accepted, reason) per distinct warrant_id."""
    judged = judge_warrants(_with_stored(spark, batch, target, "warrant", "warrant_id"), cases)
    out = write_admission(spark, judged, "warrant_id", S.SCHEMAS["warrant"].fieldNames(), target, "warrant", strict, batch_id)
    return out.select("warrant_id", "case_id", "accepted", "reason")


def admit_evidence_batch(
    spark: SparkSession, batch: DataFrame, cases: DataFrame, target: str, strict: bool = False, batch_id: str | None = None
) -> DataFrame:
    """Admit an evidence batch: (evidence_id, case_id, accepted, reason) per distinct evidence_id."""
    judged = judge_evidence(_with_stored(spark, batch, target, "evidence_items", "evidence_id"), cases)
    out = write_admission(
        spark, judged, "evidence_id", S.SCHEMAS["evidence_items"].fieldNames(), target, "evidence_items", strict, batch_id
    )
    return out.select("evidence_id", "case_id", "accepted", "reason")


_ADMIT_SQL = """
, b AS (SELECT {key}, count(*) AS n, max(case_id) AS case_id, {cols} FROM (SELECT DISTINCT * FROM {table}) d GROUP BY {key})
SELECT b.{key}, CASE WHEN b.n > 1 THEN NULL ELSE b.case_id END AS case_id,
       ({reason}) IS NULL AS accepted, {reason} AS reason
FROM b LEFT JOIN current_cases c ON c.case_id = b.case_id
"""

ADMIT_WARRANT_BATCH_SQL = with_current_cases_sql(_ADMIT_SQL.format(
    key="warrant_id",
    table="warrant",
    cols="max(warrant_type) AS warrant_type, max(issue_date) AS issue_date, max(exp_date) AS exp_date",
    reason="""CASE WHEN b.n > 1 THEN 'duplicate key'
      WHEN b.warrant_type IS NULL OR b.issue_date IS NULL OR b.exp_date IS NULL OR b.case_id IS NULL
        THEN 'missing required value'
      WHEN lower(trim(b.warrant_type)) NOT IN ('search', 'arrest', 'seizure', 'detention', 'surveillance',
        'tracking', 'wiretap', 'subpoena', 'device search', 'data access') THEN 'invalid warrant_type'
      WHEN c.case_id IS NULL THEN 'case not found'
      WHEN c.case_status IS DISTINCT FROM 'Open' THEN 'Cannot issue warrant for non-Open case.' END""",
))

ADMIT_EVIDENCE_BATCH_SQL = with_current_cases_sql(_ADMIT_SQL.format(
    key="evidence_id",
    table="evidence_items",
    cols="max(evidence_type) AS evidence_type, max(collection_date) AS collection_date, max(storage_loct) AS storage_loct",
    reason="""CASE WHEN b.n > 1 THEN 'duplicate key'
      WHEN b.evidence_type IS NULL OR b.collection_date IS NULL THEN 'missing required value'
      WHEN lower(trim(b.evidence_type)) NOT IN ('weapon', 'digital file', 'biological sample', 'physical', 'chemical')
        THEN 'invalid evidence_type'
      WHEN length(b.storage_loct) > 50 THEN 'too long'
      WHEN c.case_id IS NULL THEN 'case not found' END""",
))

ROLE_TABLES = {
    "detective": ("detectives", "handler_id"),
    "forensic_analyst": ("forensic_analyst", "analyst_id"),
    "administrative_staff": ("administrative_staff", "staff_id"),
}


def judge_roles(batch: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Decide each distinct (person, role) pair of a batch.

    A pair is rejected when the person stands in another role's table (``held``:
    personnel_id, role), or else when the batch gives them several roles.
    """
    pairs = batch.select("personnel_id", fold("role").alias("role")).distinct()
    per_person = pairs.groupBy("personnel_id").agg(F.count(F.lit(1)).alias("_roles"))
    judged = pairs.join(per_person, "personnel_id").withColumn("accepted", F.col("_roles") == 1)
    if held is not None:
        stored = held.groupBy("personnel_id").agg(F.min("role").alias("_held"))
        judged = judged.join(stored, "personnel_id", "left").withColumn(
            "accepted", F.when(F.col("_held").isNull(), F.col("accepted")).otherwise(F.col("_held").eqNullSafe(F.col("role")))
        )
    return judged.withColumn("reason", F.when(~F.col("accepted"), F.lit(SECOND_ROLE))).select(
        "personnel_id", "role", "accepted", "reason"
    )


def held_roles(spark: SparkSession, target: str) -> DataFrame | None:
    """Who stands in which role table of the store: ``personnel_id``, ``role``; None for an empty store."""
    tables = [(role, read_batches(spark, target, table)) for role, (table, _) in ROLE_TABLES.items()]
    rows = [t.select("personnel_id", F.lit(role).alias("role")) for role, t in tables if t is not None]
    return union_all(rows) if rows else None


def by_role_table(rows: DataFrame) -> dict[str, DataFrame]:
    """Role assignments (personnel_id, folded role, role_no, oversee_did) as rows of each role's own table."""
    tables = {}
    for role, (table, id_col) in ROLE_TABLES.items():
        cols = [F.col("personnel_id"), F.col("role_no").alias(id_col)]
        if role == "administrative_staff":
            cols.append(F.col("oversee_did"))
        tables[table] = rows.where(F.col("role") == role).select(*cols).distinct()
    return tables


def admit_role_batch(
    spark: SparkSession, batch: DataFrame, target: str, strict: bool = False, batch_id: str | None = None
) -> DataFrame:
    """Admit specialised-role assignments into the detective, analyst and administrator tables of ``target``.

    Each accepted pair is appended once to its role's table, carrying the role
    number under that table's id name (and the overseen department for
    administrators), unless it stands there already. Rejected pairs go to the
    quarantine with their reason, and so do pairs whose role has no table.
    """
    writer = batch_writer(spark, target, batch_id)
    if path_exists(spark, writer.target):
        return spark.read.parquet(writer.path("decisions"))
    held = held_roles(spark, target)
    judged = judge_roles(batch, held)
    refuse(judged, strict, "some staff would hold a second specialised role")
    decisions = spark.read.parquet(writer.write("decisions", judged))
    new = decisions.where("accepted").select("personnel_id", "role")
    if held is not None:
        new = new.join(held, ["personnel_id", "role"], "left_anti")
    rows = batch.select("personnel_id", fold("role").alias("role"), "role_no", "oversee_did")
    rows = rows.join(new, ["personnel_id", "role"], "left_semi")
    for table, of_role in by_role_table(rows).items():
        writer.write(table, of_role)
    no_table = F.coalesce(~F.col("role").isin(list(ROLE_TABLES)), F.lit(True))
    left_out = decisions.where(~F.col("accepted") | no_table)
    writer.write("quarantine", left_out.withColumn("reason", F.coalesce("reason", F.lit(NO_ROLE_TABLE))))
    writer.publish()
    return spark.read.parquet(writer.path("decisions"))


def admit_roles_to_store(spark: SparkSession, staff_role: DataFrame, target: str) -> DataFrame:
    """Fill empty role tables one role after the other; whoever stands in an earlier table is turned away.

    Administrators come first, then analysts, then detectives. Other roles have no
    table and are rejected. One row per distinct person and role.
    """
    role = fold("role")
    decisions = [
        admit_role_batch(spark, staff_role.where(role == name), target, batch_id=name)
        for name in ("administrative_staff", "forensic_analyst", "detective")
    ]
    others = staff_role.where(F.coalesce(~role.isin(list(ROLE_TABLES)), F.lit(True)))
    others = others.select("personnel_id", role.alias("role"), F.lit(False).alias("accepted"), F.lit(NO_ROLE_TABLE).alias("reason"))
    writer = batch_writer(spark, target, "other")
    writer.write("quarantine", others.distinct())
    writer.publish()
    return union_all([*decisions, spark.read.parquet(writer.path("quarantine"))])


ADMIT_ROLES_TO_STORE_SQL = """
WITH pairs AS (SELECT DISTINCT personnel_id, lower(trim(role)) AS role FROM staff_role),
ranked AS (SELECT *, CASE role WHEN 'administrative_staff' THEN 1 WHEN 'forensic_analyst' THEN 2 WHEN 'detective' THEN 3 END AS turn
           FROM pairs),
judged AS (SELECT personnel_id, role,
       CASE WHEN turn IS NULL THEN 'no role table'
            WHEN turn > min(turn) OVER (PARTITION BY personnel_id) THEN 'Personnel already has another specialized role' END AS reason
           FROM ranked)
SELECT personnel_id, role, reason IS NULL AS accepted, reason FROM judged
"""


ADMIT_ROLE_BATCH_SQL = """
WITH pairs AS (SELECT DISTINCT personnel_id, lower(trim(role)) AS role FROM staff_role),
n AS (SELECT personnel_id, count(*) AS k FROM pairs GROUP BY personnel_id)
SELECT p.personnel_id, p.role, n.k = 1 AS accepted,
       CASE WHEN n.k > 1 THEN 'Personnel already has another specialized role' END AS reason
FROM pairs p JOIN n ON n.personnel_id = p.personnel_id
"""


def assign_event_ids(case_event: DataFrame, start_id: int = 1) -> DataFrame:
    """New dense ids for a batch of events, in (recorded_at, case_id, old id) order from ``start_id``."""
    order = ["recorded_at", "case_id", "case_event_id"]
    numbered = dense_ids(case_event.distinct().select(*order), order, "new_id", start_id)
    return numbered.select("case_event_id", "new_id")


ASSIGN_EVENT_IDS_SQL = """
SELECT case_event_id, row_number() OVER (ORDER BY recorded_at, case_id, case_event_id) AS new_id
FROM (SELECT DISTINCT * FROM case_event) e
"""


def apply_clearance_default(personnel: DataFrame) -> DataFrame:
    """Two staff batches, one omitting clearance_lvl (filled with 4) and one giving it (kept, nulls too)."""
    omitted = apply_defaults(personnel.drop("clearance_lvl"), S.DEFAULTS["personnel"])
    given = apply_defaults(personnel, S.DEFAULTS["personnel"])
    return omitted.select(F.lit("omitted").alias("batch"), "personnel_id", "clearance_lvl").unionByName(
        given.select(F.lit("given").alias("batch"), "personnel_id", "clearance_lvl")
    )


APPLY_CLEARANCE_DEFAULT_SQL = """
SELECT 'omitted' AS batch, personnel_id, 4 AS clearance_lvl FROM personnel
UNION ALL
SELECT 'given', personnel_id, clearance_lvl FROM personnel
"""


def _key_parts(df: DataFrame, key: Sequence[str]) -> list[Column]:
    return [
        (fold(c) if df.schema[c].dataType.simpleString() == "string" else F.col(c)).alias(f"_k{i}")
        for i, c in enumerate(key)
    ]


def judge_batch(batch: DataFrame, table: str, stored: Mapping[str, DataFrame]) -> DataFrame:
    """Every distinct row of a batch for ``table`` with ``reasons``, the constraints it breaks.

    Row rules come from the schema spec (required columns, lengths, value lists,
    ranges, times). Warrants also need an Open case, and nobody gets a second
    specialised role. Keys: a row whose key (text folded) already exists in the
    stored table, or that is not the first by its own column order of the rows that
    pass all other rules, gets 'duplicate <key>'; the first is found by a ``min`` per
    key, so a hot key is reduced map-side. References: 'unknown <column>' when the id
    exists neither in the stored target nor, for self-references, in the batch.
    """
    rows = batch.distinct()
    columns = rows.columns
    reasons = I.row_reasons(
        rows,
        required=S.REQUIRED.get(table, ()),
        max_lengths=S.MAX_LENGTHS.get(table, {}),
        value_lists={c: v for (t, c), v in S.VALUE_LISTS.items() if t == table},
        ranges={c: r for (t, c), r in S.RANGES.items() if t == table},
        time_columns=S.TIME_COLUMNS.get(table, ()),
    )
    judged = rows.withColumn("_reasons", reasons)
    for n, ref in enumerate(r for r in S.REFERENCES if r.table == table):
        known = stored[ref.target].select(F.col(ref.target_column).alias("_id"))
        if ref.target == table:
            known = known.unionByName(rows.select(F.col(ref.target_column).alias("_id")))
        known = known.where(F.col("_id").isNotNull()).distinct()
        if ref.is_list:
            missing = (
                judged.select(F.explode(ref.column).alias("_id")).distinct().join(known, "_id", "left_anti")
                .withColumn("_miss", F.lit(True))
            )
            bad_rows = (
                judged.select(*columns, F.explode(ref.column).alias("_id")).join(missing, "_id")
                .select(*[F.col(c).alias(f"_r_{c}") for c in columns]).distinct().withColumn(f"_bad{n}", F.lit(True))
            )
            same_row = [judged[c].eqNullSafe(bad_rows[f"_r_{c}"]) for c in columns]
            judged = judged.join(bad_rows, same_row, "left")
        else:
            missing = (
                judged.select(F.col(ref.column).alias("_id")).where(F.col("_id").isNotNull()).distinct()
                .join(known, "_id", "left_anti").withColumn(f"_bad{n}", F.lit(True))
            )
            judged = judged.join(missing.withColumnRenamed("_id", ref.column), ref.column, "left")
        judged = judged.withColumn(
            "_reasons",
            F.when(F.col(f"_bad{n}").isNotNull(), F.concat("_reasons", F.array(F.lit(f"unknown {ref.column}"))))
            .otherwise(F.col("_reasons")),
        ).select(*columns, "_reasons")
    if table == "warrant":
        cases = case_dates(stored["case_record"]).select("case_id", (F.col("case_status") == OPEN).alias("_open"))
        judged = judged.join(cases, "case_id", "left").withColumn(
            "_reasons", F.when(F.col("_open"), F.col("_reasons")).otherwise(F.concat("_reasons", F.array(F.lit(NOT_OPEN))))
        ).select(*columns, "_reasons")
    if table == "staff_role":
        held = stored[table].select("personnel_id", fold("role").alias("role")).distinct()
        second = judge_roles(rows, held).where(~F.col("accepted")).select(F.col("personnel_id").alias("_person"), F.col("role").alias("_role"), "reason")
        same = F.col("personnel_id").eqNullSafe(F.col("_person")) & fold("role").eqNullSafe(F.col("_role"))
        judged = judged.join(second, same, "left").withColumn(
            "_reasons", F.concat("_reasons", F.array_compact(F.array("reason")))
        ).select(*columns, "_reasons")
    for n, key in enumerate(S.UNIQUE_KEYS.get(table, ())):
        names = [f"_k{i}" for i in range(len(key))]
        keyed = judged.select(*columns, "_reasons", *_key_parts(judged, key))
        first = keyed.groupBy(*names).agg(
            F.min(F.when(F.size("_reasons") == 0, F.struct(*columns))).alias(f"_first{n}")
        )
        taken = stored[table].select(*_key_parts(stored[table], key)).distinct().withColumn(f"_taken{n}", F.lit(True))
        keyed = keyed.join(first, names, "left").join(taken, names, "left")
        nonnull = F.lit(True)
        for name in names:
            nonnull = nonnull & F.col(name).isNotNull()
        clash = nonnull & (F.col(f"_taken{n}").isNotNull() | F.coalesce(F.struct(*columns) != F.col(f"_first{n}"), F.lit(False)))
        judged = keyed.withColumn(
            "_reasons",
            F.when(clash, F.concat("_reasons", F.array(F.lit(f"duplicate {','.join(key)}")))).otherwise(F.col("_reasons")),
        ).select(*columns, "_reasons")
    return judged.select(*columns, F.array_sort("_reasons").alias("reasons"), (F.size("_reasons") == 0).alias("accepted"))


def complete_batch(batch: DataFrame, table: str, stored: DataFrame) -> DataFrame:
    """Add what an insert may leave out: defaulted columns, and the id, numbered on from the greatest stored one."""
    batch = apply_defaults(batch, S.DEFAULTS.get(table, {}))
    key = S.UNIQUE_KEYS[table][0]
    if len(key) > 1 or key[0] in batch.columns:
        return batch
    start = (stored.agg(F.max(key[0])).first()[0] or 0) + 1
    return dense_ids(batch, batch.columns, key[0], start).select(*stored.columns)


def insert_batch(
    spark: SparkSession,
    stored: Mapping[str, DataFrame],
    table: str,
    batch: DataFrame,
    target: str,
    strict: bool = False,
    batch_id: str | None = None,
) -> DataFrame:
    """A constrained multi-row INSERT: judge the batch against ``stored`` and append its good rows to ``target``.

    Strict mode is the database's behaviour: one bad row fails the statement and
    nothing is written. Otherwise bad rows go to a quarantine table with their
    reasons. The rows stored earlier are not written again; ``read_batches`` gives
    those appended so far. Returns the judged rows.
    """
    writer = batch_writer(spark, target, batch_id)
    if not path_exists(spark, writer.target):
        judged = judge_batch(complete_batch(batch, table, stored[table]), table, stored)
        refuse(judged, strict, f"some rows break the constraints of {table}")
        judged = spark.read.parquet(writer.write("judged", judged))
        writer.write(table, judged.where("accepted").select(*stored[table].columns))
        writer.write("quarantine", judged.where(~F.col("accepted")))
        writer.publish()
    return spark.read.parquet(writer.path("judged"))


def admit_lab_analysis_batch(
    spark: SparkSession, tables: Mapping[str, DataFrame], target: str, strict: bool = False
) -> DataFrame:
    """The stored analyses inserted as one batch into an empty analysis table, against the other tables."""
    stored = dict(tables)
    stored["lab_analysis"] = tables["lab_analysis"].limit(0)
    judged = insert_batch(spark, stored, "lab_analysis", tables["lab_analysis"], target, strict)
    return judged.select("analysis_id", "accepted", "reasons")


ADMIT_LAB_ANALYSIS_BATCH_SQL = """
WITH b AS (SELECT DISTINCT * FROM lab_analysis),
rules AS (
  SELECT b.*, (analysis_id, evidence_id, case_id, personnel_id, technique_used, analysis_date, findings) AS r, list_filter([
    CASE WHEN b.analysis_id IS NULL THEN 'missing analysis_id' END,
    CASE WHEN b.analysis_date IS NULL THEN 'missing analysis_date' END,
    CASE WHEN b.personnel_id IS NULL THEN 'missing personnel_id' END,
    CASE WHEN b.case_id IS NULL THEN 'missing case_id' END,
    CASE WHEN b.evidence_id IS NULL THEN 'missing evidence_id' END,
    CASE WHEN length(b.technique_used) > 30 THEN 'too long technique_used' END,
    CASE WHEN length(b.findings) > 100 THEN 'too long findings' END,
    CASE WHEN lower(trim(b.technique_used)) NOT IN ('dna profiling', 'blood typing', 'fingerprint comparison',
      'footprint analysis', 'drug testing', 'bullet comparison', 'firearm examination', 'toxicology test',
      'explosive residue', 'gunshot residue', 'computer forensics', 'network analysis', 'trace detection',
      'evidence preservation', 'scene reconstruction') THEN 'invalid technique_used' END,
    CASE WHEN b.case_id IS NOT NULL AND b.case_id NOT IN (SELECT case_id FROM case_record WHERE case_id IS NOT NULL)
      THEN 'unknown case_id' END,
    CASE WHEN b.evidence_id IS NOT NULL
      AND b.evidence_id NOT IN (SELECT evidence_id FROM evidence_items WHERE evidence_id IS NOT NULL)
      THEN 'unknown evidence_id' END,
    CASE WHEN b.personnel_id IS NOT NULL
      AND b.personnel_id NOT IN (SELECT personnel_id FROM personnel WHERE personnel_id IS NOT NULL)
      THEN 'unknown personnel_id' END], lambda x: x IS NOT NULL) AS broken
  FROM b),
by_id AS (SELECT analysis_id, min(r) AS first_r FROM rules WHERE len(broken) = 0 GROUP BY analysis_id),
once AS (
  SELECT rules.* EXCLUDE (broken),
         CASE WHEN r <> first_r THEN list_append(broken, 'duplicate analysis_id') ELSE broken END AS broken
  FROM rules LEFT JOIN by_id USING (analysis_id)),
by_item AS (
  SELECT personnel_id, evidence_id, case_id, min(r) AS first_r FROM once WHERE len(broken) = 0
  GROUP BY personnel_id, evidence_id, case_id)
SELECT analysis_id, len(broken) = 0 AND (first_r IS NULL OR r = first_r) AS accepted,
       list_sort(CASE WHEN r <> first_r THEN list_append(broken, 'duplicate personnel_id,evidence_id,case_id')
                      ELSE broken END) AS reasons
FROM once LEFT JOIN by_item USING (personnel_id, evidence_id, case_id)
"""
