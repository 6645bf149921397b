"""Integrity audits over the whole database, and the nightly run that publishes them all."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework import schema as S
from casework.functions import fold
from casework.operators import integrity as I
from casework.plans.cases import with_current_cases_sql
from casework.sources.snapshots import SnapshotWriter, in_parallel


def _row_level(tables: Mapping[str, DataFrame], checks: tuple[str, ...]) -> DataFrame:
    """Row-level violations of the chosen checks, one scan per table."""
    parts = []
    for t in S.TABLES:
        spec = {
            "required": S.REQUIRED.get(t, ()) if I.NOT_NULL in checks else (),
            "max_lengths": S.MAX_LENGTHS.get(t, {}) if I.TYPES in checks else {},
            "time_columns": S.TIME_COLUMNS.get(t, ()) if I.TYPES in checks else (),
            "value_lists": {c: v for (tt, c), v in S.VALUE_LISTS.items() if tt == t} if I.RULES in checks else {},
            "ranges": {c: r for (tt, c), r in S.RANGES.items() if tt == t} if I.RULES in checks else {},
        }
        if any(spec.values()):
            parts.append(I.row_violations(tables[t], t, S.row_id_column(t), **spec))
    return I.union_all(parts)


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every null in a column the schema declares required or part of a primary key."""
    return _row_level(tables, (I.NOT_NULL,)).select("table_name", "row_id", "column_name")


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key values shared by two or more distinct rows, over every primary key and UNIQUE constraint."""
    return I.check_unique(tables, S.UNIQUE_KEYS)


def check_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Text longer than its declared length, and custody times that are not valid times of day."""
    return _row_level(tables, (I.TYPES,)).select("table_name", "row_id", "column_name", "value")


def check_rules(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Values outside the CHECK constraints' lists and ranges; nulls pass."""
    return _row_level(tables, (I.RULES,)).select("table_name", "row_id", "column_name", "value")


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """References to ids that do not exist, over every foreign key and staff list."""
    return I.reference_violations(tables, S.REFERENCES, {r.table: S.row_id_column(r.table) for r in S.REFERENCES})


def case_link_mismatches(
    evidence_items: DataFrame, lab_analysis: DataFrame, chain_of_custody: DataFrame
) -> DataFrame:
    """Analyses and custody links whose case differs from every case their item is recorded under.

    Rows naming an item that exists nowhere are orphans, reported by the
    foreign-key check instead.
    """
    pairs = evidence_items.select("evidence_id", "case_id").distinct()
    item_case = pairs.groupBy("evidence_id").agg(F.min("case_id").alias("item_case_id"))

    def audit(df: DataFrame, table: str, row_id: str) -> DataFrame:
        links = df.select(F.col(row_id).alias("row_id"), "evidence_id", "case_id").where(
            F.col("evidence_id").isNotNull() & F.col("case_id").isNotNull()
        )
        return (
            links.join(pairs, ["evidence_id", "case_id"], "left_anti")
            .join(item_case, "evidence_id")
            .select(F.lit(table).alias("table_name"), "row_id", "evidence_id", "case_id", "item_case_id")
            .distinct()
        )

    return audit(lab_analysis, "lab_analysis", "analysis_id").unionByName(
        audit(chain_of_custody, "chain_of_custody", "custody_id")
    )


CASE_LINK_MISMATCHES_SQL = """
WITH pairs AS (SELECT DISTINCT evidence_id, case_id FROM evidence_items),
item_case AS (SELECT evidence_id, min(case_id) AS item_case_id FROM pairs GROUP BY evidence_id),
links AS (SELECT 'lab_analysis' AS table_name, analysis_id AS row_id, evidence_id, case_id FROM lab_analysis
          UNION ALL SELECT 'chain_of_custody', custody_id, evidence_id, case_id FROM chain_of_custody)
SELECT DISTINCT l.table_name, l.row_id, l.evidence_id, l.case_id, i.item_case_id
FROM links l JOIN item_case i ON i.evidence_id = l.evidence_id
WHERE l.evidence_id IS NOT NULL AND l.case_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.evidence_id = l.evidence_id AND p.case_id = l.case_id)
"""


def role_conflicts(staff_role: DataFrame) -> DataFrame:
    """Staff holding two or more distinct specialised roles, which must be disjoint."""
    return (
        staff_role.groupBy("personnel_id")
        .agg(F.array_sort(F.collect_set(fold("role"))).alias("roles"))
        .select("personnel_id", "roles", F.size("roles").cast("bigint").alias("n_roles"))
        .where(F.col("n_roles") >= 2)
    )


ROLE_CONFLICTS_SQL = """
SELECT personnel_id, list_sort(list(DISTINCT lower(trim(role)))) AS roles, count(DISTINCT lower(trim(role))) AS n_roles
FROM staff_role WHERE role IS NOT NULL GROUP BY personnel_id HAVING count(DISTINCT lower(trim(role))) >= 2
"""


def date_order_anomalies(cases: DataFrame, warrant: DataFrame, personnel: DataFrame) -> DataFrame:
    """Rows whose dates run backwards: closes before opens, expiries before issue, leaving before starting."""

    def backwards(df: DataFrame, table: str, row_id: str, first: str, second: str) -> DataFrame:
        return (
            df.where(F.col(second) < F.col(first))
            .select(
                F.lit(table).alias("table_name"),
                F.col(row_id).alias("row_id"),
                F.col(first).alias("first_date"),
                F.col(second).alias("second_date"),
            )
            .distinct()
            .withColumn("days", F.datediff("second_date", "first_date"))
        )

    return (
        backwards(cases, "case_record", "case_id", "open_date", "close_date")
        .unionByName(backwards(warrant, "warrant", "warrant_id", "issue_date", "exp_date"))
        .unionByName(backwards(personnel, "personnel", "personnel_id", "start_date", "end_date"))
    )


DATE_ORDER_ANOMALIES_SQL = with_current_cases_sql("""
SELECT 'case_record' AS table_name, case_id AS row_id, open_date AS first_date, close_date AS second_date,
       CAST(date_diff('day', open_date, close_date) AS INTEGER) AS days
FROM current_cases WHERE close_date < open_date
UNION
SELECT 'warrant', warrant_id, issue_date, exp_date, CAST(date_diff('day', issue_date, exp_date) AS INTEGER)
FROM warrant WHERE exp_date < issue_date
UNION
SELECT 'personnel', personnel_id, start_date, end_date, CAST(date_diff('day', start_date, end_date) AS INTEGER)
FROM personnel WHERE end_date < start_date
""")

NIGHTLY_CHECKS = (
    "check_not_null",
    "check_unique",
    "check_types",
    "check_rules",
    "check_foreign_keys",
    "case_link_mismatches",
    "role_conflicts",
)


def all_checks(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Every integrity check over a database, each yielding violation rows with a table_name."""
    return {
        "check_not_null": check_not_null(tables),
        "check_unique": check_unique(tables),
        "check_types": check_types(tables),
        "check_rules": check_rules(tables),
        "check_foreign_keys": check_foreign_keys(tables),
        "case_link_mismatches": case_link_mismatches(
            tables["evidence_items"], tables["lab_analysis"], tables["chain_of_custody"]
        ),
        "role_conflicts": role_conflicts(tables["staff_role"]).select(
            F.lit("staff_role").alias("table_name"), "*"
        ),
    }


ROW_LEVEL_CHECKS = (I.NOT_NULL, I.TYPES, I.RULES)
_CHECK_COLUMNS = {
    I.NOT_NULL: ("table_name", "row_id", "column_name"),
    I.TYPES: ("table_name", "row_id", "column_name", "value"),
    I.RULES: ("table_name", "row_id", "column_name", "value"),
}


def nightly_integrity_run(spark: SparkSession, tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Run every check, write each check's violations to its own table, then a summary.

    The three row-level checks share one scan per table: their violations are
    written once, and each check's table is split from that small output. The
    other checks run as concurrent jobs. Each check's rows are counted per
    table while they are written, so no check is computed twice. All outputs
    are published together under ``target``.
    """
    writer = SnapshotWriter(spark, target)
    per_table = {t: F.count(F.when(F.col("table_name") == t, 1)) for t in S.TABLES}
    checks = all_checks(tables)
    row_level = spark.read.parquet(writer.write("_row_level", _row_level(tables, ROW_LEVEL_CHECKS)))
    for name in ROW_LEVEL_CHECKS:
        checks[name] = row_level.where(F.col("check_name") == name).select(*_CHECK_COLUMNS[name])
    counted = in_parallel([lambda n=n: writer.write_counted(n, checks[n], per_table) for n in NIGHTLY_CHECKS])
    summary = [(name, t, n) for name, counts in zip(NIGHTLY_CHECKS, counted) for t, n in counts.items() if n]
    schema = "check_name string, table_name string, violations bigint"
    writer.write("summary", spark.createDataFrame(summary, schema).coalesce(1))
    writer.publish()
    return spark.read.parquet(writer.path("summary"))


def _sql_text(table: str, col: str) -> str:
    dtype = S.SCHEMAS[table][col].dataType.simpleString()
    return col if dtype == "string" else f"CAST({col} AS VARCHAR)"


def _not_null_sql() -> str:
    parts = []
    for t, cols in S.REQUIRED.items():
        rid = S.row_id_column(t)
        for c in cols:
            parts.append(f"SELECT '{t}' AS table_name, {rid} AS row_id, '{c}' AS column_name FROM {t} WHERE {c} IS NULL")
    return "\nUNION\n".join(parts)


def key_sql(table: str, key: tuple[str, ...]) -> list[str]:
    """The parts of a key as they are compared: text without regard to case and outer spaces."""
    return [f"lower(trim({c}))" if S.SCHEMAS[table][c].dataType.simpleString() == "string" else c for c in key]


def list_sql_values(allowed: tuple[str, ...]) -> str:
    return ", ".join("'" + a.lower() + "'" for a in allowed)


def _unique_sql() -> str:
    parts = []
    for t, keys in S.UNIQUE_KEYS.items():
        for key in keys:
            exprs = key_sql(t, key)
            value = " || '|' || ".join(f"CAST({e} AS VARCHAR)" for e in exprs)
            nonnull = " AND ".join(f"{e} IS NOT NULL" for e in exprs)
            parts.append(
                f"SELECT '{t}' AS table_name, '{','.join(key)}' AS key_columns, {value} AS key_value, count(*) AS n_rows "
                f"FROM (SELECT DISTINCT * FROM {t}) d WHERE {nonnull} GROUP BY {', '.join(exprs)} HAVING count(*) > 1"
            )
    return "\nUNION ALL\n".join(parts)


def _types_sql() -> str:
    parts = []
    for t, limits in S.MAX_LENGTHS.items():
        rid = S.row_id_column(t)
        for c, n in limits.items():
            if S.SCHEMAS[t][c].dataType.simpleString().startswith("array"):
                parts.append(
                    f"SELECT '{t}' AS table_name, row_id, '{c}' AS column_name, value FROM "
                    f"(SELECT {rid} AS row_id, unnest({c}) AS value FROM {t}) x WHERE length(value) > {n}"
                )
            else:
                parts.append(
                    f"SELECT '{t}' AS table_name, {rid} AS row_id, '{c}' AS column_name, {c} AS value "
                    f"FROM {t} WHERE length({c}) > {n}"
                )
    for t, cols in S.TIME_COLUMNS.items():
        rid = S.row_id_column(t)
        for c in cols:
            parts.append(
                f"SELECT '{t}', {rid}, '{c}', {c} FROM {t} WHERE {c} IS NOT NULL "
                f"AND NOT regexp_full_match({c}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"
            )
    return "\nUNION\n".join(parts)


def _rules_sql() -> str:
    parts = []
    for (t, c), allowed in S.VALUE_LISTS.items():
        rid = S.row_id_column(t)
        values = list_sql_values(allowed)
        parts.append(
            f"SELECT '{t}' AS table_name, {rid} AS row_id, '{c}' AS column_name, {c} AS value FROM {t} "
            f"WHERE {c} IS NOT NULL AND lower(trim({c})) NOT IN ({values})"
        )
    for (t, c), (low, high, strict) in S.RANGES.items():
        rid = S.row_id_column(t)
        conds = []
        if low is not None:
            conds.append(f"{c} {'<=' if strict else '<'} {low}")
        if high is not None:
            conds.append(f"{c} > {high}")
        parts.append(
            f"SELECT '{t}', {rid}, '{c}', {_sql_text(t, c)} FROM {t} WHERE {c} IS NOT NULL AND ({' OR '.join(conds)})"
        )
    return "\nUNION\n".join(parts)


def _foreign_keys_sql() -> str:
    parts = []
    for r in S.REFERENCES:
        rid = S.row_id_column(r.table)
        src = (
            f"(SELECT {rid} AS row_id, unnest({r.column}) AS ref FROM {r.table})"
            if r.is_list
            else f"(SELECT {rid} AS row_id, {r.column} AS ref FROM {r.table})"
        )
        parts.append(
            f"SELECT '{r.table}' AS table_name, '{r.column}' AS column_name, row_id, ref AS missing_id FROM {src} x "
            f"WHERE ref IS NOT NULL AND ref NOT IN (SELECT {r.target_column} FROM {r.target} "
            f"WHERE {r.target_column} IS NOT NULL)"
        )
    return "\nUNION\n".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_UNIQUE_SQL = _unique_sql()
CHECK_TYPES_SQL = _types_sql()
CHECK_RULES_SQL = _rules_sql()
CHECK_FOREIGN_KEYS_SQL = _foreign_keys_sql()

NIGHTLY_INTEGRITY_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, table_name, count(*) AS violations FROM ({sql}) v GROUP BY table_name"
    for name, sql in (
        ("check_not_null", CHECK_NOT_NULL_SQL),
        ("check_unique", CHECK_UNIQUE_SQL),
        ("check_types", CHECK_TYPES_SQL),
        ("check_rules", CHECK_RULES_SQL),
        ("check_foreign_keys", CHECK_FOREIGN_KEYS_SQL),
        ("case_link_mismatches", CASE_LINK_MISMATCHES_SQL),
        ("role_conflicts", "SELECT 'staff_role' AS table_name, * FROM (" + ROLE_CONFLICTS_SQL + ") r"),
    )
)
