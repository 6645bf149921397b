"""Loading a whole database into empty tables that enforce every declared constraint.

Tables are judged in the order of their references, so that a row needs parents that
were admitted themselves, not merely sent. Of rows that share a key the first one
that is valid stays.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework import schema as S
from casework.functions import fold
from casework.functions.times import is_time_of_day
from casework.operators.cascade import dependency_order, remove_list_elements
from casework.operators.integrity import union_all
from casework.plans.admission import BatchRejected
from casework.plans.audits import key_sql, list_sql_values
from casework.plans.cases import CURRENT_CASES_SQL
from casework.sources.snapshots import SnapshotWriter, in_parallel, stored

MISSING, TYPE, RULE = "missing value", "wrong type", "rule broken"
REFERENCE, DUPLICATE, ADMITTED = "missing reference", "duplicate key", "admitted"


def _any(conditions: list[Column]) -> Column:
    found = F.lit(False)
    for condition in conditions:
        found = found | F.coalesce(condition, F.lit(False))
    return found


def _row_fault(table: str) -> Column:
    """What is wrong with a row by itself: the first of MISSING, TYPE and RULE, or null."""
    fields = S.SCHEMAS[table]
    too_long = [
        F.char_length(c) > n for c, n in S.MAX_LENGTHS.get(table, {}).items() if fields[c].dataType.simpleString() == "string"
    ]
    outside = [~fold(c).isin([v.lower() for v in allowed]) for (t, c), allowed in S.VALUE_LISTS.items() if t == table]
    for (t, c), (low, high, strict) in S.RANGES.items():
        if t == table:
            outside += [F.col(c) <= low if strict else F.col(c) < low] if low is not None else []
            outside += [F.col(c) > high] if high is not None else []
    return (
        F.when(_any([F.col(c).isNull() for c in S.REQUIRED.get(table, ())]), MISSING)
        .when(_any(too_long + [~is_time_of_day(c) for c in S.TIME_COLUMNS.get(table, ())]), TYPE)
        .when(_any(outside), RULE)
    )


def _ids_held(judged: DataFrame, column: str) -> DataFrame:
    """The ids in ``column`` of the admitted rows, as ``_id``."""
    return judged.where(F.col("outcome") == ADMITTED).select(F.col(f"row.{column}").alias("_id"))


def _late_rows(good: DataFrame, lost: DataFrame | None, table: str, key: tuple[str, ...]) -> DataFrame:
    """The ``_row`` of each row in ``good``, but not in ``lost``, that shares ``key`` with an earlier one.

    Most keys are held by one row, so keys are counted first, and only rows of the others
    are compared whole. The earliest row of a key is found by a ``min``, so one key may
    hold any share of the rows.
    """
    parts = [fold(F.col(f"row.{c}")) if S.SCHEMAS[table][c].dataType.simpleString() == "string" else F.col(f"row.{c}") for c in key]
    keyed = good.where(~_any([p.isNull() for p in parts])).select("_row", F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)]).alias("_key"))
    keyed = keyed if lost is None else keyed.join(lost, "_row", "left_anti")
    shared = keyed.groupBy("_key").agg(F.count("*").alias("_rows")).where("_rows > 1").select("_key")
    rivals = good.select("_row", "row").join(stored(keyed.join(shared, "_key"), f"rivals_{table}"), "_row")
    first = rivals.groupBy("_key").agg(F.min("row").alias("_first"))
    return rivals.join(first, "_key").where(F.col("row") != F.col("_first")).select("_row")


def _judge(rows: DataFrame, table: str, judged: Mapping[str, DataFrame]) -> DataFrame:
    """Every distinct row of ``table`` as ``row`` with its number ``_row`` and its ``outcome``; ``judged`` has the tables it refers to.

    Whole rows are shuffled once, to find the distinct ones. References and keys are then
    checked on row numbers and the columns concerned.
    """
    sent = rows.distinct().select(F.struct("*").alias("row"), _row_fault(table).alias("fault"))
    sent = stored(sent.withColumn("_row", F.monotonically_increasing_id()), f"sent_{table}")
    good = sent.where(F.col("fault").isNull())
    lost, found = None, []
    references = [r for r in S.REFERENCES if r.table == table and not r.is_list]
    if references:
        named = [
            good.select("_row", F.col(f"row.{r.column}").alias("_id")).where(F.col("_id").isNotNull())
            .join(_ids_held(judged[r.target], r.target_column), "_id", "left_anti").select("_row")
            for r in references
        ]
        lost = stored(union_all(named).distinct(), f"lost_{table}")
        found.append(lost.withColumn("found", F.lit(REFERENCE)))
    late = [_late_rows(good, lost, table, key) for key in S.UNIQUE_KEYS.get(table, ())]
    if late:
        found.append(union_all(late).distinct().withColumn("found", F.lit(DUPLICATE)))
    if not found:
        return sent.select("_row", "row", F.coalesce("fault", F.lit(ADMITTED)).alias("outcome"))
    return sent.join(stored(union_all(found), f"found_{table}"), "_row", "left").select(
        "_row", "row", F.coalesce("fault", "found", F.lit(ADMITTED)).alias("outcome")
    )


def _admitted(table: str, judged: Mapping[str, DataFrame]) -> DataFrame:
    """The admitted rows, without list entries that are too long or name staff who were not admitted."""
    rows = judged[table].where(F.col("outcome") == ADMITTED).select("_row", "row.*")
    for column, most in S.MAX_LENGTHS.get(table, {}).items():
        if S.SCHEMAS[table][column].dataType.simpleString().startswith("array"):
            rows = rows.withColumn(column, F.filter(column, lambda x: F.coalesce(F.char_length(x) <= most, F.lit(True))))
    for r in S.REFERENCES:
        if r.table == table and r.is_list:
            named = rows.select(F.explode(r.column).alias("_id")).distinct()
            lost = stored(named.join(_ids_held(judged[r.target], r.target_column), "_id", "left_anti"), f"lost_{r.column}")
            rows = remove_list_elements(rows, ["_row"], r.column, lost, "_id")
    return rows.drop("_row")


def load_constrained_database(spark: SparkSession, tables: Mapping[str, DataFrame], target: str, strict: bool = False) -> DataFrame:
    """Insert all ``tables`` into an empty database: (table_name, outcome, n_rows).

    A row gets the first outcome that applies: MISSING, TYPE or RULE for its own
    values, REFERENCE if it names an id that no admitted row has, DUPLICATE if an
    earlier valid row has one of its keys, by the order of its columns. The others are
    ADMITTED and published under ``target`` as one snapshot; the rest go to its
    ``quarantine`` table. In strict mode a single failure raises, and nothing is
    published. Loading the admitted rows again admits them all.
    """
    judged: dict[str, DataFrame] = {}
    waiting = dependency_order(S.REFERENCES)
    while waiting:
        ready = [t for t in waiting if all(r.target in judged for r in S.REFERENCES if r.table == t)]
        done = in_parallel([lambda t=t: _judge(tables[t], t, judged) for t in ready])
        judged |= zip(ready, done)
        waiting = [t for t in waiting if t not in judged]

    outcomes = union_all([df.select(F.lit(t).alias("table_name"), "outcome") for t, df in judged.items()])
    summary = outcomes.groupBy("table_name", "outcome").agg(F.count("*").alias("n_rows"))
    if strict and not summary.where(F.col("outcome") != ADMITTED).isEmpty():
        raise BatchRejected("some rows break the constraints of the database; nothing was written")
    failed = [
        df.where(F.col("outcome") != ADMITTED).select(F.lit(t).alias("table_name"), "outcome", F.to_json("row").alias("row"))
        for t, df in judged.items()
    ]
    writer = SnapshotWriter(spark, target)
    writes = [lambda t=t: writer.write(t, _admitted(t, judged)) for t in judged]
    in_parallel([*writes, lambda: writer.write("quarantine", union_all(failed)), lambda: writer.write("summary", summary)])
    writer.publish()
    return spark.read.parquet(writer.path("summary"))


def _load_sql() -> str:
    """The same outcomes in SQL, built from the declared constraints, one chain of queries per table."""
    queries = [f"current_cases AS ({CURRENT_CASES_SQL})"]
    for t in dependency_order(S.REFERENCES):
        columns = ", ".join(S.SCHEMAS[t].fieldNames())
        text = [c for c in S.MAX_LENGTHS.get(t, {}) if S.SCHEMAS[t][c].dataType.simpleString() == "string"]
        missing = [f"{c} IS NULL" for c in S.REQUIRED.get(t, ())]
        wrong = [f"length({c}) > {S.MAX_LENGTHS[t][c]}" for c in text]
        wrong += [f"NOT regexp_full_match({c}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')" for c in S.TIME_COLUMNS.get(t, ())]
        broken = [f"lower(trim({c})) NOT IN ({list_sql_values(v)})" for (x, c), v in S.VALUE_LISTS.items() if x == t]
        for (x, c), (low, high, strict) in S.RANGES.items():
            if x == t:
                broken += [f"{c} {'<=' if strict else '<'} {low}"] if low is not None else []
                broken += [f"{c} > {high}"] if high is not None else []
        lost = [
            f"({r.column} IS NOT NULL AND {r.column} NOT IN (SELECT {r.target_column} FROM {r.target}_judged WHERE outcome = 'admitted'))"
            for r in S.REFERENCES if r.table == t and not r.is_list
        ]
        cases = [(MISSING, missing), (TYPE, wrong), (RULE, broken), (REFERENCE, lost)]
        whens = " ".join(f"WHEN {' OR '.join(tests)} THEN '{outcome}'" for outcome, tests in cases if tests)
        source = "current_cases" if t == "case_record" else t
        queries.append(f"{t}_rows AS (SELECT *, CASE {whens} END AS fault FROM (SELECT DISTINCT {columns} FROM {source}) d)")
        order = ", ".join(f"{c} NULLS FIRST" for c in S.SCHEMAS[t].fieldNames())
        late = " OR ".join(
            f"({' AND '.join(f'{part} IS NOT NULL' for part in key_sql(t, key))} AND fault IS NULL AND "
            f"row_number() OVER (PARTITION BY {', '.join(key_sql(t, key))}, fault IS NULL ORDER BY {order}) > 1)"
            for key in S.UNIQUE_KEYS.get(t, ())
        )
        queries.append(
            f"{t}_judged AS MATERIALIZED (SELECT *, coalesce(fault, CASE WHEN {late or 'false'} THEN 'duplicate key' ELSE 'admitted' END) "
            f"AS outcome FROM {t}_rows)"
        )
    counts = [f"SELECT '{t}' AS table_name, outcome, count(*) AS n_rows FROM {t}_judged GROUP BY outcome" for t in S.TABLES]
    return "WITH " + ",\n".join(queries) + "\n" + "\nUNION ALL\n".join(counts)


LOAD_CONSTRAINED_DATABASE_SQL = _load_sql()
