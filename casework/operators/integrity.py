"""Set-based constraint checks.

A database enforces constraints one row at a time on write. Here every check is a
distributed job over a whole table that returns violation rows instead of
raising, so a nightly run can report everything at once and admission jobs can
quarantine the bad rows of a batch. Each check takes its spec as data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casework.functions import fold
from casework.functions.times import is_time_of_day
from casework.schema import Reference
from casework.sources.snapshots import stored


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    if out is None:
        raise ValueError("no tables to check")
    return out


def as_text(col: Column, dtype: T.DataType) -> Column:
    """Stored value as text; numbers in plain decimal form."""
    return col if isinstance(dtype, T.StringType) else col.cast("string")


def _key_part(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    return fold(col) if isinstance(dtype, T.StringType) else F.col(col)


def unique_violations(df: DataFrame, table: str, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Key values shared by two or more distinct rows, for every key of one table.

    Exact copies collapse in one distinct per table, whatever its number of
    keys; each distinct row then yields one (key, parts) entry per key, text
    parts folded. Entries with a null part never collide. Returns
    (table_name, key_columns, key_parts) rows, one per distinct row and key.
    """
    entries = [
        F.struct(
            F.lit(",".join(key)).alias("key_columns"),
            F.array(*[_key_part(df, c).cast("string") for c in key]).alias("key_parts"),
        )
        for key in keys
    ]
    return (
        df.distinct()
        .select(F.explode(F.array(*entries)).alias("k"))
        .select(F.lit(table).alias("table_name"), "k.key_columns", "k.key_parts")
        .where(F.forall("key_parts", lambda part: part.isNotNull()))
    )


def check_unique(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[Sequence[str]]]) -> DataFrame:
    """(table_name, key_columns, key_value, n_rows) for key values held by two or more distinct rows.

    The entries of all tables are counted in one aggregate; grouping is on the
    parts themselves, so parts that contain the separator cannot collide.
    """
    entries = union_all(unique_violations(tables[t], t, ks) for t, ks in keys.items())
    return (
        entries.groupBy("table_name", "key_columns", "key_parts")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select("table_name", "key_columns", F.array_join("key_parts", "|").alias("key_value"), "n_rows")
    )


NOT_NULL, TYPES, RULES = "check_not_null", "check_types", "check_rules"
_HITS_TYPE = "array<struct<check_name:string,column_name:string,value:string>>"


def row_violations(
    df: DataFrame,
    table: str,
    row_id: str,
    required: Sequence[str] = (),
    max_lengths: Mapping[str, int] | None = None,
    time_columns: Sequence[str] = (),
    value_lists: Mapping[str, Sequence[str]] | None = None,
    ranges: Mapping[str, tuple[int | None, int | None, bool]] | None = None,
) -> DataFrame:
    """All row-level violations of one table in a single scan.

    Returns (check_name, table_name, row_id, column_name, value): nulls in required
    columns (check_not_null, value null); over-long text, over-long list entries
    and malformed times (check_types, value the offending text); values outside
    a list or range (check_rules, value as text). Every rule of the table is one
    conditional struct; only failures are exploded into rows.
    """
    def hit(check: str, col: str, value: Column) -> Column:
        return F.struct(F.lit(check).alias("check_name"), F.lit(col).alias("column_name"), value.cast("string").alias("value"))

    singles: list[Column] = [F.when(F.col(c).isNull(), hit(NOT_NULL, c, F.lit(None))) for c in required]
    lists: list[Column] = []
    for col, limit in (max_lengths or {}).items():
        if isinstance(df.schema[col].dataType, T.ArrayType):
            lists.append(
                F.transform(F.filter(col, lambda e: F.char_length(e) > limit), lambda e: hit(TYPES, col, e))
            )
        else:
            singles.append(F.when(F.char_length(col) > limit, hit(TYPES, col, F.col(col))))
    for col in time_columns:
        singles.append(F.when(F.col(col).isNotNull() & ~is_time_of_day(col), hit(TYPES, col, F.col(col))))
    for col, allowed in (value_lists or {}).items():
        ok = fold(col).isin([a.lower() for a in allowed])
        singles.append(F.when(F.col(col).isNotNull() & ~ok, hit(RULES, col, F.col(col))))
    for col, (low, high, strict) in (ranges or {}).items():
        c = F.col(col)
        bad = F.lit(False)
        if low is not None:
            bad = bad | ((c <= low) if strict else (c < low))
        if high is not None:
            bad = bad | (c > high)
        singles.append(F.when(c.isNotNull() & bad, hit(RULES, col, as_text(c, df.schema[col].dataType))))
    found = F.array_compact(F.array(*singles)) if singles else F.array().cast(_HITS_TYPE)
    for extra in lists:
        found = F.concat(found, F.coalesce(extra, F.array().cast(_HITS_TYPE)))
    return (
        df.select(F.col(row_id).alias("row_id"), F.explode(found).alias("v"))
        .select(
            F.col("v.check_name").alias("check_name"),
            F.lit(table).alias("table_name"),
            "row_id",
            F.col("v.column_name").alias("column_name"),
            F.col("v.value").alias("value"),
        )
        .distinct()
    )


def _ids(column: str, is_list: bool, owner: str, column_name: str | None) -> str:
    """The ids in a column as one SQL entry (column_name, owner, ids); ``owner`` is the table they belong to."""
    ids = column if is_list else f"array({column})"
    name = f"'{column_name}'" if column_name else "cast(null AS string)"
    return f"named_struct('column_name', {name}, 'owner', '{owner}', 'ids', {ids})"


def _exploded(df: DataFrame, entries: Sequence[str], *columns: str) -> DataFrame:
    """``columns``, ``column_name``, ``owner`` and ``id`` for each id in the entries of each row."""
    listed = df.selectExpr(*columns, f"explode(array({', '.join(entries)})) AS e")
    return listed.selectExpr("* EXCEPT (e)", "e.column_name", "e.owner", "explode(e.ids) AS id")


def missing_ids(tables: Mapping[str, DataFrame], references: Sequence[Reference]) -> DataFrame:
    """(owner, id) for ids that a reference names and no row of the ``owner`` table has.

    One scan of each table gives both the ids it holds and those it names. They are
    reduced to one row per id before the shuffle, so an id named by millions of rows
    costs no more than others.
    """
    parts = []
    for t in sorted({r.table for r in references} | {r.target for r in references}):
        named = [_ids(r.column, r.is_list, r.target, r.column) for r in references if r.table == t]
        held = [_ids(c, False, t, None) for c in sorted({r.target_column for r in references if r.target == t})]
        parts.append(_exploded(tables[t], named + held))
    return (
        union_all(parts)
        .where(F.col("id").isNotNull())
        .groupBy("owner", "id")
        .agg(F.bool_or(F.col("column_name").isNull()).alias("held"))
        .where(~F.col("held"))
        .select("owner", "id")
    )


def reference_violations(
    tables: Mapping[str, DataFrame], references: Sequence[Reference], row_ids: Mapping[str, str]
) -> DataFrame:
    """(table_name, column_name, row_id, missing_id) for references to ids that exist nowhere.

    The missing ids are written out first; a second scan of each referring table
    then finds the rows that name them. ``row_ids`` has each table's id column.
    """
    missing = stored(missing_ids(tables, references), "missing_ids")
    parts = []
    for t in sorted({r.table for r in references}):
        named = [_ids(r.column, r.is_list, r.target, r.column) for r in references if r.table == t]
        parts.append(_exploded(tables[t], named, f"'{t}' AS table_name", f"{row_ids[t]} AS row_id"))
    return (
        union_all(parts)
        .join(missing, ["owner", "id"], "left_semi")
        .select("table_name", "column_name", "row_id", F.col("id").alias("missing_id"))
        .distinct()
    )


def first_failure(rules: Sequence[tuple[Column, str]]) -> Column:
    """The reason of the first failing rule, or null when all pass. Rules are (fails, reason)."""
    out = None
    for fails, reason in rules:
        out = F.when(fails, F.lit(reason)) if out is None else out.when(fails, F.lit(reason))
    return out


def row_reasons(
    df: DataFrame,
    required: Sequence[str] = (),
    max_lengths: Mapping[str, int] | None = None,
    value_lists: Mapping[str, Sequence[str]] | None = None,
    ranges: Mapping[str, tuple[int | None, int | None, bool]] | None = None,
    time_columns: Sequence[str] = (),
) -> Column:
    """The row-level rules a row fails, as an array of reason texts (empty when it passes).

    'missing c' for a null required column, 'too long c' for over-long text or a
    list entry over the limit, 'invalid c' outside a value list or range, 'bad
    time c' for a malformed time of day. Nulls pass every rule but 'missing'.
    """
    checks: list[Column] = [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in required]
    for col, limit in (max_lengths or {}).items():
        dtype = df.schema[col].dataType
        too_long = (
            F.exists(col, lambda e: F.char_length(e) > limit)
            if isinstance(dtype, T.ArrayType)
            else F.char_length(col) > limit
        )
        checks.append(F.when(too_long, F.lit(f"too long {col}")))
    for col, allowed in (value_lists or {}).items():
        checks.append(F.when(~fold(col).isin([a.lower() for a in allowed]), F.lit(f"invalid {col}")))
    for col, (low, high, strict) in (ranges or {}).items():
        c = F.col(col)
        bad = F.lit(False)
        if low is not None:
            bad = bad | ((c <= low) if strict else (c < low))
        if high is not None:
            bad = bad | (c > high)
        checks.append(F.when(bad, F.lit(f"invalid {col}")))
    for col in time_columns:
        checks.append(F.when(~is_time_of_day(col), F.lit(f"bad time {col}")))
    if not checks:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*checks))
