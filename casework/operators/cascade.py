"""The steps of cascading deletes and key changes: marking rows, rewriting keys, and editing lists of ids.

Parquet snapshots cannot be updated in place, so a cascade computes, for every
table, the rows that go (a join against the doomed keys) or the rewritten
keys (a join against an old-to-new mapping) and writes a new snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tag_removed(df: DataFrame, doomed_sets: Sequence[tuple[str, DataFrame]], flag: str = "_removed") -> DataFrame:
    """Add a boolean ``flag``: true when any (column, doomed keys) pair matches the row.

    Each doomed set is distinct keys flagged by a left join, so input rows and their
    copies are preserved one for one; a row is never multiplied.
    """
    out = df.withColumn(flag, F.lit(False))
    for i, (col, doomed) in enumerate(doomed_sets):
        mark = f"_hit{i}"
        keys = doomed.select(F.col(col).alias(col)).where(F.col(col).isNotNull()).distinct().withColumn(mark, F.lit(True))
        out = out.join(keys, col, "left").withColumn(flag, F.col(flag) | F.coalesce(F.col(mark), F.lit(False))).drop(mark)
    return out.select(*df.columns, flag)


def rewrite_keys(df: DataFrame, column: str, mapping: DataFrame, flag: str = "_changed") -> DataFrame:
    """Rewrite ``column`` through a (old, new) mapping; unmapped and null values stay.

    ``mapping`` has columns ``old`` and ``new`` with distinct ``old``. Column order
    is kept and ``flag`` marks rows whose value changed.
    """
    m = mapping.select(F.col("old").alias(column), F.col("new").alias("_new"))
    return (
        df.join(m, column, "left")
        .withColumn(flag, F.col("_new").isNotNull())
        .withColumn(column, F.coalesce(F.col("_new"), F.col(column)))
        .select(*df.columns, flag)
    )


def remove_list_elements(df: DataFrame, row_key: Sequence[str], list_col: str, doomed: DataFrame, id_col: str) -> DataFrame:
    """Remove doomed ids from a list column, keeping the order of the other elements.

    ``row_key`` must identify a row's content (rows equal in it are copies). Only the
    doomed ids that a row holds are gathered per row key and taken out of its list;
    all other rows pass through untouched, and copies keep their multiplicity.
    """
    keys = list(row_key)
    doomed_ids = doomed.select(F.col(id_col).alias("_elem")).distinct()
    held = df.select(*keys, F.explode(list_col).alias("_elem")).join(doomed_ids, "_elem", "left_semi")
    gone = held.groupBy(*keys).agg(F.collect_set("_elem").alias("_gone"))
    kept = F.filter(list_col, lambda x: ~F.coalesce(F.array_contains("_gone", x), F.lit(False)))
    return (
        df.join(gone, keys, "left")
        .withColumn(list_col, F.when(F.col("_gone").isNotNull(), kept).otherwise(F.col(list_col)))
        .select(*df.columns)
    )


def dependency_order(references: Sequence) -> list[str]:
    """Tables in dependency order: every referenced table before the tables that refer to it."""
    tables = {r.table for r in references} | {r.target for r in references}
    parents = {t: {r.target for r in references if r.table == t and r.target != t} for t in tables}
    done: list[str] = []
    while len(done) < len(tables):
        ready = sorted(t for t in tables if t not in done and parents[t] <= set(done))
        if not ready:
            raise ValueError("references form a cycle")
        done.extend(ready)
    return done


def ids_gone(tagged: DataFrame, col: str) -> DataFrame:
    """Ids of ``col`` held only by removed rows."""
    removed = tagged.where("_removed").select(col).where(F.col(col).isNotNull()).distinct()
    return removed.join(tagged.where(~F.col("_removed")).select(col), col, "left_anti")


def rewrite_list_elements(df: DataFrame, row_key: Sequence[str], list_col: str, mapping: DataFrame) -> DataFrame:
    """Rewrite list elements through an (old, new) mapping, keeping their order; unmapped elements stay."""
    keys = list(row_key)
    m = mapping.select(F.col("old").alias("_elem"), F.col("new").alias("_new"))
    exploded = df.select(*keys, F.posexplode(list_col).alias("_pos", "_elem")).distinct()
    hit = exploded.join(m.select("_elem"), "_elem", "left_semi").select(*keys).distinct()
    rebuilt = (
        exploded.join(hit, keys, "left_semi")
        .join(m, "_elem", "left")
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list(F.struct("_pos", F.coalesce("_new", "_elem").alias("_elem")))).alias("_kept"))
        .select(*keys, F.transform("_kept", lambda s: s["_elem"]).alias("_kept"), F.lit(True).alias("_hit"))
    )
    return (
        df.join(rebuilt, keys, "left")
        .withColumn(list_col, F.when(F.col("_hit"), F.col("_kept")).otherwise(F.col(list_col)))
        .select(*df.columns)
    )


def update_keys_cascade(
    tables: dict[str, DataFrame],
    references: Sequence,
    row_keys: dict[str, Sequence[str]],
    table: str,
    column: str,
    mapping: DataFrame,
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Change key values of ``table.column`` through (old, new) and every reference to them.

    Scalar references are rewritten by a join against the mapping, list
    references element by element in their order. Returns the rewritten tables
    and, per rewritten scalar table, its rows with a boolean ``_changed`` flag
    for counting.
    """
    out: dict[str, DataFrame] = {}
    flagged: dict[str, DataFrame] = {}
    targets = [(table, column)] + [(r.table, r.column) for r in references if r.target == table and r.target_column == column and not r.is_list]
    for t, col in targets:
        if t in tables:
            flagged[t] = rewrite_keys(out.get(t, tables[t]), col, mapping)
            out[t] = flagged[t].drop("_changed")
    for r in references:
        if r.is_list and r.target == table and r.target_column == column and r.table in tables:
            out[r.table] = rewrite_list_elements(out.get(r.table, tables[r.table]), row_keys[r.table], r.column, mapping)
    return out, flagged
