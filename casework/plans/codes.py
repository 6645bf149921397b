"""Bringing coded values to their official spelling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions import fold
from casework.schema import ROLES, VALUE_LISTS
from casework.sources.snapshots import SnapshotWriter, in_parallel

#: The coded column of each table and its official values; crime labels are free and only get one form.
CODED_COLUMNS: dict[str, tuple[str, tuple[str, ...]]] = {
    table: (column, values) for (table, column), values in VALUE_LISTS.items()
} | {"staff_role": ("role", ROLES), "crime_type": ("crime_type", ())}


def official(code: Column, values: tuple[str, ...]) -> Column:
    """The listed value that equals ``code`` apart from case and outer spaces, null if none does; without a list the folded code."""
    if not values:
        return fold(code)
    spelled = F.create_map(*[F.lit(x) for v in values for x in (v.strip().lower(), v)])
    return F.try_element_at(spelled, fold(code))


def standardise_codes(spark: SparkSession, tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Publish the tables with every coded value as its list spells it: (table_name, column_name, rows_changed, rows_unknown).

    Later jobs can then compare codes directly. Values on no list stay as stored and are counted as unknown,
    nulls stay and are not counted. No row is added or lost, and a second run changes nothing. Rows
    are counted while they are written, so each table is read once.
    """
    writer = SnapshotWriter(spark, target)

    def rewrite(table: str) -> tuple[str, str, int, int]:
        column, values = CODED_COLUMNS[table]
        old, new = F.col(column), official(F.col(column), values)
        marked = tables[table].withColumns({
            "_changed": F.coalesce(new != old, F.lit(False)), "_unknown": old.isNotNull() & new.isNull(), column: F.coalesce(new, old),
        })
        counts = {"changed": F.count_if("_changed"), "unknown": F.count_if("_unknown")}
        found = writer.write_counted(table, marked, counts, drop=["_changed", "_unknown"])
        return table, column, found["changed"], found["unknown"]

    report = in_parallel([lambda t=t: rewrite(t) for t in CODED_COLUMNS])
    writer.publish()
    return spark.createDataFrame(report, "table_name string, column_name string, rows_changed long, rows_unknown long")


def _report_sql(table: str, column: str, values: tuple[str, ...]) -> str:
    listed = ", ".join(f"('{v}')" for v in values)
    if not values:
        changed, unknown = f"{column} <> lower(trim({column}))", "false"
    else:
        listed = f"(SELECT v FROM (VALUES {listed}) l(v)"
        changed = f"{column} NOT IN {listed}) AND lower(trim({column})) IN {listed.replace('SELECT v', 'SELECT lower(v)')})"
        unknown = f"lower(trim({column})) NOT IN {listed.replace('SELECT v', 'SELECT lower(v)')})"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) FILTER (WHERE {changed}) AS rows_changed, "
        f"count(*) FILTER (WHERE {unknown}) AS rows_unknown FROM {table}"
    )


STANDARDISE_CODES_SQL = " UNION ALL ".join(_report_sql(t, c, v) for t, (c, v) in CODED_COLUMNS.items())
