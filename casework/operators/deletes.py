"""Deleting keys with everything that depends on them, unless a reference forbids it.

A delete is planned from the declared references alone, whatever table it starts
from. Keys whose delete would take away something that a remaining row needs are left
out, together with all that only they would have taken along.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.operators.cascade import dependency_order, ids_gone, remove_list_elements, tag_removed
from casework.operators.integrity import union_all
from casework.schema import Reference
from casework.sources.snapshots import stored


class Cascade:
    """What the delete of some keys takes along, table by table.

    ``marked`` has the rows of each table that the delete reaches, with a boolean ``_removed``.
    """

    def __init__(self, tables: Mapping[str, DataFrame], references: Sequence[Reference], table: str, key: str, doomed: DataFrame):
        self.tables, self.table, self.key = tables, table, key
        self.references = [r for r in references if r.table in tables and r.target in tables]
        self.marked = {table: tag_removed(tables[table], [(key, doomed)])}
        self._gone: dict[tuple[str, str], DataFrame] = {}
        for t in dependency_order(references):
            lost = [(r.column, self.gone(r).toDF(r.column)) for r in self._upward(t)]
            if lost and t != table:
                self.marked[t] = tag_removed(tables[t], lost)

    def _upward(self, table: str) -> list[Reference]:
        """The references through which the delete reaches ``table``."""
        return [r for r in self.references if r.table == table and r.target in self.marked and r.on_delete == "cascade" and not r.is_list]

    def gone(self, reference: Reference) -> DataFrame:
        """The ids that no row of the referenced table has any more; written once for all tables that name them."""
        place = (reference.target, reference.target_column)
        if place not in self._gone:
            self._gone[place] = stored(ids_gone(self.marked[place[0]], place[1]), "ids_gone")
        return self._gone[place]

    def blocked(self) -> DataFrame | None:
        """The keys that must stay, and the table that needs them: ``key``, ``place`` (of the reference), ``blocked_by``.

        None if no reference could forbid this delete.
        """
        found = []
        for place, r in enumerate(self.references):
            if r.on_delete == "restrict" and r.target in self.marked:
                rows = self.marked[r.table].where(~F.col("_removed")) if r.table in self.marked else self.tables[r.table]
                needed = rows.select(r.column).distinct().join(self.gone(r).toDF(r.column), r.column, "left_semi")
                roots = self._roots(r.target, r.target_column, needed)
                found += [x.select(F.col(x.columns[0]).alias("key"), F.lit(place).alias("place"), F.lit(r.table).alias("blocked_by")) for x in roots]
        return union_all(found) if found else None

    def _roots(self, table: str, column: str, ids: DataFrame) -> list[DataFrame]:
        """The keys whose delete removes the rows of ``table`` with these ids; one column in each frame."""
        if table == self.table:
            return [ids]
        rows = self.marked[table].where("_removed").join(ids.toDF(column), column, "left_semi")
        return [
            root for r in self._upward(table)
            for root in self._roots(r.target, r.target_column, rows.select(r.column).distinct().join(self.gone(r).toDF(r.column), r.column, "left_semi"))
        ]

    def remaining(self, row_keys: Mapping[str, Sequence[str]]) -> dict[str, DataFrame]:
        """The tables that change, without the removed rows and without the removed ids in lists."""
        left = {t: df.where(~F.col("_removed")).drop("_removed") for t, df in self.marked.items()}
        for r in self.references:
            if r.is_list and r.on_delete == "remove" and r.target in self.marked:
                rows = left.get(r.table, self.tables[r.table])
                left[r.table] = remove_list_elements(rows, row_keys[r.table], r.column, self.gone(r), r.target_column)
        return left


def plan_delete(
    tables: Mapping[str, DataFrame], references: Sequence[Reference], table: str, key: str, wanted: DataFrame
) -> tuple[Cascade, DataFrame]:
    """Settle which of the ``wanted`` keys of ``table`` can go: the delete of those, and ``key``, ``deleted``, ``blocked_by`` for all.

    A key is blocked by the first table, in the order of ``references``, that restricts its delete or one further
    down. Keeping a blocked key keeps rows that may block others, so this is repeated until none is blocked.
    """
    doomed = stored(wanted.toDF(key).where(F.col(key).isNotNull()).distinct(), "wanted_keys")
    asked, refused = doomed, []
    while True:
        cascade = Cascade(tables, references, table, key, doomed)
        found = cascade.blocked()
        if found is None:
            break
        found = stored(found.groupBy("key").agg(F.min(F.struct("place", "blocked_by")).alias("b")).select("key", "b.blocked_by"), "blocked_keys")
        if found.isEmpty():
            break
        refused.append(found)
        doomed = stored(doomed.join(found.withColumnRenamed("key", key), key, "left_anti"), "doomed_keys")
    if not refused:
        return cascade, asked.select(key, F.lit(True).alias("deleted"), F.lit(None).cast("string").alias("blocked_by"))
    blocked = union_all(refused).withColumnRenamed("key", key)
    return cascade, asked.join(blocked, key, "left").select(key, F.col("blocked_by").isNull().alias("deleted"), "blocked_by")
