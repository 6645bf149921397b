"""Comparing each row with the one before it, without gathering a whole group in one task.

A window function over a group needs one task for all of its rows, which a group with
millions of them makes slow. Rows that are numbered in order meet their neighbours
by number instead, so that a group spreads over as many tasks as it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.operators.ids import dense_ids


def with_previous(df: DataFrame, group: str, order_by: Sequence[str], carried: Sequence[str]) -> DataFrame:
    """Every row that follows another of its ``group``, with the ``carried`` columns of that one as ``previous_*``.

    ``order_by`` must be a total order within the group. The first row of a group has
    no row before it and is left out.
    """
    numbered = dense_ids(df, [group, *order_by], "_at")
    before = numbered.select(
        (F.col("_at") + 1).alias("_at"), F.col(group), *[F.col(c).alias(f"previous_{c}") for c in carried]
    )
    return numbered.join(before, ["_at", group]).drop("_at")


def membership_changes(df: DataFrame, group: str, order_by: str, members: str, as_col: str) -> DataFrame:
    """What each version of a list adds to the one before it, or drops: ``group``, ``as_col``, ``order_by``, ``change``.

    ``df`` has one row per ``group`` and ``order_by``; the list ``members`` counts as a
    set without nulls. Everything in the first version of a group is added. A member
    of two neighbouring versions meets itself in one group of the aggregate, whose key
    holds the version, so a group with very many versions is spread out.
    """
    versions = dense_ids(df, [group, order_by], "_version").select(group, order_by, "_version", members)
    listed = versions.select("_version", group, F.explode(F.array_distinct(F.array_compact(members))).alias(as_col))
    now = listed.withColumn("_now", F.lit(1))
    before = listed.withColumn("_version", F.col("_version") + 1).withColumn("_now", F.lit(-1))
    changed = (
        now.unionByName(before).groupBy("_version", group, as_col).agg(F.sum("_now").alias("_now")).where(F.col("_now") != 0)
    )
    # The join also ends each group: nothing is dropped after its last version.
    return changed.join(versions.select("_version", group, order_by), ["_version", group]).select(
        group, as_col, order_by, F.when(F.col("_now") > 0, "added").otherwise("dropped").alias("change")
    )
