"""Dense, repeatable ids and column defaults for incoming batches.

Auto-increment handed out consecutive ids as rows arrived. A distributed batch has
no arrival order, so ids follow an explicit total order instead, which makes them
the same on every run and under any partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOW_BITS = (1 << 33) - 1


def dense_ids(df: DataFrame, order_by: Sequence[str], id_col: str, start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in ascending ``order_by`` order.

    ``order_by`` must be a total order (end it with a unique column). The rows are
    range-partitioned and sorted by it; each row's rank is its position within its
    partition plus the sizes of all earlier partitions. Only the per-partition
    counts (one row per partition) meet a single task, never the rows themselves.

    The numbered partitions are checkpointed to the session's checkpoint folder,
    so the counts and the rows come from one materialisation even if a task is
    retried on another executor.
    """
    from casework.sources.snapshots import work_root

    work_root(df.sparkSession)
    # monotonically_increasing_id is (partition index << 33) + position in the partition,
    # which right after a sort within the partition is the row's local rank.
    ordered = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, F.lit(start) + F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos"))
        .drop("_mid", "_part", "_pos", "_offset")
    )


def apply_defaults(batch: DataFrame, defaults: Mapping[str, tuple[object, T.DataType]]) -> DataFrame:
    """Add each defaulted column the batch omits, with its default value.

    A column that is present keeps its values, explicit nulls included: a default
    applies to an omitted column, not to a null.
    """
    out = batch
    for col, (value, dtype) in defaults.items():
        if col not in batch.columns:
            out = out.withColumn(col, F.lit(value).cast(dtype))
    return out
