"""Conditional updates: change some columns of the rows that match, and leave all others as they are."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.sources.snapshots import stored


def update_where(df: DataFrame, matches: DataFrame, assignments: Mapping[str, Column], flag: str = "updated") -> DataFrame:
    """Every row of ``df`` with the boolean ``flag``; where it is true the ``assignments`` have been applied.

    A row matches if its values are among those of ``matches``, which has some of the columns of ``df``. It changes once,
    however often they stand there. All assignments see the old values and keep the columns' types.
    """
    keys = matches.distinct().withColumn("_match", F.lit(True))
    joined = df.join(keys, matches.columns, "left").withColumn(flag, F.col("_match").isNotNull())
    types = {f.name: f.dataType for f in df.schema}
    new = {c: F.when(F.col(flag), value.cast(types[c])).otherwise(F.col(c)).alias(c) for c, value in assignments.items()}
    return joined.select(*[new.get(c, F.col(c)) for c in df.columns], flag)


def update_partitions(
    spark: SparkSession, path: str, partition: str, matches: DataFrame, assignments: Mapping[str, Column]
) -> int:
    """Apply ``update_where`` to a Parquet table stored by ``partition`` and rewrite only partitions with matching rows.

    Their new files replace the old ones when the job commits; all other files stay. Returns the number of
    partitions rewritten.
    """
    table = spark.read.parquet(path)
    matches = stored(matches.distinct(), "matches")
    touched = table.join(matches, matches.columns, "left_semi").select(partition).distinct()
    values = [row[0] for row in touched.collect()]  # one value for each folder of the table
    if values:
        rows = table.where(F.col(partition).isin(values) | (F.col(partition).isNull() if None in values else F.lit(False)))
        changed = update_where(rows, matches, assignments).drop("updated")
        changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)
    return len(values)
