"""Small hand-made case tables for edge-case tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from casework.schema import FEEDS, SCHEMAS
from casework.sources import CaseTables

D = dt.date
T = dt.datetime


def frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, (SCHEMAS | FEEDS)[table])


def empty_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {t: frame(spark, t, []) for t in (*SCHEMAS, *FEEDS)}


def tables(spark: SparkSession, **rows: list[tuple]) -> CaseTables:
    frames = empty_tables(spark)
    for name, r in rows.items():
        frames[name] = frame(spark, name, r)
    return CaseTables.from_frames(spark, frames)
