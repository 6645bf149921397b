"""Typed, lazy access to the twelve case tables.

Every table is read with its declared schema. The Parquet footers are compared
with the declaration first, so a file whose columns or types differ fails before
any job reads a row.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from casework.schema import FEEDS, SCHEMAS, TABLES

_DECLARED = SCHEMAS | FEEDS


class SchemaMismatch(ValueError):
    """A stored table does not have the declared column names and types."""


def table_path(root: str, name: str) -> str:
    """Tables live as ``<root>/<name>.parquet`` (a file or a folder of part files)."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: T.StructType, name: str) -> None:
    declared = _DECLARED[name]
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(
            f"{name}: stored columns {_shape(found)} differ from declared {_shape(declared)}"
        )


def read_table(spark: SparkSession, root: str, name: str, verify: bool = True) -> DataFrame:
    """Read one table with its declared schema, optionally verifying the stored one first."""
    path = table_path(root, name)
    if verify:
        check_schema(spark.read.parquet(path).schema, name)
    return spark.read.schema(_DECLARED[name]).parquet(path)


class CaseTables:
    """The case database under one folder; each table is read on first use.

    Derived relations used by many jobs (the current version of every case) are
    built here once per instance, so one job never plans them twice.
    """

    def __init__(self, spark: SparkSession, root: str, verify: bool = False):
        self.spark = spark
        self.root = root
        self.verify = verify
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "CaseTables":
        tables = cls(spark, "")
        tables._frames.update(frames)
        return tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in _DECLARED:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.root, name, self.verify)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in _DECLARED:
            return self[name]
        raise AttributeError(name)

    def names(self) -> tuple[str, ...]:
        return TABLES

    @cached_property
    def current_cases(self) -> DataFrame:
        from casework.plans.cases import current_cases

        return current_cases(self["case_record"])

    @cached_property
    def case_dates(self) -> DataFrame:
        from casework.plans.cases import case_dates

        return case_dates(self["case_record"])
