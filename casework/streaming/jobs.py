"""Runnable streaming jobs: each reads its feeds under ``root`` until everything available is processed.

Each run keeps its checkpoint and outputs in a fresh folder under the session's
checkpoint root. To keep a job running across restarts, call the library
function with the same ``work`` folder each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casework.sources import CaseTables
from casework.sources.snapshots import new_run_dir
from casework.streaming import cases, custody, warrants


def stream_current_cases(spark: SparkSession, root: str) -> DataFrame:
    return cases.stream_current_cases(spark, root, new_run_dir(spark, "stream_current_cases"))


def stream_monthly_report(spark: SparkSession, root: str) -> DataFrame:
    return cases.stream_monthly_report(spark, root, new_run_dir(spark, "stream_monthly_report"))


def stream_admit_warrants(spark: SparkSession, root: str) -> DataFrame:
    db = CaseTables(spark, root)
    return warrants.stream_admit_warrants(spark, root, db.current_cases, new_run_dir(spark, "stream_admit_warrants"))


def stream_custody_chain_status(spark: SparkSession, root: str) -> DataFrame:
    db = CaseTables(spark, root)
    return custody.stream_custody_chain_status(
        spark, root, db.evidence_items, new_run_dir(spark, "stream_custody_chain_status")
    )


def stream_quarantine_custody(spark: SparkSession, root: str) -> DataFrame:
    db = CaseTables(spark, root)
    return custody.stream_quarantine_custody(
        spark, root, db.evidence_items, db.personnel, new_run_dir(spark, "stream_quarantine_custody")
    )


def stream_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return custody.stream_daily_activity(spark, root, new_run_dir(spark, "stream_daily_activity"))
