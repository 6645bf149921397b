"""Named views for SQL users: every table, the current cases and the three summary views.

``register_views`` publishes lazy DataFrames as session temporary views, so
``spark.sql("SELECT ... FROM case_summary WHERE case_status = 'Open'")`` plans
the view's joins and aggregates together with the outer query, and filters on
the view reach the scans.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from casework.plans import evidence as E
from casework.plans import staff as S
from casework.sources import CaseTables


def register_views(spark: SparkSession, db: CaseTables) -> list[str]:
    """Register the tables and derived views of ``db``; returns the view names."""
    views = {name: db[name] for name in db.names()}
    views["current_cases"] = db.current_cases
    views["case_summary"] = E.case_summary(db.current_cases, db.crime_type, db.evidence_items, db.lab_analysis)
    views["personnel_activity"] = S.personnel_activity(db.personnel, db.department, db.case_event, db.chain_of_custody)
    views["evidence_custody_history"] = E.evidence_custody_history(
        db.evidence_items, db.chain_of_custody, db.personnel, db.department
    )
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
