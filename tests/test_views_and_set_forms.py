"""SQL over the registered views, and set-operator forms that must agree with the join forms."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from casework.plans import cases as C
from casework.plans.views import register_views
from casework.sources import CaseTables


def _db(spark, data_dir):
    return CaseTables(spark, os.path.join(data_dir, "sf0.001"))


def test_intersect_form_agrees_with_semi_join(spark, data_dir):
    db = _db(spark, data_dir)
    cases = db.current_cases
    long_closed = cases.where(
        (F.col("case_status") == "Closed") & (F.datediff("close_date", "open_date") >= 30)
    ).select("case_id")
    busy = (
        db.chain_of_custody.where(F.col("case_id").isNotNull())
        .groupBy("case_id").agg(F.count_distinct("custody_id").alias("n")).where("n > 1").select("case_id")
    )
    assert sorted(long_closed.intersect(busy).collect()) == sorted(C.long_cases_with_transfers(cases, db.chain_of_custody).collect())


def test_filters_on_a_view_reach_the_scan(spark, data_dir):
    register_views(spark, _db(spark, data_dir))
    plan = spark.sql(
        "SELECT evidence_id, custody_timestamp FROM evidence_custody_history WHERE evidence_id = 10"
    )._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(evidence_id), EqualTo(evidence_id,10)" in plan
