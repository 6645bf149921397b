"""Streaming warrant admission against the current cases.

The state keeps, per warrant_id, the set of distinct rows received. A re-sent
copy leaves the set unchanged; a second distinct row makes the key a duplicate,
which revises an earlier acceptance to a rejection. Each micro-batch logs the
decisions that changed. The store and the quarantine are logs too: a warrant whose
acceptance is revised is retracted from the store, and ``admitted_warrants`` and
``quarantined_warrants`` read what stands in each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.plans.admission import ADMIT_WARRANT_BATCH_SQL, judge_warrant_rows
from casework.schema import SCHEMAS
from casework.streaming.feeds import BatchLog, read_stream, reused, run_to_end, write_batch

_WARRANT_COLUMNS = [c for c in SCHEMAS["warrant"].fieldNames() if c != "warrant_id"]


def stream_admit_warrants(
    spark: SparkSession,
    root: str,
    cases: DataFrame,
    work: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = 20,
    trigger_every: str | None = None,
) -> DataFrame:
    """Admit warrants as they arrive; resumable from ``work``. Returns the latest decision per warrant_id."""
    warrants = read_stream(spark, root, "warrant", max_files_per_trigger)
    per_key = warrants.groupBy("warrant_id").agg(F.collect_set(F.struct(*_WARRANT_COLUMNS)).alias("rows"))
    decisions_log = BatchLog(spark, f"{work}/decisions", _latest_decisions, compact_every)

    def admit(batch: DataFrame, batch_id: int) -> None:
        collapsed = batch.select(
            "warrant_id",
            F.size("rows").cast("bigint").alias("_copies"),
            F.array_max("rows").alias("_row"),
        ).select("warrant_id", "_copies", *[F.col(f"_row.{c}").alias(c) for c in _WARRANT_COLUMNS])
        judged = judge_warrant_rows(collapsed, cases)
        earlier = decisions_log.read(before=batch_id)
        if earlier is not None:
            before = _latest_decisions(earlier).select(
                "warrant_id", F.col("accepted").alias("_was_accepted"), F.col("reason").alias("_old_reason")
            )
            judged = judged.join(before, "warrant_id", "left")
        else:
            judged = judged.withColumns(
                {"_was_accepted": F.lit(None).cast("boolean"), "_old_reason": F.lit(None).cast("string")}
            )
        same = F.col("accepted").eqNullSafe(F.col("_was_accepted")) & F.col("reason").eqNullSafe(F.col("_old_reason"))
        changed = judged.where(~same)
        decisions_log.write(changed.select("warrant_id", "case_id", "accepted", "reason"), batch_id)
        stored = changed.where(F.col("accepted") | F.col("_was_accepted"))
        write_batch(stored.select("warrant_id", *_WARRANT_COLUMNS, "accepted"), f"{work}/store", batch_id)
        write_batch(
            changed.where(~F.col("accepted")).select("warrant_id", *_WARRANT_COLUMNS, "reason"), f"{work}/quarantine", batch_id
        )

    run_to_end(per_key, f"{work}/checkpoint/admit_warrants", reused(admit), trigger_every=trigger_every)
    logged = decisions_log.read()
    if logged is None:
        raise FileNotFoundError(f"no warrants processed yet under {work}")
    return _latest_decisions(logged).select("warrant_id", "case_id", "accepted", "reason")


def _newest(spark: SparkSession, log: str) -> DataFrame:
    """Per warrant_id, the row that the newest micro-batch logged."""
    rows = spark.read.parquet(log)
    row = F.max_by(F.struct(*[c for c in rows.columns if c != "batch"]), "batch").alias("row")
    return rows.groupBy("warrant_id").agg(row).select("row.*")


def admitted_warrants(spark: SparkSession, work: str) -> DataFrame:
    """The warrants that stand in the store: accepted, and not retracted since."""
    return _newest(spark, f"{work}/store").where("accepted").drop("accepted")


def quarantined_warrants(spark: SparkSession, work: str) -> DataFrame:
    """The rejected warrants, each once, with the latest reason."""
    return _newest(spark, f"{work}/quarantine")


def _latest_decisions(logged: DataFrame) -> DataFrame:
    """Per warrant_id, the decision of the newest micro-batch that touched it."""
    return (
        logged.groupBy("warrant_id")
        .agg(F.max_by(F.struct("case_id", "accepted", "reason"), "batch").alias("d"), F.max("batch").alias("batch"))
        .select("warrant_id", "d.case_id", "d.accepted", "d.reason", "batch")
    )


STREAM_ADMIT_WARRANTS_SQL = ADMIT_WARRANT_BATCH_SQL
