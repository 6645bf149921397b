"""Streaming custody jobs: chain grading, validation with quarantine, and daily activity counts.

No watermark is used: late transfers must always count, so the state keeps
every id seen. Re-sent copies are recognised by id in that state and change
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions import fold, is_time_of_day
from casework.plans.evidence import CUSTODY_CHAIN_STATUS_WITH_MISSING_SQL, LAB_FOUND, NO_LAB
from casework.schema import TRANSFER_REASONS
from casework.streaming.feeds import BatchLog, read_stream, reused, run_to_end, write_batch


def _merge_item_counts(logged: DataFrame) -> DataFrame:
    """Per item, its largest logged transfer count and lab flag; both only grow."""
    return logged.groupBy("evidence_id").agg(
        F.max("custody_count").alias("custody_count"), F.max("to_lab").alias("to_lab"), F.max("batch").alias("batch")
    )


def chain_status_from_log(logged: DataFrame | None, evidence_items: DataFrame) -> DataFrame:
    """Grade every item from the logged per-item transfer counts (items without any are MISSING)."""
    items = evidence_items.select("evidence_id", "evidence_type").distinct()
    if logged is None:
        per_item = items.select("evidence_id").limit(0).withColumn("custody_count", F.lit(0).cast("bigint")).withColumn(
            "to_lab", F.lit(False)
        )
    else:
        per_item = _merge_item_counts(logged)
    count = F.coalesce(F.col("custody_count"), F.lit(0).cast("bigint"))
    status = (
        F.when(count == 0, "MISSING").when(count == 1, "INCOMPLETE").when(count == 2, "MINIMAL").otherwise("GOOD")
    )
    return items.join(per_item, "evidence_id", "left").select(
        "evidence_id",
        "evidence_type",
        status.alias("chain_status"),
        count.alias("custody_count"),
        F.when(F.coalesce(F.col("to_lab"), F.lit(False)), LAB_FOUND).otherwise(NO_LAB).alias("lab_transfer"),
    )


def stream_custody_chain_status(
    spark: SparkSession,
    root: str,
    evidence_items: DataFrame,
    work: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = 20,
    trigger_every: str | None = None,
) -> DataFrame:
    """Maintain each item's custody grading as transfers arrive; resumable from ``work``.

    The state holds, per item, the set of its transfer ids and whether any was
    sent to the lab; a re-sent transfer leaves the set unchanged. Each
    micro-batch logs the items it touched.
    """
    transfers = read_stream(spark, root, "chain_of_custody", max_files_per_trigger).where(
        F.col("evidence_id").isNotNull()
    )
    per_item = transfers.groupBy("evidence_id").agg(
        F.collect_set("custody_id").alias("ids"),
        F.max(F.coalesce(fold("transfer_reason") == "sent to lab", F.lit(False))).alias("to_lab"),
    )
    log = BatchLog(spark, f"{work}/chain_status", _merge_item_counts, compact_every)

    def record(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.select("evidence_id", F.size("ids").cast("bigint").alias("custody_count"), "to_lab"), batch_id)

    run_to_end(per_item, f"{work}/checkpoint/chain_status", record, trigger_every=trigger_every)
    return chain_status_from_log(log.read(), evidence_items)


STREAM_CUSTODY_CHAIN_STATUS_SQL = CUSTODY_CHAIN_STATUS_WITH_MISSING_SQL

BAD_TIME, BAD_REASON, UNKNOWN_ITEM, UNKNOWN_HANDLER = "bad time", "bad reason", "unknown item", "unknown handler"


def validate_transfers(batch: DataFrame, evidence_items: DataFrame, personnel: DataFrame) -> DataFrame:
    """Each transfer with ``reasons``: the failing checks, sorted; empty when it is clean."""
    items = evidence_items.select("evidence_id").distinct().withColumn("_item", F.lit(True))
    unknown_handlers = (
        batch.select("custody_id", F.explode("handlers").alias("personnel_id"))
        .join(personnel.select("personnel_id"), "personnel_id", "left_anti")
        .select("custody_id")
        .distinct()
        .withColumn("_bad_handler", F.lit(True))
    )
    allowed = [r.lower() for r in TRANSFER_REASONS]
    checked = batch.join(items, "evidence_id", "left").join(unknown_handlers, "custody_id", "left")
    reasons = F.array(
        F.when(F.coalesce(~is_time_of_day("custody_timestamp"), F.lit(True)), F.lit(BAD_TIME)),
        F.when(F.coalesce(~fold("transfer_reason").isin(allowed), F.lit(True)), F.lit(BAD_REASON)),
        F.when(F.col("evidence_id").isNotNull() & F.col("_item").isNull(), F.lit(UNKNOWN_ITEM)),
        F.when(F.col("_bad_handler").isNotNull(), F.lit(UNKNOWN_HANDLER)),
    )
    return checked.withColumn("reasons", F.array_sort(F.array_compact(reasons))).drop("_item", "_bad_handler")


def stream_quarantine_custody(
    spark: SparkSession,
    root: str,
    evidence_items: DataFrame,
    personnel: DataFrame,
    work: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = 20,
    trigger_every: str | None = None,
) -> DataFrame:
    """Validate transfers as they arrive: clean ones to the clean table, bad ones to quarantine.

    Copies re-sent in a later micro-batch are dropped by id in the state, so each
    transfer is judged and written once; a replayed micro-batch finds its output
    folders committed and never appends twice. Returns (custody_id, accepted, reasons).
    """
    transfers = read_stream(spark, root, "chain_of_custody", max_files_per_trigger).dropDuplicates(["custody_id"])
    cols = transfers.columns

    decisions = BatchLog(spark, f"{work}/decisions", lambda rows: rows, compact_every)

    def judge(batch: DataFrame, batch_id: int) -> None:
        judged = validate_transfers(batch, evidence_items, personnel).withColumn(
            "accepted", F.size("reasons") == 0
        )
        decisions.write(judged.select("custody_id", "accepted", "reasons"), batch_id)
        write_batch(judged.where("accepted").select(*cols), f"{work}/clean", batch_id)
        write_batch(judged.where(~F.col("accepted")).select(*cols, "reasons"), f"{work}/quarantine", batch_id)

    run_to_end(
        transfers, f"{work}/checkpoint/quarantine_custody", reused(judge), output_mode="append",
        trigger_every=trigger_every,
    )
    decided = decisions.read()
    if decided is None:
        raise FileNotFoundError(f"no transfers processed yet under {work}")
    return decided.select("custody_id", "accepted", "reasons")


STREAM_QUARANTINE_CUSTODY_SQL = """
WITH t AS (SELECT DISTINCT custody_id, evidence_id, custody_timestamp, transfer_reason FROM chain_of_custody),
bad_handler AS (
  SELECT DISTINCT h.custody_id FROM (SELECT custody_id, unnest(handlers) AS pid FROM chain_of_custody) h
  WHERE h.pid NOT IN (SELECT personnel_id FROM personnel WHERE personnel_id IS NOT NULL)),
r AS (
  SELECT t.custody_id, list_sort(list_filter([
    CASE WHEN t.custody_timestamp IS NULL
           OR NOT regexp_full_match(t.custody_timestamp, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'bad time' END,
    CASE WHEN t.transfer_reason IS NULL OR lower(trim(t.transfer_reason)) NOT IN ('sent to lab', 'stored',
           'retrieved for court', 'archived', 'destroyed', 'transferred to another department') THEN 'bad reason' END,
    CASE WHEN t.evidence_id IS NOT NULL AND t.evidence_id NOT IN (SELECT evidence_id FROM evidence_items)
         THEN 'unknown item' END,
    CASE WHEN t.custody_id IN (SELECT custody_id FROM bad_handler) THEN 'unknown handler' END], lambda x: x IS NOT NULL))
    AS reasons
  FROM t)
SELECT custody_id, len(reasons) = 0 AS accepted, reasons FROM r
"""


def stream_daily_activity(
    spark: SparkSession,
    root: str,
    work: str,
    late_days: int = 7,
    max_files_per_trigger: int | None = None,
    compact_every: int = 20,
    trigger_every: str | None = None,
) -> DataFrame:
    """Per day of recording: events and transfers recorded, and events entered more than ``late_days`` late.

    Both feeds are unioned into one stream of (day, kind, id) rows; ids are
    deduplicated in the state, then counted per day. Counts only grow, so the
    day's latest logged counts are its final ones.
    """
    events = read_stream(spark, root, "case_event", max_files_per_trigger).select(
        F.to_date("recorded_at").alias("day"),
        F.lit("event").alias("kind"),
        F.col("case_event_id").alias("id"),
        (F.datediff(F.to_date("recorded_at"), F.col("event_date")) > late_days).alias("late"),
    )
    transfers = read_stream(spark, root, "chain_of_custody", max_files_per_trigger).select(
        F.to_date("recorded_at").alias("day"),
        F.lit("transfer").alias("kind"),
        F.col("custody_id").alias("id"),
        F.lit(False).alias("late"),
    )
    daily = (
        events.unionByName(transfers)
        .dropDuplicates(["kind", "id"])
        .groupBy("day")
        .agg(
            F.count(F.when(F.col("kind") == "event", 1)).alias("events_recorded"),
            F.count(F.when(F.col("kind") == "transfer", 1)).alias("transfers_recorded"),
            F.count(F.when((F.col("kind") == "event") & F.coalesce(F.col("late"), F.lit(False)), 1)).alias(
                "late_events"
            ),
        )
    )
    log = BatchLog(spark, f"{work}/daily_activity", _merge_daily, compact_every)
    run_to_end(daily, f"{work}/checkpoint/daily_activity", log.write, trigger_every=trigger_every)
    logged = log.read()
    if logged is None:
        raise FileNotFoundError(f"no activity processed yet under {work}")
    return _merge_daily(logged).drop("batch")


def _merge_daily(logged: DataFrame) -> DataFrame:
    """Per day, the largest logged counts; counts only grow."""
    return logged.groupBy("day").agg(
        F.max("events_recorded").alias("events_recorded"),
        F.max("transfers_recorded").alias("transfers_recorded"),
        F.max("late_events").alias("late_events"),
        F.max("batch").alias("batch"),
    )


STREAM_DAILY_ACTIVITY_SQL = """
WITH e AS (SELECT DISTINCT case_event_id, CAST(recorded_at AS DATE) AS day, event_date FROM case_event),
t AS (SELECT DISTINCT custody_id, CAST(recorded_at AS DATE) AS day FROM chain_of_custody),
days AS (SELECT day FROM e UNION SELECT day FROM t)
SELECT d.day,
  (SELECT count(*) FROM e WHERE e.day = d.day) AS events_recorded,
  (SELECT count(*) FROM t WHERE t.day = d.day) AS transfers_recorded,
  (SELECT count(*) FROM e WHERE e.day = d.day AND date_diff('day', e.event_date, e.day) > 7) AS late_events
FROM days d
"""
