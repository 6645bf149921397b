"""Jobs that follow a case or an evidence item through time: who worked on it, who held it, where it is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions import fold
from casework.operators.neighbours import membership_changes, with_previous
from casework.plans.cases import with_current_cases_sql


def case_assignment_history(case_record: DataFrame) -> DataFrame:
    """When each person was added to or dropped from a case's staff: (case_id, personnel_id, recorded_at, change).

    A case's recorded versions are compared in the order of their entry, whatever the
    order in which they arrive. For each person the changes alternate, beginning with
    'added', and whoever was added last is on the current case.
    """
    versions = case_record.groupBy("case_id", "recorded_at").agg(F.max("assigned_staff").alias("staff"))
    return membership_changes(versions, "case_id", "recorded_at", "staff", "personnel_id")


CASE_ASSIGNMENT_HISTORY_SQL = """
WITH versions AS (
  SELECT case_id, recorded_at, max(assigned_staff) AS staff,
         row_number() OVER (PARTITION BY case_id ORDER BY recorded_at) AS n
  FROM case_record GROUP BY case_id, recorded_at),
listed AS (SELECT DISTINCT case_id, n, personnel_id
           FROM (SELECT case_id, n, unnest(staff) AS personnel_id FROM versions) s WHERE personnel_id IS NOT NULL)
SELECT a.case_id, a.personnel_id, v.recorded_at, 'added' AS change
FROM listed a JOIN versions v USING (case_id, n)
WHERE NOT EXISTS (SELECT 1 FROM listed b WHERE b.case_id = a.case_id AND b.n = a.n - 1 AND b.personnel_id = a.personnel_id)
UNION ALL
SELECT b.case_id, b.personnel_id, v.recorded_at, 'dropped'
FROM listed b JOIN versions v ON v.case_id = b.case_id AND v.n = b.n + 1
WHERE NOT EXISTS (SELECT 1 FROM listed a WHERE a.case_id = b.case_id AND a.n = b.n + 1 AND a.personnel_id = b.personnel_id)
"""


#: The true order of an item's transfers. The time of day is compared as stored, without one first.
TRANSFER_ORDER = ("transfer_date", "custody_timestamp", "custody_id")


def dated_transfers(chain_of_custody: DataFrame, custody_date: DataFrame) -> DataFrame:
    """The transfers of evidence items whose day is known, each once: TRANSFER_ORDER's columns, item, reason and handlers."""
    linked = chain_of_custody.where(F.col("evidence_id").isNotNull())
    once = linked.groupBy("custody_id").agg(
        F.max(F.struct("evidence_id", "custody_timestamp", "transfer_reason", "handlers")).alias("t")
    )
    days = custody_date.groupBy("custody_id").agg(F.max("transfer_date").alias("transfer_date"))
    return once.join(days.where(F.col("transfer_date").isNotNull()), "custody_id").select(
        "custody_id", "transfer_date", "t.evidence_id", "t.custody_timestamp", "t.transfer_reason",
        F.array_compact(F.coalesce("t.handlers", F.array().cast("array<bigint>"))).alias("handlers"),
    )


def custody_gap_audit(chain_of_custody: DataFrame, custody_date: DataFrame) -> DataFrame:
    """Breaks in the chain of custody: transfers that share no handler with the item's transfer directly before.

    A transfer without handlers breaks the chain on both sides. Whether an item was
    passed on in order is judged by the day of the transfer, not by when it was entered.
    """
    transfers = dated_transfers(chain_of_custody, custody_date).drop("transfer_reason")
    pairs = with_previous(transfers, "evidence_id", TRANSFER_ORDER, ["custody_id", "transfer_date", "handlers"])
    return pairs.where(~F.arrays_overlap("handlers", "previous_handlers")).select(
        "evidence_id", "custody_id", "transfer_date", "previous_custody_id", F.col("previous_transfer_date").alias("previous_date")
    )


_DATED_TRANSFERS_SQL = """
transfers AS (
  SELECT DISTINCT t.evidence_id, t.custody_id, d.transfer_date, t.custody_timestamp, t.transfer_reason,
         list_filter(coalesce(t.handlers, []), lambda h: h IS NOT NULL) AS handlers
  FROM chain_of_custody t JOIN custody_date d ON d.custody_id = t.custody_id
  WHERE t.evidence_id IS NOT NULL AND d.transfer_date IS NOT NULL)
"""

CUSTODY_GAP_AUDIT_SQL = f"""
WITH {_DATED_TRANSFERS_SQL},
pairs AS (
  SELECT *, lag(custody_id) OVER w AS previous_custody_id, lag(transfer_date) OVER w AS previous_date,
         lag(handlers) OVER w AS previous_handlers
  FROM transfers
  WINDOW w AS (PARTITION BY evidence_id ORDER BY transfer_date, custody_timestamp NULLS FIRST, custody_id))
SELECT evidence_id, custody_id, transfer_date, previous_custody_id, previous_date FROM pairs
WHERE previous_custody_id IS NOT NULL AND NOT list_has_any(handlers, previous_handlers)
"""


def evidence_whereabouts(
    evidence_items: DataFrame, cases: DataFrame, chain_of_custody: DataFrame, custody_date: DataFrame
) -> DataFrame:
    """The inventory of the property room: every item with its last transfer, who took part, and its case's status.

    The last transfer is found by one ``max`` per item over the transfers' true order,
    which is reduced before the shuffle. Items that were never transferred stay, with nulls.
    """
    items = evidence_items.groupBy("evidence_id").agg(F.max(F.struct("case_id", "storage_loct")).alias("i"))
    last = (
        dated_transfers(chain_of_custody, custody_date)
        .groupBy("evidence_id")
        .agg(F.max(F.struct(*TRANSFER_ORDER, "transfer_reason", "handlers")).alias("t"))
    )
    return (
        items.select("evidence_id", "i.case_id", "i.storage_loct")
        .join(cases.select("case_id", "case_status"), "case_id", "left")
        .join(last, "evidence_id", "left")
        .select(
            "evidence_id", "case_id", "storage_loct", "case_status", "t.custody_id", "t.transfer_date",
            fold(F.col("t.transfer_reason")).alias("transfer_reason"),
            F.array_sort(F.array_distinct("t.handlers")).alias("handlers"),
        )
    )


EVIDENCE_WHEREABOUTS_SQL = with_current_cases_sql(f"""
, {_DATED_TRANSFERS_SQL},
last AS (
  SELECT * FROM transfers
  QUALIFY row_number() OVER (PARTITION BY evidence_id
            ORDER BY transfer_date DESC, custody_timestamp DESC NULLS LAST, custody_id DESC) = 1)
SELECT e.evidence_id, e.case_id, e.storage_loct, c.case_status, t.custody_id, t.transfer_date,
       lower(trim(t.transfer_reason)) AS transfer_reason, list_sort(list_distinct(t.handlers)) AS handlers
FROM (SELECT DISTINCT evidence_id, case_id, storage_loct FROM evidence_items) e
LEFT JOIN current_cases c ON c.case_id = e.case_id
LEFT JOIN last t ON t.evidence_id = e.evidence_id
""")
