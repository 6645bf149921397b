"""Evidence, lab and chain-of-custody jobs.

Custody transfers are the largest table and one case owns a tenth of them, so
every job here aggregates transfers per item (or per item and handler) before it
joins anything, and joins on item ids, which are spread evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions import days_between, fold, folded_in
from casework.operators.relational import explode_pairs, flag_exists
from casework.plans.cases import case_labels, with_current_cases_sql


def same_type_evidence_pairs(evidence_items: DataFrame) -> DataFrame:
    """Per case and evidence type with n > 1 items: the n * (n - 1) ordered pairs of distinct items.

    The pairs are counted, not built by a self join, so a case with a million
    items of one type costs one aggregate instead of 10^12 pairs.
    """
    return (
        evidence_items.where(F.col("evidence_type").isNotNull())
        .groupBy("case_id", fold("evidence_type").alias("evidence_type"))
        .agg(F.count_distinct("evidence_id").alias("n"))
        .where(F.col("n") > 1)
        .select("case_id", "evidence_type", (F.col("n") * (F.col("n") - 1)).alias("same_type_count"))
    )


SAME_TYPE_EVIDENCE_PAIRS_SQL = """
WITH items AS (SELECT DISTINCT evidence_id, case_id, lower(trim(evidence_type)) AS evidence_type
               FROM evidence_items WHERE evidence_type IS NOT NULL)
SELECT a.case_id, a.evidence_type, count(*) AS same_type_count
FROM items a JOIN items b ON a.case_id = b.case_id AND a.evidence_type = b.evidence_type
                          AND a.evidence_id <> b.evidence_id
GROUP BY a.case_id, a.evidence_type
"""


def evidence_handlers(chain_of_custody: DataFrame, personnel: DataFrame) -> DataFrame:
    """Distinct (person, item) contacts through custody transfers, with name and role."""
    contacts = explode_pairs(
        chain_of_custody.where(F.col("evidence_id").isNotNull()), ["evidence_id"], "handlers", "personnel_id"
    )
    return (
        contacts.join(personnel.select("personnel_id", "p_name", "p_role"), "personnel_id")
        .select("personnel_id", "p_name", "p_role", "evidence_id")
        .orderBy("personnel_id", "evidence_id")
    )


EVIDENCE_HANDLERS_SQL = """
SELECT DISTINCT p.personnel_id, p.p_name, p.p_role, h.evidence_id
FROM (SELECT evidence_id, unnest(handlers) AS personnel_id FROM chain_of_custody WHERE evidence_id IS NOT NULL) h
JOIN personnel p ON p.personnel_id = h.personnel_id
ORDER BY p.personnel_id, h.evidence_id
"""


def custody_log(chain_of_custody: DataFrame) -> DataFrame:
    """Every transfer linked to an item, ordered by item, time of day as text, then transfer id."""
    return (
        chain_of_custody.where(F.col("evidence_id").isNotNull())
        .select("evidence_id", "custody_id", "custody_timestamp", "transfer_reason")
        .distinct()
        .orderBy("evidence_id", "custody_timestamp", "custody_id")
    )


CUSTODY_LOG_SQL = """
SELECT DISTINCT evidence_id, custody_id, custody_timestamp, transfer_reason
FROM chain_of_custody WHERE evidence_id IS NOT NULL
ORDER BY evidence_id, custody_timestamp NULLS FIRST, custody_id
"""

LAB_FOUND, NO_LAB = "Lab Transfer Found", "No Lab Transfer"


def custody_chain_status(
    evidence_items: DataFrame, chain_of_custody: DataFrame, include_missing: bool = False
) -> DataFrame:
    """Grade each item's custody chain by its number of transfers; flag any transfer sent to lab.

    1 transfer is INCOMPLETE, 2 MINIMAL, 3 or more GOOD. Items without transfers
    are left out unless ``include_missing``, which grades them MISSING.
    """
    per_item = (
        chain_of_custody.where(F.col("evidence_id").isNotNull())
        .groupBy("evidence_id")
        .agg(
            F.count_distinct("custody_id").alias("custody_count"),
            F.max(F.coalesce(fold("transfer_reason") == "sent to lab", F.lit(False))).alias("to_lab"),
        )
    )
    items = evidence_items.select("evidence_id", "evidence_type").distinct()
    graded = items.join(per_item, "evidence_id", "left" if include_missing else "inner")
    count = F.coalesce(F.col("custody_count"), F.lit(0).cast("bigint"))
    status = (
        F.when(count == 0, "MISSING").when(count == 1, "INCOMPLETE").when(count == 2, "MINIMAL").otherwise("GOOD")
    )
    lab = F.when(F.coalesce(F.col("to_lab"), F.lit(False)), LAB_FOUND).otherwise(NO_LAB)
    return graded.select(
        "evidence_id",
        "evidence_type",
        status.alias("chain_status"),
        count.alias("custody_count"),
        lab.alias("lab_transfer"),
    ).orderBy("custody_count", "evidence_id")


_CUSTODY_CHAIN_STATUS_SQL = """
WITH items AS (SELECT DISTINCT evidence_id, evidence_type FROM evidence_items),
per_item AS (
  SELECT evidence_id, count(DISTINCT custody_id) AS custody_count,
         bool_or(coalesce(lower(trim(transfer_reason)) = 'sent to lab', false)) AS to_lab
  FROM chain_of_custody WHERE evidence_id IS NOT NULL GROUP BY evidence_id)
SELECT i.evidence_id, i.evidence_type,
       CASE WHEN coalesce(p.custody_count, 0) = 0 THEN 'MISSING' WHEN p.custody_count = 1 THEN 'INCOMPLETE'
            WHEN p.custody_count = 2 THEN 'MINIMAL' ELSE 'GOOD' END AS chain_status,
       coalesce(p.custody_count, 0) AS custody_count,
       CASE WHEN coalesce(p.to_lab, false) THEN 'Lab Transfer Found' ELSE 'No Lab Transfer' END AS lab_transfer
FROM items i {join} per_item p ON p.evidence_id = i.evidence_id
ORDER BY custody_count
"""
CUSTODY_CHAIN_STATUS_SQL = _CUSTODY_CHAIN_STATUS_SQL.format(join="JOIN")
CUSTODY_CHAIN_STATUS_WITH_MISSING_SQL = _CUSTODY_CHAIN_STATUS_SQL.format(join="LEFT JOIN")


def evidence_custody_outer(evidence_items: DataFrame, chain_of_custody: DataFrame) -> DataFrame:
    """Every item with each staffed transfer (transfer, handler), or one row of nulls without any."""
    staffed = (
        chain_of_custody.where(F.col("evidence_id").isNotNull())
        .select("evidence_id", "custody_id", "custody_timestamp", F.explode("handlers").alias("personnel_id"))
        .distinct()
    )
    items = evidence_items.select("evidence_id", "evidence_type").distinct()
    return items.join(staffed, "evidence_id", "left").select(
        "evidence_id", "evidence_type", "custody_id", "custody_timestamp", "personnel_id"
    )


EVIDENCE_CUSTODY_OUTER_SQL = """
WITH items AS (SELECT DISTINCT evidence_id, evidence_type FROM evidence_items),
staffed AS (
  SELECT DISTINCT evidence_id, custody_id, custody_timestamp, personnel_id
  FROM (SELECT evidence_id, custody_id, custody_timestamp, unnest(handlers) AS personnel_id
        FROM chain_of_custody WHERE evidence_id IS NOT NULL) s)
SELECT i.evidence_id, i.evidence_type, s.custody_id, s.custody_timestamp, s.personnel_id
FROM items i LEFT JOIN staffed s ON s.evidence_id = i.evidence_id
"""


def evidence_custody_history(
    evidence_items: DataFrame, chain_of_custody: DataFrame, personnel: DataFrame, department: DataFrame
) -> DataFrame:
    """One row per transfer and handler of each item, with the handler's name and department.

    A transfer belongs to an item only when both its item and case ids match.
    """
    items = evidence_items.select("evidence_id", "case_id", "evidence_type").distinct()
    transfers = chain_of_custody.select(
        "custody_id", "evidence_id", "case_id", "custody_timestamp", "transfer_reason",
        F.explode("handlers").alias("personnel_id"),
    ).distinct()
    staff = personnel.select("personnel_id", F.col("p_name").alias("handled_by"), "did").join(
        department.select("did", F.col("dname").alias("department")), "did"
    )
    return (
        transfers.join(items, ["evidence_id", "case_id"])
        .join(staff, "personnel_id")
        .select(
            "evidence_id", "evidence_type", "custody_id", "custody_timestamp", "transfer_reason",
            "handled_by", "department", "personnel_id",
        )
        .orderBy("evidence_id", "custody_timestamp")
    )


EVIDENCE_CUSTODY_HISTORY_SQL = """
WITH items AS (SELECT DISTINCT evidence_id, case_id, evidence_type FROM evidence_items),
t AS (SELECT DISTINCT custody_id, evidence_id, case_id, custody_timestamp, transfer_reason, personnel_id
      FROM (SELECT *, unnest(handlers) AS personnel_id FROM chain_of_custody) x)
SELECT i.evidence_id, i.evidence_type, t.custody_id, t.custody_timestamp, t.transfer_reason,
       p.p_name AS handled_by, d.dname AS department, t.personnel_id
FROM t JOIN items i ON i.evidence_id = t.evidence_id AND i.case_id = t.case_id
JOIN personnel p ON p.personnel_id = t.personnel_id
JOIN department d ON d.did = p.did
ORDER BY i.evidence_id, t.custody_timestamp
"""

BIOLOGICAL = "biological sample"
BLOOD_TYPING, FINGERPRINT = "blood typing", "fingerprint comparison"


def tested_bio_evidence(evidence_items: DataFrame, lab_analysis: DataFrame, strict: bool = False) -> DataFrame:
    """Biological samples counted as tested.

    The literal rule admits a sample analysed by blood typing, or any sample at
    all once a fingerprint comparison exists anywhere (the rule's OR binds
    outside the per-sample condition). ``strict`` requires the sample itself to
    have been analysed by either technique. The uncorrelated part is a scalar
    EXISTS, evaluated once, not a join.
    """
    samples = (
        evidence_items.where(fold("evidence_type") == BIOLOGICAL).select("case_id", "evidence_id").distinct()
    )
    if strict:
        tested = lab_analysis.where(folded_in("technique_used", [BLOOD_TYPING, FINGERPRINT]))
        return samples.join(tested.select("evidence_id"), "evidence_id", "left_semi").select("case_id", "evidence_id")
    blood = lab_analysis.where(fold("technique_used") == BLOOD_TYPING).select("evidence_id").distinct()
    any_fingerprint = lab_analysis.where(fold("technique_used") == FINGERPRINT).exists()
    flagged = flag_exists(samples, blood, "evidence_id", "_blood")
    return flagged.where(F.col("_blood") | any_fingerprint).select("case_id", "evidence_id")


TESTED_BIO_EVIDENCE_SQL = """
SELECT DISTINCT e.case_id, e.evidence_id FROM evidence_items e
WHERE lower(trim(e.evidence_type)) = 'biological sample'
  AND EXISTS (SELECT 1 FROM lab_analysis l
              WHERE (l.evidence_id = e.evidence_id AND lower(trim(l.technique_used)) = 'blood typing')
                 OR lower(trim(l.technique_used)) = 'fingerprint comparison')
"""

TESTED_BIO_EVIDENCE_STRICT_SQL = """
SELECT DISTINCT e.case_id, e.evidence_id FROM evidence_items e
WHERE lower(trim(e.evidence_type)) = 'biological sample'
  AND EXISTS (SELECT 1 FROM lab_analysis l WHERE l.evidence_id = e.evidence_id
              AND lower(trim(l.technique_used)) IN ('blood typing', 'fingerprint comparison'))
"""


def fully_cleared_cases(
    cases: DataFrame, evidence_items: DataFrame, lab_analysis: DataFrame, personnel: DataFrame, level: int = 1
) -> DataFrame:
    """Cases whose every item was analysed, and analysed only by staff of clearance <= ``level``.

    Items and analyses match on both item and case id. A null clearance or an
    analyst unknown to personnel does not disqualify. Cases without evidence
    qualify. Both disqualifying conditions become sets of case ids that are
    anti-joined away.
    """
    items = evidence_items.select("evidence_id", "case_id").distinct()
    pairs = lab_analysis.select("evidence_id", "case_id", "personnel_id")
    unanalysed = items.join(pairs, ["evidence_id", "case_id"], "left_anti").select("case_id")
    over_cleared = (
        pairs.join(personnel.where(F.col("clearance_lvl") > level).select("personnel_id"), "personnel_id", "left_semi")
        .select("evidence_id", "case_id")
        .distinct()
        .join(items, ["evidence_id", "case_id"], "left_semi")
        .select("case_id")
    )
    disqualified = unanalysed.unionByName(over_cleared).distinct()
    return cases.select("case_id").join(disqualified, "case_id", "left_anti")


FULLY_CLEARED_CASES_SQL = with_current_cases_sql("""
SELECT c.case_id FROM current_cases c
WHERE c.case_id NOT IN (
  SELECT e.case_id FROM evidence_items e
  LEFT JOIN lab_analysis l ON l.evidence_id = e.evidence_id AND l.case_id = e.case_id
  LEFT JOIN personnel p ON p.personnel_id = l.personnel_id
  WHERE l.analysis_id IS NULL OR p.clearance_lvl > 1)
""")


def evidence_lab_turnaround(evidence_items: DataFrame, lab_analysis: DataFrame) -> DataFrame:
    """Per evidence type and technique: analyses and mean days from collection to analysis."""
    items = evidence_items.select("evidence_id", "evidence_type", "collection_date").distinct()
    analyses = lab_analysis.select("analysis_id", "evidence_id", "technique_used", "analysis_date").distinct()
    return (
        analyses.join(items, "evidence_id")
        .groupBy(fold("evidence_type").alias("evidence_type"), fold("technique_used").alias("technique_used"))
        .agg(
            F.count_distinct("analysis_id").alias("n_analyses"),
            F.avg(days_between("analysis_date", "collection_date")).alias("avg_days"),
        )
    )


EVIDENCE_LAB_TURNAROUND_SQL = """
WITH items AS (SELECT DISTINCT evidence_id, evidence_type, collection_date FROM evidence_items),
a AS (SELECT DISTINCT analysis_id, evidence_id, technique_used, analysis_date FROM lab_analysis)
SELECT lower(trim(i.evidence_type)) AS evidence_type, lower(trim(a.technique_used)) AS technique_used,
       count(DISTINCT a.analysis_id) AS n_analyses,
       avg(date_diff('day', i.collection_date, a.analysis_date)) AS avg_days
FROM a JOIN items i ON i.evidence_id = a.evidence_id
GROUP BY 1, 2
"""


def _labelled(cases: DataFrame, crime_type: DataFrame) -> DataFrame:
    """Current cases with each distinct label, or one null label when they have none."""
    return cases.select("case_id", "case_status", "open_date").join(case_labels(crime_type), "case_id", "left")


def case_summary(
    cases: DataFrame,
    crime_type: DataFrame,
    evidence_items: DataFrame,
    lab_analysis: DataFrame,
    distinct_evidence: bool = False,
) -> DataFrame:
    """Evidence and analysis counts per case and label.

    By default an item with k matching analyses (same item and case) counts k
    times as evidence, as the summary view counts joined rows; ``distinct_evidence``
    counts each item once. Counts are aggregated per item, then per case, before
    the labels multiply the rows.
    """
    analyses = lab_analysis.select("analysis_id", "evidence_id", "case_id").distinct()
    if distinct_evidence:
        items = evidence_items.select("evidence_id", "case_id").distinct()
        counts = (
            items.join(analyses, ["evidence_id", "case_id"], "left")
            .groupBy("case_id")
            .agg(
                F.count_distinct("evidence_id").alias("evidence_count"),
                F.count_distinct("analysis_id").alias("analysis_count"),
            )
        )
    else:
        per_pair = analyses.groupBy("evidence_id", "case_id").agg(F.count(F.lit(1)).alias("k"))
        k = F.coalesce(F.col("k"), F.lit(0).cast("bigint"))
        counts = (
            evidence_items.distinct()
            .join(per_pair, ["evidence_id", "case_id"], "left")
            .groupBy("case_id")
            .agg(
                F.sum(F.greatest(k, F.lit(1).cast("bigint"))).alias("evidence_count"),
                F.sum(k).alias("analysis_count"),
            )
        )
    zero = F.lit(0).cast("bigint")
    return (
        _labelled(cases, crime_type)
        .join(counts, "case_id", "left")
        .select(
            "case_id", "case_status", "open_date", "crime_type",
            F.coalesce("evidence_count", zero).alias("evidence_count"),
            F.coalesce("analysis_count", zero).alias("analysis_count"),
        )
    )


CASE_SUMMARY_SQL = with_current_cases_sql("""
, labels AS (SELECT DISTINCT case_id, lower(trim(crime_type)) AS crime_type FROM crime_type WHERE crime_type IS NOT NULL)
, counts AS (
  SELECT e.case_id, count(e.evidence_id) AS evidence_count, count(l.analysis_id) AS analysis_count
  FROM (SELECT DISTINCT * FROM evidence_items) e
  LEFT JOIN lab_analysis l ON l.evidence_id = e.evidence_id AND l.case_id = e.case_id
  GROUP BY e.case_id)
SELECT c.case_id, c.case_status, c.open_date, lb.crime_type,
       coalesce(n.evidence_count, 0) AS evidence_count, coalesce(n.analysis_count, 0) AS analysis_count
FROM current_cases c
LEFT JOIN labels lb ON lb.case_id = c.case_id
LEFT JOIN counts n ON n.case_id = c.case_id
""")

CASE_SUMMARY_DISTINCT_EVIDENCE_SQL = with_current_cases_sql("""
, labels AS (SELECT DISTINCT case_id, lower(trim(crime_type)) AS crime_type FROM crime_type WHERE crime_type IS NOT NULL)
, counts AS (
  SELECT e.case_id, count(DISTINCT e.evidence_id) AS evidence_count, count(DISTINCT l.analysis_id) AS analysis_count
  FROM evidence_items e
  LEFT JOIN lab_analysis l ON l.evidence_id = e.evidence_id AND l.case_id = e.case_id
  GROUP BY e.case_id)
SELECT c.case_id, c.case_status, c.open_date, lb.crime_type,
       coalesce(n.evidence_count, 0) AS evidence_count, coalesce(n.analysis_count, 0) AS analysis_count
FROM current_cases c
LEFT JOIN labels lb ON lb.case_id = c.case_id
LEFT JOIN counts n ON n.case_id = c.case_id
""")
