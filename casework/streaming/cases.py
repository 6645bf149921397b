"""Streaming case jobs: the current case table and the monthly report, kept up to date from feeds.

Case versions arrive in any order and late. The stream keeps, per case, the best
version seen so far in Spark's state store (a ``max`` over the same ordered
struct the batch merge uses), so a version older than the one held can never
replace it. Each micro-batch logs the cases it changed; the current table is
the merge of that log, which equals the batch merge over all versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators.integrity import union_all
from casework.plans.cases import CURRENT_CASES_SQL, current_cases, latest_version
from casework.plans.department_load import FIRST_MONTH, LAST_MONTH
from casework.plans.reports import METRICS, MONTHLY_REPORT_ALL_MONTHS_SQL, month_grid
from casework.sources.snapshots import SnapshotWriter
from casework.streaming.feeds import BatchLog, committed_versions, read_stream, run_to_end

_VERSION_FIELDS = ("open_date", "close_date", "investigation_tid", "assigned_staff", "recorded_at")


def _merge_versions(logged: DataFrame) -> DataFrame:
    """Logged case versions merged to the best one per case, keeping the newest batch id."""
    return (
        logged.groupBy("case_id")
        .agg(latest_version("investigation_tid", "assigned_staff"), F.max("batch").alias("batch"))
        .select("case_id", *[F.col(f"v.{c}").alias(c) for c in _VERSION_FIELDS], "batch")
    )


def current_case_log(spark: SparkSession, work: str, compact_every: int = 20) -> BatchLog:
    return BatchLog(spark, f"{work}/current_cases", _merge_versions, compact_every)


def current_case_table(spark: SparkSession, work: str) -> DataFrame:
    """The current case table: the logged versions merged, with case_status derived on read."""
    logged = current_case_log(spark, work).read()
    if logged is None:
        raise FileNotFoundError(f"no case versions processed yet under {work}")
    return current_cases(logged.select("case_id", *_VERSION_FIELDS))


def stream_current_cases(
    spark: SparkSession,
    root: str,
    work: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = 20,
    trigger_every: str | None = None,
) -> DataFrame:
    """Keep the current case table up to date from the case_record feed; resumable from ``work``.

    ``work`` holds the checkpoint and the table log. Rerunning with the same
    ``work`` after a stop resumes where the last committed micro-batch ended.
    Each micro-batch upserts the cases it changed as a delta; every
    ``compact_every`` batches the deltas are merged into a new base.
    """
    versions = read_stream(spark, root, "case_record", max_files_per_trigger)
    best = versions.groupBy("case_id").agg(latest_version("investigation_tid", "assigned_staff"))
    log = current_case_log(spark, work, compact_every)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.select("case_id", *[F.col(f"v.{c}").alias(c) for c in _VERSION_FIELDS]), batch_id)

    run_to_end(best, f"{work}/checkpoint/current_cases", upsert, trigger_every=trigger_every)
    return current_case_table(spark, work)


STREAM_CURRENT_CASES_SQL = CURRENT_CASES_SQL

# The five report feeds share one stream of (kind, key, version) rows, so a single
# stateful aggregation keeps the latest version of every case and one copy of every
# other id. The date fields mean: for cases open and close date; for items the
# collection date, analyses the analysis date, staff the end date, warrants the issue date.
_REPORT_FEEDS = {
    "case": ("case_record", "case_id", "open_date", "close_date"),
    "evidence": ("evidence_items", "evidence_id", "collection_date", None),
    "analysis": ("lab_analysis", "analysis_id", "analysis_date", None),
    "staff": ("personnel", "personnel_id", "end_date", None),
    "warrant": ("warrant", "warrant_id", "issue_date", None),
}


def _report_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None) -> DataFrame:
    parts = []
    for kind, (table, key, first, second) in _REPORT_FEEDS.items():
        s = read_stream(spark, root, table, max_files_per_trigger)
        is_case = kind == "case"
        parts.append(
            s.select(
                F.lit(kind).alias("kind"),
                F.col(key).alias("key"),
                (F.col("recorded_at") if is_case else F.lit(None).cast("timestamp_ntz")).alias("recorded_at"),
                (F.col(second).isNotNull() if second else F.lit(False)).alias("has_second"),
                F.col(first).alias("first"),
                (F.col(second) if second else F.lit(None).cast("date")).alias("second"),
                (F.col("investigation_tid") if is_case else F.lit(None).cast("bigint")).alias("tid"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_REPORT_FIELDS = ("recorded_at", "has_second", "first", "second", "tid")
#: Folders that the keys of the report log are dealt into; a micro-batch reads those of its own keys.
_SHARDS = 16


def _merge_report_rows(logged: DataFrame) -> DataFrame:
    return (
        logged.groupBy("kind", "key", "shard")
        .agg(F.max(F.struct(*_REPORT_FIELDS)).alias("v"), F.max("batch").alias("batch"))
        .select("kind", "key", *[F.col(f"v.{c}").alias(c) for c in _REPORT_FIELDS], "batch", "shard")
    )


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    """What the latest versions in ``rows`` add to the report, or (``sign`` -1) take away: ``year``, ``month``, ``figure``, ``amount``.

    Staff who have not left count without a month. The days of closed cases are summed up for their mean.
    """
    def figure(when: Column, name: str, date: str | None = None, amount: Column | int = 1) -> Column:
        day = F.col(date) if date else F.lit(None).cast("date")
        value = amount if isinstance(amount, Column) else F.lit(amount)
        return F.when(when, F.struct(
            F.year(day).alias("year"), F.month(day).alias("month"), F.lit(name).alias("figure"), (sign * value).cast("bigint").alias("amount")
        ))

    is_case, dated = F.col("kind") == "case", F.col("first").isNotNull()
    closed = is_case & dated & F.col("second").isNotNull()
    figures = [
        figure(is_case & dated, "opened", "first"),
        figure(closed, "closed", "second"),
        figure(closed, "days", "second", F.datediff("second", "first")),
        figure((F.col("kind") == "evidence") & dated, "collected", "first"),
        figure((F.col("kind") == "analysis") & dated, "analyzed", "first"),
        figure((F.col("kind") == "warrant") & dated, "issued", "first"),
        figure((F.col("kind") == "staff") & ~dated, "active"),
    ]
    return rows.select(F.explode(F.array_compact(F.array(*figures))).alias("f")).select("f.*")


def _sums(parts: DataFrame) -> DataFrame:
    return parts.groupBy("year", "month", "figure").agg(F.sum("amount").alias("amount"))


def report_from_sums(spark: SparkSession, sums: DataFrame) -> DataFrame:
    """The report over every month, from the sums kept for it."""
    figures = ["opened", "closed", "collected", "analyzed", "issued", "days"]
    by_month = sums.where("month is not null").groupBy("year", "month").pivot("figure", figures).agg(F.sum("amount"))
    active = sums.where("figure = 'active'").agg(F.coalesce(F.sum("amount"), F.lit(0))).scalar()
    months = month_grid(spark, FIRST_MONTH, LAST_MONTH).join(by_month, ["year", "month"], "left").fillna(0, figures[:5])
    mean = F.when(F.col("closed") > 0, F.round(F.col("days") / F.col("closed"), 0))
    values = dict(zip(METRICS, [F.col("opened"), F.col("closed"), F.col("collected"), F.col("analyzed"), active, F.col("issued"), mean]))
    pairs = [F.struct(F.lit(name).alias("metric"), value.cast("bigint").alias("v")) for name, value in values.items()]
    return months.select("year", "month", F.explode(F.array(*pairs)).alias("m")).select("year", "month", "m.metric", "m.v")


def stream_monthly_report(
    spark: SparkSession,
    root: str,
    work: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = 20,
    trigger_every: str | None = None,
) -> DataFrame:
    """Keep the all-months report current as the five feeds arrive; resumable from ``work``.

    The state store keeps the latest version of every case and one copy of every
    other id. For each key that a micro-batch changes, the version before is looked up
    in the log; what it had added to its months is taken away, and what the new one adds
    is put in. So the work follows the changed keys, not the history. The sums and the
    report are published as a new version after every micro-batch; the newest report is returned.
    """
    stream = _report_stream(spark, root, max_files_per_trigger)
    latest = stream.groupBy("kind", "key").agg(F.max(F.struct(*_REPORT_FIELDS)).alias("v"))
    log = BatchLog(spark, f"{work}/report_log", _merge_report_rows, compact_every, by=["shard"])

    def refresh(batch: DataFrame, batch_id: int) -> None:
        shard = F.pmod(F.xxhash64("kind", "key"), F.lit(_SHARDS)).cast("int")
        rows = batch.select("kind", "key", *[F.col(f"v.{c}").alias(c) for c in _REPORT_FIELDS], shard.alias("shard"))
        log.write(rows.repartition("shard"), batch_id)
        new = spark.read.option("basePath", log.path).parquet(f"{log.path}/batch={batch_id}")
        parts, before = [_contributions(new, 1)], log.read(before=batch_id)
        if before is not None:
            shards = [row.shard for row in new.select("shard").distinct().collect()]
            old = before.where(F.col("shard").isin(shards)).join(new.select("kind", "key"), ["kind", "key"], "left_semi")
            parts.append(_contributions(_merge_report_rows(old), -1))
        earlier = [v for v in committed_versions(spark, f"{work}/report", "v") if v < batch_id]
        if earlier:
            parts.append(spark.read.parquet(f"{work}/report/v{earlier[-1]:08d}/sums.parquet"))
        writer = SnapshotWriter(spark, f"{work}/report/v{batch_id:08d}")
        sums = spark.read.parquet(writer.write("sums", _sums(union_all(parts)).coalesce(1)))  # a few rows for each month
        writer.write("report", report_from_sums(spark, sums))
        writer.publish(replay=True)

    run_to_end(latest, f"{work}/checkpoint/report", refresh, trigger_every=trigger_every)
    versions = committed_versions(spark, f"{work}/report", "v")
    if not versions:
        raise FileNotFoundError(f"no report feeds processed yet under {work}")
    return spark.read.parquet(f"{work}/report/v{versions[-1]:08d}/report.parquet")


STREAM_MONTHLY_REPORT_SQL = MONTHLY_REPORT_ALL_MONTHS_SQL
