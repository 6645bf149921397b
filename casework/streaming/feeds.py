"""Reading tables as streams and keeping per-micro-batch logs.

A feed is a table folder into which new Parquet files arrive (a single file is
read as a one-file feed). Each streaming job writes what one micro-batch
produced to ``<log>/batch=<id>``, committed by a rename; a batch replayed after a
restart finds its folder committed and skips it, so a replay never appends twice. Readers merge the log: every
logged value is monotone (a later version, a larger set, a revised decision
carrying a higher batch id), so the merge is a max per key.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from casework.schema import SCHEMAS
from casework.sources.snapshots import path_exists
from casework.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` under ``root`` as a file stream with its declared schema."""
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("basePath", root).parquet(path + "*")


def write_batch(df: DataFrame, log: str, batch_id: int, by: Sequence[str] = ()) -> None:
    """Write one micro-batch's output to its own folder, once, with a sub-folder for each value of ``by``.

    The rows are written to a private staging folder and renamed into
    ``batch=<id>`` in one step. A micro-batch replayed after a restart finds its
    folder already committed and writes nothing, so output is neither doubled
    nor lost, and no earlier output is ever deleted. The folder remembers the
    streaming query that wrote it: a query that starts anew, without the
    checkpoint, counts its batches from 0 again and must not take them for replays.
    """
    spark = df.sparkSession
    target = f"{log.rstrip('/')}/batch={batch_id}"
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
    if path_exists(spark, target):
        if not path_exists(spark, f"{target}/_query-{query}"):
            raise FileExistsError(f"{target} was written by another streaming query; give this one its own work folder")
        return
    staging = f"{log.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    df.write.partitionBy(*by).parquet(staging)
    jvm = spark.sparkContext._jvm
    src, dst = jvm.org.apache.hadoop.fs.Path(staging), jvm.org.apache.hadoop.fs.Path(target)
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.createNewFile(jvm.org.apache.hadoop.fs.Path(f"{staging}/_query-{query}"))
    if not fs.rename(src, dst) and not fs.exists(dst):
        raise OSError(f"could not commit micro-batch output {target}")


def run_to_end(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    trigger_every: str | None = None,
) -> None:
    """Run the stream; progress is kept in ``checkpoint``.

    By default everything available now is processed and the call returns.
    With ``trigger_every`` (such as ``"1 minute"``) the query keeps running as
    a service, one micro-batch per interval, until it is stopped. Restarting
    with the same checkpoint resumes after the last committed micro-batch; a
    batch that was running when the job stopped is replayed.
    """
    writer: DataStreamWriter = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
    )
    writer = writer.trigger(processingTime=trigger_every) if trigger_every else writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def committed_versions(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Sorted numbers of the sub-folders of ``folder`` named ``<prefix><number>``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit())


class BatchLog:
    """A table kept as per-micro-batch deltas plus periodic compacted bases.

    Micro-batch ``k`` writes its rows to ``<path>/batch=k`` once (a replay skips it).
    Every ``compact_every`` batches the merged state, ``merge`` over the newest
    base and the deltas after it, is written under ``<path>/_base`` and published
    by one rename, so a read touches one base and at most ``compact_every``
    deltas however long the stream has run. ``merge`` must keep a ``batch``
    column and be idempotent: merging merged rows again changes nothing. Readers that filter by
    the columns ``by`` read only the folders with those values.
    """

    def __init__(
        self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], compact_every: int = 20, by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.merge = merge
        self.compact_every = compact_every
        self.by = by

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _batches(self, folder: str, prefix: str) -> list[int]:
        return committed_versions(self.spark, folder, prefix)

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.path, batch_id, self.by)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The logged rows (newest base plus later deltas), optionally only batches before ``before``."""
        bases = [b for b in self._batches(f"{self.path}/_base", "v=") if before is None or b < before]
        deltas = self._batches(self.path, "batch=")
        base_id = bases[-1] if bases else -1
        wanted = [d for d in deltas if d > base_id and (before is None or d < before)]
        parts = []
        if bases:
            parts.append(self.spark.read.parquet(f"{self.path}/_base/v={base_id}"))
        if wanted:
            delta = self.spark.read.option("basePath", self.path).parquet(
                *[f"{self.path}/batch={d}" for d in wanted]
            )
            parts.append(delta.select(*(parts[0].columns if parts else delta.columns)))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def compact(self, batch_id: int) -> None:
        """Write the merged state up to ``batch_id`` as a new base (kept if it already exists)."""
        from casework.sources.snapshots import SnapshotWriter

        logged = self.read(before=batch_id + 1)
        if logged is None:
            return
        writer = SnapshotWriter(self.spark, f"{self.path}/_base/v={batch_id}")
        if path_exists(self.spark, writer.target):
            return
        writer.write("rows", self.merge(logged), by=self.by)
        fs, jvm = self._fs()
        staging = jvm.org.apache.hadoop.fs.Path(f"{writer.staging}/rows.parquet")
        target = jvm.org.apache.hadoop.fs.Path(writer.target)
        if not fs.rename(staging, target):
            raise OSError(f"could not publish compacted base {writer.target}")


def reused(handler: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a micro-batch handler that reads its batch more than once.

    The batch is persisted for the duration of the handler, so the stateful plan
    behind it runs once per micro-batch instead of once per output written. A
    lost cached block is recomputed from the batch's own input.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    return run
