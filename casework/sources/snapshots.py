"""Writing new table snapshots and publishing them atomically.

Jobs never overwrite a snapshot that may be being read. Each run writes every
table under a private staging folder; only when all tables are complete is the
staging folder renamed into place, a single metadata operation. A stopped run
therefore leaves nothing visible under the published name.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

T = TypeVar("T")


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    It is read from the session (``spark.checkpoint.dir``). Only when the session
    names none and runs on this machine alone, as in a test, a private folder is
    created and set; a cluster needs the setting.
    """
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="casework-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the work root."""
    return f"{work_root(spark)}/casework/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the work root and read it back.

    Later steps then start from files that every executor can read, so what they
    share is computed once, and an executor lost afterwards costs only its running tasks.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


class SnapshotWriter:
    """Stage tables for one snapshot, then publish them together.

    ``publish`` renames the staging folder to ``target``, which must not exist yet: a
    published snapshot is never replaced under a reader, and a new one never lost.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target.rstrip("/")
        parent = os.path.dirname(self.target)
        self.staging = f"{parent}/_staging-{uuid.uuid4().hex}"
        self.tables: list[str] = []

    def write(self, name: str, df: DataFrame, mode: str = "errorifexists", by: Sequence[str] = ()) -> str:
        path = f"{self.staging}/{name}.parquet"
        df.write.mode(mode).partitionBy(*by).parquet(path)
        self.tables.append(name)
        return path

    def write_counted(
        self,
        name: str,
        df: DataFrame,
        metrics: Mapping[str, Column],
        keep: Column | None = None,
        drop: list[str] | None = None,
    ) -> dict:
        """Write ``df`` (only rows satisfying ``keep``, without ``drop`` columns); return ``metrics`` over all of ``df``.

        The metrics are aggregated while the rows are written, in the same stage,
        so counting costs no second pass over the data; Spark applies each
        successful task's metrics once, also when tasks are retried.
        """
        observation = Observation(f"{name}-{uuid.uuid4().hex}")
        observed = df.observe(observation, *[c.alias(k) for k, c in metrics.items()])
        out = observed if keep is None else observed.where(keep)
        self.write(name, out.drop(*(drop or [])))
        return observation.get

    def publish(self, replay: bool = False) -> str:
        """Make the tables visible under ``target``.

        With ``replay`` the caller repeats a run that may have been published before,
        with the same rows; what stands there is then kept.
        """
        fs, staging = _fs(self.spark, self.staging)
        _, target = _fs(self.spark, self.target)
        if not fs.exists(staging):
            fs.mkdirs(staging)
        if fs.exists(target):
            if replay:
                return self.target
            raise FileExistsError(f"{self.target} was published before; give each run a target of its own")
        fs.mkdirs(target.getParent())
        if not fs.rename(staging, target):
            raise OSError(f"could not publish snapshot {self.staging} as {self.target}")
        return self.target

    def path(self, name: str) -> str:
        return f"{self.target}/{name}.parquet"


def batch_writer(spark: SparkSession, store: str, batch_id: str | None = None) -> SnapshotWriter:
    """A writer for one more batch of the store ``store``, a folder that keeps each batch's tables together.

    A batch becomes visible in one rename. A caller that may repeat a batch names it by
    ``batch_id``, so that the repetition can be told from a new one.
    """
    return SnapshotWriter(spark, f"{store.rstrip('/')}/batch-{batch_id or uuid.uuid4().hex}")


def read_batches(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    """The rows of ``table`` in all batches of a store; None if no batch has it."""
    pattern = f"{store.rstrip('/')}/batch-*/{table}.parquet"
    fs, hpath = _fs(spark, pattern)
    return spark.read.parquet(pattern) if fs.globStatus(hpath) else None


def in_parallel(tasks: Sequence[Callable[[], T]], max_workers: int = 8) -> list[T]:
    """Run independent Spark actions (such as table writes) as concurrent jobs; results in task order.

    The session schedules the jobs side by side, so small tables do not wait for
    each other and large ones share the cluster. The first failure is raised
    after all started jobs have finished.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
