"""Shared helpers for operators that read a table of texts."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import casework
from casework.sources.snapshots import stored

#: Bytes of a batch that are converted at a time: as Python objects they take several times as much.
SLICE_BYTES = 4 << 20
#: Applications whose executors have this package.
_supplied: set[str] = set()


def supply_package(spark: SparkSession) -> None:
    """Let the executors' Python import this package, however the session was started."""
    context = spark.sparkContext
    if context.applicationId in _supplied:
        return
    package = Path(casework.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="casework-")) / "casework.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for source in package.rglob("*.py"):
            z.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    _supplied.add(context.applicationId)


def in_tasks(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` with this package at hand in the tasks, and Arrow's spare memory returned after each."""

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()

    supply_package(df.sparkSession)
    return df.mapInArrow(run_and_release, schema)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator needs, as ``id`` and ``text``; a null text counts as empty."""
    return docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(F.col(text_col)).alias("text"))


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def in_slices(batch: pa.RecordBatch, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of at most ``most`` bytes, one row at least."""
    if batch.num_rows > 1 and batch.nbytes > most:
        half = batch.num_rows // 2
        yield from in_slices(batch.slice(0, half), most)
        yield from in_slices(batch.slice(half), most)
    elif batch.num_rows:
        yield batch


def map_batches(df: DataFrame, convert: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``convert``, which treats each row by itself, to ``df`` inside the tasks, a slice of an Arrow batch at a time."""

    def run(batches):
        for batch in batches:
            yield from map(convert, in_slices(batch))

    return in_tasks(df, run, schema)


def sized(df: DataFrame, name: str, broadcast_rows: int) -> DataFrame:
    """``df`` written out, and marked for broadcast only if it has at most ``broadcast_rows`` rows.

    A larger table is joined by a shuffle.
    """
    df = stored(df, name)
    return F.broadcast(df) if df.count() <= broadcast_rows else df


def packed(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as one column ``row``, so that its columns can't clash with an operator's own."""
    return docs.select(F.struct("*").alias("row"))


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not in the one column of ``ids``, all columns unchanged."""
    dropped = sized(ids.toDF("_dropped").distinct(), "dropped_ids", broadcast_rows=500_000)
    rows = packed(docs)
    return rows.join(dropped, F.col(f"row.{id_col}").cast("long") == F.col("_dropped"), "left_anti").select("row.*")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, read once where the job is planned and shipped to the tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
