"""Removing passages of one or more lines that repeat across documents.

A window rolls over the hashes of a text's lines, always with just enough words for a
passage. The line with the smallest hash in a window is a boundary. It depends on
nothing outside the window, so two places that share a passage share its boundaries,
wherever the passage starts and ends. Boundaries that stand in one place only need no
further look. From the others the match is grown: the windows around them are
compared byte by byte, and together they cover the whole passage. Of equal passages
the first stays, and with it the first occurrence of every line.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.texts import id_and_text, in_tasks, stored

#: Passages of fewer words are left alone: short lines repeat by chance or are forms of address.
LEAST_WORDS = 20


def shortest_runs(lines: list[str], least_words: int = LEAST_WORDS) -> Iterator[tuple[int, int]]:
    """The first and last line of each run that has ``least_words`` words but not without its last line, or not without its first.

    Runs start and end at lines with words; blank lines inside belong to them.
    """
    counts = [len(line.split()) for line in lines]
    filled = [n for n, words in enumerate(counts) if words]
    before = [0, *accumulate(counts[n] for n in filled)]
    start = 0
    for end in range(len(filled)):
        next_start = start
        while before[end + 1] - before[next_start] >= least_words:
            yield filled[next_start], filled[end]
            next_start += 1
        if 0 < start == next_start:  # No run from a line ends here, but the shortest one back from here does.
            yield filled[start - 1], filled[end]
        start = next_start


def _line_hash(line: str) -> int:
    return int.from_bytes(blake2b(line.encode(), digest_size=8).digest(), signed=True)


def bounded_runs(lines: list[str], least_words: int = LEAST_WORDS) -> Iterator[tuple[int, int, tuple[int, int]]]:
    """Each of the ``shortest_runs`` with its boundary: the smallest hash of a line with words, and the line's place."""
    hashes = [(_line_hash(line), n) if line.split() else None for n, line in enumerate(lines)]
    for a, b in shortest_runs(lines, least_words):
        yield a, b, min(filter(None, hashes[a : b + 1]))


def _boundaries(docs: DataFrame) -> DataFrame:
    """The boundaries of each text: ``id``, ``version``, ``boundary`` and in how many ``places`` of the text it stands."""

    def run(batches):
        for batch in batches:
            rows = []
            for i, version, text in zip(*(c.to_pylist() for c in batch.columns)):
                places = Counter(boundary for boundary, _ in {x[2] for x in bounded_runs(text.split("\n"))})
                rows += [(i, version, boundary, n) for boundary, n in places.items()]
            if rows:
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], ["id", "version", "boundary", "places"])

    return in_tasks(docs, run, "id long, version long, boundary long, places int")


def _runs_at(docs: DataFrame) -> DataFrame:
    """The runs of lines around the ``boundaries`` listed beside each text: ``id``, ``version``, ``start``, ``end``, ``content``."""

    def run(batches):
        for batch in batches:
            rows = []
            for i, version, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
                lines, wanted = text.split("\n"), set(wanted)
                rows += [(i, version, a, b, "\n".join(lines[a : b + 1])) for a, b, (boundary, _) in bounded_runs(lines) if boundary in wanted]
            if rows:
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string())
                names = ["id", "version", "start", "end", "content"]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    return in_tasks(docs, run, "id long, version long, start int, end int, content string")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """The runs of lines to remove: ``id``, ``version``, ``start``, ``end``. ``docs`` has ``id``, ``version`` and ``text``.

    Of equal runs the one in the document with the smallest id, and there the first,
    stays. A run that overlaps this first one is no copy of it.
    """
    docs = docs.select("id", "version", "text")
    boundaries = stored(_boundaries(docs).distinct(), "line_boundaries")
    repeated = boundaries.groupBy("boundary").agg(F.sum("places").alias("n")).where("n > 1").select("boundary")
    listed = boundaries.join(repeated, "boundary").groupBy("id", "version").agg(F.collect_list("boundary").alias("boundaries"))
    near = docs.join(listed, ["id", "version"]).select("id", "version", "text", "boundaries")
    runs = stored(_runs_at(near).distinct(), "line_runs")
    first = runs.groupBy("content").agg(F.min(F.struct("id", "version", "start")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    elsewhere = (F.col("id") != F.col("first.id")) | (F.col("version") != F.col("first.version"))
    apart = elsewhere | (F.col("start") > F.col("first.start") + F.col("end") - F.col("start"))
    return runs.join(first, "content").where(apart).select("id", "version", "start", "end").distinct()


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the passages that stand elsewhere: ``id``, ``text``, ``removed_chunks``, ``removed_words``.

    ``removed_chunks`` counts the stretches of lines taken out. Null texts count as
    empty. Rows that repeat an id and its text are treated alike, and rows that repeat an id with
    another text are documents of their own. Rows without an id are left as they are. An empty table gives
    an empty result. Other columns are not read.
    """
    rows = id_and_text(docs, id_col, text_col).withColumn("version", F.xxhash64("text"))
    removed = repeated_runs(rows.where("id is not null")).groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    marked = rows.join(removed, ["id", "version"], "left")

    def run(batches):
        for batch in batches:
            texts, counts, words = [], [], []
            for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                gone = {n for r in runs or () for n in range(r["start"], r["end"] + 1)}
                lines = text.split("\n") if gone else [text]
                texts.append("\n".join(line for n, line in enumerate(lines) if n not in gone))
                counts.append(sum(n - 1 not in gone for n in gone))
                words.append(sum(len(lines[n].split()) for n in gone))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int32()), pa.array(words, pa.int64())],
                ["id", "text", "removed_chunks", "removed_words"],
            )

    return in_tasks(marked.select("id", "text", "runs"), run, "id long, text string, removed_chunks int, removed_words long")
