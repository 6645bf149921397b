"""Mining hard negatives: rows of other labels that come close to an anchor, but not as close as its positives.

Vectors are searched dimension by dimension. For each anchor the dimensions are read
in the order of its own largest values, so that scores settle early. What the
dimensions still to come can add at least and at most is known from their smallest
and largest values; rows that can no longer reach a wanted score drop out of the
candidates. The scores of those left at the end are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.llm.texts import stored, supply_package

#: Rows, and anchors, that one task compares at most, about; they bound its memory.
ROWS, ANCHORS = 1 << 16, 1 << 15
#: Dimensions read between two looks at the candidates.
_STEP = 8

_FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


class ScoreWindow(NamedTuple):
    """Scores from ``low`` to ``high``, both included, are wanted."""

    low: float
    high: float


class Columns:
    """Vectors by dimension, with the range of values in each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.values = ids, np.ascontiguousarray(vectors.T)
        self.low, self.high = self.values.min(axis=1), self.values.max(axis=1)

    def best(self, query: np.ndarray, rows: np.ndarray, windows: list[ScoreWindow], count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each window the ids and scores of its ``count`` best ``rows``: high scores first, then small ids."""
        order = np.argsort(-np.abs(query), kind="stable")
        ends = np.stack([query * self.low, query * self.high])[:, order]
        least, most = ends.min(axis=0), ends.max(axis=0)
        scores = np.zeros(len(rows))
        for at in range(0, len(order), _STEP):
            for d in order[at : at + _STEP]:
                scores += query[d] * self.values[d][rows]
            below, above = least[at + _STEP :].sum(), most[at + _STEP :].sum()
            candidates = np.zeros(len(rows), dtype=bool)
            for low, high in windows:
                certain = scores[(scores + below >= low) & (scores + above <= high)]
                if len(certain) >= count:
                    low = max(low, np.partition(certain, -count)[-count] + below)
                candidates |= (scores + above >= low) & (scores + below <= high)
            rows, scores = rows[candidates], scores[candidates]
        for low, high in windows:
            inside = (scores >= low) & (scores <= high)
            ids, found = self.ids[rows[inside]], scores[inside]
            first = np.lexsort((ids, -found))[:count]
            yield ids[first], found[first]


def _usable(vectors: DataFrame, anchors: Column, scale: float, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label``, ``anchor`` and the scaled ``vector`` of the rows that can take part, each once."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite)
    return rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"), scaled.alias("vector"),
    ).distinct()


def _search(rows: DataFrame, queries: DataFrame, parts: int, blocks: int, count: int, window: tuple[int, int] | None) -> DataFrame:
    """The ``count`` best rows for each anchor, or for each of its positives.

    Without ``window`` these are rows of the anchor's label, otherwise rows of other
    labels whose scores lie between the two percentages of the positive's score. The rows are dealt
    into ``parts`` and the anchors into ``blocks``; each part meets each block in one task.
    """

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = {name: [] for name in ("anchor_id", "positive_id", "positive_score", "id", "score")}
        if left.num_rows and right.num_rows:
            ids, labels = left["id"].to_numpy(), left["label"].to_numpy()
            vectors = left["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            columns = Columns(ids, vectors)
            for q in range(right.num_rows):
                anchor, label = right["anchor_id"][q].as_py(), right["own_label"][q].as_py()
                query = right["query"][q].values.to_numpy()
                if window is None:
                    keys, wanted = [(None, None)], [ScoreWindow(-np.inf, np.inf)]
                    allowed = (labels == label) & (ids != anchor)
                else:
                    keys = [(p["id"], p["score"]) for p in right["positives"][q].as_py()]
                    wanted = [ScoreWindow(-(-window[0] * s // 100), window[1] * s // 100) for _, s in keys]
                    allowed = labels != label
                for (positive, own), (near, scores) in zip(keys, columns.best(query, np.flatnonzero(allowed), wanted, count)):
                    new = ([anchor] * len(near), [positive] * len(near), [own] * len(near), near.tolist(), scores.astype(np.int64).tolist())
                    for column, values in zip(found.values(), new):
                        column += values
        return pa.table({name: pa.array(x, pa.int64()) for name, x in found.items()})

    supply_package(rows.sparkSession)

    def own(count: int, *columns: str) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(count)).cast("int")  # of one type with every(): keys are hashed by type

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = rows.select("id", "label", "vector", own(parts, "id", "vector").alias("part"), every(blocks).alias("block"))
    right = queries.withColumn("near_block", own(blocks, "anchor_id", "query")).withColumn("near_part", every(parts))
    found = (
        left.groupBy("part", "block", F.size("vector"))
        .cogroup(right.groupBy("near_part", "near_block", F.size("query")))
        .applyInArrow(compare, _FOUND)
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def mine(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
    scale: float = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """The hard negatives of each anchor: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``anchors`` tells which rows are anchors. Components are multiplied by ``scale`` and
    rounded down, so that scores (inner products) are whole numbers and equal scores are
    equal everywhere; they are exact below 2**53. An anchor's ``positives`` are the best
    other rows of its label. Its negatives for each are the best rows of other labels
    whose scores lie in ``window``, two percentages of the positive's score. Ties go to the smaller id.

    Rows with a null id, label or vector, or with a null or non-finite component, take no
    part. Repeated rows count once. Vectors are compared with those of equal length only. Other columns are not read.
    """
    rows = stored(_usable(vectors, anchors, scale, id_col, vector_col, label_col), "vectors")
    n, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-n // ROWS))
    blocks = max(1, -(-n_anchors // ANCHORS))
    queries = rows.where("anchor").select(
        F.col("id").alias("anchor_id"), F.col("label").alias("own_label"), F.col("vector").alias("query")
    )
    near = stored(_search(rows, queries, parts, blocks, positives, None), "positives")
    lists = near.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = _search(rows, queries.join(lists, "anchor_id"), parts, blocks, negatives, window)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
