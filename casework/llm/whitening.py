"""Whitening embeddings: turned and scaled so that their components are uncorrelated and vary alike.

Each task builds the spectrum of its own vectors about the common mean, one update at
a time. A tree of tasks adds the spectra up. One more pass over all vectors then
measures the covariance along the axes found, which corrects what rounding left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.llm.spectrum import Spectrum
from casework.llm.texts import in_tasks, stored

#: Partial results that one task, and at last the driver, adds up.
_FAN_IN = 8


def fixed_point(vector: Column, scale: float) -> Column:
    """Components times ``scale``, rounded down to whole numbers; null where they are null or not finite."""
    return F.transform(vector, lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale)))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


class _Centre:
    """The exact mean of whole-number vectors, as whole numbers and the fractions left."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        self.whole = np.array([s // n for s in sums], dtype=np.int64)
        self.left = np.array([s % n for s in sums], dtype=np.int64)

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors less their mean; the large numbers cancel before anything is rounded."""
        return (vectors - self.whole).astype(float) - self.left / self.n

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Squared distances from the mean times ``n`` squared, exactly; None beyond 64 bits."""
        apart = self.n * (vectors - self.whole) - self.left
        if float(np.abs(apart).max(initial=0)) ** 2 * vectors.shape[1] < 2.0**62:
            return (apart * apart).sum(axis=1).tolist()
        exact = (apart.astype(object) ** 2).sum(axis=1)
        return [x if x < 1 << 63 else None for x in exact]


def _added(parts: DataFrame, add: Callable[[Iterable[np.ndarray]], np.ndarray]) -> np.ndarray:
    """Add up the arrays in ``parts`` in a tree of tasks; only its top reaches the driver."""

    def run(batches):
        arrays = [np.frombuffer(x, dtype=float) for batch in batches for x in batch.column(0).to_pylist()]
        if arrays:
            yield pa.RecordBatch.from_arrays([pa.array([add(arrays).tobytes()])], ["part"])

    parts = stored(parts, "partial_sums")
    while (n := parts.count()) > _FAN_IN:
        parts = stored(in_tasks(parts.repartition(ceil(n / _FAN_IN)), run, "part binary"), "partial_sums")
    return add([np.frombuffer(row.part, dtype=float) for row in parts.collect()])


def _over_tasks(fit: DataFrame, start: Callable, step: Callable, finish: Callable, add: Callable) -> np.ndarray:
    """Go through the vectors of each task with ``step`` and add up what ``finish`` makes of the state."""

    def run(batches):
        state = None
        for batch in batches:
            if batch.num_rows:
                state = step(start() if state is None else state, _matrix(batch.column(0)))
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([finish(state).tobytes()])], ["part"])

    return _added(in_tasks(fit, run, "part binary"), add)


def _products(fit: DataFrame, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the outer products of all projected vectors."""
    total = _over_tasks(
        fit, lambda: 0.0, lambda sums, x: sums + (y := project(x)).T @ y, np.asarray, lambda arrays: np.sum(list(arrays), axis=0)
    )
    return total.reshape(int(np.sqrt(len(total))), -1)


def _axes(fit: DataFrame, centre: _Centre) -> np.ndarray:
    """Orthonormal axes close to the eigenvectors of the covariance, from the spectra of all tasks."""
    width = len(centre.whole)

    def grown(spectrum: Spectrum, vectors: np.ndarray) -> Spectrum:
        spectrum.add_rows(centre(vectors))
        return spectrum

    def packed(spectrum: Spectrum) -> np.ndarray:
        return np.append(spectrum.values, spectrum.vectors)

    def combined(arrays: Iterable[np.ndarray]) -> np.ndarray:
        total, *others = map(unpacked, arrays)
        for other in others:
            total.add_spectrum(other)
        return packed(total)

    def unpacked(array: np.ndarray) -> Spectrum:
        spectrum = Spectrum(width)
        spectrum.values, spectrum.vectors = array[:width].copy(), array[width:].reshape(width, width).copy()
        return spectrum

    spectrum = unpacked(_over_tasks(fit, lambda: Spectrum(width), grown, packed, combined))
    return np.linalg.qr(spectrum.vectors)[0]


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whiten whole-number vectors (see ``fixed_point``): ``id``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    The fit counts each distinct vector once; there are ``n``. ``whitened`` has up to
    ``components`` values, by falling variance, and ``explained`` the share of the whole
    variance that each stands for. Directions without variance are left out.
    ``deviation`` is the squared distance from the mean times ``n`` squared, null beyond
    64 bits. ``identity_error`` is the largest difference between the covariance of the
    whitened vectors and the identity.

    Rows whose vector is null or has a null component are dropped, and so are vectors of
    another length than most. Repeated rows are all returned, a null id stays null, an
    empty table gives an empty result, and other columns are not read.
    """
    spark = vectors.sparkSession
    schema = "id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    filled = F.forall(vector_col, lambda x: x.isNotNull())
    rows = vectors.where(filled & (F.size(vector_col) > 0)).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector")
    )
    distinct = stored(rows.select("vector").distinct(), "distinct_vectors")
    width = distinct.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if width is None:
        return spark.createDataFrame([], schema)
    rows, fit = (df.where(F.size("vector") == width["width"]) for df in (rows, distinct))
    sums = fit.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    centre = _Centre(width["count"], [row.total for row in sums])

    axes = _axes(fit, centre)
    variances, turn = np.linalg.eigh(_products(fit, lambda x: centre(x) @ axes) / centre.n)
    order = [i for i in np.argsort(-variances) if variances[i] > 1e-12 * variances.max()][:components]
    turned = axes @ turn[:, order] / np.sqrt(variances[order])
    explained = (variances[order] / variances.sum()).tolist()
    with_one = _products(fit, lambda x: np.c_[centre(x) @ turned, np.ones(len(x))]) / centre.n
    covariance = with_one[:-1, :-1] - np.outer(with_one[-1, :-1], with_one[-1, :-1])
    error = float(np.abs(covariance - np.eye(len(order))).max(initial=0))

    def run(batches):
        for batch in batches:
            x = _matrix(batch.column(1)) if batch.num_rows else np.empty((0, len(centre.whole)), dtype=np.int64)
            ends = np.arange(0, len(x) * len(order) + 1, max(1, len(order)), dtype=np.int32) if order else np.zeros(len(x) + 1, np.int32)
            white = pa.ListArray.from_arrays(pa.array(ends), pa.array((centre(x) @ turned).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(centre.deviations(x), pa.int64()), white], ["id", "deviation", "whitened"])

    whitened = in_tasks(rows, run, "id long, deviation long, whitened array<double>")
    return whitened.select(
        "id", F.lit(centre.n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"),
    )
