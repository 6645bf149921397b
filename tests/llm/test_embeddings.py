"""Hard negatives and whitening against plain numpy. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from casework.llm import hard_negatives, whitening
from casework.llm.spectrum import Spectrum

NAN, INF = float("nan"), float("inf")


def made_up(n, width, seed, copies=20):
    """Random vectors of few distinct values, so that scores tie, and copies of one vector."""
    x = np.random.default_rng(seed).integers(-3, 5, (n, width)) / 4
    x[:copies] = x[0]
    return x


def plain_negatives(ids, labels, x, positives, negatives, window):
    x, found = np.floor(256 * x).astype(int), []
    for i in np.flatnonzero(ids % 10 == 0):
        scores = x @ x[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i]
        for p in [j for j in best if labels[j] == labels[i]][:positives]:
            low, high = window[0] * scores[p], window[1] * scores[p]
            near = [j for j in best if labels[j] != labels[i] and low <= 100 * scores[j] <= high][:negatives]
            found += [(ids[i], ids[p], r, ids[j], scores[p], scores[j]) for r, j in enumerate(near, 1)]
    return sorted(found)


def test_negatives_equal_a_full_search(spark, monkeypatch):
    x = made_up(240, 12, seed=3)
    ids, labels = np.arange(240), np.random.default_rng(4).integers(0, 4, 240)
    rows = [(int(i), v.tolist(), int(n), "other") for i, v, n in zip(ids, x, labels)]
    odd = [
        (0, None, 1, None), (10, [NAN] * 12, 1, None), (20, [INF] + [1.0] * 11, 1, None), (30, [None] + [1.0] * 11, 1, None),
        (40, [9.0] * 12, None, None), (None, [9.0] * 12, 1, None), (50, [9.0] * 5, 1, None), (60, [], 2, None), rows[70],
    ]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, id string")
    monkeypatch.setattr(hard_negatives, "ROWS", 16)  # many parts and blocks
    monkeypatch.setattr(hard_negatives, "ANCHORS", 8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # matching cells must meet in one partition
    found = hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0, positives=3, negatives=4, window=(20, 80)).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, found)) == plain_negatives(ids, labels, x, 3, 4, (20, 80))


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine(empty, F.col("vec_id") == 0).count() == 0
    assert whitening.whiten(empty).count() == 0


@pytest.mark.parametrize("rows", [made_up(9, 6, 1), np.eye(6)[:3] * 5, np.repeat(made_up(4, 6, 2, 1), 5, axis=0), np.zeros((2, 6))])
def test_spectrum_grows_to_the_eigendecomposition(rows):
    spectrum, other = Spectrum(6), Spectrum(6)
    for row in rows[: len(rows) // 2]:
        spectrum.add(row)
    other.add_rows(rows[len(rows) // 2 :])
    spectrum.add_spectrum(other)
    total = spectrum.vectors * spectrum.values @ spectrum.vectors.T
    assert np.allclose(total, rows.T @ rows, atol=1e-9)
    assert np.allclose(spectrum.vectors.T @ spectrum.vectors, np.eye(6), atol=1e-9)


def test_whitening_equals_numpy(spark):
    x = np.floor(64 * np.random.default_rng(5).normal(size=(300, 10)) * np.arange(1, 11)).astype(int) + 1_000_000
    rows = [(i, v.tolist(), "other") for i, v in enumerate(x)] + [(7, x[7].tolist(), "again"), (None, x[8].tolist(), None)]
    odd = [(900, None, None), (901, [None] * 10, None), (902, [1, 2], None), (903, [], None)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>, n string").repartition(20)
    found = whitening.whiten(vectors, components=4).collect()
    assert len(found) == 302
    apart = x - x.mean(axis=0)
    variances, axes = np.linalg.eigh(apart.T @ apart / 300)
    want = apart @ axes[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    got = np.array([r.whitened for r in sorted(found, key=lambda r: (r.id is None, r.id)) if r.id is not None])
    got = np.delete(got, 8, axis=0)  # the second row of id 7
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-8)
    assert {r.n for r in found} == {300}
    sums = x.sum(axis=0)
    assert {r.id: r.deviation for r in found if r.id is not None} == {i: int(((300 * v - sums) ** 2).sum()) for i, v in enumerate(x)}
    assert np.allclose(found[0].explained, variances[::-1][:4] / variances.sum())
    assert found[0].identity_error < 1e-9


def test_directions_without_variance_are_left_out(spark):
    vectors = spark.createDataFrame([(i, [i, 2 * i, 5]) for i in range(9)] + [(9, [8, 16, 5])], "vec_id long, embedding array<long>")
    assert {len(r.whitened) for r in whitening.whiten(vectors).collect()} == {1}
    same = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, embedding array<long>")
    assert [r.whitened for r in whitening.whiten(same).collect()] == [[], []]


def test_fixed_point_marks_what_is_not_finite(spark):
    row = spark.createDataFrame([([0.5, -0.01, NAN, INF, None],)], "v array<double>").select(whitening.fixed_point(F.col("v"), 10).alias("v"))
    assert row.first().v == [5, -1, None, None, None]
