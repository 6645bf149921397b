"""Document quality from the text itself and from the site it comes from.

A logistic model judges each text by its make-up and by words that go with a label. Sites then lend their
experience: the expected share of good documents of a host shrinks towards that of
the whole corpus, and the share of a path towards that of its host, the more so the
fewer documents they have. How strongly is learnt from the corpus: where sites differ
little, even large ones shrink. Both pieces of evidence add up as log odds.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.llm.texts import packed, sized, stored, supply_package, text_or_empty

#: Labelled documents that the model is fitted on, at most; a few dozen weights need no more.
TRAINING_ROWS = 20_000
#: Documents less likely to be good than this are rejected.
THRESHOLD = 0.5

#: Labelled documents that must hold a word, and how clearly (in standard deviations) it must go with a label, for it to count.
WORD_DOCUMENTS, WORD_CLARITY = 5, 5.0

_NO_LETTERS = str.maketrans(dict.fromkeys(string.punctuation, " "))
_GROUPS = [string.ascii_lowercase, string.ascii_uppercase, string.digits, " ", "\n\r\t\v\f", *string.punctuation]


def text_features(text: str) -> np.ndarray:
    """Shares of the kinds of characters and of repeated words and lines, and the word length."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    counts = np.bincount(data, minlength=256)
    kinds = [counts[list(g.encode())].sum() for g in _GROUPS] + [counts[128:].sum()]
    words, lines = text.split(), text.split("\n")
    return np.array(
        [
            1.0,
            *(np.sqrt(np.array(kinds) / max(1, len(data)))),
            1 - len(set(words)) / max(1, len(words)),
            1 - len(set(lines)) / len(lines),
            np.log1p(len(words)) / 10,
            np.log1p(len(text) / max(1, len(words))),
        ]
    )


def words_of(text: str) -> set[str]:
    return set(text.lower().translate(_NO_LETTERS).split())


class TextModel(NamedTuple):
    """Log odds for texts: ``weights`` for their make-up and for what their ``telling`` words say together."""

    weights: np.ndarray
    telling: dict[str, float]

    def log_odds(self, features: np.ndarray, words: set[str]) -> float:
        said = sum(self.telling[w] for w in self.telling.keys() & words)
        return float(features @ self.weights[:-1] + said * self.weights[-1])


def telling_words(sample: DataFrame) -> dict[str, float]:
    """Words of ``text`` that go clearly with one value of ``y``, with the log ratio of their frequencies.

    The words are counted where the texts are; only the telling ones reach the driver.
    """
    n, ones = sample.agg(F.count("*"), F.sum("y")).first()
    if not ones or ones == n:
        return {}
    split = F.pandas_udf(lambda texts: texts.map(lambda t: sorted(words_of(t))), "array<string>")
    share, k, own = ones / n, F.col("k"), F.col("own")
    odd = F.sqrt(k * share * (1 - share) * (1 - k / n))
    ratio = F.log((own + 0.5) / (ones + 1)) - F.log((k - own + 0.5) / (n - ones + 1))
    counts = sample.select(F.explode(split("text")).alias("word"), "y").groupBy("word").agg(F.count("*").alias("k"), F.sum("y").alias("own"))
    clear = counts.where((k >= WORD_DOCUMENTS) & (F.abs(own - k * share) > WORD_CLARITY * odd))
    return {row.word: row.ratio for row in clear.select("word", ratio.alias("ratio")).collect()}


def fit(features: np.ndarray, good: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (good - p) - ridge * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train(docs: DataFrame, labels: DataFrame, target: str = "quality", rows: int = TRAINING_ROWS) -> TextModel:
    """Fit a text model on labelled documents.

    ``labels`` has ``doc_id`` and ``target`` (1 or 0; others are ignored). At
    most ``rows`` of them, chosen by the hash of their id, are used. With no usable
    label the model is neutral.
    """
    supply_package(docs.sparkSession)
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col(target).isin(0, 1)).select(F.col("doc_id").cast("long"), F.col(target).alias("y"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "y").limit(rows))  # ids and labels only
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty(F.col("text")).alias("text"))

    sample = stored(texts.join(chosen, "doc_id").dropDuplicates(["doc_id"]).select("text", "y"), "training_texts")
    telling = telling_words(sample)

    def describe(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda t: [*text_features(t), sum(telling[w] for w in telling.keys() & words_of(t))])

    described = sample.select(F.pandas_udf(describe, "array<double>")("text").alias("x"), "y").toPandas()
    if described.empty:
        return TextModel(np.zeros(len(text_features("")) + 1), {})
    return TextModel(fit(np.array(described["x"].tolist()), described["y"].to_numpy(dtype=float)), telling)


def text_log_odds(text: Column, *models: TextModel) -> Column:
    """The log odds that each of the text ``models`` gives for a document, as an array."""

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[m.log_odds(x, words) for m in models] for x, words in ((text_features(t), words_of(t)) for t in batch)])

    return F.pandas_udf(score, "array<double>")(text_or_empty(text))


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(p: Column) -> Column:
    safe = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(safe / (1 - safe))


def _trust(n: Column, spread: Column, noise: Column) -> Column:
    """The weight of a site's own mean against that of what is above it, by the number of its documents.

    ``spread`` is the variance between sites of one kind, ``noise`` that between the documents of a site.
    """
    return F.coalesce(F.try_divide(n * spread, n * spread + noise), F.lit(0.0))


def site_shares(scores: DataFrame) -> DataFrame:
    """How much each ``host`` and ``path`` shifts the log odds of its documents: ``host``, ``path``, ``shift``.

    ``scores`` has ``host``, ``path`` and ``text_odds``. Null hosts and paths are
    sites like any other. The variances between hosts, between the paths of a host and between the documents of a
    path come from one analysis of variance over grouped sums.
    """
    p = _probability(F.col("text_odds"))
    paths = scores.groupBy("host", "path").agg(F.count("*").alias("n"), F.avg(p).alias("mean"), F.var_pop(p).alias("var"))
    hosts = paths.groupBy(F.col("host").alias("of_host")).agg(
        F.sum("n").alias("host_n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("host_mean"),
        F.count("*").alias("paths"), F.sum(F.col("n") * F.col("var")).alias("inside"),
        F.sum(F.col("n") * F.col("mean") ** 2).alias("squares"), F.sum(F.col("n") ** 2).alias("path_squares"),
    )
    between = F.greatest(F.col("squares") - F.col("host_n") * F.col("host_mean") ** 2, F.lit(0.0))
    corpus = hosts.agg(
        F.sum("host_n").alias("all_n"), (F.sum(F.col("host_n") * F.col("host_mean")) / F.sum("host_n")).alias("share"),
        F.count("*").alias("all_hosts"), F.sum("paths").alias("all_paths"), F.sum("inside").alias("inside"), F.sum(between).alias("between_paths"),
        F.sum(F.col("host_n") * F.col("host_mean") ** 2).alias("squares"), F.sum(F.col("host_n") ** 2).alias("host_squares"),
        F.sum(F.col("path_squares") / F.col("host_n")).alias("path_size"),
    )

    def variance(squares: Column, freedom: Column, size: Column, noise: Column) -> Column:
        """What is left of the differences between groups once the noise of their documents is taken off."""
        return F.greatest(F.coalesce(F.try_divide(squares - freedom * noise, size), F.lit(0.0)), F.lit(0.0))

    n, noise = F.col("all_n"), F.coalesce(F.try_divide(F.col("inside"), F.col("all_n") - F.col("all_paths")), F.lit(0.0))
    between_hosts = F.greatest(F.col("squares") - n * F.col("share") ** 2, F.lit(0.0))
    levels = corpus.select(
        "share", noise.alias("noise"),
        variance(between_hosts, F.col("all_hosts") - 1, n - F.col("host_squares") / n, noise).alias("host_spread"),
        variance(F.col("between_paths"), F.col("all_paths") - F.col("all_hosts"), n - F.col("path_size"), noise).alias("path_spread"),
    )
    host_trust = _trust(F.col("host_n"), F.col("host_spread"), F.col("noise"))
    path_trust = _trust(F.col("n"), F.col("path_spread"), F.col("noise"))
    host_share = host_trust * F.col("host_mean") + (1 - host_trust) * F.col("share")
    path_share = path_trust * F.col("mean") + (1 - path_trust) * host_share
    return (
        paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
        .join(F.broadcast(levels))  # one row
        .select("host", "path", (_log_odds(path_share) - _log_odds(F.col("share"))).alias("shift"))
    )


def judge(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """Every document as ``row``, with its ``text_odds``, ``quality`` (the chance that it is good), ``kept`` and ``toxicity``.

    ``host`` and ``path`` name the columns for the site and the part of it. ``toxicity`` is the chance that a text model
    fitted on the label ``toxic`` gives, null without that label; it does not decide what is kept. A null or
    empty text is judged like any other. Repeated rows are judged alike. An empty
    table gives an empty result. Each text is scored once; the scored documents are written for the second step.
    """
    targets = ["quality", *({"toxic"} & set(labels.columns))]
    odds = text_log_odds(F.col("row.text"), *[train(docs, labels, t) for t in targets])
    scored = packed(docs).select(
        "row", odds.alias("odds"), F.col(f"row.{host}").cast("string").alias("host"), F.col(f"row.{path}").cast("string").alias("path")
    )
    scored = stored(scored, "scored_documents").withColumn("text_odds", F.col("odds")[0])
    shifts = site_shares(scored.select("host", "path", "text_odds"))
    shifts = sized(shifts.select(F.struct("host", "path").alias("site"), "shift"), "site_shares", broadcast_rows=100_000)
    judged = scored.join(shifts, F.struct("host", "path") == F.col("site"), "left")
    quality = _probability(F.col("text_odds") + F.coalesce("shift", F.lit(0.0)))
    return judged.select(
        "row", "text_odds", quality.alias("quality"), (quality >= THRESHOLD).alias("kept"),
        _probability(F.get("odds", F.lit(1))).alias("toxicity"),
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, all columns unchanged."""
    return judge(docs, labels).where("kept").select("row.*")
