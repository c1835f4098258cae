"""Document quality scoring with Bradley-Terry pairwise ranking (Bradley and Terry, 1952).

A document's *strength* is a linear function of its features, and the probability that one document
is preferred to another is the sigmoid of their strength difference. The weights are therefore fit
by logistic regression, without an intercept, on the feature differences of preference pairs. Pairs
only give a relative order, so the decision threshold is a quantile of the corpus-wide strengths.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.corpus import (
    select_document_texts,
    deterministic_rand,
    sample_per_class,
)
from firmlake.llm.text_features import FEATURES, extract_text_features
from firmlake.llm.workers import Batches, map_texts
from firmlake.sources.scratch import materialize

MAX_STRENGTH = 64.0
_BINS_PER_UNIT = 64
_RIDGE = 1e-3
_NEWTON_TOLERANCE = 1e-9


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    cutoff: float = 0.5,
    drop_share: float | None = None,
    sample_documents: int = 10_000,
    pairs_per_doc: int = 8,
) -> DataFrame:
    """Score all documents with a model trained on ``labels`` (``doc_id``, ``quality`` 1 or 0).

    Returns one row per input row: ``doc_id``, ``strength``, ``score`` from 0 to 1, and
    ``predicted``, which is 1 if the score is at least ``cutoff``. Scores are calibrated so that the
    bottom ``drop_share`` of the corpus falls below the cutoff; the default is the fraction that
    misclassifies the fewest labels. Training samples up to ``sample_documents`` per class and pairs
    each document with ``pairs_per_doc`` documents of the other class.

    Scores depend only on the text, so identical texts get the same prediction. Texts without words
    get the minimum strength. Null labels are ignored; if either class is missing, all texts with
    words get the same score and pass.
    """
    if not 0 < cutoff < 1:
        raise ValueError("cutoff must lie between 0 and 1")
    features = materialize(extract_document_features(docs))
    valid_labels = (
        labels.select("doc_id", "quality").filter("quality IN (0, 1)").distinct()
    )
    labelled = materialize(
        valid_labels.join(features.select("doc_id"), "doc_id", "left_semi")
    )
    preferences = preferences_from_labels(labelled, sample_documents, pairs_per_doc)
    strength = fit_strength_model(
        features, preferences, sample_documents * pairs_per_doc
    )

    ranked = materialize(features.select("doc_id", strength.alias("strength")))
    threshold = strength_threshold(ranked, labelled, drop_share)
    log_odds = F.col("strength") - threshold + math.log(cutoff / (1 - cutoff))
    scored = ranked.withColumn("score", 1 / (1 + F.exp(-log_odds)))
    return scored.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``features`` array, which is null for texts without words."""

    def featurize_batch(ids: np.ndarray, texts: list[bytes]) -> Batches:
        features = pa.array(
            [extract_text_features(text) for text in texts], pa.list_(pa.float64())
        )
        yield pa.record_batch(
            {"doc_id": ids, "features": features.cast(pa.list_(pa.float32()))}
        )

    return map_texts(
        select_document_texts(docs),
        featurize_batch,
        "doc_id long, features array<float>",
    )


def preferences_from_labels(
    labels: DataFrame, sample_documents: int, pairs_per_doc: int
) -> DataFrame:
    """Sample preference pairs of a positive ``winner`` and a negative ``loser``.

    Generates ``pairs_per_doc`` pairs per sampled document of the larger class.
    """
    sample = materialize(sample_per_class(labels, "quality", sample_documents))
    n_pos, n_neg = sample.agg(
        F.expr("count_if(quality = 1)"), F.expr("count_if(quality = 0)")
    ).first()
    rank_pairs = labels.sparkSession.range(
        pairs_per_doc * max(n_pos, n_neg)
    ).selectExpr(
        f"id % {max(1, n_pos)} AS winner_rank",
        f"pmod(xxhash64(id), {max(1, n_neg)}) AS loser_rank",
    )
    winners = sample.filter("quality = 1").selectExpr(
        "doc_id AS winner", "rank AS winner_rank"
    )
    losers = sample.filter("quality = 0").selectExpr(
        "doc_id AS loser", "rank AS loser_rank"
    )
    pairs = rank_pairs.join(F.broadcast(winners), "winner_rank").join(
        F.broadcast(losers), "loser_rank"
    )
    return pairs.select("winner", "loser")


def fit_strength_model(
    features: DataFrame, preferences: DataFrame, max_pairs: int
) -> Column:
    """Fit the model on a deterministic sample of up to ``max_pairs`` ``winner``/``loser`` id pairs.

    Returns the strength as an expression over ``features``, clipped to +/- ``MAX_STRENGTH``.
    """
    randomized = preferences.orderBy(
        deterministic_rand("winner", "loser"), "winner", "loser"
    )
    pairs = materialize(randomized.select("winner", "loser").limit(max_pairs))
    train_ids = pairs.selectExpr("explode(array(winner, loser)) AS doc_id")
    train_features = features.dropna().join(
        F.broadcast(train_ids), "doc_id", "left_semi"
    )
    deduplicated = train_features.groupBy("doc_id").agg(
        F.min("features").alias("features")
    )
    table = deduplicated.toArrow().sort_by("doc_id")
    matrix = (
        pc.list_flatten(table["features"])
        .to_numpy()
        .reshape(-1, len(FEATURES))
        .astype(float)
    )
    pair_rows = [
        pc.index_in(ids, table["doc_id"].combine_chunks())
        for ids in pairs.toArrow().columns
    ]
    winners, losers = (
        rows.to_numpy() for rows in pa.table(pair_rows, pairs.columns).drop_null()
    )

    weights, mean_strength = np.zeros(len(FEATURES)), 0.0
    if len(winners):
        differences = matrix[winners] - matrix[losers]
        # Put a lower bound on the scale to avoid amplifying features that barely vary within pairs.
        scale = np.maximum(np.sqrt((differences**2).mean(axis=0)), 0.05)
        weights = _minimise_logistic_loss(differences / scale) / scale
        mean_strength = float(((matrix[winners] + matrix[losers]) @ weights).mean() / 2)
    terms = [
        f"features[{i}] * {weight!r}D" for i, weight in enumerate(weights.tolist())
    ]
    raw_strength = F.expr(" + ".join(terms)) - mean_strength
    return F.least(F.greatest(raw_strength, F.lit(-MAX_STRENGTH)), F.lit(MAX_STRENGTH))


def strength_threshold(
    ranked: DataFrame, labels: DataFrame, drop_share: float | None
) -> float:
    """Return the ``drop_share`` quantile of document strength, at a resolution of 1/64.

    If the quantile falls in a gap between strengths, return the midpoint of the gap.
    """
    n_bins = int(2 * MAX_STRENGTH * _BINS_PER_UNIT) + 1
    histogram = (
        ranked.join(labels, "doc_id", "left")
        .groupBy(F.floor((F.col("strength") + MAX_STRENGTH) * _BINS_PER_UNIT))
        .agg(F.count("*"), F.expr("count_if(quality = 1) - count_if(quality = 0)"))
    )
    counts = np.zeros((n_bins + 1, 2), np.int64)
    for bin_index, n_docs, net_positives in histogram.collect():
        counts[bin_index + 1] = n_docs, net_positives

    # Per bin edge: the document count below it, and its misclassification count up to a constant.
    n_below, errors = np.cumsum(counts, axis=0).T
    if drop_share is None:
        best = np.flatnonzero(errors == errors.min())
        n_drop = (
            n_below[best[len(best) // 2]]
            if errors.min() < min(0, errors[-1])
            else n_below[1]
        )
    else:
        n_drop = drop_share * n_below[-1]
    edges = np.flatnonzero(n_below == n_below[np.abs(n_below - n_drop).argmin()])
    return float(edges[len(edges) // 2] / _BINS_PER_UNIT - MAX_STRENGTH)


def _minimise_logistic_loss(differences: np.ndarray) -> np.ndarray:
    """Minimise the mean logistic loss with the damped Newton method.

    L2 regularisation keeps the weights finite when the pairs are linearly separable.
    """

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).mean()
            + _RIDGE * weights @ weights / 2
        )

    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    while True:
        error_prob = (1 - np.tanh(differences @ weights / 2)) / 2
        gradient = _RIDGE * weights - error_prob @ differences / n_pairs
        hessian = (
            (differences.T * (error_prob * (1 - error_prob))) @ differences / n_pairs
        )
        step = np.linalg.solve(hessian + _RIDGE * np.eye(n_features), gradient)
        if gradient @ step < _NEWTON_TOLERANCE:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
