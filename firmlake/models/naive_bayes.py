"""Naive Bayes over categorical features, with cross-fitting.

Training counts rows per feature value, class and fold. Counts are additive, so each out-of-fold
model is the total minus the held-out fold. All folds are therefore fitted in a single pass over the
data, and the result is deterministic regardless of row order or partitioning.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from firmlake.schemas import layout
from firmlake.sources.literals import create_literal_df

# Feature hashing bounds the model size regardless of feature cardinality.
_NUM_HASH_BUCKETS = 8192
# Pseudo-count that smooths each feature value's class distribution towards the prior.
_SMOOTHING_ROWS = 10

_WEIGHTS_SCHEMA = layout(
    slot=IntegerType(), fold=IntegerType(), weights=ArrayType(DoubleType())
)


@dataclass(frozen=True)
class NaiveBayes:
    """Classifier that predicts ``label`` as one of ``classes``. Null is its own feature category.

    With multiple ``folds``, each row is scored by a model trained without any rows that share its
    ``fold_key``.
    """

    label: str
    classes: Sequence
    features: Sequence[Column]
    folds: int = 1
    fold_key: str = "cnpj"

    def fit_predict(self, train_df: DataFrame, predict_df: DataFrame) -> DataFrame:
        """Fit on ``train_df`` and return ``predict_df`` with per-class ``probabilities``."""
        counts = self._count(train_df)
        class_totals = (
            sum(counts[0].values(), np.zeros((self.folds, len(self.classes)))) + 1
        )
        prior = class_totals / class_totals.sum(axis=1, keepdims=True)
        df = predict_df.withColumn("fold", self._fold())
        df = df.withColumn("evidence", F.lit(np.log(prior).tolist())[F.col("fold")])
        updated_evidence = self._per_class("evidence[{i}] + coalesce(weights[{i}], 0)")
        for feature, bucket_counts in zip(self.features, counts):
            # At most one row per hash bucket and fold, so the table is small enough to broadcast.
            weights_df = create_literal_df(
                predict_df.sparkSession,
                _compute_weight_rows(bucket_counts, prior),
                _WEIGHTS_SCHEMA,
            )
            df = (
                df.withColumn("slot", _hash_feature(feature))
                .join(F.broadcast(weights_df), ["slot", "fold"], "left")
                .withColumn("evidence", updated_evidence)
                .drop("weights")
            )
        normalizer = " + ".join(f"exp(evidence[{i}])" for i in range(len(self.classes)))
        probabilities = self._per_class(f"exp(evidence[{{i}}]) / ({normalizer})")
        return df.select(*predict_df.columns, probabilities.alias("probabilities"))

    def _count(self, train_df: DataFrame) -> list[dict[int, np.ndarray]]:
        """Count the training rows for each fold's model by feature, hash bucket and class."""
        buckets = F.posexplode(F.array(*map(_hash_feature, self.features))).alias(
            "feature", "slot"
        )
        labelled = train_df.filter(F.col(self.label).isin(*self.classes))
        exploded = labelled.select(buckets, self._fold().alias("fold"), self.label)
        shape = self.folds, len(self.classes)
        counts = [defaultdict(lambda: np.zeros(shape)) for _ in self.features]
        for feature, bucket, fold, label, row_count in (
            exploded.groupBy(exploded.columns).count().collect()
        ):
            train_mask = np.arange(self.folds) != fold if self.folds > 1 else 1
            counts[feature][bucket][:, self.classes.index(label)] += (
                row_count * train_mask
            )
        return counts

    def _fold(self) -> Column:
        return F.pmod(F.hash(self.fold_key), F.lit(self.folds))

    def _per_class(self, template: str) -> Column:
        return F.array(
            *(F.expr(template.format(i=i)) for i in range(len(self.classes)))
        )


def _hash_feature(feature: Column) -> Column:
    return F.pmod(F.hash(feature), F.lit(_NUM_HASH_BUCKETS))


def _compute_weight_rows(
    bucket_counts: dict[int, np.ndarray], prior: np.ndarray
) -> list[tuple]:
    """Compute each class's log lift over the prior, per hash bucket and fold."""
    rows = []
    for bucket, counts in bucket_counts.items():
        smoothed = counts + _SMOOTHING_ROWS * prior
        lift = smoothed / smoothed.sum(axis=1, keepdims=True) / prior
        rows += [
            (bucket, fold, weights)
            for fold, weights in enumerate(np.log(lift).tolist())
        ]
    return rows
