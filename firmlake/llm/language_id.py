"""Language identification using character language models, with out-of-distribution rejection.

Each text is assigned the language whose model gives the lowest cross-entropy per character.
Held-out documents calibrate the expected cross-entropy of each language, and texts that exceed it
by too much are rejected.
"""

import pickle
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm.arrays import portions
from firmlake.llm.corpus import select_document_texts, sample_per_class
from firmlake.llm.kneser_ney import CharacterModel, extract_ngrams
from firmlake.llm.workers import (
    PORTION_BYTES,
    Batches,
    in_portions,
    map_batches,
    ship_package,
)
from firmlake.sources.scratch import materialize

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, cross_entropy: double, rejected: boolean>"
)
_CALIBRATION_FOLDS = 5

# A text of n characters may exceed the threshold by this many bits divided by sqrt(n): about three
# standard errors of the mean character surprisal.
_SHORT_TEXT_ALLOWANCE = 6.0

# Log odds that a text is in-distribution when it has the language's typical cross-entropy.
_TYPICAL_LOG_ODDS = 6.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, ``typical`` cross-entropies and rejection thresholds (``limits``)."""

    order: int
    languages: list[str]
    models: list[CharacterModel]
    typical: np.ndarray
    limits: np.ndarray

    def verdict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of ``lang_pred``, ``score``, ``cross_entropy`` (bits) and ``rejected``.

        ``score``, from 0 to 1, is the probability of the predicted language among the known ones,
        times the probability that the text is in-distribution for it. Null texts and texts without
        letters are labelled ``und`` and rejected with score 0, as are all texts if no language was
        fitted. Ties go to the language that sorts first.
        """
        ship_package(spark)
        broadcast = spark.sparkContext.broadcast(self)

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict_language(texts: pa.Array) -> pa.Array:
            batches = portions(pc.binary_length(texts).to_numpy(), 4 * PORTION_BYTES)
            return pa.concat_arrays(
                [broadcast.value.judge(_decoded(texts[batch])) for batch in batches]
            )

        return predict_language(F.coalesce(text, F.lit("")).cast("binary"))

    def judge(self, texts: list[str]) -> pa.StructArray:
        """Return the same predictions as :meth:`verdict` for in-memory texts."""
        rows = np.flatnonzero(
            [bool(self.models) and any(map(str.isalpha, t)) for t in texts]
        )
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        min_entropy = np.full(len(texts), np.nan)
        rejected = np.ones(len(texts), bool)
        if len(rows):
            entropies, char_counts = self._cross_entropies([texts[row] for row in rows])
            best = entropies.argmin(axis=0)
            sqrt_length = np.sqrt(char_counts)
            language[rows], min_entropy[rows] = np.array(self.languages, object)[
                best
            ], entropies.min(0)
            margin = (
                self.limits[best]
                + _SHORT_TEXT_ALLOWANCE / sqrt_length
                - min_entropy[rows]
            )
            log_odds = _TYPICAL_LOG_ODDS * margin / (self.limits - self.typical)[best]
            normaliser = np.exp2((min_entropy[rows] - entropies) * sqrt_length).sum(
                axis=0
            )
            score[rows], rejected[rows] = (
                1 + np.tanh(log_odds / 2)
            ) / 2 / normaliser, margin < 0
        fields = {
            "lang_pred": pa.array(language, pa.string()),
            "score": score,
            "cross_entropy": pa.array(min_entropy, mask=np.isnan(min_entropy)),
            "rejected": rejected,
        }
        return pa.record_batch(fields).to_struct_array()

    def _cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character by language and text, and each text's character count."""
        bits = np.zeros((len(self.models), len(texts)))
        char_counts = np.zeros(len(texts))
        for grams in extract_ngrams(texts, self.order):
            non_empty = grams.lengths > 0
            starts = (np.cumsum(grams.lengths) - grams.lengths)[non_empty]
            np.add.at(char_counts, grams.texts, grams.lengths)
            for model_bits, model in zip(bits, self.models):
                surprisals = model.bits(grams.distinct)[grams.occurrences]
                np.add.at(
                    model_bits,
                    grams.texts[non_empty],
                    np.add.reduceat(surprisals, starts),
                )
        return bits / char_counts, char_counts


def fit_language_identifier(
    docs: DataFrame,
    order: int = 4,
    sample_documents: int = 2500,
    max_grams: int = 2**21,
    false_rejection_rate: float = 0.001,
) -> LanguageIdentifier:
    """Fit on the ``text`` and non-null ``lang`` of up to ``sample_documents`` per language.

    Each model is estimated from all n-grams of its training texts. To keep the broadcast small, a
    budget of ``max_grams`` highest-order n-grams is split equally across languages; rarer n-grams
    back off to the unpruned lower orders. A fifth of the sample is held out for calibration. Each
    language's threshold is halfway between its median cross-entropy and the uniform baseline, or
    higher if more than ``false_rejection_rate`` of its own texts would exceed that.
    """
    labelled = docs.select("doc_id", "lang", "text").filter(
        F.col("text").rlike(r"\p{L}")
    )
    sampled_ids = materialize(sample_per_class(labelled, "lang", sample_documents))
    language_count = sampled_ids.select("lang").distinct().count()
    sampled_docs = labelled.join(F.broadcast(sampled_ids), ["doc_id", "lang"])
    sample = materialize(
        sampled_docs.groupBy("doc_id", "lang", "rank").agg(F.min("text").alias("text"))
    )
    is_holdout = F.col("rank") % _CALIBRATION_FOLDS == _CALIBRATION_FOLDS - 1

    models = _fit_models(
        sample.filter(~is_holdout), order, max_grams // max(1, language_count)
    )
    uniform_bits = np.array([model.alphabet_bits for model in models.values()])
    uncalibrated = LanguageIdentifier(
        order, list(models), list(models.values()), uniform_bits / 2, uniform_bits
    )
    return _calibrate_thresholds(
        uncalibrated, sample.filter(is_holdout), false_rejection_rate
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id`` and the fields of :meth:`LanguageIdentifier.verdict` for each input row.

    Predictions use the full text and nothing else, so duplicate rows get identical results.
    """
    prediction = identifier.verdict(docs.sparkSession, F.col("text"))
    return (
        select_document_texts(docs)
        .withColumn("verdict", prediction)
        .select("doc_id", "verdict.*")
    )


def drop_unidentified(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return the rows that are not rejected, unchanged and without a shuffle."""
    prediction = identifier.verdict(docs.sparkSession, F.col("text"))
    return docs.filter(F.col("doc_id").isNotNull() & ~prediction["rejected"])


def _decoded(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def _count_ngrams(batches: Batches, order: int) -> Batches:
    """Yield distinct n-grams and their counts for each language and batch of text."""
    for batch in in_portions(batches, "text", 8 * PORTION_BYTES):
        for language in batch["lang"].unique():
            texts = _decoded(batch["text"].filter(pc.equal(batch["lang"], language)))
            for grams in extract_ngrams(texts, order):
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(grams.distinct)),
                        "gram": np.ascontiguousarray(grams.distinct)
                        .view(f"U{order}")
                        .ravel(),
                        "occurrences": np.bincount(grams.occurrences),
                    }
                )


def _fit_models(
    sample: DataFrame, order: int, max_grams_per_language: int
) -> dict[str, CharacterModel]:
    # Texts in one language share most n-grams, so pre-aggregate a few hundred texts at a time.
    partitioned = sample.repartition("lang", F.expr("rank div 256"))
    texts = partitioned.select("lang", F.col("text").cast("binary"))
    count_fn = partial(_count_ngrams, order=order)
    counts = (
        map_batches(texts, count_fn, "lang string, gram string, occurrences long")
        .groupBy("lang", "gram")
        .agg(F.sum("occurrences").alias("occurrences"))
    )

    def fit_model(group: pa.Table) -> pa.Table:
        grams = (
            np.array(group["gram"].to_pylist(), f"U{order}")
            .view(np.uint32)
            .reshape(-1, order)
        )
        model = CharacterModel.fit(
            grams, group["occurrences"].to_numpy(), max(1, max_grams_per_language)
        )
        return pa.table({"lang": group["lang"][:1], "model": [pickle.dumps(model)]})

    fitted = counts.groupBy("lang").applyInArrow(fit_model, "lang string, model binary")
    return {
        language: pickle.loads(model) for language, model in sorted(fitted.collect())
    }


def _calibrate_thresholds(
    identifier: LanguageIdentifier, holdout: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    """Calibrate each language's typical cross-entropy and rejection threshold on held-out texts.

    A language with no correctly identified texts keeps the uniform baseline as its threshold.
    """
    prediction = identifier.verdict(holdout.sparkSession, F.col("text"))
    predictions = materialize(holdout.select("lang", prediction.alias("verdict")))
    quantiles = F.percentile("verdict.cross_entropy", [0.5, 1 - false_rejection_rate])
    entropy_stats = (
        predictions.filter("verdict.lang_pred = lang").groupBy("lang").agg(quantiles)
    )
    typical = identifier.typical.copy()
    limits = identifier.limits.copy()
    for language, (median, upper_quantile) in entropy_stats.collect():
        index = identifier.languages.index(language)
        typical[index], limits[index] = median, max(
            (median + limits[index]) / 2, upper_quantile, 1.25 * median
        )
    return replace(identifier, typical=typical, limits=limits)
