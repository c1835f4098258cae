"""Size code models: impute missing or invalid codes, and predict size upgrades."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.functions.fields import finite_or_null
from firmlake.models.naive_bayes import NaiveBayes
from firmlake.operators.companies import deduplicate_by_cnpj, with_partner_count
from firmlake.operators.timeline import Timeline
from firmlake.schemas import SIZE_CODES
from firmlake.sources.register import read_silver, read_table
from firmlake.sources.scratch import materialize

log = logging.getLogger(__name__)

_SCORE_BINS = 10_000


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions and their ``quality`` metric on held-out rows, or None if it is undefined."""

    predictions: DataFrame
    quality: float | None


def impute_size_codes(
    companies: DataFrame, partners: DataFrame, folds: int = 5
) -> EvaluationResult:
    """Return a ``predicted_code`` and ``confidence`` for every company, evaluated by accuracy.

    Predictions are out-of-fold, so every known code is held out from the model that predicts it.
    """
    size_code = F.col("cod_porte")
    dataset = materialize(
        with_partner_count(deduplicate_by_cnpj(companies), partners)
        .withColumn("known_code", F.when(size_code.isin(*SIZE_CODES), size_code))
        .drop("razao_social", "cod_porte")
    )
    features = [
        _log_bucket("capital_social", steps_per_octave=2),
        F.col("natureza_juridica"),
        F.col("qualificacao_responsavel"),
        _log_bucket("qtde_socios", steps_per_octave=2),
    ]
    confidence = F.array_max("probabilities")
    argmax = F.array_position("probabilities", confidence).cast("int")
    predicted_code = F.element_at(F.lit(list(SIZE_CODES)), argmax).alias(
        "predicted_code"
    )
    predictions = (
        NaiveBayes("known_code", SIZE_CODES, features, folds)
        .fit_predict(dataset, dataset)
        .select("cnpj", "known_code", predicted_code, confidence.alias("confidence"))
    )
    predictions = materialize(predictions)
    (accuracy,) = predictions.selectExpr(
        "avg(int(known_code = predicted_code))"
    ).first()
    return EvaluationResult(predictions, accuracy)


def score_upgrades(versions: DataFrame) -> EvaluationResult:
    """Score the upgrade probability of each micro or small company in the second-latest batch.

    The model is trained on earlier batch-to-batch transitions, so the latest batch only supplies
    the ``upgraded`` label. The quality metric is ROC AUC on that label.
    """
    timeline = Timeline.of(versions)
    batch_index = F.col("place")
    size_code = F.col("cod_porte")
    # A company has at most one row per batch here, so its window partition is small.
    window = Window.partitionBy("cnpj").orderBy("place")
    next_code = F.when(
        F.lead(batch_index).over(window) == batch_index + 1,
        F.lead(size_code).over(window),
    )
    transitions = materialize(
        deduplicate_by_cnpj(versions, ["batch_id"])
        .withColumn("place", timeline.position())
        .select(
            "cnpj",
            "place",
            "cod_porte",
            "natureza_juridica",
            "capital_social",
            F.lag(size_code).over(window).alias("earlier_code"),
            F.lag("capital_social").over(window).alias("earlier_capital"),
            (next_code.isin(*SIZE_CODES) & (next_code > size_code))
            .eqNullSafe(True)
            .alias("upgraded"),
        )
        .filter(size_code.isin(*SIZE_CODES[:-1]) & (batch_index < len(timeline) - 1))
    )
    features = [
        F.struct(size_code, _log_bucket("capital_social", steps_per_octave=1)),
        F.struct(size_code, F.coalesce("earlier_code", size_code)),
        F.expr("coalesce(sign(capital_social - earlier_capital), 0)"),
        F.col("natureza_juridica"),
    ]
    test_index = len(timeline) - 2
    predictions = materialize(
        NaiveBayes("upgraded", (False, True), features)
        .fit_predict(
            transitions.filter(batch_index < test_index),
            transitions.filter(batch_index == test_index),
        )
        .selectExpr("cnpj", "cod_porte", "upgraded", "probabilities[1] AS score")
    )
    return EvaluationResult(predictions, compute_roc_auc(predictions, "upgraded"))


def compute_roc_auc(predictions: DataFrame, outcome: str) -> float | None:
    """Return the fraction of positive-negative pairs ``score`` ranks correctly; ties count half.

    Scores from 0 to 1 are binned to four decimals, so only a fixed-size histogram is collected to
    the driver.
    """
    histogram = predictions.groupBy(F.floor(F.col("score") * _SCORE_BINS)).agg(
        F.count_if(outcome), F.count_if(~F.col(outcome))
    )
    concordant_pairs = positives_seen = negatives_seen = 0
    for _, positives, negatives in sorted(histogram.collect()):
        concordant_pairs += positives * (negatives_seen + negatives / 2)
        positives_seen += positives
        negatives_seen += negatives
    return (
        concordant_pairs / (positives_seen * negatives_seen)
        if positives_seen and negatives_seen
        else None
    )


def _log_bucket(column: str, steps_per_octave: int) -> Column:
    """Return the value's log-scale bucket, or null unless the value is finite and positive."""
    return F.floor(F.log2(finite_or_null(F.col(column))) * steps_per_octave)


def size_code_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every company's size code, and log the accuracy on held-out companies."""
    result = impute_size_codes(*read_silver(spark, data_dir))
    log.info("size codes: accuracy %s on held-out companies", result.quality)
    return result.predictions


def size_upgrade_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score size upgrade propensity, and log the ROC AUC on the latest batch."""
    result = score_upgrades(read_table(spark, data_dir, "empresa_versions"))
    log.info(
        "size upgrades: area under the ROC curve %s on the newest load", result.quality
    )
    return result.predictions
