"""Predict a part's wall thickness, and hence its wall factor, from its other attributes."""

from collections.abc import Callable
from datetime import datetime

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoolhouse.models.features import (
    TRAINING_CUTOFF,
    WEIGHT,
    Features,
    is_training_example,
    sum_term_effects,
)
from spoolhouse.reports.inputs import load
from spoolhouse.sources.folders import Tables
from spoolhouse.sources.scratch import ScratchFolder

# Standard wall thickness of 2-inch pipe, used as the fallback when there is no training data.
DEFAULT_THICKNESS = 0.154

# Fixed-point scale for the log-transformed target. Integer sums are exact, so the model doesn't
# depend on the order in which tasks finish.
_STEPS_PER_LOG_UNIT = 256

# Stays within the feature limit of Spark's exact, single-pass normal equation solver.
_JOINTLY_FITTED_TERMS = 2_000

# Pseudo-count of zero-effect examples, which shrinks each rare term's effect toward zero.
_SHRINKAGE = 0.25

_FEATURES = Features(
    texts=("description", "material_group", "cad_part_type"),
    measures=("outside_diameter",),
)

_KNOWN_THICKNESS_COLUMN = "known_thickness"


def predict_thicknesses(
    parts: DataFrame, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return ``(id, known_thickness, predicted_thickness)`` for parts outside the training set.

    Size, schedule and material affect thickness multiplicatively, so a ridge regression is fitted
    to log thickness. The most frequent terms are fitted jointly, and the effects of the remaining
    terms are estimated from the residuals. Predictions are clipped to the training range.
    """
    thickness = F.col("part_material_thickness")
    labelled = parts.withColumn(
        _KNOWN_THICKNESS_COLUMN, F.when(thickness > 0, thickness)
    )
    is_training = is_training_example(_KNOWN_THICKNESS_COLUMN, cutoff)
    inference_parts = labelled.where(~is_training)

    with _FEATURES.weighted_examples(
        labelled.where(is_training), _KNOWN_THICKNESS_COLUMN
    ) as examples:
        total_weight, min_thickness, max_thickness = examples.agg(
            F.sum(WEIGHT),
            F.min(_KNOWN_THICKNESS_COLUMN),
            F.max(_KNOWN_THICKNESS_COLUMN),
        ).first()
        if min_thickness == max_thickness:
            fallback = F.lit(min_thickness or DEFAULT_THICKNESS)
            return inference_parts.select(
                "id", _KNOWN_THICKNESS_COLUMN, fallback.alias("predicted_thickness")
            )
        quantized = examples.withColumn(
            "steps", F.rint(F.log(_KNOWN_THICKNESS_COLUMN) * _STEPS_PER_LOG_UNIT)
        )
        predict_baseline = _fit_common_terms(quantized, total_weight)
        effects = ScratchFolder(parts.sparkSession, "terms").store(
            _estimate_rare_term_effects(predict_baseline(quantized))
        )

    baseline = predict_baseline(_FEATURES.describe(inference_parts)).select(
        "id", _KNOWN_THICKNESS_COLUMN, "prediction", "terms"
    )
    scored = sum_term_effects(baseline, effects)
    unclipped = F.exp((F.col("prediction") + F.col("effect")) / _STEPS_PER_LOG_UNIT)
    predicted = F.least(
        F.greatest(unclipped, F.lit(min_thickness)), F.lit(max_thickness)
    )
    return scored.select(
        "id", _KNOWN_THICKNESS_COLUMN, predicted.alias("predicted_thickness")
    )


def impute_wall_thickness(spark: SparkSession, folder: Tables) -> DataFrame:
    """Predict the wall thickness of parts that have none or were recently modified."""
    return predict_thicknesses(load(spark, folder, "src_parts"))


def _fit_common_terms(
    examples: DataFrame, total_weight: int
) -> Callable[[DataFrame], DataFrame]:
    """Fit a ridge regression on the most frequent terms and return a function that applies it.

    The function adds ``prediction`` and leaves only the rare terms in ``terms``. Frequency ties are
    broken by term, so the vocabulary doesn't depend on how the rows are partitioned.
    """
    exploded = examples.select(F.explode("terms").alias("term"), WEIGHT)
    ranked = (
        exploded.groupBy("term")
        .agg(F.sum(WEIGHT).alias("uses"))
        .orderBy(F.desc("uses"), "term")
    )
    common_terms = [row.term for row in ranked.take(_JOINTLY_FITTED_TERMS)]
    vectorizer = CountVectorizerModel.from_vocabulary(common_terms, "terms", "features")
    model = LinearRegression(
        labelCol="steps",
        weightCol=WEIGHT,
        solver="normal",
        standardization=False,
        regParam=_STEPS_PER_LOG_UNIT / total_weight,
    ).fit(vectorizer.transform(examples))
    rare_terms = F.filter("terms", lambda term: ~term.isin(common_terms))
    return lambda df: model.transform(vectorizer.transform(df)).withColumn(
        "terms", rare_terms
    )


def _estimate_rare_term_effects(predictions: DataFrame) -> DataFrame:
    """Return ``(term, effect)``, where the effect is the term's smoothed mean residual.

    Each example's residual is split equally among its rare terms.
    """
    residual_per_term = F.rint(
        F.try_divide(F.col("steps") - F.col("prediction"), F.size("terms"))
    )
    residuals = predictions.withColumn("share", residual_per_term)
    exploded = residuals.select(F.explode("terms").alias("term"), "share", WEIGHT)
    effect = F.sum(F.col("share") * F.col(WEIGHT)) / (F.sum(WEIGHT) + _SHRINKAGE)
    return exploded.groupBy("term").agg(F.rint(effect).alias("effect"))
