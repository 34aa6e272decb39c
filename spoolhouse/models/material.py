"""Predict a part's material class, and hence its material factor, from its other attributes."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spoolhouse.functions.factors import material_class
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

OTHER = "other"

# Fixed-point scale for log probabilities, so sums don't depend on the order of addition.
_STEPS_PER_LOG_UNIT = 2**20

_FEATURES = Features(
    texts=("description", "cad_part_type"),
    measures=("outside_diameter", "part_material_thickness"),
)


def material_label(group: Column) -> Column:
    """Map a material group to ``carbon``, ``stainless`` or ``other``; null if missing or blank."""
    return F.when(
        group.rlike(r"(?U)\S"), F.coalesce(material_class(group), F.lit(OTHER))
    )


def predict_materials(
    parts: DataFrame, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return ``(id, label, predicted)`` for every part outside the training set.

    The model is naive Bayes, stored as a table of per-term counts, so the vocabulary isn't capped.
    """
    labelled = parts.withColumn("label", material_label(F.col("material_group")))
    is_training = is_training_example("label", cutoff)
    inference_parts = labelled.where(~is_training)

    with _FEATURES.weighted_examples(labelled.where(is_training), "label") as examples:
        class_counts = dict(examples.groupBy("label").agg(F.sum(WEIGHT)).collect())
        if len(class_counts) < 2:
            fallback_class = min(class_counts, default=OTHER)
            return inference_parts.select(
                "id", "label", F.lit(fallback_class).alias("predicted")
            )
        exploded = examples.select(F.explode("terms").alias("term"), "label", WEIGHT)
        smoothed = [
            (
                F.sum(F.when(F.col("label") == label, F.col(WEIGHT)).otherwise(0)) + 1
            ).alias(label)
            for label in class_counts
        ]
        term_counts = ScratchFolder(parts.sparkSession, "terms").store(
            exploded.groupBy("term").agg(*smoothed)
        )

    term_totals = dict(
        zip(class_counts, term_counts.agg(*map(F.sum, class_counts)).first())
    )
    log_likelihoods = [
        F.rint(F.log(F.col(label) / total) * _STEPS_PER_LOG_UNIT).alias(label)
        for label, total in term_totals.items()
    ]
    featurized = _FEATURES.describe(inference_parts).select("id", "label", "terms")
    scores = [
        F.struct(
            F.col(label) + math.log(count) * _STEPS_PER_LOG_UNIT,
            F.lit(label).alias("name"),
        )
        for label, count in class_counts.items()
    ]
    scored = sum_term_effects(featurized, term_counts.select("term", *log_likelihoods))
    return scored.select("id", "label", F.greatest(*scores)["name"].alias("predicted"))


def predict_material_factor(spark: SparkSession, folder: Tables) -> DataFrame:
    """Predict the material class of parts that have no material group or were recently modified."""
    return predict_materials(load(spark, folder, "src_parts"))
