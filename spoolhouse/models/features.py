"""Extract feature terms from parts, such as ``description=sch40`` or ``outside_diameter=17``."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolhouse.functions.times import literal
from spoolhouse.operators.joins import lookup_join

# Parts last modified before this date are considered stable and are used for training.
TRAINING_CUTOFF = datetime(2025, 6, 1)

WEIGHT = "weight"

_BINS_PER_LOG_UNIT = 20


@dataclass(frozen=True)
class Features:
    """The text and numeric columns that a model uses as features."""

    texts: Sequence[str]
    measures: Sequence[str]

    def describe(self, parts: DataFrame) -> DataFrame:
        """Add a ``terms`` column containing each part's feature terms."""
        terms = F.concat(
            *map(_word_terms, self.texts), *map(_measure_term, self.measures)
        )
        return parts.withColumn("terms", terms)

    @contextmanager
    def weighted_examples(self, parts: DataFrame, target: str) -> Iterator[DataFrame]:
        """Yield ``(terms, target, weight)`` examples, cached for repeated training passes.

        Parts with identical features and target are aggregated first to avoid tokenizing duplicates.
        """
        counts = parts.groupBy(*self.texts, *self.measures, target).agg(
            F.count("*").alias(WEIGHT)
        )
        examples = self.describe(counts).select("terms", target, WEIGHT).persist()
        try:
            yield examples
        finally:
            examples.unpersist()


def is_training_example(target: str, cutoff: datetime) -> Column:
    """Return whether a part has a target and was last modified before the cutoff. Never null."""
    is_before_cutoff = F.coalesce(F.col("modified_dt") < literal(cutoff), F.lit(False))
    return F.isnotnull(target) & is_before_cutoff


def sum_term_effects(parts: DataFrame, effects: DataFrame) -> DataFrame:
    """Replace each part's ``terms`` with the sum of each effect column over those terms.

    ``effects`` has one row per ``term`` and may be of any size. Unknown terms contribute zero.
    """
    group_cols = [name for name in parts.columns if name != "terms"]
    exploded = parts.select(*group_cols, F.explode_outer("terms").alias("term"))
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in effects.columns
        if name != "term"
    ]
    return (
        lookup_join(exploded, effects, ["term"], "left").groupBy(*group_cols).agg(*sums)
    )


def _word_terms(name: str) -> Column:
    """Tokenize a text column into one term per distinct word or number. Null yields no terms."""
    pattern = F.lit(r"[\p{L}\p{Nd}]+(?:\.\d+)?")
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce(name, F.lit(""))), pattern, F.lit(0)
    )
    return F.transform(
        F.array_distinct(tokens), lambda token: F.concat(F.lit(f"{name}="), token)
    )


def _measure_term(name: str) -> Column:
    """Return one term for a value's log-scale bin, about 5% wide. Missing values get their own."""
    bin_index = F.rint(
        F.log(F.when(F.col(name) > 0, F.col(name))) * _BINS_PER_LOG_UNIT
    ).cast("int")
    return F.array(F.concat_ws("=", F.lit(name), bin_index))
