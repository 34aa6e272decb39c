"""Exact set similarity join that matches on shared signatures instead of comparing all pairs.

Every set is indexed by signatures, each with a *reach*: an upper bound on the overlap that a match
on it represents. Short sets use their large subsets, so a match is already a result, however common
the items are. Long sets have too many subsets and use combinations of their rarest items. That is
the extended prefix filter of Wang et al., "Can We Beat the Prefix Filtering?", with the position
filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection".
"""

import math
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolhouse.operators.joins import (
    SALT_COUNT_COLUMN,
    join_with_salt_counts,
    salted_join,
)
from spoolhouse.sources.scratch import ScratchFolder

# Long sets use the largest combination size that keeps the signature count linear in the set size.
_MAX_COMBINATION_SIZE = 4
_SIGNATURES_PER_ITEM = 8

_SETS_PER_SALT = 256


def find_similar_set_pairs(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of ``items`` arrays whose Jaccard similarity is at least ``threshold``.

    The arrays must be distinct and non-empty. Each pair is returned once, as
    ``(items_a, items_b, similarity)``.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    min_jaccard = Fraction(str(threshold))
    spark = sets_df.sparkSession

    scratch = ScratchFolder(spark, "similar-sets")
    node = F.monotonically_increasing_id().alias("node")
    size = F.size("items").alias("size")
    nodes_df = scratch.store(sets_df.select(node, "items", size))
    with ScratchFolder(spark, "signatures") as signature_scratch:
        signatures_df = signature_scratch.store(_signatures(nodes_df, min_jaccard))
        salt_counts_df = signature_scratch.store(_find_hot_signatures(signatures_df))
        candidates_df = scratch.store(
            _find_candidate_pairs(signatures_df, salt_counts_df, min_jaccard)
        )

    pairs_df = candidates_df
    for side in ("a", "b"):
        items_df = nodes_df.select(
            F.col("node").alias(side), F.col("items").alias(f"items_{side}")
        )
        pairs_df = salted_join(pairs_df, items_df, [side], like=candidates_df)
    overlap = F.size(F.array_intersect("items_a", "items_b"))
    union_size = F.size("items_a") + F.size("items_b") - overlap
    return pairs_df.where(_meets_threshold(overlap, union_size, min_jaccard)).select(
        "items_a", "items_b", (overlap / union_size).alias("similarity")
    )


def _meets_threshold(
    overlap: Column, union_size: Column, min_jaccard: Fraction
) -> Column:
    return (
        overlap.cast("long") * min_jaccard.denominator
        >= union_size.cast("long") * min_jaccard.numerator
    )


def _signatures(sets_df: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return ``(node, size, key, reach)`` rows. Pairs match on the larger set's signature type."""
    # The smallest size at which a set can have three items that a similar set lacks.
    min_long_size = math.ceil(3 / (1 - min_jaccard))
    size = F.col("size")
    short_df = _subset_signatures(sets_df.where(size < min_long_size))
    prefix_sets_df = sets_df.where(size >= math.ceil(min_jaccard * min_long_size))
    long_df = _rare_item_signatures(
        prefix_sets_df, _signature_depths(size, min_jaccard, min_long_size), min_jaccard
    )
    return short_df.where(
        _meets_threshold(F.col("reach"), size, min_jaccard)
    ).unionByName(long_df)


def _subset_signatures(sets_df: DataFrame) -> DataFrame:
    """XOR the item hashes of the full set and of each subset that omits one or two items."""
    hashed_df = sets_df.withColumn(
        "hashes", F.transform("items", lambda item: F.xxhash64(item))
    )
    set_hash = F.aggregate(
        "hashes", F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    first, second = F.col("first"), F.col("second")

    def hash_at(index: Column) -> Column:
        return F.coalesce(F.get("hashes", index), F.lit(0))

    return (
        hashed_df.withColumn("whole", set_hash)
        .withColumn("first", F.explode(F.sequence(F.lit(-1), F.col("size") - 1)))
        .withColumn(
            "second", F.explode(F.sequence(F.lit(-1), F.greatest(first - 1, F.lit(-1))))
        )
        .select(
            "node",
            "size",
            F.col("whole")
            .bitwiseXOR(hash_at(first))
            .bitwiseXOR(hash_at(second))
            .alias("key"),
            (
                F.col("size") - (first >= 0).cast("int") - (second >= 0).cast("int")
            ).alias("reach"),
        )
    )


def _signature_depths(
    size: Column, min_jaccard: Fraction, min_long_size: int
) -> Column:
    """Return the combination sizes a set needs for its own size and for larger potential matches."""

    def exceeds_signature_limit(set_size: int, depth: int) -> bool:
        max_unshared = set_size - math.ceil(min_jaccard * set_size)
        return math.comb(max_unshared + depth, depth) > _SIGNATURES_PER_ITEM * set_size

    depths, start = [], min_long_size
    for depth in range(
        min(_MAX_COMBINATION_SIZE, math.ceil(min_jaccard * min_long_size)), 1, -1
    ):
        end = next(
            set_size
            for set_size in count(start)
            if exceeds_signature_limit(set_size, depth)
        )
        if end > start:
            depths.append(
                F.when(size.between(math.ceil(min_jaccard * start), end - 1), depth)
            )
        start = end
    return F.array_compact(
        F.array(*depths, F.when(size >= math.ceil(min_jaccard * start), 1))
    )


def _rare_item_signatures(
    sets_df: DataFrame, depths: Column, min_jaccard: Fraction
) -> DataFrame:
    """Hash each combination that could be the ``depth`` rarest items shared with a similar set.

    Rarer items that a combination skips count as unshared, which lowers its ``reach``.
    """
    size = F.col("size")
    depth = F.col("depth")
    skipped = F.col("skipped")
    max_unshared = F.expr(
        f"int(bigint(size) * {(1 - min_jaccard).numerator} DIV {min_jaccard.denominator})"
    )
    signatures_df = (
        _rank_items_by_rarity(sets_df)
        .withColumn("depth", F.explode(depths))
        .withColumns({"key": F.xxhash64(depth), "skipped": F.lit(0)})
    )
    for position in range(_MAX_COMBINATION_SIZE):
        max_skipped = F.when(
            position < depth, F.least(max_unshared, size - depth)
        ).otherwise(skipped)
        item = F.when(position < depth, F.get("ranked", position + skipped))
        signatures_df = signatures_df.withColumn(
            "skipped", F.explode(F.sequence(skipped, max_skipped))
        )
        signatures_df = signatures_df.withColumn("key", F.xxhash64("key", item))
    return signatures_df.select("node", "size", "key", (size - skipped).alias("reach"))


def _rank_items_by_rarity(sets_df: DataFrame) -> DataFrame:
    """Return each set's items as ``ranked``, sorted by ascending global frequency, then value."""
    items_df = sets_df.select("node", "size", F.explode("items").alias("item"))
    frequencies_df = items_df.groupBy("item").agg(F.count("*").alias("frequency"))
    sorted_items = F.sort_array(F.collect_list(F.struct("frequency", "item")))
    joined_df = salted_join(items_df, frequencies_df, ["item"])
    return joined_df.groupBy("node", "size").agg(sorted_items["item"].alias("ranked"))


def _find_hot_signatures(signatures_df: DataFrame) -> DataFrame:
    salt_count = F.ceil(F.count("*") / _SETS_PER_SALT).cast("int")
    return (
        signatures_df.groupBy("key")
        .agg(salt_count.alias(SALT_COUNT_COLUMN))
        .where(F.col(SALT_COUNT_COLUMN) > 1)
    )


def _find_candidate_pairs(
    signatures_df: DataFrame, salt_counts_df: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Self-join on signature, first pruning those that cannot match as a pair's smaller set."""
    entry = F.struct("size", "node", "reach")
    smaller_df = signatures_df.where(
        _meets_threshold(F.col("reach"), F.expr("2 * size - reach"), min_jaccard)
    )
    max_overlap = F.least("small.reach", "large.reach")
    union_size = F.col("small.size") + F.col("large.size") - max_overlap
    matched_df = join_with_salt_counts(
        signatures_df.select("key", entry.alias("large")),
        smaller_df.select("key", entry.alias("small")),
        ["key"],
        salt_counts_df,
        condition=(F.col("small") < F.col("large"))
        & _meets_threshold(max_overlap, union_size, min_jaccard),
    )
    return matched_df.select(
        F.col("small.node").alias("a"), F.col("large.node").alias("b")
    ).distinct()
