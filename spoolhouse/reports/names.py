"""Reports on the impact of model-name cleaning and the near-duplicates left to merge manually.

Names repeat heavily, so rows are counted per spelling first and each spelling is cleaned once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spoolhouse.functions.names import STOP_WORDS, cleaning_steps, name_key, name_words
from spoolhouse.operators.graph import connected_components
from spoolhouse.operators.joins import salted_join
from spoolhouse.operators.similarity import find_similar_set_pairs
from spoolhouse.operators.typos import single_edit_links
from spoolhouse.reports.inputs import load
from spoolhouse.sources.folders import Tables
from spoolhouse.sources.scratch import ScratchFolder

NAME = "part_model_name"


def summarize_rule_impact(
    names: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Count the changed rows, emptied rows and remaining distinct names for each cleaning step."""
    staged = (
        names.where(F.isnotnull(NAME)).groupBy(F.col(NAME).alias("after_0")).count()
    )
    step_results = []
    for step_no, step in enumerate(cleaning_steps(stop_words), start=1):
        before = F.col(f"after_{step_no - 1}")
        after = F.col(f"after_{step_no}")
        staged = staged.withColumn(f"after_{step_no}", step(before))
        changed = F.when(after != before, F.col("count")).alias("changed")
        step_results.append(
            F.struct(F.lit(step_no).alias("step_no"), after.alias("name"), changed)
        )
    step_metrics = (
        staged.select(F.inline(F.array(*step_results)))
        .groupBy("step_no")
        .agg(
            F.sum("changed").alias("changed_rows"),
            F.sum(F.when(F.col("name") == "", F.col("changed"))).alias("emptied_rows"),
            F.count_distinct("name").alias("distinct_names"),
        )
    )
    steps = names.sparkSession.sql(
        f"SELECT explode(sequence(1, {len(step_results)})) AS step_no"
    )
    return steps.join(step_metrics, "step_no", "left").fillna(0)


def name_rule_impact(spark: SparkSession, folder: Tables) -> DataFrame:
    """Dry-run the name cleaning so its impact can be reviewed before the table is rewritten."""
    return summarize_rule_impact(load(spark, folder, "part_names"))


def group_name_variants(
    names: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return the row, spelling and model counts and the most frequent spelling per cleaned name."""
    name_counts = (
        names.groupBy(NAME, "model_id")
        .agg(F.count("*").alias("rows"))
        .withColumn("name_key", _non_empty(name_key(F.col(NAME), stop_words)))
    )
    is_spelling_group = F.isnotnull(NAME)
    return (
        name_counts.groupingSets(
            [["name_key", NAME], ["name_key", "model_id"]], "name_key", NAME, "model_id"
        )
        .agg(F.sum("rows").alias("rows"))
        .groupBy("name_key")
        .agg(
            F.sum(F.when(is_spelling_group, F.col("rows"))).alias("row_count"),
            F.count(NAME).alias("spelling_count"),
            F.count("model_id").alias("model_count"),
            F.min_by(
                NAME, F.when(is_spelling_group, F.struct(-F.col("rows"), NAME))
            ).alias("top_spelling"),
        )
    )


def name_variant_groups(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report the spellings merged by cleaning. Multiple models in a group indicate over-merging."""
    return group_name_variants(load(spark, folder, "part_names"))


def find_frequent_words(
    names: DataFrame, top_n: int = 100, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return the ``top_n`` words in the names, ranked by distinct model count, then row count."""
    sort_order = [F.desc("model_count"), F.desc("row_count"), F.asc("word")]
    return (
        names.groupBy(NAME, "model_id")
        .count()
        .withColumn("word", F.explode(name_words(F.col(NAME), stop_words)))
        .groupBy("word")
        .agg(
            F.count_distinct("model_id").alias("model_count"),
            F.sum("count").alias("row_count"),
        )
        .orderBy(sort_order)
        .limit(top_n)
        .select(F.row_number().over(Window.orderBy(sort_order)).alias("word_rank"), "*")
    )


def stop_word_candidates(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report the most common words as candidates for the stop word list."""
    return find_frequent_words(load(spark, folder, "part_names"))


def cluster_typos(
    names: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Cluster cleaned names into connected components, linking names at edit distance 1.

    Each name is returned with its cluster's size and lexicographically smallest name.
    """
    name_keys = (
        names.select(NAME)
        .distinct()
        .select(_non_empty(name_key(F.col(NAME), stop_words)).alias("text"))
        .distinct()
    )
    nodes = ScratchFolder(names.sparkSession, "name-keys").store(
        name_keys.withColumn("node", F.monotonically_increasing_id())
    )
    components = connected_components(single_edit_links(nodes))
    members = nodes.join(components, "node", "left").select(
        F.col("text").alias("name_key"),
        F.coalesce("component", "node").alias("component"),
    )
    clusters = members.groupBy("component").agg(
        F.min("name_key").alias("cluster_key"), F.count("*").alias("cluster_size")
    )
    return salted_join(members, clusters, ["component"], like=components).drop(
        "component"
    )


def name_typo_clusters(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report clusters of cleaned model names connected by chains of single-character edits."""
    return cluster_typos(load(spark, folder, "part_names"))


def find_similar_names(
    names: DataFrame, threshold: float = 0.8, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Find all pairs of distinct word sets with a Jaccard similarity of at least ``threshold``."""
    normalized = F.array_join(name_words(F.col(NAME), stop_words), " ")
    sets = (
        names.select(NAME)
        .distinct()
        .select(_non_empty(normalized).alias("words"))
        .distinct()
    )
    pairs = find_similar_set_pairs(
        sets.select(F.split("words", " ").alias("items")), threshold
    )
    pair_names = F.array_join("items_a", " "), F.array_join("items_b", " ")
    return pairs.select(
        F.least(*pair_names).alias("words_a"),
        F.greatest(*pair_names).alias("words_b"),
        "similarity",
    )


def similar_name_pairs(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report model names with nearly the same words, in any order, as merge candidates."""
    return find_similar_names(load(spark, folder, "part_names"))


def _non_empty(text: Column) -> Column:
    """Return ``text``, using ``explode`` to drop rows where it is null or empty.

    A filter would be pushed down below the aggregation and run the cleaning on every input row.
    """
    return F.explode(F.array_compact(F.array_remove(F.array(text), "")))
