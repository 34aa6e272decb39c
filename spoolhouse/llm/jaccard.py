"""An exact Jaccard similarity self-join on word shingles, used to group near-duplicate documents.

1. Identical sets are deduplicated, and shingle frequencies are counted across the corpus. A set
   with too many unique shingles can't link to another set and is pruned (``build_shingle_sets``).
2. The remaining sets are assigned to blocks of bounded weight, mostly co-locating near-duplicates.
   In a group spanning many blocks, sets near its centroid are known to be linked (``cliques``).
3. Each set is also replicated as a probe to other blocks that share one of its prefix shingles.
   Probes go in one direction between two blocks, so each pair of sets is compared at most once.
4. Each block is joined with itself and its probes (``set_relations``). Links are only counted
   and reduced to a spanning forest, so the pairs of a large group are never materialized as rows.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolhouse.functions.identifiers import column
from spoolhouse.llm import arrays, set_relations
from spoolhouse.llm.cliques import find_clique_links, with_cliques, with_stars
from spoolhouse.llm.frames import (
    MaterializedTable,
    filter_by_keys,
    join_lookup_table,
    shuffle_partitions,
    store,
    sanitize_text,
)
from spoolhouse.llm.shingle_sets import build_shingle_sets
from spoolhouse.llm.shingles import SHINGLE_WORDS
from spoolhouse.operators.graph import connected_components
from spoolhouse.operators.joins import salted_join
from spoolhouse.sources.scratch import ScratchFolder

# Fixed overhead added to each set's shingle count. It bounds the number of sets in a block.
_PER_SET_WEIGHT = 256
# A smaller block would cost more to shuffle than to join.
_MIN_BLOCK_WEIGHT = 2**16

# Marks the sets in oversized home groups that don't need pairwise comparison.
LinkFastPath = Callable[[DataFrame, MaterializedTable, int, ScratchFolder], DataFrame]


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Null or blank texts have no links. Ids must be
    integers. Rows with a null id are skipped, and rows with the same id count as one document,
    using the text with the smallest hash. Other columns are ignored, and empty input gives an empty
    result. ``block_weight``, the maximum shingles per block, only affects how work is partitioned.
    """

    min_percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    id_column: str = "doc_id"
    text_column: str = "text"
    block_weight: int = 2**20

    def __post_init__(self):
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must lie between 1 and 100")

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return one ``(id, n_shingles, component_id, n_links)`` row per document.

        ``component_id`` is the smallest id in the connected component. ``n_links`` counts the other
        documents directly linked to this one, including exact duplicates.
        """
        return self._join(documents, with_cliques)

    def components(self, documents: DataFrame) -> DataFrame:
        """Like :meth:`groups`, but omits ``n_links`` and is far cheaper for many variants of a text.

        Variants linked to that text are already connected, so they aren't compared pairwise.
        """
        return self._join(documents, with_stars).drop("n_links")

    def keep_one_per_group(self, documents: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping rows with a component's smallest id or a null id unchanged."""
        duplicates = self.components(documents).where(
            column(self.id_column) != F.col("component_id")
        )
        duplicate_ids = store(duplicates.select(column(self.id_column)))
        return filter_by_keys(documents, self._id(), duplicate_ids, keep=False)

    def _join(self, documents: DataFrame, fast_path: LinkFastPath) -> DataFrame:
        texts = documents.select(
            self._id().alias("id"), sanitize_text(self.text_column).alias("text")
        )
        with ScratchFolder(documents.sparkSession, "jaccard") as scratch:
            members, candidate_sets = build_shingle_sets(
                texts.dropna(subset="id"), self.shingle_words, self.min_percent, scratch
            )
            sets = store(self._with_home(candidate_sets), scratch).rows
            forest = self._with_blocks_for(sets)._forest(sets, fast_path, scratch)

        components = connected_components(forest.selectExpr("set AS a", "root AS b"))
        set_results = (
            forest.select("set", "links")
            .unionByName(
                components.withColumnRenamed("node", "set"), allowMissingColumns=True
            )
            .groupBy("set")
            .agg(F.sum("links").alias("links"), F.min("component").alias("component"))
        )
        return salted_join(members, set_results, ["set"], "left").select(
            F.col("id").alias(self.id_column),
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "set", "id").alias("component_id"),
            F.expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
        )

    def _id(self) -> Column:
        return column(self.id_column).cast("long")

    def _with_blocks_for(self, sets: DataFrame) -> Self:
        """Return a copy that uses smaller blocks if a large group would leave most tasks idle.

        A group with a third of the total weight should have one block pair per shuffle partition.
        """
        total_weight = sets.agg(F.sum("weight")).first()[0] or 0
        target_weight = int(
            total_weight / 3 / math.sqrt(2 * shuffle_partitions(sets.sparkSession))
        )
        return replace(
            self,
            block_weight=min(self.block_weight, max(target_weight, _MIN_BLOCK_WEIGHT)),
        )

    def _forest(
        self, sets: DataFrame, fast_path: LinkFastPath, scratch: ScratchFolder
    ) -> DataFrame:
        """Return ``(set, links, root)`` rows: partial link counts and edges spanning the components."""
        oversized_groups = self._overweight(sets, "home", "parts", scratch)
        clique_links = []
        if oversized_groups.row_count:
            sets = store(
                fast_path(sets, oversized_groups, self.min_percent, scratch), scratch
            ).rows
            oversized_groups = self._overweight(sets, "home", "parts", scratch)
            clique_links = [find_clique_links(sets, scratch)]
        blocked_sets = self._place(sets, oversized_groups)
        tasks = self._tasks(
            blocked_sets, store(self._visits(blocked_sets), scratch).rows, scratch
        )
        return store(
            reduce(DataFrame.union, clique_links, _join_blocks(tasks, self.min_percent))
        ).rows

    def _with_home(self, sets: DataFrame) -> DataFrame:
        """Add the blocking key ``home``, a MinHash of each set's mid-frequency shingles.

        The rarest shingles distinguish a set from its near-duplicates, and the most frequent are
        boilerplate shared with unrelated documents.
        """
        quarter = F.floor(F.size("shingles") / 4).cast("int")
        middle_shingles = F.slice(
            "shingles", quarter + 1, F.size("shingles") - 2 * quarter
        )
        minhash = F.array_min(
            F.transform(middle_shingles, lambda shingle: F.xxhash64(shingle))
        )
        weight = F.size("shingles").cast("long") + _PER_SET_WEIGHT
        null_clique = F.lit(None).cast("long")
        return sets.withColumns(
            {"home": minhash, "weight": weight, "clique": null_clique}
        )

    def _place(self, sets: DataFrame, oversized_groups: MaterializedTable) -> DataFrame:
        """Assign each set to a ``block``. Blocks split from oversized groups get the highest ids."""
        joined = join_lookup_table(
            sets, oversized_groups, ["home"], F.col("set"), "left"
        )
        block_hash = F.shiftrightunsigned(
            F.xxhash64("home", F.pmod(F.xxhash64("set"), "parts")), 1
        )
        block = F.when(F.isnull("parts"), -1 - block_hash).otherwise(block_hash)
        return joined.withColumn("block", block).drop("parts", "members")

    def _visits(self, blocked_sets: DataFrame) -> DataFrame:
        """Return ``(set, host, weight)`` rows for the higher-id blocks where a set may have a match.

        Each shingle's posting list is first aggregated to one entry per block, with the loosest
        bounds of the size and position filters, so the join pairs blocks rather than sets.
        """
        percent = self.min_percent
        prefix = (
            f"slice(shingles, 1, greatest(0, listed - ({percent} * size - 1) div 100))"
        )
        max_match_size = (
            f"bigint(listed - place) * {100 + percent} div {percent} - size"
        )
        prefix_entries = blocked_sets.withColumn(
            "listed", F.size("shingles")
        ).selectExpr(
            *["set", "block", "clique", "size", "listed", "weight"],
            f"posexplode({prefix}) AS (place, shingle)",
        )
        postings = prefix_entries.groupBy("shingle", "block", "clique").agg(
            F.min("size").alias("size"),
            F.max(F.expr(max_match_size)).alias("reach"),
            F.max("weight").alias("weight"),
            F.collect_list("set").alias("sets"),
        )
        target_blocks = postings.select(
            "shingle", F.struct("block", "clique", "size", "reach").alias("other")
        )
        return (
            postings.join(target_blocks, "shingle")
            .where(
                "block < other.block AND size <= other.reach AND other.size <= reach"
            )
            .where("(clique = other.clique) IS NOT TRUE")
            .groupBy("block", F.col("other.block").alias("host"))
            .agg(
                F.max("weight").alias("weight"),
                F.flatten(F.collect_list("sets")).alias("sets"),
            )
            .select(F.explode(F.array_distinct("sets")).alias("set"), "host", "weight")
        )

    def _tasks(
        self, blocked_sets: DataFrame, probes: DataFrame, scratch: ScratchFolder
    ) -> DataFrame:
        """Key all sets by ``(host, shift)``, where ``shift`` salts target blocks with many probes."""
        skewed_blocks = self._overweight(probes, "host", "shifts", scratch)

        def with_salt_count(rows: DataFrame) -> DataFrame:
            return join_lookup_table(
                rows, skewed_blocks, ["host"], F.col("set"), "left"
            ).fillna({"shifts": 1})

        build_side = with_salt_count(blocked_sets.withColumn("host", F.col("block")))
        build_side = build_side.withColumn(
            "shift", F.expr("explode(sequence(0, shifts - 1))")
        )
        probe_side = with_salt_count(probes.drop("weight"))
        probe_side = probe_side.withColumn("shift", F.expr("pmod(hash(set), shifts)"))
        return build_side.unionByName(probe_side.join(blocked_sets, "set")).drop(
            "shifts", "members"
        )

    def _overweight(
        self, rows: DataFrame, key: str, output_column: str, scratch: ScratchFolder
    ) -> MaterializedTable:
        """Return keys that exceed ``block_weight``, with their block count and ``members`` count."""
        block_count = F.ceil(F.sum("weight") / self.block_weight).alias(output_column)
        key_stats = rows.groupBy(key).agg(block_count, F.count("*").alias("members"))
        return store(key_stats.where(F.col(output_column) > 1), scratch)


def _join_blocks(tasks: DataFrame, percent: int) -> DataFrame:
    """Run each task's similarity join and return a ``(set, links, root)`` row per linked set."""

    def join_block(rows: pa.Table) -> pa.Table:
        is_external = rows["block"].to_numpy() != rows["host"].to_numpy()
        rows = rows.take(
            np.lexsort((rows["set"].to_numpy(), rows["home"].to_numpy(), is_external))
        )
        set_ids, sizes, copy_counts = (
            rows[name].to_numpy() for name in ("set", "size", "copies")
        )
        shingles = rows["shingles"]
        sets = set_relations.Sets(
            sizes, arrays.flatten_values(shingles), arrays.list_offsets(shingles)
        )

        build_count = len(rows) - np.count_nonzero(is_external)
        skip_self_join = (
            build_count == 1 or rows["clique"][0].is_valid or rows["shift"][0].as_py()
        )
        probes = range(build_count if skip_self_join else 0, len(rows))
        matches = (
            set_relations.find_similar_sets(sets, build_count, probes, percent)
            if probes
            else []
        )
        link_counts, roots = set_relations.summarise_links(
            matches, build_count, copy_counts
        )
        return pa.table(
            {"set": set_ids, "links": link_counts, "root": set_ids[roots]}
        ).filter(link_counts > 0)

    return tasks.groupBy("host", "shift").applyInArrow(
        join_block, "set long, links long, root long"
    )
