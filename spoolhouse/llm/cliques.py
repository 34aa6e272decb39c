"""Fast paths that resolve large near-duplicate groups by comparing each set with a centroid.

Jaccard distance is a metric, so all sets within half the distance threshold of a centroid are
linked to each other, and their links can be counted without pairwise comparisons.

If only connected components are needed, the full threshold can be used. The set nearest to the
centroid acts as a hub, and all sets linked to it are connected, whether or not they link directly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolhouse.llm.frames import MaterializedTable, join_lookup_table, store
from spoolhouse.sources.scratch import ScratchFolder

# A near-duplicate missing its group's MinHash shingle has one of the next few hashes as its home.
_HOME_GROUPS_PER_CENTROID = 16


def with_cliques(
    sets: DataFrame, crowded: MaterializedTable, percent: int, scratch: ScratchFolder
) -> DataFrame:
    """Assign sets near the centroid of an oversized home group to a ``clique``, their new ``home``."""
    centroids = _store_centroids(
        _compute_centroids(join_lookup_table(sets, crowded, ["home"], F.col("set"))),
        scratch,
    )
    is_close = (300 + percent) * _centroid_overlap() >= (100 + percent) * (
        F.col("size") + F.size("centre")
    )
    return _assign_to_cliques(sets, centroids, is_close)


def with_stars(
    sets: DataFrame, crowded: MaterializedTable, percent: int, scratch: ScratchFolder
) -> DataFrame:
    """Like :func:`with_cliques`, but each ``clique`` consists of a hub and all sets linked to it."""
    centroids = _store_centroids(
        _compute_centroids(join_lookup_table(sets, crowded, ["home"], F.col("set"))),
        scratch,
    )
    joined = join_lookup_table(sets.drop("clique"), centroids, ["home"], F.col("set"))
    hamming_distance = F.col("size") + F.size("centre") - 2 * _centroid_overlap()
    ranked = joined.select("clique", F.struct(hamming_distance, "set").alias("rank"))
    nearest = store(
        ranked.groupBy("clique").agg(F.min("rank")["set"].alias("set")), scratch
    )
    hubs = join_lookup_table(
        sets.drop("clique"), nearest, ["set"], F.col("set")
    ).selectExpr("clique", "set AS hub", "size AS hub_size", "shingles AS centre")
    hubs_by_home = _store_centroids(
        centroids.rows.drop("centre").join(hubs, "clique"), scratch
    )
    is_linked = (100 + percent) * _centroid_overlap() >= percent * (
        F.col("size") + F.col("hub_size")
    )
    return _assign_to_cliques(
        sets, hubs_by_home, is_linked | (F.col("set") == F.col("hub"))
    )


def find_clique_links(sets: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return ``(set, links, root)`` rows for the links within each clique."""
    members = sets.select("set", "copies", "clique").dropna()
    by_clique = members.groupBy("clique")
    totals = by_clique.agg(F.sum("copies").alias("total"), F.min("set").alias("root"))
    joined = join_lookup_table(
        members, store(totals, scratch), ["clique"], F.col("set")
    )
    return joined.select(
        "set", (F.col("total") - F.col("copies")).alias("links"), "root"
    )


def _centroid_overlap() -> Column:
    return F.size(F.array_intersect("shingles", "centre")).cast("long")


def _assign_to_cliques(
    sets: DataFrame, centroids: MaterializedTable, is_member: Column
) -> DataFrame:
    """Move each set that satisfies ``is_member`` to the clique of its home group's centroid."""
    joined = join_lookup_table(
        sets.drop("clique"), centroids, ["home"], F.col("set"), "left"
    )
    assigned = joined.withColumn("clique", F.when(is_member, F.col("clique"))).select(
        sets.columns
    )
    return assigned.withColumn("home", F.coalesce("clique", "home"))


def _store_centroids(centroids: DataFrame, scratch: ScratchFolder) -> MaterializedTable:
    stored = store(centroids, scratch)
    shingle_count = stored.rows.agg(F.sum(F.size("centre"))).first()[0] or 0
    return stored._replace(content_bytes=8 * shingle_count)


def _compute_centroids(member_sets: DataFrame) -> DataFrame:
    """Return ``(home, clique, centre)`` rows. A centroid holds the shingles in most of a group's sets.

    A home group near several centroids is assigned the centroid of the largest group.
    """
    exploded = member_sets.select(
        "home", "members", F.explode("shingles").alias("shingle")
    )
    majority_shingles = (
        exploded.groupBy("home", "members", "shingle")
        .count()
        .where("2 * count > members")
    )
    centroids = majority_shingles.groupBy("home", "members").agg(
        F.collect_list("shingle").alias("centre")
    )

    sorted_hashes = F.sort_array(
        F.transform("centre", lambda shingle: F.xxhash64(shingle))
    )
    home_keys = F.array_append(
        F.slice(sorted_hashes, 1, _HOME_GROUPS_PER_CENTROID), F.col("home")
    )
    candidate = F.struct(
        "members", F.bitwise_not("home").alias("clique"), "centre"
    ).alias("offer")
    candidates = centroids.select(candidate, F.explode(home_keys).alias("near"))
    by_home = candidates.groupBy(F.col("near").alias("home"))
    return by_home.agg(F.max("offer").alias("offer")).select(
        "home", "offer.clique", "offer.centre"
    )
