"""Coverage and quality reports for the manually maintained size and wall-thickness lookups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spoolhouse.operators.enrich import FDI, FDI_INPUTS, FactorLookups, parse_sizes
from spoolhouse.operators.intervals import range_join
from spoolhouse.operators.joins import materialize_if_small, lookup_join
from spoolhouse.reports.inputs import load, load_enriched_parts
from spoolhouse.sources.folders import Tables

# Maximum rounding error allowed when matching diameters, in inches.
DIAMETER_TOLERANCE = 0.005


def enrich_factored_diameter(spark: SparkSession, folder: Tables) -> DataFrame:
    """Compute each part's factored diameter inches, one row per matching size and wall band."""
    parts = load(spark, folder, "src_parts").select("id", *FDI_INPUTS)
    return (
        FactorLookups.from_folder(spark, folder)
        .every_match(parts)
        .drop("material_group")
    )


def summarize_enrichment_gaps(parts: DataFrame) -> DataFrame:
    """Return, per model, the number of parts missing each factor and the share with all three."""
    return parts.groupBy("model_id").agg(
        F.count("*").alias("part_count"),
        F.count_if(F.isnull("nps_numeric")).alias("no_size"),
        F.count_if(F.isnull("part_wall_factor")).alias("no_wall"),
        F.count_if(F.isnull("material_factor")).alias("no_material"),
        F.count(FDI).alias("enriched_count"),
        (F.count(FDI) / F.count("*")).alias("coverage"),
    )


def enrichment_gap_report(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report coverage per model to show totals understated by null factored diameter inches."""
    return summarize_enrichment_gaps(load_enriched_parts(spark, folder))


def summarize_size_usage(sizes: DataFrame, parts: DataFrame) -> DataFrame:
    """Count lookup entries and matching parts for each distinct diameter and parsed size."""
    part_counts = parts.groupBy(F.col("outside_diameter").alias("od_in")).count()
    has_multiple_sizes = F.count("*").over(Window.partitionBy("od_in")) > 1
    return (
        sizes.groupBy("od_in", "nps_numeric")
        .agg(F.count("*").alias("entry_count"))
        .withColumn("is_ambiguous", F.isnotnull("od_in") & has_multiple_sizes)
        .join(part_counts, "od_in", "left")
        .withColumn("part_count", F.coalesce("count", F.lit(0)))
        .drop("count")
    )


def parse_nominal_sizes(spark: SparkSession, folder: Tables) -> DataFrame:
    """Parse the size lookup and show how many parts match unparseable or duplicate entries."""
    sizes = parse_sizes(load(spark, folder, "nps_sizes"))
    return summarize_size_usage(sizes, load(spark, folder, "src_parts"))


def match_nearest_sizes(
    parts: DataFrame, sizes: DataFrame, tolerance: float = DIAMETER_TOLERANCE
) -> DataFrame:
    """Match each part to the parseable size with the nearest diameter within ``tolerance``, if any.

    Ties go to the smaller diameter, then the smaller size. Only distinct diameters are searched.
    """
    # Search twice the tolerance so that only the exact distance filter decides boundary cases.
    size_ranges = sizes.dropna().withColumns(
        {"low": F.col("od_in") - 2 * tolerance, "high": F.col("od_in") + 2 * tolerance}
    )
    diameters = parts.select("outside_diameter").distinct()
    nearest_sizes = (
        range_join(diameters, "outside_diameter", size_ranges, "low", "high")
        .withColumn("distance", F.abs(F.col("outside_diameter") - F.col("od_in")))
        .where(F.col("distance") <= tolerance)
        .groupBy("outside_diameter")
        .agg(F.min(F.struct("distance", "od_in", "nps_numeric")).alias("best"))
    )
    distance = F.col("best.distance")
    match_kind = (
        F.when(distance == 0, "exact").when(distance > 0, "near").otherwise("none")
    )
    return lookup_join(parts, nearest_sizes, ["outside_diameter"], "left").select(
        *parts.columns, "best.od_in", "best.nps_numeric", match_kind.alias("match_kind")
    )


def nearest_nominal_size(spark: SparkSession, folder: Tables) -> DataFrame:
    """Look up each part's nominal size, allowing for rounding error in its diameter."""
    parts = load(spark, folder, "src_parts").select("id", "outside_diameter")
    return match_nearest_sizes(parts, parse_sizes(load(spark, folder, "nps_sizes")))


def find_band_issues(wall_factors: DataFrame) -> DataFrame:
    """Find each ``overlap``, ``gap`` and ``invalid`` row in the wall-thickness bands."""
    bounds = wall_factors.selectExpr("wall_min_in AS from_in", "wall_max_in AS to_in")
    is_valid = F.coalesce(F.col("from_in") <= F.col("to_in"), F.lit(False))
    bands = bounds.where(is_valid).groupBy("from_in", "to_in").count()

    # If two bands overlap, one starts inside the other, so joining on the lower bound is enough.
    other_bands = bounds.selectExpr("from_in AS low", "to_in AS high")
    overlaps = (
        range_join(bands, "from_in", other_bands, "low", "high")
        .where("count > 1 OR from_in != low OR to_in != high")
        .selectExpr("'overlap' AS finding", "from_in", "least(to_in, high) AS to_in")
    )
    prior_window = Window.orderBy("from_in", "to_in").rowsBetween(
        Window.unboundedPreceding, -1
    )
    gaps = (
        bands.withColumn("covered_to", F.max("to_in").over(prior_window))
        .where("covered_to < from_in")
        .select(F.lit("gap"), "covered_to", "from_in")
    )
    invalid_bands = bounds.where(~is_valid).select(F.lit("invalid"), "from_in", "to_in")
    return overlaps.union(gaps).union(invalid_bands).distinct()


def check_bands(wall_factors: DataFrame, parts: DataFrame) -> DataFrame:
    """Count the parts duplicated or left unmatched by each issue from :func:`find_band_issues`."""
    issues = materialize_if_small(find_band_issues(wall_factors))
    thickness_counts = parts.groupBy(
        F.col("part_material_thickness").alias("thickness")
    ).count()
    affected_counts = (
        range_join(thickness_counts, "thickness", issues, "from_in", "to_in")
        .where("finding = 'overlap' OR thickness NOT IN (from_in, to_in)")
        .drop("thickness")
    )
    return (
        issues.withColumn("count", F.lit(0))
        .unionByName(affected_counts)
        .groupBy("finding", "from_in", "to_in")
        .agg(F.sum("count").alias("part_count"))
    )


def wall_band_check(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report issues in the wall-thickness bands with the number of parts each one affects."""
    return check_bands(
        load(spark, folder, "wall_factors"), load(spark, folder, "src_parts")
    )
