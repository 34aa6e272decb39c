"""Reports on factored diameter inches (FDI), the shop's measure of job size and output.

Functions expect parts that are already enriched, unless they apply the lookups themselves.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spoolhouse.functions.names import name_key
from spoolhouse.functions.times import week_start
from spoolhouse.operators.dedupe import earliest_per_key
from spoolhouse.operators.enrich import FDI, FactorLookups
from spoolhouse.operators.graph import roll_up_tree
from spoolhouse.operators.ledger import build_period_postings, running_total
from spoolhouse.operators.versions import (
    INGESTED_AT,
    VERSION_ORDER,
    get_latest_versions,
)
from spoolhouse.reports.inputs import load, load_enriched_parts
from spoolhouse.sources.folders import Tables


def _part_aggregates() -> list[Column]:
    return [F.count("*").alias("part_count"), F.sum(FDI).alias("total_fdi")]


def _filter_weld_scans(scans: DataFrame) -> DataFrame:
    is_weld = F.lower(F.trim("tracking_status")) == "welded"
    welds = scans.where(is_weld & F.isnotnull("part_id"))
    return welds.withColumn("station_name", F.trim("station_name"))


def project_totals(parts: DataFrame) -> DataFrame:
    """Roll up part counts and FDI at the ``model``, ``project`` and ``total`` grains.

    Null ids form their own groups.
    """
    model_totals = parts.groupBy("project_id", "model_id").agg(
        F.count("*").alias("part_count"),
        F.count(FDI).alias("enriched_count"),
        F.sum(FDI).alias("total_fdi"),
    )
    sums = [
        F.coalesce(F.sum("part_count"), F.lit(0)).alias("part_count"),
        F.coalesce(F.sum("enriched_count"), F.lit(0)).alias("enriched_count"),
        F.sum("total_fdi").alias("total_fdi"),
    ]
    grain = F.get(
        F.lit(["model", "project", None, "total"]), F.grouping_id().cast("int")
    )
    rollup = model_totals.rollup("project_id", "model_id").agg(
        grain.alias("grain"), *sums
    )
    # Add a placeholder because a rollup over empty input produces no grand total row.
    empty_total = parts.sparkSession.sql("SELECT 'total' AS grain")
    with_total = rollup.unionByName(empty_total, allowMissingColumns=True)
    return with_total.groupBy("grain", "project_id", "model_id").agg(*sums)


def factored_diameter_rollup(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report FDI by model, by project and overall, using each part's latest landed version."""
    landing = FactorLookups.from_folder(spark, folder).enrich(
        load(spark, folder, "raw_parts")
    )
    projected = landing.select("id", *VERSION_ORDER, "project_id", "model_id", FDI)
    return project_totals(get_latest_versions(projected))


def model_totals_by_batch(landing: DataFrame) -> DataFrame:
    """Compute each model's part count and FDI as of every batch in which the model appears."""
    versions = landing.where(F.isnotnull("id"))
    postings = build_period_postings(
        versions, ["id"], VERSION_ORDER, INGESTED_AT, ["model_id", FDI]
    )
    batch_markers = landing.select(INGESTED_AT, "model_id", F.lit(0).alias("sign"))
    deltas = (
        postings.unionByName(batch_markers, allowMissingColumns=True)
        .where(F.isnotnull("model_id"))
        .groupBy("model_id", INGESTED_AT)
        .agg(
            F.bool_or(F.col("sign") == 0).alias("in_batch"),
            F.sum("sign").alias("parts"),
            F.sum(F.when(F.isnotnull(FDI), F.col("sign"))).alias("enriched"),
            F.sum(F.col("sign") * F.col(FDI)).alias("inches"),
        )
    )
    measures = ("parts", "enriched", "inches")
    running_totals = {
        name: running_total(name, ["model_id"], INGESTED_AT) for name in measures
    }
    return (
        deltas.withColumns(running_totals)
        .where("in_batch")
        .select(
            INGESTED_AT,
            "model_id",
            F.col("parts").alias("part_count"),
            F.when(F.col("enriched") > 0, F.col("inches")).alias("total_fdi"),
        )
    )


def model_inches_by_batch(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report each model's FDI across batches as parts are added and updated."""
    lookups = FactorLookups.from_folder(spark, folder)
    return model_totals_by_batch(lookups.enrich(load(spark, folder, "raw_parts")))


def weekly_output(scans: DataFrame, parts: DataFrame) -> DataFrame:
    """Aggregate part counts and FDI by week and station, using only each part's first weld scan."""
    welds = _filter_weld_scans(scans).select(
        "part_id", "committed_dt", "id", "station_name"
    )
    return (
        earliest_per_key(welds, ["part_id"], ["committed_dt", "id"])
        .join(parts.select(F.col("id").alias("part_id"), FDI), "part_id")
        .groupBy(week_start(F.col("committed_dt")).alias("week_start"), "station_name")
        .agg(*_part_aggregates())
    )


def weekly_welded_inches(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report the shop's weekly welding output."""
    return weekly_output(
        load(spark, folder, "src_scans"), load_enriched_parts(spark, folder)
    )


def fit_labour_rates(scans: DataFrame, parts: DataFrame) -> DataFrame:
    """Fit a least-squares linear regression of recorded welding minutes on FDI for each station.

    Scans are pre-aggregated per part before the join to avoid skew from frequently scanned parts.
    They are then aggregated per FDI value, whose cardinality is bounded by the lookup tables, and
    the regression is fitted to those weighted, mean-centred points.
    """
    labour_by_part = (
        _filter_weld_scans(scans)
        .where(F.col("labor_minutes") > 0)
        .groupBy("part_id", "station_name")
        .agg(F.count("*").alias("samples"), F.sum("labor_minutes").alias("minutes"))
    )
    part_fdi = parts.select(
        F.col("id").alias("part_id"), F.col(FDI).cast("double").alias("x")
    )
    points = (
        labour_by_part.join(part_fdi, "part_id")
        .where(F.isnotnull("x"))
        .groupBy("station_name", "x")
        .agg(F.sum("samples").alias("samples"), F.sum("minutes").alias("minutes"))
    )
    samples = F.col("samples")
    station_window = Window.partitionBy("station_name")
    mean_x = F.sum(samples * F.col("x")).over(station_window) / F.sum(samples).over(
        station_window
    )
    deviation = F.col("x") - F.col("mean_x")
    slope = F.when(
        F.count("*") > 1,
        F.try_divide(
            F.sum(deviation * F.col("minutes")), F.sum(samples * deviation * deviation)
        ),
    )
    return (
        points.withColumn("mean_x", mean_x)
        .groupBy("station_name")
        .agg(
            F.sum(samples).alias("sample_count"),
            (F.sum("minutes") / F.sum(samples) - slope * F.max("mean_x")).alias(
                "setup_minutes"
            ),
            slope.alias("minutes_per_fdi"),
        )
    )


def weld_minutes_fit(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report each station's setup minutes and minutes per FDI, for use in labour estimates."""
    return fit_labour_rates(
        load(spark, folder, "src_scans"), load_enriched_parts(spark, folder)
    )


def assembly_totals(assemblies: DataFrame, parts: DataFrame) -> DataFrame:
    """Compute each assembly's root and depth, and its part count and FDI including descendants.

    All four values are null for an assembly whose ancestor chain contains a cycle.
    """
    direct_totals = parts.groupBy(F.col("assembly_id").alias("node")).agg(
        *_part_aggregates()
    )
    nodes = assemblies.selectExpr("id AS node", "parent_id AS parent").join(
        direct_totals, "node", "left"
    )
    rollup = roll_up_tree(nodes.fillna({"part_count": 0}), ["part_count", "total_fdi"])
    return rollup.withColumnsRenamed({"node": "assembly_id", "root": "root_id"})


def assembly_inches_rollup(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report FDI rolled up through assembly hierarchies (spools, racks, skids) of any depth."""
    assemblies = load(spark, folder, "src_assemblies")
    return assembly_totals(assemblies, load_enriched_parts(spark, folder))


def name_totals(names: DataFrame, parts: DataFrame) -> DataFrame:
    """Aggregate part counts and FDI by cleaned model name.

    A part with several names is assigned to the non-empty name key that sorts first.
    """
    name_keys = (
        names.select(
            F.col("part_id").alias("id"),
            name_key(F.col("part_model_name")).alias("key"),
        )
        .groupBy("id")
        .agg(F.min(F.nullif("key", F.lit(""))).alias("name_key"))
    )
    return (
        parts.select("id", FDI)
        .join(name_keys, "id", "left")
        .groupBy("name_key")
        .agg(*_part_aggregates())
    )


def inches_by_cleaned_name(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report FDI per model name, grouping spelling variants together."""
    return name_totals(
        load(spark, folder, "part_names"), load_enriched_parts(spark, folder)
    )
