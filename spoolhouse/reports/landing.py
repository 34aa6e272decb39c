"""Reports on the parts landing table: batch audits, version history and source reconciliation.

A batch consists of the rows from one load, which share an ``ingested_at``. The unpartitioned
windows in this module only process one row per batch or per day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spoolhouse.functions.identifiers import snake_case
from spoolhouse.functions.times import literal, seconds_between
from spoolhouse.operators.dedupe import latest_per_key
from spoolhouse.operators.joins import lookup_join
from spoolhouse.operators.ledger import running_total
from spoolhouse.operators.normalize import trim_text
from spoolhouse.operators.timeline import (
    Timeline,
    as_of_join,
    next_non_null,
    previous_non_null,
    total_after,
)
from spoolhouse.operators.versions import (
    INGESTED_AT,
    VERSION_ORDER,
    get_latest_versions,
)
from spoolhouse.reports.inputs import load
from spoolhouse.sources.folders import Tables
from spoolhouse.sources.increments import Increment, get_high_watermark

# User-editable columns of a part, by source column name.
EDITABLE_COLUMNS = (
    "ProjectId",
    "ModelId",
    "AssemblyId",
    "CADPartType",
    "Description",
    "MaterialGroup",
    "OutsideDiameter",
    "PartMaterialThickness",
    "RequiredDT",
)

_SECONDS_PER_DAY = 86_400


def summarize_versions(landing: DataFrame) -> DataFrame:
    """Return the latest row for each id, with its landed row count and distinct version count."""
    rows_with_id = landing.where(F.isnotnull("id"))
    versions = latest_per_key(
        rows_with_id, ["id", "row_version"], [INGESTED_AT], copies=F.count("*")
    )
    aggregates = {"landed_rows": F.sum("copies"), "version_count": F.count("*")}
    return latest_per_key(versions, ["id"], ["row_version"], **aggregates).drop(
        "copies"
    )


def latest_part_versions(spark: SparkSession, folder: Tables) -> DataFrame:
    """Deduplicate the landing table to the latest row per part, as required for a merge."""
    output_columns = [
        "id",
        "row_version",
        "model_id",
        "description",
        "modified_dt",
        INGESTED_AT,
    ]
    return summarize_versions(load(spark, folder, "raw_parts").select(output_columns))


def audit_batches(landing: DataFrame) -> DataFrame:
    """Compute each batch's size, high watermark and counts of duplicate, replayed and late rows.

    ``doubled_rows`` counts duplicates of a version within the batch, ``replayed_rows`` counts rows
    whose version appeared in an earlier batch, and ``late_rows`` counts rows modified at or before
    the high watermark of the earlier batches.
    """
    preceding_window = Window.orderBy(INGESTED_AT).rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        landing.groupBy(INGESTED_AT)
        .agg(F.max("modified_dt").alias("newest"))
        .select(
            INGESTED_AT, F.max("newest").over(preceding_window).alias("mark_before")
        )
    )
    batch_versions = (
        lookup_join(
            landing.select("id", "modified_dt", *VERSION_ORDER),
            watermarks,
            [INGESTED_AT],
            "left",
        )
        .groupBy(*VERSION_ORDER, "mark_before")
        .agg(
            F.count("*").alias("copies"),
            F.count_if(F.isnull("id")).alias("without_id"),
            F.count_if(F.col("modified_dt") <= F.col("mark_before")).alias("late"),
            F.max("modified_dt").alias("newest"),
        )
        .withColumn(
            "first_batch", F.min(INGESTED_AT).over(Window.partitionBy("row_version"))
        )
    )
    replay_count = F.when(
        F.col(INGESTED_AT) > F.col("first_batch"), F.col("copies")
    ).otherwise(0)
    return batch_versions.groupBy(INGESTED_AT).agg(
        F.sum("copies").alias("landed_rows"),
        F.sum("without_id").alias("null_id_rows"),
        F.sum(F.col("copies") - 1).alias("doubled_rows"),
        F.sum(replay_count).alias("replayed_rows"),
        F.sum("late").alias("late_rows"),
        F.max("mark_before").alias("mark_before"),
        F.max(F.greatest("mark_before", "newest")).alias("mark_after"),
    )


def landing_batch_audit(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report duplicate, replayed and late-arriving rows for each batch of landed parts."""
    return audit_batches(load(spark, folder, "raw_parts"))


def compute_merge_metrics(landing: DataFrame) -> DataFrame:
    """Compute the metrics of unconditionally upserting each batch, in order, into an empty table.

    No merge is executed: each id's row is treated as overwriting the one from its previous batch.
    ``regressed_rows`` counts updates that replace a newer version with an older one.
    """
    batch_versions = (
        landing.groupBy("id", INGESTED_AT)
        .agg(F.count("*").alias("rows"), F.max("row_version").alias("offered"))
        .withColumn(
            "stored",
            F.lag("offered").over(Window.partitionBy("id").orderBy(INGESTED_AT)),
        )
    )
    is_update = F.isnotnull("id") & F.isnotnull("stored")
    insert_count = F.when(F.isnull("id"), F.col("rows")).when(is_update, 0).otherwise(1)
    return (
        batch_versions.groupBy(INGESTED_AT)
        .agg(
            F.sum("rows").alias("landed_rows"),
            F.sum(insert_count).alias("inserted_rows"),
            F.count_if(is_update).alias("updated_rows"),
            F.count_if(is_update & (F.col("offered") < F.col("stored"))).alias(
                "regressed_rows"
            ),
        )
        .withColumn("table_rows", running_total("inserted_rows", [], INGESTED_AT))
    )


def merge_metrics_by_batch(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report insert, update and version regression counts for each batch of parts."""
    return compute_merge_metrics(load(spark, folder, "raw_parts"))


def reconcile(
    source: DataFrame, landing: DataFrame, watermark_column: str
) -> DataFrame:
    """Compare source and landed versions by id, flagging rows the next incremental run fetches."""
    watermark = get_high_watermark(landing, watermark_column)
    incremental_filter = (
        F.lit(True)
        if watermark is None
        else Increment(watermark_column, watermark).condition()
    )
    landed = (
        landing.where(F.isnotnull("id"))
        .groupBy("id")
        .agg(F.max("row_version").alias("landed_version"))
    )
    landed_version = F.col("landed_version")
    source_version = F.col("row_version")
    return source.join(landed, "id", "full").select(
        "id",
        source_version.alias("source_version"),
        landed_version,
        F.when(landed_version.isNull(), "missing")
        .when(source_version.isNull(), "orphan")
        .when(source_version > landed_version, "stale")
        .when(source_version < landed_version, "ahead")
        .otherwise("current")
        .alias("status"),
        F.coalesce(source_version.isNotNull() & incremental_filter, F.lit(False)).alias(
            "next_run_fetches"
        ),
    )


def source_landing_reconcile(spark: SparkSession, folder: Tables) -> DataFrame:
    """Reconcile the landing table with the source to find missing, stale or orphaned parts."""
    source = load(spark, folder, "src_parts")
    landing = load(spark, folder, "raw_parts")
    return reconcile(source, landing, "modified_dt")


def compute_lookback_coverage(
    source: DataFrame, landing: DataFrame, watermark_column: str
) -> DataFrame:
    """Count the rows that each lookback window, in whole days, would reread and recover.

    Returns one row for each lookback that covers more source rows than one a day shorter. A
    recovered row is a version that has not landed and that a strict watermark filter would never
    fetch. Rows whose timestamp is null or equal to the watermark are included in any lookback, so
    they count from day 0.
    """
    watermark = literal(get_high_watermark(landing, watermark_column)).cast(
        "timestamp_ntz"
    )
    lag_seconds = F.coalesce(
        seconds_between(F.col(watermark_column), watermark),
        F.when(watermark.isNotNull(), 0),
    )
    lookback_rows = source.where(lag_seconds >= 0).select(
        "id",
        "row_version",
        F.ceil(lag_seconds / _SECONDS_PER_DAY).alias("lookback_days"),
    )
    landed = landing.select("id", "row_version", F.lit(True).alias("landed")).distinct()
    daily_counts = (
        lookback_rows.join(landed, ["id", "row_version"], "left")
        .groupBy("lookback_days")
        .agg(F.count("*").alias("rows"), F.count_if(F.isnull("landed")).alias("lost"))
    )
    recovered_count = running_total("lost", [], "lookback_days")
    return daily_counts.select(
        "lookback_days",
        running_total("rows", [], "lookback_days").alias("reread_rows"),
        recovered_count.alias("recovered_rows"),
        (F.sum("lost").over(Window.partitionBy()) - recovered_count).alias(
            "still_lost_rows"
        ),
    )


def lookback_coverage(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report parts reread and recovered per lookback, to tune the registry's ``lookback_days``."""
    source = load(spark, folder, "src_parts")
    landing = load(spark, folder, "raw_parts")
    return compute_lookback_coverage(source, landing, "modified_dt")


def diff_columns(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a row per ``set``, ``cleared`` or ``changed`` column for each id in both snapshots.

    Names in ``columns`` are reported as given. Leading and trailing spaces in values are ignored.
    """

    def compare_column(name: str):
        old_value = F.col("old")[snake_case(name)]
        new_value = F.col("new")[snake_case(name)]
        change_kind = (
            F.when(old_value.eqNullSafe(new_value), None)
            .when(old_value.isNull(), "set")
            .when(new_value.isNull(), "cleared")
            .otherwise("changed")
        )
        return F.struct(
            F.lit(name).alias("column_name"), change_kind.alias("change_kind")
        )

    values = F.struct(*map(snake_case, columns))
    return (
        trim_text(old)
        .select("id", values.alias("old"))
        .join(trim_text(new).select("id", values.alias("new")), "id")
        .where(F.col("old") != F.col("new"))
        .select("id", F.inline(F.array(*map(compare_column, columns))))
        .where(F.isnotnull("change_kind"))
    )


def snapshot_column_changes(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report columns changed at the source since ingestion, using a snapshot diff instead of CDC."""
    landed = get_latest_versions(
        load(spark, folder, "raw_parts").drop("bin_code", "modified_dt")
    )
    return diff_columns(landed, load(spark, folder, "src_parts"), EDITABLE_COLUMNS)


def build_version_history(
    landing: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of ``tracked_columns`` for each id.

    Consecutive versions with the same tracked values are collapsed into one row. Each version is
    deduplicated to its earliest ingested row. Strings are trimmed for both comparison and output.
    """
    landed = landing.where(F.isnotnull("id")).select(
        "id", *VERSION_ORDER, "modified_dt", *tracked_columns
    )
    state = F.struct(*tracked_columns)
    periods = (
        Timeline.of(trim_text(landed), ["id"], ["row_version"])
        .keep_first(INGESTED_AT)
        .annotate(before=previous_non_null(state), later=total_after(F.lit(1)))
        .where(~state.eqNullSafe(F.col("before")))
        .annotate(next_start=next_non_null(F.struct("row_version", "later")))
    )
    return periods.rows.select(
        "id",
        F.col("row_version").alias("from_version"),
        F.col("next_start.row_version").alias("to_version"),
        "modified_dt",
        *tracked_columns,
        (F.col("later") - F.coalesce("next_start.later", F.lit(-1))).alias(
            "version_count"
        ),
    )


def part_version_history(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report the history of each part's size and material."""
    tracked_columns = ["outside_diameter", "part_material_thickness", "material_group"]
    return build_version_history(load(spark, folder, "raw_parts"), tracked_columns)


def join_versions_as_of_scan(
    scans: DataFrame, landing: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join each scan to ``columns`` of the part version in effect at the scan's commit time."""
    events = scans.selectExpr("id AS scan_id", "part_id", "committed_dt AS at")
    versions = landing.select(
        F.col("id").alias("part_id"),
        F.col("modified_dt").alias("at"),
        *VERSION_ORDER,
        *columns,
    )
    joined = as_of_join(events, versions, ["part_id"], "at", tie_break=VERSION_ORDER)
    return joined.select("scan_id", "part_id", "row_version", *columns)


def scans_with_part_version(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report each scanned part's model, diameter and material as of the scan time."""
    scans = load(spark, folder, "src_scans")
    landing = load(spark, folder, "raw_parts")
    return join_versions_as_of_scan(
        scans, landing, ["model_id", "outside_diameter", "material_group"]
    )
