"""Table maintenance jobs. Each commits one new version, so readers never see a partial result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolhouse.operators.dedupe import earliest_per_key
from spoolhouse.operators.versions import INGESTED_AT
from spoolhouse.plans.ingest import is_since_reload
from spoolhouse.sources.lake import LakeTable
from spoolhouse.sources.written import write_rows


def compact_landing(
    landing: LakeTable, version_column: str = "RowVersion"
) -> DataFrame:
    """Deduplicate a landing table, keeping the earliest ingested row for each row version.

    Returns the rewritten rows, with the number of duplicates dropped in ``copies_removed``. A full
    reload represents the entire source, so it keeps its own copy of a previously ingested version.
    Rows with a null version can't be identified as duplicates and are all kept.
    """
    landing_df = landing.read()
    deduplicated_df = earliest_per_key(
        landing_df.where(F.isnotnull(version_column)).withColumn(
            "_reloaded", is_since_reload(landing)
        ),
        [version_column, "_reloaded"],
        [INGESTED_AT],
        copies_removed=F.count("*") - 1,
    )
    unversioned_df = landing_df.where(F.isnull(version_column)).withColumn(
        "copies_removed", F.lit(0)
    )
    files = write_rows(
        deduplicated_df.drop("_reloaded").union(unversioned_df), landing.new_folder()
    )
    landing.replace_with(files.hiding(["copies_removed"]))
    return files.read(landing.spark)


def restore_previous_load(table: LakeTable) -> None:
    """Roll the table back to the previous load, including that load's progress metadata.

    Each further call rolls back one more load.
    """
    current_version = table.version()
    table.restore((current_version.restored_from or current_version.number) - 1)


def undo_last_load(
    table: LakeTable, key: str = "id", version: str = "row_version"
) -> DataFrame:
    """Roll back with :func:`restore_previous_load` and report the effect on each key.

    Returns each key of the rolled-back load with its ``undone_version``, the restored row, and
    the ``effect``: ``removed``, ``reverted`` or ``same``.
    """
    pre_rollback_df = table.read().select(key, F.col(version).alias("undone_version"))
    restore_previous_load(table)
    effect = (
        F.when(F.isnull("_restored"), "removed")
        .when(F.col(version).eqNullSafe(F.col("undone_version")), "same")
        .otherwise("reverted")
    )
    return (
        pre_rollback_df.where(F.isnotnull(key))
        .join(table.read().withColumn("_restored", F.lit(True)), key, "left")
        .withColumn("effect", effect)
        .drop("_restored")
    )
