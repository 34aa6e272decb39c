"""Reconciliation of the CDC log against full snapshots of the captured tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spoolhouse.functions.identifiers import snake_case
from spoolhouse.operators.changes import (
    CHANGE_ORDER,
    DELETE,
    INSTANCE_COLUMN,
    RECORD_KEY,
    show_positions,
)
from spoolhouse.operators.intervals import range_join
from spoolhouse.operators.joins import materialize_if_small, lookup_join
from spoolhouse.reports.history import ACCOUNTING_VALUES
from spoolhouse.reports.inputs import load
from spoolhouse.sources.folders import Tables

_PERIOD = ("from_lsn", "to_lsn")


def reconcile_snapshots(
    snapshots: DataFrame,
    changes: DataFrame,
    columns: DataFrame,
    value_columns: Sequence[str],
) -> DataFrame:
    """Replay the CDC log onto each snapshot and return records that differ from the next snapshot.

    A record is ``missing`` from the replayed state, ``extra`` in it, or ``different`` in any of the
    ``value_columns`` that its instance captures. Both snapshots and the changes between them go
    through a single aggregation, so hot keys are partially aggregated before the shuffle.
    """
    states = _states_by_period(snapshots, changes, value_columns).groupBy(
        *RECORD_KEY, *_PERIOD
    )
    # Snapshot rows have a null log position, so they sort before every change.
    sort_key = F.when(~F.col("is_later"), F.struct(*CHANGE_ORDER))
    state_pairs = states.agg(
        F.max_by("state", sort_key).alias("rolled"),
        F.max(F.when(F.col("is_later"), F.col("state"))).alias("later"),
    )

    captured = columns.groupBy(INSTANCE_COLUMN).agg(
        F.collect_set("column_name").alias("captured")
    )
    column_diffs = [
        F.when(
            F.coalesce(F.array_contains("captured", name), F.lit(True))
            & ~F.col("rolled")[snake_case(name)].eqNullSafe(
                F.col("later")[snake_case(name)]
            ),
            name,
        )
        for name in value_columns
    ]
    in_both = F.isnotnull("rolled") & F.isnotnull("later")
    finding = (
        F.when(in_both, "different")
        .when(F.isnull("rolled"), "missing")
        .otherwise("extra")
    )
    return (
        lookup_join(
            state_pairs.where("NOT rolled <=> later"),
            captured,
            [INSTANCE_COLUMN],
            "left",
        )
        .withColumn(
            "differing_columns",
            F.when(in_both, F.array_compact(F.array(*column_diffs))),
        )
        .where("differing_columns IS NULL OR size(differing_columns) > 0")
        .select(
            INSTANCE_COLUMN,
            *_PERIOD,
            "record_id",
            finding.alias("finding"),
            "differing_columns"
        )
        .transform(show_positions, *_PERIOD)
    )


def cdc_snapshot_reconcile(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report accounting records whose changes between snapshots are missing from the CDC log."""
    tables = [
        load(spark, folder, name)
        for name in ("cdc_snapshots", "cdc_changes", "cdc_columns")
    ]
    return reconcile_snapshots(*tables, ACCOUNTING_VALUES)


def _states_by_period(
    snapshots: DataFrame, changes: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Union the rows of each pair of consecutive snapshots with the changes between them.

    ``state`` holds the values and is null for a delete. ``is_later`` marks the second snapshot.
    """
    next_lsn = F.lead("from_lsn").over(
        Window.partitionBy(INSTANCE_COLUMN).orderBy("from_lsn")
    )
    snapshot_lsns = snapshots.select(
        INSTANCE_COLUMN, F.col("snapshot_lsn").alias("from_lsn")
    ).distinct()
    periods = materialize_if_small(
        snapshot_lsns.withColumn("to_lsn", next_lsn).dropna()
    )
    unpivot_expr = "stack(2, from_lsn, false, to_lsn, true) AS (snapshot_lsn, is_later)"
    period_bounds = periods.selectExpr("*", unpivot_expr)

    state = F.struct(*map(snake_case, value_columns))
    key_columns = [*RECORD_KEY, *_PERIOD]
    snapshot_rows = lookup_join(
        snapshots, period_bounds, [INSTANCE_COLUMN, "snapshot_lsn"]
    )
    change_rows = range_join(
        changes, "start_lsn", periods, *_PERIOD, keys=[INSTANCE_COLUMN]
    )
    change_rows = change_rows.where("start_lsn > from_lsn").withColumns(
        {"is_later": F.lit(False), "state": F.when(F.col("operation") != DELETE, state)}
    )
    return change_rows.select(
        *key_columns, "is_later", "state", *CHANGE_ORDER
    ).unionByName(
        snapshot_rows.select(*key_columns, "is_later", state.alias("state")),
        allowMissingColumns=True,
    )
