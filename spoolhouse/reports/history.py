"""Record history reports, reconstructed from the CDC change log.

Records are keyed by capture instance and record id. A hot record, such as a running total, can
account for a large share of all changes. To avoid skew, nothing here processes all of a record's
changes in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spoolhouse.functions.identifiers import snake_case
from spoolhouse.functions.positions import mask_has_bit
from spoolhouse.functions.times import month_start
from spoolhouse.operators.changes import (
    CHANGE_ORDER,
    DELETE,
    INSERT,
    INSTANCE_COLUMN,
    RECORD_KEY,
    UPDATE,
    is_operation,
    show_positions,
)
from spoolhouse.operators.joins import lookup_join
from spoolhouse.operators.ledger import (
    repartition_versions,
    build_period_postings,
    build_postings,
    running_total,
)
from spoolhouse.operators.normalize import text_columns
from spoolhouse.operators.timeline import (
    Timeline,
    next_non_null,
    previous_non_null,
    total_before,
)
from spoolhouse.reports.inputs import load
from spoolhouse.sources.folders import Tables

# Updatable columns of an accounting record, by source column name.
ACCOUNTING_VALUES = (
    "JobNo",
    "CostCode",
    "DocStatus",
    "AmountCents",
    "Units",
    "PostedDt",
    "Memo",
)

_JOB_KEY = ("job_no", INSTANCE_COLUMN)


def _cents() -> Column:
    return F.coalesce("amount_cents", F.lit(0)).alias("cents")


def _with_previous_state(
    changes: DataFrame, state: Column, *columns: str | Column
) -> DataFrame:
    """Deduplicate changes, keep ``columns`` and add the record's previous ``state`` as ``prior``."""
    projected = changes.select(*RECORD_KEY, *CHANGE_ORDER, *columns)
    timeline = Timeline.of(projected, RECORD_KEY, CHANGE_ORDER).keep_last()
    return timeline.annotate(prior=previous_non_null(state)).rows


def build_record_history(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history with one row per committed state of each record.

    Each state is valid until the next transaction that changed the record.
    """
    projected = changes.select(*RECORD_KEY, *CHANGE_ORDER, "commit_time", *columns)
    committed = Timeline.of(projected, RECORD_KEY, ["start_lsn"]).keep_last(
        "seqval", "operation"
    )
    is_upsert = ~is_operation(DELETE)
    periods = committed.annotate(
        ended=next_non_null(F.struct("start_lsn", "commit_time")),
        earlier_states=total_before(is_upsert.cast("long")),
    )
    return (
        periods.rows.where(is_upsert)
        .select(
            INSTANCE_COLUMN,
            "record_id",
            (F.col("earlier_states") + 1).alias("version_no"),
            F.col("start_lsn").alias("from_lsn"),
            F.col("ended.start_lsn").alias("to_lsn"),
            F.col("commit_time").alias("valid_from"),
            F.col("ended.commit_time").alias("valid_to"),
            F.isnull("ended").alias("is_current"),
            *columns,
        )
        .transform(show_positions, "from_lsn", "to_lsn")
    )


def cdc_record_history(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report the history of each accounting record's job, status and amount."""
    changes = load(spark, folder, "cdc_changes")
    return build_record_history(changes, ["job_no", "doc_status", "amount_cents"])


def find_sequence_errors(changes: DataFrame) -> DataFrame:
    """Find operations that are invalid after the record's previous one, indicating lost rows."""
    with_previous = _with_previous_state(changes, F.struct("start_lsn", "operation"))
    was_deleted = F.col("prior.operation") == DELETE
    error_type = (
        F.when(is_operation(INSERT) & ~was_deleted, "double_insert")
        .when(is_operation(UPDATE) & was_deleted, "update_after_delete")
        .when(is_operation(DELETE) & was_deleted, "double_delete")
    )
    return (
        with_previous.withColumns(
            {"fault": error_type, "previous_lsn": F.col("prior.start_lsn")}
        )
        .where(F.isnotnull("fault"))
        .select(INSTANCE_COLUMN, "record_id", *CHANGE_ORDER, "fault", "previous_lsn")
        .transform(show_positions, "start_lsn", "seqval", "previous_lsn")
    )


def cdc_sequence_faults(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report sequence errors that indicate gaps in the accounting change log."""
    return find_sequence_errors(load(spark, folder, "cdc_changes"))


def audit_update_masks(
    cdc_columns: DataFrame, changes: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Count update mask mismatches per capture instance and captured column in ``value_columns``.

    Each update is compared with its record's previous state, if there is one. A
    ``flagged_unchanged`` column (false positive) only causes redundant work. An
    ``unflagged_changed`` column (false negative) would be missed by a consumer that relies on the
    mask, and may mean that an intermediate change was lost.
    """
    names = [snake_case(name) for name in value_columns]
    # Compare string columns by hash to keep the state small regardless of memo length.
    hashed = changes.withColumns(
        {c: F.sha2(c, 256) for c in text_columns(changes.select(names))}
    )
    with_previous = _with_previous_state(
        hashed, F.struct("operation", *names), "update_mask", *names
    )
    changed_columns = [
        F.when(~F.col(name).eqNullSafe(F.col("prior")[name]), source_name)
        for name, source_name in zip(names, value_columns)
    ]
    update_counts = (
        with_previous.where(is_operation(UPDATE) & (F.col("prior.operation") != DELETE))
        .groupBy(
            INSTANCE_COLUMN, "update_mask", F.array(*changed_columns).alias("differing")
        )
        .count()
    )
    is_flagged = mask_has_bit(F.col("update_mask"), F.col("column_id") - 1)
    is_changed = F.array_contains("differing", F.col("column_name")).eqNullSafe(True)
    conditions = {
        "compared_updates": F.lit(True),
        "flagged_unchanged": is_flagged & ~is_changed,
        "unflagged_changed": is_changed & ~is_flagged,
    }
    counts = [
        F.sum(cond.cast("int") * F.col("count")).alias(name)
        for name, cond in conditions.items()
    ]
    joined = lookup_join(
        update_counts,
        cdc_columns.where(F.col("column_name").isin(*value_columns)),
        [INSTANCE_COLUMN],
    )
    return joined.groupBy(INSTANCE_COLUMN, "column_id", "column_name").agg(*counts)


def cdc_mask_audit(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report whether the update masks match the columns that actually changed."""
    cdc_columns = load(spark, folder, "cdc_columns")
    changes = load(spark, folder, "cdc_changes")
    return audit_update_masks(cdc_columns, changes, ACCOUNTING_VALUES)


def daily_job_costs(changes: DataFrame) -> DataFrame:
    """Compute each job's net cost change and running total for every day with a posting.

    Each change reverses its record's previous posting and, unless it is a delete, posts the new
    amount to its current job. This handles corrections, transfers between jobs and deletes.
    """
    commit_date = F.col("commit_time").cast("date").alias("commit_date")
    state = F.struct("operation", "job_no", "cents")
    with_previous = _with_previous_state(
        changes, state, commit_date, "job_no", _cents()
    )
    return (
        build_postings(
            with_previous, state, F.col("prior"), INSTANCE_COLUMN, "commit_date"
        )
        .where(~is_operation(DELETE))
        .groupBy(INSTANCE_COLUMN, "job_no", "commit_date")
        .agg(F.sum(F.col("sign") * F.col("cents")).alias("delta_cents"))
        .withColumn(
            "running_cents", running_total("delta_cents", _JOB_KEY, "commit_date")
        )
    )


def cdc_job_cost_totals(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report daily and cumulative costs per job."""
    return daily_job_costs(load(spark, folder, "cdc_changes"))


def month_end_balances(changes: DataFrame) -> DataFrame:
    """Compute each job's active record count and amount at the end of every month with changes.

    A balance is computed for the months in which it changes, then forward-filled until its next
    change.
    """
    with_month = changes.select(
        "*", month_start(F.col("commit_time")).alias("month"), _cents()
    )
    value_columns = ["operation", INSTANCE_COLUMN, "job_no", "cents"]
    # Break ordering ties on the value columns, consistent with the postings.
    order_columns = [*CHANGE_ORDER, "job_no", "cents"]
    projected = with_month.select(*RECORD_KEY, "month", *order_columns)
    versions = repartition_versions(projected, RECORD_KEY, order_columns, "month")
    balances = (
        build_period_postings(
            versions, RECORD_KEY, CHANGE_ORDER, "month", value_columns
        )
        .where(~is_operation(DELETE))
        .groupBy(*_JOB_KEY, "month")
        .agg(
            F.sum("sign").alias("records"),
            F.sum(F.col("sign") * F.col("cents")).alias("cents"),
        )
        .withColumns(
            {
                "record_count": running_total("records", _JOB_KEY, "month"),
                "amount_cents": running_total("cents", _JOB_KEY, "month"),
                "next_move": F.lead("month").over(
                    Window.partitionBy(*_JOB_KEY).orderBy("month")
                ),
            }
        )
    )
    fill_months_sql = (
        "filter(months, m -> m >= month AND (next_move IS NULL OR m < next_move))"
    )
    return (
        balances.where(F.col("record_count") > 0)
        .withColumn(
            "months",
            with_month.select("month").distinct().agg(F.collect_set("month")).scalar(),
        )
        .withColumn("month_start", F.explode(F.expr(fill_months_sql)))
        .select(
            "month_start", INSTANCE_COLUMN, "job_no", "record_count", "amount_cents"
        )
    )


def cdc_month_end_balances(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report month-end balances per accounting table and job."""
    return month_end_balances(load(spark, folder, "cdc_changes"))
