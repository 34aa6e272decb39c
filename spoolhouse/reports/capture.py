"""CDC reports on pending changes, past read windows, backfill plans and instance cutovers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spoolhouse.functions.positions import MASK_WORD_BITS, mask_word, mask_word_indices
from spoolhouse.operators.changes import (
    CHANGE_KEY,
    CHANGE_ORDER,
    DELETE,
    INSERT,
    INSTANCE_COLUMN,
    OPERATION_COUNTS,
    RECORD_KEY,
    UPDATE,
    destination_table,
    deduplicate_changes,
    is_operation,
    parse_watermarks,
    operation_counts,
    filter_pending_changes,
    compute_read_windows,
    show_positions,
    filter_user_instances,
)
from spoolhouse.operators.dedupe import latest_per_key
from spoolhouse.operators.intervals import range_join
from spoolhouse.operators.joins import materialize_if_small, lookup_join
from spoolhouse.operators.partitions import repartition_by_key, split_hot_keys
from spoolhouse.operators.timeline import Timeline, total_after, total_before
from spoolhouse.reports.inputs import load
from spoolhouse.sources.folders import Tables
from spoolhouse.sources.scratch import ScratchFolder


def summarize_backlog(
    instances: DataFrame, watermarks: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each instance's next read window, pending change count and status.

    ``gap`` means that the source purged changes before they were read, so the table needs a resync.
    """
    windows = materialize_if_small(compute_read_windows(instances, watermarks))
    backlog = (
        deduplicate_changes(filter_pending_changes(changes, windows), "commit_time")
        .groupBy(INSTANCE_COLUMN)
        .agg(
            F.count("*").alias("pending"), F.min("commit_time").alias("oldest_pending")
        )
    )
    status = (
        F.when(F.isnull("from_lsn") | F.isnull("to_lsn"), "skipped")
        .when(F.isnull("mark"), "first_load")
        .when(F.col("has_gap"), "gap")
        .otherwise("resume")
    )
    return (
        windows.join(backlog, INSTANCE_COLUMN, "left")
        .withColumn("to_lsn", changes.agg(F.max("start_lsn")).scalar())
        .select(
            F.col(INSTANCE_COLUMN).alias("cdc_table_name"),
            "from_lsn",
            "to_lsn",
            status.alias("status"),
            F.coalesce("pending", F.lit(0)).alias("pending_rows"),
            "oldest_pending",
        )
        .transform(show_positions, "from_lsn", "to_lsn")
    )


def cdc_lsn_windows(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report the CDC backlog for each accounting table."""
    tables = ("cdc_instances", "cdc_watermarks", "cdc_changes")
    return summarize_backlog(*[load(spark, folder, name) for name in tables])


def compute_net_changes(
    instances: DataFrame, watermarks: DataFrame, changes: DataFrame
) -> DataFrame:
    """Collapse pending changes to one insert, update or delete per record, with the latest values.

    A record that was inserted and then deleted within the window has no net change.
    """
    windows = compute_read_windows(instances.where("supports_net_changes"), watermarks)
    pending_changes = filter_pending_changes(changes, materialize_if_small(windows))
    latest_changes = latest_per_key(
        deduplicate_changes(pending_changes, "record_id", "job_no", "amount_cents"),
        RECORD_KEY,
        CHANGE_ORDER,
        first_operation=F.min_by("operation", F.struct(*CHANGE_ORDER)),
        change_count=F.count("*"),
    )
    existed_before = F.col("first_operation") != INSERT
    exists_after = ~is_operation(DELETE)
    net_operation = (
        F.when(existed_before & exists_after, UPDATE)
        .when(exists_after, INSERT)
        .otherwise(DELETE)
    )
    return latest_changes.where(existed_before | exists_after).select(
        INSTANCE_COLUMN,
        "record_id",
        net_operation.alias("net_operation"),
        "change_count",
        "job_no",
        "amount_cents",
    )


def cdc_net_changes(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report the minimal set of changes to apply for the instances that support net changes."""
    tables = ("cdc_instances", "cdc_watermarks", "cdc_changes")
    return compute_net_changes(*[load(spark, folder, name) for name in tables])


def audit_windows(watermarks: DataFrame, changes: DataFrame) -> DataFrame:
    """Count the changes in each window between logged watermarks, and those on its upper bound.

    The watermark log has one LSN per instance and run, regardless of the number of changes.
    """
    previous_lsn = F.lag("mark").over(
        Window.partitionBy(INSTANCE_COLUMN).orderBy("mark")
    )
    windows = materialize_if_small(
        parse_watermarks(watermarks)
        .select(
            INSTANCE_COLUMN,
            previous_lsn.alias("from_lsn"),
            F.col("mark").alias("to_lsn"),
        )
        .withColumn("low", F.coalesce("from_lsn", F.lit(b"")))
        .where("low < to_lsn")
    )
    windowed_changes = range_join(
        deduplicate_changes(changes),
        "start_lsn",
        windows,
        "low",
        "to_lsn",
        keys=[INSTANCE_COLUMN],
    )
    return (
        windowed_changes.where("start_lsn > low")
        .unionByName(windows, allowMissingColumns=True)
        .groupBy(F.col(INSTANCE_COLUMN).alias("cdc_table_name"), "from_lsn", "to_lsn")
        .agg(
            F.count("start_lsn").alias("change_count"),
            F.count_if(F.col("start_lsn") == F.col("to_lsn")).alias("boundary_count"),
        )
        .transform(show_positions, "from_lsn", "to_lsn")
    )


def cdc_window_audit(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report every past read window, counting the changes that inclusive bounds would read twice."""
    return audit_windows(
        load(spark, folder, "cdc_watermarks"), load(spark, folder, "cdc_changes")
    )


def plan_backfill(changes: DataFrame, max_windows: int = 16) -> DataFrame:
    """Plan up to ``max_windows`` similar-sized LSN ranges per instance, keeping transactions whole.

    There are few instances, so nearly all are hot keys. Their transactions are staged in a scratch
    table while the plan is built, to avoid shuffling the log a second time.
    """
    spark = changes.sparkSession
    transaction_size = F.col("size")
    window_no = F.expr(f"int({max_windows} * earlier DIV (earlier + size + later)) + 1")
    with ScratchFolder(spark, "transactions") as scratch:
        transactions = (
            Timeline.of(changes.select(*CHANGE_KEY), [INSTANCE_COLUMN], ["start_lsn"])
            .aggregate(F.count_distinct("seqval", "operation").alias("size"))
            .annotate(
                scratch,
                earlier=total_before(transaction_size),
                later=total_after(transaction_size),
            )
        )
        plan = transactions.rows.groupBy(
            INSTANCE_COLUMN, window_no.alias("window_no")
        ).agg(
            F.min("start_lsn").alias("from_lsn"),
            F.max("start_lsn").alias("to_lsn"),
            F.count("*").alias("transaction_count"),
            F.sum(transaction_size).alias("change_count"),
        )
        return ScratchFolder(spark, "backfill").store(
            show_positions(plan, "from_lsn", "to_lsn")
        )


def cdc_backfill_plan(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report the read windows for backfilling each instance's full history."""
    return plan_backfill(load(spark, folder, "cdc_changes"))


def _get_instance_lsn_ranges(instances: DataFrame) -> DataFrame:
    """Return the LSN range each instance owns, ending where its ``successor`` starts."""
    cutover_window = Window.partitionBy("destination_table").orderBy(
        "owns_from", INSTANCE_COLUMN
    )
    return (
        filter_user_instances(instances)
        .select(
            INSTANCE_COLUMN, destination_table(), F.col("start_lsn").alias("owns_from")
        )
        .where(F.isnotnull("owns_from"))
        .withColumn("owns_to", F.lead("owns_from").over(cutover_window))
        .withColumn("successor", F.lead(INSTANCE_COLUMN).over(cutover_window))
    )


def merge_instance_logs(instances: DataFrame, changes: DataFrame) -> DataFrame:
    """Build one change log per source table, cutting over to each new instance at its start LSN.

    While a table has an old and a new capture instance, both record the same changes.
    """
    in_lsn_range = F.expr(
        "start_lsn >= owns_from AND (owns_to IS NULL OR start_lsn < owns_to)"
    )
    joined_df = lookup_join(
        changes,
        _get_instance_lsn_ranges(instances),
        [INSTANCE_COLUMN],
        condition=in_lsn_range,
    )
    return joined_df.select("destination_table", *changes.columns).distinct()


def cdc_instance_cutover(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report the accounting tables' change logs, deduplicated across instance cutovers."""
    output_columns = [
        INSTANCE_COLUMN,
        *CHANGE_ORDER,
        "record_id",
        "amount_cents",
        "memo",
    ]
    changes = load(spark, folder, "cdc_changes").select(output_columns)
    return (
        merge_instance_logs(load(spark, folder, "cdc_instances"), changes)
        .withColumnRenamed(INSTANCE_COLUMN, "cdc_table_name")
        .transform(show_positions, "start_lsn", "seqval")
    )


def compare_successors(instances: DataFrame, changes: DataFrame) -> DataFrame:
    """Reconcile the changes that each old instance and its successor recorded since the cutover.

    The old instance can be dropped without data loss if ``old_only_count`` is 0.
    """
    cutovers = materialize_if_small(
        _get_instance_lsn_ranges(instances).where(F.isnotnull("successor"))
    )
    pair_key = ["destination_table", "old_instance", "new_instance"]
    instance_pairs = cutovers.withColumnsRenamed(
        {INSTANCE_COLUMN: "old_instance", "successor": "new_instance"}
    )
    exploded_pairs = instance_pairs.withColumn(
        INSTANCE_COLUMN, F.explode(F.array("old_instance", "new_instance"))
    )

    is_old = F.col(INSTANCE_COLUMN) == F.col("old_instance")
    change_presence = (
        lookup_join(
            changes,
            exploded_pairs,
            [INSTANCE_COLUMN],
            condition=F.col("start_lsn") >= F.col("owns_to"),
        )
        .groupBy(*CHANGE_ORDER, "record_id", *pair_key)
        .agg(F.bool_or(is_old).alias("in_old"), F.bool_or(~is_old).alias("in_new"))
    )
    in_old, in_new = F.col("in_old"), F.col("in_new")
    return (
        change_presence.unionByName(
            instance_pairs.select(pair_key), allowMissingColumns=True
        )
        .groupBy(pair_key)
        .agg(
            F.count_if(in_old & in_new).alias("shared_count"),
            F.count_if(~in_new).alias("old_only_count"),
            F.count_if(~in_old).alias("new_only_count"),
        )
    )


def cdc_cutover_check(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report whether a table's new capture instance has every change the old one still records."""
    instances = load(spark, folder, "cdc_instances")
    changes = load(spark, folder, "cdc_changes")
    return compare_successors(instances, changes)


def _summarize_small_transactions(changes: DataFrame) -> DataFrame:
    """Summarize transactions that fit in a single task, using one shuffle and one sort."""
    partitioned_df = repartition_by_key(changes, ["start_lsn"])
    record_key = [INSTANCE_COLUMN, "record_id"]
    transaction_window = Window.partitionBy("start_lsn").orderBy(*record_key)
    is_new_instance = F.isnull("prior") | ~F.col(INSTANCE_COLUMN).eqNullSafe(
        F.col("prior")[INSTANCE_COLUMN]
    )
    is_new_record = F.isnotnull("record_id") & ~F.struct(*record_key).eqNullSafe(
        F.col("prior")
    )
    # Aggregating a struct makes Spark use sort aggregation on the sorted rows, not hash aggregation.
    max_commit_time = F.max(F.struct("commit_time"))["commit_time"]
    return (
        deduplicate_changes(
            partitioned_df,
            "record_id",
            "commit_time",
            sort_by=["start_lsn", *record_key],
        )
        .withColumn("prior", F.lag(F.struct(*record_key)).over(transaction_window))
        .groupBy("start_lsn")
        .agg(
            max_commit_time.alias("commit_time"),
            F.count_if(is_new_instance).alias("instance_count"),
            F.count_if(is_new_record).alias("record_count"),
            *operation_counts(),
        )
    )


def _summarize_large_transactions(changes: DataFrame) -> DataFrame:
    """Summarize transactions of any size, aggregating in stages so no task gets all rows of one."""
    max_commit_time = F.max("commit_time").alias("commit_time")
    return (
        deduplicate_changes(changes, "record_id", "commit_time")
        .groupBy("start_lsn", INSTANCE_COLUMN)
        .agg(
            max_commit_time,
            F.count_distinct("record_id").alias("record_count"),
            *operation_counts(),
        )
        .groupBy("start_lsn")
        .agg(
            max_commit_time,
            F.count("*").alias("instance_count"),
            *[
                F.sum(name).alias(name)
                for name in ("record_count", *OPERATION_COUNTS.values())
            ],
        )
    )


def summarize_transactions(changes: DataFrame) -> DataFrame:
    """Return the instance, record and operation counts for each source transaction."""
    split = split_hot_keys(changes, ["start_lsn"])
    summaries = _summarize_small_transactions(split.ordinary).unionByName(
        _summarize_large_transactions(split.hot)
    )
    return show_positions(summaries, "start_lsn")


def cdc_transaction_summary(spark: SparkSession, folder: Tables) -> DataFrame:
    """Summarize accounting transactions, for auditing bulk postings and multi-table transactions."""
    return summarize_transactions(load(spark, folder, "cdc_changes"))


def count_column_updates(columns: DataFrame, changes: DataFrame) -> DataFrame:
    """Per captured column, count its instance's updates, those touching it, and the records affected.

    Only the update masks are read, not the captured values. Updates, and the bitwise OR of each
    record's masks, are counted per bit pattern, and only those counts are joined to the columns.
    """
    updates = changes.where(is_operation(UPDATE))
    pattern_key = [INSTANCE_COLUMN, "word_no", "bits"]

    def explode_mask_words(df: DataFrame) -> DataFrame:
        exploded_df = df.withColumn(
            "word_no", F.explode(mask_word_indices(F.col("update_mask")))
        )
        return exploded_df.withColumn(
            "bits", mask_word(F.col("update_mask"), F.col("word_no"))
        )

    update_masks = explode_mask_words(
        deduplicate_changes(updates, "update_mask")
    ).select(*pattern_key, F.lit(True).alias("is_update"))
    record_masks = (
        explode_mask_words(updates)
        .groupBy(*RECORD_KEY, "word_no")
        .agg(F.bit_or("bits").alias("bits"))
        .select(*pattern_key, F.lit(False))
    )
    pattern_counts = (
        update_masks.union(record_masks).groupBy(*pattern_key, "is_update").count()
    )

    bit_index = F.col("column_id") - 1 - F.col("word_no") * MASK_WORD_BITS
    is_update = F.col("is_update")
    is_bit_set = F.when(
        bit_index.between(0, MASK_WORD_BITS - 1), F.getbit("bits", bit_index) == 1
    )
    conditions = {
        "update_count": is_update & (F.col("word_no") == 0),
        "touched_count": is_update & is_bit_set,
        "record_count": ~is_update & is_bit_set,
    }
    column_counts = (
        lookup_join(
            pattern_counts,
            columns.select(INSTANCE_COLUMN, "column_id"),
            [INSTANCE_COLUMN],
        )
        .groupBy(INSTANCE_COLUMN, "column_id")
        .agg(
            *[
                F.sum(F.when(condition, F.col("count"))).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    captured_columns = columns.select(INSTANCE_COLUMN, "column_id", "column_name")
    return captured_columns.join(
        column_counts, [INSTANCE_COLUMN, "column_id"], "left"
    ).fillna(0)


def cdc_changed_columns(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report how often each captured column changes."""
    columns = load(spark, folder, "cdc_columns")
    changes = load(spark, folder, "cdc_changes")
    return count_column_updates(columns, changes)
