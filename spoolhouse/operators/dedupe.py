"""Deduplicate rows by key.

These operators use aggregations rather than ranking windows. Each task partially aggregates before
the shuffle, so even a skewed key covering a third of the table shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spoolhouse.functions.identifiers import column, to_sql_column_list, quoted
from spoolhouse.sources.schemas import conform_to_schema

_DUPLICATES_PER_TASK = 100_000


def has_non_null_key(keys: Sequence[str]) -> Column:
    """Return whether all key columns are non-null. Null keys match nothing, not even each other."""
    return F.expr(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def get_null_key_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with a null in any key column, rebalanced to avoid writing many small files."""
    return rows.where(~has_non_null_key(keys)).hint("rebalance")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's latest full row by ``order_by``, plus aggregates over all of its rows."""
    return _select_one_per_key(rows, keys, order_by, "max_by", aggregates)


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's earliest full row by ``order_by``, plus aggregates over all of its rows."""
    return _select_one_per_key(rows, keys, order_by, "min_by", aggregates)


def filter_new_keys(rows: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Return rows whose key isn't in ``stored_keys``, which holds only the distinct key values."""
    new_rows = rows.join(stored_keys, stored_keys.columns, "left_anti")
    return new_rows.selectExpr(*map(quoted, rows.columns))


def subtract_stored_rows(
    rows: DataFrame,
    stored: DataFrame,
    ignore_cols: Sequence[str] = (),
    soft_match_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the multiset difference of ``rows`` and ``stored``, comparing rows by value.

    ``ignore_cols`` aren't compared and take the maximum value among otherwise equal input rows. A
    stored row with no exact match cancels out a row that differs only in ``soft_match_cols``.
    Unlike ``exceptAll``, this spreads the work of re-expanding a row's duplicates across tasks.
    """
    group_cols = [column(name) for name in rows.columns if name not in ignore_cols]
    has_positive_count = F.col("_copies") > 0
    net_counts = (
        rows.withColumn("_copies", F.lit(1))
        .unionByName(
            conform_to_schema(stored, rows.schema).withColumn("_copies", F.lit(-1))
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("_copies").alias("_copies"),
            *[
                F.max(F.when(has_positive_count, column(name))).alias(name)
                for name in ignore_cols
            ],
        )
    )
    if soft_match_cols:
        exact_cols = [
            name
            for name in rows.columns
            if name not in (*ignore_cols, *soft_match_cols)
        ]
        window = Window.partitionBy(*map(column, exact_cols))
        unmatched_stored = F.sum(F.least("_copies", F.lit(0))).over(window)
        running_count = F.sum(F.greatest("_copies", F.lit(0))).over(
            window.orderBy(*map(column, soft_match_cols))
        )
        remaining_count = F.least("_copies", running_count + unmatched_stored)
        net_counts = net_counts.where("_copies != 0").withColumn(
            "_copies", remaining_count
        )
    return (
        net_counts.where(has_positive_count)
        .withColumn(
            "_first", F.expr(f"explode(sequence(1, _copies, {_DUPLICATES_PER_TASK}))")
        )
        .repartition("_first", *group_cols)
        .withColumn(
            "_last", F.least("_copies", F.col("_first") + (_DUPLICATES_PER_TASK - 1))
        )
        .withColumn("_copy", F.explode(F.sequence("_first", "_last")))
        .selectExpr(*map(quoted, rows.columns))
    )


def _select_one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: str,
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    if not aggregates and not (value_cols and order_by):
        return rows.dropDuplicates(list(keys))
    aggregated = rows.groupBy(*map(column, keys)).agg(
        F.expr(
            f"{agg_func}(struct({to_sql_column_list(value_cols)}), struct({to_sql_column_list(order_by)})) AS _chosen"
        ),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    output_cols = [*rows.columns, *aggregates]
    return aggregated.selectExpr(
        *[
            f"_chosen.{quoted(name)}" if name in value_cols else quoted(name)
            for name in output_cols
        ]
    )
