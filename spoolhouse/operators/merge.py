"""Merge (upsert) a batch into a keyed table."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from spoolhouse.functions.identifiers import (
    column,
    find_column,
    to_sql_column_list,
    quoted,
    snake_case,
)
from spoolhouse.operators.dedupe import has_non_null_key, latest_per_key
from spoolhouse.operators.key_ranges import RANGE_COLUMN, KeyRange, KeyRanges
from spoolhouse.sources.lake import LakeTable, CommitMetadata, TableVersion
from spoolhouse.sources.schemas import (
    SchemaConflictError,
    conform_to_schema,
    evolve_schema,
)

logger = logging.getLogger(__name__)

ACTION_COLUMN = "merge_action"

_WAS_LIVE_COLUMN = "_was_live"

# Sentinel partitions for null-key and deleted rows. The latter is excluded from the table's paths.
_KEYLESS, _DELETED = -1, -2

# Commit metadata key under which a merge stores the table's key ranges for the next merge.
_LAYOUT_METADATA_KEY = "merge"


@dataclass(frozen=True)
class MergeRule:
    """Options for merging source rows into target rows. Rows with a null in the key never match.

    ``order_by`` selects the latest source row per key; without it, duplicate source keys fail the
    merge. With ``only_newer``, a target row is updated only by a newer row, so batches can arrive
    in any order. ``full_snapshot`` declares that the source is the whole table, which is the only
    case in which unmatched target rows are deleted. ``skip_keyless`` drops null-key source rows
    instead of inserting them. ``finish`` adds columns to the source after deduplication, so they
    aren't computed for superseded rows. ``tombstone`` names a soft-delete flag: flagged rows stay
    in the table but are counted as deleted.
    """

    keys: Sequence[str]
    order_by: Sequence[str] = ()
    only_newer: bool = False
    full_snapshot: bool = False
    skip_keyless: bool = False
    finish: Callable[[DataFrame], DataFrame] | None = None
    tombstone: str | None = None

    def __post_init__(self):
        if not self.keys:
            raise ValueError("a merge needs a key")
        if self.only_newer and not self.order_by:
            raise ValueError("only_newer needs order_by to tell which row is newer")


@dataclass(frozen=True)
class RowCounts:
    """The number of rows inserted, updated and deleted by a write."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0


def resolve_merge_key(columns: Sequence[str], name: str) -> str:
    """Return the first of ``name``, its snake-case form and ``id`` that is in ``columns``."""
    for candidate in (name, snake_case(name), "id"):
        if candidate in columns:
            return candidate
    raise ValueError(f"neither {name} nor id is among the columns {list(columns)}")


def merge_into(
    table: LakeTable,
    source: DataFrame,
    rule: MergeRule,
    metadata: CommitMetadata | None = None,
) -> RowCounts:
    """Merge ``source`` into a table, creating it if needed, and publish the result as one version.

    An update takes every source value, including nulls, and preserves target-only columns. The
    table is partitioned by key range, and only ranges containing source keys are read and
    rewritten. The source is read more than once, so it must not change during the merge.
    """
    for reserved in (ACTION_COLUMN, RANGE_COLUMN):
        if find_column(source.columns, reserved):
            raise SchemaConflictError(
                f"a merged table's files use the name {reserved} themselves"
            )
    current = table.version()
    ranges, replaced_paths = _plan_merge(table, current, source, rule)
    target = (
        table.read_paths(current.schema, sorted(replaced_paths))
        if current.number
        else None
    )
    merged_df = _merge_rows(target, source, rule)

    folder = table.new_folder()
    observation = Observation()
    output_df = _repartition_for_write(merged_df, ranges).observe(
        observation, *_row_count_metrics(rule)
    )
    output_df.drop(_WAS_LIVE_COLUMN).write.parquet(
        folder.path, partitionBy=RANGE_COLUMN
    )
    metrics = observation.get
    row_count_delta = metrics.pop("growth")
    counts = RowCounts(**metrics)

    written_paths = {
        int(name.removeprefix(f"{RANGE_COLUMN}=")): [table.relative(folder.child(name))]
        for name in folder.names()
        if name.startswith(RANGE_COLUMN)
    }
    deleted_row_paths = written_paths.pop(_DELETED, [])
    paths = [path for path in current.paths if path not in replaced_paths]
    paths += [path for [path] in written_paths.values()]
    layout = {
        "version": current.number + 1,
        "keys": list(rule.keys),
        "ranges": [
            key_range._replace(
                paths=sorted(set(key_range.paths) - replaced_paths)
                + written_paths.get(index, [])
            )
            for index, key_range in enumerate(ranges.ranges)
        ],
        "folder": folder.name,
        "deleted": deleted_row_paths,
        "live_rows": live_row_count(current) + counts.inserted - counts.deleted,
    }
    base_version = replace(
        current, paths=paths, row_count=current.row_count + row_count_delta
    )
    schema = merged_df.drop(ACTION_COLUMN, _WAS_LIVE_COLUMN).schema
    table.publish(
        base_version, [], schema, {**(metadata or {}), _LAYOUT_METADATA_KEY: layout}
    )
    logger.info("merged into %s: %s", table.path, counts)
    return counts


def read_last_merge_actions(table: LakeTable) -> DataFrame:
    """Return the table's rows plus those deleted by the last merge, each with its ``merge_action``.

    The action is ``inserted``, ``updated``, ``kept`` or ``deleted``, as recorded in the merge's
    output files. The last write to the table must have been a merge.
    """
    version = table.version()
    if (layout := _get_merge_layout(version)) is None:
        raise ValueError(f"the last write to {table.path} was not a merge")
    written_paths = [
        path for path in version.paths if layout["folder"] in path
    ] + layout["deleted"]
    untouched_df = table.read_paths(
        version.schema, sorted(set(version.paths) - set(written_paths))
    )
    rewritten_df = table.read_paths(
        version.schema.add(ACTION_COLUMN, StringType()), written_paths
    )
    return rewritten_df.union(untouched_df.withColumn(ACTION_COLUMN, F.lit("kept")))


def live_row_count(version: TableVersion) -> int:
    """Return a merged table's row count, excluding tombstones."""
    return (
        layout["live_rows"]
        if (layout := _get_merge_layout(version))
        else version.row_count
    )


def _get_merge_layout(version: TableVersion) -> dict | None:
    """Return the merge's layout metadata, or None if the last write was not a merge."""
    layout = version.notes.get(_LAYOUT_METADATA_KEY, {})
    return (
        layout
        if layout.get("version") == (version.restored_from or version.number)
        else None
    )


def _plan_merge(
    table: LakeTable, current: TableVersion, source: DataFrame, rule: MergeRule
) -> tuple[KeyRanges, set[str]]:
    """Return the table's key ranges after the merge and the paths that the merge replaces.

    A table not yet partitioned by this key is treated as a single range, so it is rewritten once.
    """
    schema = evolve_schema(current.schema, source.schema)
    layout = _get_merge_layout(current)
    key_schema = StructType(
        [schema[find_column(schema.names, name) or name] for name in rule.keys]
    )
    if layout and layout["keys"] == list(rule.keys) and not rule.full_snapshot:
        ranges = KeyRanges(key_schema, [KeyRange(*item) for item in layout["ranges"]])
    else:
        retained_count = 0 if rule.full_snapshot else current.row_count
        ranges = KeyRanges(key_schema, [KeyRange([], retained_count, current.paths)])

    source_counts = ranges.count_keys(source)
    ranges, total_rows = ranges.grown(source_counts), max(
        current.row_count, sum(source_counts.values())
    )
    affected = [0] if rule.full_snapshot else source_counts
    replaced_paths = {path for index in affected for path in ranges.ranges[index].paths}
    if oversized := [
        index for index in ranges.overfull(total_rows) if index in affected
    ]:
        paths = [path for index in oversized for path in ranges.ranges[index].paths]
        retained_df = table.read_paths(key_schema, [] if rule.full_snapshot else paths)
        ranges = ranges.cut(oversized, [retained_df, source], total_rows)
    return ranges, replaced_paths


def _merge_rows(
    target: DataFrame | None, source: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return all merged and deleted rows with their actions. A missing target is treated as empty.

    Null-key rows bypass the join to avoid skew, since they would all be shuffled to one task.
    """
    has_key = has_non_null_key(rule.keys)
    deduped_df = _ensure_unique_source_keys(source.where(has_key), rule)
    null_key_df = source.limit(0) if rule.skip_keyless else source.where(~has_key)
    if rule.finish:
        deduped_df, null_key_df = rule.finish(deduped_df), rule.finish(null_key_df)
    insert_exprs = "*", f"'inserted' AS {ACTION_COLUMN}", f"false AS {_WAS_LIVE_COLUMN}"
    if target is None:
        return deduped_df.union(null_key_df).selectExpr(*insert_exprs)

    schema = evolve_schema(target.schema, deduped_df.schema)
    target = conform_to_schema(target, schema)
    old = (
        target.where(has_key)
        .selectExpr("*", f"{_is_live(rule)} AS _stored")
        .alias("old")
    )
    new = (
        conform_to_schema(deduped_df, schema)
        .selectExpr("*", "true AS _offered")
        .alias("new")
    )

    unmatched_action = "deleted" if rule.full_snapshot else "kept"
    target_order, source_order = (
        f"struct({to_sql_column_list(rule.order_by, side)})" for side in ("old", "new")
    )
    action_expr = f"""
        CASE WHEN _stored IS NULL THEN 'inserted'
             WHEN _offered IS NULL THEN '{unmatched_action}'
             WHEN {f"{source_order} <= {target_order}" if rule.only_newer else "false"} THEN 'kept'
             ELSE 'updated' END"""
    value_exprs = [
        (
            "IF(_takes_source, new.{0}, old.{0}) AS {0}".format(quoted(name))
            if find_column(deduped_df.columns, name)
            else f"old.{quoted(name)}"
        )
        for name in schema.names
    ]
    return (
        old.join(
            new,
            [F.expr(f"old.{key} = new.{key}") for key in map(quoted, rule.keys)],
            "full",
        )
        .withColumn(ACTION_COLUMN, F.expr(action_expr))
        .withColumn("_takes_source", F.col(ACTION_COLUMN).isin("inserted", "updated"))
        .selectExpr(
            *value_exprs,
            ACTION_COLUMN,
            f"coalesce(_stored, false) AS {_WAS_LIVE_COLUMN}",
        )
        .union(
            target.where(~has_key).selectExpr(
                "*", f"'{unmatched_action}'", _is_live(rule)
            )
        )
        .union(conform_to_schema(null_key_df, schema).selectExpr(*insert_exprs))
    )


def _repartition_for_write(merged_df: DataFrame, ranges: KeyRanges) -> DataFrame:
    """Cluster rows by output partition and sort by key. Spark splits large ones across tasks."""
    partition_value = (
        F.when(F.col(ACTION_COLUMN) == "deleted", _DELETED)
        .when(~has_non_null_key(ranges.key.names), _KEYLESS)
        .otherwise(F.col(RANGE_COLUMN))
    )
    partitioned_df = ranges.number(merged_df).withColumn(RANGE_COLUMN, partition_value)
    if len(ranges.ranges) > 1:
        partitioned_df = partitioned_df.hint("rebalance", F.col(RANGE_COLUMN))
    return partitioned_df.sortWithinPartitions(
        RANGE_COLUMN, *map(column, ranges.key.names)
    )


def _row_count_metrics(rule: MergeRule) -> list[Column]:
    is_live = f"({ACTION_COLUMN} != 'deleted' AND {_is_live(rule)})"
    return [
        F.expr(f"count_if({is_live} AND NOT {_WAS_LIVE_COLUMN}) AS inserted"),
        F.expr(
            f"count_if({is_live} AND {_WAS_LIVE_COLUMN} AND {ACTION_COLUMN} = 'updated') AS updated"
        ),
        F.expr(f"count_if({_WAS_LIVE_COLUMN} AND NOT {is_live}) AS deleted"),
        F.expr(
            f"count_if({ACTION_COLUMN} = 'inserted') - count_if({ACTION_COLUMN} = 'deleted') AS growth"
        ),
    ]


def _is_live(rule: MergeRule) -> str:
    return f"({quoted(rule.tombstone)} IS NOT TRUE)" if rule.tombstone else "true"


def _ensure_unique_source_keys(source: DataFrame, rule: MergeRule) -> DataFrame:
    if rule.order_by:
        return latest_per_key(source, rule.keys, rule.order_by)
    counted_df = latest_per_key(source, rule.keys, [], _offers=F.count("*"))
    message = f"the source repeats a value of {list(rule.keys)}; order_by must say which row wins"
    return counted_df.where(
        F.assert_true(F.col("_offers") == 1, message).isNull()
    ).drop("_offers")
