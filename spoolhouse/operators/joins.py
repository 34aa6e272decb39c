"""Broadcast and salted joins that handle skewed join keys."""

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from spoolhouse.functions.identifiers import column, to_sql_column_list, quoted
from spoolhouse.sources.control import control_frame

MAX_BROADCAST_ROWS = 50_000
MAX_BROADCAST_BYTES = 32 * 2**20

SALT_COUNT_COLUMN = "_shares"

MIN_HOT_KEY_SAMPLES = 3
MIN_ROWS_PER_PROBE = 1_000

_SAMPLES_PER_PARTITION = 16
_MAX_SAMPLES = MAX_BROADCAST_ROWS // 2


def materialize_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse if small enough to broadcast, else return it unchanged."""
    local_df = _collect_if_small(rows)
    return rows if local_df is None else local_df


def sample_rows(rows: DataFrame, row_count: int | None = None) -> list[Row]:
    """Sample a few rows per shuffle partition, each representing a fraction of one task's work.

    The sample only affects how work is distributed across tasks; results never depend on which rows
    are sampled. At most ``MAX_BROADCAST_ROWS`` rows are returned.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = rows.count() if row_count is None else row_count
    sample_size = min(
        _SAMPLES_PER_PARTITION * num_partitions,
        _MAX_SAMPLES,
        total // MIN_ROWS_PER_PROBE,
    )
    if sample_size < MIN_HOT_KEY_SAMPLES:
        return []
    # Sorting scans all partitions at once; a plain limit would scan them in successive batches.
    sampled = rows.sample(fraction=sample_size / total, seed=1)
    return sampled.orderBy(
        F.expr(f"xxhash64({to_sql_column_list(rows.columns)})")
    ).take(2 * sample_size)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    like: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the left side's hot keys to reduce skew.

    Hot keys are detected by sampling ``like``, a cheap-to-scan table with a similar key
    distribution, which defaults to the left side. Pass its ``row_count`` to avoid a count.
    """
    key_rows = (left if like is None else like).select(*map(column, keys))
    key_counts = Counter(sample_rows(key_rows, row_count))
    hot_keys = [
        (*key, count)
        for key, count in key_counts.items()
        if count >= MIN_HOT_KEY_SAMPLES
    ]
    if not hot_keys:
        return equi_join(left, right, keys, how, condition)
    schema = StructType(
        [*key_rows.schema, StructField(SALT_COUNT_COLUMN, IntegerType())]
    )
    salt_counts = F.broadcast(control_frame(left.sparkSession, hot_keys, schema))
    return join_with_salt_counts(left, right, keys, salt_counts, how, condition)


def join_with_salt_counts(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_counts: DataFrame,
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join with each key in ``salt_counts`` split into ``SALT_COUNT_COLUMN`` salt buckets.

    Each left row of a salted key gets one salt, and the key's right rows are replicated to every
    salt. The salt is a hash of the row and its partition ID, so duplicate rows are spread out too,
    and a task retried after executor loss assigns each row the same salt as before.
    """
    hashable_cols = to_sql_column_list(
        name for name, dtype in left.dtypes if "map<" not in dtype
    )
    row_hash = f"xxhash64({hashable_cols}, spark_partition_id())"
    left_salt = (
        f"IF({SALT_COUNT_COLUMN} > 1, int(pmod({row_hash}, {SALT_COUNT_COLUMN})), 0)"
    )
    right_salts = f"explode(sequence(0, coalesce({SALT_COUNT_COLUMN}, 1) - 1))"
    left_with_counts = equi_join(left, salt_counts, keys, "left", nulls_match=True)
    right_with_counts = equi_join(right, salt_counts, keys, "left")
    return equi_join(
        left_with_counts.withColumn("_salt", F.expr(left_salt)).drop(SALT_COUNT_COLUMN),
        right_with_counts.withColumn("_salt", F.expr(right_salts)).drop(
            SALT_COUNT_COLUMN
        ),
        [*keys, "_salt"],
        how,
        condition,
    ).drop("_salt")


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Broadcast-join a lookup table, falling back to a salted join if it is too large."""
    local_df = _collect_if_small(right)
    if local_df is None:
        return salted_join(left, right, keys, how, condition)
    return equi_join(left, F.broadcast(local_df), keys, how, condition)


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on ``keys`` and an optional ``condition``, keeping only the left side's key columns."""
    key_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    equality_op = "<=>" if nulls_match else "="
    predicates = [
        F.expr(f"{quoted(key)} {equality_op} {alias}")
        for key, alias in key_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    return left.join(right.withColumnsRenamed(key_aliases), predicates, how).drop(
        *key_aliases.values()
    )


def _collect_if_small(rows: DataFrame) -> DataFrame | None:
    """Collect rows into a local relation, or return None if there are too many or any is too large.

    Oversized rows are fetched as null, so the check itself stays within the broadcast size limit.
    """
    row_struct = f"struct({to_sql_column_list(rows.columns)})"
    max_row_bytes = MAX_BROADCAST_BYTES // (MAX_BROADCAST_ROWS + 1)
    size_limited = rows.selectExpr(
        f"IF(octet_length(string({row_struct})) <= {max_row_bytes}, {row_struct}, NULL)"
    )
    head = size_limited.limit(MAX_BROADCAST_ROWS + 1).toArrow()[0]
    if len(head) > MAX_BROADCAST_ROWS or head.null_count:
        return None
    return rows.sparkSession.createDataFrame(
        pa.table(head.flatten(), rows.columns), rows.schema
    )
