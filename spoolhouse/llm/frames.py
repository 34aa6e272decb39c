"""DataFrame helpers shared by the corpus operators. They use only built-in Spark functions."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F

from spoolhouse.functions.identifiers import column, find_column
from spoolhouse.sources.control import collect_if_small
from spoolhouse.sources.scratch import ScratchFolder

MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_BYTES = 32 * 2**20
MAX_LABELS = 1000

_SALT_BUCKETS = 16
_NUMBERING_BUCKETS = 1024
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class MaterializedTable(NamedTuple):
    """An intermediate table materialized in the shared checkpoint folder.

    A table used in a join must either hold just a few numbers or digests per row, or set
    ``content_bytes`` to the total size of its strings and arrays.
    """

    rows: DataFrame
    row_count: int
    content_bytes: int = 0

    @property
    def is_small(self) -> bool:
        return (
            self.row_count <= MAX_BROADCAST_ROWS
            and self.content_bytes <= MAX_BROADCAST_BYTES
        )

    def as_build_side(self) -> DataFrame:
        """Hint the rows as a hash join's build side, to avoid sorting the other side's long texts."""
        return (
            F.broadcast(self.rows) if self.is_small else self.rows.hint("shuffle_hash")
        )


def store(rows: DataFrame, scratch: ScratchFolder | None = None) -> MaterializedTable:
    """Materialize and count the rows in one pass, and clean up the resulting shuffle files."""
    spark = rows.sparkSession
    observation = Observation()
    observed = rows.observe(observation, F.count("*").alias("rows"))
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        stored = (scratch or ScratchFolder(spark, "corpus")).store(observed)
    return MaterializedTable(stored, observation.get["rows"])


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with an existing column."""
    while find_column(rows.columns, name):
        name += "_"
    return name


def with_struct_fields(
    rows: DataFrame, record: Column, fields: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns with the same names."""
    struct_column = unique_column_name(rows, "_fields")
    with_struct = rows.withColumn(struct_column, record)
    return with_struct.withColumns(
        {name: with_struct[struct_column][name] for name in fields}
    ).drop(struct_column)


def join_lookup_table(
    rows: DataFrame,
    table: MaterializedTable,
    keys: Sequence[str],
    spread_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join a materialized table, using a broadcast join if it is small and a salted join otherwise.

    The salt is derived from ``spread_by``, which should vary among rows with the same join key.
    Adaptive query execution splits any partitions that are still skewed after salting.
    """
    if table.is_small:
        return rows.join(F.broadcast(table.rows), list(keys), how)
    salt_column = unique_column_name(rows, "_salt")
    salted = rows.withColumn(
        salt_column, F.pmod(F.hash(spread_by), F.lit(_SALT_BUCKETS))
    )
    replicated = table.rows.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated, [*keys, salt_column], how).drop(salt_column)


def filter_by_keys(
    rows: DataFrame, key: Column, keys: MaterializedTable, keep: bool
) -> DataFrame:
    """Keep or drop the rows whose ``key`` is in a single-column table. Null keys never match."""
    lookup_column = unique_column_name(rows, "_listed")
    lookup = keys.as_build_side().toDF(lookup_column)
    return rows.join(
        lookup, key == F.col(lookup_column), "left_semi" if keep else "left_anti"
    )


def add_row_number_per_key(
    rows: DataFrame, key: str, order_columns: Sequence[str], name: str
) -> DataFrame:
    """Number each key's rows consecutively from 0, in a pseudorandom order set by ``order_columns``.

    Rows are hashed into buckets, numbered within each bucket and offset by the sizes of the
    preceding buckets, so no task holds all rows of a key. ``rows`` is scanned twice.
    """
    bucket_column = unique_column_name(rows, "_bucket")
    offset_column = unique_column_name(rows, "_shift")
    bucketed = rows.withColumn(
        bucket_column, F.pmod(F.xxhash64(*order_columns), F.lit(_NUMBERING_BUCKETS))
    )
    preceding_count = F.sum(offset_column).over(
        Window.partitionBy(key).orderBy(bucket_column)
    ) - F.col(offset_column)
    offsets = (
        bucketed.groupBy(key, bucket_column)
        .agg(F.count("*").alias(offset_column))
        .withColumn(offset_column, preceding_count)
    )
    local_index = (
        F.row_number().over(
            Window.partitionBy(key, bucket_column).orderBy(*order_columns)
        )
        - 1
    )
    numbered = bucketed.join(offsets, [key, bucket_column]).withColumn(
        name, F.col(offset_column) + local_index
    )
    return numbered.drop(bucket_column, offset_column)


def select_most_frequent(counted: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``count``. Ties are kept or dropped together.

    The cutoff comes from a histogram, whose size is bounded by the square root of the total count.
    Sorting would instead send ``limit`` rows from every task to a single task.
    """
    histogram = sorted(
        counted.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    running_totals = accumulate(num_rows for _, num_rows in histogram)
    excluded_counts = (
        count for (count, _), total in zip(histogram, running_totals) if total > limit
    )
    return counted.where(F.col("count") > next(excluded_counts, 0))


def count_labels(examples: DataFrame) -> list[Row]:
    """Count the ``rows`` and approximate distinct ``texts`` per label in ``(label, text)`` rows."""
    aggregations = F.count("*").alias("rows"), F.approx_count_distinct("text").alias(
        "texts"
    )
    label_counts = collect_if_small(
        examples.groupBy("label").agg(*aggregations), MAX_LABELS
    )
    if label_counts is None:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    return label_counts


def sample_per_label(
    examples: DataFrame, label_counts: list[Row], limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct ``(label, text)`` rows for each label in ``label_counts``.

    Sampling uses a hash of the text, returned as ``draw``, so the result is independent of ids, row
    order and partitioning. The scan prefilters to about twice the limit, so only those texts
    are shuffled.
    """
    rate_entries = [
        F.lit(value)
        for row in label_counts
        for value in (row.label, 2 * limit / row.texts)
    ]
    uniform_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(2**53)
    hashed = examples.withColumn("draw", uniform_hash)
    candidates = hashed.where(
        F.col("draw") < F.create_map(*rate_entries)[F.col("label")]
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    return (
        candidates.withColumn("place", rank)
        .where(F.col("place") <= limit)
        .drop("place")
    )
