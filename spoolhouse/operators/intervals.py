"""Range joins and interval lookups that avoid a nested-loop join."""

import hashlib
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from spoolhouse.functions.identifiers import column, quoted
from spoolhouse.functions.times import literal
from spoolhouse.operators.joins import lookup_join
from spoolhouse.sources.control import collect_if_small

_GRID_CUTS = 255


def with_bucket_index(
    df: DataFrame, output_col: str, value: Column, splits: Column, max_splits: int
) -> DataFrame:
    """Add a bucket index: the number of sorted ``splits`` that are <= ``value``, or 0 for nulls.

    ``max_splits`` bounds the array's length. The binary search is unrolled into one projection per
    step, which keeps it in generated code, where the array is not copied for each row.
    """
    bucketed = df.withColumns(
        {"_value": value, "_sorted": splits, output_col: F.lit(0)}
    )
    for power in reversed(range(max_splits.bit_length())):
        step = 2**power
        increment = f"IF(get(_sorted, {output_col} + {step - 1}) <= _value, {step}, 0)"
        bucketed = bucketed.withColumn(
            output_col, F.expr(f"{output_col} + {increment}")
        )
    return bucketed.drop("_value", "_sorted")


def range_join(
    df: DataFrame,
    value_col: str,
    intervals: DataFrame,
    low: str,
    high: str,
    how: str = "inner",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join each row to every interval with matching ``keys`` where ``low <= value_col <= high``.

    Values may be of any ordered type, and nulls never match. The value range is split into buckets
    at randomly sampled lower bounds. Each interval is exploded into the buckets it overlaps, so the
    join becomes an equi-join on the bucket. The result doesn't depend on the split points.
    """
    intervals = intervals.where(column(low) <= column(high))
    random_bounds = intervals.select(column(low), F.rand(0).alias("_turn")).orderBy(
        "_turn"
    )
    boundaries = sorted({row[0] for row in random_bounds.take(_GRID_CUTS)})
    splits = F.array(*map(literal, boundaries))

    bucketed = with_bucket_index(
        intervals, "_first_cell", column(low), splits, len(boundaries)
    )
    bucketed = with_bucket_index(
        bucketed, "_last_cell", column(high), splits, len(boundaries)
    )
    exploded = bucketed.withColumn(
        "_cell", F.explode(F.sequence("_first_cell", "_last_cell"))
    )
    return lookup_join(
        with_bucket_index(df, "_cell", column(value_col), splits, len(boundaries)),
        exploded.drop("_first_cell", "_last_cell"),
        [*keys, "_cell"],
        how,
        column(value_col).between(column(low), column(high)),
    ).drop("_cell")


def find_overlaps(intervals: DataFrame, within: str) -> DataFrame:
    """Return the ranges ``(within, low, high)`` where an interval overlaps an earlier one.

    The input must have ``low`` and ``high`` columns. Exact duplicate rows don't count as overlaps.
    """
    valid = intervals.where("low <= high").repartition(within).distinct()
    window = Window.partitionBy(within).orderBy("low", "high")
    prev_max_high = F.max("high").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = valid.withColumn("covered_to", prev_max_high).where("low <= covered_to")
    return overlaps.selectExpr(
        within, "low", "least(high, covered_to) AS high"
    ).distinct()


class IntervalLookup:
    """Map a number to the minimum result of the intervals containing it, avoiding join fan-out.

    Up to ``inline_limit`` intervals are inlined as an expression, which needs no join. A larger
    table is range-joined to the distinct input values, and the results are joined back.
    """

    def __init__(
        self,
        intervals: DataFrame,
        low: str,
        high: str,
        result_col: str,
        inline_limit: int = 128,
    ):
        self._result = result_col
        self._inline_limit = inline_limit
        self._intervals = intervals.select(
            column(low).cast("double").alias("low"),
            column(high).cast("double").alias("high"),
            column(result_col),
        ).where((F.col("low") <= F.col("high")) & column(result_col).isNotNull())

    @cached_property
    def inline_rows(self) -> list[Row] | None:
        """The distinct intervals in ascending result order, or None if too many to inline."""
        rows = collect_if_small(self._intervals, self._inline_limit)
        return None if rows is None else sorted(set(rows), key=lambda row: row[::-1])

    def add_result(self, df: DataFrame, value_col: str) -> DataFrame:
        """Add the result column, which is null where no interval contains ``value_col``."""
        if self.inline_rows is not None:
            return df.withColumn(self._result, self._first_match(value_col))
        distinct_values = df.select(column(value_col)).distinct()
        min_results = (
            range_join(distinct_values, value_col, self._intervals, "low", "high")
            .groupBy(column(value_col))
            .agg(F.min(column(self._result)).alias(self._result))
        )
        return lookup_join(df.drop(self._result), min_results, [value_col], "left")

    def fingerprint(self) -> str:
        """Return a hash of the intervals that ignores row order and duplicates."""
        if self.inline_rows is not None:
            return hashlib.sha256(repr(self.inline_rows).encode()).hexdigest()
        return str(
            self._intervals.distinct().agg(F.bit_xor(F.xxhash64("*"))).first()[0]
        )

    def _first_match(self, value_col: str) -> Column:
        """Build the inline lookup expression.

        If every interval is a single point, use a map, whose generated code stays short regardless
        of the number of entries.
        """
        sql_double, value_col = "double('{}')".format, quoted(value_col)
        if all(low == high for low, high, _ in self.inline_rows):
            min_results = {low: result for low, _, result in reversed(self.inline_rows)}
            entries = ", ".join(
                f"{sql_double(low)}, {sql_double(result)}"
                for low, result in min_results.items()
            )
            lookup_sql = f"map({entries})[double({value_col})]" if entries else "NULL"
        else:
            cases = " ".join(
                f"WHEN {value_col} >= {sql_double(low)} AND {value_col} <= {sql_double(high)} THEN {sql_double(result)}"
                for low, high, result in self.inline_rows
            )
            lookup_sql = f"CASE {cases} END"
        return F.expr(lookup_sql).cast(self._intervals.schema[self._result].dataType)
