"""Watermark filters for incremental loads, and the interface that table sources implement."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spoolhouse.functions.identifiers import column
from spoolhouse.functions.times import literal

# Types a string watermark column can be cast to for comparison; as strings, '9' sorts after '10'.
WATERMARK_TYPES = {"bigint": "bigint", "timestamp": "timestamp_ntz"}


def cast_watermark_column(name: str, watermark_type: str | None = None) -> Column:
    """Return the watermark column, optionally cast to one of ``WATERMARK_TYPES`` for comparison."""
    return (
        column(name).try_cast(WATERMARK_TYPES[watermark_type])
        if watermark_type
        else column(name)
    )


@dataclass(frozen=True)
class Increment:
    """Selects rows where ``column`` exceeds the high watermark ``mark``, or all rows if it is None.

    A strict comparison misses rows that equal the watermark, commit late or have a null value. With
    a ``lookback`` (a timedelta for timestamps, a number for counters), the increment starts at
    ``mark - lookback``, inclusive, and also includes nulls.
    """

    column: str
    mark: Any
    lookback: Any = None
    mark_type: str | None = None

    def value(self) -> Column:
        return cast_watermark_column(self.column, self.mark_type)

    def condition(self) -> Column:
        if self.mark is None:
            return F.lit(True)
        if self.lookback is None:
            return self.value() > literal(self.mark)
        return (
            self.value() >= literal(self.mark - self.lookback)
        ) | self.value().isNull()


class TableSource(Protocol):
    """A database or folder whose tables can be ingested."""

    def schema(self, table: str) -> StructType | None:
        """Return the table's schema, or None if the table doesn't exist."""

    def read(self, table: str, increment: Increment | None = None) -> DataFrame:
        """Read the full table, or only the rows matching ``increment``."""


@dataclass(frozen=True)
class DataFrameSource:
    """A table source backed by DataFrames, so anything that Spark can read can be ingested."""

    tables: Mapping[str, DataFrame]

    def schema(self, table: str) -> StructType | None:
        return self.tables[table].schema if table in self.tables else None

    def read(self, table: str, increment: Increment | None = None) -> DataFrame:
        df = self.tables[table]
        return df.where(increment.condition()) if increment else df


def collect_aggregates(df: DataFrame, *aggregates: Column) -> list[Any]:
    """Collect global aggregates, preserving their types and full precision.

    Uses Arrow because it distinguishes timestamps with and without a time zone.
    """
    agg_df = df.agg(*[expr.alias(f"value_{i}") for i, expr in enumerate(aggregates)])
    return [result[0].as_py() for result in agg_df.toArrow().columns]


def get_high_watermark(df: DataFrame, column_name: str) -> Any:
    """Return the maximum of a column, or None if it has no non-null values."""
    return collect_aggregates(df, F.max(column(column_name)))[0]
