"""Normalization applied to every table between the landing and curated layers."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spoolhouse.functions.identifiers import column, find_column, snake_case
from spoolhouse.functions.times import TIME_COLUMN_SUFFIX, parse_time_text
from spoolhouse.sources.schemas import SchemaConflictError


def text_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def time_text_columns(rows: DataFrame) -> list[str]:
    """Return the string columns whose snake-case name ends in ``_dt``."""
    return [
        name
        for name in text_columns(rows)
        if snake_case(name).endswith(TIME_COLUMN_SUFFIX)
    ]


def missing_columns(rows: DataFrame, required_cols: Iterable[str]) -> list[str]:
    """Return the required columns that are missing from ``rows``, ignoring case."""
    return [name for name in required_cols if find_column(rows.columns, name) is None]


def trim_text(rows: DataFrame) -> DataFrame:
    """Trim spaces from every string column. Tabs and non-breaking spaces are preserved."""
    return rows.withColumns({name: F.trim(column(name)) for name in text_columns(rows)})


def snake_case_columns(rows: DataFrame) -> DataFrame:
    """Rename all columns to snake case, raising ``SchemaConflictError`` if names collide."""
    original_names = defaultdict(list)
    for name in rows.columns:
        original_names[snake_case(name)].append(name)
    collisions = {new: old for new, old in original_names.items() if len(old) > 1}
    if collisions:
        raise SchemaConflictError(
            f"columns would share a snake-case name: {collisions}"
        )
    return rows.toDF(*original_names)


def parse_time_columns(rows: DataFrame) -> DataFrame:
    """Parse the ``_dt`` string columns as timestamps. Invalid values become null."""
    parsed = {name: parse_time_text(column(name)) for name in time_text_columns(rows)}
    return rows.withColumns(parsed)


def normalize(rows: DataFrame) -> DataFrame:
    """Parse timestamps, trim strings and rename columns in a single schema-driven projection."""
    return (
        rows.transform(parse_time_columns)
        .transform(trim_text)
        .transform(snake_case_columns)
    )
