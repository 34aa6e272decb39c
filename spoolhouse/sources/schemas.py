"""Schema evolution and alignment between source data and stored tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StructType

from spoolhouse.functions.identifiers import column, quoted

# Within each chain, a type can be widened losslessly to any later type.
_TYPE_WIDENING_CHAINS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


class SchemaConflictError(ValueError):
    """Raised when data can't be stored without losing or misinterpreting values."""


def evolve_schema(
    existing_schema: StructType, incoming_schema: StructType
) -> StructType:
    """Return the existing schema with new columns appended, matching names case-insensitively."""
    fields_by_name = {field.name.lower(): field for field in existing_schema}
    for field in incoming_schema:
        target_field = fields_by_name.setdefault(field.name.lower(), field)
        if not _is_compatible_type(field.dataType, target_field.dataType):
            raise SchemaConflictError(
                f"column {target_field.name} is stored as {target_field.dataType.simpleString()} "
                f"and can't take {field.dataType.simpleString()}"
            )
    return StructType(list(fields_by_name.values())).toNullable()


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match ``schema``, filling missing columns with null."""
    source_types = {field.name: field.dataType.simpleString() for field in df.schema}
    source_names = {name.lower(): name for name in source_types}
    cast_exprs = {}
    for field in schema:
        if source_types.get(field.name) != field.dataType.simpleString():
            source_name = source_names.get(field.name.lower())
            value = column(source_name) if source_name else F.lit(None)
            cast_exprs[field.name] = value.cast(field.dataType)
    if cast_exprs:
        df = df.withColumns(cast_exprs)
    return (
        df if df.columns == schema.names else df.selectExpr(*map(quoted, schema.names))
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer prune downstream joins and unions."""
    return conform_to_schema(
        spark.sql("SELECT 1 AS _nothing WHERE false"), as_schema(schema)
    )


def union_with_schema(
    spark: SparkSession, schema: StructType | str, dfs: Sequence[DataFrame]
) -> DataFrame:
    """Union any number of DataFrames after aligning each with :func:`conform_to_schema`."""
    schema = as_schema(schema)
    conformed_dfs = [conform_to_schema(df, schema) for df in dfs]
    return (
        reduce(DataFrame.union, conformed_dfs)
        if dfs
        else empty_dataframe(spark, schema)
    )


def as_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string into a ``StructType``, or return an existing one unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _is_compatible_type(source_type: DataType, target_type: DataType) -> bool:
    source = source_type.simpleString()
    target = target_type.simpleString()
    return (
        source == target
        or isinstance(source_type, NullType)
        or any(
            target in chain and source in chain[: chain.index(target)]
            for chain in _TYPE_WIDENING_CHAINS
        )
    )
