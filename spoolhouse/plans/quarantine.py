"""Quarantine the timestamp strings that curation converts to null, so they can be corrected."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoolhouse.functions.identifiers import column
from spoolhouse.functions.times import time_text_fault
from spoolhouse.operators.normalize import time_text_columns
from spoolhouse.sources.folders import SHOP_TABLES, Tables, read_table
from spoolhouse.sources.lake import LakeTable
from spoolhouse.sources.scratch import ScratchFolder


def find_invalid_timestamps(
    tables: Mapping[str, DataFrame], key: str = "Id"
) -> DataFrame:
    """Return each invalid timestamp in a ``_dt`` string column, with its location and the reason."""
    validated_dfs = [
        df.select(
            F.lit(table_name).alias("table_name"),
            F.lit(column_name).alias("column_name"),
            column(key).alias("id"),
            column(column_name).alias("raw_value"),
            time_text_fault(column(column_name)).alias("reason"),
        )
        for table_name, df in tables.items()
        for column_name in time_text_columns(df)
    ]
    if not validated_dfs:
        raise ValueError(f"none of {list(tables)} has a time text column")
    return reduce(DataFrame.union, validated_dfs).where(F.isnotnull("reason"))


def timestamp_text_quarantine(
    spark: SparkSession, folder: Tables, quarantine_path: str | None = None
) -> DataFrame:
    """Write the shop tables' invalid timestamp strings to a quarantine table and return it.

    If no path is given, the table is created in the shared checkpoint folder.
    """
    quarantine = LakeTable(
        spark, quarantine_path or ScratchFolder(spark, "quarantine").path
    )
    tables = {name: read_table(spark, folder, name) for name in SHOP_TABLES.values()}
    quarantine.overwrite(find_invalid_timestamps(tables).hint("rebalance"))
    return quarantine.read()
