"""Helpers for loading report input tables from a folder."""

from pyspark.sql import DataFrame, SparkSession

from spoolhouse.operators.enrich import FactorLookups
from spoolhouse.operators.normalize import snake_case_columns
from spoolhouse.sources.folders import Tables, read_table


def load(spark: SparkSession, folder: Tables, name: str) -> DataFrame:
    """Read a table with the curated layer's snake_case column names, leaving values unchanged."""
    return snake_case_columns(read_table(spark, folder, name))


def load_enriched_parts(spark: SparkSession, folder: Tables) -> DataFrame:
    """Load the source parts and enrich them with their factors and factored diameter inches."""
    return FactorLookups.from_folder(spark, folder).enrich(
        load(spark, folder, "src_parts")
    )
