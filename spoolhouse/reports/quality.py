"""Pre-load data quality checks: column profiles, name collisions and referential integrity."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from spoolhouse.functions.identifiers import column, snake_case_text
from spoolhouse.functions.times import TIME_COLUMN_SUFFIX
from spoolhouse.operators.joins import salted_join
from spoolhouse.operators.normalize import text_columns
from spoolhouse.reports.inputs import load
from spoolhouse.sources.control import control_frame
from spoolhouse.sources.folders import Tables, read_table


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts per column, plus blanks, padding and length for text.

    A single scan unpivots each row into one struct per column. The struct has one field per data
    type, so values keep their types and its width doesn't grow with the number of columns.
    """
    dtypes = dict.fromkeys([StringType(), *[field.dataType for field in df.schema]])
    value_columns = {dtype: f"slot_{index}" for index, dtype in enumerate(dtypes)}

    def to_struct(index: int, field: StructField) -> Column:
        values = [
            (
                column(field.name)
                if dtype == field.dataType
                else F.lit(None).cast(dtype)
            ).alias(name)
            for dtype, name in value_columns.items()
        ]
        is_null = column(field.name).isNull().alias("is_null")
        return F.struct(F.lit(index).alias("number"), is_null, *values)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    text = F.col(value_columns[StringType()])
    column_metrics = (
        df.select(
            F.inline(F.array(*[to_struct(*item) for item in enumerate(df.schema)]))
        )
        .groupBy("number", "is_null", *value_columns.values())
        .count()
        .groupBy("number")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(F.col("is_null")).alias("null_count"),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
            count_rows_where(F.trim(text) == "").alias("blank_count"),
            count_rows_where(F.trim(text) != text).alias("padded_count"),
            F.max(F.length(text)).alias("max_length"),
        )
    )
    string_columns = text_columns(df)
    column_metadata = control_frame(
        df.sparkSession,
        [
            (index, name, name in string_columns)
            for index, name in enumerate(df.columns)
        ],
        "number int, column_name string, is_text boolean",
    )
    count_columns = ["row_count", "null_count", "distinct_count"]
    text_count_columns = ["blank_count", "padded_count"]
    return (
        column_metadata.join(column_metrics, "number", "left")
        .fillna(0, count_columns + text_count_columns)
        .withColumns(
            {name: F.when(F.col("is_text"), F.col(name)) for name in text_count_columns}
        )
        .select("column_name", *count_columns, *text_count_columns, "max_length")
    )


def column_profile(spark: SparkSession, folder: Tables) -> DataFrame:
    """Profile the parts landing table to help choose keys and watermarks and preview trimming."""
    return profile_columns(read_table(spark, folder, "raw_parts"))


def map_column_names(columns: DataFrame) -> DataFrame:
    """Map captured column names to snake case and flag collisions within each capture instance."""
    name_window = Window.partitionBy("capture_instance", "snake_name")
    return (
        columns.select("capture_instance", "column_id", "column_name")
        .withColumn("snake_name", snake_case_text(F.col("column_name")))
        .withColumn("collides", F.count("*").over(name_window) > 1)
        .withColumn("is_time_column", F.col("snake_name").endswith(TIME_COLUMN_SUFFIX))
    )


def snake_case_column_map(spark: SparkSession, folder: Tables) -> DataFrame:
    """Preview the curated name of each captured column, with collisions flagged."""
    return map_column_names(load(spark, folder, "cdc_columns"))


def find_broken_references(
    parts: DataFrame, assemblies: DataFrame, scans: DataFrame, landed_parts: DataFrame
) -> DataFrame:
    """Find scans, parts and assemblies whose foreign keys match no current row.

    ``once_landed`` distinguishes a scanned part that was deleted from one that never existed.
    """
    relationships = [
        ("scan_part", scans, "part_id", "part"),
        ("part_assembly", parts, "assembly_id", "assembly"),
        ("assembly_parent", assemblies, "parent_id", "assembly"),
    ]
    references = [
        df.where(F.isnotnull(foreign_key)).select(
            F.lit(name).alias("link_name"),
            F.col("id").alias("child_id"),
            F.col(foreign_key).alias("id"),
            F.lit(kind).alias("kind"),
        )
        for name, df, foreign_key, kind in relationships
    ]
    targets = [
        (parts, "part", True),
        (assemblies, "assembly", True),
        (landed_parts, "part", False),
    ]
    ids = [
        df.select("id", F.lit(kind).alias("kind"), F.lit(is_current).alias("live"))
        for df, kind, is_current in targets
    ]
    known_ids = (
        reduce(DataFrame.union, ids)
        .groupBy("id", "kind")
        .agg(F.max("live").alias("live"))
    )
    return (
        salted_join(
            reduce(DataFrame.union, references), known_ids, ["id", "kind"], "left"
        )
        .where(~F.col("live").eqNullSafe(True))
        .select(
            "link_name",
            "child_id",
            F.col("id").alias("missing_id"),
            F.isnotnull("live").alias("once_landed"),
        )
    )


def broken_references(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report foreign keys in the shop tables orphaned by independent loads and hard deletes."""
    tables = ("src_parts", "src_assemblies", "src_scans", "raw_parts")
    return find_broken_references(*[load(spark, folder, name) for name in tables])
