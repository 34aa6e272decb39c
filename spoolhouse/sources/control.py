"""Transfer control table rows, such as registry entries and run reports, to and from the driver."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from spoolhouse.sources.schemas import as_schema, empty_dataframe

MAX_CONTROL_ROWS = 100_000


def collect_if_small(rows: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than ``limit``."""
    head = rows.limit(limit + 1).collect()
    return head if len(head) <= limit else None


def collect_control_rows(rows: DataFrame) -> list[Row]:
    """Collect a control table, raising if it exceeds ``MAX_CONTROL_ROWS``.

    Control tables have one row per loaded table, so a larger result indicates a mistake.
    """
    collected = collect_if_small(rows, MAX_CONTROL_ROWS)
    if collected is None:
        raise ValueError(f"a control table may have at most {MAX_CONTROL_ROWS} rows")
    return collected


def control_frame(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, with a known size and no Python worker."""
    schema = as_schema(schema).toNullable()
    records = pa.array([tuple(row) for row in rows], to_arrow_type(schema))
    if not len(records):
        return empty_dataframe(spark, schema)
    return spark.createDataFrame(pa.Table.from_struct_array(records), schema)
