"""Stage data in a new folder, invisible to readers until a table references it."""

import hashlib
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spoolhouse.functions.identifiers import column
from spoolhouse.sources.files import RunOwnedFolder

_SPLIT_COLUMN = "split_digest"


@dataclass(frozen=True)
class WriteResult:
    """The path, schema and row count of a folder of Parquet files."""

    path: str
    schema: StructType
    row_count: int

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)

    def hiding(self, excluded_cols: Collection[str]) -> Self:
        """Return a copy whose schema omits the given columns. The files are unchanged."""
        remaining_fields = [
            field for field in self.schema if field.name not in excluded_cols
        ]
        return replace(self, schema=StructType(remaining_fields))


def write_rows(
    df: DataFrame, folder: RunOwnedFolder, partition_by: Sequence[str] = ()
) -> WriteResult:
    """Write ``df`` as Parquet, counting rows during the write so the source is read only once."""
    observation = Observation()
    observed_df = df.observe(observation, F.expr("count(*) AS rows"))
    observed_df.write.parquet(folder.path, partitionBy=list(partition_by) or None)
    return WriteResult(folder.path, df.schema.toNullable(), observation.get["rows"])


def write_split(
    df: DataFrame,
    partition_col: str,
    values: Iterable[str],
    folder: RunOwnedFolder,
    sort_cols: Sequence[str] = (),
) -> dict[str, WriteResult]:
    """Write and count rows in one pass, partitioned by the ``values`` of ``partition_col``.

    The string column ``partition_col`` itself is not stored. The data is not shuffled by it, so a
    skewed value is still written by many tasks. Partition folders are named by a hash of the value,
    because it may contain any character. Each file is sorted by ``sort_cols``.
    """
    values_by_digest = {
        hashlib.sha1(value.encode()).hexdigest(): value for value in values
    }
    count_exprs = ", ".join(
        f"string(count_if({_SPLIT_COLUMN} = '{digest}'))" for digest in values_by_digest
    )
    observation = Observation()
    hashed_df = df.withColumn(_SPLIT_COLUMN, F.sha1(column(partition_col))).drop(
        partition_col
    )
    observed_df = hashed_df.observe(
        observation, F.expr(f"concat_ws(' ', array({count_exprs})) AS counts")
    )
    sorted_df = observed_df.sortWithinPartitions(_SPLIT_COLUMN, *sort_cols)
    sorted_df.write.parquet(folder.path, partitionBy=_SPLIT_COLUMN)

    schema = df.drop(partition_col).schema.toNullable()
    return {
        values_by_digest[digest]: WriteResult(
            folder.child(f"{_SPLIT_COLUMN}={digest}"), schema, count
        )
        for digest, count in zip(
            values_by_digest, map(int, observation.get["counts"].split())
        )
        if count
    }
