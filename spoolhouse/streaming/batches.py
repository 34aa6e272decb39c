"""File stream sources and exactly-once micro-batch processing.

Spark replays the last micro-batch after a restart. Every job here tolerates replays, either by
recording the batch ID in the table version it commits or by writing idempotently. Deduplication
uses the stored tables rather than a state store: there is no watermark to bound late data, so the
state would grow indefinitely.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spoolhouse.sources.files import Folder
from spoolhouse.sources.lake import LakeTable


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. ``number`` is its batch ID in the checkpoint identified by ``stream_id``."""

    rows: DataFrame
    stream_id: str
    number: int

    def append_once(self, table: LakeTable, df: DataFrame) -> None:
        """Append rows derived from this batch, unless the table has already committed the batch."""
        progress_key = f"stream {self.stream_id}"
        if table.version().notes.get(progress_key, -1) < self.number:
            table.append(df, {progress_key: self.number})


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream Parquet files from a directory, reading each file once."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def start(
    stream: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[MicroBatch], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or uses ``availableNow`` if it is unset."""
    checkpoint_dir = Folder(stream.sparkSession, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(
            MicroBatch(batch_df, checkpoint_dir.read_json("metadata")["id"], batch_id)
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )
    return writer.foreachBatch(process_batch).start()
