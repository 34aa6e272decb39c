"""Intermediate results stored in the shared checkpoint folder so they survive executor loss."""

import tempfile
import uuid
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spoolhouse.sources.files import RunOwnedFolder


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spoolhouse-"))
    return sc.getCheckpointDir()


class ScratchFolder(RunOwnedFolder):
    """A unique subfolder of the checkpoint folder, deleted on exit if used as a context manager."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, shared_folder(spark), label)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to Parquet and read them back to truncate the lineage."""
        path = self.child(uuid.uuid4().hex)
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


class IterationState(NamedTuple):
    """The checkpointed state of an iteration, with total and unfinished row counts."""

    rows: DataFrame
    row_count: int
    unfinished: int


class IterationCheckpointer:
    """Checkpoints each iteration's state and deletes the previous checkpoint."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._label = spark, label
        self._current: ScratchFolder | None = None

    def advance(self, state: DataFrame, is_unfinished: Column) -> IterationState:
        """Checkpoint the next state, collecting row counts during the write."""
        scratch = ScratchFolder(self._spark, self._label)
        observation = Observation()
        metrics = F.count("*").alias("row_count"), F.count_if(is_unfinished).alias(
            "unfinished"
        )
        checkpointed_df = scratch.store(state.observe(observation, *metrics))
        if self._current is not None:
            self._current.discard()
        self._current = scratch
        return IterationState(checkpointed_df, **observation.get)
