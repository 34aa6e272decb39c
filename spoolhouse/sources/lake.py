"""Versioned Parquet tables with atomic commits.

Every write goes to a new folder and is committed by a small manifest, ``_versions/<n>.json``, that
lists the table's data paths. A failure before the commit leaves the table unchanged, readers never
see a partial load, and earlier versions stay readable. A table supports one writer at a time.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spoolhouse.sources.files import (
    Folder,
    RunOwnedFolder,
    NumberedFiles,
    plain_location,
)
from spoolhouse.sources.schemas import conform_to_schema, empty_dataframe, evolve_schema
from spoolhouse.sources.written import WriteResult, write_rows

_DATA = "data"
_VERSIONS = "_versions"
_BATCH = "batch"

CommitMetadata = Mapping[str, Any]
Bookmark = list


class UnreadableTableError(OSError):
    """Raised when the table path contains files that can't be read as a lake table."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. Version 0 represents a table that doesn't exist yet.

    ``paths`` are relative to the table root, except for files imported by :meth:`LakeTable.adopt`.
    ``notes`` holds commit metadata, which carries over to the next version; jobs use it to commit
    their progress atomically with the data. For a restored snapshot, ``restored_from`` is the
    version in which it was first committed.
    """

    number: int = 0
    row_count: int = 0
    paths: list[str] = field(default_factory=list)
    fields: list[dict] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    restored_from: int | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson({"fields": self.fields})

    @property
    def bookmark(self) -> Bookmark:
        """A version identifier, unique even if the table is recreated at the same path."""
        return [self.number, *self.paths[-1:]]


class LakeTable:
    """A path-based table. ``on_commit`` is called with the table after every commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_commit: Callable[[Self], None] | None = None,
    ):
        self.spark = spark
        self._announce = on_commit
        self._folder = Folder(spark, path)
        self._versions = NumberedFiles(Folder(spark, self._folder.child(_VERSIONS)))

    @property
    def path(self) -> str:
        return self._folder.path

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, defaulting to the current one."""
        number = self._versions.last_number() if number is None else number
        if number == 0:
            if set(self._folder.names()) - {_DATA, _VERSIONS}:
                raise UnreadableTableError(
                    f"{self.path} holds files that are not a lake table"
                )
            return TableVersion()
        try:
            return TableVersion(**self._versions.read(number))
        except (TypeError, ValueError) as error:
            raise UnreadableTableError(
                f"version {number} of {self.path} is damaged"
            ) from error

    def has_versions(self) -> bool:
        """Return whether the path has a ``_versions`` folder, without validating the table."""
        return self._folder.has(_VERSIONS)

    def exists(self) -> bool:
        """Return whether any version has been committed. Raise if the table is unreadable."""
        return self.version().number > 0

    def read(self, number: int | None = None) -> DataFrame:
        """Read a snapshot, defaulting to the current version. Later writes don't affect it."""
        version = self.version(number)
        if not version.number:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self.read_paths(version.schema, version.paths)

    def read_appended(
        self, bookmark: Bookmark | None, end_version: int | None = None
    ) -> DataFrame | None:
        """Read the rows appended after a bookmarked version, without scanning older files.

        Return None if new rows can't be identified by file: the bookmark is missing, it belongs to
        another table, or this table has since been rewritten.
        """
        end = self.version(end_version)
        if bookmark is None or bookmark[0] > end.number:
            return None
        start = self.version(bookmark[0])
        if start.bookmark != bookmark or not set(start.paths) <= set(end.paths):
            return None
        return self.read_paths(end.schema, sorted(set(end.paths) - set(start.paths)))

    def read_paths(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        """Read a subset of a version's data paths."""
        if not paths:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self.locate, paths))

    def read_labelled(self, path_filter: Callable[[str], bool]) -> DataFrame:
        """Read paths matching the filter. Paths include the ``label`` passed to :meth:`append`."""
        version = self.version()
        return self.read_paths(version.schema, list(filter(path_filter, version.paths)))

    def append(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        label: str = _BATCH,
        even_if_empty: bool = False,
    ) -> int:
        """Append rows by column name, creating the table or new columns; return the number added.

        An empty batch adds no files, and its metadata is committed only with ``even_if_empty``.
        Without that flag, it creates a new version only if it adds columns.
        """
        base = self.version()
        folder = self.new_folder(label)
        batch = write_rows(
            conform_to_schema(df, evolve_schema(base.schema, df.schema)), folder
        )
        if batch.row_count or not base.number:
            self.publish(base, [batch], batch.schema, metadata)
            return batch.row_count
        folder.discard()
        if even_if_empty or batch.schema.names != base.schema.names:
            self.publish(base, [], batch.schema, metadata if even_if_empty else None)
        return 0

    def overwrite(self, df: DataFrame, metadata: CommitMetadata | None = None) -> int:
        """Overwrite data and schema; return the row count. ``df`` may be read from this table."""
        base = self.version()
        batch = write_rows(df, self.new_folder())
        self.publish(
            replace(base, paths=[], row_count=0), [batch], batch.schema, metadata
        )
        return batch.row_count

    def new_folder(self, label: str = _BATCH) -> RunOwnedFolder:
        """Return a unique folder inside the table for staging files before a commit."""
        return RunOwnedFolder(self.spark, f"{self._folder.location}/{_DATA}", label)

    def replace_with(self, batch: WriteResult) -> None:
        """Overwrite data and schema with a batch that is already written."""
        self.publish(
            replace(self.version(), paths=[], row_count=0), [batch], batch.schema, None
        )

    def adopt(self, parquet_path: str) -> None:
        """Create the table as a shallow clone of a plain Parquet table.

        Writes never modify or delete committed files, so the source table is safe. It must remain
        unchanged for as long as any version that references its files is read.
        """
        if self.exists():
            raise FileExistsError(f"there already is a table at {self.path}")
        df = self.spark.read.parquet(parquet_path)
        files = sorted(map(plain_location, df.inputFiles()))
        location = Folder(self.spark, parquet_path).location
        if any(location not in (file, file.rpartition("/")[0]) for file in files):
            raise ValueError(
                f"{parquet_path} keeps columns in folder names; copy its rows instead"
            )
        self.publish(
            TableVersion(row_count=df.count(), paths=files), [], df.schema, None
        )

    def restore(self, number: int) -> None:
        """Recommit an earlier version with its commit metadata. No data is read or written."""
        current = self.version().number
        if not 1 <= number <= current:
            raise ValueError(f"{self.path} has no version {number}")
        snapshot = self.version(number)
        original_number = snapshot.restored_from or number
        self._commit(
            replace(snapshot, number=current + 1, restored_from=original_number)
        )

    def publish(
        self,
        base: TableVersion,
        new_batches: Sequence[WriteResult],
        schema: StructType,
        metadata: CommitMetadata | None,
    ) -> None:
        """Commit the next version, combining the data retained in ``base`` with ``new_batches``."""
        self._commit(
            TableVersion(
                number=base.number + 1,
                row_count=base.row_count
                + sum(batch.row_count for batch in new_batches),
                paths=[
                    *base.paths,
                    *[self.relative(batch.path) for batch in new_batches],
                ],
                fields=schema.toNullable().jsonValue()["fields"],
                notes={**base.notes, **(metadata or {})},
            )
        )

    def announce(self) -> None:
        """Run the commit callback. Jobs call this again in case an interrupted run missed it."""
        if self._announce:
            self._announce(self)

    def locate(self, path: str) -> str:
        return path if "://" in path else f"{self._folder.location}/{path}"

    def relative(self, location: str) -> str:
        return location.removeprefix(f"{self._folder.location}/")

    def _commit(self, version: TableVersion) -> None:
        self._versions.publish(version.number, asdict(version))
        self.announce()
