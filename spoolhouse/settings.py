"""Parse the settings file that configures the lakehouse location and its data sources.

``examples/lakehouse.toml`` shows every section. Credentials are never part of the file: it names
the environment variables that hold them.
"""

import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from spoolhouse.functions.names import STOP_WORDS
from spoolhouse.operators.enrich import FactorLookups
from spoolhouse.plans.lakehouse import Lakehouse
from spoolhouse.plans.refresh import ChangeLoads, NameCleanup, TableLoads
from spoolhouse.plans.refresh_log import DEFAULT_SOURCE_NAME
from spoolhouse.plans.runs import DEFAULT_WORKERS
from spoolhouse.sources.change_sources import ChangeFeed, SqlServerChanges
from spoolhouse.sources.folders import SHOP_TABLES, FolderSource, read_path
from spoolhouse.sources.jdbc import (
    DEFAULT_CONNECTIONS,
    DEFAULT_FETCH_SIZE,
    Connection,
    JdbcSource,
)

Input = str | Mapping[str, Any]


class SettingsError(ValueError):
    """Raised when the settings are incomplete or invalid."""


def read_input(spark: SparkSession, input_spec: Input) -> DataFrame:
    """Read a table path, a catalog ``table``, or a ``path`` with a ``format`` and options."""
    if isinstance(input_spec, str):
        return read_path(spark, input_spec)
    return (
        spark.table(input_spec["table"])
        if "table" in input_spec
        else spark.read.load(**input_spec)
    )


@dataclass(frozen=True)
class SourceSettings:
    """Settings for a source: either a folder of exported tables or a JDBC database."""

    folder: str | None = None
    file_names: Mapping[str, str] = field(default_factory=SHOP_TABLES.copy)
    url: str | None = field(default=None, repr=False)
    user_variable: str | None = None
    password_variable: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    split_columns: Mapping[str, str] = field(default_factory=dict)
    fetch_size: int = DEFAULT_FETCH_SIZE
    max_connections: int = DEFAULT_CONNECTIONS

    def __post_init__(self):
        if (self.folder is None) == (self.url is None):
            raise SettingsError("a source needs either a folder or a url")

    def connection(self) -> Connection:
        user, password = map(
            _from_environment, (self.user_variable, self.password_variable)
        )
        return Connection(
            self.url,
            user,
            password,
            self.options,
            self.fetch_size,
            self.max_connections,
        )


@dataclass(frozen=True)
class LakehouseSettings:
    folder: str
    catalog_prefix: str = ""
    workers: int = DEFAULT_WORKERS

    def open(self, spark: SparkSession) -> Lakehouse:
        return Lakehouse(spark, self.folder, self.catalog_prefix)


@dataclass(frozen=True)
class TableSettings:
    source: SourceSettings
    registry: Input
    nps_sizes: Input | None = None
    wall_factors: Input | None = None
    source_name: str = DEFAULT_SOURCE_NAME

    def __post_init__(self):
        if (self.nps_sizes is None) != (self.wall_factors is None):
            raise SettingsError("nps_sizes and wall_factors must be given together")

    def open(self, spark: SparkSession, reload: bool = False) -> TableLoads:
        config = self.source
        if config.folder:
            source = FolderSource(spark, config.folder, config.file_names)
        else:
            source = JdbcSource(
                spark, config.connection(), config.schema, config.split_columns
            )
        registry = self.read_registry(spark)
        return TableLoads(
            registry, source, self.lookups(spark), self.source_name, reload
        )

    def read_registry(self, spark: SparkSession) -> DataFrame:
        return read_input(spark, self.registry)

    def lookups(self, spark: SparkSession) -> FactorLookups | None:
        if self.nps_sizes is None:
            return None
        sizes_df = read_input(spark, self.nps_sizes)
        factors_df = read_input(spark, self.wall_factors)
        return FactorLookups(sizes_df, factors_df)


@dataclass(frozen=True)
class ChangeSettings:
    source: SourceSettings
    replicate: bool = False
    record_keys: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def open(self, spark: SparkSession) -> ChangeLoads:
        if self.source.folder:
            source = ChangeFeed.from_folder(spark, self.source.folder)
        else:
            source = SqlServerChanges(spark, self.source.connection())
        return ChangeLoads(source, self.replicate, self.record_keys)


@dataclass(frozen=True)
class NameSettings:
    table: str
    column: str = NameCleanup.column
    extra_stop_words: Sequence[str] = ()

    def open(self) -> NameCleanup:
        return NameCleanup(
            self.table, self.column, (*STOP_WORDS, *self.extra_stop_words)
        )


@dataclass(frozen=True)
class Settings:
    """The parsed settings file, validated before Spark starts."""

    lakehouse: LakehouseSettings
    spark: Mapping[str, Any] = field(default_factory=dict)
    tables: TableSettings | None = None
    changes: ChangeSettings | None = None
    names: Sequence[NameSettings] = ()

    @classmethod
    def read(cls, path: str) -> Self:
        try:
            with open(path, "rb") as file:
                return _parse_section(cls, "the settings file", tomllib.load(file))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(f"{path} can't be read: {error}") from error

    def require(self, section: str) -> Any:
        """Return a required section, raising ``SettingsError`` if it is missing or empty."""
        if not getattr(self, section):
            raise SettingsError(f"this job needs the section [{section}]")
        return getattr(self, section)


_SECTIONS = {
    "lakehouse": LakehouseSettings,
    "tables": TableSettings,
    "changes": ChangeSettings,
    "names": NameSettings,
    "source": SourceSettings,
}


def _parse_section(settings_cls: type, section_name: str, values: Any) -> Any:
    """Parse a section, rejecting unknown keys so that a typo can't silently load the wrong data."""
    if isinstance(values, list):
        return [_parse_section(settings_cls, section_name, item) for item in values]
    if unknown_keys := values.keys() - {
        setting.name for setting in fields(settings_cls)
    }:
        raise SettingsError(
            f"{section_name} has unknown keys: {', '.join(sorted(unknown_keys))}"
        )
    parsed = {
        key: (
            _parse_section(_SECTIONS[key], f"[{key}]", value)
            if key in _SECTIONS
            else value
        )
        for key, value in values.items()
    }
    try:
        return settings_cls(**parsed)
    except TypeError as error:
        raise SettingsError(f"{section_name} is incomplete: {error}") from error


def _from_environment(variable: str | None) -> str | None:
    if variable is not None and variable not in os.environ:
        raise SettingsError(f"the environment variable {variable} is not set")
    return variable and os.environ[variable]
