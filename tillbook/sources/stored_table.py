"""A versioned Parquet table with atomic commits.

Overwriting Parquet in place exposes readers to a mix of old and new files, and a failed job leaves
a partially written table. Each write therefore goes to a new directory and becomes visible only
once a numbered JSON manifest references it:

    <table>/data/write=<id>/[<column>=<value>/]*.parquet
    <table>/versions/00000001.json

Files are never overwritten or deleted. A table supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillbook.sources.files import Location

# Progress markers defined by the job that writes the table. They are committed atomically with the data.
Progress = Mapping[str, int]

# A page is the smallest unit a lookup can read. Parquet's default of 20,000 rows would span many stores.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


@dataclass(frozen=True)
class Version:
    """The manifest of one table version. `schema` is None if the table does not exist."""

    number: int = 0
    schema: dict | None = None
    linked: str | None = None
    folders: Sequence[str] = ()
    partition_by: str | None = None
    progress: Progress = field(default_factory=dict)
    # Maps each column added by an append to the last version number without that column.
    added_after: Mapping[str, int] = field(default_factory=dict)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(lit(None).cast(column.dataType).alias(column.name) for column in schema)
    )


def _view_setting(view: str) -> str:
    return f"tillbook.view.{view}"


def _version_setting(view: str) -> str:
    return f"tillbook.viewVersion.{view}"


def release_view(spark: SparkSession, view: str) -> None:
    """Detach a view from the stored table that published it, so that commits no longer refresh it."""
    spark.conf.unset(_view_setting(view))


def drop_view(spark: SparkSession, view: str) -> None:
    release_view(spark, view)
    spark.catalog.dropTempView(view)


class StoredTable:
    """A versioned table stored at `location`. `name` is its SQL view name once published."""

    def __init__(self, location: Location, name: str):
        self.spark = location.spark
        self.location = location
        self.name = name
        self._data = location / "data"
        self._versions = location / "versions"

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the current one by default."""
        number = self._newest_number() if number is None else number
        return (
            Version(**json.loads(self._version_file(number).read_text()))
            if number
            else Version()
        )

    def exists(self) -> bool:
        return self.version().schema is not None

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot of the given version, or of the current one by default. Later writes do not affect it."""
        version = version or self.version()
        if version.schema is None:
            raise FileNotFoundError(f"There is no table at {self.location.path}.")
        schema = StructType.fromJson(version.schema)
        dfs = (
            [self.spark.read.schema(schema).parquet(version.linked)]
            if version.linked
            else []
        )
        if version.folders:
            reader = self.spark.read.schema(schema).option("basePath", self._data.path)
            dfs.append(
                reader.parquet(
                    *((self._data / folder).path for folder in version.folders)
                )
            )
        return reduce(
            DataFrame.union,
            [df.select(schema.names) for df in dfs]
            or [empty_dataframe(self.spark, schema)],
        )

    def appended_between(self, start: Version, end: Version) -> DataFrame | None:
        """Return the rows appended between two versions, or None if the changes were not append-only."""
        start_folders = set(start.folders)
        if start.linked != end.linked or not start_folders <= set(end.folders):
            return None
        return self.read(
            replace(
                end,
                linked=None,
                folders=[f for f in end.folders if f not in start_folders],
            )
        )

    def rows_with(self, column: str) -> DataFrame:
        """Return the rows where `column` is not null, skipping files written before the column was added."""
        current = self.version()
        df = None
        if column in current.added_after:
            df = self.appended_between(
                self.version(current.added_after[column]), current
            )
        return (self.read(current) if df is None else df).where(col(column).isNotNull())

    def link(self, path: str, schema: StructType) -> None:
        """Initialize the table by referencing external Parquet files in place, without copying them."""
        self._commit(
            self.version(),
            Version(schema=schema.jsonValue(), linked=Location(self.spark, path).uri()),
        )

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        progress: Progress | None = None,
    ) -> None:
        """Overwrite the table with `df`. `partition_by` also applies to later writes."""
        current = self.version()
        folders = self._write(df, partition_by)
        version = Version(
            schema=df.schema.jsonValue(), folders=folders, partition_by=partition_by
        )
        self._commit(current, version, progress)

    def append(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        in_place_of: Sequence[str] = (),
    ) -> None:
        """Append `df`, superseding the directories in `in_place_of`. New columns are null in existing rows."""
        current = self.version()
        retained_folders = [
            folder for folder in current.folders if folder not in in_place_of
        ]
        base_schema = (
            StructType.fromJson(current.schema) if current.schema else df.schema
        )
        new_columns = [
            column for column in df.schema if column.name not in base_schema.names
        ]
        version = replace(
            current,
            schema=StructType([*base_schema, *new_columns]).jsonValue(),
            folders=retained_folders + self._write(df, current.partition_by),
            added_after={
                **current.added_after,
                **{column.name: current.number for column in new_columns},
            },
        )
        self._commit(current, version, progress)

    def replace_partitions(
        self, df: DataFrame, progress: Progress | None = None
    ) -> None:
        """Overwrite the partitions present in `df`, leaving all other partitions unchanged."""
        current = self.version()
        if current.partition_by is None:
            raise ValueError(f"The table at {self.location.path} is not partitioned.")
        new_folders = self._write(df, current.partition_by)
        partitions = {folder.split("/")[1] for folder in new_folders}
        retained_folders = [
            folder
            for folder in current.folders
            if folder.split("/")[1] not in partitions
        ]
        self._commit(
            current, replace(current, folders=retained_folders + new_folders), progress
        )

    def drop(self) -> None:
        """Drop the table without deleting its data, which is then listed by `unused_folders`."""
        if self.exists():
            self._commit(self.version(), Version())

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted write directories. A retention job may delete them once no job uses them."""
        referenced_folders = {folder.split("/")[0] for folder in self.version().folders}
        return [
            (self._data / name).path
            for name in self._data.folder_names()
            if name not in referenced_folders
        ]

    def publish(self) -> None:
        """Register the table as a temporary view, which is refreshed by later writes in this session."""
        version = self.version()
        self.read(version).createOrReplaceTempView(self.name)
        self.spark.conf.set(_view_setting(self.name), self.location.path)
        self.spark.conf.set(_version_setting(self.name), version.number)

    def publish_if_changed(self) -> bool:
        """Sync the view with the latest version committed by any session. Return whether the table exists."""
        version = self.version()
        if version.schema is None:
            if self._is_published():
                drop_view(self.spark, self.name)
        elif not self._is_published() or self.spark.conf.get(
            _version_setting(self.name)
        ) != str(version.number):
            self.publish()
        return version.schema is not None

    def _is_published(self) -> bool:
        return self.spark.conf.get(_view_setting(self.name), None) == self.location.path

    def _version_file(self, number: int) -> Location:
        return self._versions / f"{number:08d}.json"

    def _newest_number(self) -> int:
        """Find the latest version number by exponential search.

        Version numbers are contiguous, so there is no need to list the many manifests that a stream produces.
        """

        def is_missing(number: int) -> bool:
            return not self._version_file(number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _write(self, df: DataFrame, partition_by: str | None) -> list[str]:
        name = f"write=w{uuid4().hex}"
        folder = self._data / name
        df.write.options(**_SMALL_PAGE_OPTIONS).parquet(
            folder.path, partitionBy=partition_by
        )
        return (
            [f"{name}/{partition}" for partition in folder.folder_names()]
            if partition_by
            else [name]
        )

    def _commit(
        self, previous: Version, version: Version, progress: Progress | None = None
    ) -> None:
        version = replace(
            version, number=previous.number + 1, progress=progress or version.progress
        )
        temp_manifest = self.location / f"draft-{uuid4().hex}.json"
        temp_manifest.create(json.dumps(asdict(version)))
        temp_manifest.rename(self._version_file(version.number))
        if self._is_published():
            self.publish_if_changed()
