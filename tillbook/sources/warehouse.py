"""The warehouse directory, which holds loaded tables, quarantine tables and saved results."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import STAGING_TABLES, Table, Tables
from tillbook.session import run_concurrently
from tillbook.sources.extracts import extract_path, read_extract, read_extracts
from tillbook.sources.files import Location
from tillbook.sources.scratch import new_scratch_location
from tillbook.sources.stored_table import StoredTable, empty_dataframe

log = logging.getLogger(__name__)

# Maps each subdirectory of stored tables to the prefix of their SQL view names.
_AREAS = {"tables": "", "quarantine": "quarantine_", "results": "result_"}


class Warehouse:
    """A warehouse rooted at `path`, which defaults to a new location under the scratch root.

    With `day_folders`, subsequent loads of fact and stock tables are partitioned by date. This is worthwhile
    once each date fills at least one file, as lookups and merges by date can then prune all other partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, day_folders: bool = False
    ):
        self.spark = spark
        self.day_folders = day_folders
        self.location = (
            Location(spark, path) if path else new_scratch_location(spark, "warehouse")
        )
        log.info("Using the warehouse at %s", self.location.path)

    def table(self, name: str) -> StoredTable:
        return self._stored("tables", name)

    def quarantine(self, name: str) -> StoredTable:
        """Return the quarantine table for rows rejected by a job."""
        return self._stored("quarantine", name)

    def result(self, name: str) -> StoredTable:
        """Return the output table of a report or validation."""
        return self._stored("results", name)

    def contents(self) -> list[StoredTable]:
        """List all data, quarantine and result tables, including dropped ones."""
        return [
            self._stored(area, name)
            for area in _AREAS
            for name in (self.location / area).folder_names()
        ]

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint directory for a stream's offsets and state."""
        return (self.location / "checkpoints" / stream_name).path

    def tables(self) -> Tables:
        """Return the stored tables as input for reports and checks."""
        return Tables(lambda table: self.table(table.name).read().select(table.columns))

    def start_from_extracts(self, data_dir: str, *tables: Table) -> None:
        """Initialize any missing `tables` by linking their extracts in place, without row-level validation."""

        def initialize_table(table: Table) -> None:
            stored = self.table(table.name)
            if not stored.exists():
                extract_df = read_extract(self.spark, data_dir, table, verify=True)
                stored.link(extract_path(data_dir, table), extract_df.schema)

        run_concurrently(
            self.spark, [partial(initialize_table, table) for table in tables]
        )

    def _stored(self, area: str, name: str) -> StoredTable:
        return StoredTable(self.location / area / name, _AREAS[area] + name)


def is_warehouse(spark: SparkSession, path: str) -> bool:
    return (Location(spark, path) / "tables").exists()


def read_tables(
    spark: SparkSession,
    path: str,
    verify: bool = False,
    incoming_dir: str | None = None,
) -> Tables:
    """Read the stored tables if `path` is a warehouse, otherwise its extracts. `verify` validates extract schemas.

    Staging tables are read from `incoming_dir`. By default they come from the extracts, or are empty for a warehouse.
    """
    is_stored = is_warehouse(spark, path)
    tables = (
        Warehouse(spark, path).tables()
        if is_stored
        else read_extracts(spark, path, verify)
    )

    def load_table(table: Table) -> DataFrame:
        if table in STAGING_TABLES.values() and incoming_dir:
            return read_extract(spark, incoming_dir, table, verify)
        return (
            empty_dataframe(spark, table.schema)
            if table in STAGING_TABLES.values() and is_stored
            else tables[table]
        )

    return Tables(load_table)
