"""SQL access to a warehouse, with views refreshed to reflect writes from other sessions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillbook.model import ALL_TABLES
from tillbook.plans import catalog
from tillbook.session import run_concurrently
from tillbook.sources.stored_table import StoredTable, Version
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.tables import LIVE_TABLES, live_table


class WarehouseReader:
    """Registers all of a warehouse's tables, the report views and the table functions in its session.

    Saved reports are named `result_<name>`, and quarantine tables `quarantine_<name>`. Plain `spark.sql`
    resolves the same names, but sees other sessions' writes only after the next call to this reader's `sql`.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._live_versions: dict[str, Version] = {}
        self._catch_up()

    def sql(self, statement: str, args: Sequence = ()) -> DataFrame:
        """Run a statement against the latest version of every table. The result is pinned to those versions."""
        self._catch_up()
        return self.warehouse.spark.sql(statement, args=list(args) or None)

    def _catch_up(self) -> None:
        """Refresh the views, listing files only for tables whose version has changed."""
        spark = self.warehouse.spark
        stored_tables = self.warehouse.contents()
        exists_flags = run_concurrently(
            spark, [partial(self._follow, stored) for stored in stored_tables]
        )
        published_names = {
            stored.name for stored, exists in zip(stored_tables, exists_flags) if exists
        }
        if published_names.issuperset(
            table.name for table in ALL_TABLES
        ) and not catalog.is_published(spark):
            catalog.publish_views(spark)
            catalog.publish_functions(spark)

    def _follow(self, stored: StoredTable) -> bool:
        """Refresh one table's view if it is stale, and return whether the table exists."""
        if stored.name not in LIVE_TABLES:
            return stored.publish_if_changed()
        version = stored.version()
        if version.schema and version != self._live_versions.get(stored.name):
            live_table(self.warehouse, stored.name).read().createOrReplaceTempView(
                stored.name
            )
            self._live_versions[stored.name] = version
        return version.schema is not None
