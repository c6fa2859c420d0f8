"""Table definitions for the retail chain: schemas, constraints and a container for their DataFrames.

Readers, validation checks and loaders all use these definitions, so each constraint is declared once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tillbook.functions.dates import in_date_range

ID = LongType()
TEXT = StringType()
DATE = DateType()
COUNT = IntegerType()
PRICE = DecimalType(12, 2)
PERCENTAGE = DecimalType(5, 2)


@dataclass(frozen=True)
class Field:
    """A column definition. If `parent` is set, it is a foreign key to that table's column of the same name."""

    name: str
    type: DataType
    max_length: int | None = None
    required: bool = True
    parent: Table | None = None


@dataclass(frozen=True)
class CheckConstraint:
    """A SQL condition that each row must satisfy. Rows where it evaluates to NULL pass."""

    name: str
    condition: str


@dataclass(frozen=True)
class UniqueConstraint:
    """A combination of columns that must be unique across rows."""

    name: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]
    rules: tuple[CheckConstraint, ...] = ()
    unique: UniqueConstraint | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def attributes(self) -> tuple[Field, ...]:
        """All fields except the primary key."""
        return self.fields[1:]

    @property
    def links(self) -> tuple[Field, ...]:
        """The foreign key fields."""
        return tuple(field for field in self.fields if field.parent)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The Spark schema. All columns are nullable so that invalid rows can be read and reported."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


STORES = Table(
    "stores",
    (
        Field("store_id", ID),
        Field("store_name", TEXT, max_length=100),
        Field("city", TEXT, max_length=80),
        Field("region", TEXT, max_length=80),
        Field("format", TEXT, max_length=30),
    ),
)

PRODUCTS = Table(
    "products",
    (
        Field("product_id", ID),
        Field("sku", TEXT, max_length=40),
        Field("product_name", TEXT, max_length=120),
        Field("category", TEXT, max_length=60),
        Field("brand", TEXT, max_length=60),
        Field("cost_price", PRICE),
    ),
    rules=(CheckConstraint("cost_price", "cost_price >= 0"),),
    unique=UniqueConstraint("sku", ("sku",)),
)

PROMOTIONS = Table(
    "promotions",
    (
        Field("promo_id", ID),
        Field("promo_name", TEXT, max_length=120),
        Field("start_dt", DATE),
        Field("end_dt", DATE),
        Field("discount_pct", PERCENTAGE),
    ),
    rules=(
        CheckConstraint("discount_pct", "discount_pct BETWEEN 0 AND 100"),
        CheckConstraint("date_order", "end_dt >= start_dt"),
    ),
)

SALES = Table(
    "store_sales",
    (
        Field("sale_id", ID),
        Field("sale_dt", DATE),
        Field("store_id", ID, parent=STORES),
        Field("product_id", ID, parent=PRODUCTS),
        Field("qty", COUNT),
        Field("sale_price", PRICE),
        Field("promo_id", ID, required=False, parent=PROMOTIONS),
    ),
    rules=(
        CheckConstraint("qty", "qty > 0"),
        CheckConstraint("sale_price", "sale_price >= 0"),
    ),
)

SNAPSHOTS = Table(
    "inventory_snapshots",
    (
        Field("snapshot_id", ID),
        Field("snapshot_dt", DATE),
        Field("store_id", ID, parent=STORES),
        Field("product_id", ID, parent=PRODUCTS),
        Field("stock_qty", COUNT),
    ),
    rules=(CheckConstraint("stock_qty", "stock_qty >= 0"),),
    unique=UniqueConstraint(
        "day_store_product", ("snapshot_dt", "store_id", "product_id")
    ),
)

MASTER_TABLES = (STORES, PRODUCTS, PROMOTIONS)
FACT_TABLES = (SALES, SNAPSHOTS)
ALL_TABLES = MASTER_TABLES + FACT_TABLES

# Sales that match on these columns are treated as duplicates, regardless of quantity.
SALE_BUSINESS_KEY = ("sale_dt", "store_id", "product_id", "sale_price", "promo_id")

# Identifies a store-product pair, also called a "shelf".
STORE_PRODUCT_KEY = ("store_id", "product_id")

# Products that match on these columns are size variants of the same style.
STYLE_KEY = ("product_name", "category", "brand")


def is_staged_as_text(field: Field) -> bool:
    """Return whether the field is staged as text and cast on insert (dates, counts and money)."""
    return field.type not in (ID, TEXT)


def make_staging_table(table: Table, name: str) -> Table:
    """Define the staging table `name`, which holds batches of rows to be inserted into `table`."""
    staged_fields = (
        replace(field, type=TEXT) if is_staged_as_text(field) else field
        for field in table.attributes
    )
    return Table(name, (Field("line_id", ID), Field("batch_id", ID), *staged_fields))


STAGING_TABLES = {
    SALES: make_staging_table(SALES, "incoming_sales"),
    SNAPSHOTS: make_staging_table(SNAPSHOTS, "incoming_snapshots"),
    PRODUCTS: make_staging_table(PRODUCTS, "incoming_products"),
}


@dataclass(frozen=True)
class Profile:
    """Validation strictness for checks and loads. `waived` names the check and unique constraints to skip."""

    waived: frozenset[str] = frozenset()

    def rules(self, table: Table) -> list[CheckConstraint]:
        return [rule for rule in table.rules if rule.name not in self.waived]

    def unique(self, table: Table) -> UniqueConstraint | None:
        return (
            table.unique
            if table.unique and table.unique.name not in self.waived
            else None
        )


FULL = Profile()
LITE = Profile(waived=frozenset({"date_order", "day_store_product"}))


class Tables:
    """A container of DataFrames, one per table, each opened lazily on first access.

    It can also hold precomputed aggregates shared between reports. `shelf_days` has the facts aggregated by
    store, product and day. `repeats` maps selected fact keys to their duplicate values and row counts (`cnt`).
    `costed_sales` has the daily store-product sales totals for known products, with their `cost_price`.
    """

    def __init__(
        self,
        open_table: Callable[[Table], DataFrame],
        shelf_days: DataFrame | None = None,
        repeats: Mapping[tuple[str, ...], DataFrame] | None = None,
        costed_sales: DataFrame | None = None,
    ):
        self.shelf_days = shelf_days
        self.repeats = repeats or {}
        self.costed_sales = costed_sales
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, **frames: DataFrame) -> Tables:
        """Build an instance from DataFrames keyed by table name, casting each to its declared schema."""
        return cls(
            lambda table: frames[table.name].select(table.columns).to(table.schema)
        )

    def replacing(self, table: Table, df: DataFrame) -> Tables:
        """Return a copy that uses `df` for `table`, discarding any precomputed aggregates."""
        return Tables(lambda requested: df if requested == table else self[requested])

    def during(self, date_from: date, date_to: date) -> Tables:
        """Return a copy with sales and inventory snapshots filtered to an inclusive date range.

        Unlike filtering a report's output, this also limits the report's preliminary jobs, such as
        hot key detection.
        """
        date_columns = {SALES: "sale_dt", SNAPSHOTS: "snapshot_dt"}

        def open_table(table: Table) -> DataFrame:
            return (
                self[table].where(
                    in_date_range(date_columns[table], date_from, date_to)
                )
                if table in date_columns
                else self[table]
            )

        return Tables(open_table)

    def __getitem__(self, table: Table) -> DataFrame:
        if table.name not in self._opened:
            self._opened[table.name] = self._open_table(table)
        return self._opened[table.name]

    @property
    def stores(self) -> DataFrame:
        return self[STORES]

    @property
    def products(self) -> DataFrame:
        return self[PRODUCTS]

    @property
    def promotions(self) -> DataFrame:
        return self[PROMOTIONS]

    @property
    def sales(self) -> DataFrame:
        return self[SALES]

    @property
    def snapshots(self) -> DataFrame:
        return self[SNAPSHOTS]
