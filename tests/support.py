"""Test helpers for building small tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, timedelta
from decimal import Decimal
from io import StringIO
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType

from tillbook.model import ALL_TABLES, STAGING_TABLES, Table, Tables
from tillbook.sources.files import Location
from tillbook.sources.stored_table import StoredTable

EXTRACTS = (*ALL_TABLES, *STAGING_TABLES.values())

# Disable automatic broadcast joins and partition coalescing so small inputs get the same plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def day(offset: int, start: date = date(2026, 1, 1)) -> date:
    return start + timedelta(offset)


def create_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows. Dates and decimals may be passed as strings."""

    def coerce_value(value, data_type):
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        return (
            date.fromisoformat(value)
            if isinstance(value, str) and isinstance(data_type, DateType)
            else value
        )

    records = [
        {
            f.name: coerce_value(value, f.dataType)
            for f, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[Sequence]
) -> DataFrame:
    spark_schema = (
        schema.schema if isinstance(schema, Table) else StructType.fromDDL(schema)
    )
    return spark.createDataFrame(create_arrow_table(spark_schema, rows), spark_schema)


def tables(spark: SparkSession, **rows_by_table: Iterable[Sequence]) -> Tables:
    """Build `Tables` from rows keyed by table name. Omitted tables are empty."""
    return Tables(
        lambda table: create_df(spark, table, rows_by_table.get(table.name, []))
    )


def add_extract_file(
    data_dir: Path | str, table: Table, rows: Iterable[Sequence]
) -> None:
    """Add a Parquet file to an extract atomically, so streaming readers never see a partial file."""
    table_dir = Path(data_dir) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table.schema, rows), table_dir / ".incomplete")
    (table_dir / ".incomplete").rename(table_dir / f"{uuid4().hex}.parquet")


def write_extracts(data_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write extracts from rows keyed by table name and return the directory path. Omitted tables are empty."""
    for table in EXTRACTS:
        add_extract_file(data_dir, table, rows_by_table.get(table.name, []))
    return str(data_dir)


def run_duckdb(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the extracts in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in EXTRACTS:
            path = Path(data_dir) / f"{table.name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_formatted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows with dates and decimals as strings, to keep expected values concise."""
    return [
        tuple(str(v) if isinstance(v, (date, Decimal)) else v for v in row)
        for row in collect_rows(df)
    ]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert the rows are equal as multisets, comparing doubles with a tolerance and other values exactly."""
    actual, expected = list(actual), list(expected)

    def mask_floats(row: tuple) -> tuple:
        return tuple("double" if isinstance(value, float) else value for value in row)

    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    surplus = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not surplus and not missing
    ), f"{len(surplus)} surplus: {surplus[:3]}; {len(missing)} missing: {missing[:3]}"
    expected_by_key = {mask_floats(row): row for row in expected}
    for row in actual:
        for value, expected_value in zip(row, expected_by_key[mask_floats(row)]):
            if isinstance(value, float):
                assert value == pytest.approx(expected_value, rel=1e-9, abs=1e-9), row


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = spark.conf.getAll
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)
            if name in original_conf:
                spark.conf.set(name, original_conf[name])


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping_before_commit(table: StoredTable) -> Iterator[None]:
    """Simulate a crash between writing and committing files for `table`, and assert that the body raises."""
    original_rename = Location.rename

    def rename_or_crash(source: Location, target: Location) -> None:
        if target.path.startswith(f"{table.location.path}/"):
            raise SimulatedCrash("stopped on purpose")
        original_rename(source, target)

    with patch.object(Location, "rename", rename_or_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(collect_rows(df.selectExpr("spark_partition_id()")))
    return max(partition_sizes.values()) / partition_sizes.total()
