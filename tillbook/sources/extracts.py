"""Readers for raw Parquet extracts, stored as one `<table>.parquet` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.model import Table, Tables


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an extract or has a different type."""


def extract_path(data_dir: str, table: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def verify_schema(table: Table, actual_schema: StructType) -> None:
    """Raise `SchemaMismatch` listing any missing columns or wrong types. Extra columns and column order are ignored."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in table.fields:
        expected_type = field.type.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaMismatch(
            f"Table {table.name} does not fit its declared schema: {'; '.join(errors)}."
        )


def read_extract(
    spark: SparkSession, data_dir: str, table: Table, verify: bool = False
) -> DataFrame:
    """Read an extract using its declared schema.

    With `verify`, the file schema is validated first, at the cost of a small Spark job. Without
    it, a type mismatch fails at scan time and a missing column is read as nulls.
    """
    path = extract_path(data_dir, table)
    if verify:
        verify_schema(table, spark.read.parquet(path).schema)
    return spark.read.schema(table.schema).parquet(path).selectExpr(table.columns)


def read_extracts(spark: SparkSession, data_dir: str, verify: bool = False) -> Tables:
    """Lazily read the extracts in `data_dir`. Only those that a job uses need to exist."""
    return Tables(lambda table: read_extract(spark, data_dir, table, verify))
