"""Streaming file sources for extracts. Each Parquet file that lands in a table's directory is new input."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import FACT_TABLES, Table, Tables
from tillbook.sources.extracts import extract_path, read_extract
from tillbook.sources.files import Location

# A backlog is processed in micro-batches of about this size.
BYTES_PER_BATCH = 8 * 2**30


def stream_extract(
    spark: SparkSession, data_dir: str, table: Table, bytes_per_batch: int
) -> DataFrame:
    """Read an extract as a stream using its declared schema."""
    path = extract_path(data_dir, table)
    if Location(spark, path).is_file():
        # The file source requires a directory or glob, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(table.schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path)
    )


def stream_extracts(
    spark: SparkSession, data_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> Tables:
    """Read the extracts in `data_dir`: sales and snapshots as streams, dimension tables as static DataFrames."""

    def load_table(table: Table) -> DataFrame:
        if table in FACT_TABLES:
            return stream_extract(spark, data_dir, table, bytes_per_batch)
        return read_extract(spark, data_dir, table)

    return Tables(load_table)
