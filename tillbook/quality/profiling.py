"""Column-level profiling for inspecting data before a load."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline

from tillbook.functions.money import cents_sql
from tillbook.model import ALL_TABLES, COUNT, DATE, ID, TEXT, Field, Table, Tables
from tillbook.operators.joins import union_by_name


def profile_tables(t: Tables) -> DataFrame:
    """Return `n_rows`, `n_null` and exact `n_distinct` per table and column, including for empty tables."""
    return union_by_name(_profile_table(t[table], table) for table in ALL_TABLES)


def _profile_table(df: DataFrame, table: Table) -> DataFrame:
    column_stats = [expr(f"""struct(
                '{table.name}' AS table_name,
                '{name}' AS column_name,
                coalesce(sum(n_cells) FILTER (WHERE position = {position}), 0) AS n_rows,
                coalesce(sum(n_cells) FILTER (WHERE position = {position} AND block IS NULL), 0) AS n_null,
                coalesce(sum(n_values) FILTER (WHERE position = {position} AND block IS NOT NULL), 0) AS n_distinct
            )""") for position, name in enumerate(table.columns)]
    return (
        _count_by_value_block(df, table)
        .agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
    )


def _count_by_value_block(df: DataFrame, table: Table) -> DataFrame:
    """Count total (`n_cells`) and distinct (`n_values`) values per column `position` and value `block`."""

    # Multiple distinct counts in one aggregation would replicate the full row for each count. Unpivoting
    # to one narrow row per value shuffles far less data.
    def aggregate_blocks(
        value_exprs: Iterable[str], block_expr: str, distinct_expr: str
    ) -> DataFrame:
        unpivoted_df = df.selectExpr(
            f"posexplode(array({', '.join(value_exprs)})) AS (position, value)"
        )
        grouped = unpivoted_df.groupBy("position", expr(f"{block_expr} AS block"))
        return grouped.agg(
            expr("count(*) AS n_cells"), expr(f"{distinct_expr} AS n_values")
        )

    if any(field.type == TEXT for field in table.fields):
        return aggregate_blocks(
            (f"string({name})" for name in table.columns),
            block_expr="value",
            distinct_expr="1",
        )
    # Pack 64 consecutive integers into one bitmap, which gives 64x fewer rows for sequential IDs.
    bitmap_expr = "bit_or(shiftleft(1L, int(value & 63)))"
    return aggregate_blocks(
        map(_as_integer, table.fields),
        block_expr="shiftright(value, 6)",
        distinct_expr=f"bit_count({bitmap_expr})",
    )


def _as_integer(field: Field) -> str:
    """Return a SQL expression that maps distinct values of a numeric or date column to distinct integers."""
    if field.type in (ID, COUNT):
        return field.name
    return f"unix_date({field.name})" if field.type == DATE else cents_sql(field.name)
