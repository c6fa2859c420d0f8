"""Sales totals, aggregated by ID before joining to dimension tables.

Aggregating by store, product or promotion ID before any join reduces sales to a few rows per ID on
the map side. This keeps best sellers and flagship stores from skewing the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillbook.functions.money import sum_amount_sql
from tillbook.model import SALES, Tables
from tillbook.sources.scratch import materialize

# `priced_qty` and `valued_rows` are the portions of `total_qty` and `sales_rows` that contribute to `revenue`.
_MEASURES = {
    "sales_rows": "count(*)",
    "valued_rows": "count(qty, sale_price)",
    "total_qty": "sum(qty)",
    "priced_qty": "sum(if(sale_price IS NULL, NULL, qty))",
    "revenue": sum_amount_sql("qty", "sale_price"),
}


def sales_totals(
    sales: DataFrame, *keys: Column | str, **extra_measures: Column
) -> DataFrame:
    """Aggregate the additive sales measures and `extra_measures` by `keys`. Spark prunes unused measures.

    `sales` may be sales lines or finer-grained totals from `preaggregate_sales`.
    """
    if set(_MEASURES) <= set(sales.columns):
        measures = sums(*_MEASURES)
    else:
        measures = [
            expr(f"{aggregate} AS {name}") for name, aggregate in _MEASURES.items()
        ]
    return sales.groupBy(*keys).agg(
        *measures, *(measure.alias(name) for name, measure in extra_measures.items())
    )


def preaggregate_sales(t: Tables, *keys: str) -> Tables:
    """Return the tables with sales aggregated by `keys` and materialized, so several reports share one scan.

    A report that references any other sales column will fail to resolve it.
    """
    return t.replacing(SALES, materialize(sales_totals(t.sales, *keys)))


def gross_profit(unit_cost: str = "cost_price") -> Column:
    """Return the gross profit for a product's `sales_totals` at the given `unit_cost`."""
    return expr(f"revenue - priced_qty * {unit_cost}")


def product_totals(
    t: Tables, *keys: Column | str, **extra_measures: Column
) -> DataFrame:
    """Compute `sales_totals` by product and `keys`, inner join to products and add `gross_profit`."""
    totals = sales_totals(t.sales, "product_id", *keys, **extra_measures)
    return totals.join(t.products, "product_id").withColumn(
        "gross_profit", gross_profit()
    )


def shelf_totals(t: Tables, *keys: Column | str) -> DataFrame:
    """Compute `product_totals` by store and `keys`, and inner join to stores."""
    return product_totals(t, "store_id", *keys).join(t.stores, "store_id")


def sums(*measures: str) -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure's name."""
    return [expr(f"sum({measure}) AS {measure}") for measure in measures]
