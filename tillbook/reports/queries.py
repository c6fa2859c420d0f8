"""Report entry points for an extract directory or a warehouse. The underlying functions accept tables from any source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.reports import (
    estimates,
    families,
    history,
    prices,
    promotions,
    rankings,
    replenishment,
    sales,
    slow_stock,
    stock,
    trends,
)
from tillbook.sources.warehouse import Warehouse, read_tables

# Default date range for the profit report.
PERIOD_START = date(2026, 1, 1)
PERIOD_END = date(2026, 1, 31)
# Default as-of date for the current stock reports.
STOCK_DAY = date(2026, 3, 31)


def daily_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, revenue and gross profit per store and day."""
    return sales.daily_store_sales(read_tables(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute units, revenue and gross profit per month, store and product."""
    return sales.monthly_sales(read_tables(spark, data_dir))


def store_category_profit(
    spark: SparkSession,
    data_dir: str,
    date_from: date = PERIOD_START,
    date_to: date = PERIOD_END,
) -> DataFrame:
    """Return units, revenue and gross profit per store and category for a date range."""
    return sales.store_category_profit(read_tables(spark, data_dir), date_from, date_to)


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of total revenue."""
    return sales.category_revenue_share(read_tables(spark, data_dir))


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, cost, gross profit and margin per SKU, most profitable first."""
    return sales.product_margin(read_tables(spark, data_dir))


def city_avg_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average sales line value per city."""
    return sales.city_avg_receipt(read_tables(spark, data_dir))


def region_city_store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals at four levels: store, city, region and chain."""
    return sales.region_city_store_totals(read_tables(spark, data_dir))


def store_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly KPIs per store: revenue, margin, promotion share, city rank and low stock."""
    return sales.store_monthly_scorecard(read_tables(spark, data_dir))


def restate_profit_after_cost_change(
    spark: SparkSession, data_dir: str, incoming_dir: str | None = None
) -> DataFrame:
    """Calculate how loading the staged cost prices would change historical monthly profit."""
    return sales.restate_profit_after_cost_change(
        read_tables(spark, data_dir, incoming_dir=incoming_dir)
    )


def top_products_by_city(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the top `n` products by revenue in each city, including ties."""
    return rankings.top_products_by_city(read_tables(spark, data_dir), n)


def product_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sold products by revenue within each category."""
    return rankings.product_rank_in_category(read_tables(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue: the first 80% (A), the next 15% (B) and the rest (C)."""
    return rankings.product_abc_classes(read_tables(spark, data_dir))


def running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and cumulative revenue per city."""
    return trends.running_revenue(read_tables(spark, data_dir))


def revenue_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's revenue change from its previous day with sales."""
    return trends.revenue_delta(read_tables(spark, data_dir))


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-on-month and year-on-year revenue growth per city and category."""
    return trends.category_monthly_growth(read_tables(spark, data_dir))


def city_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a city's revenue was more than twice or less than half its baseline."""
    return trends.city_revenue_anomalies(read_tables(spark, data_dir))


def promo_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals and the average sale price per promotion name."""
    return promotions.promo_effectiveness(read_tables(spark, data_dir))


def promo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals per promotion name."""
    return promotions.promo_summary(read_tables(spark, data_dir))


def city_promo_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per city and promotion name."""
    return promotions.city_promo_revenue(read_tables(spark, data_dir))


def promo_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each promotion's margin with the non-promotional margin, per category."""
    return promotions.promo_profitability(read_tables(spark, data_dir))


def promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales uplift of each promotion's store-product pairs over the preceding period."""
    return promotions.promo_uplift(read_tables(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive regular prices and their validity periods from sales, per store and product."""
    return prices.price_history(read_tables(spark, data_dir))


def realized_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each promotion's declared and realized discount rates and its total discount amount."""
    return prices.realized_discounts(read_tables(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's monthly revenue change into volume, price, new and dropped products."""
    return prices.revenue_bridge(read_tables(spark, data_dir))


def low_stock_products(
    spark: SparkSession, data_dir: str, threshold: int = stock.LOW_STOCK
) -> DataFrame:
    """Return snapshots with at most `threshold` units, across all dates."""
    return stock.low_stock_products(read_tables(spark, data_dir), threshold)


def low_stock_high_sales(
    spark: SparkSession,
    data_dir: str,
    min_sold: int = stock.HIGH_SALES,
    max_stock: int = stock.THIN_STOCK,
) -> DataFrame:
    """Return the SKUs with high sales and low stock in each city."""
    return stock.low_stock_high_sales(read_tables(spark, data_dir), min_sold, max_stock)


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closing stock value at cost per month, store and category."""
    return stock.stock_valuation(read_tables(spark, data_dir))


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest days of cover and status (selling, out or idle) per store and product."""
    return stock.days_of_cover(read_tables(spark, data_dir))


def replenishment_plan(
    spark: SparkSession, data_dir: str, day: date = STOCK_DAY, target_days: int = 14
) -> DataFrame:
    """Plan the transfers and orders needed for `target_days` of cover per store and product."""
    return replenishment.replenishment_plan(
        read_tables(spark, data_dir), day, target_days
    )


def stock_aging(spark: SparkSession, data_dir: str, day: date = STOCK_DAY) -> DataFrame:
    """Return units on hand and their value at cost per store, category and age band."""
    return slow_stock.stock_aging(read_tables(spark, data_dir), day)


def broken_size_runs(
    spark: SparkSession, data_dir: str, day: date = STOCK_DAY
) -> DataFrame:
    """Return the styles that a store stocks in only some of the sizes the chain carries."""
    return slow_stock.broken_size_runs(read_tables(spark, data_dir), day)


def launch_sell_through(
    spark: SparkSession, data_dir: str, day: date = STOCK_DAY
) -> DataFrame:
    """Return cumulative sell-through per monthly launch cohort and week since launch."""
    return history.launch_sell_through(read_tables(spark, data_dir), day)


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stockout periods and restock dates per store and product."""
    return stock.stockout_episodes(read_tables(spark, data_dir))


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer deliveries and losses from consecutive snapshots and the sales between them."""
    return stock.stock_movements(read_tables(spark, data_dir))


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory turnover per month, store and category."""
    return stock.inventory_turnover(read_tables(spark, data_dir))


def lost_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the units and revenue lost to stockouts."""
    return stock.lost_sales_estimate(read_tables(spark, data_dir))


def approx_products_sold(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct products sold per city from monthly sketches, persisted as `product_sketches`."""
    sketch_table = Warehouse(spark, warehouse_dir).table(estimates.SKETCHES)
    sketch_table.replace(estimates.product_sketches(read_tables(spark, data_dir)))
    return estimates.products_sold(sketch_table.read())


def approx_receipt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of sales line value per city and month."""
    return estimates.receipt_quantiles(read_tables(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently sold product names in each city."""
    return estimates.best_sellers(read_tables(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return families of products linked by SKU or style, with their combined revenue."""
    return families.product_families(read_tables(spark, data_dir))
