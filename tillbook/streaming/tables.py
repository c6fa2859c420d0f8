"""Tables maintained by the streaming jobs. Any session can read them, whether or not their job is running."""

from tillbook.model import SALE_BUSINESS_KEY, STORE_PRODUCT_KEY
from tillbook.reports.promotions import PROMO_MEASURES
from tillbook.reports.sales import MEASURES
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.live_table import LiveTable, sum_combiner, upsert_combiner

STREAMED_SALES = "streamed_sales"
DAILY_STORE_SALES = "live_daily_store_sales"
PROMO_WEEKS = "live_promo_weeks"
DUPLICATE_SALES = "live_duplicate_sales"
LOW_STOCK_WATCHLIST = "live_low_stock"
OVERSOLD_STOCK = "live_oversold_stock"
# History tables that the duplicate sales and oversold stock jobs match late-arriving rows against.
SEEN_SALE_KEYS = "seen_sale_keys"
SEEN_SHELF_EVENTS = "seen_shelf_events"

# The combiner that merges each table's micro-batches, or None for append-only tables.
LIVE_TABLES = {
    STREAMED_SALES: None,
    DAILY_STORE_SALES: sum_combiner(MEASURES),
    PROMO_WEEKS: sum_combiner(PROMO_MEASURES),
    DUPLICATE_SALES: upsert_combiner(SALE_BUSINESS_KEY),
    LOW_STOCK_WATCHLIST: upsert_combiner(STORE_PRODUCT_KEY),
    OVERSOLD_STOCK: upsert_combiner(("sale_dt", *STORE_PRODUCT_KEY)),
    SEEN_SALE_KEYS: None,
    SEEN_SHELF_EVENTS: None,
}

# File sort keys for the tables that micro-batches query by date.
_SORT_KEYS = {
    STREAMED_SALES: ("sale_dt", "sale_id"),
    SEEN_SALE_KEYS: SALE_BUSINESS_KEY,
    SEEN_SHELF_EVENTS: ("sale_dt", *STORE_PRODUCT_KEY, "sale_id"),
}


def live_table(warehouse: Warehouse, table_name: str) -> LiveTable:
    return LiveTable(
        warehouse.table(table_name),
        LIVE_TABLES[table_name],
        _SORT_KEYS.get(table_name, ()),
    )
