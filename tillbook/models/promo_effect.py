"""Estimate each promotion's incremental sales over a no-promotion baseline.

The baseline is a multiplicative model of daily units per store-product pair, fitted only to days on
which no promotion covered the product:

    units = store-product base rate x daily seasonal factor x category factor at full or markdown price

The daily factor is estimated from products not on promotion that day, and controls for seasonal and
weekday effects. Out-of-stock days are excluded from both control and promotion periods. Lift is split
between overlapping promotions to avoid double counting. Cannibalization of other products and demand
pulled forward from later weeks are not subtracted.

Everything except the seasonal and markdown factors can be computed per product. The facts are therefore
shuffled once, by product, to build the daily panel, and the promotion days once more for attribution.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    expr,
    last,
    lead,
    lit,
    percentile,
    struct,
    try_divide,
)

from tillbook.functions.money import MONEY_TYPE
from tillbook.model import STORE_PRODUCT_KEY, Tables
from tillbook.models.history import filter_valid_sales
from tillbook.operators.grouping import transform_by_key
from tillbook.operators.joins import lookup, union_by_name
from tillbook.operators.shelves import shelf_window, drop_incomplete_snapshots
from tillbook.operators.totals import sums
from tillbook.operators.usual_prices import (
    is_mistyped,
    compute_median_prices,
    with_median_price,
)
from tillbook.session import task_count
from tillbook.sources.scratch import materialize

# The seasonality fit converges once the total absolute error in daily units is within this fraction of all units.
_SEASONALITY_TOLERANCE = 0.005
# A pre-promotion price below this fraction of the store-product pair's regular price is a markdown.
_MARKDOWN_THRESHOLD = 0.75


def promo_incremental_effect(t: Tables, longest_pause_days: int = 28) -> DataFrame:
    """Return each promotion's units sold, baseline, lift, and incremental revenue and profit (null if unmeasurable).

    A store-product pair is assumed to stay available for `longest_pause_days` without a sale or snapshot.
    `excluded_days` counts the promotion's store-product days that are past that limit or out of stock.
    `measured_pct` is the percentage of all its store-product days, including excluded ones, that have a baseline
    and so contribute to the metrics. A pair that sold only during promotions has no baseline.
    `mistyped_rows` counts the promotion's sales rows that were excluded as price outliers.
    """
    sales = filter_valid_sales(
        t.sales.where("sale_price >= 0"), "sale_price", "promo_id"
    ).withColumnRenamed("sale_dt", "day")
    median_prices = compute_median_prices(t.sales)
    coverage = _build_promo_coverage(
        _with_pre_promo_price(sales, t.promotions), median_prices
    )
    panel = materialize(
        _build_daily_panel(sales, t, median_prices, coverage, longest_pause_days)
    )
    promo_totals = panel.where("promo_id IS NOT NULL")
    active_days = panel.where("in_trade")
    mistyped_counts = promo_totals.groupBy("promo_id").agg(*sums("mistyped_rows"))

    control = active_days.where("offered AND NOT covered")
    # Safe to broadcast: one row per calendar day.
    seasonality = broadcast(_fit_seasonality(control.where("NOT marked_down")))
    baseline_rates = materialize(
        _estimate_baseline_rates(control.join(seasonality, "day").where("season > 0"))
    )
    effects = materialize(
        _compute_promo_effects(
            active_days, promo_totals, coverage, baseline_rates, seasonality
        )
    )
    return (
        t.promotions.join(
            effects.select("promo_id", "shelf_days", "offered_days"), "promo_id", "left"
        )
        .join(
            effects.where("measured_days > 0").drop("shelf_days", "offered_days"),
            "promo_id",
            "left",
        )
        .join(mistyped_counts, "promo_id", "left")
        .fillna(0, ["shelf_days", "offered_days", "mistyped_rows"])
        .selectExpr(
            "promo_id",
            "promo_name",
            "discount_pct",
            "mistyped_rows",
            "round(shelf_days - offered_days, 2) AS excluded_days",
            "ifnull(round(100 * try_divide(measured_days, shelf_days), 2), 0) AS measured_pct",
            "round(units, 2) AS units_sold",
            "round(baseline, 2) AS baseline_units",
            "round(100 * try_divide(units - baseline, baseline), 2) AS lift_pct",
            f"CAST(added_revenue AS {MONEY_TYPE}) AS incremental_revenue",
            f"CAST(added_profit AS {MONEY_TYPE}) AS incremental_profit",
        )
    )


def _with_pre_promo_price(df: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add the `price` before the promotion's discount, and set `promo_id` to null outside the promotion's dates."""
    is_active_sql = "day BETWEEN start_dt AND end_dt"
    paid_fraction_sql = f"if({is_active_sql} AND discount_pct > 0 AND discount_pct < 100, 1 - double(discount_pct) / 100, 1)"
    return lookup(df, promotions, "promo_id", "left").selectExpr(
        *(column for column in df.columns if column != "promo_id"),
        f"if(sale_price > 0, double(sale_price) / {paid_fraction_sql}, NULL) AS price",
        f"if({is_active_sql}, promo_id, NULL) AS promo_id",
    )


def _build_promo_coverage(sales: DataFrame, median_prices: DataFrame) -> DataFrame:
    """Return the products sold under each promotion, with the promotion's overall `first` and `last` sale dates."""
    date_range_aggs = F.min("first").alias("first"), F.max("last").alias("last")
    promo_sales = sales.where("promo_id IS NOT NULL").selectExpr(
        "*", "day AS first", "day AS last"
    )
    prices = materialize(
        promo_sales.groupBy("promo_id", "product_id", "price").agg(*date_range_aggs)
    )
    valid_prices = with_median_price(prices, median_prices).where(~is_mistyped("price"))
    promo_products = materialize(
        valid_prices.groupBy("promo_id", "product_id").agg(*date_range_aggs)
    )
    date_ranges = materialize(promo_products.groupBy("promo_id").agg(*date_range_aggs))
    return lookup(
        promo_products.select("promo_id", "product_id"), date_ranges, "promo_id"
    )


def _build_daily_panel(
    sales: DataFrame,
    t: Tables,
    median_prices: DataFrame,
    coverage: DataFrame,
    longest_pause_days: int,
) -> DataFrame:
    """Build the gap-filled daily panel from deduplicated sales and snapshots. See `_fill_calendar_gaps`."""
    snapshots = drop_incomplete_snapshots(t.snapshots).selectExpr(
        *STORE_PRODUCT_KEY, "snapshot_dt AS day", "stock_qty"
    )

    def aggregate_and_fill(priced_events: DataFrame) -> DataFrame:
        return _fill_calendar_gaps(
            _aggregate_daily_events(priced_events),
            t.products,
            coverage,
            longest_pause_days,
        )

    def transform_regular_keys(events: DataFrame) -> DataFrame:
        priced_events = _with_pre_promo_price(events.distinct(), t.promotions)
        return aggregate_and_fill(
            priced_events.join(median_prices.hint("shuffle_hash"), "product_id", "left")
        )

    def transform_hot_keys(events: DataFrame) -> DataFrame:
        hot_key_prices = materialize(
            median_prices.join(
                events.select("product_id").distinct(), "product_id", "semi"
            )
        )
        priced_events = _with_pre_promo_price(
            transform_by_key(
                events, [*STORE_PRODUCT_KEY, "day"], lambda df: df.distinct()
            ),
            t.promotions,
        )
        return aggregate_and_fill(with_median_price(priced_events, hot_key_prices))

    return transform_by_key(
        union_by_name([sales, snapshots]),
        ["product_id"],
        transform_regular_keys,
        transform_hot_keys,
    )


def _aggregate_daily_events(events: DataFrame) -> DataFrame:
    """Aggregate sales and snapshots by store, product and day.

    `pause` is the number of days without events before the pair's next row, and is null on its last row.
    Rows with a `promo_id` and a null `store_id` are daily totals per promotion and product. Sales with
    mistyped prices are counted only in those rows, as `mistyped_rows`.
    """
    cumulative_window = shelf_window().rowsBetween(Window.unboundedPreceding, 0)
    unbounded_window = shelf_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # The upper quartile still reflects the regular price after a long markdown.
    regular_price = percentile("price", 0.75).over(unbounded_window)
    return (
        events.withColumn("mistyped", is_mistyped("price"))
        .withColumn("tally", expr("explode(array(false, true))"))
        .where("if(tally, promo_id IS NOT NULL, NOT mistyped)")
        .groupBy(
            expr("if(tally, NULL, store_id) AS store_id"),
            expr("if(tally, promo_id, NULL) AS promo_id"),
            "product_id",
            "day",
        )
        .agg(
            expr("sum(if(mistyped, NULL, qty)) AS qty"),
            expr("count_if(mistyped) AS mistyped_rows"),
            expr("sum(if(tally, NULL, qty * double(sale_price))) AS revenue"),
            expr("avg(if(tally, NULL, price)) AS price"),
            expr("max(stock_qty) AS stock_qty"),
        )
        .withColumns(
            {
                "regular_price": regular_price,
                "last_price": last("price", ignorenulls=True).over(cumulative_window),
                "pause": datediff(lead("day").over(shelf_window()), "day") - 1,
            }
        )
    )


def _fill_calendar_gaps(
    daily_events: DataFrame,
    products: DataFrame,
    coverage: DataFrame,
    longest_pause_days: int,
) -> DataFrame:
    """Fill date gaps in the `_aggregate_daily_events` output with zero-sales rows while a product stays available.

    A store-product pair is `in_trade` if it has a price and its product exists. It is `offered` on days when
    it is in stock, and `covered` on days when any promotion covers its product.
    """
    costs = products.selectExpr(
        "product_id AS id",
        "coalesce(category, '') AS category",
        "double(cost_price) AS cost",
    )
    date_ranges = coverage.groupBy("product_id").agg(
        collect_list(struct("first", "last")).alias("spans")
    )
    fill_days_sql = f"if(offered, least(ifnull(pause, 0), {longest_pause_days}), 0)"
    return (
        daily_events.join(
            costs.hint("shuffle_hash"),
            expr("product_id = id AND regular_price IS NOT NULL"),
            "left",
        )
        .withColumn("in_trade", col("id").isNotNull())
        .withColumn(
            "offered", expr("in_trade AND (stock_qty > 0 OR stock_qty IS NULL)")
        )
        .withColumn("days_on", expr(f"explode(sequence(0, {fill_days_sql}))"))
        .withColumn("day", date_add("day", "days_on"))
        .join(date_ranges.hint("shuffle_hash"), "product_id", "left")
        .selectExpr(
            *STORE_PRODUCT_KEY,
            "day",
            "promo_id",
            "mistyped_rows",
            "in_trade",
            "offered",
            "exists(spans, span -> day >= span.first AND day <= span.last) IS TRUE AS covered",
            "category",
            "cost",
            "if(days_on = 0, coalesce(qty, 0), 0) AS units",
            "if(days_on = 0, coalesce(revenue, 0), 0) AS revenue",
            "coalesce(last_price, regular_price) AS price",
            f"(last_price < {_MARKDOWN_THRESHOLD} * regular_price) IS TRUE AS marked_down",
        )
    )


def _compute_promo_effects(
    active_days: DataFrame,
    promo_totals: DataFrame,
    coverage: DataFrame,
    baseline_rates: DataFrame,
    seasonality: DataFrame,
) -> DataFrame:
    """Compute metrics per promotion. The inputs are unioned so that one shuffle co-locates each product's rows."""
    active_ranges = materialize(
        active_days.groupBy(*STORE_PRODUCT_KEY).agg(
            F.min("day").alias("first"), F.max("day").alias("last")
        )
    )
    inputs = [
        active_days.where("offered AND covered").select(
            *STORE_PRODUCT_KEY,
            "day",
            "units",
            "revenue",
            "price",
            "cost",
            "marked_down",
        ),
        baseline_rates,
        active_ranges.selectExpr(
            "product_id", "stack(2, first, 1, date_add(last, 1), -1) AS (day, step)"
        ),
        promo_totals.where("units > 0").selectExpr(
            "promo_id", "product_id", "day", "units AS rung_up"
        ),
        coverage.selectExpr(
            "promo_id",
            "product_id",
            "first AS day",
            "datediff(last, first) AS further_days",
        ),
    ]
    attributed = transform_by_key(
        union_by_name(inputs),
        ["product_id"],
        lambda df: _attribute_to_promos(df, seasonality),
    )
    return attributed.groupBy("promo_id").agg(
        *sums(*attributed.drop("promo_id").columns)
    )


def _attribute_to_promos(df: DataFrame, seasonality: DataFrame) -> DataFrame:
    """Allocate each product's daily metrics among the promotions covering it that day.

    Shares are proportional to the units sold under each promotion that day, or equal if none were sold.
    `shelf_days` counts the stores for which the day lies between the product's first and last record.
    """
    store_product_window = Window.partitionBy(*STORE_PRODUCT_KEY)
    product_day_window = Window.partitionBy("product_id", "day")
    metrics = {
        "offered_days": "count(store_id)",
        "measured_days": "count(expected)",
        "units": "sum(units) FILTER (WHERE expected IS NOT NULL)",
        "baseline": "sum(expected)",
        "added_revenue": "sum(revenue - expected * price)",
        "added_profit": "sum(revenue - expected * price - (units - expected) * cost)",
    }
    daily_totals = {name: F.sum(name).over(product_day_window) for name in metrics}
    daily_totals["shelf_days"] = F.sum("step").over(
        Window.partitionBy("product_id").orderBy("day")
    )
    unit_share = try_divide("rung_up", F.sum("rung_up").over(product_day_window))
    share = coalesce(
        unit_share, try_divide(lit(1), count("promo_id").over(product_day_window))
    )
    return (
        df.withColumns(
            {
                rate: F.max(rate).over(store_product_window)
                for rate in ("full_price_rate", "markdown_rate")
            }
        )
        .where("day IS NOT NULL")
        .withColumn("days_in", expr("explode(sequence(0, ifnull(further_days, 0)))"))
        .withColumn("day", date_add("day", "days_in"))
        .join(seasonality, "day", "left")
        .withColumn(
            "expected", expr("season * if(marked_down, markdown_rate, full_price_rate)")
        )
        .groupBy("product_id", "day", "promo_id")
        .agg(
            *sums("step"),
            expr("ifnull(sum(rung_up), 0) AS rung_up"),
            *(expr(f"{metric_sql} AS {name}") for name, metric_sql in metrics.items()),
        )
        .withColumns({**daily_totals, "share": share})
        .where("promo_id IS NOT NULL")
        .select(
            "promo_id",
            *((col(name) * col("share")).alias(name) for name in daily_totals),
        )
    )


def _fit_seasonality(control: DataFrame) -> DataFrame:
    """Fit each day's `season` factor by Poisson regression with store-product fixed effects.

    Each iteration distributes a pair's units over its days using the current factors, then scales each day's
    factor by its ratio of actual to expected units. This keeps assortment changes from looking like seasonality.
    This is iterative proportional fitting, whose error converges to zero, so the loop always terminates.
    """
    n_tasks = task_count(control.sparkSession, control.count())
    daily_units = control.select(*STORE_PRODUCT_KEY, "day", "units").repartition(
        n_tasks, *STORE_PRODUCT_KEY
    )
    sorted_units = daily_units.sortWithinPartitions(*STORE_PRODUCT_KEY).persist()
    store_product_window = Window.partitionBy(*STORE_PRODUCT_KEY)
    expected = col("season") * try_divide(
        F.sum("units").over(store_product_window),
        F.sum("season").over(store_product_window),
    )
    updated_factor = expr("season * units / expected AS season")
    panel = sorted_units.withColumn("season", lit(1.0))
    try:
        while True:
            totals = (
                panel.withColumn("expected", expected)
                .groupBy("day", "season")
                .agg(*sums("units", "expected"))
            )
            arrow_totals = totals.where("expected > 0").toArrow()
            seasonality = control.sparkSession.createDataFrame(arrow_totals).select(
                "day", updated_factor
            )
            units = arrow_totals["units"].to_numpy()
            if (
                abs(units - arrow_totals["expected"].to_numpy()).sum()
                <= _SEASONALITY_TOLERANCE * units.sum()
            ):
                return seasonality
            panel = sorted_units.join(broadcast(seasonality), "day")
    finally:
        sorted_units.unpersist()


def _estimate_baseline_rates(control: DataFrame) -> DataFrame:
    """Estimate seasonally adjusted daily units per store-product pair, at full and markdown prices.

    The two rates differ by a per-category factor: the Mantel-Haenszel rate ratio, stratified by pair.
    """
    store_product_totals = materialize(
        control.groupBy(*STORE_PRODUCT_KEY, "category").agg(
            expr("sum(units) AS units"),
            expr("sum(if(marked_down, units, 0)) AS marked_units"),
            expr("sum(season) AS days"),
            expr("sum(if(marked_down, season, 0)) / sum(season) AS marked_part"),
        )
    )
    markdown_factors = store_product_totals.groupBy("category").agg(
        expr(
            "try_divide(sum(marked_units * (1 - marked_part)), sum((units - marked_units) * marked_part)) AS factor"
        )
    )
    full_price_days_sql = (
        "days * if(marked_part = 0, 1, 1 - marked_part + marked_part * factor)"
    )
    return (
        lookup(store_product_totals, markdown_factors, "category")
        .withColumn(
            "full_price_rate", expr(f"try_divide(units, {full_price_days_sql})")
        )
        .selectExpr(
            *STORE_PRODUCT_KEY,
            "full_price_rate",
            "full_price_rate * factor AS markdown_rate",
        )
    )
