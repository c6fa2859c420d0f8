"""Tests for the models using brute-force references, holdout weeks and synthetic data with known effects."""

from collections import Counter, defaultdict
from datetime import date
from math import isfinite

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.sample import SAMPLE
from tests.support import assert_same_rows, day, collect_rows, run_duckdb, tables
from tillbook import read_extracts
from tillbook.model import PROMOTIONS, SALES, SNAPSHOTS
from tillbook.models import (
    assortment,
    demand,
    elasticity,
    promo_effect,
    queries,
    stockouts,
)

CUTOFF = date(2026, 3, 24)

VALID_SALES_SQL = """
SELECT store_id, product_id, category, sale_id, sale_dt, qty * sale_price::DECIMAL(24, 2)
FROM store_sales JOIN stores USING (store_id) JOIN products USING (product_id)
WHERE qty > 0 AND sale_price > 0
"""


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_forecast_rows_match_brute_force(spark, data_dir):
    recent_qty, actual_qty = Counter(), Counter()
    for _, sale_dt, store_id, product_id, qty, *_ in set(
        run_duckdb("FROM store_sales", data_dir)[1]
    ):
        if None not in (sale_dt, store_id, product_id, qty) and qty > 0:
            recent_qty[store_id, product_id] += qty * (
                -28 < (sale_dt - CUTOFF).days <= 0
            )
            actual_qty[store_id, product_id] += qty * (0 < (sale_dt - CUTOFF).days <= 7)
    result = collect_rows(queries.demand_forecast(spark, data_dir))
    expected = [
        (*store_product, units / 4, actual_qty[store_product])
        for store_product, units in recent_qty.items()
        if units
    ]
    assert_same_rows([row[:4] for row in result], expected)
    assert all(isfinite(row[4]) and row[4] >= 0 for row in result)


@pytest.mark.parametrize("cutoff", [CUTOFF, date(2025, 9, 5)])
def test_forecast_beats_four_week_mean_without_data_leakage(spark, medium_dir, cutoff):
    dataset = read_extracts(spark, medium_dir)
    result = demand.demand_forecast(dataset, cutoff).collect()
    forecast_error = sum(abs(row.forecast_qty - row.actual_qty) for row in result)
    assert forecast_error <= 0.8 * sum(
        abs(row.baseline_qty - row.actual_qty) for row in result
    )

    history_only_forecast = demand.demand_forecast(
        dataset.replacing(
            SALES, dataset.sales.where(col("sale_dt") <= cutoff).repartition(5)
        ),
        cutoff,
    )
    assert {row[:2]: row.forecast_qty for row in history_only_forecast.collect()} == {
        row[:2]: row.forecast_qty for row in result
    }


def test_forecast_learns_large_demand_multiplier(spark):
    history = [
        (day(offset), 1, product, units)
        for product in range(40)
        for offset, units in ((-70, 1), (-63, 50))
    ]
    sales = [
        (n, *sale, "1", None) for n, sale in enumerate([*history, (day(0), 1, 99, 1)])
    ]
    (forecast,) = demand.demand_forecast(
        tables(spark, store_sales=sales), day(0)
    ).collect()
    assert forecast.forecast_qty == pytest.approx(50, rel=0.01)


def test_stockout_labels_match_brute_force(spark, data_dir):
    stock = {}
    for _, snapshot_dt, *store_product, units in run_duckdb(
        "FROM inventory_snapshots", data_dir
    )[1]:
        if None not in (snapshot_dt, *store_product, units):
            stock[snapshot_dt, *store_product] = max(
                units, stock.get((snapshot_dt, *store_product), units)
            )
    expected = []
    for (snapshot_dt, *store_product), units in stock.items():
        next_week_stock = [
            stock[key]
            for n in range(1, 8)
            if (key := (day(n, snapshot_dt), *store_product)) in stock
        ]
        if units > 0 and next_week_stock and date(2026, 3, 1) <= snapshot_dt <= CUTOFF:
            expected.append(
                (snapshot_dt, *store_product, units, min(next_week_stock) <= 0)
            )
    result = collect_rows(queries.stockout_risk(spark, data_dir))
    assert_same_rows([row[:5] for row in result], expected)
    assert all(0 <= row[5] <= 1 for row in result)


def test_stockout_risk_meets_holdout_auc_threshold_without_data_leakage(
    spark, medium_dir
):
    dataset = read_extracts(spark, medium_dir)
    start_date = date(2026, 3, 1)
    result = stockouts.stockout_risk(dataset, start_date, CUTOFF).collect()
    positive_scores, negative_scores = (
        np.array([row.risk for row in result if row.ran_out == label])
        for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.73

    zeroed_future_stock = when(
        col("snapshot_dt") > start_date, col("stock_qty") * 0
    ).otherwise(col("stock_qty"))
    masked_dataset = dataset.replacing(
        SALES, dataset.sales.where(col("sale_dt") < start_date)
    )
    masked_dataset = masked_dataset.replacing(
        SNAPSHOTS, dataset.snapshots.withColumn("stock_qty", zeroed_future_stock)
    )
    masked_result = stockouts.stockout_risk(
        masked_dataset, start_date, start_date
    ).collect()
    assert masked_result and {row[:3]: row.risk for row in masked_result} == {
        row[:3]: row.risk for row in result if row[0] == start_date
    }


def test_stockout_risk_without_history_is_higher_for_lower_stock(spark):
    snapshots = [
        (1, day(0), 1, 1, 1),
        (2, day(1), 1, 1, 0),
        (3, day(0), 1, 2, 90),
        (4, day(1), 1, 2, 90),
    ]
    scored_df = stockouts.stockout_risk(
        tables(spark, inventory_snapshots=snapshots), day(0), day(0)
    )
    risk = dict(collect_rows(scored_df.select("product_id", "risk")))
    assert 1 > risk[1] > risk[2] > 0


def test_store_segments_converge_on_category_mix(spark, data_dir):
    category_mixes = defaultdict(Counter)
    for store_id, _, category, _, _, revenue in run_duckdb(VALID_SALES_SQL, data_dir)[
        1
    ]:
        if category is not None:
            category_mixes[store_id][category] += revenue
    categories = {category for mix in category_mixes.values() for category in mix}
    features = {
        store: np.array([float(mix[c] / mix.total()) for c in categories])
        for store, mix in category_mixes.items()
    }

    result = queries.store_segments(spark, data_dir).collect()
    members = {
        row.segment_id: [r.store_id for r in result if r.segment_id == row.segment_id]
        for row in result
    }
    centroids = {
        segment: np.mean([features[store] for store in stores], axis=0)
        for segment, stores in members.items()
    }
    assert {row.store_id: row.revenue for row in result} == {
        store: mix.total() for store, mix in category_mixes.items()
    }
    assert len(members) == 4 and all(
        segment == min(stores) for segment, stores in members.items()
    )
    for row in result:
        distances = {
            segment: np.linalg.norm(features[row.store_id] - centroid)
            for segment, centroid in centroids.items()
        }
        assert row.distance == pytest.approx(distances[row.segment_id], abs=1e-10)
        assert row.distance <= min(distances.values()) + 1e-10


def test_elasticity_recovers_known_slope_controlling_for_store_product_fixed_effects(
    spark,
):
    demand_curve = [("10", 16), ("20", 4), ("40", 1)]
    sales = [
        (day(n), store, 1, units * store, price)
        for store in (1, 2)
        for n, (price, units) in enumerate(demand_curve)
    ]
    sales += [
        (day(0), 1, 4, 3, "0.10"),
        (day(1), 1, 4, 7, "0.10"),
        (day(0), 1, 5, 1, "99"),
    ]
    dataset = tables(
        spark,
        **{**SAMPLE, "store_sales": [(n, *sale, None) for n, sale in enumerate(sales)]},
    )
    assert_same_rows(
        collect_rows(elasticity.price_elasticity(dataset)),
        [("Hats", 6, 2, -2.0), ("Shoes", 3, 2, None)],
    )


def test_recommendations_match_brute_force(spark, medium_dir):
    segment_by_store = dict(
        collect_rows(
            queries.store_segments(spark, medium_dir).select("store_id", "segment_id")
        )
    )
    assortment_sql = "SELECT store_id, product_id FROM store_sales UNION SELECT store_id, product_id FROM inventory_snapshots"
    existing_assortment = set(run_duckdb(assortment_sql, medium_dir)[1])
    segment_product_revenue = defaultdict(Counter)
    store_revenue = Counter()
    for store_id, product_id, _, _, sale_dt, revenue in set(
        run_duckdb(VALID_SALES_SQL, medium_dir)[1]
    ):
        if sale_dt and sale_dt > day(-56, date(2026, 3, 31)):
            segment_product_revenue[segment_by_store[store_id], product_id][
                store_id
            ] += revenue
            store_revenue[store_id] += revenue

    def compute_smoothed_share(peer_revenue):
        return (
            float(peer_revenue.total())
            / float(sum(store_revenue[peer] for peer in peer_revenue))
            * len(peer_revenue)
            / (len(peer_revenue) + 1)
        )

    expected = []
    for store_id in store_revenue:
        candidates = sorted(
            (-compute_smoothed_share(peer_revenue), product_id)
            for (
                segment_id,
                product_id,
            ), peer_revenue in segment_product_revenue.items()
            if segment_id == segment_by_store[store_id]
            and len(peer_revenue) >= 2
            and (store_id, product_id) not in existing_assortment
        )
        expected += [
            (store_id, rank, product_id)
            for rank, (_, product_id) in enumerate(candidates[:5], 1)
        ]
    result = assortment.assortment_recommendations(
        read_extracts(spark, medium_dir), date(2026, 3, 31), per_store=5
    )
    assert len(expected) > 100
    assert_same_rows(
        collect_rows(result.select("store_id", "suggestion_rank", "product_id")),
        expected,
    )


def test_recommendations_skip_stocked_products_and_ignore_invalid_rows(spark):
    store_products = [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 1),
        (2, 2),
        (2, 3),
        (3, 1),
        (1, 99),
        (2, 99),
        (None, 1),
    ] * 4
    sales = [
        (n, day(0), *store_product, 1, "10", None)
        for n, store_product in enumerate(store_products)
    ]
    sales += [
        sales[1],
        (98, "2062-01-01", 1, 1, 1, "10", None),
        (99, None, 1, 2, None, None, None),
    ]
    dataset = tables(
        spark,
        **{
            **SAMPLE,
            "store_sales": sales,
            "inventory_snapshots": [(1, day(0), 3, 3, 5)],
        },
    )
    result = assortment.assortment_recommendations(dataset, day(0)).select(
        "store_id", "sku", "peer_stores", "peer_share_pct"
    )
    assert_same_rows(collect_rows(result), [(3, "A-2", 2, 22.2222)])


def test_recommendations_include_low_volume_last_day(spark):
    high_volume_sales = [(day(0), store, 1) for store in (1, 2, 3)] * 50
    sales = [
        (n, *sale, 1, "10", None)
        for n, sale in enumerate([*high_volume_sales, (day(1), 1, 2), (day(1), 2, 2)])
    ]
    result = assortment.assortment_recommendations(
        tables(spark, **{**SAMPLE, "store_sales": sales}), day(1)
    )
    assert collect_rows(result.select("store_id", "sku")) == [(3, "A-2")]


def test_promo_effect_is_recovered_despite_seasonality_markdown_overlap_and_stockouts(
    spark,
):
    promos = {
        1: (range(20, 40), 0.8, 1.5),
        2: (range(30, 40), 0.8, 1.5),
        3: (range(80, 90), 0.9, 1.0),
    }
    sales = []
    snapshots = []
    incremental_revenue = Counter()
    incremental_profit = Counter()
    for store, product, offset in (
        (s, p, d) for s in (1, 2) for p in (1, 2, 3, 4) for d in range(100)
    ):
        marked_down = product == 1 and offset >= 70
        price, units = (50, 40) if marked_down else (100, 20)
        units *= store * (3 if 20 <= offset < 50 else 1)
        out_of_stock = (store, product) == (1, 1) and offset % 10 < 3
        snapshots.append(
            (len(snapshots), day(offset), store, product, 0 if out_of_stock else 999)
        )
        active_promo_ids = [
            n
            for n, (days, _, _) in promos.items()
            if product in (1, 2) and offset in days
        ]
        if not out_of_stock and not active_promo_ids:
            sales.append((len(sales), day(offset), store, product, units, price, None))
        for promo_id in [] if out_of_stock else active_promo_ids:
            _, price_factor, lift = promos[promo_id]
            baseline_units = units // len(active_promo_ids)
            sales.append(
                (
                    len(sales),
                    day(offset),
                    store,
                    product,
                    int(baseline_units * lift),
                    round(price * price_factor),
                    promo_id,
                )
            )
            incremental_revenue[promo_id] += (
                baseline_units * price * (lift * price_factor - 1)
            )
            incremental_profit[promo_id] += baseline_units * (
                price * (lift * price_factor - 1) - (lift - 1) * {1: 4, 2: 5}[product]
            )
    invalid_sales = [
        *sales[:50],
        (-1, None, 1, 1, 5, "1", 1),
        (-2, day(25), 1, 1, -9, "1", 1),
        (-3, day(25), 1, 99, 9, "1", 1),
        (-4, day(35), 1, 2, 1, "800000", 1),
    ]
    dataset = tables(
        spark,
        products=SAMPLE["products"],
        promotions=[
            (
                promo_id,
                "Sale",
                day(days[0]),
                day(days[-1]),
                round(100 - 100 * price_factor),
            )
            for promo_id, (days, price_factor, _) in promos.items()
        ],
        store_sales=sales + invalid_sales,
        inventory_snapshots=snapshots,
    )

    result = promo_effect.promo_incremental_effect(dataset).collect()
    assert {row.promo_id: row.lift_pct for row in result} == pytest.approx(
        {1: 50, 2: 50, 3: 0}, abs=1
    )
    # The price outlier is dropped, but valid rows from the same day are kept. Only stockout days are excluded.
    assert {
        row.promo_id: (row.mistyped_rows, row.excluded_days, row.measured_pct)
        for row in result
    } == {
        1: (1, 4.5, 92.5),
        2: (0, 1.5, 92.5),
        3: (0, 3, 92.5),
    }
    assert {
        row.promo_id: float(row.incremental_revenue) for row in result
    } == pytest.approx(incremental_revenue, rel=0.05)
    assert {
        row.promo_id: float(row.incremental_profit) for row in result
    } == pytest.approx(incremental_profit, rel=0.05)


def test_discount_correlates_with_lift_in_sample_data(spark, medium_dir):
    effects_df = queries.promo_incremental_effect(spark, medium_dir)
    result = effects_df.where("discount_pct BETWEEN 0 AND 100 AND units_sold > 200")
    assert result.count() > 30
    assert result.selectExpr("corr(discount_pct, lift_pct)").first()[0] > 0.5


def test_every_promotion_has_a_row_with_finite_or_null_effects(spark, awkward_dir):
    dataset = read_extracts(spark, awkward_dir)
    dataset = dataset.replacing(
        PROMOTIONS,
        dataset.promotions.union(
            tables(spark, promotions=[(-1, None, None, None, None)]).promotions
        ),
    )
    result = promo_effect.promo_incremental_effect(dataset).collect()
    assert len(result) == dataset.promotions.count()
    measured = [row for row in result if row.baseline_units is not None]
    assert measured and all(
        isfinite(row.baseline_units) and 0 < row.measured_pct <= 100 for row in measured
    )
    assert all(
        row.measured_pct == 0 and row.incremental_revenue is None
        for row in result
        if row not in measured
    )
