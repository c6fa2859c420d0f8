"""Forecast next week's unit sales by store and product.

Most products sell for a few weeks and then stop, so a four-week mean overestimates demand for inactive
store-product pairs and underestimates it for new ones. The model multiplies a pair's recent weekly rate
by a factor that depends on its state: binned days since the last sale, recent sales volume and age. Each
earlier week of each pair is a training sample. A state's factor is the rate-weighted median ratio of
next-week sales to that rate, which minimizes absolute error.
"""

from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    lit,
)

from tillbook.functions.dates import date_literal
from tillbook.model import STORE_PRODUCT_KEY, Tables
from tillbook.models.history import deduplicate_valid_sales
from tillbook.sources.scratch import materialize

_LOOKBACK_WEEKS = 4
_LOOKBACK_DAYS = 7 * _LOOKBACK_WEEKS

# The features that define a state, most predictive first. Each edge is the inclusive lower bound of a bin.
_FEATURE_BIN_EDGES = {
    "silent_days": (1, 2, 3, 5, 7, 14),
    "recent_lines": (2, 5, 15),
    "age_days": (4, 8, 22, 36, 50, 64, 92, 150),
}
# A state with fewer training samples falls back to the coarser state without its last feature.
_MIN_SAMPLES = 30
# Factors are quantized to zero or integer powers of this base. A few thousand cover every possible ratio.
_FACTOR_STEP = 1.01


def demand_forecast(t: Tables, cutoff: date) -> DataFrame:
    """Forecast the week after `cutoff` for each store-product pair with sales in the 28 days up to it.

    `baseline_qty` is the weekly mean over those days, and `actual_qty` is the units sold in the forecast week.
    Sales after `cutoff` are used only for `actual_qty`, so they cannot leak into the forecast.
    """
    samples = materialize(_build_samples(t.sales, cutoff)).withColumn(
        "states", _encode_states()
    )
    factors = _fit_factors(samples.where("origin < 0"))

    forecasts = samples.where("origin = 0").withColumn("best_factor", lit(1.0))
    for depth in range(len(_FEATURE_BIN_EDGES)):
        # Safe to broadcast: at most one factor per combination of bins, so a few hundred rows.
        forecasts = (
            forecasts.withColumn("state", col("states")[depth])
            .join(broadcast(factors), "state", "left")
            .withColumn("best_factor", coalesce("factor", "best_factor"))
            .drop("factor")
        )
    return forecasts.select(
        *STORE_PRODUCT_KEY,
        (col("recent_units") / _LOOKBACK_WEEKS).alias("baseline_qty"),
        "actual_qty",
        (col("rate") * col("best_factor")).alias("forecast_qty"),
    )


def _build_samples(sales: DataFrame, cutoff: date) -> DataFrame:
    """Build one sample per store, product and `origin` week with sales in its lookback. Week 0 ends on `cutoff`."""
    weekly_sales = (
        deduplicate_valid_sales(
            sales.where(col("sale_dt") <= date_add(date_literal(cutoff), 7))
        )
        .withColumn("day", datediff("sale_dt", date_literal(cutoff)))
        .groupBy(*STORE_PRODUCT_KEY, expr("ceil(day / 7) AS week"))
        .agg(
            expr("sum(qty) AS units"),
            expr("count(*) AS lines"),
            expr("min(day) AS first"),
            expr("max(day) AS last"),
        )
        .withColumn(
            "launch", F.min("first").over(Window.partitionBy(*STORE_PRODUCT_KEY))
        )
    )
    # Each week is the target for the previous origin, and history for its own origin and the next three.
    return (
        weekly_sales.withColumn(
            "origin", expr(f"explode(sequence(week - 1, week + {_LOOKBACK_WEEKS - 1}))")
        )
        .where("origin <= 0")
        .groupBy(*STORE_PRODUCT_KEY, "origin")
        .agg(
            expr("sum(if(week > origin, units, 0)) AS actual_qty"),
            expr("sum(if(week <= origin, units, 0)) AS recent_units"),
            expr("sum(if(week <= origin, lines, 0)) AS recent_lines"),
            expr("7 * origin - max(if(week <= origin, last, NULL)) AS silent_days"),
            expr("7 * origin - min(launch) + 1 AS age_days"),
        )
        .where("recent_units > 0")
        .withColumn(
            "rate",
            expr(f"recent_units / least(greatest(age_days, 7), {_LOOKBACK_DAYS}) * 7"),
        )
    )


def _encode_states() -> Column:
    """Encode a sample's states, coarsest to finest, as an array of integers with two digits per feature."""
    bin_indices = [
        1 + expr(" + ".join(f"int({feature} >= {edge})" for edge in edges))
        for feature, edges in _FEATURE_BIN_EDGES.items()
    ]
    return array(
        *accumulate(bin_indices, lambda state, bin_index: 100 * state + bin_index)
    )


def _fit_factors(samples: DataFrame) -> DataFrame:
    """Fit each state's `factor` from a histogram. Integer weights make the result independent of row order."""
    exponent_sql = f"rint(log({_FACTOR_STEP}, actual_qty / rate))"
    histogram = (
        samples.withColumn("state", explode("states"))
        .groupBy(
            "state",
            expr(
                f"if(actual_qty = 0, 0, pow({_FACTOR_STEP}, {exponent_sql})) AS factor"
            ),
        )
        .agg(
            expr(f"sum(bigint(rate * {_LOOKBACK_DAYS})) AS weight"),
            expr("count(*) AS n_cases"),
        )
    )
    state_window = Window.partitionBy("state")
    at_or_above_median = 2 * F.sum("weight").over(
        state_window.orderBy("factor")
    ) >= F.sum("weight").over(state_window)
    return (
        histogram.withColumn(
            "eligible",
            at_or_above_median & (F.sum("n_cases").over(state_window) >= _MIN_SAMPLES),
        )
        .where("eligible")
        .groupBy("state")
        .agg(F.min("factor").alias("factor"))
    )
