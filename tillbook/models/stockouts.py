"""Predict the risk of a stockout within a week for in-stock store-product pairs.

The model is a logistic regression on stock level, recent sales rate and historical stockout frequency.
Features are log-transformed and quantized to steps of 0.25, so a single pass aggregates the full history
into a small table of weighted examples for the solver to iterate over.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    first,
    greatest,
    lag,
    lit,
    ln,
    rint,
)

from tillbook.functions.dates import date_literal, in_date_range
from tillbook.model import STORE_PRODUCT_KEY, Tables
from tillbook.operators.shelves import shelf_window, shelf_days, stock_ledger
from tillbook.sources.scratch import materialize

HORIZON_DAYS = 7

# Lookback for the sales rate, counting only days with a sale or a snapshot.
_RATE_LOOKBACK_DAYS = 28
_FEATURES = ("log_stock", "log_daily_units", "log_out_share")

# Two pseudo-observations of weight 1: a fast seller with one unit left stocks out, and a well-stocked slow
# seller does not. They keep the model well defined when the history is empty or has only one class.
_PRIOR_ROWS_SQL = "VALUES (0D, 1D, -1D, true, 1L), (4D, -1D, -4D, false, 1L)"


def stockout_risk(t: Tables, date_from: date, date_to: date) -> DataFrame:
    """Predict `risk` for each in-stock snapshot in the date range that is followed by another within a week.

    The `ran_out` label is true if any of those later snapshots shows no stock. To avoid leakage, the model trains
    only on snapshots whose horizon ended before `date_from`, and features use no data from after the snapshot.
    """
    examples = materialize(_build_labeled_examples(t))
    model = _fit_model(
        examples.where(
            col("snapshot_dt") < date_literal(date_from - timedelta(HORIZON_DAYS))
        )
    )
    terms = (
        col(feature) * float(weight)
        for feature, weight in zip(_FEATURES, model.coefficients)
    )
    risk = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    scoring_examples = examples.where(in_date_range("snapshot_dt", date_from, date_to))
    return scoring_examples.select(
        "snapshot_dt", *STORE_PRODUCT_KEY, "stock_qty", "ran_out", risk.alias("risk")
    )


def _build_labeled_examples(t: Tables) -> DataFrame:
    cumulative_window = shelf_window().rowsBetween(Window.unboundedPreceding, 0)
    # Only the SQL API supports a range frame in days over a date, which lets this window reuse the others' sort.
    horizon_window_sql = f"PARTITION BY {', '.join(STORE_PRODUCT_KEY)} ORDER BY day RANGE BETWEEN 1 FOLLOWING AND {HORIZON_DAYS} FOLLOWING"

    def lag_or_first(column: str) -> Column:
        return coalesce(
            lag(column, _RATE_LOOKBACK_DAYS).over(shelf_window()),
            first(column).over(cumulative_window),
        )

    recent_units = greatest(col("sold_before") - lag_or_first("sold_before"), lit(0))
    recent_days = datediff("day", lag_or_first("day"))
    stockout_days = count_if(col("stock_qty") <= 0).over(cumulative_window)
    snapshot_days = count("stock_qty").over(cumulative_window)
    # Additive smoothing shrinks pairs with little history towards one unit a day and a 5% stockout rate.
    features = (
        col("stock_qty"),
        (recent_units + 1) / (recent_days + 1),
        (stockout_days + 0.5) / (snapshot_days + 10),
    )
    examples = stock_ledger(shelf_days(t)).select(
        col("day").alias("snapshot_dt"),
        *STORE_PRODUCT_KEY,
        "stock_qty",
        expr(f"min(stock_qty) OVER ({horizon_window_sql}) <= 0 AS ran_out"),
        *(
            _quantized_log(feature).alias(name)
            for name, feature in zip(_FEATURES, features)
        ),
    )
    return examples.where("stock_qty > 0 AND ran_out IS NOT NULL")


def _quantized_log(value: Column) -> Column:
    return rint(4 * ln(value)) / 4


def _fit_model(examples: DataFrame) -> LogisticRegressionModel:
    weighted_examples = (
        examples.groupBy(*_FEATURES, "ran_out")
        .count()
        .union(examples.sparkSession.sql(_PRIOR_ROWS_SQL))
    )
    # Sort to make the summation order deterministic, so the same history always gives the same model.
    sorted_examples = materialize(weighted_examples).orderBy(weighted_examples.columns)
    features = array_to_vector(array(*_FEATURES)).alias("features")
    training = sorted_examples.select(
        features, col("ran_out").cast("double").alias("label"), "count"
    )
    return LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5).fit(training)
