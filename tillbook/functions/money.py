"""Exact monetary arithmetic: sums of quantity times price, and division without double rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

MONEY_TYPE = "decimal(38,2)"

_OPERAND_TYPE = "decimal(32,2)"


def cents_sql(price: str) -> str:
    """Build SQL that converts a price to integer cents. Exact for up to 15 digits; prices have 12."""
    return f"CAST(rint(CAST({price} AS DOUBLE) * 100) AS BIGINT)"


def sum_amount_sql(qty: str, price: str) -> str:
    """Build SQL equivalent to `sum(qty * price)` cast to `MONEY_TYPE`, including its null handling.

    Spark sums decimals with precision above 18 as Java objects, which doubles a report's runtime. To avoid
    this, each amount is computed in cents and split into three base-1,000,000 integers, which are summed
    separately and recombined once per group. No partial sum can overflow if the group has fewer than nine
    trillion rows and its total quantity fits in a bigint.
    """
    cents = cents_sql(price)
    low = f"({qty} * ({cents} % 1000000))"
    high = f"({qty} * ({cents} div 1000000) + {low} div 1000000)"
    return (
        f"CAST(sum({high} div 1000000) * 10000000000BD + sum({high} % 1000000) * 10000BD"
        f" + sum({low} % 1000000) * 0.01BD AS {MONEY_TYPE})"
    )


def sum_amount(qty: str, price: str) -> Column:
    """Return the aggregate `sum(qty * price)`, given SQL expressions for an integer quantity and a price."""
    return expr(sum_amount_sql(qty, price))


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the exact quotient rounded to two decimals (half away from zero), or null if the denominator is zero.

    Spark rounds high-precision decimal division to six places, so rounding again would turn 12.3449999
    into 12.35. Subtracting the remainder first truncates the quotient to three places.
    """
    dividend = numerator.cast(_OPERAND_TYPE)
    divisor = when(denominator != 0, denominator.cast(_OPERAND_TYPE))
    remainder = dividend % (divisor * Decimal("0.001"))
    return F.round((dividend - remainder) / divisor, 2).cast(MONEY_TYPE)


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, with the same rounding as `ratio`."""
    return ratio(part * 100, total)


def margin_pct() -> Column:
    """Return the `gross_profit` column as a percentage of the `revenue` column."""
    return percentage(col("gross_profit"), col("revenue"))
