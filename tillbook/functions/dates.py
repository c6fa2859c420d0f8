"""Date expressions. They operate only on dates, so they are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc


def date_literal(day: date | None) -> Column:
    return lit(day.isoformat() if day else None).cast("date")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as `month_dt`."""
    return trunc(day, "month").alias("month_dt")


def in_date_range(day: str, start_date: date | None, end_date: date | None) -> Column:
    """Check whether `day` is within an inclusive date range. Never true if either bound is None."""
    return col(day).between(date_literal(start_date), date_literal(end_date))
