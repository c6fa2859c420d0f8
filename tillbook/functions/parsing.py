"""Strict parsing of strings into dates, integers and decimals.

Spark's casts are too lenient for ingestion: they accept '2026-4' as a date and '1e3' as a price.
"""

from pyspark.sql import Column
from pyspark.sql.functions import trim, when
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType

# Patterns that a value must match after trimming. Year 0000 is not a valid calendar year.
_PATTERNS = {
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    IntegerType: r"[+-]?[0-9]+",
    DecimalType: r"[+-]?[0-9]+([.][0-9]+)?",
}


def _matches_type_pattern(text: Column, data_type: DataType) -> Column:
    return trim(text).rlike(rf"\A{_PATTERNS[type(data_type)]}\z")


def parse(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, returning null if invalid. Extra decimal places round half away from zero."""
    return when(_matches_type_pattern(text, data_type), trim(text).try_cast(data_type))


def parse_error_reason(text: Column, data_type: DataType) -> Column:
    """Return the reason `parse` fails, 'malformed' or 'overflow', or null if the input is valid or null."""
    failed = text.isNotNull() & parse(text, data_type).isNull()
    if isinstance(data_type, DateType):
        return when(failed, "malformed")
    return when(
        failed,
        when(_matches_type_pattern(text, data_type), "overflow").otherwise("malformed"),
    )
