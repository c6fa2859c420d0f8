"""Text normalization for string comparison."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def normalize_text(text: Column | str) -> Column:
    """Normalize text to Unicode NFC, lowercase it and trim spaces. Return null if the result is empty."""

    # Spark has no built-in Unicode normalization. The UDF is nested so executors don't need this package installed.
    @pandas_udf("string")
    def normalize(values: pd.Series) -> pd.Series:
        normalized = values.str.normalize("NFC").str.lower().str.strip(" ")
        return normalized.where(normalized != "")

    return normalize(text)
