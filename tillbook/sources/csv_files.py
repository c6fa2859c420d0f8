"""CSV I/O in database export format: a header, doubled quotes, empty fields for nulls and "" for empty strings."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.types import DecimalType, StructField, StructType

from tillbook.model import TEXT, Field, Table

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_path(csv_dir: str, table: Table) -> str:
    """Return the path of the table's CSV file or directory."""
    return f"{csv_dir}/{table.name}.csv"


def write_csv(rows: DataFrame, path: str) -> None:
    """Write `rows` to a new directory of CSV files."""
    rows.write.options(**_CSV_OPTIONS, lineSep="\n").csv(path)


def read_csv(
    spark: SparkSession, path: str, table: Table, line_end: str = "\n"
) -> DataFrame:
    """Read a CSV file or directory using the table's schema.

    Reading fails on a header mismatch, a record with the wrong number of fields, or a value that
    cannot be cast losslessly to its column type.
    """
    # Spark would drop the comma in '1,50' and round '1.505', so decimals are read as strings and validated.
    decimal_fields = [
        field for field in table.fields if isinstance(field.type, DecimalType)
    ]
    schema = StructType(
        [
            StructField(f.name, TEXT if f in decimal_fields else f.type)
            for f in table.fields
        ]
    )
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        lineSep=line_end,
        mode="FAILFAST",
        enforceSchema=False,
        enableDateTimeParsingFallback=False,
        # Only string columns can contain line breaks. Files without string columns stay splittable.
        multiLine=any(field.type == TEXT for field in table.fields),
        # Empty fields are always null. A sentinel that appears in no file keeps "" from being read as null too.
        nullValue=uuid4().hex,
    )
    return reader.csv(path).withColumns(
        {field.name: _cast_decimal_strict(table, field) for field in decimal_fields}
    )


def _cast_decimal_strict(table: Table, field: Field) -> Column:
    raw_value = col(field.name)
    integer_digits = field.type.precision - field.type.scale
    scale = field.type.scale
    is_valid = raw_value.rlike(
        rf"\A[+-]?0*[0-9]{{1,{integer_digits}}}([.][0-9]{{1,{scale}}}0*)?\z"
    )
    error_message = concat(
        lit(f"{table.name}.{field.name} is not a {field.type.simpleString()}: "),
        raw_value,
    )
    return when(~is_valid, raise_error(error_message)).otherwise(
        raw_value.cast(field.type)
    )
