import pytest
from pyspark.errors import AnalysisException

from tests.support import collect_formatted_rows
from tillbook import Tables
from tillbook.model import SALES
from tillbook.session import (
    run_concurrently,
    get_shuffle_partitions,
    scale_shuffle_partitions,
)


@pytest.mark.parametrize("n_bytes, width", [(2**40, 32_768), (100 * 2**40, 200_000)])
def test_shuffle_partitions_scale_with_data_size_unless_configured(
    spark, n_bytes, width
):
    session = spark.newSession()
    scale_shuffle_partitions(session, n_bytes)
    assert get_shuffle_partitions(session) == 8
    session.conf.unset("spark.sql.shuffle.partitions")
    scale_shuffle_partitions(session, n_bytes)
    assert get_shuffle_partitions(session) == width


def test_run_concurrently_raises_error_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]


def test_user_dataframes_are_cast_to_schema_and_require_all_columns(spark):
    input_df = spark.sql("VALUES (1, DATE '2026-01-01', 2, 3, 4L, 9.995, NULL)").toDF(
        *SALES.columns
    )
    sales_df = Tables.of(store_sales=input_df).sales
    assert [column.dataType for column in sales_df.schema] == [
        field.type for field in SALES.fields
    ]
    assert collect_formatted_rows(sales_df) == [
        (1, "2026-01-01", 2, 3, 4, "10.00", None)
    ]
    with pytest.raises(AnalysisException, match="promo_id"):
        Tables.of(store_sales=input_df.drop("promo_id")).sales.count()
