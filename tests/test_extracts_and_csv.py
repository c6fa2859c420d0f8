from random import Random

import pytest

from tests.sample import SAMPLE
from tests.support import (
    collect_formatted_rows,
    assert_same_rows,
    create_df,
    collect_rows,
)
from tillbook.model import PRODUCTS, SALES, STORES
from tillbook.plans.load import import_csv
from tillbook.sources.csv_files import read_csv, write_csv
from tillbook.sources.extracts import SchemaMismatch, read_extract

SALES_HEADER = ",".join(SALES.columns)


def test_schema_verification_reports_all_mismatches(spark, tmp_path):
    stores = create_df(spark, STORES, SAMPLE["stores"]).selectExpr(
        "string(store_id)", "store_name", "region", "format"
    )
    stores.write.parquet(str(tmp_path / "stores.parquet"))
    with pytest.raises(
        SchemaMismatch,
        match="stores .* store_id is string, expected bigint; column city is missing",
    ):
        read_extract(spark, tmp_path, STORES, verify=True)


@pytest.mark.parametrize("verify", [True, False])
def test_read_extract_handles_reordered_columns_extra_columns_and_date_partitions(
    spark, tmp_path, verify
):
    sales = create_df(spark, SALES, SAMPLE["store_sales"])
    reordered_df = sales.selectExpr("'till 1' AS till", *reversed(SALES.columns))
    reordered_df.write.parquet(
        str(tmp_path / "store_sales.parquet"), partitionBy="sale_dt"
    )
    assert_same_rows(
        collect_rows(read_extract(spark, tmp_path, SALES, verify)), collect_rows(sales)
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Synthetic, deliberately corrupted text.
    fragments = [
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\\N",
        "null",
    ]
    fragments += ["\0", "\ufeff", "\u2028", "я", "👗"]
    rng = Random(1)
    texts = [None, "", "x" * 70_000, ",".join(PRODUCTS.columns), *fragments]
    texts += ["".join(rng.choices(fragments, k=rng.randint(2, 5))) for _ in range(1000)]
    costs = [None, "-0.01", "9999999999.99"]
    rows = [
        (n, text, *rng.choices(texts[:40], k=3), rng.choice(costs))
        for n, text in enumerate(texts)
    ]
    products = create_df(spark, PRODUCTS, rows)
    write_csv(products, str(tmp_path / "csv"))
    assert_same_rows(
        collect_rows(read_csv(spark, str(tmp_path / "csv"), PRODUCTS)),
        collect_rows(products),
    )


def test_csv_round_trip_preserves_boundary_values(spark, tmp_path):
    rows = [
        (-(2**63), "0001-01-01", 0, 0, -(2**31), "-9999999999.99", 0),
        (2**63 - 1, "9999-12-31", 0, 0, 2**31 - 1, "0", 0),
        (1, "1582-10-10", None, None, None, None, None),
        (None,) * 7,
    ]
    sales = create_df(spark, SALES, rows)
    write_csv(sales, str(tmp_path / "csv"))
    assert_same_rows(
        collect_rows(read_csv(spark, str(tmp_path / "csv"), SALES)), collect_rows(sales)
    )


def test_read_csv_supports_crlf_line_endings(spark, tmp_path):
    (tmp_path / "stores.csv").write_bytes(
        f'{",".join(STORES.columns)}\r\n1,"a\r\nb",,"",mall\r\n'.encode()
    )
    assert collect_rows(read_csv(spark, str(tmp_path), STORES, line_end="\r\n")) == [
        (1, "a\r\nb", None, "", "mall")
    ]


# The malformed records are synthetic test data.
@pytest.mark.parametrize(
    "text",
    [
        f"{SALES_HEADER}\n2,2026-02-30,1,1,1,1.00,",
        f"{SALES_HEADER}\n2,2026-2-3,1,1,1,1.00,",
        f"{SALES_HEADER}\n2,2026-02-03,1,1,2147483648,1.00,",
        f"{SALES_HEADER}\n2,2026-02-03,1,1,1.5,1.00,",
        f"{SALES_HEADER}\n2,2026-02-03,1,1,1,1.005,",
        f'{SALES_HEADER}\n2,2026-02-03,1,1,1,"1,50",',
        f"{SALES_HEADER}\n2,2026-02-03,1,1,1,10000000000,",
        f"{SALES_HEADER}\n2,2026-02-03,1,1,1,1.00",
        f"{SALES_HEADER}\n2,2026-02-03,1,1,1,1.00,,",
        "sale_id,sale_dt,product_id,store_id,qty,sale_price,promo_id\n2,2026-02-03,1,1,1,1.00,",
    ],
)
def test_malformed_record_fails_import_and_leaves_table_unchanged(
    spark, warehouse, tmp_path, text
):
    sales_table = warehouse.table(SALES.name)
    sales_table.replace(create_df(spark, SALES, SAMPLE["store_sales"][:1]))
    (tmp_path / "store_sales.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE|USER_RAISED_EXCEPTION"):
        import_csv(str(tmp_path), warehouse, [SALES])
    assert collect_formatted_rows(sales_table.read()) == SAMPLE["store_sales"][:1]
