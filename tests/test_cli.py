import csv
from pathlib import Path

import pytest

from tests.sample import SAMPLE, sample_with
from tests.support import collect_formatted_rows, collect_rows, write_extracts
from tillbook.cli import all_queries, main
from tillbook.model import ALL_TABLES, SALES, STORES, make_staging_table
from tillbook.plans import maintenance
from tillbook.reports import queries as reports


def write_csv_file(path: Path, table, rows) -> str:
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([table.columns, *rows])
    return str(path)


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_extracts(tmp_path / "extracts", **SAMPLE)


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in all_queries())


def test_passes_options_to_query_and_writes_output(spark, data_dir, tmp_path):
    output = str(tmp_path / "out")
    date_args = ["--date-from", "2024-03-01", "--date-to", "2024-03-31"]
    main(["store_category_profit", data_dir, *date_args, "--output", output])
    assert collect_formatted_rows(spark.read.parquet(output)) == [
        (1, "Aria", "Hats", 1, "10.00", "6.00")
    ]


def test_writes_csv_output(spark, data_dir, tmp_path):
    output = str(tmp_path / "out.csv")
    main(["oversold_stock", data_dir, "--output", output])
    assert collect_rows(spark.read.csv(output, header=True)) == [
        ("2024-01-31", "1", "1", "9", "8")
    ]


def test_warehouse_can_be_loaded_refreshed_and_queried(data_dir, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    main(
        [
            "reload_tables",
            data_dir,
            "--warehouse-dir",
            warehouse_dir,
            "--profile",
            "lite",
        ]
    )
    main(["refresh_rollup", warehouse_dir])
    capsys.readouterr()
    main(["sql", warehouse_dir, "SELECT sum(revenue) FROM mv_monthly_sales"])
    assert "350.01" in capsys.readouterr().out


def test_warehouse_can_be_loaded_and_maintained_from_csv_only(
    spark, warehouse, tmp_path
):
    warehouse_dir = warehouse.location.path
    rows_by_table = sample_with(
        store_sales=[(11, "2024-03-01", 9, 1, 1, "10.00", None)]
    )
    for table in ALL_TABLES:
        write_csv_file(tmp_path / f"{table.name}.csv", table, rows_by_table[table.name])
    assert collect_rows(maintenance.load_csv(spark, warehouse_dir, str(tmp_path))) == [
        ("store_sales", 11, "parent")
    ]
    assert collect_rows(
        maintenance.sql(
            spark, warehouse_dir, "SELECT store_id FROM quarantine_store_sales"
        )
    ) == [(9,)]

    store_csv = write_csv_file(
        tmp_path / "shop.csv",
        make_staging_table(STORES, "lines"),
        [(1, 1, "Quay, East", "Dale", "S", "mall")],
    )
    sale_csv = write_csv_file(
        tmp_path / "sale.csv",
        make_staging_table(SALES, "lines"),
        [(1, 1, "2024-03-02", 5, 1, 2, 7.5, None)],
    )
    main(["insert_csv", warehouse_dir, "stores", store_csv])
    main(["insert_csv", warehouse_dir, "store_sales", sale_csv])
    assert ("Dale", 1, "15.00", "15.00") in collect_formatted_rows(
        reports.city_avg_receipt(spark, warehouse_dir)
    )

    assert maintenance.unused_folders(spark, warehouse_dir).isEmpty()
    maintenance.recluster(spark, warehouse_dir)
    assert len(warehouse.table(SALES.name).version().folders) == 1
    assert maintenance.unused_folders(spark, warehouse_dir).count() == 4
    assert collect_rows(
        maintenance.insert_csv(spark, warehouse_dir, SALES, sale_csv)
    ) == [(1, 1, "appended", 11)]
    assert warehouse.tables().sales.count() == 11


# These sales rows are synthetic and deliberately invalid.
@pytest.mark.parametrize(
    "sale, complaint",
    [
        ((11, "2024-03-01", 1, 1, "many", "10.00", None), "store_sales.csv"),
        (
            (10, "2024-03-01", 1, 1, 2, "10.00", 1),
            "store_sales has 2 different rows with sale_id 10",
        ),
    ],
)
def test_invalid_csv_record_aborts_load_before_any_table_changes(
    spark, warehouse, tmp_path, sale, complaint
):
    rows_by_table = sample_with(store_sales=[sale])
    for table in ALL_TABLES:
        write_csv_file(tmp_path / f"{table.name}.csv", table, rows_by_table[table.name])
    with pytest.raises(Exception, match=complaint):
        maintenance.load_csv(spark, warehouse.location.path, str(tmp_path))
    assert warehouse.contents() == []


def test_stored_sketches_support_month_range_queries(
    spark, data_dir, warehouse, tmp_path
):
    warehouse_dir = warehouse.location.path
    output = str(tmp_path / "out")
    main(["approx_products_sold", data_dir, "--warehouse-dir", warehouse_dir])
    main(
        [
            "products_sold_between",
            warehouse_dir,
            "2024-02-01",
            "2024-03-01",
            "--output",
            output,
        ]
    )
    assert sorted(collect_rows(spark.read.parquet(output))) == [
        ("Aria", 5, 5),
        ("Brill", 2, 1),
    ]


def test_unknown_profile_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["check_unique", "anywhere", "--profile", "strict"])
    assert "choose from full, lite" in capsys.readouterr().err
