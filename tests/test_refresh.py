"""End-to-end tests from CSV exports to the published warehouse and reports, via the Python API and CLI."""

import logging
from pathlib import Path

import pytest
from pyspark.sql.types import StructType
from tests.history import executions, count_scanned_rows
from tests.rows import (
    make_csv_lines,
    listing,
    purchase,
    sale,
    table,
    write_csv,
    write_exports,
)
from tests.shop import SHOP_TABLES
from tillbook import cli
from tillbook.audits.warehouse import run_acceptance_checks, count_table_rows
from tillbook.plans import refresh
from tillbook.plans.star import FACT_TABLE, STAR_TABLES
from tillbook.reports.scopes import Scope
from tillbook.sources.folder import DataFolder

EXPECTED_ROW_COUNTS = [
    ("fact_sales", 7),
    ("dim_product", 4),
    ("dim_vendor", 5),
    ("dim_store", 4),
    ("dim_date", 366),
]
EXPECTED_KPIS = (166.25, 50.25, 1, 1, 1)
FACT_SCHEMA_DDL = """
    inventory_fk string, product_fk long, vendor_fk long, store_fk long, date_fk long, sales_quantity int,
    revenue_gross double, revenue_net double, excise_tax double, total_cost double, profit_gross double,
    profit_net double, is_return boolean, is_anomalous_zero_price boolean, is_cost_missing boolean,
    cost_source string"""


@pytest.fixture(scope="module")
def built_dir(tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("shop")
    assert (
        cli.main(
            [
                "refresh",
                write_exports(warehouse_dir / "exports", **SHOP_TABLES),
                str(warehouse_dir),
            ]
        )
        == 0
    )
    return str(warehouse_dir)


def test_refresh_fails_before_writing_when_an_export_is_missing(
    spark, tmp_path, output_dir
):
    write_csv(tmp_path / "retail_sales.csv", make_csv_lines("retail_sales", [sale()]))
    with pytest.raises(FileNotFoundError, match="purchases.csv"):
        refresh.full_refresh(spark, str(tmp_path), output_dir)
    assert not Path(output_dir).exists()


def test_published_fact_matches_documented_schema_and_supports_data_skipping_by_date(
    spark, medium_dir, output_dir
):
    warehouse = refresh.publish_star(
        DataFolder(spark, medium_dir), output_dir, tables=[FACT_TABLE]
    )
    fact_df = spark.table(f"{warehouse.database}.{FACT_TABLE}")
    assert (
        fact_df.schema.simpleString()
        == StructType.fromDDL(FACT_SCHEMA_DDL).simpleString()
    )

    with executions(spark) as query_executions:
        assert fact_df.filter("date_fk = 100").select("profit_net").collect()
    assert count_scanned_rows(spark, query_executions) < fact_df.count() / 4
