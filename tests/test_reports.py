"""Tests for rankings, KPIs and other reports, using hand-calculated expected values."""

from datetime import datetime

import pytest

from tests.compare import assert_rows_equal
from tests.rows import change, listing, trading_date, sale, table
from tillbook.functions.calendar import Calendar
from tillbook.plans import star
from tillbook.plans.costing import UnitCosts
from tillbook.plans.silver import counted, enrich_sales
from tillbook.reports import prices, profitability, rankings, takings
from tillbook.reports.dashboard import Dashboard
from tillbook.reports.scopes import Scope
from tillbook.sinks.stored import MissingTableError
from tillbook.sinks.warehouse import Warehouse

FACT_SCHEMA_DDL = """
    product_fk long, vendor_fk long, store_fk long, date_fk long, sales_quantity int, revenue_net double,
    profit_net double, is_return boolean, is_anomalous_zero_price boolean, is_cost_missing boolean"""
# The last two rows have data quality flags and large profits, so including them by mistake is easy to detect.
FACT_ROWS = [
    (100, 10, 1, 0, 10, 95.0, 45.0, False, False, False),
    (200, 10, 1, 0, 5, 95.0, 15.0, False, False, False),
    (300, 20, 2, 1, 1, 95.0, 65.0, False, False, False),
    (400, 20, 2, 1, 1, 95.0, 5.0, False, False, False),
    (400, 20, 1, 2, 1, 9.5, 0.5, False, False, False),
    (100, 10, 1, 2, 10, 95.0, 45.0, False, False, False),
    (100, 10, 1, 0, 1, 950.0, 500.0, False, True, False),
    (300, 20, 2, 1, 2, 190.0, 100.0, False, False, True),
]


def test_dashboard_error_names_missing_table_when_warehouse_is_not_built(
    spark, output_dir
):
    with pytest.raises(MissingTableError, match="lacks fact_sales"):
        Dashboard(Warehouse(spark, output_dir))


def lines(*sales):
    """Return the enriched sales rows eligible for reporting, using a unit cost of 4 for every product."""
    catalog_df = table("price_catalog", [listing(row["brand"], 4.0) for row in sales])
    return counted(
        enrich_sales(
            table("retail_sales", sales), UnitCosts.of(table("purchases"), catalog_df)
        )
    )


def test_top_n_breaks_ties_by_lowest_key_and_excludes_unlisted_products():
    sales_df = lines(
        *(sale(brand=brand, sales_dollars=10 + brand * 1e-9) for brand in range(15))
    )
    products_df = star.dim_product(
        table("price_catalog", [listing(brand) for brand in range(1, 15)])
    )
    assert [
        row.group_key
        for row in rankings.top_n(sales_df, products_df, "product", "profit").collect()
    ] == [*range(1, 11)]


def test_margin_is_revenue_weighted_and_null_without_revenue():
    sales_df = lines(
        sale(price=5.0),
        sale(quantity=9, price=15.0),
        sale(brand=1, quantity=-1),
        sale(brand=2, price=2.0),
    )
    products_df = star.dim_product(
        table("price_catalog", [listing(brand) for brand in (1, 2, 100)])
    )
    ranking_df = rankings.top_n(sales_df, products_df, "product", "margin").select(
        "group_key", "margin_net_pct"
    )
    assert_rows_equal(
        ranking_df, [(100, 100 * 100 / 140), (2, -100.0), (1, None)], ordered=True
    )


def test_cube_distinguishes_totals_from_null_keys():
    cube_df = profitability.profit_cube(lines(sale(1), sale(None)))
    by_store_df = cube_df.filter("total_mask IN (3, 7)").select(
        "total_mask", "store", "n_lines", "profit_net"
    )
    assert_rows_equal(
        by_store_df, [(3, 1, 1, 6.0), (3, None, 1, 6.0), (7, None, 2, 12.0)]
    )


def test_abc_class_uses_cumulative_share_of_preceding_products():
    sales_df = lines(
        *(
            sale(brand=brand, price=4.0 + profit)
            for brand, profit in enumerate([70, 20, 6, 4, 0, -1])
        )
    )
    expected = [
        (0, 70.0, 1, 0.7, "A"),
        (1, 20.0, 2, 0.9, "A"),
        (2, 6.0, 3, 0.96, "B"),
        (3, 4.0, 4, 1.0, "C"),
    ]
    assert_rows_equal(profitability.abc_classes(sales_df), expected)


def test_vendor_previous_profit_is_null_after_month_without_sales():
    sales_df = lines(
        *(sale(quantity=month, day=trading_date(month, 1)) for month in (1, 2, 4)),
        sale(quantity=2, vendor=20)
    )
    expected = [
        (10, 1, 6, None, 6, 2),
        (10, 2, 12, 6, 18, 1),
        (10, 4, 24, None, 42, 1),
        (20, 1, 12, None, 12, 1),
    ]
    assert_rows_equal(profitability.vendor_monthly_trend(sales_df), expected)


def test_profit_change_splits_into_volume_and_price():
    sales_df = lines(
        sale(quantity=10, day=trading_date(6, 30)),
        sale(quantity=15, price=9.0, day=trading_date(7, 1)),
        sale(brand=200),
    )
    assert_rows_equal(
        profitability.profit_change_bridge(sales_df), [(100, 60, 75, 30, -15, 0)]
    )


def test_rolling_revenue_includes_zero_sales_days():
    sales_df = table(
        "retail_sales",
        [
            sale(day=trading_date(1, 2), tax=1.0),
            sale(day=trading_date(1, 8)),
            sale(day=trading_date(1, 8), tax=None),
        ],
    )
    daily_rows = (
        takings.rolling_revenue(
            sales_df, Calendar(trading_date(1, 1), trading_date(1, 10))
        )
        .orderBy("sales_date")
        .collect()
    )
    assert [row.revenue_7d for row in daily_rows] == [0, 9, 9, 9, 9, 9, 9, 19, 10, 10]
    assert daily_rows[-1].revenue_ytd == daily_rows[-1].revenue_28d == 19


def test_unknown_volume_adds_tax_but_no_litres():
    sales = [
        sale(quantity=4, volume=" 187.5 ", tax=1.0),
        sale(quantity=-1, volume="250"),
        sale(volume="1e3", tax=2.0),
    ]
    assert_rows_equal(
        takings.excise_tax_summary(table("retail_sales", sales)),
        [(1, trading_date(1, 1), 1, 0.5, 3.0, 3, 1)],
    )


def test_one_off_discount_does_not_start_new_price_period():
    price_observations = [
        (1, 10.0),
        (5, 10.0),
        (5, 10.0),
        (5, 7.0),
        (6, 9.0),
        (6, 12.0),
        (9, 10.0),
    ]
    price_periods_df = prices.shelf_price_spells(
        table(
            "retail_sales",
            [
                sale(day=trading_date(1, d), price=price)
                for d, price in price_observations
            ],
        )
    )
    expected = [
        (trading_date(1, 1), trading_date(1, 5), 10.0, 2, None),
        (trading_date(1, 6), trading_date(1, 6), 9.0, 1, 10),
        (trading_date(1, 9), trading_date(1, 9), 10.0, 1, 9),
    ]
    assert_rows_equal(price_periods_df.drop("store", "brand"), expected)


@pytest.mark.parametrize("busy_stores", [(), (1,), (1, 2, 3, 4)])
def test_price_periods_count_duplicates_and_skip_invalid_rows_at_any_sales_volume(
    busy_stores,
):
    price_observations = [
        (1, 10.0),
        (2, 12.0),
        (2, 12.0),
        (2, 10.0),
        (3, 12.0),
        (3, 13.0),
        *((d, 10.0) for d in range(5, 15)),
    ]
    stores = (1, 2, 3, 4)
    sales = [
        sale(store, day=trading_date(1, day), price=price)
        for store in stores + busy_stores * 30
        for day, price in price_observations
    ]
    incomplete_sales = [
        sale(None),
        sale(brand=None),
        sale(day=None),
        sale(price=None),
        sale(quantity=None),
    ]
    free_or_returned_sales = [sale(price=0.0), sale(price=3.0, quantity=-1)]
    expected_periods = [
        (trading_date(1, 1), trading_date(1, 1), 10.0, 1, None),
        (trading_date(1, 2), trading_date(1, 3), 12.0, 2, 10),
        (trading_date(1, 5), trading_date(1, 14), 10, 10, 12),
    ]
    expected = [
        (store, 100, *period) for store in stores for period in expected_periods
    ]
    assert_rows_equal(
        prices.shelf_price_spells(
            table("retail_sales", sales + incomplete_sales + free_or_returned_sales)
        ),
        expected,
    )
    assert_rows_equal(
        prices.shelf_price_spells(
            table("retail_sales", incomplete_sales + free_or_returned_sales)
        ),
        [],
    )


def test_list_price_change_takes_effect_the_next_day():
    changes = [
        change(1, datetime(2016, 1, 2), price=12.0),
        change(2, datetime(2016, 1, 3, 9), deleted=True),
    ]
    sales_df = table(
        "retail_sales", [sale(day=trading_date(1, day)) for day in (2, 3, 4)]
    )
    catalog_df = table("price_catalog", [listing()])
    discounts_df = prices.discount_against_list(
        sales_df, catalog_df, table("catalog_changes", changes)
    )
    assert_rows_equal(discounts_df, [(100, trading_date(1, 1), 2, 1, 22.0, 20.0)])
