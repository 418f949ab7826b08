"""Test unit costs, silver-layer sales and the star schema against hand-calculated values."""

from datetime import date

from tests.compare import assert_rows_equal
from tests.rows import listing, trading_date, purchase, sale, stock, table
from tests.shop import SHOP_TABLES
from tillbook.functions.calendar import Calendar
from tillbook.functions.measures import sum_columns
from tillbook.plans import costing, silver, star
from tillbook.plans.costing import UnitCosts
from tillbook.sources.folder import DataFolder


def costs(purchases=SHOP_TABLES["purchases"], catalog=SHOP_TABLES["price_catalog"]):
    return UnitCosts.of(table("purchases", purchases), table("price_catalog", catalog))


def make_enriched_sales(*sales):
    return silver.enrich_sales(table("retail_sales", sales), costs())


def test_flags_are_null_when_inputs_are_inconclusive():
    cases = [
        (1, 10.0),
        (-1, 10.0),
        (2, 0.0),
        (-1, 0.0),
        (0, 0.0),
        (1, None),
        (None, 0.0),
        (None, 10.0),
    ]
    flagged_rows = silver.flag_sales(
        table("retail_sales", [sale(quantity=n, price=price) for n, price in cases])
    ).collect()
    assert [row.is_return for row in flagged_rows] == [
        False,
        True,
        False,
        True,
        False,
        False,
        None,
        None,
    ]
    assert [row.is_anomalous_zero_price for row in flagged_rows] == [
        False,
        False,
        True,
        False,
        False,
        None,
        None,
        False,
    ]


def test_purchase_cost_is_quantity_weighted_and_treats_null_price_as_zero():
    priced = [
        (100, 10, 6.0),
        (100, 5, 9.0),
        (100, -3, 99.0),
        (200, 1, 8.0),
        (400, 0, 5.0),
    ]
    unpriced = [(200, 3, None), (300, 2, None)]
    purchases = [purchase(1, *line) for line in priced + unpriced] + [
        purchase(inventory_id="None")
    ]
    expected = [("1_TOWN_100", 15, 7.0), ("1_TOWN_200", 4, 2.0), ("1_TOWN_300", 2, 0.0)]
    assert_rows_equal(costing.purchase_cost(table("purchases", purchases)), expected)


def test_catalog_cost_is_unweighted_mean_of_listed_costs():
    catalog = [
        listing(100, 4.0),
        listing(100, 4.0),
        listing(100, 7.0),
        listing(100, None),
        listing(200, None),
    ]
    mean_costs_df = costing.catalog_cost(
        table("price_catalog", [*catalog, listing(None)])
    )
    assert_rows_equal(mean_costs_df, [(100, 4, 5.0), (200, 1, None)])


def test_cost_basis_prefers_purchases_to_the_catalog():
    basis_df = costing.cost_basis(
        table("retail_sales", SHOP_TABLES["retail_sales"]), costs()
    )
    expected = [
        ("1_TOWN_100", 100, 100 / 15, "purchases_avg"),
        ("2_TOWN_200", 200, 20.0, "purchases_avg"),
        ("3_TOWN_300", 300, 3.0, "catalog_brand"),
        ("1_TOWN_400", 400, 7.0, "purchases_avg"),
        ("4_TOWN_500", 500, None, "missing"),
    ]
    assert_rows_equal(basis_df, expected)
    assert_rows_equal(
        costing.cost_source_counts(basis_df),
        [("purchases_avg", 3), ("catalog_brand", 1), ("missing", 1)],
    )


def test_zero_cost_is_not_treated_as_missing():
    basis_df = costing.cost_basis(
        table("retail_sales", [sale()]), costs([purchase(price=0.0)])
    )
    assert_rows_equal(basis_df, [("1_TOWN_100", 100, 0.0, "purchases_avg")])


def test_computes_profit_gross_and_net_of_tax():
    enriched_df = make_enriched_sales(*SHOP_TABLES["retail_sales"])
    expected = [
        (40 / 3, 19.0, 20 / 3, 17 / 3, False),
        (20 / 3, 9.5, 10 / 3, 17 / 6, False),
        (100.0, 142.5, 50.0, 42.5, False),
        (3.0, 4.75, 2.0, 1.75, False),
        (-7.0, -9.5, -3.0, -2.5, False),
        (14.0, 0.0, -14.0, -14.0, False),
        (None, 5.0, None, None, True),
    ]
    assert_rows_equal(
        enriched_df.select(
            "total_cost", "revenue_net", "profit_gross", "profit_net", "is_cost_missing"
        ),
        expected,
    )


def test_cost_join_does_not_fan_out_for_item_with_two_brands():
    enriched_df = make_enriched_sales(
        sale(brand=200, inventory_id="shared"), sale(brand=300, inventory_id=" shared")
    )
    assert_rows_equal(
        enriched_df.select("inventory_id", "cost_unit"),
        [("shared", 22.0), ("shared", 3.0)],
    )


def test_nulls_propagate_only_to_dependent_measures():
    enriched_df = make_enriched_sales(
        sale(3, 300, inventory_id=None), sale(3, 300, tax=None)
    )
    columns = (
        "cost_source",
        "is_cost_missing",
        "revenue_net",
        "profit_gross",
        "profit_net",
    )
    assert_rows_equal(
        enriched_df.select(*columns),
        [(None, None, 10.0, None, None), ("catalog_brand", False, None, 7.0, None)],
    )


def test_preaggregated_costing_matches_line_level_costing(spark, messy_dir):
    data = DataFolder(spark, messy_dir)
    agg_exprs = sum_columns(
        "n_lines", "sales_quantity", "revenue_net", "total_cost", "profit_net"
    )
    totals_df = silver.reportable_totals(
        data.sales, silver.load_unit_costs(data), ["store"]
    )
    lines_df = silver.counted(silver.load_costed_sales(data))
    assert_rows_equal(
        totals_df.groupBy("store", "brand").agg(*agg_exprs),
        lines_df.groupBy("store", "brand").agg(*agg_exprs),
    )


def test_fact_sales_keeps_all_rows_with_null_date_fk_outside_calendar():
    fact_df = star.fact_sales(
        make_enriched_sales(
            sale(),
            sale(),
            sale(9, 900, vendor=None, day=date(2017, 1, 1)),
            sale(day=None),
        )
    )
    expected = [
        (100, 10, 1, 14),
        (100, 10, 1, 14),
        (900, None, 9, None),
        (100, 10, 1, None),
    ]
    assert_rows_equal(
        fact_df.select("product_fk", "vendor_fk", "store_fk", "date_fk"), expected
    )


def test_dim_product_takes_all_attributes_from_first_sorted_listing():
    catalog = [
        listing(description=text, size=size)
        for text, size in (("b", "1L"), ("Z", "2L"), (None, "0L"))
    ]
    products_df = star.dim_product(
        table("price_catalog", [*catalog, listing(None), listing(None)])
    )
    assert_rows_equal(
        products_df.select("brand", "description", "size"),
        [(100, "Z", "2L"), (None, "PNone", "750mL")],
    )


def test_dim_vendor_is_built_from_sales_and_drops_null_keys():
    vendors = [(10, "B"), (10, "A  "), (10, None), (20, "A"), (30, "NULL"), (None, "C")]
    sales_df = table(
        "retail_sales",
        [sale(vendor=vendor_no, vendor_name=name) for vendor_no, name in vendors],
    )
    assert_rows_equal(star.dim_vendor(sales_df), [(10, "A"), (20, "A"), (30, None)])


def test_dim_store_includes_stores_opened_or_closed_mid_year():
    opening_df = table("beg_inv", [stock(1, city="B"), stock(2, city="CLOSED")])
    closing_df = table(
        "end_inv", [stock(1, city="A"), stock(3, city=None), stock(None)]
    )
    assert_rows_equal(
        star.dim_store(opening_df, closing_df),
        [(1, "A"), (2, "CLOSED"), (3, None), (None, "TOWN")],
    )


def test_dim_date_assigns_zero_based_key_to_every_day(spark):
    dates_df = star.dim_date(spark, Calendar(trading_date(3, 31), trading_date(4, 1)))
    sales_df = table(
        "retail_sales",
        [
            sale(day=trading_date(4, 1)),
            sale(day=trading_date(4, 1)),
            sale(day=trading_date(4, 2)),
        ],
    )
    assert_rows_equal(
        star.count_lines_per_day(dates_df, sales_df),
        [
            (0, trading_date(3, 31), 2016, 3, 1, 0),
            (1, trading_date(4, 1), 2016, 4, 2, 2),
        ],
    )
