"""Test that each audit detects a deliberately injected data quality issue."""

import math
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr

from tests.compare import assert_rows_equal
from tests.rows import (
    make_df,
    listing,
    trading_date,
    purchase,
    sale,
    stock,
    table,
    write_data_dir,
)
from tests.shop import SHOP_TABLES
from tillbook.audits import sampling, sources, trading, warehouse
from tillbook.plans import refresh, star
from tillbook.plans.costing import UnitCosts
from tillbook.plans.silver import enrich_sales
from tillbook.sinks.stored import MissingTableError
from tillbook.sources.folder import DataFolder


def sales(*rows):
    return table("retail_sales", rows)


def costs():
    return UnitCosts.of(
        table("purchases", [purchase(brand=200)]), table("price_catalog", [listing()])
    )


def make_costed_sales(*rows):
    return enrich_sales(sales(*rows), costs())


def test_acceptance_checks_report_empty_table_duplicate_keys_and_missing_rows(
    spark, tmp_path, output_dir
):
    data = DataFolder(
        spark,
        write_data_dir(tmp_path, **{**SHOP_TABLES, "retail_sales": [sale(), sale()]}),
    )
    published = refresh.publish_star(data, output_dir)
    assert (
        warehouse.run_acceptance_checks(published, data.sales).filter("passed").count()
        == 15
    )

    vendors_df = make_df("vendor_no long", [(10,), (10,), (None,), (None,)])
    published.publish(
        {"dim_vendor": vendors_df, "dim_store": make_df("store_id long", [])}
    )
    failed_df = warehouse.run_acceptance_checks(published, sales(*[sale()] * 5)).filter(
        "NOT passed"
    )
    expected = [
        ("unique_key", "dim_vendor", 2),
        ("not_empty", "dim_store", 1),
        ("no_orphans", "dim_store", 2),
        ("row_count", "fact_sales", 3),
    ]
    assert_rows_equal(
        failed_df.select("check_name", "table_name", "n_failed"), expected
    )


def test_acceptance_checks_raise_error_listing_missing_tables(
    spark, empty_dir, output_dir
):
    partial_warehouse = refresh.publish_star(
        DataFolder(spark, empty_dir), output_dir, tables=star.STAR_TABLES[:3]
    )
    with pytest.raises(MissingTableError, match="lacks dim_store, dim_date"):
        warehouse.run_acceptance_checks(partial_warehouse, sales())


def test_reconciliation_detects_duplicate_modified_missing_and_extra_rows():
    source_rows = [sale(brand=brand) for brand in (None, 1, 2, 3, 4)]
    drifted_rows = [
        *source_rows[:2],
        source_rows[1],
        sale(brand=2, sales_dollars=10.01),
        sale(brand=3, sales_price=0.0),
    ]
    report_df = warehouse.reconcile_sales(
        sales(*source_rows),
        star.fact_sales(make_costed_sales(*drifted_rows, sale(brand=5))),
    )
    assert_rows_equal(
        report_df.select("brand", "agrees"),
        [(None, True), *((brand, False) for brand in range(1, 6))],
    )


def test_negative_tax_violates_profit_invariant_except_on_returns():
    regular_sales = [sale(tax=tax) for tax in (1.0, -1.0, None)]
    sales_df = make_costed_sales(
        *regular_sales, sale(quantity=-1, tax=-1.0), sale(price=0.0, tax=-1.0)
    )
    assert_rows_equal(warehouse.check_profit_invariant(sales_df), [(1, 4, 1, 1)])


def test_first_matching_exclusion_reason_takes_precedence():
    rows_by_reason = {
        "outside_calendar": sale(price=0.0, day=None),
        "zero_price": sale(brand=900, price=0.0),
        "unknown_flag": sale(price=None),
        "cost_missing": sale(brand=900),
        "no_product": sale(brand=200, vendor=None),
        "no_vendor": sale(vendor=None),
        "ranked": sale(),
    }
    sales_df = sales(
        *({**row, "store": store} for store, row in enumerate(rows_by_reason.values()))
    )
    summary_df = trading.summarize_excluded_revenue(
        sales_df, costs(), table("price_catalog", [listing(), listing()])
    )
    assert_rows_equal(
        summary_df.select("store", "reason", "n_lines"),
        [(store, reason, 1) for store, reason in enumerate(rows_by_reason)],
    )


def test_duplicate_count_uses_cleaned_text_and_distinguishes_null_positions():
    sales_df = sales(
        sale(),
        sale(size=" 750mL"),
        sale(),
        sale(size=None, volume="x"),
        sale(size="x", volume=None),
    )
    assert_rows_equal(
        sources.count_duplicate_rows({"retail_sales": sales_df}),
        [("retail_sales", 5, 3, 1, 3)],
    )


def test_key_conflicts_treat_null_attribute_as_distinct_value():
    catalog_df = table("price_catalog", [listing(), listing(cost=1.0)])
    inventory_df = table("beg_inv", [stock(), stock(city=None)])
    conflicts_df = sources.find_key_conflicts(
        catalog_df, sales(sale(), sale(vendor_name="V10 ")), inventory_df
    )
    assert_rows_equal(conflicts_df, [("dim_store", 1, 2, 2)])


def test_amount_check_has_half_cent_tolerance():
    mismatches_df = sources.find_amount_mismatches(
        sales(sale(sales_dollars=10.004)), table("purchases", [purchase(dollars=5.99)])
    )
    assert_rows_equal(
        mismatches_df, [("purchases", 1, 100, trading_date(1, 10), 1, 6.0, 5.99, -0.01)]
    )


def test_duplicate_listings_fuzzy_match_descriptions_within_same_size():
    products = [
        ("Old  Rosé", "1L"),
        ("old rosé ", "1l"),
        ("Old Rose", "1L"),
        ("Old Rosé", "2L"),
    ]
    products += [("None", "1L"), (" ", "1L")] * 2
    catalog_df = table(
        "price_catalog",
        [
            listing(brand, description=name, size=size)
            for brand, (name, size) in enumerate(products)
        ],
    )
    assert_rows_equal(
        sources.find_duplicate_listings(catalog_df), [(0, 1, 0), (0, 2, 1), (1, 2, 1)]
    )


def test_reporting_gaps_ignore_days_without_sales_in_any_store():
    days_by_store = {1: (1, 2, 4, 5, 6), 2: (2, 6), None: (3,)}
    gaps_df = trading.find_reporting_gaps(
        sales(
            *(
                sale(store, day=trading_date(1, day))
                for store in days_by_store
                for day in days_by_store[store]
            )
        )
    )
    assert_rows_equal(gaps_df, [(2, trading_date(1, 2), trading_date(1, 6), 2)])


def test_daily_outliers_use_same_weekday_baseline():
    friday_sales = [
        sale(quantity=n, day=trading_date(1, 1) + timedelta(weeks=week))
        for week, n in enumerate([90, 9, 10, 10, 11, 12])
    ]
    assert_rows_equal(
        trading.find_daily_outliers(
            sales(*friday_sales, sale(quantity=90, day=trading_date(1, 2)))
        ),
        [(1, trading_date(1, 1), 90, 10.5, 1.0)],
    )


def test_returns_match_latest_prior_sale_at_same_price():
    sale_rows = [sale(day=trading_date(1, day)) for day in (3, 5, 9)]
    return_cases = [
        (trading_date(1, 2), 10.0),
        (trading_date(1, 5), 10.0),
        (trading_date(1, 8), 10.0),
        (trading_date(1, 8), 10.0),
        (trading_date(1, 8), 9.0),
        (None, 10.0),
    ]
    return_rows = [
        sale(quantity=-1, price=price, day=day) for day, price in return_cases
    ]
    matches_df = trading.match_returns_to_sales(sales(*sale_rows, *return_rows))
    expected = [
        (*case, days) for case, days in zip(return_cases, [None, 0, 3, 3, None, None])
    ]
    assert_rows_equal(
        matches_df.select("return_date", "sales_price", "days_since_sale"), expected
    )


def test_sample_is_subset_of_population_with_correct_sizes_and_weights(
    spark, messy_dir
):
    sales_df = DataFolder(spark, messy_dir).sales.filter("store IS NOT NULL")
    sample = sampling.sample_per_store(sales_df, size=80).collect()
    population = Counter(
        sales_df.select(
            "store", "brand", "sales_date", "sales_quantity", "sales_dollars"
        ).collect()
    )
    assert Counter((row.store, *row[3:]) for row in sample) <= population
    for store, n_lines in Counter(line.store for line in population.elements()).items():
        draws = [row for row in sample if row.store == store]
        assert sorted(row.draw_no for row in draws) == list(
            range(1, min(n_lines, 80) + 1)
        )
        assert sum(row.weight for row in draws) == pytest.approx(n_lines)


def test_sample_depends_on_seed_but_not_row_order(spark, messy_dir):
    sales_df = DataFolder(spark, messy_dir).sales
    sample = set(sampling.sample_per_store(sales_df, 10).collect())
    assert (
        set(sampling.sample_per_store(sales_df.repartition(5), 10).collect()) == sample
    )
    assert set(sampling.sample_per_store(sales_df, 10, seed=1).collect()) != sample


def test_sampling_is_uniform_with_duplicate_rows(spark):
    n_stores = 2000
    n_lines = 20
    n_duplicates = 12
    sample_size = 5
    sales_df = spark.range(n_stores * n_lines).selectExpr(
        f"id DIV {n_lines} AS store",
        f"IF(id % {n_lines} < {n_duplicates}, 0, id) AS brand",
        "DATE '2016-01-01' AS sales_date",
        "1 AS sales_quantity",
        "1d AS sales_dollars",
    )
    duplicate_counts_df = (
        sampling.sample_per_store(sales_df, sample_size)
        .groupBy("store")
        .agg(expr("count_if(brand = 0) AS copies"))
    )
    observed = Counter(row.copies for row in duplicate_counts_df.collect())
    for k in range(sample_size + 1):
        n_combinations = math.comb(n_duplicates, k) * math.comb(
            n_lines - n_duplicates, sample_size - k
        )
        expected = n_stores * n_combinations / math.comb(n_lines, sample_size)
        assert abs(observed[k] - expected) < 4 * math.sqrt(expected)
