"""Tests for incremental loads and merges with late-arriving data, replays and interrupted writes."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.compare import assert_rows_equal
from tests.rows import (
    change,
    correction,
    make_df,
    listing,
    trading_date,
    purchase,
    count_rows_on_disk,
    sale,
    table,
)
from tests.stops import stopping_at
from tillbook.operators.upserts import MergeOnReadTable
from tillbook.plans.catalog_feed import CurrentProducts, price_history
from tillbook.plans.corrections import CorrectedSales
from tillbook.plans.costing import UnitCosts
from tillbook.plans.incremental import IncrementalFact
from tillbook.plans.silver import enrich_sales
from tillbook.plans.star import fact_sales

SALES = [
    sale(day=trading_date(1, 15)),
    sale(day=trading_date(1, 15)),
    sale(brand=200, day=trading_date(2, 1)),
    sale(brand=300, day=None),
]
PURCHASES = [
    purchase(price=4.0, day=trading_date(1, 2)),
    purchase(price=8.0, day=trading_date(3, 2)),
    purchase(brand=300, day=None),
]
CATALOG = [listing(100), listing(200)]


def at(day):
    return datetime(2016, 6, day, 12)


def load(output_dir, sales=SALES, purchases=PURCHASES, catalog=CATALOG, through=None):
    target = IncrementalFact(table("price_catalog", catalog), output_dir)
    target.load(table("retail_sales", sales), table("purchases", purchases), through)
    return target.fact


def build_full_fact(sales=SALES, purchases=PURCHASES, catalog=CATALOG):
    costs = UnitCosts.of(table("purchases", purchases), table("price_catalog", catalog))
    return fact_sales(enrich_sales(table("retail_sales", sales), costs))


def test_new_purchase_restates_only_months_with_sales_of_the_item(output_dir):
    fact = load(output_dir, through=trading_date(2, 29))
    assert_rows_equal(
        fact.read().select("product_fk", "total_cost"),
        [(100, 4.0), (100, 4.0), (200, 7.0)],
    )
    february_files = fact.read(["2016-02-01"]).inputFiles()

    fact = load(output_dir, through=trading_date(3, 31))
    assert_rows_equal(
        fact.read().select("product_fk", "profit_net"),
        [(100, 4.0), (100, 4.0), (200, 3.0)],
    )
    assert fact.read(["2016-02-01"]).inputFiles() == february_files

    assert_rows_equal(load(output_dir).read(), build_full_fact())


def test_late_arriving_rows_load_in_one_commit_and_rerun_is_noop(output_dir):
    load(output_dir)
    sales = [
        *SALES,
        SALES[0],
        sale(day=None),
        sale(day=trading_date(4, 1)),
        sale(day=date(2015, 12, 31)),
    ]
    purchases = [
        *PURCHASES,
        purchase(brand=200, price=1.0, day=trading_date(1, 3)),
        purchase(price=9.0, day=None),
    ]
    assert_rows_equal(
        load(output_dir, sales, purchases).read(), build_full_fact(sales, purchases)
    )
    assert len(list(Path(output_dir).glob("gold/monthly_fact/versions/*.json"))) == 2

    files_before_rerun = set(Path(output_dir).rglob("*"))
    load(output_dir, sales, purchases)
    assert set(Path(output_dir).rglob("*")) == files_before_rerun


def test_source_deletes_and_catalog_updates_propagate_to_fact(output_dir):
    load(output_dir)
    for inputs in ((SALES[:3], [], CATALOG), (SALES[:3], [], [listing(200, 1.0)])):
        assert_rows_equal(load(output_dir, *inputs).read(), build_full_fact(*inputs))


@pytest.mark.parametrize("stopped_table", ["item_costs", "monthly_fact"])
def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    output_dir, stopped_table
):
    load(output_dir, through=trading_date(1, 31))
    with stopping_at(stopped_table):
        load(output_dir)
    assert_rows_equal(load(output_dir).read(), build_full_fact())


ORIGINAL_SALES = [
    sale(quantity=1),
    sale(quantity=1),
    sale(2, quantity=2),
    sale(None, quantity=3),
    sale(quantity=4, day=None),
]
OLDER_CORRECTIONS = [
    correction(9, at(1), quantity=5),
    correction(8, at(1), quantity=6, day=trading_date(3, 3)),
]
NEWER_CORRECTIONS = [correction(2, at(2), quantity=7)] * 2 + [
    correction(1, at(2), quantity=8),
    correction(3, at(3), store=None),
]
EXPECTED_CORRECTED_ROWS = [(2, None), (3, None), (4, None), (6, 8), (7, 2), (7, 2)]


def apply_correction_deliveries(spark, output_dir, *deliveries):
    corrected_sales = CorrectedSales(spark, output_dir)
    corrected_sales.seed(table("retail_sales", ORIGINAL_SALES))
    for rows in deliveries:
        corrected_sales.merge(table("sales_corrections", rows))
    return corrected_sales.table.read().select("sales_quantity", "delivery_id")


@pytest.mark.parametrize(
    "deliveries",
    [(OLDER_CORRECTIONS, NEWER_CORRECTIONS), (NEWER_CORRECTIONS, OLDER_CORRECTIONS)],
    ids=["in order", "older one late"],
)
def test_latest_correction_delivery_replaces_entire_store_day(
    spark, output_dir, deliveries
):
    assert_rows_equal(
        apply_correction_deliveries(spark, output_dir, *deliveries),
        EXPECTED_CORRECTED_ROWS,
    )


def test_correction_merge_is_atomic_and_replay_is_noop(spark, output_dir):
    original_df = apply_correction_deliveries(spark, output_dir)
    with stopping_at("corrected_sales"):
        apply_correction_deliveries(
            spark, output_dir, OLDER_CORRECTIONS + NEWER_CORRECTIONS
        )
    assert_rows_equal(apply_correction_deliveries(spark, output_dir), original_df)
    merged_df = apply_correction_deliveries(
        spark, output_dir, OLDER_CORRECTIONS + NEWER_CORRECTIONS
    )
    assert_rows_equal(merged_df, EXPECTED_CORRECTED_ROWS)
    assert sorted(
        apply_correction_deliveries(
            spark, output_dir, OLDER_CORRECTIONS + NEWER_CORRECTIONS
        ).inputFiles()
    ) == sorted(merged_df.inputFiles())


def test_sales_and_product_merges_write_only_changed_rows(spark, output_dir):
    sales = CorrectedSales(spark, output_dir)
    products = CurrentProducts(spark, output_dir)
    sales.seed(table("retail_sales", [sale(store) for store in range(500)]))
    products.seed(table("price_catalog", map(listing, range(500))))
    sales.merge(table("sales_corrections", [correction(1, at(1), quantity=5)] * 2))
    products.merge(table("catalog_changes", [change(1, at(1), description="new")] * 2))
    assert count_rows_on_disk(output_dir) == 1000 + 2 + 1
    assert (sales.table.read().count(), products.read().count()) == (501, 500)


def test_merge_on_read_results_match_before_and_after_compaction(spark, output_dir):
    target = MergeOnReadTable(spark, output_dir, ["key"])
    target.upsert(make_df("key int, n int", [(key, 0) for key in (None, *range(40))]))
    target.upsert(
        make_df("key int, n int", [(1, 1), (1, 2), (2, 1), (50, 1)]),
        deleting=make_df("key int", [(3,), (4,)]),
    )
    target.upsert(
        make_df("n int, key int", [(3, 1), (3, 4)]), deleting=make_df("key int", [(2,)])
    )
    expected = [(key, 0) for key in (None, 0, *range(5, 40))] + [
        (1, 3),
        (4, 3),
        (50, 1),
    ]
    assert_rows_equal(target.read(), expected)
    target.compact()
    assert_rows_equal(target.stored.read().select("key", "n"), expected)


def test_stale_catalog_changes_do_not_overwrite_newer_updates_or_deletes(
    spark, output_dir
):
    newer_changes = [
        change(1, at(5), 100, description="new"),
        change(2, at(5), 200, deleted=True),
        change(3, at(5), 400),
    ]
    older_changes = [
        change(7, at(1), 100, description="old"),
        change(8, at(1), 200),
        change(9, at(1), 900, deleted=True),
    ]
    for changes in (newer_changes, older_changes, newer_changes):
        products = CurrentProducts(spark, output_dir)
        products.seed(
            table(
                "price_catalog",
                [listing(100), listing(200), listing(300), listing(None)],
            )
        )
        products.merge(table("catalog_changes", changes))
    expected = [(100, "new", 1), (300, "P300", None), (400, "P400", 3)]
    assert_rows_equal(
        products.read().select("brand", "description", "change_id"), expected
    )


def test_price_versions_open_on_price_change_and_close_on_delete():
    changes = [
        change(1, at(1), description="same prices"),
        change(2, at(2), price=99.0),
        change(3, at(2), price=None),
        change(4, at(3), price=None),
        change(5, at(4), deleted=True),
        change(6, at(5), price=None),
    ]
    catalog_df = table("price_catalog", [listing(), listing(price=9.0)])
    history_df = price_history(catalog_df, table("catalog_changes", changes * 2))
    expected = [
        (100, 1, 10.0, 7.0, None, at(2)),
        (100, 2, None, 7.0, at(2), at(4)),
        (100, 3, None, 7.0, at(5), None),
    ]
    assert_rows_equal(history_df, expected)
