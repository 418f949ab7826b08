"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from pathlib import Path

import pytest

from tests.compare import assert_rows_equal
from tests.history import executions, count_broadcast_rows
from tests.rows import (
    append_rows,
    make_csv_lines,
    invoice,
    listing,
    trading_date,
    purchase,
    count_rows_on_disk,
    sale,
    write_csv,
    write_data_dir,
)
from tillbook.sinks.scratch import get_shared_folder
from tillbook.sources.folder import DataFolder
from tillbook.streaming import jobs
from tillbook.streaming.sales import live_bronze
from tillbook.streaming.supply import live_purchase_cost

# Maps each job to its streaming source tables and the first stored table it writes.
STREAMS = {
    "stream_fact_sales": (["retail_sales"], "fact_sales"),
    "stream_daily_metrics": (["retail_sales"], "daily_figures"),
    "stream_top_products": (["retail_sales"], "product_months"),
    "stream_zero_price_alerts": (["retail_sales"], "zero_price_alerts"),
    "stream_purchase_cost": (["purchases"], "purchase_cost"),
    "stream_stock_position": (["purchases", "retail_sales"], "stock_position"),
    "stream_invoice_pairs": (["purchases", "invoices"], "invoice_pairs"),
}


def test_alert_is_retracted_when_late_sales_lower_zero_price_rate(
    spark, tmp_path, output_dir
):
    data_dir = write_data_dir(
        tmp_path / "data",
        retail_sales=[sale(price=0.0, day=trading_date(3, day)) for day in (1, 4, 7)],
    )
    assert_rows_equal(
        jobs.stream_zero_price_alerts(spark, data_dir, output_dir),
        [(1, trading_date(3, 1), 3, 3)],
    )
    append_rows(data_dir, retail_sales=[sale(day=trading_date(3, 2))] * 297)
    assert_rows_equal(
        jobs.stream_zero_price_alerts(spark, data_dir, output_dir),
        [(1, trading_date(3, 1), 300, 3)],
    )
    append_rows(data_dir, retail_sales=[sale(day=trading_date(3, 2))])
    assert_rows_equal(jobs.stream_zero_price_alerts(spark, data_dir, output_dir), [])


def test_alerts_broadcast_fewer_rows_than_store_days(spark, tmp_path, output_dir):
    sales = [
        sale(store, price=0.0, day=trading_date(3, day))
        for store in range(5)
        for day in range(1, 32)
    ]
    data_dir = write_data_dir(tmp_path / "data", retail_sales=sales)
    with executions(spark) as sql_executions:
        assert (
            jobs.stream_zero_price_alerts(spark, data_dir, output_dir).count() == 5 * 33
        )
    assert count_broadcast_rows(spark, sql_executions) < len(sales) / 2


def test_return_promotes_eleventh_product_to_top_ten(spark, tmp_path, output_dir):
    sales = [sale(brand=n, quantity=n) for n in range(1, 12)] + [
        sale(brand=1, day=trading_date(2, 1))
    ]
    data_dir = write_data_dir(
        tmp_path / "data", retail_sales=sales, price_catalog=map(listing, range(1, 12))
    )
    jobs.stream_top_products(spark, data_dir, output_dir)
    append_rows(data_dir, retail_sales=[sale(brand=11, quantity=-11)])
    ranking_df = jobs.stream_top_products(spark, data_dir, output_dir).select(
        "month", "position", "brand"
    )
    assert_rows_equal(ranking_df, [*((1, 11 - n, n) for n in range(1, 11)), (2, 1, 1)])


def test_invoice_matches_when_arriving_before_purchase_or_up_to_a_month_after(
    spark, tmp_path, output_dir
):
    data_dir = write_data_dir(
        tmp_path / "data",
        purchases=[purchase(day=trading_date(1, 31))],
        invoices=[invoice(2)],
    )
    assert_rows_equal(jobs.stream_invoice_pairs(spark, data_dir, output_dir), [])
    append_rows(
        data_dir,
        purchases=[purchase(order=2)],
        invoices=[invoice(day=trading_date(3, 1)), invoice(day=trading_date(3, 2))],
    )
    pairs_df = jobs.stream_invoice_pairs(spark, data_dir, output_dir)
    assert_rows_equal(
        pairs_df.select("po_number", "invoice_date"),
        [(1, trading_date(3, 1)), (2, trading_date(1, 12))],
    )


def test_file_chunks_share_header_and_validation_result(spark, tmp_path, output_dir):
    # The last chunk of the second file is intentionally malformed.
    for file_name, last_sale in (
        ("good.csv", sale(11)),
        ("bad.csv", sale(11, sales_price="12,99")),
    ):
        for chunk_no, line in enumerate(
            make_csv_lines("retail_sales", [*map(sale, range(2, 11)), last_sale]), 1
        ):
            write_csv(tmp_path / "landing" / file_name / str(chunk_no), [line])
    bronze_df = live_bronze(
        spark, str(tmp_path / "landing"), output_dir, chunked=True
    ).catch_up()
    assert_rows_equal(
        bronze_df.select("line_no", "store"), [(n, n) for n in range(2, 12)]
    )


def test_running_stream_picks_up_new_files(spark, tmp_path, output_dir):
    data = DataFolder(
        spark, write_data_dir(tmp_path / "data", purchases=[purchase(price=4.0)])
    )
    live_table = live_purchase_cost(data.stream("purchases"), output_dir)
    query = live_table.follow("100 milliseconds")
    try:
        query.processAllAvailable()
        append_rows(data.path, purchases=[purchase(price=8.0, day=trading_date(1, 2))])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        live_table.table.read(), [("1_TOWN_100", 2, 6.0, trading_date(1, 10), 4.0)]
    )


def test_updating_one_item_writes_one_row(spark, tmp_path, output_dir):
    data_dir = write_data_dir(
        tmp_path / "data", purchases=[purchase(brand=brand) for brand in range(500)]
    )
    for _ in range(2):
        assert jobs.stream_purchase_cost(spark, data_dir, output_dir).count() == 500
        assert jobs.stream_stock_position(spark, data_dir, output_dir).count() == 500
        append_rows(data_dir, purchases=[purchase()])
    assert count_rows_on_disk(output_dir) == 2 * 501


def test_running_stream_cleans_up_staged_files_and_compacts_output(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr("tillbook.sinks.stored.MERGED_FOLDERS", 3)
    shared_dir = Path(get_shared_folder(spark))
    paths_before = set(shared_dir.glob("tillbook-*")) | set(shared_dir.glob("*/rdd-*"))
    (tmp_path / "landing").mkdir()
    live_table = live_bronze(spark, str(tmp_path / "landing"), output_dir)
    query = live_table.follow("100 milliseconds")
    try:
        for store in range(10):
            temp_file = write_csv(
                tmp_path / "draft", make_csv_lines("retail_sales", [sale(store)])
            )
            Path(temp_file).rename(tmp_path / "landing" / f"{store}.csv")
            query.processAllAvailable()
    finally:
        query.stop()
    assert (
        set(shared_dir.glob("tillbook-*")) | set(shared_dir.glob("*/rdd-*"))
        <= paths_before
    )
    assert (
        len({Path(path).parent for path in live_table.table.read().inputFiles()}) <= 4
    )
    assert_rows_equal(
        live_table.catch_up().select("store"), [(store,) for store in range(10)]
    )
