"""Streaming jobs over a data folder.

Each job processes all available input and returns its output table. When rerun with the same
``output_dir``, it resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.calendar import TRADING_YEAR, Calendar
from tillbook.plans.silver import load_unit_costs
from tillbook.sinks.scratch import new_scratch_path
from tillbook.sources.folder import DataFolder
from tillbook.streaming import sales, supply


def stream_fact_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Enrich incoming sales lines with costs and flags and append them to the fact table."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    return sales.live_fact(
        data.stream("retail_sales"), load_unit_costs(data), output_dir, calendar
    ).catch_up()


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Incrementally update the five headline metrics per store and day."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    return sales.live_daily_figures(
        data.stream("retail_sales"), load_unit_costs(data), output_dir, calendar
    ).catch_up()


def stream_top_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Incrementally update each month's top ten products by profit."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    sales_stream = data.stream("retail_sales")
    return sales.live_top_products(
        sales_stream, load_unit_costs(data), data.catalog, output_dir, calendar
    ).catch_up()


def stream_zero_price_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update alerts for stores with unusually many zero-price sales in a seven-day window."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    return sales.live_zero_price_alerts(
        data.stream("retail_sales"), output_dir
    ).catch_up()


def stream_purchase_cost(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each item's weighted average cost and latest price."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    return supply.live_purchase_cost(data.stream("purchases"), output_dir).catch_up()


def stream_stock_position(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Incrementally update each item's book stock from the purchase and sales streams."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    streams = data.stream("purchases"), data.stream("retail_sales")
    return supply.live_stock_position(
        data.opening_stock, *streams, output_dir, calendar
    ).catch_up()


def stream_invoice_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match incoming goods receipts and invoices so that the invoices can be released for payment."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    return supply.live_invoice_pairs(
        data.stream("purchases"), data.stream("invoices"), output_dir
    ).catch_up()
