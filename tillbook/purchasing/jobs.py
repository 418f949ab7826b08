"""Purchasing jobs that read from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.calendar import TRADING_YEAR, Calendar
from tillbook.plans.silver import load_unit_costs, reportable_totals
from tillbook.purchasing import costs, invoices, vendors
from tillbook.sources.folder import DataFolder


def landed_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's unit cost, including allocated invoice freight."""
    data = DataFolder(spark, data_dir)
    return costs.landed_cost(data.purchases, data.invoices)


def purchase_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance between purchase price and catalog cost per vendor and month."""
    data = DataFolder(spark, data_dir)
    return costs.price_variance(data.purchases, data.catalog)


def invoice_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile invoices with goods received to find unbilled, unreceived, double-billed or misbilled orders."""
    data = DataFolder(spark, data_dir)
    return invoices.match_invoices(data.purchases, data.invoices)


def open_payables_aging(
    spark: SparkSession, data_dir: str, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Compute open payables per vendor at each month end, by invoice age."""
    return invoices.payables_aging(DataFolder(spark, data_dir).invoices, calendar)


def vendor_scorecard(
    spark: SparkSession, data_dir: str, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Report each vendor's profit before and after freight, goods received and mean lead time."""
    data = DataFolder(spark, data_dir)
    sales_totals = reportable_totals(
        data.sales, load_unit_costs(data), ["vendor_no"], calendar=calendar
    )
    return vendors.build_scorecard(
        sales_totals, data.purchases, data.invoices, calendar
    )


def vendor_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order-to-delivery lead time statistics per vendor."""
    return vendors.lead_times(DataFolder(spark, data_dir).purchases)


def vendor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vendor numbers that belong to the same company, based on shared names."""
    data = DataFolder(spark, data_dir)
    return vendors.resolve_vendor_identities(
        data.sales, data.purchases, data.catalog, data.invoices
    )
