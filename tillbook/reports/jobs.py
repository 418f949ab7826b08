"""Report jobs that read from a data folder.

If ``built_dir`` is given, the job reads the warehouse at that path, which must exist, and uses its calendar.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.calendar import TRADING_YEAR, Calendar
from tillbook.plans import silver, star
from tillbook.plans.corrections import with_correction_flags
from tillbook.plans.refresh import open_warehouse, open_or_build_warehouse
from tillbook.reports import (
    dashboard,
    estimates,
    headline,
    prices,
    profitability,
    rankings,
    scopes,
    takings,
)
from tillbook.reports.dashboard import REPORT_TABLES, Dashboard
from tillbook.sinks.scratch import new_scratch_path, stage
from tillbook.sinks.stored import StoredTable
from tillbook.sources.folder import DataFolder


def _load_reportable_totals(
    data: DataFolder,
    calendar: Calendar,
    keys: Sequence[str] = (),
    period: str | None = None,
) -> DataFrame:
    return silver.reportable_totals(
        data.sales, silver.load_unit_costs(data), keys, period, calendar
    )


def _open_dashboard(spark: SparkSession, built_dir: str) -> Dashboard:
    return Dashboard(open_warehouse(spark, built_dir))


def _build_ranking(
    data: DataFolder,
    built_dir: str | None,
    calendar: Calendar,
    group_by: str,
    rank_by: str,
) -> DataFrame:
    if built_dir:
        return _open_dashboard(data.spark, built_dir).top(group_by, rank_by)
    if group_by == "product":
        return rankings.top_n(
            _load_reportable_totals(data, calendar),
            star.dim_product(data.catalog),
            group_by,
            rank_by,
        )
    return rankings.top_n(
        _load_reportable_totals(data, calendar, ["vendor_no"]),
        star.dim_vendor(data.sales),
        group_by,
        rank_by,
    )


def _load_saved_scopes(data: DataFolder) -> tuple[DataFrame, DataFrame]:
    return data.table("report_scopes"), data.table("scope_stores")


def top_products_by_profit(
    spark: SparkSession,
    data_dir: str,
    built_dir: str | None = None,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Return the top ten products by net profit."""
    return _build_ranking(
        DataFolder(spark, data_dir), built_dir, calendar, "product", "profit"
    )


def top_products_by_margin(
    spark: SparkSession,
    data_dir: str,
    built_dir: str | None = None,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Return the top ten products by revenue-weighted net margin."""
    return _build_ranking(
        DataFolder(spark, data_dir), built_dir, calendar, "product", "margin"
    )


def top_vendors_by_profit(
    spark: SparkSession,
    data_dir: str,
    built_dir: str | None = None,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Return the top ten vendors by net profit."""
    return _build_ranking(
        DataFolder(spark, data_dir), built_dir, calendar, "vendor", "profit"
    )


def top_vendors_by_margin(
    spark: SparkSession,
    data_dir: str,
    built_dir: str | None = None,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Return the top ten vendors by revenue-weighted net margin."""
    return _build_ranking(
        DataFolder(spark, data_dir), built_dir, calendar, "vendor", "margin"
    )


def top_products_per_store(
    spark: SparkSession, data_dir: str, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Return each store's ten most profitable products."""
    data = DataFolder(spark, data_dir)
    return rankings.top_products_per_store(
        _load_reportable_totals(data, calendar, ["store"]), data.catalog
    )


def ranking_report(
    spark: SparkSession,
    data_dir: str,
    built_dir: str | None = None,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Compute all four top-ten rankings for every saved scope from the published warehouse.

    Uses the warehouse at ``built_dir``, which must exist, or builds one for ``calendar`` if no path is given.
    """
    data = DataFolder(spark, data_dir)
    warehouse = open_or_build_warehouse(data, built_dir, calendar, REPORT_TABLES)
    return Dashboard(warehouse).saved_rankings(*_load_saved_scopes(data))


def publish_dashboard(
    spark: SparkSession,
    data_dir: str,
    built_dir: str | None = None,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Write daily aggregates per store, product and vendor, and the saved-scope reports derived from them.

    Output is stored alongside the five warehouse tables at ``built_dir``. If no path is given, a warehouse is built first.
    """
    data = DataFolder(spark, data_dir)
    return dashboard.publish_dashboard(
        open_or_build_warehouse(data, built_dir, calendar), *_load_saved_scopes(data)
    )


def summary_metrics(
    spark: SparkSession,
    data_dir: str,
    built_dir: str | None = None,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Compute net revenue, net profit and flagged line counts for every saved scope."""
    data = DataFolder(spark, data_dir)
    if built_dir:
        return _open_dashboard(spark, built_dir).saved_summaries(
            *_load_saved_scopes(data)
        )
    keys = ["store", "sales_date"]
    sales = data.sales.filter(calendar.covers("sales_date"))
    costs = silver.load_unit_costs(data)
    # Items have few lines per day, so pre-aggregation only helps when the cost join needs a shuffle anyway.
    costed_sales = (
        silver.enrich_sales(sales, costs)
        if costs.are_small
        else silver.costed_totals(sales, costs, keys)
    )
    return headline.headline_metrics_per_scope(
        stage(headline.headline_metrics(costed_sales, *keys)),
        *_load_saved_scopes(data),
        calendar,
    )


def scope_sales(
    spark: SparkSession,
    data_dir: str,
    built_dir: str | None = None,
    calendar: Calendar = TRADING_YEAR,
    scope: scopes.Scope | None = None,
    keep_flagged: bool = False,
) -> DataFrame:
    """Return the sales lines in ``scope``, which defaults to the first saved scope."""
    data = DataFolder(spark, data_dir)
    scope = scope or scopes.get_saved_scope(*_load_saved_scopes(data))
    if built_dir:
        lines = _open_dashboard(spark, built_dir).lines(
            scope, keep_flagged=keep_flagged
        )
    else:
        costed_sales = silver.enrich_sales(
            scope.narrow(data.sales, calendar), silver.load_unit_costs(data)
        )
        lines = scopes.scope_sales(
            costed_sales, calendar=calendar, keep_flagged=keep_flagged
        )
    return lines.select(
        "inventory_id",
        "store",
        "brand",
        "vendor_no",
        "sales_date",
        "sales_quantity",
        "revenue_net",
        "profit_net",
    )


def store_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store filter options, labelled and sorted."""
    data = DataFolder(spark, data_dir)
    return scopes.store_options(star.dim_store(data.opening_stock, data.closing_stock))


def date_bounds(
    spark: SparkSession, data_dir: str, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Return the date filter bounds and how far the sales data extends beyond them."""
    return scopes.date_bounds(DataFolder(spark, data_dir).sales, calendar)


def filter_options(
    spark: SparkSession, data_dir: str, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Return all report filter options: the labelled stores and the first and last calendar dates."""
    data = DataFolder(spark, data_dir)
    return scopes.filter_options(
        star.dim_store(data.opening_stock, data.closing_stock), calendar
    )


def profit_cube(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Overwrite the dashboard cube of profit and margin by store, vendor and month."""
    totals = _load_reportable_totals(
        DataFolder(spark, data_dir), calendar, ["store", "vendor_no"], "month"
    )
    table = StoredTable(
        spark, f"{output_dir or new_scratch_path(spark)}/gold/profit_cube"
    )
    return table.replace(profitability.profit_cube(totals))


def vendor_monthly_trend(
    spark: SparkSession, data_dir: str, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Compute each vendor's monthly profit, previous-month profit, year-to-date profit and rank."""
    totals = _load_reportable_totals(
        DataFolder(spark, data_dir), calendar, ["vendor_no"], "month"
    )
    return profitability.vendor_monthly_trend(totals)


def product_abc_classes(
    spark: SparkSession, data_dir: str, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Rank all profitable products and classify them as A, B or C by cumulative profit share."""
    return profitability.abc_classes(
        _load_reportable_totals(DataFolder(spark, data_dir), calendar)
    )


def loss_making_items(
    spark: SparkSession, data_dir: str, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Return the products that each store sold at a loss over the year."""
    return profitability.loss_making_items(
        _load_reportable_totals(DataFolder(spark, data_dir), calendar, ["store"])
    )


def profit_change_bridge(
    spark: SparkSession, data_dir: str, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Decompose each product's profit change between half-years into volume, price and cost effects."""
    return profitability.profit_change_bridge(
        _load_reportable_totals(DataFolder(spark, data_dir), calendar, period="quarter")
    )


def restatement_impact(
    spark: SparkSession, data_dir: str, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Compute how the sales corrections would change each vendor's published profit and rank."""
    data = DataFolder(spark, data_dir)
    lines = with_correction_flags(data.sales, data.table("sales_corrections"))
    keys = ["vendor_no", "is_before", "is_after"]
    totals = silver.reportable_totals(
        lines, silver.load_unit_costs(data), keys, calendar=calendar
    )
    return profitability.restatement_impact(totals)


def store_rolling_revenue(
    spark: SparkSession, data_dir: str, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Compute daily net revenue per store with 7-day, 28-day and year-to-date totals, including days without sales."""
    return takings.rolling_revenue(DataFolder(spark, data_dir).sales, calendar)


def excise_tax_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate litres sold and excise tax collected per store, month and product class for the tax return."""
    return takings.excise_tax_summary(DataFolder(spark, data_dir).sales)


def shelf_price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each item's shelf price history from its sales as constant-price periods."""
    return prices.shelf_price_spells(DataFolder(spark, data_dir).sales)


def discount_against_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare charged prices with the list price in effect on the sale date, per product and month."""
    data = DataFolder(spark, data_dir)
    return prices.discount_against_list(
        data.sales, data.catalog, data.table("catalog_changes")
    )


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct items each vendor sold, per month and overall."""
    return estimates.estimate_distinct_items(DataFolder(spark, data_dir).sales)


def approx_margin_quantiles(
    spark: SparkSession, data_dir: str, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Estimate line margin quantiles per vendor."""
    return estimates.margin_quantiles(
        silver.counted(silver.load_costed_sales(DataFolder(spark, data_dir)), calendar)
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that account for at least 0.2% of a month's sales lines."""
    return estimates.best_sellers(DataFolder(spark, data_dir).sales)
