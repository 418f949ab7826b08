"""Sales price history per item and discounts against the list price."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, expr, lag, lead, min_by

from tillbook.functions.calendar import month_start
from tillbook.functions.measures import all_not_null
from tillbook.operators.joins import as_of_join, union_by_name
from tillbook.operators.ordering import deduplicate_by_key
from tillbook.operators.tasks import should_preaggregate
from tillbook.plans.catalog_feed import latest_first_order, initial_prices


def filter_paid_sales(sales: DataFrame, *required_columns: str) -> DataFrame:
    """Keep lines with a positive quantity and price, a sales date, and no nulls in ``required_columns``."""
    return sales.filter("sales_quantity > 0 AND sales_price > 0").filter(
        all_not_null("sales_date", *required_columns)
    )


def shelf_price_spells(sales: DataFrame) -> DataFrame:
    """Group consecutive selling days at the same price into periods, per store and product.

    The daily price is the most frequent one, with ties going to the lowest, so a one-off discount starts no new period.
    Lines are shuffled once, by item. High-volume items are first pre-aggregated to one row per day at the daily price.
    """
    item_keys = ("store", "brand")
    lines = filter_paid_sales(sales, *item_keys).select(
        *item_keys, "sales_date", "sales_price"
    )
    is_high_volume = should_preaggregate(lines, item_keys, per="sales_date")
    preaggregated = _daily_modal_price(
        lines.filter(is_high_volume).groupBy(*lines.columns).count()
    )
    partitioned = union_by_name(
        lines.filter(~is_high_volume), preaggregated
    ).repartition(*item_keys)
    # A window count reuses the sort needed to detect price periods, whereas groupBy would add hash tables.
    price_counts = partitioned.withColumn(
        "count", count("*").over(Window.partitionBy(*lines.columns))
    )
    daily_prices = _daily_modal_price(price_counts).withColumnRenamed(
        "sales_price", "price"
    )
    item_window = Window.partitionBy(*item_keys).orderBy("sales_date")
    daily_prices = daily_prices.withColumn(
        "price_before", lag("price").over(item_window)
    )
    n_changes = expr("count_if(price IS DISTINCT FROM price_before)")
    return (
        daily_prices.withColumn(
            "spell",
            n_changes.over(item_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*item_keys, "spell")
        .agg(
            F.min("sales_date").alias("first_date"),
            F.max("sales_date").alias("last_date"),
            F.min("price").alias("price"),
            count("*").cast("int").alias("n_days"),
            min_by("price_before", "sales_date").alias("previous_price"),
        )
        .drop("spell")
    )


def _daily_modal_price(price_counts: DataFrame) -> DataFrame:
    """Return the ``sales_price`` with the highest ``count`` per store, product and day. Ties go to the lowest price."""
    modal_price = expr("min(struct(-count, sales_price)).sales_price AS sales_price")
    return price_counts.groupBy("store", "brand", "sales_date").agg(modal_price)


def with_list_price(
    sales: DataFrame, catalog: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add the ``list_price`` for each row's ``brand`` as of the start of its ``sales_date``.

    A change takes effect the day after it was made. Deleted products have a null list price.
    """
    return as_of_join(
        sales, _list_price_history(catalog, changes), ["brand"], "sales_date"
    )


def list_price_periods(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the prices used by ``with_list_price`` as half-open periods ``[listed_from, listed_until)``.

    A null bound is unbounded. Each date falls in exactly one period per product, with a null price while it is unlisted.
    """
    initially_unlisted = (
        changes.select("brand").distinct().join(catalog, "brand", "left_anti")
    )
    product_window = Window.partitionBy("brand").orderBy("sales_date")
    return (
        union_by_name(_list_price_history(catalog, changes), initially_unlisted)
        .withColumn("price_before", lag("list_price").over(product_window))
        .filter("sales_date IS NULL OR list_price IS DISTINCT FROM price_before")
        .withColumn("listed_until", lead("sales_date").over(product_window))
        .selectExpr("brand", "list_price", "sales_date AS listed_from", "listed_until")
    )


def _list_price_history(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each product's list price history. ``sales_date`` is the effective date, or null for the initial catalog."""
    dated_changes = changes.withColumn(
        "sales_date", date_add(col("changed_at").cast("date"), 1)
    )
    return union_by_name(
        initial_prices(catalog).selectExpr("brand", "price AS list_price"),
        deduplicate_by_key(
            dated_changes, ["brand", "sales_date"], latest_first_order()
        ).selectExpr(
            "brand", "IF(is_deleted, NULL, price) AS list_price", "sales_date"
        ),
    )


def discount_against_list(
    sales: DataFrame, catalog: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compare the amount charged with the amount at list price, per product and month."""
    daily_sales = (
        sales.filter("sales_quantity > 0")
        .filter(all_not_null("brand", "sales_date", "sales_price"))
        .groupBy("brand", "sales_date", "sales_price")
        .agg(count("*").alias("lines"), F.sum("sales_quantity").alias("units"))
    )
    return (
        with_list_price(daily_sales, catalog, changes)
        .filter("list_price > 0")
        .groupBy("brand", month_start("sales_date"))
        .agg(
            expr("sum(lines) AS n_lines"),
            expr("sum(IF(sales_price < list_price, lines, 0)) AS n_below_list"),
            expr("sum(units * list_price) AS list_dollars"),
            expr("sum(units * sales_price) AS charged_dollars"),
        )
    )
