"""Purchasing costs: landed cost including freight, and purchase price variance against the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from tillbook.functions.calendar import month_start
from tillbook.functions.measures import all_not_null, sum_or_zero
from tillbook.operators.joins import lookup_join, union_by_name
from tillbook.plans.costing import (
    receipt_aggregates,
    filter_receipts,
    with_catalog_cost,
)

# The standard cost is a mean, so a price must exceed it by more than this tolerance to count as above it.
_PRICE_TOLERANCE = 0.0001


def landed_cost(purchases: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compute each item's landed unit cost, allocating each order's freight by quantity.

    Lines without an ``inventory_id`` are also allocated a share, which is not redistributed to other items.
    """
    freight_rates = (
        union_by_name(
            purchases.filter("quantity > 0").select("po_number", "quantity"),
            invoices.select("po_number", "freight"),
        )
        .filter(all_not_null("po_number"))
        .groupBy("po_number")
        .agg((F.sum("freight") / F.sum("quantity")).alias("freight_per_unit"))
    )
    return (
        lookup_join(filter_receipts(purchases), freight_rates, "po_number")
        .groupBy("inventory_id")
        .agg(
            *receipt_aggregates(),
            sum_or_zero(col("freight_per_unit") * col("quantity")).alias("freight")
        )
        .selectExpr("*", "(goods_cost + freight) / total_quantity AS landed_unit_cost")
    )


def price_variance(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare actual spend with standard (catalog) cost by vendor and receiving month."""
    return (
        with_catalog_cost(purchases.filter("quantity > 0"), catalog)
        .filter(all_not_null("purchase_price", "cost_catalog"))
        .groupBy("vendor_number", month_start("receiving_date"))
        .agg(
            count("*").alias("n_lines"),
            count_if(
                col("purchase_price") > col("cost_catalog") + _PRICE_TOLERANCE
            ).alias("n_above"),
            expr("sum(quantity * purchase_price) AS paid_dollars"),
            expr("sum(quantity * cost_catalog) AS standard_dollars"),
        )
    )
