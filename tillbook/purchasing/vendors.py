"""Vendor scorecards, lead times and entity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from tillbook.functions.calendar import TRADING_YEAR, Calendar
from tillbook.functions.measures import lead_days, all_not_null, sum_or_zero
from tillbook.functions.text import normalize_or_null
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join, union_by_name
from tillbook.sinks.scratch import stage


def build_scorecard(
    reportable_sales: DataFrame,
    purchases: DataFrame,
    invoices: DataFrame,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Aggregate profit on reportable sales, goods received and billed freight per vendor.

    The rankings exclude freight, so ``profit_after_freight`` shows where they overstate profit. Only
    deliveries and invoices dated within the calendar are included, and missing amounts default to 0.
    """
    deliveries = purchases.filter(calendar.covers("receiving_date"))
    transactions = union_by_name(
        reportable_sales.selectExpr(
            "vendor_no AS vendor_number", "revenue_net", "profit_net"
        ),
        deliveries.select(
            "vendor_number",
            col("dollars").alias("goods_received"),
            lead_days().alias("days"),
        ),
        invoices.filter(calendar.covers("invoice_date")).select(
            "vendor_number", "freight"
        ),
    )
    return (
        transactions.filter(all_not_null("vendor_number"))
        .groupBy("vendor_number")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("revenue_net", "profit_net", "goods_received", "freight")
            ),
            (sum_or_zero("profit_net") - sum_or_zero("freight")).alias(
                "profit_after_freight"
            ),
            avg("days").alias("mean_lead_days"),
        )
    )


def lead_times(purchases: DataFrame) -> DataFrame:
    """Compute each vendor's order-to-delivery lead time: mean, exact median and 90th percentile, and maximum.

    Lead times are whole days, so percentiles are computed from a histogram without sorting the purchase lines.
    """
    histogram = (
        purchases.filter(all_not_null("vendor_number"))
        .groupBy("vendor_number", lead_days().alias("days"))
        .count()
    )
    histogram = histogram.selectExpr("*", "IF(days IS NULL, 0, count) AS valid")
    vendor_window = Window.partitionBy("vendor_number")
    return (
        histogram.select(
            "*",
            F.sum("valid").over(vendor_window.orderBy("days")).alias("valid_so_far"),
            F.sum("valid").over(vendor_window).alias("all_valid"),
        )
        .groupBy("vendor_number")
        .agg(
            expr("sum(valid) AS n_valid"),
            expr("sum(count - valid) AS n_invalid"),
            expr("try_divide(sum(days * valid), sum(valid)) AS mean_days"),
            *(
                expr(
                    f"min(days) FILTER (WHERE 100 * valid_so_far >= {percentile} * all_valid) AS p{percentile}_days"
                )
                for percentile in (50, 90)
            ),
            expr("max(days) AS max_days"),
        )
    )


def resolve_vendor_identities(
    sales: DataFrame, *purchasing_tables: DataFrame
) -> DataFrame:
    """Return each vendor number with its ``group_id`` (the company's lowest vendor number) and group size.

    Vendor numbers that share a name in any table are linked transitively, ignoring case and whitespace.
    Each number is linked only to the lowest number for a name, so common names cause no pair explosion.
    """
    vendor_records = union_by_name(
        sales.select("vendor_no", "vendor_name"),
        *(
            table.selectExpr("vendor_number AS vendor_no", "vendor_name")
            for table in purchasing_tables
        ),
    )
    raw_names = vendor_records.filter(all_not_null("vendor_no")).distinct()
    normalized_names = stage(
        raw_names.withColumn("vendor_name", normalize_or_null("vendor_name"))
    )
    non_null_names = normalized_names.filter(all_not_null("vendor_name"))
    min_vendor_per_name = non_null_names.groupBy("vendor_name").agg(
        F.min("vendor_no").alias("first_no")
    )
    edges = lookup_join(non_null_names, min_vendor_per_name, "vendor_name").select(
        "vendor_no", "first_no"
    )

    components = connected_components(edges).toDF("vendor_no", "group_id")
    vendors = (
        normalized_names.select("vendor_no")
        .distinct()
        .join(components, "vendor_no", "left")
    )
    vendor_groups = vendors.selectExpr(
        "vendor_no", "coalesce(group_id, vendor_no) AS group_id"
    )
    return lookup_join(
        vendor_groups,
        components.groupBy("group_id").count(),
        "group_id",
        keys_from=components,
    ).selectExpr("vendor_no", "group_id", "1 + coalesce(count, 0) AS group_size")
