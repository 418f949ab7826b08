"""Store sales checks for reporting gaps, daily outliers, unmatched returns and excluded lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofweek,
    lead,
    lit,
    median,
    when,
)

from tillbook.functions.calendar import TRADING_YEAR, Calendar
from tillbook.functions.measures import is_zero_price, all_not_null, sum_columns
from tillbook.operators.joins import as_of_join, lookup_join
from tillbook.operators.ordering import with_row_number
from tillbook.plans.costing import COST_SOURCE_MISSING, UnitCosts
from tillbook.sinks.scratch import stage

# A day is an outlier if it is more than this many median absolute deviations from the median.
OUTLIER_MAD_THRESHOLD = 5


def find_reporting_gaps(sales_df: DataFrame) -> DataFrame:
    """Find date ranges in which a store reported no sales while at least one other store did.

    Trading days are numbered sequentially, so a gap is a jump in that sequence between a store's reported days.
    """
    store_days_df = stage(
        sales_df.filter(all_not_null("store", "sales_date"))
        .select("store", "sales_date")
        .distinct()
    )
    trading_days_df = with_row_number(
        store_days_df.select("sales_date").distinct(), [], ["sales_date"]
    )
    store_window = Window.partitionBy("store").orderBy("sales_date")
    intervals_df = lookup_join(store_days_df, trading_days_df, "sales_date").select(
        "store",
        col("sales_date").alias("last_seen"),
        lead("sales_date").over(store_window).alias("next_seen"),
        (lead("position").over(store_window) - col("position") - 1).alias(
            "n_missing_days"
        ),
    )
    return intervals_df.filter("n_missing_days > 0")


def find_daily_outliers(
    sales_df: DataFrame, mad_threshold: float = OUTLIER_MAD_THRESHOLD
) -> DataFrame:
    """Find days on which a store's units sold are far from its median for that weekday.

    Distance is measured in median absolute deviations (``mad``), a statistic that is robust to outliers.
    The medians are exact, and each window holds only one value per week.
    """
    daily_units_df = (
        sales_df.filter(all_not_null("store", "sales_date", "sales_quantity"))
        .groupBy("store", "sales_date")
        .agg(F.sum("sales_quantity").alias("units"))
        .withColumn("weekday", dayofweek("sales_date"))
    )
    store_weekday_window = Window.partitionBy("store", "weekday")
    abs_deviation = F.abs(col("units") - col("median_units"))
    return (
        daily_units_df.withColumn(
            "median_units", median("units").over(store_weekday_window)
        )
        .withColumn("mad", median(abs_deviation).over(store_weekday_window))
        .filter((col("mad") > 0) & (abs_deviation > mad_threshold * col("mad")))
        .drop("weekday")
    )


def match_returns_to_sales(sales_df: DataFrame) -> DataFrame:
    """Match each return to the latest sale with the same store, product and price on or before the return date.

    A null ``sold_date`` indicates a refund with no matching sale. Quantities are not compared.
    """
    join_keys = ["store", "brand", "sales_price"]
    match_cols = [*join_keys, "sales_date"]
    returns_df = stage(
        sales_df.filter("sales_quantity < 0").select(*match_cols, "sales_quantity")
    )
    positive_sales_df = sales_df.filter(
        "sales_quantity > 0 AND sales_date IS NOT NULL"
    ).select(*match_cols)
    # Returns are rare, so the semi join filters out most sales before the shuffle.
    candidates_df = lookup_join(
        positive_sales_df,
        returns_df.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    ).distinct()
    return as_of_join(
        returns_df,
        candidates_df.withColumn("sold_date", col("sales_date")),
        join_keys,
        "sales_date",
    ).selectExpr(
        "store",
        "brand",
        "sales_date AS return_date",
        "sales_quantity",
        "sales_price",
        "sold_date",
        "datediff(sales_date, sold_date) AS days_since_sale",
    )


def summarize_excluded_revenue(
    sales_df: DataFrame,
    costs: UnitCosts,
    catalog_df: DataFrame,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Aggregate line counts and revenue by store and first matching exclusion rule.

    The first four reasons exclude a line from all totals and rankings; ``no_product`` and ``no_vendor`` each
    exclude it from only one type of ranking. Together with ``ranked``, they add up to the raw sales.
    """
    line_exclusion_reason = (
        when(~calendar.covers("sales_date").eqNullSafe(True), "outside_calendar")
        .when(is_zero_price(), "zero_price")
        .when(is_zero_price().isNull() | ~all_not_null("inventory_id"), "unknown_flag")
    )
    # Evaluate line-level rules first, so only item-level aggregates are joined to costs and the catalog.
    item_totals_df = sales_df.groupBy(
        "store",
        "inventory_id",
        "brand",
        line_exclusion_reason.alias("own_fault"),
        all_not_null("vendor_no").alias("has_vendor"),
    ).agg(count("*").alias("n_lines"), F.sum("sales_dollars").alias("revenue_gross"))
    listed_products_df = (
        catalog_df.select("brand").distinct().withColumn("is_listed", lit(True))
    )
    item_exclusion_reason = (
        when(col("cost_source") == COST_SOURCE_MISSING, "cost_missing")
        .when(~all_not_null("is_listed"), "no_product")
        .when(~col("has_vendor"), "no_vendor")
    )
    return (
        lookup_join(
            costs.resolve(item_totals_df, summed=True), listed_products_df, "brand"
        )
        .groupBy(
            "store",
            coalesce("own_fault", item_exclusion_reason, lit("ranked")).alias("reason"),
        )
        .agg(*sum_columns("n_lines", "revenue_gross"))
    )
