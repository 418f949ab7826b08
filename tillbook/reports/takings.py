"""Daily revenue and excise tax reports by store. Neither requires cost data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lead, lit, row_number, when

from tillbook.functions.calendar import TRADING_YEAR, Calendar, month_start
from tillbook.functions.measures import all_not_null, sum_or_zero

_MILLILITRES_PATTERN = "^[0-9]+([.][0-9]+)?$"


def rolling_revenue(sales: DataFrame, calendar: Calendar = TRADING_YEAR) -> DataFrame:
    """Compute net revenue per store for every calendar day, with 7-day, 28-day and year-to-date totals."""
    daily_revenue = (
        sales.filter(calendar.covers("sales_date") & all_not_null("store"))
        .groupBy(
            "store", datediff("sales_date", lit(calendar.first_day)).alias("traded_day")
        )
        .agg(sum_or_zero(col("sales_dollars") - col("excise_tax")).alias("revenue"))
    )
    # Fill date gaps: each trading day generates the missing days after it, and the first also those before it.
    trading_day_window = Window.partitionBy("store").orderBy("traded_day")
    day_ranges = daily_revenue.select(
        "*",
        when(row_number().over(trading_day_window) == 1, 0)
        .otherwise(col("traded_day"))
        .alias("first"),
        (
            lead("traded_day", default=calendar.n_days).over(trading_day_window) - 1
        ).alias("last"),
    )
    filled_df = day_ranges.selectExpr("*", "explode(sequence(first, last)) AS day")
    filled_df = filled_df.selectExpr(
        "store", "day", "IF(day = traded_day, revenue, 0) AS revenue_net"
    )

    rolling_window = Window.partitionBy("store").orderBy("day")
    frame_starts = {
        "revenue_7d": -6,
        "revenue_28d": -27,
        "revenue_ytd": Window.unboundedPreceding,
    }
    return filled_df.select(
        "store",
        calendar.day_of("day").alias("sales_date"),
        "revenue_net",
        *(
            F.sum("revenue_net").over(rolling_window.rowsBetween(start, 0)).alias(name)
            for name, start in frame_starts.items()
        ),
    )


def excise_tax_summary(sales: DataFrame) -> DataFrame:
    """Aggregate litres sold and excise tax collected by store, month and product class, net of returns.

    Lines whose ``volume`` is not a number of millilitres contribute tax but no litres, and count as unknown volume.
    """
    group_keys = ("store", "month_start", "classification")
    # Pre-aggregate by volume so each volume string is parsed once per group, not once per line.
    totals_by_volume = sales.groupBy(
        "store", month_start("sales_date"), "classification", "volume"
    ).agg(
        F.sum("sales_quantity").alias("units"),
        F.sum("excise_tax").alias("tax"),
        count("*").alias("lines"),
    )
    millilitres = when(
        col("volume").rlike(_MILLILITRES_PATTERN), col("volume").try_cast("double")
    )
    return totals_by_volume.groupBy(*group_keys).agg(
        sum_or_zero(col("units") * millilitres / 1000).alias("litres"),
        sum_or_zero("tax").alias("excise_tax"),
        F.sum("lines").alias("n_lines"),
        sum_or_zero(when(millilitres.isNull(), col("lines"))).alias("n_unknown_volume"),
    )
