"""Book stock: the expected on-hand quantity of each item (a product in a store) after deliveries and sales.

Movements are aggregated by item and day before any window function, so each window partition has at most
one row per calendar day, regardless of sales volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, expr, lead, lit

from tillbook.functions.calendar import TRADING_YEAR, Calendar
from tillbook.functions.measures import (
    HALF_CENT,
    all_not_null,
    sum_columns,
    sum_or_zero,
)
from tillbook.operators.joins import union_by_name

ITEM_KEY = ["store", "brand"]

# Days without a sale before an item is classified as dead stock.
IDLE_DAYS = 90

# Minimum denominator for an item's daily profit rate, so that one outlier day cannot dominate it.
MIN_RATE_DAYS = 28


def select_stock_units(stock_count: DataFrame, output_col: str) -> DataFrame:
    """Select the item key and on-hand units as ``output_col``. Repeated counts are additive, and null counts become 0."""
    return stock_count.filter(all_not_null(*ITEM_KEY)).selectExpr(
        *ITEM_KEY, f"coalesce(bigint(on_hand), 0) AS {output_col}"
    )


def build_movements(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Union deliveries and sales (batch or streaming) into ``received`` and ``sold`` units with an item and ``day``.

    Signs are preserved and null quantities become 0. Deliveries also include ``purchase_price``.
    """
    delivery_exprs = (
        "receiving_date AS day",
        "coalesce(bigint(quantity), 0) AS received",
        "0L AS sold",
    )
    sales_exprs = (
        "sales_date AS day",
        "0L AS received",
        "coalesce(bigint(sales_quantity), 0) AS sold",
    )
    movements = union_by_name(
        purchases.selectExpr(*ITEM_KEY, *delivery_exprs, "purchase_price"),
        sales.selectExpr(*ITEM_KEY, *sales_exprs),
    )
    return movements.filter(all_not_null(*ITEM_KEY))


def roll_forward_stock(
    opening: DataFrame,
    movements: DataFrame,
    closing: DataFrame,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Roll each item's opening stock through the period's movements. Shrinkage is book stock minus the closing count."""
    quantity_cols = ("opening", "received", "sold", "closing")
    stock_counts = select_stock_units(opening, "opening"), select_stock_units(
        closing, "closing"
    )
    return (
        union_by_name(*stock_counts, movements.filter(calendar.covers("day")))
        .groupBy(*ITEM_KEY)
        .agg(
            *(sum_or_zero(name).alias(name) for name in quantity_cols),
            expr("count(closing) > 0 AS counted_at_end"),
        )
        .selectExpr(
            *ITEM_KEY,
            *quantity_cols,
            "opening + received - sold - closing AS shrinkage",
            "counted_at_end",
        )
    )


def compute_stock_levels(
    opening: DataFrame, movements: DataFrame, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Compute end-of-day ``stock`` per item and movement ``day``, valid ``until`` the day before the next movement.

    An item's history starts on the calendar's first day if it has an opening count, otherwise at its first movement.
    """
    changes = union_by_name(
        select_stock_units(opening, "change").withColumn(
            "day", lit(calendar.first_day)
        ),
        movements.filter(calendar.covers("day")).selectExpr(
            *ITEM_KEY, "received - sold AS change", "day"
        ),
    )
    item_window = Window.partitionBy(*ITEM_KEY).orderBy("day")
    return (
        changes.groupBy(*ITEM_KEY, "day")
        .agg(F.sum("change").alias("change"))
        .select(
            *ITEM_KEY,
            "day",
            F.sum("change")
            .over(item_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("stock"),
            coalesce(lead("day").over(item_window) - 1, lit(calendar.last_day)).alias(
                "until"
            ),
        )
    )


def find_stockout_periods(
    opening: DataFrame, movements: DataFrame, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Find periods of consecutive days when an item's end-of-day book stock was zero or negative."""
    running_window = (
        Window.partitionBy(*ITEM_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Gaps and islands: rows in the same stockout period share the same running count of in-stock rows.
    return (
        compute_stock_levels(opening, movements, calendar)
        .withColumn("spell", expr("count_if(stock > 0)").over(running_window))
        .filter("stock <= 0")
        .groupBy(*ITEM_KEY, "spell")
        .agg(
            F.min("day").alias("first_date"),
            F.max("until").alias("last_date"),
            expr("datediff(max(until), min(day)) + 1 AS n_days"),
            F.min("stock").alias("lowest_stock"),
        )
        .drop("spell")
    )


def lost_profit(
    stock_levels: DataFrame,
    reportable_sales: DataFrame,
    min_rate_days: int = MIN_RATE_DAYS,
) -> DataFrame:
    """Estimate each item's lost profit on stockout days from its daily profit rate on other days.

    A stockout day starts with no book stock and has no movements. A day with a sale never counts, even if
    the books show no stock. Only items with stockout days and a profit on reportable sales are returned.
    """
    day_counts = stock_levels.groupBy(*ITEM_KEY).agg(
        expr("sum(IF(stock <= 0, datediff(until, day), 0)) AS empty_days"),
        expr("sum(1 + IF(stock > 0, datediff(until, day), 0)) AS stocked_days"),
    )
    return (
        day_counts.join(
            reportable_sales.groupBy(*ITEM_KEY).agg(*sum_columns("profit_net")),
            ITEM_KEY,
        )
        .filter(f"empty_days > 0 AND profit_net >= {HALF_CENT}")
        .selectExpr(
            "*",
            f"profit_net * empty_days / greatest(stocked_days, {min_rate_days}) AS lost_profit",
        )
    )


def find_dead_stock(
    closing: DataFrame,
    sales: DataFrame,
    calendar: Calendar = TRADING_YEAR,
    idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Find items on hand on the calendar's last day that have never sold or have not sold for at least ``idle_days``."""
    year_end = lit(calendar.last_day)
    sales_to_date = sales.filter(
        (col("sales_quantity") > 0) & (col("sales_date") <= year_end)
    )
    return (
        union_by_name(
            closing.select(*ITEM_KEY, "on_hand", "price"),
            sales_to_date.select(*ITEM_KEY, "sales_date"),
        )
        .filter(all_not_null(*ITEM_KEY))
        .groupBy(*ITEM_KEY)
        .agg(
            F.sum("on_hand").alias("on_hand"),
            sum_or_zero(col("on_hand") * col("price")).alias("retail_value"),
            F.max("sales_date").alias("last_sale_date"),
        )
        .withColumn("idle_days", datediff(year_end, "last_sale_date"))
        .filter(f"on_hand > 0 AND (idle_days IS NULL OR idle_days >= {idle_days})")
    )
