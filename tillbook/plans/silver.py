"""The silver layer: sales lines enriched with flags, unit cost, revenue and profit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, trunc

from tillbook.functions.calendar import TRADING_YEAR, Calendar
from tillbook.functions.measures import is_unflagged, is_zero_price, sum_columns
from tillbook.plans.costing import COST_SOURCE_MISSING, UnitCosts
from tillbook.sources.folder import DataFolder

_AMOUNT_COLUMNS = ("sales_quantity", "sales_dollars", "excise_tax")

# The sales columns required for costing and for building the fact table.
COSTING_COLUMNS = (
    "inventory_id",
    "store",
    "brand",
    "vendor_no",
    "sales_date",
    "sales_price",
    *_AMOUNT_COLUMNS,
)


def flag_sales(sales: DataFrame) -> DataFrame:
    """Flag returns and zero-price sales. No line is dropped, and a flag is null where it cannot be determined."""
    return sales.withColumns(
        {
            "is_return": col("sales_quantity") < 0,
            "is_anomalous_zero_price": is_zero_price(),
        }
    )


def enrich_sales(sales: DataFrame, costs: UnitCosts) -> DataFrame:
    """Add flags, cost, revenue and profit to each sales line. Gross measures include excise tax; net ones do not.

    Values are not rounded or imputed: null inputs propagate to the measures that depend on them.
    """
    return with_measures(costs.attach(flag_sales(sales)))


def counted(lines: DataFrame, calendar: Calendar = TRADING_YEAR) -> DataFrame:
    """Filter costed lines to those used in profit reports: unflagged and within the calendar, including returns.

    Adds ``n_lines`` = 1, so that reports can accept either these rows or the output of ``reportable_totals``.
    """
    return lines.filter(calendar.covers("sales_date") & is_unflagged()).withColumn(
        "n_lines", lit(1)
    )


def costed_totals(
    sales: DataFrame, costs: UnitCosts, group_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Pre-aggregate sales by item, flags and ``group_by``, counting ``n_lines``, then cost them as in ``enrich_sales``.

    Profit is linear in a line's amounts, so the totals are the same, but the cost join processes items
    instead of lines and hot keys are reduced before any shuffle.
    """
    # Group by a bitmask of null amounts, so nulls propagate to the same measures as they do per line.
    null_mask = " + ".join(
        f"{2**i} * int({name} IS NULL)" for i, name in enumerate(_AMOUNT_COLUMNS)
    )
    keys = [
        "inventory_id",
        "brand",
        "is_return",
        "is_anomalous_zero_price",
        *group_by,
        expr(f"{null_mask} AS gaps"),
    ]
    totals = (
        flag_sales(sales)
        .groupBy(*keys)
        .agg(count("*").alias("n_lines"), *sum_columns(*_AMOUNT_COLUMNS))
    )
    return with_measures(costs.attach(totals.drop("gaps"), summed=True))


def reportable_totals(
    sales: DataFrame,
    costs: UnitCosts,
    group_by: Sequence[str] = (),
    period: str | None = None,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Return ``costed_totals`` for the lines used in profit reports (see ``counted``).

    With a ``period`` such as ``"month"``, also group by ``sales_date`` truncated to the start of that period.
    """
    lines = sales.filter(calendar.covers("sales_date") & ~is_zero_price())
    period_keys = [trunc("sales_date", period).alias("sales_date")] if period else []
    return costed_totals(lines, costs, [*group_by, *period_keys]).filter(
        "NOT is_cost_missing"
    )


def with_measures(costed_lines: DataFrame) -> DataFrame:
    """Add cost, revenue and profit to lines that already have ``cost_unit`` and ``cost_source``."""
    return costed_lines.selectExpr(
        "*",
        f"cost_source = '{COST_SOURCE_MISSING}' AS is_cost_missing",
        "cost_unit * sales_quantity AS total_cost",
        "sales_dollars AS revenue_gross",
        "sales_dollars - excise_tax AS revenue_net",
    ).selectExpr(
        "*",
        "revenue_gross - total_cost AS profit_gross",
        "revenue_net - total_cost AS profit_net",
    )


def load_unit_costs(data: DataFolder) -> UnitCosts:
    """Build the unit cost lookups from a data folder."""
    return UnitCosts.of(data.purchases, data.catalog)


def load_costed_sales(data: DataFolder) -> DataFrame:
    """Compute the silver sales lines from a data folder without writing the silver table."""
    return enrich_sales(data.sales, load_unit_costs(data))
