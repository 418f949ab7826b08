"""Replenishment planning for the coming weeks, using a periodic-review order-up-to policy.

The plan balances two trade-offs. The review period for each store and vendor balances fixed freight
cost against holding cost (the economic order interval). The safety stock for each item balances
the margin lost in a stockout against the cost of holding one more unit (the newsvendor ratio).
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    date_add,
    desc,
    expr,
    greatest,
    least,
    lit,
    regr_intercept,
    sqrt,
    var_pop,
    when,
)

from tillbook.functions.calendar import Calendar
from tillbook.functions.measures import clamp, lead_days, all_not_null
from tillbook.inventory.demand import forecast_demand
from tillbook.inventory.movements import ITEM_KEY, select_stock_units
from tillbook.operators.joins import lookup_join, union_by_name
from tillbook.operators.ordering import deduplicate_by_key
from tillbook.sinks.scratch import stage

_ROUTE_KEY = ["vendor_number", "store"]


@dataclass(frozen=True)
class ReplenishmentPolicy:
    """Parameters for replenishment planning."""

    horizon_weeks: int = 8
    # Annual holding cost, as a fraction of the purchase price.
    holding_rate: float = 0.25
    max_service_level: float = 0.99
    # Lead time for vendors with no delivery history.
    default_lead_days: float = 7.0
    # A store with no stock count and no sales for this many days is treated as closed.
    closed_after_days: int = 14
    # An item with no stock count that has missed this many expected selling days is treated as discontinued.
    dropped_after_missed_days: float = 5.0
    # An order without a delivery date is treated as open for this many days.
    open_order_days: int = 30


def fit_freight_rates(invoices: DataFrame) -> DataFrame:
    """Estimate each vendor's ``fixed_freight`` per order and ``freight_rate`` per dollar of goods.

    Uses a least-squares fit to past invoices, with both coefficients constrained to be non-negative.
    """
    intercept = least(
        greatest(regr_intercept("freight", "dollars"), lit(0)), avg("freight")
    )
    return (
        invoices.filter("dollars > 0 AND freight >= 0")
        .groupBy("vendor_number")
        .agg(
            intercept.alias("fixed_freight"),
            ((avg("freight") - intercept) / avg("dollars")).alias("freight_rate"),
        )
    )


def compute_vendor_terms(deliveries: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return each vendor's mean ``lead_days`` and ``lead_variance``, joined with ``fit_freight_rates``."""
    lead_times = deliveries.groupBy("vendor_number").agg(
        avg(lead_days()).alias("lead_days"), var_pop(lead_days()).alias("lead_variance")
    )
    return lead_times.join(fit_freight_rates(invoices), "vendor_number", "full")


def build_planning_inputs(
    sales: DataFrame,
    purchases: DataFrame,
    catalog: DataFrame,
    closing: DataFrame,
    history: Calendar,
    policy: ReplenishmentPolicy,
) -> DataFrame:
    """Return the demand forecast, stock position and vendor for each active item in an open store.

    The stock position is the closing count plus units on order. The vendor and ``unit_cost``
    come from the item's latest order, falling back to its cheapest catalog listing.
    """
    as_of = f"DATE '{history.last_day}'"
    orders = purchases.filter(all_not_null(*ITEM_KEY)).filter(
        f"quantity > 0 AND po_date <= {as_of}"
    )
    is_open_order = f"coalesce(receiving_date > {as_of}, po_date > {as_of} - {policy.open_order_days})"
    on_order = orders.filter(is_open_order).selectExpr(
        *ITEM_KEY, "quantity AS on_order"
    )
    stock_positions = (
        union_by_name(select_stock_units(closing, "on_hand"), on_order)
        .groupBy(*ITEM_KEY)
        .agg(
            expr(
                "greatest(sum(on_hand), 0) + coalesce(sum(on_order), 0) AS stock_position"
            )
        )
    )
    demand = stage(forecast_demand(sales, history, 7 * policy.horizon_weeks))
    items = (
        lookup_join(
            demand,
            closing.select("store", lit(True).alias("was_counted")).distinct(),
            "store",
        )
        .filter(f"was_counted OR last_trade > {as_of} - {policy.closed_after_days}")
        .join(stock_positions, ITEM_KEY, "left")
        .filter(
            f"stock_position IS NOT NULL OR missed_days < {policy.dropped_after_missed_days}"
        )
        .fillna({"stock_position": 0})
    )
    is_valid_offer = "vendor_number IS NOT NULL AND purchase_price > 0"
    offer = "struct(vendor_number, purchase_price AS unit_cost)"
    price_order = ["purchase_price", "vendor_number"]
    latest_orders = deduplicate_by_key(
        orders.filter(is_valid_offer), ITEM_KEY, [desc("po_date"), *price_order]
    )
    cheapest_listings = deduplicate_by_key(
        catalog.filter(is_valid_offer), ["brand"], price_order
    )
    items = items.join(
        latest_orders.selectExpr(*ITEM_KEY, f"{offer} AS latest"), ITEM_KEY, "left"
    )
    return (
        lookup_join(
            items,
            cheapest_listings.selectExpr("brand", f"{offer} AS listed"),
            "brand",
            keys_from=demand,
        )
        .withColumn("supply", coalesce("latest", "listed"))
        .select(
            *ITEM_KEY,
            "mean_daily",
            "sd_daily",
            "net_price",
            "stock_position",
            "supply.*",
        )
    )


def plan_replenishment(
    sales: DataFrame,
    purchases: DataFrame,
    catalog: DataFrame,
    closing: DataFrame,
    invoices: DataFrame,
    history: Calendar,
    policy: ReplenishmentPolicy = ReplenishmentPolicy(),
) -> DataFrame:
    """Plan orders for the weeks after ``history``, which ends on the stock count date: one row per item and date.

    Each order raises the expected stock position to ``order_up_to``: demand until the next order
    arrives, plus safety stock for the item's ``service_level``. A store's items from one vendor are
    ordered on the same days, with fixed freight allocated by value. Closed stores are excluded, as are
    items that are discontinued, have no vendor, or sell at or below their landed cost.
    """
    count_date = history.last_day
    planning_inputs = build_planning_inputs(
        sales, purchases, catalog, closing, history, policy
    )
    vendor_terms = compute_vendor_terms(
        purchases.filter(col("receiving_date") <= count_date), invoices
    )
    default_terms = {
        "lead_days": policy.default_lead_days,
        "lead_variance": 0,
        "fixed_freight": 0,
        "freight_rate": 0,
    }
    items = stage(
        lookup_join(planning_inputs, vendor_terms, "vendor_number", keys_from=purchases)
        .fillna(default_terms)
        .selectExpr(
            "*",
            "net_price - unit_cost * (1 + freight_rate) AS unit_margin",
            f"unit_cost * {policy.holding_rate} / 365 AS daily_holding",
        )
        .filter("unit_margin > 0")
    )
    orders = _generate_orders(
        _add_stock_targets(items, policy), count_date + timedelta(1), policy
    )
    order_key = [*_ROUTE_KEY, "order_date"]
    order_values = orders.groupBy(*order_key).agg(
        F.sum("goods_cost").alias("order_value")
    )
    return lookup_join(orders, order_values, order_key).selectExpr(
        "vendor_number",
        *ITEM_KEY,
        "order_date",
        "date_add(order_date, int(ceil(lead_days))) AS expected_date",
        "order_units",
        "goods_cost",
        "goods_cost * (freight_rate + fixed_freight / order_value) AS freight",
        "int(review_days / 7) AS review_weeks",
        "service_level",
        "order_up_to",
        "stock_position",
        "7 * mean_daily AS weekly_demand",
    )


def _add_stock_targets(items: DataFrame, policy: ReplenishmentPolicy) -> DataFrame:
    """Add ``review_days`` per vendor-store route, and ``service_level`` and ``order_up_to`` per item."""
    optimal_review_days = expr(
        "sqrt(try_divide(2 * max(fixed_freight), sum(daily_holding * mean_daily)))"
    )
    review_weeks = clamp(
        F.round(optimal_review_days / 7), 1, policy.horizon_weeks
    ).cast("int")
    routes = items.groupBy(*_ROUTE_KEY).agg((7 * review_weeks).alias("review_days"))

    critical_ratio = expr("unit_margin / (unit_margin + daily_holding * review_days)")
    days_covered = col("review_days") + col("lead_days")
    demand = col("mean_daily") * days_covered
    demand_stddev = sqrt(
        days_covered * col("sd_daily") ** 2
        + col("lead_variance") * col("mean_daily") ** 2
    )
    return (
        lookup_join(items, routes, _ROUTE_KEY)
        .withColumn(
            "service_level", clamp(critical_ratio, 0.5, policy.max_service_level)
        )
        .withColumn(
            "order_up_to",
            demand + _normal_quantile(col("service_level")) * demand_stddev,
        )
    )


def _normal_quantile(probability: Column) -> Column:
    """Approximate the standard normal quantile with Tukey's lambda, within 0.01 up to a probability of 0.99."""
    return 4.91 * (probability**0.14 - (1 - probability) ** 0.14)


def _generate_orders(
    items: DataFrame, first_day: date, policy: ReplenishmentPolicy
) -> DataFrame:
    """Return one row per item and review date with a positive order quantity."""
    # Unmet demand before the first delivery is treated as lost sales, not backordered.
    effective_position = expr("greatest(stock_position, mean_daily * lead_days)")

    def cumulative_units(day: Column) -> Column:
        required_units = ceil(
            col("order_up_to") + col("mean_daily") * day - effective_position
        )
        return when((day >= 0) & (required_units > 0), required_units).otherwise(0)

    review_day = col("day")
    return stage(
        items.selectExpr(
            "*",
            f"explode(sequence(0, {7 * policy.horizon_weeks - 1}, review_days)) AS day",
        )
        .withColumn("order_date", date_add(lit(first_day), review_day))
        .withColumn(
            "order_units",
            cumulative_units(review_day)
            - cumulative_units(review_day - col("review_days")),
        )
        .filter("order_units > 0")
        .selectExpr("*", "order_units * unit_cost AS goods_cost")
    )
