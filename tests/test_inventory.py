"""Tests for stock levels, valuation, transfers and replenishment, using hand-calculated expected values."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tests.compare import assert_rows_equal
from tests.rows import (
    make_df,
    invoice,
    listing,
    trading_date,
    purchase,
    sale,
    stock,
    table,
)
from tillbook.functions.calendar import TRADING_YEAR, Calendar
from tillbook.inventory import balancing, jobs, movements, replenishment, valuation
from tillbook.inventory.demand import forecast_demand
from tillbook.sources.folder import DataFolder


def make_movements(purchases=(), sales=()):
    return movements.build_movements(
        table("purchases", purchases), table("retail_sales", sales)
    )


def count(*rows):
    return table("beg_inv", rows)


def catalog():
    return table("price_catalog", [listing(cost=4.0)])


def test_shrinkage_is_book_stock_minus_closing_count():
    purchases = [purchase(quantity=10), purchase(day=date(2017, 1, 1))]
    movements_df = make_movements(
        purchases, [sale(quantity=7), sale(quantity=-1), sale(2)]
    )
    roll_forward_df = movements.roll_forward_stock(
        count(stock(on_hand=2), stock(on_hand=3)), movements_df, count(stock(on_hand=6))
    )
    assert_rows_equal(
        roll_forward_df,
        [(1, 100, 5, 10, 6, 6, 3, True), (2, 100, 0, 0, 1, 0, -1, False)],
    )


def test_stockout_ends_the_day_before_restock():
    sales = [
        sale(quantity=n, day=trading_date(1, day))
        for n, day in ((5, 3), (2, 5), (8, 20))
    ]
    stockouts_df = movements.find_stockout_periods(
        count(stock(), stock(2, on_hand=None)),
        make_movements([purchase(quantity=10)], sales),
    )
    expected = [
        (1, trading_date(1, 3), trading_date(1, 9), 7, -2),
        (1, trading_date(1, 20), trading_date(12, 31), 347, 0),
        (2, trading_date(1, 1), trading_date(12, 31), 366, 0),
    ]
    assert_rows_equal(stockouts_df.drop("brand"), expected)


def test_lost_profit_counts_only_stockout_days_without_sales():
    movements_df = make_movements(
        [purchase(quantity=9, day=trading_date(1, 9))],
        [sale(quantity=5, day=trading_date(1, 3)), sale(day=trading_date(1, 6))],
    )
    stock_levels_df = movements.compute_stock_levels(
        count(stock(), stock(2)),
        movements_df,
        Calendar(trading_date(1, 1), trading_date(1, 10)),
    )
    profits_df = make_df(
        "store long, brand long, profit_net double", [(1, 100, 18.0), (2, 100, 50.0)]
    )
    assert_rows_equal(
        movements.lost_profit(stock_levels_df, profits_df, min_rate_days=1),
        [(1, 100, 4, 6, 18.0, 4 * 18 / 6)],
    )
    assert_rows_equal(
        movements.lost_profit(stock_levels_df, profits_df),
        [(1, 100, 4, 6, 18.0, 4 * 18 / 28)],
    )


def test_dead_stock_is_flagged_at_90_days_without_sales():
    sales_df = table(
        "retail_sales",
        [
            sale(1, day=trading_date(10, 2)),
            sale(2, day=trading_date(10, 3)),
            sale(3, quantity=-1, day=trading_date(12, 1)),
        ],
    )
    dead_stock_df = movements.find_dead_stock(
        count(stock(1), stock(2), stock(3), stock(4, on_hand=0)), sales_df
    )
    assert_rows_equal(
        dead_stock_df,
        [(1, 100, 5, 50.0, trading_date(10, 2), 90), (3, 100, 5, 50.0, None, None)],
    )


def test_later_purchases_do_not_change_the_cost_of_earlier_sales():
    sales_df = table(
        "retail_sales", [sale(day=trading_date(month, 10)) for month in (1, 2, 3)]
    )
    purchases_df = table(
        "purchases",
        [
            purchase(price=6.0, day=trading_date(2, 10)),
            purchase(price=10.0, day=trading_date(2, 11)),
        ],
    )
    monthly_costs_df = valuation.compute_cost_as_of_sale(
        sales_df, purchases_df, catalog()
    )
    assert_rows_equal(
        monthly_costs_df.select("month_start", "total_cost"),
        [
            (trading_date(1, 1), 4.0),
            (trading_date(2, 1), 6.0),
            (trading_date(3, 1), 8.0),
        ],
    )


@pytest.mark.parametrize("catalog_is_large", [False, True])
def test_as_of_costing_handles_nulls_duplicates_and_unlisted_products(
    request, catalog_is_large
):
    if catalog_is_large:
        request.getfixturevalue("large_tables")
    inventory_id = sale()["inventory_id"]
    # One inventory ID is sold under two listed brands, an unlisted brand and a null brand, before and on its delivery date.
    mixed_brand_sales = [
        sale(brand=b, day=trading_date(month, 10), inventory_id=inventory_id)
        for b in (100, 100, 200, 9, None)
        for month in (1, 2)
    ]
    incomplete_sales = [sale(inventory_id=None), sale(day=None), sale(quantity=None)]
    sales_df = table(
        "retail_sales",
        [
            *mixed_brand_sales,
            *incomplete_sales,
            sale(quantity=-2, day=trading_date(4, 1)),
            sale(brand=9),
        ],
    )
    deliveries = [
        purchase(price=price, day=trading_date(2, 10)) for price in (9.0, 9.0, None)
    ] + [purchase(day=trading_date(3, 1))]
    purchases_df = table(
        "purchases",
        [
            *deliveries,
            purchase(day=None),
            purchase(quantity=0),
            purchase(inventory_id=None),
        ],
    )
    catalog_df = table(
        "price_catalog",
        [listing(cost=3.0), listing(cost=5.0), listing(200, 7.0), listing(None)],
    )
    expected = [
        (inventory_id, trading_date(1, 1), 5, 0, 2, 2 * 4.0 + 7.0),
        (inventory_id, trading_date(2, 1), 5, 5, 0, 5 * 6.0),
        (inventory_id, trading_date(4, 1), 1, 1, 0, -2 * 6.0),
        ("1_TOWN_9", trading_date(1, 1), 1, 0, 1, None),
    ]
    assert_rows_equal(
        valuation.compute_cost_as_of_sale(sales_df, purchases_df, catalog_df), expected
    )
    assert_rows_equal(
        valuation.compute_cost_as_of_sale(
            table("retail_sales", []), purchases_df, catalog_df
        ),
        [],
    )


def test_fifo_sells_opening_stock_first_and_leaves_oversold_units_uncosted():
    purchases = [purchase(quantity=2, price=9.0), purchase(quantity=2, price=6.0)]
    sales = [
        sale(quantity=6),
        sale(quantity=-3),
        sale(quantity=5, day=trading_date(2, 1)),
        sale(day=trading_date(3, 1)),
    ]
    monthly_costs_df = valuation.compute_fifo_cost_of_sales(
        count(stock()), make_movements(purchases, sales), catalog()
    )
    assert_rows_equal(
        monthly_costs_df.drop("store", "brand"),
        [(1, 6, 6, 5 * 4 + 6), (2, 5, 3, 6 + 2 * 9), (3, 1, 0, 0)],
    )


def test_moving_average_cost_resets_after_stockout():
    purchases = [
        purchase(quantity=5, price=price, day=trading_date(month, 15))
        for month, price in ((1, 6.0), (2, 12.0), (3, 1.0))
    ]
    sales = [sale(quantity=8), sale(quantity=50, day=trading_date(3, 1))]
    average_costs_df = valuation.compute_moving_average_cost(
        count(stock()), make_movements(purchases, sales), catalog()
    )
    assert_rows_equal(
        average_costs_df.select("stock_before", "average_cost"),
        [(5, 5.0), (2, 10.0), (0, 1.0)],
    )


def test_reorder_points_include_zero_sales_days_and_fall_back_to_other_stores_lead_time():
    sales_df = table(
        "retail_sales",
        [
            sale(quantity=6, day=trading_date(1, 1)),
            sale(quantity=2, day=trading_date(1, 3)),
        ],
    )
    purchases_df = table("purchases", [purchase(2, po_date=trading_date(1, 6))])
    demand_stddev = statistics.pstdev([6, 0, 2, 0])
    reorder_points_df = balancing.compute_reorder_points(
        sales_df, purchases_df, Calendar(trading_date(1, 1), trading_date(1, 4))
    )
    assert_rows_equal(
        reorder_points_df,
        [(1, 100, 2.0, demand_stddev, 4.0, 8 + 1.65 * demand_stddev * 2)],
    )


@pytest.mark.parametrize("stretch_units", [1, 3, 4, 1000])
def test_largest_surplus_fills_largest_shortage_first(monkeypatch, stretch_units):
    monkeypatch.setattr(balancing, "_STRETCH_UNITS", stretch_units)
    closing_stock_df = count(
        *(stock(store, on_hand=n) for store, n in {1: 3, 2: 6, 3: -4, 4: 0}.items())
    )
    sales_df = table(
        "retail_sales",
        [
            sale(store, quantity=n, day=trading_date(12, 5))
            for store, n in {3: 4, 4: 4, 5: 9}.items()
        ],
    )
    assert_rows_equal(
        balancing.plan_stock_transfers(closing_stock_df, sales_df),
        [(100, 2, 3, 4), (100, 2, 4, 2), (100, 1, 4, 2)],
    )


def plan_item_orders(
    price=10.0,
    on_hand=0,
    fixed_freight=0.0,
    more_purchases=(),
    more_sales=(),
    more_stock=(),
):
    """Return planned orders for an item that sells 2 and 6 units on alternate days and has a five-day lead time."""
    sales = [
        sale(
            quantity=2 + 4 * (n % 2),
            price=price,
            day=trading_date(12, 31) - timedelta(n),
        )
        for n in range(100)
    ]
    invoices = [
        invoice(dollars=dollars, freight=fixed_freight + 0.01 * dollars)
        for dollars in (100.0, 500.0)
    ]
    orders_df = replenishment.plan_replenishment(
        table("retail_sales", [*sales, *more_sales]),
        table("purchases", [purchase(po_date=trading_date(1, 5)), *more_purchases]),
        catalog(),
        count(stock(on_hand=on_hand), *more_stock),
        table("invoices", invoices),
        TRADING_YEAR,
    )
    return orders_df.orderBy("order_date").collect()


def test_planned_orders_avoid_stockouts_and_overstock():
    arrivals_by_date = {
        order.expected_date: order.order_units for order in plan_item_orders(on_hand=30)
    }
    on_hand = 30
    for n in range(56):
        on_hand += arrivals_by_date.get(date(2017, 1, 1) + timedelta(n), 0) - (
            2 + 4 * (n % 2)
        )
        assert 0 < on_hand < 60


def test_higher_fixed_freight_reduces_order_frequency():
    baseline_orders = plan_item_orders()
    high_freight_orders = plan_item_orders(fixed_freight=5.0)
    assert (len(baseline_orders), len(high_freight_orders)) == (8, 2)
    assert all(
        order.freight == pytest.approx(5 + 0.01 * order.goods_cost)
        for order in high_freight_orders
    )


def test_lower_margin_reduces_safety_stock_and_unprofitable_items_are_not_ordered():
    assert (
        plan_item_orders(price=6.1)[0].order_up_to < plan_item_orders()[0].order_up_to
    )
    assert plan_item_orders(price=6.0) == []


def test_on_hand_and_in_transit_stock_is_not_reordered():
    in_transit_purchase = purchase(
        quantity=200, day=date(2017, 1, 3), po_date=trading_date(12, 29)
    )
    assert plan_item_orders(on_hand=200, more_purchases=[in_transit_purchase]) == []


def test_order_without_delivery_date_counts_as_in_transit_only_if_recent():
    assert (
        plan_item_orders(
            more_purchases=[
                purchase(quantity=500, day=None, po_date=trading_date(12, 29))
            ]
        )
        == []
    )
    assert plan_item_orders(
        more_purchases=[purchase(quantity=500, day=None, po_date=trading_date(6, 1))]
    )


def test_plan_excludes_closed_stores_and_discontinued_items_but_keeps_slow_movers():
    dates_through_october = [trading_date(10, 31) - timedelta(n) for n in range(100)]
    closed_store_sales = [sale(2, day=day) for day in dates_through_october]
    discontinued_sales = [sale(3, day=day) for day in dates_through_october]
    uncounted_store_sale = sale(4, day=trading_date(12, 30))
    slow_mover_sale = sale(5, day=trading_date(3, 1))
    orders = plan_item_orders(
        more_sales=[
            *closed_store_sales,
            *discontinued_sales,
            uncounted_store_sale,
            slow_mover_sale,
        ],
        more_stock=[stock(3, 200), stock(5, on_hand=0)],
    )
    assert {order.store for order in orders} == {1, 4, 5}


def test_december_peak_does_not_inflate_january_forecast():
    days = [trading_date(1, 1) + timedelta(n) for n in range(366)]
    sales = [sale(quantity=30 if day.month == 12 else 10, day=day) for day in days]
    sales += [sale(brand=200, quantity=3, day=day) for day in days[-28:]]
    forecasts = (
        forecast_demand(table("retail_sales", sales), TRADING_YEAR, 56)
        .orderBy("brand")
        .collect()
    )
    assert [row.mean_daily for row in forecasts] == pytest.approx([10, 1], rel=0.15)


def test_plan_costs_less_than_prior_month_baseline_on_holdout_weeks(spark, medium_dir):
    data = DataFolder(spark, medium_dir)
    training_period = Calendar(trading_date(1, 1), trading_date(8, 31))
    sales_df = balancing.filter_sales_in_period(
        data.sales, Calendar(trading_date(8, 4), trading_date(10, 26))
    ).filter("sales_price > 0")
    holdout_demand = defaultdict(lambda: [0] * 56)
    prior_month_units = Counter()
    for store, brand, day, units in (
        sales_df.groupBy("store", "brand", "sales_date").sum("sales_quantity").collect()
    ):
        if day <= training_period.last_day:
            prior_month_units[store, brand] += units
        else:
            holdout_demand[store, brand][(day - trading_date(9, 1)).days] = units
    initial_stock = {item: units // 2 for item, units in prior_month_units.items()}
    closing_stock_df = count(
        *(stock(*item, on_hand=units) for item, units in initial_stock.items())
    )
    orders_df = replenishment.plan_replenishment(
        data.sales,
        data.purchases,
        data.catalog,
        closing_stock_df,
        data.invoices,
        training_period,
    )
    planned_orders = {
        (
            (row.store, row.brand),
            (row.order_date - trading_date(9, 1)).days,
        ): row.order_units
        for row in orders_df.collect()
    }
    baseline_orders = {
        (item, day): math.ceil(units / 4)
        for item, units in prior_month_units.items()
        for day in range(0, 56, 7)
    }
    catalog_by_brand = {
        row.brand: row
        for row in data.catalog.filter(
            "price > purchase_price AND purchase_price > 0"
        ).collect()
    }

    def simulate_cost(orders):
        """Return lost margin plus holding cost, assuming a one-week lead time for every order."""
        total = 0.0
        for item in {*holdout_demand, *initial_stock, *(item for item, _ in orders)}:
            on_hand = initial_stock.get(item, 0)
            catalog_row = catalog_by_brand.get(item[1])
            for day, units in enumerate(holdout_demand[item] if catalog_row else ()):
                on_hand += orders.get((item, day - 7), 0)
                total += max(units - on_hand, 0) * (
                    catalog_row.price - catalog_row.purchase_price
                )
                on_hand = max(on_hand - units, 0)
                total += on_hand * catalog_row.purchase_price * 0.25 / 365
        return total

    assert simulate_cost(planned_orders) < simulate_cost(baseline_orders)


def test_orders_share_one_review_schedule_per_vendor_and_store(spark, small_dir):
    orders = jobs.replenishment_plan(spark, small_dir).collect()
    assert (
        len({(order.store, order.brand, order.order_date) for order in orders})
        == len(orders)
        > 0
    )
    review_intervals = defaultdict(set)
    for order in orders:
        review_intervals[order.vendor_number, order.store].add(order.review_weeks)
        assert order.order_units > 0 and order.freight >= 0
        assert (order.order_date - date(2017, 1, 1)).days % (
            7 * order.review_weeks
        ) == 0
    assert all(len(weeks) == 1 for weeks in review_intervals.values())
