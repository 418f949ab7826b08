"""Tests that pricing models recover known effects from synthetic sales data."""

import math
import statistics
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.history import executions, plans
from tests.rows import (
    change,
    listing,
    trading_date,
    promotion,
    purchase,
    sale,
    table,
    write_data_dir,
)
from tillbook.models import pricing, promotions, trials
from tillbook.sinks.scratch import stage
from tillbook.sources.folder import DataFolder

UNIT_COST = 6.0
WEEKS = range(40)
PROMOTION_WEEKS = (20, 21)


def week_start_date(week):
    return trading_date(1, 4) + timedelta(weeks=week)


def sold(brand, week, units, price=10.0, store=1):
    return [sale(store, brand, 1, price, week_start_date(week))] * round(units)


def make_weekly_promotion(promotion_id, weeks, brand, store=1, cancelled=False):
    return promotion(
        promotion_id,
        week_start_date(weeks[0]),
        week_start_date(weeks[-1]) + timedelta(6),
        brand,
        store,
        8.0,
        cancelled,
    )


def folder(path, sales, descriptions, promotion_rows, changes=()):
    return write_data_dir(
        path,
        retail_sales=sales,
        price_catalog=[
            listing(brand, UNIT_COST, description=text)
            for brand, text in descriptions.items()
        ],
        promotions={row["promotion_id"]: row for row in promotion_rows}.values(),
        promotion_stores=promotion_rows,
        catalog_changes=changes,
    )


@pytest.fixture(scope="module")
def sample(spark, medium_dir):
    """Return the item-day and promotion trial DataFrames for the medium sample dataset."""
    data = DataFolder(spark, medium_dir)
    item_days_df = trials.item_days(data)
    return item_days_df, stage(trials.build_promotion_trials(data, item_days_df))


def test_elasticity_is_the_slope_of_log_units_on_log_price():
    weekly_observations = enumerate([(1.0, 64), (2.0, 16)] * 4)
    varying_price_sales = [
        sale(quantity=units, price=price, day=week_start_date(week))
        for week, (price, units) in weekly_observations
    ]
    constant_price_sales = [
        sale(brand=200, day=week_start_date(week)) for week in range(8)
    ]
    elasticity_df = pricing.estimate_price_elasticity(
        table("retail_sales", varying_price_sales + constant_price_sales)
    )
    assert_rows_equal(
        elasticity_df.selectExpr("brand", "n_weeks", "elasticity", "exp(intercept)"),
        [(100, 8, -2.0, 64.0)],
    )


def test_demand_curves_beat_no_price_effect_baseline_on_holdout_weeks(sample):
    curves = pricing.DemandCurves.fit(sample[1].filter("last_date < DATE '2016-07-01'"))
    model_loss, baseline_loss = curves.log_losses(
        sample[1].filter("first_date >= DATE '2016-09-01'")
    )
    assert model_loss < 0.99 * baseline_loss


def test_proposed_prices_stay_within_max_price_change(sample):
    rows = pricing.propose_prices(*sample).collect()
    assert len({(row.store, row.brand) for row in rows}) == len(rows) > 0
    for row in rows:
        assert (
            abs(row.proposed_price / row.current_price - 1)
            <= pricing.MAX_PRICE_CHANGE + 1e-9
        )
        assert round(100 * row.proposed_price) % 10 == 9


def test_cancelled_promotions_have_no_mean_effect_and_executed_promotions_lift_sales(
    sample,
):
    rows = promotions.estimate_promotion_effects(sample[1]).collect()
    placebo_effects = [row.extra_profit for row in rows if row.is_cancelled]
    assert abs(statistics.mean(placebo_effects)) < 2 * statistics.stdev(
        placebo_effects
    ) / math.sqrt(len(placebo_effects))
    assert (
        statistics.mean(
            abs(row.extra_profit) > 2 * row.standard_error
            for row in rows
            if row.is_cancelled
        )
        < 0.06
    )
    executed_promotions = [row for row in rows if not row.is_cancelled]
    assert sum(row.units for row in executed_promotions) > 1.2 * sum(
        row.baseline_units for row in executed_promotions
    )


def test_trials_aggregate_exact_date_windows_without_collect_list(spark, tmp_path):
    # (first day, last day, is cancelled) for each promotion, with days as offsets from January 1.
    periods = [
        (-3, 2, False),
        (63, 64, False),
        (60, 127, True),
        (128, 260, False),
        (360, 370, False),
    ]
    dates = {day: trading_date(1, 1) + timedelta(day) for day in range(-3, 371)}
    promotion_rows = [
        promotion(promotion_id, dates[first], dates[last], cancelled=is_cancelled)
        for promotion_id, (first, last, is_cancelled) in enumerate(periods)
    ]
    sales = [sale(quantity=day + 1, day=dates[day]) for day in range(366)]
    data = DataFolder(spark, folder(tmp_path, sales, {100: "Gin"}, promotion_rows))
    promoted_days = {
        day
        for first, last, is_cancelled in periods
        if not is_cancelled
        for day in range(first, last + 1)
    }
    expected = []
    for promotion_id, (first, last, _) in enumerate(periods):
        trial_days = {day for day in range(366) if first <= day <= last}
        baseline_days = (
            {day for day in range(366) if first - 56 <= day <= last + 56}
            - trial_days
            - promoted_days
        )
        expected.append(
            (
                promotion_id,
                sum(trial_days) + len(trial_days),
                sum(baseline_days) + len(baseline_days),
                len(trial_days) / len(baseline_days),
            )
        )
    with executions(spark) as query_executions:
        trials_df = trials.build_promotion_trials(data, trials.item_days(data))
        assert_rows_equal(
            trials_df.select("promotion_id", "own.units", "usual.units", "busyness"),
            expected,
        )
    assert "collect_list" not in plans(query_executions)


def test_each_item_day_is_valued_once_at_its_effective_list_price(spark, tmp_path):
    changes = [
        change(1, datetime(2016, 1, 2, 9), 1, price=11.0),
        change(2, datetime(2016, 1, 2, 17), 1, price=12.0),
        change(3, datetime(2016, 1, 3, 9), 1, price=12.0),
        change(4, datetime(2016, 1, 4, 9), 1, deleted=True),
        change(5, datetime(2016, 1, 5, 9), 1, price=10.0),
        change(6, datetime(2016, 1, 3, 9), 2, price=7.0),
    ]
    list_values_by_brand = {
        1: (10, 10, 12, 12, 0, 10),
        2: (0, 0, 0, 7, 7, 7),
        3: (0,) * 6,
    }
    data_dir = write_data_dir(
        tmp_path,
        retail_sales=[
            sale(brand=brand, day=trading_date(1, 1 + day))
            for brand in list_values_by_brand
            for day in range(6)
        ],
        purchases=[purchase(brand=brand) for brand in list_values_by_brand],
        price_catalog=[listing(1)],
        catalog_changes=changes,
    )
    expected = [
        (brand, day, float(value))
        for brand, daily_values in list_values_by_brand.items()
        for day, value in enumerate(daily_values)
    ]
    assert_rows_equal(
        trials.item_days(DataFolder(spark, data_dir)).select(
            "brand", "day", "list_value"
        ),
        expected,
    )
