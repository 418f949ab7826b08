"""Tests for models against holdout data and simple baselines, including target leakage checks."""

import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests.compare import assert_rows_equal, fetch_sql_rows
from tests.rows import listing, sale, table
from tillbook.models import forecasts, products
from tillbook.sources.folder import DataFolder

VALID_SALE_FILTER = "store IS NOT NULL AND brand IS NOT NULL AND sales_quantity > 0"


@pytest.fixture(params=["small_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["medium_dir", "messy_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def get_brands_by_store(input_dir, condition="true"):
    query = f"SELECT store, list(DISTINCT brand) FROM sales WHERE {VALID_SALE_FILTER} AND {condition} GROUP BY store"
    return {store: set(brands) for store, brands in fetch_sql_rows(input_dir, query)}


def group_rows_by_store(df):
    """Collect rows by store, asserting that each store's positions are consecutive from 1."""
    rows_by_store = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row.position):
        rows_by_store[row.store].append(row)
        assert row.position == len(rows_by_store[row.store])
    return rows_by_store


def test_demand_forecast_does_not_leak_holdout_sales(spark, tiny_dir):
    sales_df = DataFolder(spark, tiny_dir).sales
    train_only_forecast_df = forecasts.forecast_demand(
        sales_df.filter(col("sales_date") < forecasts.FORECAST_FROM)
    )
    assert_rows_equal(
        forecasts.forecast_demand(sales_df).drop("actual_units"),
        train_only_forecast_df.drop("actual_units"),
    )


def test_lead_time_prediction_does_not_leak_holdout_deliveries(spark, messy_dir):
    purchases_df = DataFolder(spark, messy_dir).purchases
    delay_days = expr(
        f"IF(receiving_date >= greatest(po_date, DATE '{forecasts.ORDERS_FROM}'), 40, 0)"
    )
    delayed_predictions_df = forecasts.predict_lead_times(
        purchases_df.withColumn("receiving_date", col("receiving_date") + delay_days)
    )
    assert_rows_equal(
        forecasts.predict_lead_times(purchases_df).drop("actual_days"),
        delayed_predictions_df.drop("actual_days"),
    )


def test_cost_prediction_does_not_leak_target_product_cost():
    sales_df = table("retail_sales", [sale(brand=brand) for brand in range(20)])

    def predict_cost(actual_cost):
        catalog_df = table(
            "price_catalog",
            [listing(0, actual_cost), *(listing(brand, 5.0) for brand in range(1, 20))],
        )
        return (
            products.predict_costs(sales_df, catalog_df)
            .filter("brand = 0")
            .first()
            .predicted_cost
        )

    assert predict_cost(9.0) == pytest.approx(predict_cost(None)) == pytest.approx(5.0)


def get_predicted_classes(listings):
    rows = [
        listing(brand, description=description, classification=label)
        for brand, (description, label) in enumerate(listings)
    ]
    predictions_df = products.predict_classes(table("price_catalog", rows))
    return [row.predicted_class for row in predictions_df.orderBy("brand").collect()]


def test_classifier_corrects_wrong_labels_and_imputes_missing_labels():
    labeled_listings = [
        ("Old Gin", 1),
        ("Dry Gin", 1),
        ("Gin", 1),
        ("Old Merlot", 2),
        ("Dry Merlot", 2),
        ("Merlot", 2),
    ]
    assert get_predicted_classes(
        [("Very Rare Unique GIN", 2), (" merlot ", None), *labeled_listings]
    )[:2] == [1, 2]


def test_classifier_treats_placeholder_descriptions_as_null():
    wines = [("Merlot", 2)] * 6
    assert (
        get_predicted_classes([(" NONE ", None), ("NONE", 1), ("none", 1), *wines])[0]
        == get_predicted_classes([(None, None), *wines])[0]
        == 2
    )
