"""Test that approximate reports match exact results within their error bounds."""

import math

import pytest

from tests.compare import assert_rows_equal, fetch_sql_rows
from tillbook.reports import estimates, jobs


@pytest.fixture(params=["medium_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_items_are_within_five_percent(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT vendor_no, date_trunc('month', sales_date)::DATE AS month, count(*), count(DISTINCT inventory_id)
           FROM sales WHERE inventory_id IS NOT NULL AND vendor_no IS NOT NULL AND sales_date IS NOT NULL
           GROUP BY CUBE (vendor_no, month)""",
    )
    approx = {
        (row.vendor_no, row.month_start): row
        for row in jobs.approx_distinct_items(spark, data_dir).collect()
    }
    assert len(approx) == len(exact)
    for vendor, month, n_lines, n_items in exact:
        assert approx[vendor, month].n_lines == n_lines
        assert abs(approx[vendor, month].approx_items - n_items) <= max(
            1, 0.05 * n_items
        )


def test_distinct_estimate_is_invariant_to_duplicates_and_row_order(spark):
    columns = (
        "string(id) AS inventory_id",
        "id % 3 AS vendor_no",
        "DATE '2016-01-01' AS sales_date",
    )
    sales_df = spark.range(60_000, numPartitions=1).selectExpr(*columns)
    expected_df = estimates.estimate_distinct_items(sales_df).selectExpr(
        "vendor_no", "month_start", "2 * n_lines", "approx_items"
    )
    assert_rows_equal(
        estimates.estimate_distinct_items(sales_df.union(sales_df).repartition(7)),
        expected_df,
    )


def test_margin_quantile_rank_error_is_within_one_percent(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT vendor_no, list_sort(list(100 * profit_net / revenue_net))
           FROM counted WHERE vendor_no IS NOT NULL AND profit_net IS NOT NULL AND revenue_net >= 0.005
           GROUP BY vendor_no""",
    )
    approx = {
        row.vendor_no: row
        for row in jobs.approx_margin_quantiles(spark, data_dir).collect()
    }
    assert len(approx) == len(exact)
    for vendor, margins in exact:
        n_lines, *quantiles = approx[vendor][1:]
        assert n_lines == len(margins)
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            allowed_range = margins[
                max(math.floor((probability - 0.01) * n_lines) - 1, 0) : math.ceil(
                    (probability + 0.01) * n_lines
                )
                + 1
            ]
            assert allowed_range[0] - 1e-6 <= value <= allowed_range[-1] + 1e-6


def test_best_sellers_match_exact_heavy_hitters(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT date_trunc('month', sales_date)::DATE AS month, brand, count(*) AS n,
                  sum(count(*)) OVER (PARTITION BY month) AS month_lines
           FROM sales WHERE brand IS NOT NULL AND sales_date IS NOT NULL
           GROUP BY month, brand QUALIFY 500 * n >= month_lines""",
    )
    assert_rows_equal(jobs.approx_best_sellers(spark, data_dir), exact)
