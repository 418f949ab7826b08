"""End-to-end job tests with hand-calculated expected results."""

import pytest

from tests.compare import assert_rows_equal
from tests.rows import (
    make_csv_line_rows,
    listing,
    trading_date,
    purchase,
    sale,
    stock,
    write_data_dir,
)
from tillbook import registry
from tillbook.audits.profiles import profile_tables

# Both products cost 4.
CATALOG = [listing(100, 4.0), listing(200, 4.0)]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, *args, **tables):
        data_dir = write_data_dir(
            tmp_path / "data", **{"price_catalog": CATALOG, **tables}
        )
        return registry.jobs()[name](spark, data_dir, *args)

    return run_job


def test_profile_is_within_tolerance_for_high_cardinality_column(spark):
    df = spark.range(2_000_000).selectExpr("IF(id % 4 = 0, -1, id) AS n")
    profile = profile_tables({"numbers": df}).first()
    assert profile.approx_distinct == pytest.approx(1_500_001, rel=0.02)
    assert profile.approx_top_count == 500_000


def test_profile_counts_mode_over_all_rows_of_large_table(spark):
    df = spark.range(20_000_000).selectExpr(
        "id % 1000 AS even", "IF(id < 1000, id, NULL) AS unique"
    )
    profile_df = profile_tables({"numbers": df})
    assert_rows_equal(
        profile_df.select("column_name", "approx_top_count"),
        [("even", 20_000), ("unique", 1)],
    )
