"""Audit jobs that run against a data directory.

Jobs that check stored tables open the warehouse under ``built_dir`` read-only. If it is omitted,
they check what a refresh would write, which shows whether the data would produce a valid warehouse.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.audits import drift, profiles, sampling, sources, trading, warehouse
from tillbook.functions.calendar import TRADING_YEAR, Calendar
from tillbook.operators.joins import union_by_name
from tillbook.plans import star
from tillbook.plans.refresh import (
    load_dimensions,
    open_warehouse,
    open_or_build_warehouse,
)
from tillbook.plans.silver import load_costed_sales, load_unit_costs
from tillbook.sources.folder import DataFolder
from tillbook.sources.schemas import SOURCE_SCHEMAS


def warehouse_acceptance(
    spark: SparkSession,
    data_dir: str,
    built_dir: str | None = None,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Run the 15 warehouse acceptance checks for empty tables, duplicate keys, orphan keys and missing rows."""
    data = DataFolder(spark, data_dir)
    return warehouse.run_acceptance_checks(
        open_or_build_warehouse(data, built_dir, calendar), data.sales
    )


def audit_table_counts(
    spark: SparkSession,
    data_dir: str,
    built_dir: str | None = None,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Count the rows visible to readers in each of the five published tables."""
    published_warehouse = open_or_build_warehouse(
        DataFolder(spark, data_dir), built_dir, calendar
    )
    return warehouse.count_table_rows(published_warehouse.open(*star.STAR_TABLES))


def warehouse_fault_report(
    spark: SparkSession,
    data_dir: str,
    built_dir: str | None = None,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Return the stored rows that fail key or profit checks, so each failure can be traced and fixed."""
    return warehouse.find_failing_rows(
        open_or_build_warehouse(DataFolder(spark, data_dir), built_dir, calendar)
    )


def audit_unique_keys(
    spark: SparkSession,
    data_dir: str,
    built_dir: str | None = None,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Check that each published dimension has unique keys, so joins cannot fan out sales rows."""
    table_names = [dimension.table for dimension in star.DIMENSIONS]
    return warehouse.count_dimension_keys(
        open_or_build_warehouse(
            DataFolder(spark, data_dir), built_dir, calendar, table_names
        ).open(*table_names)
    )


def audit_orphan_keys(
    spark: SparkSession,
    data_dir: str,
    built_dir: str | None = None,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Find fact table foreign keys with no matching dimension row, with the line count and revenue for each."""
    if built_dir:
        tables = open_warehouse(spark, built_dir).open(*star.STAR_TABLES)
        return warehouse.find_orphan_keys(tables[star.FACT_TABLE], tables)
    data = DataFolder(spark, data_dir)
    keyed_sales_df = star.with_foreign_keys(data.sales, calendar).withColumnRenamed(
        "sales_dollars", "revenue_gross"
    )
    return warehouse.find_orphan_keys(keyed_sales_df, load_dimensions(data, calendar))


def audit_profit_invariant(
    spark: SparkSession, data_dir: str, built_dir: str | None = None
) -> DataFrame:
    """Count lines per store where gross profit is below net profit, separating tax refunds from real violations."""
    if built_dir:
        fact_df = open_warehouse(spark, built_dir).table(star.FACT_TABLE)
        return warehouse.check_profit_invariant(
            fact_df.withColumnRenamed("store_fk", "store")
        )
    return warehouse.check_profit_invariant(
        load_costed_sales(DataFolder(spark, data_dir))
    )


def audit_reconciliation(
    spark: SparkSession, data_dir: str, built_dir: str | None = None
) -> DataFrame:
    """Reconcile line counts, revenue and anomalies per product between the stored fact table and its source."""
    data = DataFolder(spark, data_dir)
    published_warehouse = open_or_build_warehouse(
        data, built_dir, tables=[star.FACT_TABLE]
    )
    return warehouse.reconcile_sales(
        data.sales, published_warehouse.table(star.FACT_TABLE)
    )


def audit_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product, vendor and store keys whose source rows have conflicting attributes."""
    data = DataFolder(spark, data_dir)
    return sources.find_key_conflicts(
        data.catalog, data.sales, union_by_name(data.opening_stock, data.closing_stock)
    )


def audit_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in each source to detect exports that were loaded twice."""
    data = DataFolder(spark, data_dir)
    return sources.count_duplicate_rows(
        {name: data.table(name) for name in SOURCE_SCHEMAS}
    )


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the six sources: nulls, text needing cleaning, cardinality, range and mode frequency."""
    data = DataFolder(spark, data_dir)
    return profiles.profile_tables({name: data.raw(name) for name in SOURCE_SCHEMAS})


def csv_schema_drift(
    spark: SparkSession,
    data_dir: str,
    schemas: Mapping[str, StructType] = SOURCE_SCHEMAS,
) -> DataFrame:
    """Check each delivered file against its declared schema for missing columns, new columns and type changes."""
    return drift.detect_schema_drift(DataFolder(spark, data_dir).deliveries(), schemas)


def audit_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales and purchase lines whose dollar amount does not match price times quantity."""
    data = DataFolder(spark, data_dir)
    return sources.find_amount_mismatches(data.sales, data.purchases)


def duplicate_product_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of product IDs that refer to the same product."""
    return sources.find_duplicate_listings(DataFolder(spark, data_dir).catalog)


def excluded_revenue_bridge(
    spark: SparkSession, data_dir: str, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Summarize lines and revenue by exclusion reason to reconcile raw sales, headline totals and rankings."""
    data = DataFolder(spark, data_dir)
    return trading.summarize_excluded_revenue(
        data.sales, load_unit_costs(data), data.catalog, calendar
    )


def store_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a store reported no sales while other stores did."""
    return trading.find_reporting_gaps(DataFolder(spark, data_dir).sales)


def sales_day_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in daily units sold, relative to the same store and weekday."""
    return trading.find_daily_outliers(DataFolder(spark, data_dir).sales)


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the latest eligible sale, exposing refunds that have no matching sale."""
    return trading.match_returns_to_sales(DataFolder(spark, data_dir).sales)


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = sampling.SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of each store's sales lines, weighted to estimate totals."""
    return sampling.sample_per_store(DataFolder(spark, data_dir).sales, size, seed)
