"""Warehouse jobs that run against a data directory.

Jobs that persist tables write them under ``output_dir``, by default a new directory in the cluster's
shared scratch space, and return results read back from storage.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.functions.calendar import TRADING_YEAR, Calendar
from tillbook.plans import (
    backfill,
    bronze,
    catalog_feed,
    costing,
    refresh,
    silver,
    star,
)
from tillbook.plans.corrections import CorrectedSales
from tillbook.plans.incremental import IncrementalFact
from tillbook.sinks.scratch import new_scratch_path
from tillbook.sinks.stored import StoredTable
from tillbook.sources.folder import DataFolder
from tillbook.sources.schemas import SOURCE_SCHEMAS


def ingest_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str = "retail_sales",
    schema: StructType | None = None,
) -> DataFrame:
    """Load one source's delivered CSV files into bronze, rejecting any file with a malformed record.

    ``schema`` defaults to the declared schema of ``source``. With an explicit schema, ``source`` may be any name.
    """
    output_dir = output_dir or new_scratch_path(spark)
    bronze.load_files(
        DataFolder(spark, data_dir).deliveries(),
        {source: schema or SOURCE_SCHEMAS[source]},
        output_dir,
    )
    return bronze.bronze_table(spark, output_dir, source).read().drop("undeclared")


def ingest_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered CSV files of all six sources into bronze and return a per-file load report."""
    return bronze.load_files(
        DataFolder(spark, data_dir).deliveries(),
        SOURCE_SCHEMAS,
        output_dir or new_scratch_path(spark),
    )


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the valid records of all deliveries and quarantine malformed ones for the sender to fix."""
    return bronze.quarantine_lines(
        DataFolder(spark, data_dir).deliveries(), output_dir or new_scratch_path(spark)
    )


def flag_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales lines with flags for returns and zero-price sales."""
    return silver.flag_sales(DataFolder(spark, data_dir).sales)


def purchase_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's quantity-weighted mean purchase price."""
    return costing.purchase_cost(DataFolder(spark, data_dir).purchases)


def catalog_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's mean catalog cost, the fallback for items with no purchases."""
    return costing.catalog_cost(DataFolder(spark, data_dir).catalog)


def cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit cost and cost source of each sold item."""
    data = DataFolder(spark, data_dir)
    return costing.cost_basis(data.sales, silver.load_unit_costs(data))


def cost_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sold items by cost source: purchases, catalog or missing."""
    return costing.cost_source_counts(cost_basis(spark, data_dir))


def enrich_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the silver table with all sales lines, adding flags, unit cost, and gross and net profit."""
    data = DataFolder(spark, data_dir)
    table = refresh.silver_table(spark, output_dir or new_scratch_path(spark))
    return table.replace(silver.enrich_sales(data.sales, silver.load_unit_costs(data)))


def fact_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Overwrite the sales fact table: one row per sales line with foreign keys, profit measures and flags."""
    return refresh.build_fact(
        DataFolder(spark, data_dir), output_dir or new_scratch_path(spark), calendar
    ).read(spark)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: one row per catalog product, including unsold ones."""
    return star.dim_product(DataFolder(spark, data_dir).catalog)


def backfill_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer dimension rows for sold products missing from the catalog, and store them with the catalog products."""
    data = DataFolder(spark, data_dir)
    table = StoredTable(
        spark, f"{output_dir or new_scratch_path(spark)}/gold/all_products"
    )
    return (
        table.replace(backfill.all_products(data.sales, data.catalog))
        .filter("is_inferred")
        .drop("is_inferred")
    )


def dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vendor dimension: one row per vendor in sales."""
    return star.dim_vendor(DataFolder(spark, data_dir).sales)


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension: one row per store in either inventory snapshot."""
    data = DataFolder(spark, data_dir)
    return star.dim_store(data.opening_stock, data.closing_stock)


def dim_date(
    spark: SparkSession, data_dir: str, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Build the date dimension with a count of sales lines per day."""
    return star.count_lines_per_day(
        star.dim_date(spark, calendar), DataFolder(spark, data_dir).sales
    )


def publish_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Create or replace the five star-schema tables and return a profile of the published columns."""
    warehouse = refresh.publish_star(
        DataFolder(spark, data_dir), output_dir or new_scratch_path(spark), calendar
    )
    return refresh.describe_tables(warehouse.open(*star.STAR_TABLES))


def incremental_fact_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = TRADING_YEAR,
    through: date | None = None,
) -> DataFrame:
    """Load new months and those with late-arriving rows, restate lines whose cost changed, and return control totals."""
    data = DataFolder(spark, data_dir)
    target = IncrementalFact(
        data.catalog, output_dir or new_scratch_path(spark), calendar
    )
    target.load(data.sales, data.purchases, through)
    return star.control_totals(target.fact.read(), calendar, "cost_source").drop(
        "revenue_gross"
    )


def sales_corrections_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge re-sent and late-arriving deliveries into the stored sales, and return totals by store and date."""
    data = DataFolder(spark, data_dir)
    corrected_sales = CorrectedSales(spark, output_dir or new_scratch_path(spark))
    corrected_sales.seed(data.sales)
    corrected_sales.merge(data.table("sales_corrections"))
    return bronze.store_day_totals(corrected_sales.table.read(), "delivery_id")


def catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the catalog's inserts, updates and deletes to the stored product dimension."""
    data = DataFolder(spark, data_dir)
    products = catalog_feed.CurrentProducts(
        spark, output_dir or new_scratch_path(spark)
    )
    products.seed(data.catalog)
    products.merge(data.table("catalog_changes"))
    return products.read()


def catalog_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 history of each product's list price and cost."""
    data = DataFolder(spark, data_dir)
    table = StoredTable(
        spark, f"{output_dir or new_scratch_path(spark)}/gold/price_history"
    )
    return table.replace(
        catalog_feed.price_history(data.catalog, data.table("catalog_changes"))
    )
