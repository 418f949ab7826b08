"""Full warehouse refresh: bronze, silver, the published star schema and its materialized aggregates."""

import logging
from collections.abc import Collection, Mapping
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.calendar import TRADING_YEAR, Calendar
from tillbook.operators.joins import union_by_name
from tillbook.operators.tasks import in_bounded_tasks
from tillbook.plans import star
from tillbook.plans.bronze import load_exports
from tillbook.plans.costing import UnitCosts, cost_basis, cost_source_counts
from tillbook.plans.silver import load_unit_costs, enrich_sales
from tillbook.plans.sums import StoredSums
from tillbook.session import run_concurrently
from tillbook.sinks.scratch import new_scratch_path
from tillbook.sinks.stored import StoredTable
from tillbook.sinks.warehouse import ParquetPath, Warehouse
from tillbook.sources.exports import PLAIN_CSV, Dialect
from tillbook.sources.folder import DataFolder

log = logging.getLogger(__name__)

# The silver and fact tables hold several unrounded amounts per row, which Snappy compresses poorly.
_SILVER_CODEC = "zstd"


def silver_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the silver table that stores the costed sales lines."""
    return StoredTable(spark, f"{output_dir}/silver/sales", codec=_SILVER_CODEC)


def open_warehouse(
    spark: SparkSession, output_dir: str, database: str | None = None
) -> Warehouse:
    """Open the warehouse that a refresh publishes under ``output_dir``."""
    return Warehouse(spark, f"{output_dir}/warehouse", database)


def full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    calendar: Calendar = TRADING_YEAR,
    *,
    database: str | None = None,
    dialect: Dialect = PLAIN_CSV,
) -> Warehouse:
    """Rebuild every layer under ``output_dir`` from the six CSV exports in ``input_dir``.

    A missing file or a type mismatch fails the run before anything is published. Each table is
    replaced atomically, so the refresh is idempotent and safe to rerun after a failure.
    """
    bronze = load_exports(spark, input_dir, output_dir, dialect)
    sales = bronze["retail_sales"]
    catalog = bronze["price_catalog"]
    costs = UnitCosts.of(bronze["purchases"], catalog)
    dimensions = star.build_dimensions(
        sales, catalog, bronze["beg_inv"], bronze["end_inv"], calendar
    )

    def write_silver_and_fact() -> ParquetPath:
        # Joining large cost lookups sorts full rows, so bound the task size to avoid spilling to disk.
        with in_bounded_tasks(sales, shuffled=not costs.are_small) as lines:
            silver = silver_table(spark, output_dir).replace(enrich_sales(lines, costs))
        with in_bounded_tasks(silver) as lines:
            return write_fact(lines, output_dir, calendar)

    warehouse = open_warehouse(spark, output_dir, database)
    warehouse.publish({star.FACT_TABLE: write_silver_and_fact, **dimensions})
    steps = [
        partial(StoredSums(warehouse).refresh, calendar),
        partial(_log_cost_sources, sales, costs),
        partial(_log_sizes, warehouse, dimensions),
    ]
    run_concurrently(spark, call, steps)
    return warehouse


def _log_cost_sources(sales: DataFrame, costs: UnitCosts) -> None:
    if log.isEnabledFor(logging.INFO):
        for source, n_items in cost_source_counts(cost_basis(sales, costs)).collect():
            log.info("cost source %s: %d items", source, n_items)


def _log_sizes(warehouse: Warehouse, names: Collection[str]) -> None:
    if log.isEnabledFor(logging.INFO):
        for name, df in warehouse.open(*names).items():
            log.info("%s: %d rows", name, df.count())


def write_fact(lines: DataFrame, output_dir: str, calendar: Calendar) -> ParquetPath:
    """Overwrite the fact table with rows built from the silver ``lines``.

    Each file is sorted by date, so that date filters can skip data using Parquet statistics.
    Each task sorts all of its rows, so large inputs should come from ``in_bounded_tasks``.
    """
    table = StoredTable(
        lines.sparkSession, f"{output_dir}/gold/{star.FACT_TABLE}", codec=_SILVER_CODEC
    )
    table.replace(star.fact_sales(lines, calendar).sortWithinPartitions("date_fk"))
    return ParquetPath(table.location, table.schema)


def build_fact(
    data: DataFolder, output_dir: str, calendar: Calendar = TRADING_YEAR
) -> ParquetPath:
    """Rebuild the fact table directly from a folder of typed sources, without writing a silver table."""
    costs = load_unit_costs(data)
    with in_bounded_tasks(data.sales, shuffled=not costs.are_small) as sales:
        return write_fact(enrich_sales(sales, costs), output_dir, calendar)


def publish_star(
    data: DataFolder,
    output_dir: str,
    calendar: Calendar = TRADING_YEAR,
    tables: Collection[str] = star.STAR_TABLES,
) -> Warehouse:
    """Publish the given star-schema tables directly from a folder of typed sources."""
    sources = {
        star.FACT_TABLE: lambda: build_fact(data, output_dir, calendar),
        **load_dimensions(data, calendar),
    }
    warehouse = open_warehouse(data.spark, output_dir)
    warehouse.publish({name: sources[name] for name in tables})
    return warehouse


def open_or_build_warehouse(
    data: DataFolder,
    existing_dir: str | None,
    calendar: Calendar = TRADING_YEAR,
    tables: Collection[str] = star.STAR_TABLES,
) -> Warehouse:
    """Open the warehouse under ``existing_dir`` as is, or build one in shared scratch space if no path is given."""
    if existing_dir:
        return open_warehouse(data.spark, existing_dir)
    return publish_star(data, new_scratch_path(data.spark), calendar, tables)


def load_dimensions(
    data: DataFolder, calendar: Calendar = TRADING_YEAR
) -> dict[str, DataFrame]:
    """Build the four dimensions from a data folder, keyed by table name."""
    return star.build_dimensions(
        data.sales, data.catalog, data.opening_stock, data.closing_stock, calendar
    )


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column with its position, type, row count and null count, scanning each table once."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = ", ".join(
            f"struct('{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,"
            f" count(*) AS n_rows, count(*) - count({name}) AS n_nulls)"
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        )
        profile = df.selectExpr(f"array({column_stats}) AS columns")
        return profile.selectExpr(f"'{table_name}' AS table_name", "inline(columns)")

    return union_by_name(
        *(profile_table(table_name, df) for table_name, df in tables.items())
    )
