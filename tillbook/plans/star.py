"""The star schema: a line-grain sales fact table and its four dimensions."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, month

from tillbook.functions.calendar import TRADING_YEAR, Calendar
from tillbook.functions.measures import sum_columns
from tillbook.operators.ordering import deduplicate_by_key


@dataclass(frozen=True)
class Dimension:
    """A dimension table, its primary key, and the fact table's foreign key to it."""

    table: str
    key: str
    foreign_key: str


FACT_TABLE = "fact_sales"
DIMENSIONS = (
    Dimension("dim_product", "brand", "product_fk"),
    Dimension("dim_vendor", "vendor_no", "vendor_fk"),
    Dimension("dim_store", "store_id", "store_fk"),
    Dimension("dim_date", "date_id", "date_fk"),
)
STAR_TABLES = (FACT_TABLE, *(dimension.table for dimension in DIMENSIONS))

PRODUCT_ATTRIBUTES = ("description", "size", "volume", "classification")

_NATURAL_KEYS = {
    "inventory_id": "inventory_fk",
    "brand": "product_fk",
    "vendor_no": "vendor_fk",
    "store": "store_fk",
}
_FACT_VALUE_COLUMNS = (
    "sales_quantity",
    "revenue_gross",
    "revenue_net",
    "excise_tax",
    "total_cost",
    "profit_gross",
    "profit_net",
    "is_return",
    "is_anomalous_zero_price",
    "is_cost_missing",
    "cost_source",
)


def dim_product(catalog: DataFrame) -> DataFrame:
    """Deduplicate the catalog to one row per product, taking all attributes from the listing that sorts first."""
    order_by = [asc_nulls_last(name) for name in PRODUCT_ATTRIBUTES]
    return deduplicate_by_key(
        catalog.select("brand", *PRODUCT_ATTRIBUTES), ["brand"], order_by
    )


def dim_vendor(sales: DataFrame) -> DataFrame:
    """Return one row per vendor number in sales, keeping the vendor name that sorts first."""
    return _min_label_per_key(
        sales.filter("vendor_no IS NOT NULL"), "vendor_no", "vendor_name"
    )


def dim_store(opening_stock: DataFrame, closing_stock: DataFrame) -> DataFrame:
    """Return one row per store in either inventory snapshot, to include stores that opened or closed mid-year."""
    stores = opening_stock.select("store", "city").union(
        closing_stock.select("store", "city")
    )
    return _min_label_per_key(
        stores.withColumnRenamed("store", "store_id"), "store_id", "city"
    )


def _min_label_per_key(df: DataFrame, key: str, label: str) -> DataFrame:
    # ``min`` on a string column would sort every input row; ``distinct`` reduces them with a hash aggregate first.
    return deduplicate_by_key(
        df.select(key, label).distinct(), [key], [asc_nulls_last(label)]
    )


def dim_date(spark: SparkSession, calendar: Calendar = TRADING_YEAR) -> DataFrame:
    """Build the date dimension with one row per calendar day."""
    dates = spark.range(calendar.n_days, numPartitions=1).withColumn(
        "date", calendar.day_of("id")
    )
    return dates.selectExpr(
        "id AS date_id",
        "date",
        "year(date) AS year",
        "tinyint(month(date)) AS month",
        "tinyint(quarter(date)) AS quarter",
    )


def infer_calendar(date_dim: DataFrame) -> Calendar:
    """Infer the calendar from a date dimension's earliest and latest dates."""
    return Calendar(*date_dim.agg(F.min("date"), F.max("date")).first())


def build_dimensions(
    sales: DataFrame,
    catalog: DataFrame,
    opening_stock: DataFrame,
    closing_stock: DataFrame,
    calendar: Calendar = TRADING_YEAR,
) -> dict[str, DataFrame]:
    """Build all four dimensions, keyed by table name."""
    return {
        "dim_product": dim_product(catalog),
        "dim_vendor": dim_vendor(sales),
        "dim_store": dim_store(opening_stock, closing_stock),
        "dim_date": dim_date(sales.sparkSession, calendar),
    }


def count_lines_per_day(date_dim: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``n_lines``, the number of sales lines on each day, to the date dimension."""
    daily_counts = sales.groupBy(col("sales_date").alias("date")).count()
    return date_dim.join(daily_counts, "date", "left").selectExpr(
        *date_dim.columns, "coalesce(count, 0) AS n_lines"
    )


def with_foreign_keys(lines: DataFrame, calendar: Calendar = TRADING_YEAR) -> DataFrame:
    """Rename natural keys to the fact table's foreign keys and add ``date_fk``, which is null outside the calendar."""
    return lines.withColumnsRenamed(_NATURAL_KEYS).withColumn(
        "date_fk", calendar.id_of("sales_date")
    )


def fact_sales(lines: DataFrame, calendar: Calendar = TRADING_YEAR) -> DataFrame:
    """Build one fact row per silver line, including lines with no matching dimension row."""
    return with_foreign_keys(lines, calendar).selectExpr(
        *_NATURAL_KEYS.values(), "date_fk", *_FACT_VALUE_COLUMNS
    )


def fact_lines(
    fact: DataFrame, calendar: Calendar, date_range: tuple[date, date] | None = None
) -> DataFrame:
    """Map fact rows back to silver column names, so that every report can also run on a stored fact table.

    ``date_range`` is inclusive and is applied to ``date_fk`` to allow predicate pushdown.
    """
    if date_range:
        fact = fact.filter(
            col("date_fk").between(
                *((day - calendar.first_day).days for day in date_range)
            )
        )
    fk_to_natural_key = {
        foreign_key: name for name, foreign_key in _NATURAL_KEYS.items()
    }
    return fact.withColumnsRenamed(fk_to_natural_key).withColumn(
        "sales_date", calendar.day_of("date_fk")
    )


def control_totals(fact: DataFrame, calendar: Calendar, *extra_keys: str) -> DataFrame:
    """Aggregate line count, revenue and profit by store and month over the whole fact table, to reconcile a load.

    Flagged lines are included, and lines outside the calendar are grouped under a null month.
    """
    return (
        fact_lines(fact, calendar)
        .groupBy("store", month("sales_date").alias("month"), *extra_keys)
        .agg(
            count("*").alias("n_lines"),
            *sum_columns("revenue_gross", "revenue_net", "profit_net")
        )
    )
