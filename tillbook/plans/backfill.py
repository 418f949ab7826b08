"""Infer dimension rows for sold products missing from the catalog, so that product reports include their sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from tillbook.operators.joins import union_by_name
from tillbook.plans.star import PRODUCT_ATTRIBUTES, dim_product


def all_products(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Union the product dimension with the rows from ``infer_missing_products``, flagged by ``is_inferred``."""
    inferred_df = infer_missing_products(sales, catalog).withColumn(
        "is_inferred", lit(True)
    )
    return union_by_name(
        inferred_df, dim_product(catalog).withColumn("is_inferred", lit(False))
    )


def infer_missing_products(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per sold product missing from the catalog, with its ``n_lines`` and ``first_sold`` date.

    Each attribute is the mode across the product's sales lines, with ties broken by the smallest value. Lines are
    pre-aggregated by attribute combination before the catalog join, so best sellers do not cause skew.
    """
    variants = (
        sales.filter("brand IS NOT NULL")
        .groupBy("brand", *PRODUCT_ATTRIBUTES)
        .agg(count("*").alias("n_lines"), F.min("sales_date").alias("first_sold"))
        .join(catalog.select("brand").distinct(), "brand", "left_anti")
    )
    grouping_sets = [["brand"], *(["brand", name] for name in PRODUCT_ATTRIBUTES)]
    value_counts = variants.groupingSets(
        grouping_sets, "brand", *PRODUCT_ATTRIBUTES
    ).agg(F.sum("n_lines").alias("n_lines"), F.min("first_sold").alias("first_sold"))
    return value_counts.groupBy("brand").agg(
        *map(_weighted_mode, PRODUCT_ATTRIBUTES),
        F.max("n_lines").alias("n_lines"),
        F.min("first_sold").alias("first_sold")
    )


def _weighted_mode(name: str) -> Column:
    return F.min(when(col(name).isNotNull(), struct(-col("n_lines"), name)))[
        name
    ].alias(name)
