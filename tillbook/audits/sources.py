"""Source table checks for duplicate rows, key conflicts, amount mismatches and duplicate product listings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tillbook.functions.measures import HALF_CENT, all_not_null
from tillbook.functions.text import normalize_text
from tillbook.operators.joins import union_by_name
from tillbook.operators.near_text import find_one_edit_matches
from tillbook.plans.star import PRODUCT_ATTRIBUTES


def count_duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count exact duplicate rows per table to detect exports that were loaded twice.

    Rows are shuffled as 128-bit fingerprints, a tenth of their size. For a trillion rows, the
    probability of any hash collision is about one in 10**15.
    """

    def summarize_duplicates(name: str, df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so include a bitmask of the null columns in the hash.
        null_mask_sql = " + ".join(
            f"{2**i}L * int({column} IS NULL)" for i, column in enumerate(df.columns)
        )
        hash_cols = (
            expr(f"xxhash64({seed}, {null_mask_sql}, {', '.join(df.columns)})")
            for seed in (1, 2)
        )
        return (
            df.groupBy(*hash_cols)
            .agg(count("*").alias("copies"))
            .selectExpr(
                f"'{name}' AS source_name",
                "coalesce(sum(copies), 0) AS n_rows",
                "count(*) AS n_distinct",
                "count_if(copies > 1) AS n_repeated",
                "coalesce(max(copies), 0) AS max_copies",
            )
        )

    return union_by_name(
        *(summarize_duplicates(name, df) for name, df in tables.items())
    )


def find_key_conflicts(
    catalog_df: DataFrame, sales_df: DataFrame, stock_counts_df: DataFrame
) -> DataFrame:
    """Find product, vendor and store keys with conflicting source attributes that the dimension had to resolve."""

    def find_conflicts(
        table_name: str, df: DataFrame, key: str, attributes: Sequence[str]
    ) -> DataFrame:
        variants_df = df.filter(all_not_null(key)).groupBy(key, *attributes).count()
        return (
            variants_df.groupBy(
                lit(table_name).alias("table_name"), col(key).alias("key_value")
            )
            .agg(F.sum("count").alias("n_rows"), count("*").alias("n_variants"))
            .filter("n_variants > 1")
        )

    return union_by_name(
        find_conflicts("dim_product", catalog_df, "brand", PRODUCT_ATTRIBUTES),
        find_conflicts("dim_vendor", sales_df, "vendor_no", ["vendor_name"]),
        find_conflicts("dim_store", stock_counts_df, "store", ["city"]),
    )


def find_amount_mismatches(sales_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
    """Find sales and purchase lines whose amount differs from price times quantity by more than half a cent."""
    sales_lines_df = sales_df.selectExpr(
        "'retail_sales'",
        "store",
        "brand",
        "sales_date",
        "sales_quantity",
        "sales_price",
        "sales_dollars",
    )
    purchase_lines_df = purchases_df.selectExpr(
        "'purchases'",
        "store",
        "brand",
        "receiving_date",
        "quantity",
        "purchase_price",
        "dollars",
    )
    return (
        sales_lines_df.union(purchase_lines_df)
        .toDF(
            "source_name",
            "store",
            "brand",
            "line_date",
            "quantity",
            "unit_price",
            "dollars",
        )
        .selectExpr("*", "dollars - quantity * unit_price AS difference")
        .filter(F.abs("difference") > HALF_CENT)
    )


def find_duplicate_listings(catalog_df: DataFrame) -> DataFrame:
    """Find pairs of product IDs that refer to the same product, splitting its sales in the rankings.

    Two listings match if, after normalizing case and whitespace, their sizes are equal and their
    descriptions have an edit distance of at most one.
    """
    listings_df = catalog_df.select(
        col("brand").alias("id"),
        normalize_text("size").alias("block"),
        normalize_text("description").alias("text"),
    )
    matches_df = find_one_edit_matches(
        listings_df.filter("id IS NOT NULL AND block != '' AND text != ''")
    )
    return matches_df.toDF("brand_a", "brand_b", "distance")
