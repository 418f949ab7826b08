"""Catalog change data capture (CDC): the current product dimension and price history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, expr, lit

from tillbook.operators.joins import union_by_name
from tillbook.operators.ordering import deduplicate_by_key, with_window_columns
from tillbook.operators.upserts import MergeOnReadTable
from tillbook.plans.star import PRODUCT_ATTRIBUTES, dim_product


def latest_first_order() -> list[Column]:
    """Return the sort order for change precedence: latest event time, then highest id, never arrival order."""
    return [desc_nulls_last("changed_at"), desc("change_id")]


def initial_prices(catalog: DataFrame) -> DataFrame:
    """Return each product's maximum ``price`` and ``purchase_price`` in the initial catalog."""
    max_prices = (F.max(name).alias(name) for name in ("price", "purchase_price"))
    return catalog.filter("brand IS NOT NULL").groupBy("brand").agg(*max_prices)


class CurrentProducts:
    """The stored product dimension, maintained from CDC inserts, updates and deletes.

    Each row records its latest change, and deleted products are kept as tombstones, so a late-arriving
    older change can neither overwrite a newer one nor restore a deleted product.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.table = MergeOnReadTable(
            spark, f"{output_dir}/gold/current_products", ["brand"]
        )

    def seed(self, catalog: DataFrame) -> None:
        """Initialize the table from the catalog if it does not exist."""
        if not self.table.exists:
            products = dim_product(catalog.filter("brand IS NOT NULL"))
            null_change_columns = (
                "bigint(NULL) AS change_id",
                "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
            )
            self.table.upsert(
                products.selectExpr("*", "false AS is_deleted", *null_change_columns)
            )

    def merge(self, changes: DataFrame) -> None:
        """Upsert a batch of changes, writing only changed products. Idempotent and independent of batch order."""
        incoming = changes.select(
            "brand", *PRODUCT_ATTRIBUTES, "change_id", "is_deleted", "changed_at"
        )
        candidates = union_by_name(
            incoming, self.table.read().withColumn("is_stored", lit(True))
        )
        latest = deduplicate_by_key(
            candidates, ["brand"], [*latest_first_order(), desc_nulls_last("is_stored")]
        )
        self.table.upsert(latest.filter("is_stored IS NULL").drop("is_stored"))

    def read(self) -> DataFrame:
        """Return the active products, each with its latest ``change_id`` or null if it never changed."""
        return (
            self.table.read()
            .filter("NOT is_deleted")
            .select("brand", *PRODUCT_ATTRIBUTES, "change_id")
        )


def price_history(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per continuous period at the same product price and cost.

    ``valid_from`` is inclusive and null for the initial catalog; ``valid_to`` is exclusive and null for the
    current version. A delete closes a version, and an update that changes neither price does not create one.
    """
    listing_expr = "named_struct('price', price, 'purchase_price', purchase_price)"
    effective_changes = deduplicate_by_key(
        changes, ["brand", "changed_at"], latest_first_order()
    )
    events = union_by_name(
        initial_prices(catalog).selectExpr("brand", f"{listing_expr} AS listing"),
        effective_changes.selectExpr(
            "brand",
            f"IF(is_deleted, NULL, {listing_expr}) AS listing",
            "changed_at AS valid_from",
        ),
    )
    with_previous = with_window_columns(
        events, ["brand"], ["valid_from"], previous={"before": col("listing")}
    )
    periods = with_window_columns(
        with_previous.filter("listing IS DISTINCT FROM before").drop("before"),
        ["brand"],
        ["valid_from"],
        running={"version": expr("int(listing IS NOT NULL)")},
        following={"valid_to": col("valid_from")},
    )
    return periods.filter("listing IS NOT NULL").selectExpr(
        "brand", "int(version) AS version", "listing.*", "valid_from", "valid_to"
    )
