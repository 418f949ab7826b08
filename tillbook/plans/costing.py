"""Unit cost of goods: an item's average purchase price, falling back to its catalog cost."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, when

from tillbook.operators.joins import LookupTable, lookup_join, multi_lookup_join
from tillbook.sinks.scratch import stage

# The values of ``cost_source``.
COST_SOURCE_PURCHASES = "purchases_avg"
COST_SOURCE_CATALOG = "catalog_brand"
COST_SOURCE_MISSING = "missing"

# A null purchase price is treated as zero.
_RECEIPT_MEASURES = {
    "total_quantity": "quantity",
    "goods_cost": "coalesce(purchase_price, 0) * quantity",
}


def filter_receipts(purchases: DataFrame) -> DataFrame:
    """Return the purchase lines with a positive quantity and a non-null ``inventory_id``."""
    return purchases.filter("quantity > 0 AND inventory_id IS NOT NULL")


def receipt_aggregates() -> list[Column]:
    """Return the ``total_quantity`` and ``goods_cost`` aggregate expressions for receipts."""
    return [
        expr(f"sum({expression}) AS {name}")
        for name, expression in _RECEIPT_MEASURES.items()
    ]


def purchase_cost(purchases: DataFrame) -> DataFrame:
    """Compute each item's quantity-weighted mean purchase price over all receipts, regardless of date."""
    totals = (
        filter_receipts(purchases).groupBy("inventory_id").agg(*receipt_aggregates())
    )
    return totals.selectExpr(
        "inventory_id", "total_quantity", "goods_cost / total_quantity AS cost_purch"
    )


def catalog_cost(catalog: DataFrame) -> DataFrame:
    """Compute each product's unweighted mean catalog purchase price, or null if it has none."""
    return (
        catalog.filter("brand IS NOT NULL")
        .groupBy("brand")
        .agg(
            count("*").alias("n_listings"), avg("purchase_price").alias("cost_catalog")
        )
    )


def product_costs(catalog: DataFrame) -> DataFrame:
    """Return a lookup of ``cost_catalog`` by ``brand``."""
    return catalog_cost(catalog).drop("n_listings")


def with_catalog_cost(
    df: DataFrame, catalog: DataFrame | LookupTable, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add ``cost_catalog`` by ``brand``, from either the catalog or a ``LookupTable`` of its ``product_costs``."""
    costs = catalog if isinstance(catalog, LookupTable) else product_costs(catalog)
    return lookup_join(df, costs, "brand", keys_from=keys_from)


@dataclass(frozen=True)
class UnitCosts:
    """Cost lookup tables: ``cost_purch`` by ``inventory_id`` and ``cost_catalog`` by ``brand``."""

    by_item: LookupTable
    by_product: LookupTable

    @classmethod
    def of(cls, purchases: DataFrame, catalog: DataFrame) -> "UnitCosts":
        """Build the cost lookups from all purchases and the catalog."""
        by_item = purchase_cost(purchases).drop("total_quantity")
        return cls(LookupTable.of(by_item), LookupTable.of(product_costs(catalog)))

    @property
    def are_small(self) -> bool:
        """Whether both lookups are small enough to broadcast, so the cost joins need no shuffle."""
        return self.by_item.is_small and self.by_product.is_small

    def resolve(self, df: DataFrame, *, summed: bool = False) -> DataFrame:
        """Add ``cost_unit`` and ``cost_source``, looking up by ``inventory_id`` and falling back to ``brand``.

        Each lookup has unique keys, so no row is dropped or duplicated. Zero is a valid cost. Large lookups
        need an extra scan of ``df`` to detect hot keys; pre-aggregated input (``summed``) is staged first,
        so that this scan does not reread the underlying lines.
        """
        lookups = {"inventory_id": self.by_item, "brand": self.by_product}
        if summed and not self.are_small:
            df = stage(df)
        return multi_lookup_join(df, lookups).selectExpr(
            *df.columns,
            "coalesce(cost_purch, cost_catalog) AS cost_unit",
            f"""CASE WHEN cost_purch IS NOT NULL THEN '{COST_SOURCE_PURCHASES}'
                     WHEN cost_catalog IS NOT NULL THEN '{COST_SOURCE_CATALOG}'
                     ELSE '{COST_SOURCE_MISSING}' END AS cost_source""",
        )

    def attach(self, lines: DataFrame, *, summed: bool = False) -> DataFrame:
        """Add costs like ``resolve``, but leave both cost and source null where ``inventory_id`` is null."""
        has_inventory_id = col("inventory_id").isNotNull()
        return self.resolve(lines, summed=summed).withColumns(
            {
                name: when(has_inventory_id, col(name))
                for name in ("cost_unit", "cost_source")
            }
        )


def cost_basis(sales: DataFrame, costs: UnitCosts) -> DataFrame:
    """Return the unit cost and cost source for each distinct ``inventory_id`` and ``brand`` pair in sales."""
    return costs.resolve(sales.select("inventory_id", "brand").distinct(), summed=True)


def cost_source_counts(basis: DataFrame) -> DataFrame:
    """Count the items in a cost basis by cost source."""
    return basis.groupBy("cost_source").agg(count("*").alias("n_items"))
