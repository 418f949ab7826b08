"""Product and vendor profitability rankings.

Every function takes reportable sales lines or their totals (see ``tillbook.plans.silver``). Lines are
aggregated by key before labels are joined, and only keys with a matching dimension row are ranked.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillbook.functions.measures import (
    ranking_order,
    margin_pct,
    profit_totals,
    sum_columns,
)
from tillbook.operators.joins import lookup_join, union_by_name
from tillbook.operators.ordering import top_k

TOP_N = 10


@dataclass(frozen=True)
class RankingEntity:
    """An entity type to rank, defined by its dimension table, key column and label column."""

    dimension: str
    key: str
    label: str

    def labels(self, dimension: DataFrame) -> DataFrame:
        """Select the dimension's key and label as ``group_key`` and ``group_label``."""
        return dimension.selectExpr(
            f"{self.key} AS group_key", f"{self.label} AS group_label"
        )


RANKING_ENTITIES = {
    "product": RankingEntity("dim_product", "brand", "description"),
    "vendor": RankingEntity("dim_vendor", "vendor_no", "vendor_name"),
}
MEASURES = {"profit": "profit_net", "margin": "margin_net_pct"}

_TOTAL_COLUMNS = ("profit_net", "revenue_net", "units_sold")
_OUTPUT_COLUMNS = ("group_key", "group_label", *_TOTAL_COLUMNS, "margin_net_pct")


def top_n(
    reportable_sales: DataFrame,
    dimension: DataFrame,
    group_by: str,
    rank_by: str,
    n: int = TOP_N,
) -> DataFrame:
    """Return the top ``n`` of ``RANKING_ENTITIES[group_by]`` sorted by ``MEASURES[rank_by]``, with no minimum sales volume."""
    entity = RANKING_ENTITIES[group_by]
    totals = reportable_sales.groupBy(col(entity.key).alias("group_key")).agg(
        *profit_totals()
    )
    return rank_totals(totals.join(entity.labels(dimension), "group_key"), rank_by, n)


def rank_totals(labelled_totals: DataFrame, rank_by: str, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` groups from pre-aggregated, labelled totals."""
    groups = labelled_totals.withColumn("margin_net_pct", margin_pct()).selectExpr(
        *_OUTPUT_COLUMNS
    )
    return groups.orderBy(*ranking_order(MEASURES[rank_by], "group_key")).limit(n)


def entity_totals(reportable_sales: DataFrame, *keys: str) -> DataFrame:
    """Compute partial totals per ``keys`` for every entity in one pass, identified by ``group_by`` and ``group_key``."""
    stack_args = ", ".join(
        f"'{name}', {entity.key}" for name, entity in RANKING_ENTITIES.items()
    )
    totals = reportable_sales.groupBy(
        *keys, *(entity.key for entity in RANKING_ENTITIES.values())
    ).agg(*profit_totals())
    return totals.selectExpr(
        *keys,
        f"stack({len(RANKING_ENTITIES)}, {stack_args}) AS (group_by, group_key)",
        *_TOTAL_COLUMNS,
    )


def all_rankings(
    totals: DataFrame, dimensions: Mapping[str, DataFrame], n: int = TOP_N
) -> DataFrame:
    """Rank each entity type by each measure per ``scope_id``, from ``entity_totals`` that may be partially aggregated."""
    labels = union_by_name(
        *(
            entity.labels(dimensions[entity.dimension]).withColumn(
                "group_by", lit(name)
            )
            for name, entity in RANKING_ENTITIES.items()
        )
    )
    stack_args = ", ".join(f"'{name}', {measure}" for name, measure in MEASURES.items())
    groups = (
        totals.groupBy("scope_id", "group_by", "group_key")
        .agg(*sum_columns(*_TOTAL_COLUMNS))
        .join(labels, ["group_by", "group_key"])
        .withColumn("margin_net_pct", margin_pct())
        .selectExpr("*", f"stack({len(MEASURES)}, {stack_args}) AS (rank_by, score)")
    )
    partition_keys = ["scope_id", "group_by", "rank_by"]
    return top_k(
        groups, partition_keys, ranking_order("score", "group_key"), n
    ).selectExpr(*partition_keys, "position", *_OUTPUT_COLUMNS)


def top_products_within(
    totals: DataFrame, catalog: DataFrame, group_column: str, n: int = TOP_N
) -> DataFrame:
    """Return each group's ``n`` most profitable catalog products, given totals per ``group_column`` and brand."""
    catalog_totals = lookup_join(
        totals, catalog.select("brand").distinct(), "brand", "left_semi"
    )
    return top_k(
        catalog_totals, [group_column], ranking_order("profit_net", "brand"), n
    )


def top_products_per_store(
    reportable_sales: DataFrame, catalog: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return each store's ``n`` most profitable catalog products."""
    totals = (
        reportable_sales.filter("store IS NOT NULL")
        .groupBy("store", "brand")
        .agg(*profit_totals())
    )
    top_products = top_products_within(totals, catalog, "store", n)
    return top_products.select(
        "store",
        "position",
        "brand",
        *_TOTAL_COLUMNS,
        margin_pct().alias("margin_net_pct"),
    )
