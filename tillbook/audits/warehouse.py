"""Data quality checks for the star schema. Failures are returned as rows rather than raised."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from tillbook.functions.measures import (
    HALF_CENT,
    is_unflagged,
    is_zero_price,
    sum_columns,
    sum_or_zero,
)
from tillbook.operators.joins import LookupTable, multi_lookup_join, union_by_name
from tillbook.operators.tasks import in_bounded_tasks
from tillbook.plans.star import DIMENSIONS, FACT_TABLE, STAR_TABLES, Dimension
from tillbook.sinks.scratch import stage
from tillbook.sinks.warehouse import Warehouse

Tables = Mapping[str, DataFrame]

# Tolerance for floating-point error when comparing gross and net profit.
_PROFIT_TOLERANCE = 1e-6


def count_table_rows(tables: Tables) -> DataFrame:
    """Return the row count of each table as ``n_rows``."""
    return union_by_name(
        *(
            df.selectExpr(f"'{name}' AS table_name", "count(*) AS n_rows")
            for name, df in tables.items()
        )
    )


def count_dimension_keys(tables: Tables) -> DataFrame:
    """Count distinct keys (``n_keys``) and duplicates (``n_extra_rows``) per dimension. Null counts as a key."""
    return union_by_name(
        *(
            tables[dimension.table]
            .groupBy(dimension.key)
            .count()
            .selectExpr(
                f"'{dimension.table}' AS table_name",
                "count(*) AS n_keys",
                "coalesce(sum(count - 1), 0) AS n_extra_rows",
            )
            for dimension in DIMENSIONS
        )
    )


def find_orphan_keys(fact: DataFrame, dimensions: Tables) -> DataFrame:
    """Return foreign key values with no dimension row, including null, with their line counts and revenue.

    All four keys are aggregated in one pass over the fact table before joining the dimensions. Runs eagerly.
    """
    with in_bounded_tasks(fact, shuffled=True) as bounded_fact:
        return stage(
            _aggregate_by_foreign_key(
                bounded_fact, dimensions, *sum_columns("revenue_gross")
            )
            .filter("is_orphan")
            .drop("is_orphan")
        )


def _aggregate_by_foreign_key(
    fact: DataFrame, dimensions: Tables, *aggregates: Column
) -> DataFrame:
    """Compute ``n_lines``, ``aggregates`` and an ``is_orphan`` flag for each value of each foreign key.

    A task holds an aggregation buffer per distinct value, which can mean one per row. A large ``fact`` should
    therefore come from ``in_bounded_tasks`` with ``shuffled=True``.
    """
    dimension_keys = union_by_name(
        *(
            dimensions[d.table].selectExpr(
                f"'{d.foreign_key}' AS fk_name", f"{d.key} AS key_value"
            )
            for d in DIMENSIONS
        )
    )
    stack_args = ", ".join(
        f"'{dimension.foreign_key}', {dimension.foreign_key}"
        for dimension in DIMENSIONS
    )
    return (
        fact.selectExpr(
            "*", f"stack({len(DIMENSIONS)}, {stack_args}) AS (fk_name, key_value)"
        )
        .groupBy("fk_name", "key_value")
        .agg(count("*").alias("n_lines"), *aggregates)
        .join(
            dimension_keys.distinct().withColumn("is_orphan", lit(False)),
            ["fk_name", "key_value"],
            "left",
        )
        .fillna({"is_orphan": True})
    )


def _is_gross_below_net() -> Column:
    return col("profit_gross") < col("profit_net") - _PROFIT_TOLERANCE


def check_profit_invariant(lines: DataFrame) -> DataFrame:
    """Count the unflagged lines per store whose gross profit is below net profit, i.e. whose tax is negative.

    This is expected on returns, where tax is refunded. On any other line it is a data error.
    """
    is_violation = _is_gross_below_net()
    is_return = col("is_return").eqNullSafe(True)
    return (
        lines.filter(is_unflagged())
        .groupBy("store")
        .agg(
            count("*").alias("n_checked"),
            count_if(is_violation & is_return).alias("n_return_violations"),
            count_if(is_violation & ~is_return).alias("n_other_violations"),
        )
    )


def reconcile_sales(sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Compare line counts, gross revenue and zero-price sales per product between the source and the fact table."""

    def aggregate_by_brand(
        prefix: str, df: DataFrame, brand_col: str, revenue_col: str, is_anomaly: Column
    ) -> DataFrame:
        return df.groupBy(col(brand_col).alias("brand")).agg(
            count("*").alias(f"{prefix}_lines"),
            F.sum(revenue_col).alias(f"{prefix}_revenue"),
            count_if(is_anomaly).alias(f"{prefix}_anomalies"),
        )

    totals = union_by_name(
        aggregate_by_brand("source", sales, "brand", "sales_dollars", is_zero_price()),
        aggregate_by_brand(
            "fact", fact, "product_fk", "revenue_gross", col("is_anomalous_zero_price")
        ),
    )
    metric_cols = [
        f"{prefix}_{metric}"
        for metric in ("lines", "revenue", "anomalies")
        for prefix in ("source", "fact")
    ]
    tolerance = (
        f"greatest({HALF_CENT}d, 1e-9 * abs(source_revenue), 1e-9 * abs(fact_revenue))"
    )
    return (
        totals.groupBy("brand")
        .agg(*(sum_or_zero(metric).alias(metric) for metric in metric_cols))
        .selectExpr(
            "*",
            f"""source_lines = fact_lines AND source_anomalies = fact_anomalies
                AND (source_revenue = fact_revenue OR abs(source_revenue - fact_revenue) < {tolerance}) AS agrees""",
        )
    )


def run_acceptance_checks(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Validate a warehouse built from ``sales``, returning one row per check and table.

    ``not_empty`` applies to all five tables, ``unique_key`` and ``no_orphans`` to each dimension, and
    ``row_count`` and ``gross_covers_net`` to the fact table, which is scanned once. The checks run eagerly, in
    bounded tasks. Only a missing table raises an error.
    """
    tables = warehouse.open(*STAR_TABLES)
    with in_bounded_tasks(tables[FACT_TABLE], shuffled=True) as fact:
        return stage(_compute_check_results({**tables, FACT_TABLE: fact}, sales))


def _compute_check_results(tables: Tables, sales: DataFrame) -> DataFrame:
    dimensions = {dimension.table: tables[dimension.table] for dimension in DIMENSIONS}
    key_counts = _aggregate_by_foreign_key(
        tables[FACT_TABLE],
        tables,
        count_if(is_unflagged() & _is_gross_below_net()).alias("n_violations"),
    )
    # Each row has exactly one value per foreign key, so summing over any one key gives the fact table totals.
    fact_totals_sql = f"IF(fk_name = '{DIMENSIONS[0].foreign_key}', '{FACT_TABLE}', NULL), NULL, n_lines, n_violations"
    fact_metrics = key_counts.selectExpr(
        f"stack(2, fk_name, IF(is_orphan, n_lines, 0), NULL, NULL, {fact_totals_sql})"
        " AS (table_name, n_orphans, n_rows, n_violations)"
    )
    metrics = union_by_name(
        count_table_rows(dimensions),
        count_dimension_keys(dimensions),
        fact_metrics.filter("table_name IS NOT NULL").replace(
            {d.foreign_key: d.table for d in DIMENSIONS}
        ),
        sales.selectExpr(
            f"'{FACT_TABLE}' AS table_name",
            "count(*) AS n_sales",
            "0L AS n_rows",
            "0L AS n_violations",
        ),
    )
    # A check evaluates to null for tables it does not apply to.
    failure_count_exprs = {
        "not_empty": "bigint(n_rows = 0)",
        "unique_key": "n_extra_rows",
        "no_orphans": f"IF(table_name = '{FACT_TABLE}', NULL, coalesce(n_orphans, 0))",
        "row_count": "abs(n_rows - n_sales)",
        "gross_covers_net": "n_violations",
    }
    return (
        metrics.groupBy("table_name")
        .agg(*sum_columns(*metrics.columns[1:]))
        .withColumns(
            {check: expr(count_sql) for check, count_sql in failure_count_exprs.items()}
        )
        .unpivot(
            ["table_name", "n_rows"],
            list(failure_count_exprs),
            "check_name",
            "n_failed",
        )
        .filter("n_failed IS NOT NULL")
        .selectExpr(
            "check_name", "table_name", "n_rows", "n_failed", "n_failed = 0 AS passed"
        )
    )


def find_failing_rows(warehouse: Warehouse) -> DataFrame:
    """Return the rows that fail ``no_orphans``, ``gross_covers_net`` or ``unique_key``, once per failed check.

    Fact rows include their keys and amounts for traceability. Duplicate dimension rows (all but the first per key)
    include only ``key_value``. The fact table is aggregated first so that only the few orphan keys are joined.
    """
    tables = warehouse.open(*STAR_TABLES)
    orphans = find_orphan_keys(tables[FACT_TABLE], tables)
    foreign_keys = [dimension.foreign_key for dimension in DIMENSIONS]

    def build_orphan_lookup(key: str) -> LookupTable:
        return LookupTable.of(
            orphans.filter(f"fk_name = '{key}'").selectExpr(
                f"key_value {key}", f"true bad_{key}"
            )
        )

    def build_failure_columns(check: str, table: str, key: Column) -> list[Column]:
        return [
            lit(check).alias("check_name"),
            lit(table).alias("table_name"),
            key.cast("long").alias("key_value"),
        ]

    def find_duplicates(dimension: Dimension) -> DataFrame:
        duplicate_keys = (
            tables[dimension.table].groupBy(dimension.key).count().filter("count > 1")
        )
        duplicate_rows = duplicate_keys.withColumn(
            "copy", explode(sequence(lit(2), "count"))
        )
        return duplicate_rows.select(
            *build_failure_columns("unique_key", dimension.table, col(dimension.key))
        )

    failures = [
        when(
            isnull(key) | col(f"bad_{key}"),
            struct(*build_failure_columns("no_orphans", dimension.table, col(key))),
        )
        for dimension, key in zip(DIMENSIONS, foreign_keys)
    ]
    failures.append(
        when(
            is_unflagged() & _is_gross_below_net(),
            struct(*build_failure_columns("gross_covers_net", FACT_TABLE, lit(None))),
        )
    )
    exploded_failures = inline(array_compact(array(*failures)))
    columns = (
        exploded_failures,
        "inventory_fk",
        *foreign_keys,
        "is_return",
        "revenue_gross",
        "excise_tax",
    )
    orphan_lookups = {key: build_orphan_lookup(key) for key in foreign_keys}
    if all(lookup.is_small for lookup in orphan_lookups.values()):
        failing_rows = multi_lookup_join(tables[FACT_TABLE], orphan_lookups).select(
            *columns
        )
    else:
        # Too many orphan keys to broadcast: fall back to a shuffle join, where each task sorts all its rows.
        with in_bounded_tasks(tables[FACT_TABLE], shuffled=True) as fact:
            failing_rows = stage(
                multi_lookup_join(fact, orphan_lookups).select(*columns)
            )
    return union_by_name(failing_rows, *map(find_duplicates, DIMENSIONS))
