"""Detect schema drift in delivered CSV files without ingesting them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType

from tillbook.functions.csv import split_record_sql, cast_field_sql
from tillbook.functions.text import has_value_sql, literal
from tillbook.sources.deliveries import FILE_KEYS, Deliveries

# Candidate types for inference, ordered from narrowest to widest.
_INFERRED_TYPES = (LongType(), DoubleType(), DateType(), StringType())


def detect_schema_drift(
    deliveries: Deliveries, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Compare each file that has a header with its source schema, returning one row per declared or header column.

    Only lines with the same field count as the header are considered. ``n_values`` counts non-null values, ``n_bad``
    counts those that fail to cast to the declared type, and ``found_type`` is the narrowest type that fits all values.
    Fields are pre-aggregated by file, field count and position, so only the counts are joined to the headers.
    """
    deliveries = deliveries.from_sources(schemas)
    dtypes = {field.dataType for schema in schemas.values() for field in schema}.union(
        _INFERRED_TYPES
    )
    type_counts_df = (
        deliveries.body.selectExpr(
            *FILE_KEYS, f"{split_record_sql('line_text')} AS fields"
        )
        .selectExpr(
            *FILE_KEYS,
            "size(fields) AS n_fields",
            "posexplode(fields) AS (place, field)",
        )
        .filter(has_value_sql("field"))
        .groupBy(*FILE_KEYS, "n_fields", (col("place") + 1).alias("position"))
        .agg(
            *(
                expr(
                    f"count({cast_field_sql('field', dtype)}) AS n_{dtype.simpleString()}"
                )
                for dtype in dtypes
            )
        )
    )
    valid_count_cases = " ".join(
        f"WHEN '{dtype.simpleString()}' THEN n_{dtype.simpleString()}"
        for dtype in dtypes
    )
    inferred_type_cases = " ".join(
        f"WHEN n_{dtype.simpleString()} THEN '{dtype.simpleString()}'"
        for dtype in _INFERRED_TYPES
    )
    return (
        _explode_file_columns(deliveries, schemas)
        .join(type_counts_df, [*FILE_KEYS, "n_fields", "position"], "left")
        .selectExpr(
            *FILE_KEYS,
            "column_name",
            "position",
            "IF(position IS NULL, 'missing', IF(declared_type IS NULL, 'undeclared', 'declared')) AS status",
            "coalesce(n_string, 0) AS n_values",
            f"coalesce(n_string - CASE declared_type {valid_count_cases} END, 0) AS n_bad",
            f"CASE n_string {inferred_type_cases} END AS found_type",
        )
    )


def _explode_file_columns(
    deliveries: Deliveries, schemas: Mapping[str, StructType]
) -> DataFrame:
    def type_map_entries_sql(schema: StructType) -> str:
        return ", ".join(
            f"{literal(field.name)}, '{field.dataType.simpleString()}'"
            for field in schema
        )

    schema_cases = " ".join(
        f"WHEN {literal(name)} THEN map({type_map_entries_sql(schema)})"
        for name, schema in schemas.items()
    )
    return (
        deliveries.column_names()
        .selectExpr("*", f"CASE source_name {schema_cases} END AS declared")
        .selectExpr(
            "*", "explode(array_union(map_keys(declared), header)) AS column_name"
        )
        .selectExpr(
            *FILE_KEYS,
            "column_name",
            "size(header) AS n_fields",
            "int(nullif(array_position(header, column_name), 0)) AS position",
            "try_element_at(declared, column_name) AS declared_type",
        )
    )
