"""Column-level profiling for inspecting tables before they are loaded."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, StructField

from tillbook.functions.text import clean_sql, clean_text, literal, quoted
from tillbook.operators.joins import union_by_name

# Log2 of the HyperLogLog register count for distinct counts; gives a relative error of about 0.4%.
_SKETCH_BITS = 16


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per raw table and column. All except ``n_cleaned`` describe the cleaned values.

    The exact statistics and ``approx_distinct`` are computed in one pass without shuffling the input rows.
    ``approx_top_count``, the frequency of the most common value, takes a second full pass. Each task pre-aggregates
    64-bit hashes of its values before the shuffle, so frequent values shuffle few rows.
    """

    def profile_table(name: str) -> DataFrame:
        df = tables[name]
        stats_df = _compute_column_stats(df).join(
            _compute_mode_counts(clean_text(df)), "column_name", "left"
        )
        top_count_sql = "coalesce(top_count, 0) AS approx_top_count"
        return stats_df.selectExpr(
            f"{literal(name)} AS source_name",
            *(
                "column_name",
                "n_rows",
                "n_cleaned",
                "n_nulls",
                "approx_distinct",
                top_count_sql,
            ),
            *("min_number", "max_number", "min_date", "max_date", "max_length"),
        )

    return union_by_name(*map(profile_table, tables))


def _compute_column_stats(df: DataFrame) -> DataFrame:
    def column_stats_sql(field: StructField) -> str:
        raw_sql = quoted(field.name)
        is_string = isinstance(field.dataType, StringType)
        cleaned_sql = clean_sql(raw_sql) if is_string else raw_sql
        number_sql = raw_sql if isinstance(field.dataType, NumericType) else "NULL"
        date_sql = raw_sql if isinstance(field.dataType, DateType) else "NULL"
        return f"""struct(
            {literal(field.name)} AS column_name, count(*) AS n_rows,
            count_if({raw_sql} IS DISTINCT FROM {cleaned_sql}) AS n_cleaned, count_if({cleaned_sql} IS NULL) AS n_nulls,
            hll_sketch_estimate(hll_sketch_agg({_hash_sql(cleaned_sql)}, {_SKETCH_BITS})) AS approx_distinct,
            min(double({number_sql})) AS min_number, max(double({number_sql})) AS max_number,
            min(date({date_sql})) AS min_date, max(date({date_sql})) AS max_date,
            max(length({cleaned_sql if is_string else "string(NULL)"})) AS max_length)"""

    return df.selectExpr(
        f"array({', '.join(map(column_stats_sql, df.schema))}) AS columns"
    ).selectExpr("inline(columns)")


def _compute_mode_counts(df: DataFrame) -> DataFrame:
    hashed_df = df.selectExpr(
        *(f"{_hash_sql(quoted(name))} AS {quoted(name)}" for name in df.columns)
    )
    counts_df = (
        hashed_df.unpivot([], None, "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .count()
    )
    return counts_df.groupBy("column_name").agg(F.max("count").alias("top_count"))


def _hash_sql(expr: str) -> str:
    return f"IF({expr} IS NULL, NULL, xxhash64({expr}))"
