"""Parsing of delivered CSV files, each with its own header and one record per line.

Lines are parsed in their input partitions and only the headers move between executors, so one large
file parallelizes as well as many small ones.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from tillbook.functions.csv import split_record_sql, cast_field_sql
from tillbook.functions.text import clean_sql, has_value_sql, literal, trim_sql
from tillbook.operators.joins import lookup_join
from tillbook.sinks.scratch import stage

FILE_KEYS = ["source_name", "file_name"]

# Sampling interval in lines. The sample is staged with the headers and used to identify large files.
_LINES_PER_NOTE = 100


@dataclass(frozen=True)
class Deliveries:
    """Raw CSV lines with the columns ``source_name``, ``file_name``, ``line_no`` and ``line_text``.

    ``body`` holds the data lines. ``outline`` holds the headers and a sample of data lines with null text.
    """

    outline: DataFrame
    body: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "Deliveries":
        """Stage the headers and line sample in one pass, so only parsing needs another full scan."""
        sampled_lines = lines.filter(col("line_no") % _LINES_PER_NOTE == 1)
        outline = sampled_lines.withColumn(
            "line_text", expr("IF(line_no = 1, line_text, NULL)")
        )
        return cls(stage(outline), lines.filter("line_no > 1"))

    def from_sources(self, sources: Collection[str]) -> "Deliveries":
        """Filter to the files whose ``source_name`` is in ``sources``."""
        source_filter = col("source_name").isin(*sources)
        return Deliveries(
            self.outline.filter(source_filter), self.body.filter(source_filter)
        )

    def column_names(self) -> DataFrame:
        """Return the trimmed column names as ``header`` for each file that has a header line."""
        header_expr = f"transform({split_record_sql('line_text')}, name -> {trim_sql('name')}) AS header"
        return self.outline.filter("line_no = 1").selectExpr(*FILE_KEYS, header_expr)

    def parse(self, schemas: Mapping[str, StructType]) -> DataFrame:
        """Parse the data lines of all given sources in one pass. Use ``typed_columns`` to select one source's columns.

        Each row also has its file keys, ``line_no``, an ``undeclared`` map of extra columns, an ``n_nulls``
        count over the declared columns, and a ``reason`` that is null for valid lines and otherwise the first of:

        * ``missing_column``: the header is missing or lacks a declared column;
        * ``field_count``: the line has more or fewer fields than the header;
        * ``bad_value``: a value is malformed or out of range for its type.

        Invalid lines also retain their ``line_text``.
        """
        deliveries = self.from_sources(schemas)
        slot_types = {
            slot: field.dataType
            for schema in schemas.values()
            for slot, field in _column_slots(schema).items()
        }
        joined_df = lookup_join(
            deliveries.body,
            deliveries._layouts(schemas, list(slot_types)),
            FILE_KEYS,
            keys_from=deliveries.outline,
        )
        split_df = joined_df.selectExpr(
            "*", f"{split_record_sql('line_text')} AS fields"
        )
        extracted_df = split_df.selectExpr(
            "*",
            *(
                f"get(fields, places[{i}]) AS cell_{slot}"
                for i, slot in enumerate(slot_types)
            ),
        )
        # The lambda also keeps this wide projection out of whole-stage code generation, where it would become
        # a single method too large for the JVM to compile.
        typed_df = extracted_df.selectExpr(
            *FILE_KEYS,
            "line_no",
            "line_text",
            "n_declared",
            *(
                f"{cast_field_sql(f'cell_{slot}', data_type)} AS {slot}"
                for slot, data_type in slot_types.items()
            ),
            *(
                f"{has_value_sql(f'cell_{slot}')} AS given_{slot}"
                for slot in slot_types
            ),
            f"transform_values(other_places, (name, place) -> {clean_sql('get(fields, place)')}) AS undeclared",
            """CASE WHEN places IS NULL OR array_contains(places, -1) THEN 'missing_column'
                    WHEN size(fields) != n_fields THEN 'field_count' END AS misfit""",
        )
        non_string_slots = [
            slot for slot, data_type in slot_types.items() if data_type != StringType()
        ]
        has_bad_value = (
            " OR ".join(
                f"(given_{slot} AND {slot} IS NULL)" for slot in non_string_slots
            )
            or "false"
        )
        validated_df = typed_df.selectExpr(
            "*", f"coalesce(misfit, IF({has_bad_value}, 'bad_value', NULL)) AS reason"
        )
        null_count_expr = " - ".join(
            ["n_declared", *(f"int({slot} IS NOT NULL)" for slot in slot_types)]
        )
        invalid_text_expr = "IF(reason IS NULL, NULL, line_text) AS line_text"
        return validated_df.selectExpr(
            *FILE_KEYS,
            "line_no",
            *slot_types,
            "undeclared",
            f"{null_count_expr} AS n_nulls",
            "reason",
            invalid_text_expr,
        )

    def _layouts(
        self, schemas: Mapping[str, StructType], slots: Sequence[str]
    ) -> DataFrame:
        """Return each file's header positions for the slot columns (-1 if missing) and any undeclared columns."""

        def slot_column_names_sql(schema: StructType) -> str:
            fields_by_slot = _column_slots(schema)
            return ", ".join(
                literal(fields_by_slot[slot].name) if slot in fields_by_slot else "NULL"
                for slot in slots
            )

        when_clauses = " ".join(
            f"WHEN {literal(name)} THEN array({slot_column_names_sql(schema)})"
            for name, schema in schemas.items()
        )
        position_expr = "int(array_position(header, name)) - 1"
        headers = self.column_names().selectExpr(
            "*", f"CASE source_name {when_clauses} END AS declared"
        )
        return headers.selectExpr(
            *FILE_KEYS,
            "size(header) AS n_fields",
            "size(array_compact(declared)) AS n_declared",
            f"transform(declared, name -> {position_expr}) AS places",
            f"map_from_entries(transform(array_except(header, declared), name -> (name, {position_expr}))) AS other_places",
        )


def typed_columns(schema: StructType) -> list[Column]:
    """Return expressions that select one source's declared columns from the output of ``Deliveries.parse``."""
    return [
        col(slot).alias(field.name) for slot, field in _column_slots(schema).items()
    ]


def _column_slots(schema: StructType) -> dict[str, StructField]:
    """Map slot names, ``<type>_<index within that type>``, to schema fields. Slots are shared across sources."""
    type_names = [field.dataType.simpleString() for field in schema]
    return {
        f"{type_name}_{type_names[:i].count(type_name)}": field
        for i, (type_name, field) in enumerate(zip(type_names, schema))
    }


def with_file_metadata(text_df: DataFrame, chunked: bool = False) -> DataFrame:
    """Add the source file and block to each row of a batch or streaming text source.

    If ``chunked``, each folder is treated as one logical file whose numbered files are consecutive chunks.
    """
    path_col = "_metadata.file_path"
    offset_col = "_metadata.file_block_start"
    file_name_expr = (
        f"regexp_replace({path_col}, '/[^/]*$', '')" if chunked else path_col
    )
    block_expr = (
        f"struct(length({path_col}), {path_col}, {offset_col})"
        if chunked
        else offset_col
    )
    return text_df.selectExpr(
        f"{file_name_expr} AS file_name", f"{block_expr} AS block", "value AS line_text"
    )


def with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add ``line_no`` to the output of ``with_file_metadata`` without shuffling a whole file into one task.

    Each block is read sequentially by one task, so a line's number is its position in the block plus the
    number of lines in the file's preceding blocks.
    """
    lines = stage(text_df.withColumn("serial", monotonically_increasing_id()))
    block_stats = lines.groupBy("file_name", "block").agg(
        F.max("serial").alias("last"), count("*").alias("n")
    )
    last_line_no = F.sum("n").over(Window.partitionBy("file_name").orderBy("block"))
    line_offsets = block_stats.select(
        "file_name", "block", (last_line_no - col("last")).alias("shift")
    )
    joined_df = lookup_join(lines, line_offsets, ["file_name", "block"])
    return joined_df.selectExpr("file_name", "serial + shift AS line_no", "line_text")
