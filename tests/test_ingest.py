"""Tests for ingesting CSV exports and delivered files. All malformed lines are synthetic."""

import logging

import pytest
from pyspark.sql.types import StructType

from tests.compare import assert_rows_equal
from tests.rows import (
    make_csv_lines,
    make_csv_line_rows,
    invoice,
    trading_date,
    make_raw_table,
    record,
    sale,
    write_csv,
    write_data_dir,
)
from tillbook.plans import jobs
from tillbook.session import using
from tillbook.sources.deliveries import (
    Deliveries,
    with_line_numbers,
    typed_columns,
    with_file_metadata,
)
from tillbook.sources.schemas import SOURCE_SCHEMAS

SCHEMA_DDL = "name string, po_number tinyint, price double, day date"
HEADER = "name,po_number,price,day"
BAD_VALUES = {
    "po_number": ["1.5", "300", "1e1", "\u0661", "0x1", " ", "1 2"],
    "price": ["12,99", "1d", "$1", ".", "1.2.3", "9" * 400],
    "day": ["2016", "2016-02-30", "2016-1-5", "2016-01-05 10:00", "0000-01-01"],
}


def make_csv_line(column, value):
    return record(
        {
            "name": "a",
            "po_number": 1,
            "price": 2.5,
            "day": "2016-01-05",
            column: value,
        }.values()
    )


def files(*rows_per_file):
    return Deliveries.of(
        make_raw_table(
            "csv_lines", [row for file_rows in rows_per_file for row in file_rows]
        )
    )


def parse(*lines, first_line=1):
    schema = StructType.fromDDL(SCHEMA_DDL)
    parsed_df = files(make_csv_line_rows("a.csv", lines, "own", first_line)).parse(
        {**SOURCE_SCHEMAS, "own": schema}
    )
    return parsed_df.orderBy("line_no").select(
        *typed_columns(schema), "reason", "line_text"
    )


def test_strings_round_trip_through_csv():
    texts = [
        "plain",
        "a,b",
        '"',
        '""',
        '","',
        'x"y',
        "back\\slash",
        "Ünï \U0001f377",
        'long, "text" ' * 20_000 + ".",
    ]
    parsed_df = parse(HEADER, *(make_csv_line("name", text) for text in texts))
    assert_rows_equal(
        parsed_df.select("name", "reason"),
        [(text, None) for text in texts],
        ordered=True,
    )


def test_parses_quoted_padded_and_null_values():
    parsed_df = parse(
        ' day ,"price",po_number,name',
        '"2016-02-29",\xa0-.5,"-128", ',
        'None,"NULL","", None ',
    )
    expected = [
        ("", -128, -0.5, trading_date(2, 29), None),
        ("None", None, None, None, None),
    ]
    assert_rows_equal(
        parsed_df.select("name", "po_number", "price", "day", "reason"),
        expected,
        ordered=True,
    )


def test_rejects_values_that_fail_strict_parsing():
    lines = [
        make_csv_line(column, value)
        for column, values in BAD_VALUES.items()
        for value in values
    ]
    lines += [
        make_csv_line("price", "1e3"),
        make_csv_line("price", "NaN"),
        make_csv_line("price", " None "),
        HEADER,
    ]
    assert_rows_equal(
        parse(HEADER, *lines).select("line_text", "reason"),
        [(line, "bad_value") for line in lines],
    )


def test_rejection_reason_is_first_failed_check():
    assert [
        row.reason for row in parse(HEADER, "a,bad", "", "a,1,2,2016-01-05,").collect()
    ] == ["field_count"] * 3
    assert parse("name,price,day", "a,bad").first().reason == "missing_column"
    assert parse("a,1,2,2016-01-05", first_line=2).first().reason == "missing_column"


def test_ingest_csv_accepts_custom_source_and_schema(spark, tmp_path):
    lines = make_csv_line_rows(
        "a.csv", ["till no,day", "7,2016-01-05"], "tills"
    ) + make_csv_line_rows("a.csv", ["other", "1"])
    schema = StructType.fromDDL("day date, `till no` smallint")
    ingested_df = jobs.ingest_csv(
        spark, write_data_dir(tmp_path, csv_lines=lines), source="tills", schema=schema
    )
    assert_rows_equal(ingested_df, [("a.csv", 2, trading_date(1, 5), 7)])


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for file_name, n_lines in (("long.csv", 3000), ("short.csv", 2)):
        write_csv(tmp_path / file_name, range(1, n_lines + 1))
    with using(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = with_line_numbers(
            with_file_metadata(spark.read.text(str(tmp_path)))
        ).collect()
    assert len(lines) == 3002
    assert all(line.line_no == int(line.line_text) for line in lines)
