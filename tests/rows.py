"""Input row factories. Each provides valid defaults so that tests specify only the relevant fields."""

import csv
import io
import uuid
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.functions.text import clean_text
from tillbook.sources.schemas import SOURCE_SCHEMAS, TABLE_SCHEMAS


def trading_date(month: int, day: int) -> date:
    """Return a date in the default trading year."""
    return date(2016, month, day)


def _item_fields(store: int | None, brand: int | None) -> dict:
    return {
        "inventory_id": f"{store}_TOWN_{brand}",
        "store": store,
        **_product_fields(brand),
    }


def _product_fields(brand: int | None) -> dict:
    return {
        "brand": brand,
        "description": f"P{brand}",
        "size": "750mL",
        "volume": "750",
        "classification": 1,
    }


def _vendor_fields(vendor_no: int | None) -> dict:
    return {
        "vendor_no": vendor_no,
        "vendor_number": vendor_no,
        "vendor_name": f"V{vendor_no}",
    }


def _line_amount(quantity: int | None, price: float | None) -> float | None:
    return None if quantity is None or price is None else round(quantity * price, 2)


def _make_row(table_name: str, defaults: dict, changes: dict) -> dict:
    unknown_columns = changes.keys() - set(TABLE_SCHEMAS[table_name].names)
    assert not unknown_columns, f"{table_name} has no column {unknown_columns}"
    return {
        column: {**defaults, **changes}[column]
        for column in TABLE_SCHEMAS[table_name].names
    }


def sale(
    store=1,
    brand=100,
    quantity=1,
    price=10.0,
    day=trading_date(1, 15),
    tax=0.0,
    vendor=10,
    **changes,
) -> dict:
    amounts = {
        "sales_quantity": quantity,
        "sales_price": price,
        "sales_dollars": _line_amount(quantity, price),
    }
    values = {
        **_item_fields(store, brand),
        **_vendor_fields(vendor),
        **amounts,
        "sales_date": day,
        "excise_tax": tax,
    }
    return _make_row("retail_sales", values, changes)


def purchase(
    store=1,
    brand=100,
    quantity=1,
    price=6.0,
    day=trading_date(1, 10),
    order=1,
    vendor=10,
    **changes,
) -> dict:
    amounts = {
        "quantity": quantity,
        "purchase_price": price,
        "dollars": _line_amount(quantity, price),
    }
    dates = {
        "po_date": day,
        "receiving_date": day,
        "invoice_date": day,
        "pay_date": None,
    }
    values = {
        **_item_fields(store, brand),
        **_vendor_fields(vendor),
        **amounts,
        **dates,
        "po_number": order,
    }
    return _make_row("purchases", values, changes)


def listing(brand=100, cost=7.0, price=10.0, vendor=10, **changes) -> dict:
    values = {
        **_product_fields(brand),
        **_vendor_fields(vendor),
        "price": price,
        "purchase_price": cost,
    }
    return _make_row("price_catalog", values, changes)


def stock(store=1, brand=100, on_hand=5, city="TOWN", price=10.0) -> dict:
    """Build an inventory row for either ``beg_inv`` or ``end_inv``."""
    dates = {"start_date": trading_date(1, 1), "end_date": trading_date(12, 31)}
    return {
        **_item_fields(store, brand),
        **dates,
        "on_hand": on_hand,
        "city": city,
        "price": price,
    }


def invoice(
    order=1,
    quantity=1,
    dollars=6.0,
    day=trading_date(1, 12),
    freight=0.0,
    vendor=10,
    **changes,
) -> dict:
    amounts = {"quantity": quantity, "dollars": dollars, "freight": freight}
    dates = {"invoice_date": day, "po_date": day, "pay_date": None}
    return _make_row(
        "invoices",
        {
            **_vendor_fields(vendor),
            **amounts,
            **dates,
            "po_number": order,
            "approval": "None",
        },
        changes,
    )


def change(
    change_id: int, changed_at: datetime, brand=100, deleted=False, **listing_kwargs
) -> dict:
    product = {"brand": brand} if deleted else listing(brand, **listing_kwargs)
    return {
        "change_id": change_id,
        "changed_at": changed_at,
        "is_deleted": deleted,
        **product,
    }


def correction(delivery_id: int, delivered_at: datetime, **sale_kwargs) -> dict:
    return {
        "delivery_id": delivery_id,
        "delivered_at": delivered_at,
        **sale(**sale_kwargs),
    }


def promotion(
    promotion_id: int,
    first_date: date,
    last_date: date,
    brand=100,
    store=1,
    price=8.0,
    cancelled=False,
):
    """Build a row for either ``promotions`` or ``promotion_stores``."""
    period = {
        "first_date": first_date,
        "last_date": last_date,
        "is_cancelled": cancelled,
    }
    return {
        "promotion_id": promotion_id,
        "brand": brand,
        **period,
        "store": store,
        "promo_price": price,
    }


def record(values: Iterable) -> str:
    """Serialize values as a single CSV line."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def make_csv_lines(
    source: str, rows: Iterable[dict], columns: Sequence[str] | None = None
) -> list[str]:
    """Serialize source rows as CSV lines, starting with the header."""
    columns = columns or SOURCE_SCHEMAS[source].names
    return [
        record(columns),
        *(record(row.get(column) for column in columns) for row in rows),
    ]


def make_csv_line_rows(
    file_name: str, lines: Iterable[str], source="retail_sales", first_line=1
) -> list[dict]:
    """Convert a file's lines to ``csv_lines`` rows."""
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "source_name": source,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, first_line)
    ]


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    schema = StructType.fromDDL(ddl)
    return SparkSession.active().createDataFrame(
        _to_arrow_table(schema, (dict(zip(schema.names, row)) for row in rows)), schema
    )


def make_raw_table(table_name: str, rows: Iterable[dict] = ()) -> DataFrame:
    """Create a raw, uncleaned DataFrame for an input table."""
    return SparkSession.active().createDataFrame(
        _to_arrow_table(TABLE_SCHEMAS[table_name], rows), TABLE_SCHEMAS[table_name]
    )


def table(table_name: str, rows: Iterable[dict] = ()) -> DataFrame:
    """Create an input DataFrame with cleaned string columns, as the transformations expect."""
    return clean_text(make_raw_table(table_name, rows))


def append_rows(data_dir: Path | str, **tables: Iterable[dict]) -> None:
    """Append a Parquet file to each of the given tables in a data directory."""
    for table_name, rows in tables.items():
        table_dir = Path(data_dir, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename atomically so a running stream never reads a partial file.
        pq.write_table(
            _to_arrow_table(TABLE_SCHEMAS[table_name], rows), table_dir / ".draft"
        )
        (table_dir / ".draft").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_data_dir(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to a data directory, leaving unspecified tables empty."""
    append_rows(data_dir, **{**dict.fromkeys(TABLE_SCHEMAS, ()), **tables})
    return str(data_dir)


def count_rows_on_disk(directory: str) -> int:
    """Count rows in all Parquet files under a directory, including files no table references anymore."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(directory).rglob("*.parquet")
    )


def write_csv(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")
    return str(path)


def write_exports(export_dir: Path, **tables: Iterable[dict]) -> str:
    """Write the six CSV exports, using header-only files for unspecified sources."""
    for source in SOURCE_SCHEMAS:
        write_csv(
            export_dir / f"{source}.csv", make_csv_lines(source, tables.get(source, ()))
        )
    return str(export_dir)
