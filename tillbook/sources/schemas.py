"""Declared schemas of the input tables.

``brand`` identifies a product (one bottle size), not a manufacturer. ``inventory_id`` identifies a
product in a store and is treated as an opaque key.
"""

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_ID = LongType()
_UNITS = IntegerType()
_MONEY = DoubleType()
_DAY = DateType()
_TIME = TimestampNTZType()
_CLASS = ByteType()


def _struct_fields(**columns: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in columns.items()]


_SALES_FIELDS = _struct_fields(
    inventory_id=_TEXT,
    store=_ID,
    brand=_ID,
    description=_TEXT,
    size=_TEXT,
    sales_quantity=_UNITS,
    sales_dollars=_MONEY,
    sales_price=_MONEY,
    sales_date=_DAY,
    volume=_TEXT,
    classification=_CLASS,
    excise_tax=_MONEY,
    vendor_no=_ID,
    vendor_name=_TEXT,
)
_PURCHASE_FIELDS = _struct_fields(
    inventory_id=_TEXT,
    store=_ID,
    brand=_ID,
    description=_TEXT,
    size=_TEXT,
    vendor_number=_ID,
    vendor_name=_TEXT,
    po_number=_ID,
    po_date=_DAY,
    receiving_date=_DAY,
    invoice_date=_DAY,
    pay_date=_DAY,
    purchase_price=_MONEY,
    quantity=_UNITS,
    dollars=_MONEY,
    classification=_CLASS,
)
_CATALOG_FIELDS = _struct_fields(
    brand=_ID,
    description=_TEXT,
    price=_MONEY,
    size=_TEXT,
    volume=_TEXT,
    classification=_CLASS,
    purchase_price=_MONEY,
    vendor_number=_ID,
    vendor_name=_TEXT,
)
_STOCK_COUNT_FIELDS = _struct_fields(
    inventory_id=_TEXT,
    store=_ID,
    city=_TEXT,
    brand=_ID,
    description=_TEXT,
    size=_TEXT,
    on_hand=_UNITS,
    price=_MONEY,
)
_INVOICE_FIELDS = _struct_fields(
    vendor_number=_ID,
    vendor_name=_TEXT,
    invoice_date=_DAY,
    po_number=_ID,
    po_date=_DAY,
    pay_date=_DAY,
    quantity=_UNITS,
    dollars=_MONEY,
    freight=_MONEY,
    approval=_TEXT,
)

# The six exports that the warehouse is built from.
SOURCE_SCHEMAS = {
    "retail_sales": StructType(_SALES_FIELDS),
    "purchases": StructType(_PURCHASE_FIELDS),
    "price_catalog": StructType(_CATALOG_FIELDS),
    "beg_inv": StructType(_STOCK_COUNT_FIELDS + _struct_fields(start_date=_DAY)),
    "end_inv": StructType(_STOCK_COUNT_FIELDS + _struct_fields(end_date=_DAY)),
    "invoices": StructType(_INVOICE_FIELDS),
}

# All tables in a data folder: the exports, their change feeds, promotions, delivered files and saved report scopes.
TABLE_SCHEMAS = {
    **SOURCE_SCHEMAS,
    "sales_corrections": StructType(
        _struct_fields(delivery_id=_ID, delivered_at=_TIME) + _SALES_FIELDS
    ),
    "catalog_changes": StructType(
        _struct_fields(change_id=_ID, changed_at=_TIME, is_deleted=BooleanType())
        + _CATALOG_FIELDS
    ),
    "promotions": StructType(
        _struct_fields(
            promotion_id=_ID,
            brand=_ID,
            first_date=_DAY,
            last_date=_DAY,
            is_cancelled=BooleanType(),
        )
    ),
    "promotion_stores": StructType(
        _struct_fields(promotion_id=_ID, store=_ID, promo_price=_MONEY)
    ),
    "csv_lines": StructType(
        _struct_fields(file_name=_TEXT, line_no=_ID, source_name=_TEXT, line_text=_TEXT)
    ),
    "report_scopes": StructType(
        _struct_fields(scope_id=_ID, date_from=_DAY, date_to=_DAY)
    ),
    "scope_stores": StructType(_struct_fields(scope_id=_ID, store=_ID)),
}
