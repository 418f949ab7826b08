"""SQL expressions that split CSV records and cast their fields to the declared types."""

from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType, StringType

from tillbook.functions.text import WHITE_SPACE, clean_sql

# Spark's casts also accept '2016' as a date and '1d' or '0x1p3' as numbers, so validate the format first.
# More than 308 digits before the decimal point would overflow a double.
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = "[+-]?(?:[0-9]{1,308}(?:[.][0-9]*)?|[.][0-9]+)"
_FLOAT_PATTERN = f"{_DECIMAL_PATTERN}(?:[eE][+-]?[0-9]+)?|NaN|[+-]?Infinity"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Possessive quantifiers keep matching linear and avoid a stack overflow on long fields.
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'


def split_record_sql(record: str) -> str:
    """Build SQL that splits an RFC 4180 record into an array of unquoted fields. Stray quotes are kept as text."""
    fields = f"regexp_extract_all(concat({record}, ','), '({_QUOTED_FIELD_PATTERN}|[^,]*+),', 1)"
    unescaped = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    unquoted = f"""IF(startswith(field, '"') AND field RLIKE '^{_QUOTED_FIELD_PATTERN}$', {unescaped}, field)"""
    return f"""IF(contains({record}, '"'), transform({fields}, field -> {unquoted}), split({record}, ','))"""


def cast_field_sql(field: str, data_type: DataType, *, scientific: bool = False) -> str:
    """Build SQL that cleans and casts a raw ``field``. Null tokens and invalid values become null.

    With ``scientific``, doubles also accept exponents, NaN and Infinity.
    """
    if isinstance(data_type, StringType):
        return clean_sql(field)
    pattern = rf"r'^(?:{_get_type_pattern(data_type, scientific)})\z'"
    # Numbers and dates are rarely padded, so trim only when the raw value does not match.
    validated = f"IF({field} RLIKE {pattern}, {field}, regexp_substr(btrim({field}, '{WHITE_SPACE}'), {pattern}))"
    return f"try_cast({validated} AS {data_type.simpleString()})"


def _get_type_pattern(data_type: DataType, scientific: bool) -> str:
    if isinstance(data_type, IntegralType):
        return _INTEGER_PATTERN
    if isinstance(data_type, DoubleType):
        return _FLOAT_PATTERN if scientific else _DECIMAL_PATTERN
    if isinstance(data_type, DateType):
        return _DATE_PATTERN
    raise TypeError(f"A CSV column cannot be declared as {data_type.simpleString()}")
