"""Text cleaning for raw exports.

The ``*_sql`` functions take and return SQL strings. They are applied to every column of wide tables,
where one ``selectExpr`` replaces hundreds of calls into the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lower, regexp_replace, when

# Strings that represent missing values in the exports.
NULL_TOKENS = ("", "None", "NULL", "null")

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim_sql(text: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace from ``text``.

    Nearly all padding is plain spaces, so the Unicode trim, which is three times slower, runs only when
    the space-trimmed value starts or ends with something other than visible ASCII.
    """
    trimmed = f"trim({text})"
    last_byte = f"substring(CAST({trimmed} AS BINARY), -1)"
    is_fully_trimmed = f"{trimmed} >= '!' AND {trimmed} < '~' AND {last_byte} >= X'21' AND {last_byte} < X'7E'"
    return f"IF({is_fully_trimmed}, {trimmed}, btrim({text}, '{WHITE_SPACE}'))"


def has_value_sql(text: str) -> str:
    """Build a SQL predicate that is true unless ``text`` is null or exactly matches a null token."""
    tokens = ", ".join(map(literal, NULL_TOKENS))
    return f"{text} NOT IN ({tokens})"


def clean_sql(text: str) -> str:
    """Build SQL that returns null if ``text`` exactly matches a null token, and trims it otherwise."""
    return f"IF({has_value_sql(text)}, {trim_sql(text)}, NULL)"


def clean_text(df: DataFrame) -> DataFrame:
    """Replace null tokens with null and trim whitespace in every string column.

    Not idempotent, so apply it only once per table: a padded ``' None '`` becomes the string ``None``
    and whitespace becomes ``''``, both of which a second pass would convert to null.
    """
    columns = [(quoted(name), dtype) for name, dtype in df.dtypes]
    return df.selectExpr(
        *(
            f"{clean_sql(name)} AS {name}" if dtype == "string" else name
            for name, dtype in columns
        )
    )


def normalize_text(cleaned_col: str) -> Column:
    """Lowercase a cleaned text column and collapse consecutive whitespace into a single space."""
    return regexp_replace(lower(cleaned_col), f"[{WHITE_SPACE}]+", " ")


def normalize_or_null(cleaned_col: str) -> Column:
    """Apply ``normalize_text``, returning null for blank text and null tokens (case-insensitive)."""
    normalized = normalize_text(cleaned_col)
    return when(~normalized.isin([token.lower() for token in NULL_TOKENS]), normalized)
