"""String parsing helpers for user input and CSV fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRIM_PATTERN = r"(?U)\A\s+|(?<!\s)\s+\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def is_null_or_empty(text: Column) -> Column:
    """Check for null or the empty string. Whitespace-only strings are not considered empty."""
    return text.isNull() | (text == "")


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace, unlike ``trim``, which removes only spaces."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")


def parse_integer(text: Column, signed: bool = False) -> Column:
    """Parse ASCII digits as a long, ignoring surrounding whitespace. Return null on invalid input or overflow."""
    sign_pattern = "[+-]?" if signed else ""
    return F.regexp_extract(text, rf"(?U)\A\s*({sign_pattern}[0-9]+)\s*\z", 1).try_cast(
        "long"
    )


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a double. Return null for other formats, even those a cast accepts, such as ``1d``."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line on unquoted commas. Fields keep their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_QUOTED_FIELD_PATTERN}|[^,]*+)")
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """If a CSV field is quoted, strip the enclosing quotes and unescape embedded ones."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)
