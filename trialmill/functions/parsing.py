"""Parse typed values from raw strings. Malformed input returns null instead of raising."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, when

# These patterns are stricter than Spark's casts, which accept "2023-05-17 approx" and "12d".
_PARTIAL_DATE = r"\A(?!0000)\d{4}(?:-\d\d?(?:-\d\d?)?)?\z"
_DECIMAL_NUMBER = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def null_if_in(text: Column, null_values: Sequence[str]) -> Column:
    """Replace strings that exactly match one of `null_values` with null."""
    if not null_values:
        return text
    # Check the length first to avoid hashing titles and other long strings.
    is_too_long = octet_length(text) > max(len(value.encode()) for value in null_values)
    return when(is_too_long | ~text.isin(*null_values), text)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def parse_partial_date(text: Column) -> Column:
    """Parse dates like `2023-05-17`, `2023-05` or `2023`. A missing month or day defaults to 1."""
    return when(text.rlike(_PARTIAL_DATE), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign, fraction, exponent and surrounding spaces."""
    number = when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
    return when(F.abs(number) < float("inf"), number)
