"""Column expressions that map values to labels, flags and ranks."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    create_map,
    lit,
    lpad,
    try_element_at,
    when,
    year,
)

from trialmill.functions.text import contains_any


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from (condition, result) pairs, evaluated in order."""
    case_expr = None
    for condition, result in cases:
        case_expr = (
            when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def recode(code: Column, labels: Mapping[str, str], default: str) -> Column:
    """Map a code to its label by exact match, using `default` for null or unknown codes."""
    label_map = create_map(*[lit(text) for entry in labels.items() for text in entry])
    return coalesce(try_element_at(label_map, code), lit(default))


def ordinal_position(value: Column, ordered_values: Iterable[str]) -> Column:
    """Return the 1-based position of the value in `ordered_values`, or 0 if not found."""
    return array_position(lit(list(ordered_values)), value)


def flag_in(value: Column, values: Sequence[str]) -> Column:
    """Return 1 if the value is in `values`, otherwise 0 (including for null)."""
    return when(value.isin(*values), 1).otherwise(0)


def bucketize(value: Column, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the bucket label for the first exclusive upper bound above the value.

    Falls back to the last label if there is no such bound. Nulls are preserved.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("there must be one label more than there are bounds")
    cases = [(value < bound, label) for bound, label in zip(bounds, labels)]
    return first_match([*cases, (value.isNotNull(), labels[-1])])


def classify_keywords(
    text: Column, rules: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first category with a keyword in the text, or `default`. Nulls are preserved."""
    cases = [
        (contains_any(text, keywords), category) for category, keywords in rules.items()
    ]
    return first_match([*cases, (text.isNotNull(), default)])


def year_label(day: Column) -> Column:
    """Format the year of a date as a zero-padded, four-character string."""
    return lpad(year(day).cast("string"), 4, "0")
