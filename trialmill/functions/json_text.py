"""Strict JSON parsing.

Spark's `from_json` stops after the first value, so it parses `{} junk` as an empty object. To
detect trailing content, the input is wrapped in an array and followed by a sentinel object. The
sentinel is parsed as the second element only if the input is exactly one value. It contains a
checksum of the input, so the input cannot spoof it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, concat, from_json, get, lit, xxhash64

from trialmill.schemas import Schema, to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "failure",
}


def parse_wrapped_json(text: Column, schema: Schema) -> Column:
    """Wrap a JSON string with a sentinel and parse it.

    Store the result as a column to avoid reparsing, then read it with `unwrap_object` and
    `is_single_json_object`.
    """
    suffix = concat(lit(',{"_closing_frame":"'), _checksum(text), lit('"}]}'))
    wrapped = concat(lit('{"items":['), text, suffix)
    fields_ddl = to_ddl({**schema, "_closing_frame": "STRING"})
    return from_json(
        wrapped,
        f"items ARRAY<STRUCT<{fields_ddl}>>, failure STRING",
        _STRICT_JSON_OPTIONS,
    )


def unwrap_object(parsed: Column) -> Column:
    """Extract the parsed object. Fields whose JSON type does not match the schema are null."""
    return get(parsed["items"], 0)


def is_single_json_object(text: Column, parsed: Column) -> Column:
    """Check whether the text is exactly one complete JSON object. Never returns null.

    A type mismatch alone can fail the first parse, so only the rows that failed are reparsed
    without a schema to validate their syntax.
    """
    return _is_intact(text, parsed) | _is_intact(text, parse_wrapped_json(text, {}))


def _checksum(text: Column) -> Column:
    return F.hex(xxhash64(text))


def _is_intact(text: Column, parsed: Column) -> Column:
    items = parsed["items"]
    is_valid = (
        parsed["failure"].isNull()
        & (array_size(items) == 2)
        & get(items, 0).isNotNull()
        & (get(items, 1)["_closing_frame"] == _checksum(text))
    )
    return is_valid.eqNullSafe(True)
