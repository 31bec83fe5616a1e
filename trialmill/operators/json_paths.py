"""Profile the key paths and types in JSON documents of unknown depth.

Records with different values usually share a shape: the record with every string emptied and
every number zeroed. Records are counted by shape, and only the distinct shapes are flattened, one
nesting level at a time.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count,
    from_json,
    inline,
    left,
    lit,
    map_entries,
    posexplode,
    regexp_replace,
    struct,
    transform,
    when,
    xxhash64,
)

from trialmill.functions.labels import recode
from trialmill.sources.scratch import materialize, materialize_steps

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRINGS_AND_WHITESPACE = rf'("{_STRING_BODY}")\s*+(:)|("){_STRING_BODY}(")|\s++'
_NEXT_NUMBER_PATTERN = rf'\G(?<before>(?:"{_STRING_BODY}"|[^"\d-]++)*+)[-\d][\d.eE+-]*+'

# Maps the first character of a masked value to its JSON type.
_TYPE_NAMES = {
    "{": "object",
    "[": "array",
    "": "string",
    "0": "number",
    "t": "boolean",
    "f": "boolean",
}


def count_paths(
    documents: DataFrame, json_col: str, records_key: str, seen_at: str
) -> DataFrame:
    """Return `n_records`, `first_seen` and `last_seen` for each `path` and `json_type`.

    `json_col` holds a JSON object with an array of records under `records_key`. Rows that match on
    all other columns are treated as duplicates. Paths use dot notation from the record's root and
    mark array elements with `[]`.
    """
    other_cols = [name for name in documents.columns if name != json_col]
    masked_records = from_json(
        _mask_json_values(col(json_col)), f"{records_key} ARRAY<STRING>"
    )[records_key]
    shape_hash = xxhash64("value").alias("shape")
    time_range_aggs = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )

    def compute_path_counts() -> DataFrame:
        records = documents.select(
            *other_cols, posexplode(masked_records).alias("pos", "value")
        )
        records = materialize(records, "skeletons")
        shape_counts = (
            records.select(*other_cols, "pos", shape_hash)
            .distinct()
            .withColumns({"first_seen": col(seen_at), "last_seen": col(seen_at)})
            .groupBy("shape")
            .agg(count("*").alias("n_records"), *time_range_aggs)
        )
        return (
            _extract_paths(
                records.select("value").distinct().select(shape_hash, "value")
            )
            .join(shape_counts, "shape")
            .groupBy("path", "json_type")
            .agg(F.sum("n_records").alias("n_records"), *time_range_aggs)
        )

    return materialize_steps(documents.sparkSession, "paths", compute_path_counts)


def _mask_json_values(json_text: Column) -> Column:
    strings_masked = regexp_replace(json_text, _STRINGS_AND_WHITESPACE, "$1$2$3$4")
    return regexp_replace(strings_masked, _NEXT_NUMBER_PATTERN, "${before}0")


def _extract_paths(shapes: DataFrame) -> DataFrame:
    """Return the distinct `path` and `json_type` of all nested values in each `shape`."""
    level = shapes.withColumn("path", lit(None).cast("string"))
    levels = []
    first_char = left("value", lit(1))
    while not levels or not level.filter(first_char.isin("{", "[")).isEmpty():
        members = transform(
            map_entries(from_json("value", "MAP<STRING, STRING>")),
            lambda member: _path_value_struct(
                concat_ws(".", "path", member["key"]), member["value"]
            ),
        )
        elements = transform(
            array_distinct(from_json("value", "ARRAY<STRING>")),
            lambda element: _path_value_struct(
                concat_ws("", "path", lit("[]")), element
            ),
        )
        children = when(first_char == "{", members).when(first_char == "[", elements)
        levels.append(
            level := materialize(level.select("shape", inline(children)), "level")
        )
    json_type = recode(first_char, _TYPE_NAMES, "null").alias("json_type")
    return reduce(DataFrame.union, levels).select("shape", "path", json_type).distinct()


def _path_value_struct(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"))
