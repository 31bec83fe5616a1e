"""Small test corpora and brute-force reference implementations. All text is synthetic."""

import re
import string
from itertools import combinations
from random import Random

import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = [
    *(
        "key",
        "keys",
        "check",
        "bucket",
        "node",
        "component",
        "count",
        "row_key",
        "lot",
        "label",
    ),
    *(
        "shard",
        "block",
        "rank",
        "norm",
        "unit",
        "quota",
        "weight",
        "match",
        "ids",
        "start",
    ),
    *(
        "_spare",
        "_SPARE_",
        "_row",
        "_unit",
        "_quota",
        "_found",
        "_kept",
        "a.b",
        "two words",
    ),
]


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text) rows with optional lang and source."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df, *extra_columns):
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def random_words(rng: Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijé𝔸", k=rng.randint(3, 11))) for _ in range(count)
    ]


def replace_random_words(rng: Random, words: list[str], n_edits: int) -> list[str]:
    edit_indices = set(rng.sample(range(len(words)), n_edits))
    return [
        random_words(rng, 1)[0] if n in edit_indices else word
        for n, word in enumerate(words)
    ]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(_LOWER))


def shingles_of(text, width=5):
    words = words_of(text)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_components(sets: dict, threshold_pct: int) -> dict:
    """Map each key to the smallest key in its connected component, using all-pairs Jaccard."""
    parent = {key: key for key in sets}

    def find(key):
        while parent[key] != key:
            key = parent[key]
        return key

    for (a, left), (b, right) in combinations(sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            min_root, max_root = sorted([find(a), find(b)])
            parent[max_root] = min_root
    return {key: find(key) for key in sets}
