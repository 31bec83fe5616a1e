"""Tiled many-to-many row comparison that never shuffles or materializes the pairs."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from trialmill.operators.joins import get_shuffle_partitions
from trialmill.sources.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate maximum number of rows per side in a tile. Small tiles are batched together.
TILE_ROWS = 16_384
_MIN_BATCH_ROWS = 1_024
_ROWS_PER_TASK = 250_000
# An item gets a dense matrix column if it is shared by more than this fraction of all pairs.
_DENSE_SHARE, _DENSE_ITEMS = 1 / 400, 256


def compare_in_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    id_col: str,
    compare: Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Apply `compare` to Arrow tables of queries and candidates, co-located by `key`.

    Each row gets a `tile` column, and a query and a candidate with the same key share exactly one
    tile. One call may receive several complete tiles. `id_col` identifies a row within its key.
    """
    sides = {"seekers": queries, "offers": candidates}
    query_counts, candidate_counts = (
        sides[side].groupBy("key").count().toDF("key", side) for side in sides
    )
    key_sizes = materialize(
        query_counts.join(candidate_counts, "key", "full").fillna(0, list(sides)),
        "sizes",
    )
    n_rows = key_sizes.agg(F.sum(col("seekers") + col("offers"))).first()[0] or 0
    hot_keys = key_sizes.filter(greatest(*sides) > tile_rows)
    hot_keys = hot_keys.select(
        "key", *[ceil(col(side) / tile_rows).alias(side) for side in sides]
    )

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        return (
            sides[side]
            .join(broadcast(hot_keys), "key", "left")
            .fillna(1, list(sides))
            .filter(col(other_side) > 0)
            .withColumn(side, pmod(xxhash64(id_col), side))
            .withColumn(other_side, explode(sequence(lit(0), col(other_side) - 1)))
            .withColumns(
                {"tile": xxhash64("key", *sides), "is_offer": lit(side == "offers")}
            )
            .drop("key", *sides)
        )

    def compare_tiles(batches):
        for table in _rebatch_by_tile(batches):
            left = table.filter(pc.invert(table["is_offer"]))
            right = table.filter(table["is_offer"])
            if len(left) and len(right):
                yield from compare(left, right)

    return (
        assign_tiles("seekers", "offers")
        .unionByName(assign_tiles("offers", "seekers"), allowMissingColumns=True)
        .repartition(
            max(get_shuffle_partitions(queries), n_rows // _ROWS_PER_TASK), "tile"
        )
        .sortWithinPartitions("tile")
        .mapInArrow(compare_tiles, schema)
    )


class SetIntersections:
    """Pairwise intersections between the `left` and `right` lists of distinct items.

    `weights` is aligned with the flattened left items, and equal items must have equal weights.
    Frequent items are summed by matrix multiplication, and the rest through an inverted index.
    """

    def __init__(self, left: pa.ListArray, right: pa.ListArray, weights: np.ndarray):
        items = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
        self._n_items = len(items.dictionary)
        self._n_right = len(right)
        self._ours, right_items = np.split(
            items.indices.to_numpy().astype(np.int64), [len(weights)]
        )
        self._rows, right_rows = (
            pc.list_parent_indices(side).to_numpy() for side in (left, right)
        )
        self._bounds = _prefix_sums(left.value_lengths().to_numpy())
        self._weights = weights
        self._index = np.sort(right_items * len(right) + right_rows)
        posting_counts = np.bincount(right_items, minlength=self._n_items)
        self._starts = _prefix_sums(posting_counts)

        n_pairs = np.bincount(self._ours, minlength=self._n_items) * posting_counts
        dense_items = np.flatnonzero(n_pairs > _DENSE_SHARE * len(left) * len(right))
        dense_items = dense_items[np.argsort(-n_pairs[dense_items])[:_DENSE_ITEMS]]
        # Map all sparse items to one extra column, which is dropped below.
        columns = np.full(self._n_items, len(dense_items))
        columns[dense_items], posting_counts[dense_items] = (
            np.arange(len(dense_items)),
            0,
        )
        left_matrix = np.zeros((len(left), len(dense_items) + 1), weights.dtype)
        right_matrix = np.zeros((len(dense_items) + 1, len(right)), weights.dtype)
        (
            left_matrix[self._rows, columns[self._ours]],
            right_matrix[columns[right_items], right_rows],
        ) = (weights, 1)
        self._weighted = left_matrix[:, :-1]
        self._held = right_matrix[:-1]
        self._n_holders = posting_counts

    def weights(self, start: int, end: int) -> np.ndarray:
        """Return the intersection weight matrix, with a row for each left list in `[start, end)`."""
        sums = self._weighted[start:end] @ self._held
        item_slice = slice(self._bounds[start], self._bounds[end])
        counts = self._n_holders[self._ours[item_slice]]
        offsets = (
            self._rows[item_slice] - start - self._ours[item_slice]
        ) * self._n_right
        indices = self._index[
            _concat_ranges(self._starts[self._ours[item_slice]], counts)
        ] + offsets.repeat(counts)
        np.add.at(sums.reshape(-1), indices, self._weights[item_slice].repeat(counts))
        return sums

    def counts(self, left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        """Return the intersection size for each pair of left and right row indices."""
        lengths = self._bounds[left_rows + 1] - self._bounds[left_rows]
        items = self._ours[_concat_ranges(self._bounds[left_rows], lengths)]
        lookup_keys = items * self._n_right + right_rows.repeat(lengths)
        is_match = (
            np.append(self._index, -1)[self._index.searchsorted(lookup_keys)]
            == lookup_keys
        )
        return np.diff(_prefix_sums(is_match)[_prefix_sums(lengths)])


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(values))


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    offsets = _prefix_sums(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split batches sorted by `tile` at the first tile boundary after every `_MIN_BATCH_ROWS` rows."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        boundaries = np.flatnonzero(np.diff(batch["tile"].to_numpy())) + 1
        start = 0
        while len(
            boundaries := boundaries[
                boundaries >= start + _MIN_BATCH_ROWS - sum(map(len, buffer))
            ]
        ):
            yield pa.Table.from_batches([*buffer, batch[start : boundaries[0]]])
            buffer, start = [], boundaries[0]
        if buffer and buffer[-1]["tile"][-1] != batch["tile"][0]:
            yield pa.Table.from_batches(buffer)
            buffer = []
        buffer.append(batch[start:])
    if buffer:
        yield pa.Table.from_batches(buffer)
