"""Split whole columns of text into words and hash them, without a Python step per word.

A word is a run of characters other than space and the ASCII controls from tab to carriage return.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from trialmill.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    concat_ranges,
    release_memory,
    run_bounds,
    prefix_sums,
    unpack,
)

# Small enough for a slice's working arrays to stay in the processor's cache.
SLICE_BYTES = 1 << 19
_ROW_BYTES = 256
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Consecutive ranges of rows that hold about `limit` bytes each. No text is cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    bounds = run_bounds(prefix_sums(sizes)[:-1] // limit)
    return [slice(start, end) for start, end in pairwise(bounds.tolist())]


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose `text` column holds about `limit` bytes."""
    for batch in batches:
        release_memory()
        yield from (batch[rows] for rows in slice_by_bytes(batch["text"], limit))


def text_udf(
    function: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that hands `function` one small slice of texts at a time."""

    def by_slice(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.concat_arrays(
            [function(texts[rows]) for rows in slice_by_bytes(texts)]
        )

    by_slice.__name__ = function.__name__
    return arrow_udf(by_slice, returns)


def word_count(text: str | Column) -> Column:
    """The number of words in a text; 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(Words(texts).bounds))

    return text_udf(count_words, "long")(text)


class Words:
    """The words of several texts, numbered through. Null is an empty text.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` begins at byte `offsets[t]`, ends in an added
    line break, and holds the words from `bounds[t]` up to `bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array):
        lines = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, self.offsets = unpack(lines, np.uint8)
        blank = (self.data == 32) | (self.data - 9 < 5)
        edges = np.flatnonzero(np.diff(blank, prepend=True))
        self.starts = edges[::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def line_bounds(self) -> np.ndarray:
        """Like `bounds`, for the lines that hold a word."""
        breaks = np.searchsorted(self.starts, np.flatnonzero(self.data == 10))
        return np.unique(np.append(breaks, 0))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, which is read eight bytes at a time."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        eight_from = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        n_blocks = (self.ends - self.starts + 7) >> 3
        places = np.repeat(self.starts, n_blocks) + 8 * concat_ranges(0, n_blocks)
        left = np.repeat(self.ends, n_blocks) - places
        blocks = eight_from[places] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        sums = prefix_sums(mix64(blocks + left.view(np.uint64) * GOLDEN_RATIO_64))
        return np.diff(sums[prefix_sums(n_blocks)])


class Phrases:
    """Hashes any run of consecutive words in constant time, as a polynomial of word hashes."""

    def __init__(self, words: Words):
        self._sums = prefix_sums(
            words.hashes() * np.cumprod(np.full(len(words), GOLDEN_RATIO_64))
        )
        self._unshift = np.cumprod(np.full(len(words), _GOLDEN_INVERSE))

    def hashes(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each run from word `first` up to word `end`, wherever it stands."""
        return mix64((self._sums[end] - self._sums[first]) * self._unshift[first])
