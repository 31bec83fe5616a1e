"""Pack tokenised documents into fixed-length sequences by best-fit decreasing (Ding et al., 2024).

Only documents longer than the context window are split. `chunk_documents` tokenises and chunks,
`pack_chunks` assigns chunks to sequences, and `pack_sequences` does both to produce training rows.
"""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, struct, xxhash64
from pyspark.sql.types import LongType, StructType

from trialmill.llm.arrays import (
    pack,
    concat_ranges,
    release_memory,
    run_bounds,
    prefix_sums,
    unpack,
)
from trialmill.llm.texts import rebatch_by_bytes
from trialmill.llm.tokens import Encoder, get_max_token_id, read_tokenizer
from trialmill.operators.joins import get_shuffle_partitions
from trialmill.sources.scratch import materialize

CONTEXT_LENGTH = 2_048
# Larger batches let the encoder exploit more repeated words, but use more memory.
_BYTES_PER_BATCH = 12 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_BATCH = 256


class OpenWindows:
    """Partially filled sequences, indexed by remaining capacity with a segment tree."""

    def __init__(self, window: int):
        self._first_leaf = 1 << window.bit_length()
        self._most = [0] * (2 * self._first_leaf)
        self._with_room: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, sequence_id: int, capacity: int) -> None:
        """Register a sequence that can hold `capacity` more tokens."""
        self._with_room[capacity].append(sequence_id)
        self._set(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit `(sequence_id, capacity)` for `length`, or return None if none fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most[2 * node] < length)
        capacity = node - self._first_leaf
        sequence_id = self._with_room[capacity].pop()
        if not self._with_room[capacity]:
            self._set(capacity, 0)
        return sequence_id, capacity

    def _set(self, capacity: int, value: int) -> None:
        node = self._first_leaf + capacity
        while node and self._most[node] != value:
            self._most[node] = value
            value = max(value, self._most[node ^ 1])
            node >>= 1


def best_fit(lengths: Iterable[int], window: int) -> list[tuple[int, int]]:
    """Return a `(sequence_id, offset)` for each length, by best-fit bin packing in input order."""
    open_windows = OpenWindows(window)
    n_sequences = 0
    placements = []
    for length in lengths:
        if not 0 < length <= window:
            raise ValueError(
                f"a piece of {length} tokens doesn't fit a window of {window}"
            )
        sequence_id, capacity = open_windows.take_tightest(length) or (
            n_sequences,
            window,
        )
        n_sequences += sequence_id == n_sequences
        placements.append((sequence_id, window - capacity))
        if capacity > length:
            open_windows.add(sequence_id, capacity - length)
    return placements


def chunk_documents(
    docs: DataFrame,
    end_id: int,
    window: int = CONTEXT_LENGTH,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise each `text` in full, append `end_id`, and split into full windows plus a remainder.

    Returns one row per chunk: `doc_id`, `start` (token offset in the document), `length`,
    `doc_tokens` and `ids` (little-endian uint32). A null or empty text yields only `end_id`. Rows
    are chunked independently, even with null or duplicate ids. Other columns are ignored.

    Sets the session's Arrow batch size to 12 MB unless it is already configured.
    """
    return _tokenise_and_chunk(
        docs, end_id, window, read_tokenizer(tokenizer_path), np.dtype("<u4")
    )


def _tokenise_and_chunk(
    docs: DataFrame, end_id: int, window: int, tokenizer_spec: str, id_dtype: np.dtype
) -> DataFrame:
    conf = docs.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, _BYTES_PER_BATCH)

    def tokenise(batches):
        encoder = None
        for batch in rebatch_by_bytes(batches, _BYTES_PER_BATCH // 2):
            encoder, sub_batches = encoder or Encoder(tokenizer_spec), list(
                rebatch_by_bytes([batch])
            )
            for sub_batch, (ids, bounds) in zip(
                sub_batches, encoder.encode([b["text"] for b in sub_batches])
            ):
                ids_with_eos = np.insert(ids, bounds[1:], end_id).astype(
                    id_dtype, copy=False
                )
                yield _split_token_ids(
                    sub_batch["doc_id"], ids_with_eos, np.diff(bounds) + 1, window
                )

    texts = docs.select(col("doc_id").cast("long"), "text").toDF("doc_id", "text")
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return texts.mapInArrow(tokenise, schema)


def pack_chunks(
    chunks: DataFrame, window: int = CONTEXT_LENGTH, shard_pieces: int = 16_384
) -> DataFrame:
    """Assign each `chunk_documents` row a `sequence_id` and a token `offset`, contiguous from 0.

    Chunks are hash-partitioned into shards of about `shard_pieces` rows, each with a representative
    length distribution, and packed longest first. Ties are broken by `doc_id` and `start`, so the
    result is deterministic. Duplicate chunks are all packed. Sequence ids are not consecutive. The
    added columns overwrite any of the same name, others pass through, and empty input gives no rows.
    """
    chunk_struct = struct("*").alias("piece")
    chunk_rows = chunks.drop("sequence_id", "offset").select(
        "doc_id", "start", "length", chunk_struct
    )
    chunk_rows = materialize(chunk_rows, "pieces")
    schema = (
        StructType([*chunk_rows.schema])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    packed = _pack_by_shard(
        chunk_rows,
        chunk_rows.count() / shard_pieces,
        window,
        lambda shard: shard,
        schema,
    )
    return packed.select("piece.*", "sequence_id", "offset")


def pack_sequences(
    docs: DataFrame,
    end_id: int,
    pad_id: int,
    window: int = CONTEXT_LENGTH,
    tokenizer_path: str | None = None,
    shard_pieces: int = 4_096,
    pad_powers_of_two: bool = False,
) -> DataFrame:
    """Build training sequences, chunking and packing as in `chunk_documents` and `pack_chunks`.

    Each row has `sequence_id`, `input_ids`, `n_tokens` and the `doc_ids`, `starts` and `lengths` of
    its chunks in order. Token ids are shuffled once, with no intermediate materialisation.
    Sequences are padded to `window` with `pad_id`. Those with a power-of-two length form their own
    batch shape and stay unpadded, unless `pad_powers_of_two` is set.
    """
    tokenizer_spec = read_tokenizer(tokenizer_path)
    id_dtype = np.dtype(
        "<u2" if max(get_max_token_id(tokenizer_spec), end_id) < 1 << 16 else "<u4"
    )

    def build_sequences(packed: pa.Table) -> pa.Table:
        packed = packed.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        sequence_bounds = run_bounds(packed["sequence_id"].to_numpy())
        ids, token_offsets = unpack(packed["ids"], id_dtype)
        n_tokens = np.diff(token_offsets[sequence_bounds])
        padded_offsets = prefix_sums(
            np.where(
                pad_powers_of_two | (n_tokens & n_tokens - 1 > 0), window, n_tokens
            )
        )
        padded = np.full(padded_offsets[-1], pad_id, np.uint32)
        for offset, start, length in zip(
            padded_offsets, token_offsets[sequence_bounds], n_tokens
        ):
            padded[offset : offset + length] = ids[start : start + length]
        list_columns = {
            f"{name}s": pa.ListArray.from_arrays(
                sequence_bounds, packed[name].combine_chunks()
            )
            for name in ("doc_id", "start", "length")
        }
        return pa.table(
            {
                "sequence_id": packed["sequence_id"].take(sequence_bounds[:-1]),
                "input_ids": pa.ListArray.from_arrays(
                    padded_offsets, padded.view(np.int32)
                ),
                "n_tokens": n_tokens,
                **list_columns,
            }
        )

    # Every token is at least one byte, which bounds the chunk count without tokenising twice.
    n_docs, n_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    max_chunks = n_docs + (n_bytes or 0) / window
    schema = (
        "sequence_id long, input_ids array<int>, n_tokens long,"
        " doc_ids array<long>, starts array<long>, lengths array<long>"
    )
    chunks = _tokenise_and_chunk(docs, end_id, window, tokenizer_spec, id_dtype)
    return _pack_by_shard(
        chunks, max_chunks / shard_pieces, window, build_sequences, schema
    )


def _split_token_ids(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, window: int
) -> pa.RecordBatch:
    n_chunks = -(-doc_lengths // window)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_chunks)
    starts = concat_ranges(0, n_chunks) * window
    lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": pack(ids, prefix_sums(lengths)),
        }
    )


def _pack_by_shard(
    chunks: DataFrame,
    target_shards: float,
    window: int,
    postprocess: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Assign `sequence_id` and `offset` within each hash shard, then apply `postprocess` to it."""
    n_shards = max(math.ceil(target_shards), 1)
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("start", "ascending"),
    ]

    def pack_shard(table: pa.Table) -> pa.Table:
        release_memory()
        sorted_indices = pc.sort_indices(table, sort_keys).to_numpy()
        placements = np.empty((len(table), 2), np.int64)
        placements[sorted_indices] = best_fit(
            table["length"].take(sorted_indices).to_pylist(), window
        )
        sequence_ids = placements[:, 0] * n_shards + table["shard"].to_numpy()
        table = table.drop_columns("shard").append_column("sequence_id", [sequence_ids])
        result = postprocess(table.append_column("offset", [placements[:, 1]]))
        return pa.Table.from_batches(result.to_batches(_ROWS_PER_BATCH))

    shard = pmod(xxhash64("doc_id", "start", "length"), lit(n_shards))
    sharded = chunks.withColumn("shard", shard).repartition(
        get_shuffle_partitions(chunks), "shard"
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, schema)
