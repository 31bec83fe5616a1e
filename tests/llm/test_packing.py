"""Tests for encoding against the reference tokenizer and packing against a linear best-fit search."""

from collections import Counter
from itertools import accumulate, pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from trialmill.errors import MissingInputError
from trialmill.llm.packing import best_fit, chunk_documents, pack_chunks, pack_sequences
from trialmill.llm.tokens import Encoder, read_tokenizer

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 　\0.,!?'s1àжß研𝔸",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module", params=["word by word", "whole texts"])
def encoders(request):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    if request.param == "whole texts":
        tokenizer.normalizer = normalizers.Strip()
    return tokenizer, Encoder(tokenizer.to_str())


@given(
    parts=st.lists(
        st.lists(st.none() | TEXTS, min_size=1, max_size=3), min_size=1, max_size=3
    )
)
@settings(max_examples=1_000, deadline=None, database=None)
def test_token_ids_match_reference_tokenizer(encoders, parts):
    tokenizer, encoder = encoders
    actual = encoder.encode(
        [pa.array(["skipped", *texts], pa.string())[1:] for texts in parts]
    )
    for texts, (ids, offsets) in zip(parts, actual, strict=True):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@given(
    st.integers(1, 40).flatmap(
        lambda w: st.tuples(st.just(w), st.lists(st.integers(1, w)))
    )
)
@settings(deadline=None, database=None)
def test_best_fit_selects_fullest_sequence_with_capacity(case):
    window, lengths = case
    sequence_lengths = {}
    for length, (sequence_id, offset) in zip(lengths, best_fit(lengths, window)):
        expected_offset = max(
            (n for n in sequence_lengths.values() if n + length <= window), default=0
        )
        assert offset == expected_offset == sequence_lengths.get(sequence_id, 0)
        sequence_lengths[sequence_id] = offset + length


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)
    return [" ".join(random_words(rng, int(rng.expovariate(0.05)))) for _ in range(600)]


def test_packing_is_lossless_with_low_padding_overhead(spark, tokenizer, texts):
    docs = create_documents_df(spark, enumerate(texts))
    window = 128
    sequences = pack_sequences(docs, 1, 99_999, window, shard_pieces=600).collect()
    chunks = [
        (doc_id, start, row.input_ids[end - length : end])
        for row in sequences
        for doc_id, start, length, end in zip(*row[-3:], accumulate(row.lengths))
    ]
    reconstructed = [[] for _ in texts]
    for doc_id, start, ids in sorted(chunks):
        assert start == len(reconstructed[doc_id]) and start % window == 0
        reconstructed[doc_id] += ids
    assert reconstructed == [
        tokenizer.encode(text, add_special_tokens=False).ids + [1] for text in texts
    ]
    for row in sequences:
        padding = 0 if row.n_tokens.bit_count() == 1 else window - row.n_tokens
        assert row.input_ids[sum(row.lengths) :] == [99_999] * padding
    assert sum(map(len, reconstructed)) > 0.98 * window * len(sequences)


def test_packed_chunks_are_contiguous_and_independent_of_partitioning(spark, texts):
    chunks_df = chunk_documents(create_documents_df(spark, enumerate(texts)), 1, 128)
    packed_df, repartitioned_df = (
        pack_chunks(df, 128, 400) for df in (chunks_df, chunks_df.repartition(5))
    )
    assert_same_rows(repartitioned_df.collect(), packed_df.collect())
    sequence_lengths = Counter()
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id] <= 128 - row.length
        sequence_lengths[row.sequence_id] += row.length


@pytest.mark.parametrize(
    "n_words, always, length", [(3, False, 4), (4, False, 16), (3, True, 16)]
)
def test_only_power_of_two_lengths_can_skip_padding(spark, n_words, always, length):
    docs = create_documents_df(spark, [(None, " a" * n_words)])
    assert (
        len(pack_sequences(docs, 1, 0, 16, pad_powers_of_two=always).first().input_ids)
        == length
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, " a"),
        (None, " a"),
        (3, " a" * 2_047),
        (4, " a" * 204_800),
    ]
    chunks_df = chunk_documents(
        with_conflicting_columns(create_documents_df(spark, rows), "length"), end_id=1
    )
    packed_df = pack_chunks(chunks_df.drop("ids"))
    expected = [
        (1, 0, 1, 1),
        (2, 0, 1, 1),
        (None, 0, 2, 2),
        (None, 0, 2, 2),
        (3, 0, 2_048, 2_048),
    ]
    expected += [(4, 2_048 * n, 2_048 if n < 100 else 1, 204_801) for n in range(101)]
    assert_same_rows([row[:4] for row in packed_df.collect()], expected)
    assert packed_df.select("sequence_id").distinct().count() == 102

    conflicting_df = with_conflicting_columns(chunks_df, "offset", "sequence_id")
    assert_conflicting_columns_preserved(pack_chunks(conflicting_df).collect())


def test_empty_input_returns_no_sequences(spark):
    assert pack_chunks(chunk_documents(create_documents_df(spark, []), 1)).isEmpty()
    assert pack_sequences(create_documents_df(spark, []), 1, 0).isEmpty()


def test_missing_tokenizer_error_includes_file_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="absent.json"):
        chunk_documents(
            create_documents_df(spark, []),
            1,
            tokenizer_path=str(tmp_path / "absent.json"),
        )


@pytest.mark.parametrize("n_known, n_encoded", [(100, 4), (2, 5)])
def test_word_encodings_are_cached_across_batches(
    tokenizer, monkeypatch, n_known, n_encoded
):
    encoder = Encoder(read_tokenizer())
    encoded_words = []
    encode_words = encoder._encode_words

    def encode_words_spy(words):
        encoded_words.extend(words)
        return encode_words(words)

    monkeypatch.setattr(encoder, "_encode_words", encode_words_spy)
    monkeypatch.setattr("trialmill.llm.tokens.KNOWN_WORDS", n_known)
    for text in ["one two three", "one three two four", "one two"]:
        [(ids, _)] = encoder.encode([pa.array([text])])
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encoded_words) == n_encoded


@pytest.mark.parametrize("end_id", [65_535, 65_536])
def test_special_token_ids_can_exceed_vocabulary_size(spark, tokenizer, end_id):
    ids = [*tokenizer.encode("a b", add_special_tokens=False).ids, end_id]
    docs = create_documents_df(spark, [(1, "a b")])
    packed_df = pack_sequences(docs, end_id, 70_000, window=8, pad_powers_of_two=True)
    assert packed_df.first().input_ids == ids + [70_000] * (8 - len(ids))
