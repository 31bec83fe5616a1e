"""Test vectorised tokenization, shingling and MinHash signatures against plain Python."""

from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import replace_random_words, random_words, shingles_of, words_of
from trialmill.llm.arrays import pack, unpack, iter_sorted_groups
from trialmill.llm.shingles import ShingleSets
from trialmill.llm.texts import Phrases, Words, slice_by_bytes

TEXTS = st.lists(
    st.none() | st.text("aaAb \t\n\r\x0b\x0c\x1c\xa0\0é𝔸", max_size=60), max_size=8
)


def build_shingle_sets(texts):
    words = Words(pc.ascii_lower(pa.array(texts, pa.string())))
    return ShingleSets(Phrases(words), words.bounds[:-1], words.bounds[1:], 5)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_and_hashes_match_regex_tokenization(texts):
    words = Words(pc.ascii_lower(pa.array(["skipped", *texts], pa.string()))[1:])
    actual = [bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends)]
    assert [actual[a:b] for a, b in pairwise(words.bounds)] == list(
        map(words_of, texts)
    )
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashing_preserves_shingle_overlap(texts):
    shingle_sets = build_shingle_sets(texts)
    expected = list(map(shingles_of, texts))
    actual = [set(shingle_sets.values[a:b]) for a, b in pairwise(shingle_sets.bounds)]
    keys = shingle_sets.fingerprints()["key"]
    for a, b in np.ndindex(len(texts), len(texts)):
        assert len(actual[a] & actual[b]) == len(expected[a] & expected[b])
        assert (keys[a] == keys[b]) == (expected[a] == expected[b])


def test_minhash_jaccard_estimate_is_unbiased_with_binomial_variance():
    rng, z_scores = Random(1), []
    for _ in range(200):
        words = random_words(rng, 120)
        texts = " ".join(words), " ".join(replace_random_words(rng, words, 2))
        a, b = map(shingles_of, texts)
        jaccard = len(a & b) / len(a | b)
        estimate = np.mean(np.equal(*build_shingle_sets(texts).minhashes(256)))
        z_scores.append((estimate - jaccard) / (jaccard * (1 - jaccard) / 256) ** 0.5)
    assert np.mean(z_scores) == pytest.approx(0, abs=0.25)
    assert np.std(z_scores) == pytest.approx(1, abs=0.15)


def test_slices_cover_all_rows_and_split_after_oversized_text():
    texts = pa.array(["a", None, "b" * 10_000, "c", "d"])
    assert slice_by_bytes(texts, limit=5_000) == [slice(0, 3), slice(3, 5)]
    assert slice_by_bytes(texts[:0]) == []


def test_unpack_handles_sliced_arrays():
    values, offsets = unpack(pack(np.arange(6), np.array([0, 2, 2, 6]))[1:], np.int64)
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4, 5], [0, 0, 4])


def test_sorted_groups_can_span_batches():
    batches = pa.table({"key": [1, 1, 1, 2, 3, 3]}).to_batches(2)
    assert [len(group) for group in iter_sorted_groups(iter(batches), "key")] == [
        3,
        1,
        2,
    ]
