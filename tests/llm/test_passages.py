"""Test repeated passage removal against brute-force comparison of paragraphs and windows."""

from random import Random

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    replace_random_words,
    brute_force_components,
    random_words,
    shingles_of,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, measure_shuffle_bytes
from trialmill.llm.passages import (
    find_paragraph_clusters,
    remove_repeated_passages,
    tune_bands,
)
from trialmill.llm.sieve import prefilter_by_keys


def random_text(rng, n_words):
    return " ".join(random_words(rng, n_words))


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.999), (0.9, 0.99), (0.5, 0.9), (1, 0.99)]
)
def test_tune_bands_picks_longest_bands_that_meet_recall(threshold, recall):
    bands, rows = tune_bands(threshold, recall, 96)
    assert bands * rows <= 96 and 1 - (1 - threshold**rows) ** bands >= recall
    assert 1 - (1 - threshold ** (rows + 1)) ** (96 // (rows + 1)) < recall


def test_paragraph_clusters_match_brute_force(spark):
    rng = Random(4)
    templates = [random_words(rng, rng.randint(35, 140)) for _ in range(12)]
    rows, shingle_sets = [], {}
    for doc_id in range(60):
        lines = [
            replace_random_words(rng, rng.choice(templates), rng.randint(0, 3))
            for _ in range(3)
        ]
        rows.append((doc_id, "\r\n\n".join(map(" ".join, lines))))
        for n, line in enumerate(lines):
            shingle_sets[doc_id, sum(map(len, lines[:n]))] = shingles_of(" ".join(line))
    expected = [
        (*key, min_key[0])
        for key, min_key in brute_force_components(shingle_sets, 80).items()
    ]
    assert_same_rows(
        find_paragraph_clusters(create_documents_df(spark, rows)).collect(), expected
    )


def test_removes_passages_at_any_offset_and_keeps_first_occurrence(spark):
    rng = Random(6)
    passage, phrase, paragraph = (random_words(rng, count) for count in (50, 39, 78))
    texts = [
        f"{random_text(rng, 70 + n)} {' '.join(passage)} {random_text(rng, 90)}"
        for n in range(12)
    ]
    texts.append("\n".join(passage).replace("a", "A"))
    texts += [
        f"{random_text(rng, 50)}\n{' '.join(phrase)}\n{random_text(rng, 50)}"
        for _ in range(2)
    ]
    texts.append("Intro\n" + " ".join(paragraph))
    texts.append(
        "Before\n" + " ".join([*paragraph[:39], "changed", *paragraph[40:]]) + "\nAfter"
    )
    actual = sorted(
        remove_repeated_passages(create_documents_df(spark, enumerate(texts))).collect()
    )

    assert [row.doc_id for row in actual if row.removed_words] == [*range(1, 13), 16]
    assert all(40 <= row.removed_words <= 50 for row in actual[1:13])
    assert (actual[16].text, actual[16].removed_paragraphs) == ("Before\nAfter", 1)
    for row, text in zip(actual, texts):
        removed = [
            word
            for start, end in row.removed_spans
            for word in words_of(text[start:end])
        ]
        assert len(removed) == row.removed_words
        assert set(removed) <= {*passage, *paragraph, "changed"}
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert row.text == text


def test_removes_short_lines_that_together_reach_passage_length(spark):
    rng = Random(8)
    short_lines, long_lines, line_pair = (
        [random_text(rng, n_words) for _ in range(n_lines)]
        for n_words, n_lines in [(10, 11), (25, 4), (20, 2)]
    )
    rewritten = {n: random_text(rng, 10) for n in (2, 5, 8)}
    copies = [
        ["Before", *(f"{line} changed" for line in long_lines), "After"],
        [rewritten.get(n, line) for n, line in enumerate(short_lines)],
        line_pair,
        short_lines[:3],
        [*short_lines[:3], random_text(rng, 60), *short_lines[3:6]],
    ]
    texts = [
        "\n".join(lines) for lines in [short_lines, long_lines, line_pair, *copies]
    ]
    actual = sorted(
        remove_repeated_passages(create_documents_df(spark, enumerate(texts))).collect()
    )

    expected = [(text, 0, 0) for text in texts]
    expected[3] = ("Before\nAfter", 104, 4)
    expected[4] = ("\n".join([*rewritten.values(), ""]), 80, 8)
    expected[5] = ("", 40, 2)
    assert [
        (row.text, row.removed_words, row.removed_paragraphs) for row in actual
    ] == expected


def test_handles_edge_case_rows(spark):
    rng = Random(7)
    shared = random_text(rng, 60)
    repeated = random_text(rng, 60)
    long_text = random_text(rng, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, shared),
        (3, shared),
        (None, shared),
        (4, shared),
        (4, None),
    ]
    rows += [(5, f"{repeated}\n{repeated}"), (6, f"{long_text}\n{shared}")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "removed_words"
    )
    assert_conflicting_columns_preserved(
        actual := remove_repeated_passages(docs_df).collect()
    )
    expected = [(*row, 0) for row in rows if row[0] not in (4, 6)]
    expected += [(4, "", 60), (4, None, 0), (6, f"{long_text}\n", 60)]
    assert_same_rows(
        [(row.doc_id, row.text, row.removed_words) for row in actual], expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("max_pages, most_rows", [(1, 40_000), (100, 14_000)])
def test_prefilter_has_no_false_negatives_even_when_undersized(
    spark, max_pages, most_rows
):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 10)
    filtered_df = prefilter_by_keys(df, keys_df, "id", max_pages)
    assert keys_df.subtract(filtered_df).isEmpty() and filtered_df.count() < most_rows


def test_texts_with_repeats_below_passage_length_are_not_shuffled(spark):
    rng = Random(9)
    passage = random_text(rng, 60)
    rows = [
        (doc_id, f"{rng.randbytes(10_000).hex()}\nback to the top")
        for doc_id in range(100)
    ]
    docs_df = create_documents_df(
        spark, [*rows, (100, passage), (101, passage)]
    ).localCheckpoint()
    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: actual.extend(remove_repeated_passages(docs_df).collect())
    )
    expected = [*((*row, 0) for row in rows), (100, passage, 0), (101, "", 60)]
    assert_same_rows(
        [(row.doc_id, row.text, row.removed_words) for row in actual], expected
    )
    assert shuffle_bytes < sum(len(text) for _, text in rows) / 2
