"""Test PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
import time
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from trialmill.llm.boosting import fit_boosted_trees
from trialmill.llm.pii import (
    Detector,
    find_personal_data,
    redact_personal_data,
    train_detector,
)
from trialmill.llm.pii_candidates import find_candidate_spans, find_strict_pii_spans
from trialmill.llm.pii_examples import generate_synthetic_examples
from trialmill.llm.saving import load_model, save_model

FRAGMENTS = [
    *"a1@.+- (é",
    "x.y",
    "0",
    "255",
    "256",
    "1.2.",
    "0001",
    "4111111111111111",
    "5550100",
]


def find_reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card_number(value):
        weighted = [
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        ]
        return (
            16 <= len(weighted) <= 19
            and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (pii_type, *match.span())
        for pii_type, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def prose(spark):
    rng = Random(1)
    rows = [(n, " ".join(random_words(rng, 60))) for n in range(50)]
    return with_conflicting_columns(
        create_documents_df(spark, [*rows, (None, None), (1, "")]), "passage"
    )


@pytest.fixture(scope="module")
def detector(prose):
    return train_detector(generate_synthetic_examples(prose))


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(max_examples=2_000, deadline=None, database=None)
def test_strict_spans_match_reference_regexes(text):
    assert find_strict_pii_spans(text) == find_reference_spans(text)


@pytest.mark.parametrize(
    "text", ["a@b.c@d.e", "a@b.c_d@e.f", "@b.c@d.e", "a@b@c.d", "1.2.3.4.5.6"]
)
def test_handles_adjacent_and_overlapping_matches(text):
    assert find_strict_pii_spans(text) == find_reference_spans(text) != []


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a.", "+1 ", "a@", "f:", "a at "])
def test_scans_long_repetitive_texts_in_linear_time(unit):
    text = unit * 100_000 + "@"
    start_time = time.process_time()
    find_strict_pii_spans(text), find_candidate_spans(text)
    assert time.process_time() - start_time < 10


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).normal(size=(3_000, 4))
    labels = (features[:, 0] > 0.3) != (features[:, 2] > -0.5)
    trees = fit_boosted_trees(features[:2_000], labels[:2_000])
    assert np.mean((trees.margins(features[2_000:]) > 0) == labels[2_000:]) > 0.95


def test_detects_held_out_examples_with_calibrated_scores(prose, detector):
    examples_df = generate_synthetic_examples(prose, 2_000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = find_personal_data(examples_df, detector).collect()
    hits = [any(s[1:3] == t[1:] for s in row.spans) for row in rows for t in row.truth]
    scores_and_labels = [
        (s.score, bool(row.truth)) for row in rows for s in row.spans if s.score < 1
    ]
    mean_score, precision = np.mean(scores_and_labels, axis=0)
    assert np.mean(hits) > 0.97 and precision > 0.95
    assert mean_score == pytest.approx(precision, abs=0.04)


def test_uses_context_to_classify_ambiguous_spans(spark, detector):
    key = "0123456789abcdef" * 2 + "01234567"
    redactions = {
        "Call 2025550143 today": "Call [TELEPHONE] today",
        f'token = "{key}"': 'token = "[SECRET]"',
        "She was born 1984-03-12.": "She was born [BIRTHDATE].",
        "Write to ann [at] example [dot] com.": "Write to [MAILBOX].",
        "𝔸 müller@example.com and 192.0.2.1": "𝔸 [MAILBOX] and [IP]",
        "4111111111111111 4111111111111111": "[ACCOUNT] [ACCOUNT]",
        "order 4111 1111 1111 1111, +1 (202) 555-0143": "order [CARD], [PHONE]",
    }
    non_pii = [
        "Invoice 2025550143 is due",
        f"commit {key}",
        "Published 1984-03-12 at 10:30:15",
    ]
    texts = [*redactions, *non_pii]
    redacted_df = redact_personal_data(
        create_documents_df(spark, enumerate(texts)), detector
    )
    assert [row.text for row in sorted(redacted_df.collect())] == [
        *redactions.values(),
        *non_pii,
    ]


def test_detector_save_load_round_trip(spark, detector, tmp_path):
    save_model(spark, detector, str(tmp_path / "detector.json"))
    reloaded = load_model(spark, Detector, str(tmp_path / "detector.json"))
    assert (
        reloaded.find("call 202-555-0143") == detector.find("call 202-555-0143") != []
    )


def test_handles_edge_case_rows(spark, detector):
    long_text = "word " * 300_000
    rows = [
        (1, None),
        (2, ""),
        (None, "𝔸 a@b.org"),
        (None, "𝔸 a@b.org"),
        (3, long_text + "192.0.2.1"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows), "spans")
    assert_conflicting_columns_preserved(
        actual := find_personal_data(docs_df, detector).collect()
    )
    email = ("email", 2, 9, 1.0)
    ip = ("ip", len(long_text), len(long_text) + 9, 1.0)
    expected = [(1, []), (2, []), (None, [email]), (None, [email]), (3, [ip])]
    assert_same_rows(
        [(row.doc_id, list(map(tuple, row.spans))) for row in actual], expected
    )

    assert_conflicting_columns_preserved(
        actual := redact_personal_data(docs_df, detector).collect()
    )
    assert {row.text for row in actual} == {None, "", "𝔸 [EMAIL]", long_text + "[IP]"}


def test_untrained_detector_finds_only_strict_spans(spark):
    empty_df = create_documents_df(spark, [])
    untrained = train_detector(generate_synthetic_examples(empty_df, 10).limit(0))
    assert untrained.find("a@b.org, call 202-555-0143") == [("email", 0, 7, 1.0)]
    assert find_personal_data(empty_df, untrained).isEmpty()
