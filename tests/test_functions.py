"""Test column expressions against hand-computed expected values."""

from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from trialmill import domain
from trialmill.functions import arrays, labels, parsing, rates, text


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each input to its expected value."""

    def assert_expression(expression, cases):
        inputs, expected = zip(*cases)
        df = spark.createDataFrame(pa.table({"value": inputs})).select(
            expression(col("value"))
        )
        assert list(zip(inputs, [row[0] for row in df.collect()])) == list(
            zip(inputs, expected)
        )

    return assert_expression


def test_missing_tokens_require_exact_match(check):
    unchanged = [(value, value) for value in ("na", " N/A ", " ", "NA 1", None)]
    nulled = [(token, None) for token in domain.MISSING_TOKENS]
    check(
        lambda value: parsing.null_if_in(value, domain.MISSING_TOKENS),
        unchanged + nulled,
    )


def test_parses_mixed_precision_dates(check):
    valid = [
        ("2023-05-17", date(2023, 5, 17)),
        ("2023-5-7", date(2023, 5, 7)),
        ("2023-05", date(2023, 5, 1)),
        ("2023", date(2023, 1, 1)),
        ("0001", date(1, 1, 1)),
        ("9999-12-31", date(9999, 12, 31)),
    ]
    invalid = "2023-02-30|1900-02-29|0000|2015-| 2020|2020\n|May 2023|2020-05-17 approx|20201|２０２０|"
    check(
        parsing.parse_partial_date,
        valid + [(value, None) for value in [*invalid.split("|"), None]],
    )


def test_numbers_must_be_finite_decimals(check):
    valid = [
        ("120.0", 120),
        ("1e2", 100),
        ("+75", 75),
        ("007", 7),
        (" 45 ", 45),
        ("-5", -5),
    ]
    invalid = "1,200|12d|1f|0x1F|NaN|inf|1e999|1_0|4 5|\t4|٤٥|.|e5|"
    check(
        parsing.parse_number,
        valid + [(value, None) for value in [*invalid.split("|"), None]],
    )


def test_bucket_upper_bounds_are_exclusive(check):
    sizes = [49.5, 50.0, 199.0, 200.0, 499.0, 500.0, None]
    buckets = ["<50", "50-199", "50-199", "200-499", "200-499", "500+", None]
    check(
        lambda size: labels.bucketize(
            size, domain.ENROLLMENT_BOUNDS, domain.ENROLLMENT_BUCKETS
        ),
        list(zip(sizes, buckets)),
    )


def test_bucketize_requires_one_more_label_than_bounds(spark):
    with pytest.raises(ValueError, match="one label more"):
        labels.bucketize(col("size"), [1, 2], ["a", "b"])


def test_classify_keywords_uses_first_matching_rule(check):
    cases = [
        ("COVID-19 hit RECRUITMENT", "Low enrollment/recruitment"),
        ("Business reasons, no safety concern", "Safety concern"),
        ("Fundamental redesign", "Funding issue"),
        ("see below\nfutility", "Lack of efficacy"),
        ("Sponsor's decision", "Other/unspecified"),
        ("  ", "Other/unspecified"),
        (None, None),
    ]
    rules = domain.STOP_REASON_RULES
    check(
        lambda reason: labels.classify_keywords(reason, rules, domain.OTHER_REASON),
        cases,
    )


def test_keywords_match_literally_and_ignore_only_ascii_case(check):
    cases = [
        ("P.I.", True),
        ("PAIN", False),
        ("É", False),
        ("é", True),
        ("\N{KELVIN SIGN}", False),
    ]
    check(lambda value: text.contains_any(value, ["p.i.", "é", "k", ""]), cases)


def test_year_label_is_zero_padded_to_four_digits(check):
    cases = [(date(2020, 12, 31), "2020"), (date(999, 1, 1), "0999"), (None, None)]
    check(labels.year_label, cases)


def test_text_normalization_preserves_unicode_letters_and_digits(check):
    check(
        text.wording,
        [("Hôpital-2, 50 m² 𝔸_b", "hôpital 2 50 m 𝔸 b"), ("?!", ""), (None, None)],
    )


def test_phrases_returns_word_ngrams(check):
    cases = [
        (list("abab"), ["a b a", "b a b"]),
        (list("ab"), []),
        ([], []),
        (None, None),
    ]
    check(lambda words: text.phrases(words, 3), cases)


def test_list_items_trims_only_leading_and_trailing_spaces(check):
    check(
        text.list_items,
        [(" a ;;b,  c; ;\td", ["a", "b,  c", "\td"]), ("", []), (None, None)],
    )


def test_array_default_applies_only_when_null_or_empty(check):
    inputs = [["A", None, "A"], [None], [], None]
    expected_joined = ["A; A", "", "-", "-"]
    expected_first = ["A", None, "-", "-"]
    check(
        lambda items: arrays.join_or_default(items, "; ", "-"),
        zip(inputs, expected_joined),
    )
    check(
        lambda items: arrays.first_or_default(items, "-"), zip(inputs, expected_first)
    )


def test_percentages_match_integer_arithmetic(spark):
    pairs_df = spark.range(1, 601).selectExpr(
        "id AS whole", "explode(sequence(0, id)) AS part"
    )
    expected = expr("((2000 * part + whole) div (2 * whole)) / 10")
    assert pairs_df.filter(
        rates.percent(col("part"), col("whole")) != expected
    ).isEmpty()


def test_wilson_limits_match_published_example(spark):
    def compute_limits(successes, total):
        return tuple(
            spark.range(1)
            .select(*rates.wilson_limits(lit(successes), lit(total)))
            .first()
        )

    assert compute_limits(81, 263) == pytest.approx((0.2553, 0.3662), abs=5e-5)
    assert compute_limits(0, 20) == (0, pytest.approx(0.1611, abs=5e-5))
    assert compute_limits(0, 0) == (None, None)
