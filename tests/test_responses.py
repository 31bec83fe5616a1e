"""Tests for response validation, pagination and deduplication. All responses are synthetic."""

import json

from tests.support import (
    collect_as_dict,
    column,
    create_input_df,
    make_nested_study,
    make_response_row,
)
from trialmill.plans import responses


def decode(spark, rows):
    return responses.decode_responses(create_input_df(spark, "api_responses", rows))


def collect_titles(spark, rows, page_cap=None):
    decoded_df = decode(spark, rows)
    accepted_df = responses.select_accepted_pages(decoded_df, page_cap=page_cap)
    return collect_as_dict(
        responses.build_raw_studies(decoded_df, accepted_df), "nct_id", "brief_title"
    )


def test_body_must_be_exactly_one_json_object(spark):
    valid = [
        "{}",
        ' {\n"studies" : null }\r\n',
        '{"new": [{"x": 1e9}]}',
        '{"studies": "retyped"}',
    ]
    corrupt = [None, "", " ", "null", "7", '""', "[]", "[{}]", '{"studies": [{}']
    corrupt += ["{}{}", "{},{}", "{} x", "{}]", "{}]}"]
    corrupt += ["{'a': 1}", '{"a": NaN}', '{"a": 1,}', '{"a": 01}', '{"a": "\n"}']
    corrupt += [
        f'{{}},{{"_closing_frame":{value}}}]}} junk' for value in ("true", '"0"')
    ]
    valid += ['{"_closing_frame": [1]}']
    decoded_df = decode(
        spark, [make_response_row(1, body=body) for body in valid + corrupt]
    )
    expected = dict.fromkeys(valid, "good") | dict.fromkeys(corrupt, "corrupt_body")
    assert collect_as_dict(decoded_df, "body", "verdict") == expected


def test_type_mismatch_does_not_affect_other_fields(spark):
    mistyped = make_nested_study("B", "retyped")
    mistyped["protocolSection"] |= {
        "designModule": {"phases": "PHASE1"},
        "statusModule": [1],
    }
    rows = [
        make_response_row(
            1,
            studies=[
                make_nested_study("A", "before"),
                mistyped,
                make_nested_study("C", "after"),
            ],
        )
    ]
    assert collect_titles(spark, rows) == {"A": "before", "B": "retyped", "C": "after"}


def test_http_status_takes_precedence_over_body(spark):
    rows = [
        make_response_row(1, studies=[{}], http_status=status)
        for status in (None, 204, 200)
    ]
    assert column(decode(spark, rows), "verdict") == [
        "network_error",
        "http_error",
        "good",
    ]
    assert column(decode(spark, rows), "n_studies") == [None, None, 1]


def test_deduplicates_by_area_priority_and_treats_null_ids_as_equal(spark):
    earlier_studies = [make_nested_study("A", "heart"), make_nested_study(None, "x")]
    rows = [
        make_response_row(1, 1, earlier_studies, area="cardiology"),
        make_response_row(2, 1, [], "next"),
        make_response_row(
            3,
            2,
            [make_nested_study("A", "first"), make_nested_study("A", "second")],
            "next",
        ),
        make_response_row(4, 3, [make_nested_study(None, "y"), {}]),
    ]
    assert collect_titles(spark, rows) == {"A": "first", None: "y"}
    assert collect_titles(spark, rows, page_cap=1) == {"A": "heart", None: "x"}


def test_pagination_stops_at_first_gap_or_last_page(spark):
    def make_page(pull_id, page_no, token="next", **overrides):
        return make_response_row(
            10 * pull_id + page_no, page_no, [{}], token, pull_id=pull_id, **overrides
        )

    rows = [make_page(1, 1), make_page(1, 2, token=""), make_page(1, 3)]
    rows += [make_page(2, 1), make_page(2, 2, http_status=503), make_page(2, 3)]
    rows += [
        make_page(3, 1),
        make_page(3, 3),
        make_page(4, 2),
        make_response_row(99, 2**31 - 1, pull_id=4),
    ]
    restart_points_df = responses.restart_points(decode(spark, rows)).drop("area")
    assert sorted(map(tuple, restart_points_df.collect())) == [
        (1, "complete", 2, 2, None, None),
        (2, "failed", 1, 1, 2, "next"),
        (3, "interrupted", 1, 1, 2, "next"),
        (4, "interrupted", 0, 0, 1, None),
    ]


def test_schema_drift_distinguishes_null_from_missing_and_counts_each_study_once(spark):
    body = json.dumps(
        {"studies": [{"a": [1, 2.5, None], "": {"B": True}}, {"a": None}, {}, None]}
    )
    drift_df = responses.schema_drift(
        create_input_df(spark, "api_responses", [make_response_row(1, body=body)] * 2)
    )
    assert {row[:3] for row in drift_df.collect()} == {
        ("a", "array", 1),
        ("a", "null", 1),
        ("a[]", "number", 1),
        ("a[]", "null", 1),
        ("", "object", 1),
        (".B", "boolean", 1),
    }


def test_schema_drift_handles_deep_nesting_and_json_like_strings(spark):
    nested = {"k1": -1.5e300}
    for _ in range(11):
        nested = [nested]
    study = {
        "deep": nested,
        'a": 1 \\': '{"b": [1]}\\',
        "t": "true",
        "long": '\\"' * 200_000,
    }
    body = json.dumps({"studies": [study]}, indent=1)
    drift_df = responses.schema_drift(
        create_input_df(spark, "api_responses", [make_response_row(1, body=body)])
    )
    expected = {"deep" + "[]" * n: "array" for n in range(11)}
    expected |= {"deep" + "[]" * 11: "object", "deep" + "[]" * 11 + ".k1": "number"}
    assert collect_as_dict(drift_df, "path", "json_type") == expected | dict.fromkeys(
        list(study)[1:], "string"
    )
