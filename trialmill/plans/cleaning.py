"""Convert raw registry text into typed trials, and audit the corrections.

Cleaning is a filter and a projection, so it needs no shuffle and also works on streams. Invalid
values are set to null without dropping the row.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from trialmill import domain
from trialmill.domain import MISSING_TOKENS
from trialmill.functions.labels import flag_in, recode
from trialmill.functions.parsing import null_if_in, parse_number, parse_partial_date
from trialmill.functions.reuse import built_once
from trialmill.schemas import RAW_TRIALS, TRIALS


class DataQualityRule(NamedTuple):
    """A raw column and a predicate that flags an issue with it in `normalize_and_parse` rows."""

    column: str
    applies: Column


@built_once
def is_interventional() -> Column:
    """Return whether a raw row is an interventional study; never null."""
    return col("study_type").eqNullSafe(domain.INTERVENTIONAL)


def normalize_missing(
    raw: DataFrame, tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace raw values that exactly match a missing-value token, such as `N/A`, with null."""
    return raw.withColumns(_nullify_missing_tokens(tuple(tokens)))


def parse_values(raw: DataFrame) -> DataFrame:
    """Add the parsed dates, `duration_days` and `enrollment_number`, without range checks."""
    duration_days = datediff("completion_date_parsed", "start_date_parsed")
    return raw.withColumns(_parsed_columns()).withColumn("duration_days", duration_days)


def normalize_and_parse(
    raw: DataFrame, tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Normalize missing values, then parse. Data quality rules are evaluated on the result."""
    return parse_values(normalize_missing(raw, tokens))


def standardize(
    raw: DataFrame,
    carry: Sequence[str | Column] = (),
    tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Select the pass-through `carry` columns and the 14 clean columns, for all study types."""
    return normalize_and_parse(raw, tokens).select(*carry, *_clean_columns())


def clean_trials(
    raw: DataFrame,
    carry: Sequence[str | Column] = (),
    tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Filter to interventional studies and standardize them.

    Unknown phase codes become `Not Applicable`, and a missing sponsor class `UNKNOWN`. Durations
    below 0 or above 240 months and enrollments of 0 or less become null. `terminated_flag` is 1
    for terminated, withdrawn and suspended trials alike.
    """
    return standardize(raw.filter(is_interventional()), carry, tokens)


@built_once
def issues() -> dict[str, DataQualityRule]:
    """Return the data quality rules by audit counter name. A row can match several."""
    months = _elapsed_months()

    def build_unparseable_rule(column: str) -> DataQualityRule:
        return DataQualityRule(
            column, col(column).isNotNull() & col(f"{column}_parsed").isNull()
        )

    return {
        "phase_unmapped": DataQualityRule(
            "phase", flag_in(col("phase"), list(domain.PHASE_LABELS)) == 0
        ),
        "start_dates_unparseable": build_unparseable_rule("start_date"),
        "completion_dates_unparseable": build_unparseable_rule("completion_date"),
        "duration_negative_nulled": DataQualityRule("completion_date", months < 0),
        "duration_extreme_nulled": DataQualityRule(
            "completion_date", months > domain.MAX_DURATION_MONTHS
        ),
        "enrollment_invalid_nulled": DataQualityRule(
            "enrollment_count", col("enrollment_number") <= 0
        ),
        "sponsor_class_filled_unknown": DataQualityRule(
            "lead_sponsor_class", isnull("lead_sponsor_class")
        ),
        "non_interventional_dropped": DataQualityRule(
            "study_type", ~is_interventional()
        ),
    }


def audit_predicates() -> dict[str, Column]:
    """Map each audit counter to its predicate on `normalize_and_parse` rows."""
    return {
        "raw_row_count": lit(True),
        **{name: rule.applies for name, rule in issues().items()},
        "clean_row_count": is_interventional(),
    }


def cleaning_audit(raw: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Return one row counting the records each cleaning step affects, across all study types.

    The phase code `NA` is also a missing-value token, so it counts as unmapped unless it is left
    out of `tokens`.
    """
    return normalize_and_parse(raw, tokens).agg(*_audit_metrics(audit_predicates()))


def clean_and_audit(raw: DataFrame, observation: Observation) -> DataFrame:
    """Return clean trials, recording `cleaning_audit` metrics in `observation` when written."""
    predicates = audit_predicates()
    flags = [predicate.alias(name) for name, predicate in predicates.items()]
    metrics = _audit_metrics({name: col(name) for name in predicates})
    flagged = standardize(raw, flags).observe(observation, *metrics)
    return flagged.filter("clean_row_count").select(*TRIALS)


def issue_log(raw: DataFrame) -> DataFrame:
    """Return one row per study and data quality issue, with the original raw value."""
    checked_cols = dict.fromkeys(rule.column for rule in issues().values())
    violations = [
        when(
            rule.applies,
            struct(
                lit(name).alias("issue"), col("as_sent")[rule.column].alias("raw_value")
            ),
        )
        for name, rule in issues().items()
    ]
    return (
        normalize_and_parse(raw.withColumn("as_sent", struct(*checked_cols)))
        .withColumn("found", explode(array(*violations)))
        .filter(col("found").isNotNull())
        .select("nct_id", "found.*", is_interventional().alias("row_kept"))
    )


def null_profile(raw: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Count missing values per raw column, and how many of them were tokens rather than nulls."""
    n_rows = count("*")
    profiles = []
    for name, expr in _nullify_missing_tokens(tuple(tokens)).items():
        n_present = count(expr)
        profiles.append(struct(lit(name), n_rows - n_present, count(name) - n_present))
    summary = raw.agg(array(*profiles).alias("profiles"))
    return summary.select(inline("profiles")).toDF(
        "column_name", "n_missing", "n_tokens"
    )


def _audit_metrics(predicates: dict[str, Column]) -> list[Column]:
    counts = {name: count_if(predicate) for name, predicate in predicates.items()}
    retained_pct = try_divide(
        counts["clean_row_count"] * 100.0, counts["raw_row_count"]
    )
    metrics = counts | {"pct_rows_retained": bround(retained_pct, 1)}
    return [metric.alias(name) for name, metric in metrics.items()]


def _elapsed_months() -> Column:
    return col("duration_days") / domain.DAYS_PER_MONTH


@built_once
def _nullify_missing_tokens(tokens: tuple[str, ...]) -> dict[str, Column]:
    return {name: null_if_in(col(name), tokens) for name in RAW_TRIALS}


@built_once
def _parsed_columns() -> dict[str, Column]:
    return {
        "start_date_parsed": parse_partial_date(col("start_date")),
        "completion_date_parsed": parse_partial_date(col("completion_date")),
        "enrollment_number": parse_number(col("enrollment_count")),
    }


@built_once
def _clean_columns() -> tuple[Column, ...]:
    months = _elapsed_months()
    enrollment = col("enrollment_number")
    derived_cols = {
        "terminated_flag": flag_in(col("overall_status"), domain.STOPPED_STATUSES),
        "phase_clean": recode(col("phase"), domain.PHASE_LABELS, domain.NO_PHASE),
        "duration_months": when(months.between(0, domain.MAX_DURATION_MONTHS), months),
        "enrollment_count": when(enrollment > 0, enrollment),
        "lead_sponsor_class": coalesce("lead_sponsor_class", lit(domain.UNKNOWN_CLASS)),
    }
    return tuple(
        derived_cols[name].alias(name) if name in derived_cols else col(name)
        for name in TRIALS
    )
