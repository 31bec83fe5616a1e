"""Test cleaning rules and audit counters against hand-computed expected values."""

from datetime import date, timedelta

from tests.support import column, create_input_df, raw_row, create_trials_df
from trialmill.plans import cleaning
from trialmill.schemas import TRIALS


def run_cleaning_audit(spark, rows, **options):
    return cleaning.cleaning_audit(
        create_input_df(spark, "trials_raw", rows), **options
    ).first()


def test_clean_trials_match_declared_schema(spark):
    assert create_trials_df(spark, []).dtypes == [
        (name, dtype.lower()) for name, dtype in TRIALS.items()
    ]


def test_phase_and_status_codes_require_exact_match(spark):
    phases = ["EARLY_PHASE1", "PHASE4", "phase1", "PHASE2 ", "NA", None]
    statuses = ["TERMINATED", "WITHDRAWN", "SUSPENDED", "terminated", "COMPLETED", None]
    rows = [
        raw_row(phase=phase, overall_status=status)
        for phase, status in zip(phases, statuses)
    ]
    trials_df = create_trials_df(spark, rows)
    assert (
        column(trials_df, "phase_clean")
        == ["Early Phase 1", "Phase 4"] + ["Not Applicable"] * 4
    )
    assert column(trials_df, "terminated_flag") == [1, 1, 1, 0, 0, 0]


def test_durations_outside_zero_to_twenty_years_are_nulled(spark):
    end_dates = [
        str(date(2000, 1, 1) + timedelta(days)) for days in (-1, 0, 7305, 7306)
    ]
    rows = [
        raw_row(start_date="2000", completion_date=end_date) for end_date in end_dates
    ]
    assert column(create_trials_df(spark, rows), "duration_months") == [
        None,
        0,
        7305 / 30.44,
        None,
    ]
    counts = run_cleaning_audit(spark, rows)
    assert (counts.duration_negative_nulled, counts.duration_extreme_nulled) == (1, 1)


def test_invalid_enrollment_counter_excludes_non_numeric_values(spark):
    rows = [
        raw_row(enrollment_count=count) for count in ("0.5", "0", "-5", "many", "N/A")
    ]
    assert column(create_trials_df(spark, rows), "enrollment_count") == [
        0.5,
        None,
        None,
        None,
        None,
    ]
    assert run_cleaning_audit(spark, rows).enrollment_invalid_nulled == 2


def test_existing_unknown_sponsor_class_is_not_counted_as_filled(spark):
    rows = [raw_row(lead_sponsor_class=value) for value in (None, "None", "UNKNOWN")]
    assert (
        column(create_trials_df(spark, rows), "lead_sponsor_class") == ["UNKNOWN"] * 3
    )
    assert run_cleaning_audit(spark, rows).sponsor_class_filled_unknown == 2


def test_audit_counters_include_dropped_studies(spark):
    study_types = ("OBSERVATIONAL", "Interventional", None)
    rows = [
        raw_row(study_type=study_type, start_date="soon") for study_type in study_types
    ]
    counts = run_cleaning_audit(spark, rows)
    assert (counts.non_interventional_dropped, counts.start_dates_unparseable) == (3, 3)
    assert create_trials_df(spark, rows).isEmpty()


def test_na_phase_is_unmapped_only_when_treated_as_null(spark):
    rows = [raw_row(phase="NA"), raw_row(phase="PHASE0")]
    assert run_cleaning_audit(spark, rows).phase_unmapped == 2
    assert run_cleaning_audit(spark, rows, tokens=[]).phase_unmapped == 1


def test_retention_percentage_rounds_half_to_even(spark):
    assert (
        run_cleaning_audit(
            spark, [raw_row()] + [raw_row(study_type=None)] * 15
        ).pct_rows_retained
        == 6.2
    )
