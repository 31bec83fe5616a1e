-- The rows of raw_rows with a flag for each issue.
-- uses: parsed_rows
SELECT *,
    NOT coalesce(regexp_full_match(phase, 'PHASE[1-4]|EARLY_PHASE1'), false) AS phase_unmapped,
    start_date IS NOT NULL AND start_date_parsed IS NULL AS start_dates_unparseable,
    completion_date IS NOT NULL AND completion_date_parsed IS NULL AS completion_dates_unparseable,
    duration_days < 0 AS duration_negative_nulled,
    duration_days > 7305 AS duration_extreme_nulled,
    enrollment_number <= 0 AS enrollment_invalid_nulled,
    lead_sponsor_class IS NULL AS sponsor_class_filled_unknown,
    study_type IS DISTINCT FROM 'INTERVENTIONAL' AS non_interventional_dropped
FROM parsed_rows
