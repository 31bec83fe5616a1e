-- The rows of raw_rows, of any study type, with the clean columns added.
-- uses: parsed_rows
SELECT * REPLACE (
        CASE WHEN enrollment_number > 0 THEN enrollment_number END AS enrollment_count,
        coalesce(lead_sponsor_class, 'UNKNOWN') AS lead_sponsor_class
    ),
    coalesce(overall_status IN ('TERMINATED', 'WITHDRAWN', 'SUSPENDED'), false)::INT
        AS terminated_flag,
    CASE WHEN phase = 'EARLY_PHASE1' THEN 'Early Phase 1'
        WHEN regexp_full_match(phase, 'PHASE[1-4]') THEN 'Phase ' || phase[6]
        ELSE 'Not Applicable'
    END AS phase_clean,
    CASE WHEN duration_days BETWEEN 0 AND 7305 THEN duration_days / 30.44::DOUBLE
    END AS duration_months
FROM parsed_rows
